"""Test lossless round trips through WARC files and the content-addressed archive. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stowline.llm import queries, warc
from stowline.llm.archive import PayloadArchive
from tests.llm.support import assert_matches_relation, frame
from tests.support import assert_same_rows, data_folder

PAGES_DDL = "page_id bigint, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nX-Odd:  spacing \r\n\r\n"
FAKE_WARC_HEADER_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + bytes(
    range(256)
)


def make_warc_record(
    record_id: int, block: bytes, content_type: bytes = b"application/http"
) -> bytes:
    header_template = b"WARC/1.0\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: %s\r\ncontent-length:  %d\r\n\r\n"
    return header_template % (record_id, content_type, len(block)) + block + b"\r\n\r\n"


def test_archive_pages_matches_reference_sql(spark):
    assert_matches_relation(
        queries.archive_pages(spark, data_folder("sf0.01")),
        "archived_page_records",
        "pages",
    )


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        FAKE_WARC_HEADER_PAYLOAD.decode("latin-1") * 1000,
    ]
    pages = [
        (page_id, "http://x/\r\nWARC-Type: forged" if page_id else None, html)
        for page_id, html in enumerate(htmls, -1)
    ]
    pages.append(pages[2])
    frame(spark, pages, PAGES_DDL).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 1) if page_id < 1 else ("response", None)),
        )
        for page_id, _, html in pages
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(queries.archive_pages(spark, str(tmp_path)).collect(), expected)


def test_builds_standard_warc_record_from_page(spark):
    records_df = warc.build_page_records(
        frame(spark, [(7, "http://x/a b", "é")], PAGES_DDL),
        datetime(2026, 1, 2, tzinfo=timezone.utc),
    )
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    assert b"".join(records_df.first()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nWARC-Date: 2026-01-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://x/a%20b\r\nWARC-Payload-Digest: sha1:{hashlib.sha1('é'.encode()).hexdigest()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http_headers) + 2}\r\n\r\n{http_headers}é"
    )


def test_external_files_round_trip_exactly_with_deduplicated_payloads(spark, tmp_path):
    first_records = [
        make_warc_record(1, HTTP_HEADERS + FAKE_WARC_HEADER_PAYLOAD),
        make_warc_record(2, FAKE_WARC_HEADER_PAYLOAD, b"text/plain"),
        make_warc_record(3, b"", b"text/plain"),
    ]
    second_records = [
        make_warc_record(4, HTTP_HEADERS + FAKE_WARC_HEADER_PAYLOAD),
        make_warc_record(5, HTTP_HEADERS + b"new"),
        make_warc_record(6, HTTP_HEADERS),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )
    for name in ("first.warc", "second.warc.gz"):
        PayloadArchive(spark, str(tmp_path / "archive")).add(
            warc.read_warc(spark, str(tmp_path / name))
        )

    archive = PayloadArchive(spark, str(tmp_path / "archive"))
    assert sorted(row["payload"] for row in archive.payloads().collect()) == [
        FAKE_WARC_HEADER_PAYLOAD,
        b"new",
    ]
    warc.write_warc(
        archive.records().coalesce(1).sortWithinPartitions("header"),
        str(tmp_path / "out"),
    )
    (output_file,) = (tmp_path / "out").glob("part-*")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(
        first_records + second_records
    )


def test_corrupt_payload_or_truncated_file_fails_job(spark, tmp_path):
    valid_archive = PayloadArchive(spark, str(tmp_path / "sound"))
    valid_archive.add(
        spark.createDataFrame(
            [(make_warc_record(1, b""), b"payload")], "header binary, payload binary"
        )
    )
    # Deliberately corrupt the copied payload and truncate the WARC file.
    valid_archive.headers().write.parquet(str(tmp_path / "copy" / "headers"))
    valid_archive.payloads().withColumn("payload", F.lit(b"paylaod")).write.parquet(
        str(tmp_path / "copy" / "payloads")
    )
    (tmp_path / "short.warc").write_bytes(
        make_warc_record(1, HTTP_HEADERS + FAKE_WARC_HEADER_PAYLOAD)[:-20]
    )
    with pytest.raises(Exception, match="<urn:x:1> is lost or altered"):
        PayloadArchive(spark, str(tmp_path / "copy")).records().collect()
    with pytest.raises(Exception, match="short.warc: a record does not end"):
        warc.read_warc(spark, str(tmp_path / "short.warc")).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    frame(spark, [], PAGES_DDL).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archive_pages(spark, str(tmp_path)).isEmpty()


def test_splits_large_partition_into_files_and_reports_truncated_file_name(
    spark, tmp_path
):
    pages_df = spark.range(25).selectExpr(
        "id AS page_id", "'' AS url", "string(id) AS html"
    )
    records_df = warc.build_page_records(pages_df, datetime(2026, 1, 1)).repartition(1)
    warc.write_warc(records_df, str(tmp_path / "out"), records_per_file=10)
    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) == 3
    assert sorted(warc.read_warc(spark, str(tmp_path / "out")).collect()) == sorted(
        records_df.collect()
    )

    # Deliberately truncate the gzip file.
    (tmp_path / "cut.warc.gz").write_bytes(files[0].read_bytes()[:-20])
    with pytest.raises(Exception, match=r"cut\.warc\.gz: cannot be unpacked"):
        warc.read_warc(spark, str(tmp_path / "cut.warc.gz")).collect()
