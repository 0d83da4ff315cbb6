"""Build WARC 1.1 records from pages, and read and write WARC files.

A record is a row with two binary columns. ``header`` holds every byte before the payload: the WARC fields and, for
an HTTP message, its status line and headers. ``payload`` holds the rest of the block. Concatenating them
reproduces the record exactly.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.errors import StowlineError
from stowline.llm.batches import Batches, map_batches
from stowline.llm.frames import settle, optimized_write_settings, utf8_bytes
from stowline.operators.joins import lookup_join

# Below this size, a revisit record saves little over the payload itself.
MIN_REVISIT_BYTES = 1000
# Each file is read by a single task. At 100 KB per page, this gives 1 GB per file before compression.
RECORDS_PER_FILE = 10_000

# Constants defined by the WARC 1.1 standard.
_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_BATCH = 8 << 20


class MalformedArchiveError(StowlineError):
    """Raised when a file is not a complete sequence of valid WARC records."""


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build a WARC record per ``(page_id, url, html)`` row. The payload is the UTF-8 HTML, or empty if null.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` becomes the
    ``response`` and the others become ``revisit`` records that refer to it and have no payload. Duplicate input
    rows produce duplicate records. A null or empty URL becomes ``about:blank``, and spaces and control characters
    in URLs are percent-encoded.
    """
    payload = F.col("payload")
    hashed_df = pages.select(
        "page_id", "url", utf8_bytes("html").alias("payload")
    ).withColumn(
        "content",
        F.when(F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))),
    )
    latest_page = F.max(F.struct("page_id", "url"))
    grouped_df = hashed_df.groupBy("content").agg(
        F.min("page_id").alias("lowest"), latest_page.alias("to")
    )
    responses_df = settle(
        grouped_df.where("lowest < to.page_id").select("content", "to")
    )
    # Small payloads have no content hash. Use the page id as their join key to avoid skew on null.
    keyed_df = hashed_df.withColumn(
        "content", F.coalesce("content", F.col("page_id").cast("string").cast("binary"))
    )
    is_revisit = F.coalesce(F.col("page_id") != F.col("to.page_id"), F.lit(False))

    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length(payload),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    warc_date = F.lit(
        captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(payload)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("to.page_id"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri(F.col("to.url"))),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(body)).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in warc_fields.items())
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header
    ).cast("binary")
    return lookup_join(keyed_df, responses_df, ["content"]).select(
        header.alias("header"), body.alias("payload")
    )


def field(name: str) -> Column:
    """Extract a WARC field's value from a record's ``header``, or null if missing. HTTP headers are ignored."""
    warc_fields = F.substring_index(F.col("header").cast("string"), _RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(
            warc_fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
        ),
        F.lit(""),
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``build_page_records``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def write_warc(
    records_df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write gzipped WARC files to a new directory, capped at ``records_per_file`` regardless of partition size."""
    # Spark's text writer passes arbitrary bytes through, and commits a task's file only after the task succeeds.
    lines_df = records_df.select(F.concat("header", "payload").cast("string"))
    options = {
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": records_per_file,
    }
    with optimized_write_settings(records_df.sparkSession):
        lines_df.write.options(**options).text(
            path, compression="gzip", lineSep=_RECORD_END
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC files under ``path``, whether uncompressed, gzipped per file or gzipped per record.

    A task loads one raw file, which must be under 2 GB, into memory and decompresses it one record at a time.
    A truncated or malformed file fails the job with an error that names the file.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files_df, _parse_files, "header binary, payload binary")


def _record_id(page_id: Column) -> Column:
    return F.format_string("<urn:page:%s>", page_id)


def _target_uri(url: Column) -> Column:
    def percent_encode(char: Column) -> Column:
        code = F.ascii(char)
        return F.when(
            (code <= 0x20) | (code == 0x7F), F.format_string("%%%02X", code)
        ).otherwise(char)

    encoded_url = F.when(
        url.rlike(r"[\x00-\x20\x7F]"),
        F.array_join(F.transform(F.split(url, ""), percent_encode), ""),
    )
    return F.coalesce(encoded_url, F.nullif(url, F.lit("")), F.lit("about:blank"))


def _parse_files(batches: Batches) -> Batches:
    headers, payloads, buffered_bytes = [], [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for header, payload in _iter_file_records(content.as_py(), path.as_py()):
                headers.append(header)
                payloads.append(payload)
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.record_batch({"header": headers, "payload": payloads})
                    headers, payloads, buffered_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"header": headers, "payload": payloads})


def _iter_file_records(data: bytes, path: str) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(data)
    try:
        yield from _iter_stream_records(
            gzip.GzipFile(fileobj=stream) if data.startswith(_GZIP_MAGIC) else stream,
            path,
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        raise MalformedArchiveError(f"{path}: cannot be unpacked: {exc}") from exc


def _iter_stream_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` pairs. Framing uses only ``Content-Length``, so payloads may contain any bytes."""
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        lines = [version_line]
        while version_line.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
        warc_fields = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_fields)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise MalformedArchiveError(
                f"{path}: no WARC record begins at {warc_fields[:60]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END.encode():
            raise MalformedArchiveError(
                f"{path}: a record does not end where its length says: {warc_fields[:200]!r}"
            )
        http_header_end = (
            _BLANK_LINE.search(block)
            if _HTTP_CONTENT_TYPE.search(warc_fields)
            else None
        )
        payload_start = http_header_end.end() if http_header_end else 0
        yield warc_fields + block[:payload_start], block[payload_start:]
