"""Test the streaming jobs against plain Python reference results, with out-of-order input and a mid-stream crash."""

from __future__ import annotations

import csv
import io
import shutil
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stowline.errors import CheckpointMismatchError
from stowline.model import RENT_ROLL, TENANT, TENANT_NATURAL_KEY, UNIT_EXPORT
from stowline.plans.migration.records import (
    decode,
    has_bad_number,
    decode_parseable_lines,
    with_contacts,
    with_dates,
)
from stowline.session import override_settings
from stowline.sources.dataset import FEED_TABLE, FILES_TABLE, Dataset
from stowline.sources.scratch import materialize
from stowline.sources.store import Store
from stowline.streaming import files, intake, rentals, tables
from stowline.streaming.sources import read_feed_stream, read_file_stream
from tests.awkward_data import generate_edge_case_tables, write_table
from tests.support import assert_same_rows, count_scanned_rows, collect_tuples


@pytest.fixture
def replay(spark, store, tmp_path, monkeypatch):
    """Stream a table's shuffled rows as three files, crashing and restarting the job after it commits the second."""

    def run(table: str, job) -> None:
        rows = generate_edge_case_tables()[table]
        landing_dir = tmp_path / "landing"
        publish = Store._publish
        read_stream = read_feed_stream if table == FEED_TABLE else read_file_stream

        def ingest_batch(batch_number: int, batch_rows: list[tuple]) -> None:
            write_table(landing_dir / f"{batch_number}.parquet", table, batch_rows)
            job(
                read_stream(spark, str(landing_dir)), Store(spark, store.root)
            ).awaitTermination()

        def publish_then_fail(self, manifest) -> None:
            publish(self, manifest)
            raise OSError("power cut")

        with override_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            ingest_batch(1, rows[::3])
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Store, "_publish", publish_then_fail)
                ingest_batch(2, rows[1::3])
            ingest_batch(3, rows[2::3])

    return run


@pytest.fixture(scope="module")
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward)


@pytest.fixture(scope="module")
def lines(data) -> list:
    """Return all decoded feed lines, oldest export first."""
    flagged = data.feed().withColumn(
        "bad_number", has_bad_number(data.feed(), RENT_ROLL)
    )
    return (
        with_dates(decode(flagged, RENT_ROLL))
        .orderBy("exported_at", "feed_id")
        .collect()
    )


def group_by_rental(lines: list) -> dict[tuple, list]:
    histories = defaultdict(list)
    for line in lines:
        rental_key = (line.facility_name, line.unit_number, line.startdate)
        if not line.bad_number and None not in rental_key:
            histories[rental_key].append(line)
    return histories


def test_each_line_is_staged_or_quarantined_once(replay, store, data, lines):
    replay(FEED_TABLE, intake.stage_feed)
    unparseable_ids = {line.feed_id for line in lines if line.bad_number}
    assert_same_rows(
        store.read(intake.STAGED_FEED_TABLE).collect(),
        decode_parseable_lines(data.feed(), RENT_ROLL).collect(),
    )
    quarantined = [
        line for line in data.feed().collect() if line.feed_id in unparseable_ids
    ]
    assert quarantined
    assert_same_rows(store.read(intake.FEED_QUARANTINE_TABLE).collect(), quarantined)


def test_resent_lines_are_deduplicated(replay, store):
    replay(FEED_TABLE, intake.deduplicate_feed)
    assert_same_rows(
        store.read(intake.DISTINCT_LINES_TABLE).collect(),
        {line[2:] for line in generate_edge_case_tables()[FEED_TABLE]},
    )


def test_daily_quality_counts_every_line_by_event_date(replay, store, lines):
    replay(FEED_TABLE, intake.monitor_daily_quality)
    daily_flags = defaultdict(list)
    for line in lines:
        event_time = line.exported_at or line.received_at
        is_late = line.received_at - event_time > timedelta(hours=1)
        flags = (
            1,
            is_late,
            line.bad_number,
            bool(line.rent_start_date and not line.startdate),
        )
        daily_flags[line.facility_name or "", event_time.date()].append(flags)
    expected = [(*key, *map(sum, zip(*flags))) for key, flags in daily_flags.items()]
    assert_same_rows(intake.DAILY_QUALITY.read(store).collect(), expected)


def test_unknown_units_raise_one_alert_per_line(replay, store, data, lines):
    units = decode_parseable_lines(data.lines(UNIT_EXPORT), UNIT_EXPORT).where(
        "facility_name <> 'harbor'"
    )
    replay(
        FEED_TABLE,
        lambda feed, target_store: intake.alert_unknown_units(
            feed, units, target_store
        ),
    )
    known_units = set(
        collect_tuples(units.select("facility_name", "unit_number").dropna())
    )
    decoded, expected = {
        line.feed_id: (line.facility_name, line.unit_number) for line in lines
    }, []
    for raw in data.feed().collect():
        name, number = decoded[raw.feed_id]
        causes = {
            "bad_number": raw.unit_number and number is None,
            "missing_key": None in (name, number),
            "unknown_facility": name not in dict(known_units),
            "unknown_number": (name, number) not in known_units,
        }
        expected += [
            (raw.feed_id, raw.facility_name, raw.unit_number, cause)
            for cause in causes
            if causes[cause]
        ][:1]
    assert len({alert[3] for alert in expected}) == 4
    assert_same_rows(store.read(intake.UNKNOWN_UNIT_ALERTS_TABLE).collect(), expected)


def test_late_lines_never_overwrite_newer_ones_even_across_compaction(
    replay, store, lines, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_ROWS_TO_COMPACT", 1)
    replay(FEED_TABLE, rentals.upsert_rentals)
    latest = rentals.LATEST_RENTALS.read(store)
    expected = [
        [history[-1][name] for name in latest.columns]
        for history in group_by_rental(lines).values()
    ]
    assert_same_rows(latest.collect(), expected)
    assert len(store.manifest().tables[rentals.LATEST_RENTALS.name].folders) < 3


def test_late_lines_add_and_retract_arrears_alerts(replay, store, lines):
    replay(FEED_TABLE, rentals.alert_arrears)
    expected = []
    for rental_key, history in group_by_rental(lines).items():
        in_arrears = False
        valid_lines = (
            line
            for line in history
            if line.exported_at and line.current_rent_owed is not None
        )
        latest_per_export = {line.exported_at: line for line in valid_lines}
        for line in latest_per_export.values():
            if in_arrears != (line.current_rent_owed > 0):
                in_arrears = not in_arrears
                transition = "entered" if in_arrears else "cleared"
                expected.append(
                    (
                        line.feed_id,
                        *rental_key,
                        line.exported_at,
                        line.current_rent_owed,
                        transition,
                    )
                )
    assert_same_rows(rentals.read_arrears_alerts(store).collect(), expected)


def test_new_tenants_get_stable_sequential_surrogate_keys(replay, store, data):
    store.write(TENANT.name, data.stored(TENANT))
    replay(FEED_TABLE, rentals.register_tenants)
    versions = (
        collect_tuples(store.read(TENANT.name, version), TENANT.key)
        for version in (1, 2, None)
    )
    initial, after_first_batch, final = versions
    assert (
        len(initial) < len(after_first_batch) < len(final)
        and final[: len(after_first_batch)] == after_first_batch
    )
    added = final[len(initial) :]
    assert [tenant[0] - initial[-1][0] for tenant in added] == list(
        range(1, len(added) + 1)
    )
    feed_tenants = set(
        collect_tuples(with_contacts(data.feed()).select(*TENANT_NATURAL_KEY))
    )
    assert_same_rows(
        (tenant[1:] for tenant in added),
        feed_tenants - {tenant[1:] for tenant in initial},
    )


def test_each_file_is_ingested_once_using_its_own_header(replay, store):
    replay(FILES_TABLE, files.ingest_files)
    content_counts = defaultdict(Counter)
    for _, delivery, kind, _, _, text in generate_edge_case_tables()[FILES_TABLE]:
        if kind in ("unit", "rent_roll"):
            content_counts[delivery, kind][text] += 1
    expected = []
    for key, texts in content_counts.items():
        csv_files = (
            io.StringIO(text.lstrip("\N{BYTE ORDER MARK}\n"), newline="")
            for text in texts
        )
        records = [record for file in csv_files for record in csv.DictReader(file)]
        unit_numbers = {record.get("unitNumber") for record in records} - {"", None}
        expected.append(
            (
                *key,
                len(texts),
                texts.total() - len(texts),
                len(records),
                len(unit_numbers),
            )
        )
    assert_same_rows(files.build_ingest_report(store).collect(), expected)


def test_late_file_can_move_delivery_ready_time_earlier(replay, store):
    replay(FILES_TABLE, files.track_deliveries)
    arrivals = defaultdict(lambda: defaultdict(list))
    for _, delivery, kind, _, received_at, _ in generate_edge_case_tables()[
        FILES_TABLE
    ]:
        arrivals[delivery][kind].append(received_at)
    expected = []
    for delivery, times_by_kind in arrivals.items():
        unit_times, rent_roll_times = times_by_kind["unit"], times_by_kind["rent_roll"]
        ready_at = (
            max(min(unit_times), min(rent_roll_times))
            if unit_times and rent_roll_times
            else None
        )
        late_count = (
            sum(timestamp > ready_at for timestamp in unit_times + rent_roll_times)
            if ready_at
            else 0
        )
        expected.append(
            (delivery, len(unit_times), len(rent_roll_times), ready_at, late_count)
        )
    assert_same_rows(files.DELIVERY_STATES.read(store).collect(), expected)


def test_tables_are_readable_before_any_data_arrives(spark, store, tmp_path):
    (tmp_path / "landing").mkdir()
    files.ingest_files(
        read_file_stream(spark, str(tmp_path / "landing")), store
    ).awaitTermination()
    rentals.alert_arrears(
        read_feed_stream(spark, str(tmp_path / "landing")), store
    ).awaitTermination()
    assert (
        files.build_ingest_report(store).isEmpty()
        and rentals.read_arrears_alerts(store).isEmpty()
    )


def test_checkpoint_that_does_not_match_store_is_rejected(spark, store, tmp_path):
    lines = generate_edge_case_tables()[FEED_TABLE]
    landing_dir = tmp_path / "landing"

    def ingest_batch(batch_number: int, target_store: Store) -> None:
        write_table(
            landing_dir / f"{batch_number}.parquet", FEED_TABLE, lines[batch_number::3]
        )
        rentals.upsert_rentals(
            read_feed_stream(spark, str(landing_dir)), target_store
        ).awaitTermination()

    ingest_batch(0, store)
    assert not list(tmp_path.glob("store/progress/*/state"))
    shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(CheckpointMismatchError):
        ingest_batch(1, Store(spark, str(tmp_path / "copy")))
    store.restore(1)
    with pytest.raises(StreamingQueryException, match="lacks batch 0"):
        ingest_batch(2, store)


@pytest.mark.parametrize("sought", [3, 12])
def test_small_batch_prunes_scan_of_large_history_table(
    spark, store, monkeypatch, sought
):
    monkeypatch.setattr("stowline.sources.store.CLUSTERED_ROW_GROUP_BYTES", 16_384)
    monkeypatch.setattr("stowline.sources.store.MAX_FOLDERS", 1)
    history = tables.HistoryTable("history", ("key",))
    with store.transaction() as txn:
        for offset in (0, 100_000):
            history.append(
                spark.range(offset, offset + 100_000).selectExpr(
                    "id % 100000 AS key", "id"
                ),
                txn,
            )
    matched_df = history.read(store, only=materialize(spark.range(sought).toDF("key")))
    assert collect_tuples(matched_df, "id") == [
        (key, offset + key) for offset in (0, 100_000) for key in range(sought)
    ]
    assert count_scanned_rows(matched_df) < 20_000


def test_tenants_added_by_another_job_are_matched_and_their_keys_not_reused(
    spark, store
):
    def register(name: str) -> list[tuple]:
        with store.transaction() as txn:
            tenants = spark.createDataFrame([(0, name, None, None, None)], TENANT.ddl)
            return collect_tuples(
                rentals.get_or_create_tenants(tenants, txn).select(TENANT.key)
            )

    store.create({TENANT.name: TENANT.ddl})
    assert register("Ada") == [(1,)]
    store.write(
        TENANT.name,
        spark.createDataFrame([(7, "Ben", None, None, None)], TENANT.ddl),
        "append",
    )
    assert (register("Ben"), register("Cy")) == ([(7,)], [(8,)])
