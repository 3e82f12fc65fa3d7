"""Tests for table storage: atomic batch writes, idempotent retries and compaction that is transparent to readers."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from aerolake import schemas
from aerolake.plans.detail.retention import expire_staging
from aerolake.plans.marts.store import AIRPORT_TRAFFIC, REGION_TRAFFIC
from aerolake.sources import batch_table, unique_table
from aerolake.sources.batch_table import BatchTable, Partitioning
from aerolake.sources.files import Folder
from aerolake.sources.staging import staging_partition_path
from aerolake.sources.watched_table import PENDING_DIR
from tests.builders import NOON, at, epoch_seconds, make_reports, naive_datetime, table
from tests.comparison import physical_plan, collect_sorted_rows

ID_SCHEMA = {"id": "bigint"}


@pytest.fixture
def numbers(spark, tmp_path):
    parity_partitioning = Partitioning(
        {"odd": "bigint"}, lambda: {"odd": col("id") % 2}
    )
    return BatchTable(spark, tmp_path / "odd, even", ID_SCHEMA, parity_partitioning)


def crash_before_publishing(monkeypatch, write_fn) -> None:
    """Run ``write_fn`` and make it fail after writing its data files but before committing the batch."""

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BatchTable, "_publish", fail_publish)
        write_fn()


def test_empty_append_to_new_table_commits_no_batch(spark, numbers):
    assert numbers.append(spark.range(0)) is None
    assert numbers.batches() == [] and collect_sorted_rows(numbers.read()) == []


def test_failed_writes_are_not_visible_to_readers(spark, numbers, monkeypatch):
    numbers.append(spark.range(2))
    with pytest.raises(PySparkException):
        numbers.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    crash_before_publishing(
        monkeypatch, lambda: numbers.append(spark.range(5, 7), "again")
    )
    assert collect_sorted_rows(numbers.read(), "id") == [(0,), (1,)]
    assert numbers.append(spark.range(5, 7), "again").rows == 2


def test_labelled_append_is_idempotent_and_records_progress(
    spark, numbers, monkeypatch
):
    monkeypatch.setattr(batch_table, "MARKERS_PER_FOLDER", 2)
    for batch_number in (7, 8, 8, 11, 7):
        numbers.append(
            spark.range(batch_number, batch_number + 1), f"source-{batch_number}"
        )
    assert collect_sorted_rows(numbers.read(), "id") == [(7,), (8,), (11,)]
    assert (numbers.progress("source"), numbers.progress("other")) == (11, 0)
    assert [batch.label for batch in numbers.batches(after=1)] == [
        "source-8",
        "source-11",
    ]
    with pytest.raises(ValueError, match="label"):
        numbers.append(spark.range(1), "../up")


def test_reader_sees_all_batches_from_concurrent_writers(spark, numbers, monkeypatch):
    original_create = Folder.create
    seen_batch_numbers = []

    def create_after_concurrent_append(folder, *args):
        monkeypatch.undo()
        seen_batch_numbers.append(numbers.append(spark.range(1)).number)
        original_create(folder, *args)

    monkeypatch.setattr(Folder, "create", create_after_concurrent_append)
    numbers.append(spark.range(5, 6))
    assert collect_sorted_rows(
        numbers.read(numbers.added_since(*seen_batch_numbers)), "id"
    ) == [(5,)]
    assert collect_sorted_rows(numbers.read(), "id") == [(0,), (5,)]


def test_read_raises_on_corrupt_file(spark, numbers):
    numbers.append(spark.range(4))
    next(Path(numbers.folder.location).rglob("part-*.parquet")).write_bytes(
        b"made-up damage"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        numbers.read().collect()


def test_compaction_rewrites_only_fragmented_partitions_and_is_skipped_by_incremental_reads(
    spark, numbers
):
    first_batch = numbers.append(spark.range(4))
    second_batch = numbers.append(spark.range(5, 6))
    assert numbers.compact().rows == 3
    assert numbers.superseded_folders() == [
        f"{first_batch.folder}/odd=1",
        second_batch.folder,
    ]
    assert collect_sorted_rows(numbers.read(), "id") == collect_sorted_rows(
        numbers.read(numbers.added_since(0)), "id"
    )
    assert collect_sorted_rows(numbers.read(), "id") == [(0,), (1,), (2,), (3,), (5,)]
    assert numbers.added_since(second_batch.number) == [] and numbers.compact() is None


def test_compacted_table_listing_cost_is_constant_as_history_grows(
    spark, numbers, monkeypatch
):
    monkeypatch.setattr(batch_table, "MARKERS_PER_FOLDER", 2)
    calls, call_counts = [], []
    for method_name in ("glob", "read"):
        monkeypatch.setattr(
            Folder,
            method_name,
            lambda *args, original=getattr(Folder, method_name): calls.append(args)
            or original(*args),
        )
    numbers.append(spark.range(2))
    for row_id in (3, 5, 7):
        numbers.append(spark.range(row_id, row_id + 1))
        numbers.compact()
        calls.clear()
        assert numbers.read().count() == (row_id + 3) // 2
        call_counts.append(len(calls))
    assert len(set(call_counts)) == 1


def test_batch_appended_during_compaction_stays_visible(spark, numbers, monkeypatch):
    original_publish = BatchTable._publish

    def publish_after_concurrent_append(target_table, batch):
        monkeypatch.undo()
        numbers.append(spark.range(4, 5))
        return original_publish(target_table, batch)

    for start in (0, 2):
        numbers.append(spark.range(start, start + 2))
    monkeypatch.setattr(BatchTable, "_publish", publish_after_concurrent_append)
    numbers.compact()
    assert collect_sorted_rows(numbers.read(), "id") == [
        (row_id,) for row_id in range(5)
    ]


def test_stream_reads_committed_batches_exactly_once_despite_writer_crashes(
    spark, lake, monkeypatch
):
    crash_before_publishing(
        monkeypatch, lambda: lake.staging.append(make_reports(spark, {}))
    )
    lake.staging.append(make_reports(spark, {}))
    with monkeypatch.context() as post_commit_rename_patch, pytest.raises(TypeError):
        post_commit_rename_patch.setattr(Folder, "rename", None)
        lake.staging.append(make_reports(spark, {}, first_seq=2), "again")
    lake.staging.append(make_reports(spark, {}, first_seq=2), "again")

    streamed_rows = []
    stream_df = lake.staging.read_stream()
    schedule = lake.schedule("test")
    schedule.start_batches(
        stream_df,
        lambda batch_df, _: streamed_rows.extend(collect_sorted_rows(batch_df, "seq")),
    ).awaitTermination()
    assert (
        streamed_rows == collect_sorted_rows(lake.staging.read(), "seq") == [(1,), (2,)]
    )


def test_partially_moved_batch_is_recovered_on_next_read(spark, lake):
    batch = lake.staging.append(make_reports(spark, {}, {"ingestion_ts": at("09:00")}))
    partition_path = "year=2024/month=02/day=01/hour=09"
    lake.staging.folder.rename(
        f"{batch.folder}/{partition_path}",
        f"{PENDING_DIR}/batch={batch.id}/{partition_path}",
    )
    assert collect_sorted_rows(lake.staging.read(), "seq") == [(1,), (2,)]


def test_labelled_append_stays_idempotent_after_superseded_folder_is_removed(
    spark, lake
):
    first_batch = lake.staging.append(make_reports(spark, {}), "once")
    lake.staging.compact()
    lake.staging.folder.rename(first_batch.folder, "_archived")
    assert (
        lake.staging.append(make_reports(spark, {}), "once") == first_batch
        and lake.staging.read().count() == 1
    )


def test_mart_returns_latest_row_per_key_and_retains_keys_from_earlier_runs(
    spark, lake
):
    def append_run(run_time: str, **counts: int):
        rows = [
            (region, count, at(run_time), at(run_time))
            for region, count in counts.items()
        ]
        lake.marts[REGION_TRAFFIC].append(table(spark, REGION_TRAFFIC.columns, rows))

    append_run("12:00", Europe=3)
    append_run("11:55", Europe=1, Asia=2)
    append_run("12:00", Europe=4)
    assert collect_sorted_rows(
        lake.marts[REGION_TRAFFIC].newest(), "region", "aircraft_count"
    ) == [("Asia", 2), ("Europe", 4)]
    assert collect_sorted_rows(
        lake.marts.newest_run(REGION_TRAFFIC), "region", "aircraft_count"
    ) == [("Europe", 4)]
    assert (
        lake.marts[REGION_TRAFFIC].compact().rows
        == lake.marts[REGION_TRAFFIC].read().count()
        == 2
    )


def test_mart_compaction_skips_months_without_stale_rows_and_is_crash_safe(
    spark, lake, monkeypatch
):
    mart = lake.marts[AIRPORT_TRAFFIC]
    january_hour = at("23:00", "2024-01-31")
    mart.append(
        table(
            spark,
            AIRPORT_TRAFFIC.columns,
            [("HUB", "", january_hour, 1, NOON), ("HUB", "", NOON, 2, NOON)],
        )
    )
    mart.append(table(spark, AIRPORT_TRAFFIC.columns, [("HUB", "", NOON, 3, NOON)]))
    expected = collect_sorted_rows(mart.newest())

    crash_before_publishing(monkeypatch, mart.compact)
    assert collect_sorted_rows(mart.newest()) == expected and mart.read().count() == 3
    assert list(mart.partition_folders([mart.compact()])) == ["month=202402"]
    assert (
        collect_sorted_rows(mart.newest())
        == expected
        == collect_sorted_rows(mart.read(), *AIRPORT_TRAFFIC.columns)
    )
    assert mart.compact() is None


def test_insert_new_preserves_existing_facts_and_is_idempotent(spark, lake):
    lake.facts.insert_new(
        make_reports(spark, {"velocity": 1.0}, {"time_position": None})
    )
    incoming_df = make_reports(
        spark,
        {"velocity": 2.0},
        {"time_position": None},
        {"icao24": "A00001"},
        first_seq=11,
    )
    assert lake.facts.insert_new(incoming_df).rows == 1
    assert lake.facts.insert_new(incoming_df) is None
    assert collect_sorted_rows(lake.facts.read(), "seq", "velocity") == [
        (1, 1.0),
        (2, 220.0),
        (13, 220.0),
    ]


def test_fact_reads_prune_partitions_by_day(spark, lake):
    old_report = {
        "time_position": epoch_seconds("09:00", "2023-05-01"),
        "ingestion_ts": at("09:00", "2023-05-01"),
    }
    lake.facts.append(make_reports(spark, old_report, {}))
    recent_df = lake.facts.ingested_since(at("11:00"))
    assert len(recent_df.inputFiles()) == 1 and collect_sorted_rows(
        recent_df, "seq"
    ) == [(2,)]
    assert len(lake.facts.around(make_reports(spark, old_report)).inputFiles()) == 1


@pytest.mark.parametrize("max_ranges", [64, 2])
def test_insert_new_reads_only_affected_minutes_and_deduplicates_edge_case_times(
    spark, lake, monkeypatch, max_ranges
):
    monkeypatch.setattr(unique_table, "MAX_TIME_RANGES", max_ranges)
    event_times = [
        None,
        -1,
        0,
        epoch_seconds("03:00:59"),
        epoch_seconds("11:55"),
        epoch_seconds("11:55") * 1000,
        -(2**63),
    ]
    batch_df = make_reports(
        spark, *({"time_position": event_time} for event_time in event_times)
    )
    lake.facts.insert_new(
        make_reports(spark, {"time_position": epoch_seconds("13:00")}, first_seq=99)
    )
    assert (
        lake.facts.insert_new(batch_df).rows == len(event_times)
        and lake.facts.insert_new(batch_df) is None
    )
    in_range_df = lake.facts.around(batch_df)
    assert in_range_df.count() == len(
        event_times
    ) and "GreaterThanOrEqual(time_position" in physical_plan(in_range_df)


def test_expire_staging_removes_only_loaded_reports_past_retention_and_is_crash_safe(
    spark, lake, monkeypatch
):
    def make_row(ingestion_time: str, **overrides) -> dict:
        return {"ingestion_ts": at(ingestion_time, "2024-01-30")} | overrides

    expired_rows = [
        make_row("09:00"),
        make_row("11:59:59"),
        make_row("11:00", time_position=None),
    ]
    retained_rows = [
        make_row("11:30", icao24="A00001"),
        make_row("10:00", icao24="new"),
        make_row("12:00"),
        {"ingestion_ts": None},
    ]
    lake.facts.append(make_reports(spark, {}, {}, {"time_position": None}))
    lake.staging.append(make_reports(spark, *expired_rows, *retained_rows))
    crash_before_publishing(monkeypatch, lambda: expire_staging(lake, NOON))
    assert lake.staging.read().count() == 7

    assert expire_staging(lake, NOON) == 3 and expire_staging(lake, NOON) == 0
    assert collect_sorted_rows(lake.staging.read(), "seq") == [(4,), (5,), (6,), (7,)]
    assert [folder[-7:] for folder in lake.staging.superseded_folders()] == [
        "hour=09",
        "hour=11",
    ]
    assert lake.staging.added_since(1) == []


def test_staging_compaction_removes_only_duplicates_and_is_crash_safe(
    spark, lake, monkeypatch
):
    reports_df = make_reports(
        spark, {}, {}, {"ingestion_ts": at("09:00")}, {"ingestion_ts": None}
    )
    for _ in range(3):
        lake.staging.append(reports_df)
    crash_before_publishing(monkeypatch, lake.staging.compact)
    assert lake.staging.read().count() == 12

    lake.staging.compact()
    assert collect_sorted_rows(
        lake.staging.read(), *schemas.STATE_SCHEMA
    ) == collect_sorted_rows(reports_df)
    assert collect_sorted_rows(lake.staging.inventory()) == [
        (None, 1, 1, 1),
        (naive_datetime("09:00"), 1, 1, 1),
        (naive_datetime("11:00"), 2, 1, 1),
    ]
    assert collect_sorted_rows(
        lake.staging.read().filter("seq = 3").select(staging_partition_path())
    ) == [("year=2024/month=02/day=01/hour=09",)]
    assert lake.staging.compact() is None


def test_empty_staging_has_an_empty_inventory(lake):
    assert collect_sorted_rows(lake.staging.inventory()) == []
