"""Streaming fault-tolerance tests: out-of-order batches, restart and compaction after each batch, and a crash."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aerolake import schemas
from aerolake.functions.regions import WORLD_REGIONS
from aerolake.plans.lake import Lake
from aerolake.plans.marts.store import ANOMALIES, REGION_TRAFFIC
from aerolake.plans.quality.fleet import audit_history
from aerolake.sources.dataset import Dataset, stream_files
from aerolake.streaming import queries
from aerolake.streaming.closed_hours import write_closed_hours
from aerolake.streaming.contact import ContactPeriods
from aerolake.streaming.current_marts import CurrentMarts
from aerolake.streaming.detail import DetailTables, FirstArrivals, LatestPositions
from aerolake.streaming.revised import AirlineDays, AirportHours, RegionWindows
from aerolake.streaming.schedule import Schedule
from tests.builders import airports, at, epoch_seconds, make_reports, naive_datetime
from tests.comparison import (
    assert_tables_equal,
    run_reference_query,
    collect_sorted_rows,
)

JOBS = {
    "detail": lambda lake, dataset: DetailTables(lake, dataset.regions),
    "first_arrivals": lambda lake, dataset: FirstArrivals(lake.spark, lake.root),
    "latest_positions": lambda lake, dataset: LatestPositions(lake.spark, lake.root),
    "airport_hours": lambda lake, dataset: AirportHours(
        lake.spark, lake.root, dataset.airports
    ),
    "airline_days": lambda lake, dataset: AirlineDays(
        lake.spark, lake.root, dataset.regions
    ),
    "region_windows": lambda lake, dataset: RegionWindows(
        lake.spark, lake.root, dataset.regions
    ),
    "current_marts": lambda lake, dataset: CurrentMarts(
        lake, lake.stream_folder("now"), dataset.airports, dataset.regions
    ),
    "contact_periods": lambda lake, dataset: ContactPeriods(lake.spark, lake.root),
}


class CrashingSchedule(Schedule):
    """Schedule that fails after a micro-batch finishes writing but before Spark commits it to the checkpoint."""

    def start_batches(self, stream, apply, *options):
        def apply_then_crash(batch_df, label):
            apply(batch_df, label)
            raise OSError("crash made by the test")

        return super().start_batches(stream, apply_then_crash, *options)


@pytest.fixture(scope="module")
def drained(spark, folders, tmp_path_factory):
    """Run each job on the edge-case reports in three out-of-order batches, replaying the second after a crash."""
    dataset = Dataset(spark, folders["odd"])
    states = pq.read_table(Path(folders["odd"]) / "flight_states.parquet")
    root = tmp_path_factory.mktemp("streams")

    def run_job(name: str):
        lake = Lake(spark, root / name)
        landing_dir = root / f"{name}-landing"
        landing_dir.mkdir()
        stream_df = stream_files(spark, landing_dir, schemas.STATE_SCHEMA)
        checkpoint_dir = f"{root}/{name}-progress"
        for batch_index in range(3):
            pq.write_table(
                states.take(list(range(batch_index, len(states), 3))),
                landing_dir / f"{batch_index}.parquet",
            )
            job = JOBS[name](lake, dataset)
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="crash made by the test"
                ):
                    job.start(
                        stream_df, CrashingSchedule(checkpoint_dir, compact_after=1)
                    ).awaitTermination()
            else:
                job.start(
                    stream_df, Schedule(checkpoint_dir, compact_after=1)
                ).awaitTermination()
        return JOBS[name](lake, dataset)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        ("detail", "streamed_detail_per_aircraft"),
        ("latest_positions", "stream_latest_positions"),
        ("airport_hours", "stream_airport_hourly"),
        ("airport_hours", "stream_late_data"),
        ("airline_days", "stream_airline_daily"),
        ("region_windows", "stream_region_sliding"),
        ("current_marts", "stream_current_marts"),
        ("contact_periods", "stream_lost_contact"),
    ],
)
def test_result_is_independent_of_batching_restarts_and_replays(
    drained, folders, job, definition
):
    expected = run_reference_query(definition, folders["odd"])
    assert_tables_equal(
        drained[job].result().read().select(*expected.schema.names), expected
    )


def test_streamed_history_has_no_gaps_or_overlaps(drained):
    audit_df = audit_history(drained["detail"].result().lake.history.read())
    assert set(collect_sorted_rows(audit_df, "sound", "redundant_count")) == {(True, 0)}
    assert max(collect_sorted_rows(audit_df, "versions")) > (1,)


def test_deduplication_emits_one_input_row_per_fact_key(spark, drained, folders):
    states_df = Dataset(spark, folders["odd"]).states
    for deduplicated_df in (
        drained["first_arrivals"].result().read(),
        queries.stream_dedup_states(spark, folders["odd"]),
    ):
        assert collect_sorted_rows(
            deduplicated_df, *schemas.FACT_KEY
        ) == collect_sorted_rows(states_df.select(*schemas.FACT_KEY).distinct())
        assert set(collect_sorted_rows(deduplicated_df)) <= set(
            collect_sorted_rows(states_df, *deduplicated_df.columns)
        )


def test_detail_stream_matches_reference_on_sample_data(spark, folders):
    actual_df = queries.stream_detail(spark, folders["sample"]).drop("versions")
    assert_tables_equal(
        actual_df,
        run_reference_query("streamed_detail_per_aircraft", folders["sample"]),
    )


def test_late_report_updates_only_affected_hour(spark, lake):
    job = AirportHours(spark, lake.root, airports(spark, HUB=(52, 30)))
    job.apply(
        make_reports(
            spark,
            {},
            {"time_position": epoch_seconds("09:10"), "ingestion_ts": at("09:11")},
        ),
        "first",
    )
    job.apply(
        make_reports(
            spark, {"icao24": "late", "time_position": epoch_seconds("09:20")}
        ),
        "second",
    )
    updated_df = job.table.read([job.table.last()])
    assert collect_sorted_rows(
        updated_df, "hour", "unique_aircraft", "late_aircraft"
    ) == [(naive_datetime("09:00"), 2, 1)]


def test_out_of_order_report_merges_contact_periods_across_month_boundary(spark, lake):
    job = ContactPeriods(spark, lake.root)
    january_date = "2024-01-31"
    job.apply(
        make_reports(
            spark,
            {"ingestion_ts": at("23:45", january_date)},
            {"ingestion_ts": at("00:15")},
        ),
        "first",
    )
    assert collect_sorted_rows(job.read(), "lost") == [(False,), (True,)]
    job.apply(make_reports(spark, {"ingestion_ts": at("00:00")}), "second")
    job.table.compact()
    assert collect_sorted_rows(job.read()) == [
        (
            "a00001",
            naive_datetime("23:45", january_date),
            naive_datetime("00:15"),
            3,
            False,
        )
    ]


def test_refresh_with_same_timestamp_replaces_previous_even_after_compaction(
    spark, lake
):
    job = CurrentMarts(lake, lake.stream_folder("now"), airports(spark), WORLD_REGIONS)
    earlier_report = {"time_position": epoch_seconds("11:54")}
    job.apply(
        make_reports(
            spark, {"baro_altitude": 100.0}, earlier_report | {"baro_altitude": 100.0}
        ),
        "first",
    )
    assert lake.marts[ANOMALIES].compact()
    job.apply(
        make_reports(spark, {"latitude": None}, earlier_report, first_seq=3),
        "corrected",
    )
    assert collect_sorted_rows(job.read(), "seq", "low_altitude") == [(3, False)]
    assert (
        collect_sorted_rows(lake.marts[ANOMALIES].newest()) == []
        and lake.marts[ANOMALIES].compact()
    )
    assert collect_sorted_rows(
        lake.marts[REGION_TRAFFIC].newest(), "region", "updated_at"
    ) == [("Other", naive_datetime("11:55:05"))]
    assert collect_sorted_rows(lake.marts[ANOMALIES].newest()) == []


def test_closed_hour_is_final_and_its_state_is_evicted(spark, lake):
    output_dir = lake.stream_folder("closed")
    airports_df = airports(spark, HUB=(52, 30))

    def process_reports(*reports: tuple[str, str, str | None]):
        rows = (
            {
                "icao24": icao24,
                "time_position": epoch_seconds(event_time),
                "ingestion_ts": ingestion_time and at(ingestion_time),
            }
            for icao24, event_time, ingestion_time in reports
        )
        lake.staging.append(make_reports(spark, *rows))
        query = write_closed_hours(
            lake.staging.read_stream(), airports_df, output_dir, lake.schedule("closed")
        )
        query.awaitTermination()
        return query.recentProgress

    first_progress = process_reports(
        ("a", "09:30", "09:30"),
        ("b", "10:05", "10:05"),
        ("ahead", "23:00", "10:05"),
        ("c", "11:40", None),
    )
    process_reports(
        ("late but in time", "09:59", "10:14"),
        ("undated", "09:10", None),
        ("b", "10:20", "10:20"),
    )
    last_progress = process_reports(
        ("too late", "09:40", "10:21"), ("c", "11:30", "11:30")
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "hour", "unique_aircraft"
    ) == [(naive_datetime("09:00"), 3), (naive_datetime("10:00"), 1)]
    assert (
        sum(operator.numRowsTotal for operator in last_progress[-1].stateOperators) == 1
    )
    assert [
        tuple(progress[0].observedMetrics["left_out"])
        for progress in (first_progress, last_progress)
    ] == [(1, 0), (0, 1)]
