"""Entry points that run each stream over all available input in a data directory, writing to a new scratch location."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake.plans.lake import Lake
from aerolake.schemas import to_ddl
from aerolake.session import new_scratch_path
from aerolake.sources.dataset import Dataset
from aerolake.streaming.closed_hours import CLOSED_HOUR_SCHEMA, write_closed_hours
from aerolake.streaming.contact import ContactPeriods
from aerolake.streaming.current_marts import CurrentMarts
from aerolake.streaming.detail import DetailTables, FirstArrivals, LatestPositions
from aerolake.streaming.ingest import ALERT_SCHEMA, alert_on_low_altitude
from aerolake.streaming.revised import AirlineDays, AirportHours, RegionWindows
from aerolake.streaming.schedule import Schedule


class ReportStream(Protocol):
    """A streaming job that consumes staged reports and maintains a result."""

    def start(self, reports: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the current result."""


def stream_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fact table and aircraft history, and return a per-aircraft summary of both."""
    dataset = Dataset(spark, data_dir)
    return _process_backlog_and_read(
        DetailTables(Lake.scratch(spark), dataset.regions), dataset
    )


def stream_dedup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate aircraft positions, keeping the first record to arrive."""
    return _process_backlog_and_read(
        FirstArrivals(spark, new_scratch_path(spark, "first-arrivals")),
        Dataset(spark, data_dir),
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each aircraft."""
    return _process_backlog_and_read(
        LatestPositions(spark, new_scratch_path(spark, "latest-positions")),
        Dataset(spark, data_dir),
    )


def stream_airport_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft near each airport per event hour."""
    return _compute_airport_hours(Dataset(spark, data_dir)).drop(
        "late_aircraft", "settled_at"
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly airport counts, with the number of aircraft added by late data and when each count last changed."""
    return _compute_airport_hours(Dataset(spark, data_dir)).drop("airport_name")


def stream_airline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-day metrics per airline and event date."""
    dataset = Dataset(spark, data_dir)
    return _process_backlog_and_read(
        AirlineDays(spark, new_scratch_path(spark, "airline-days"), dataset.regions),
        dataset,
    )


def stream_region_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft per region in sliding 15-minute windows."""
    dataset = Dataset(spark, data_dir)
    return _process_backlog_and_read(
        RegionWindows(
            spark, new_scratch_path(spark, "region-windows"), dataset.regions
        ),
        dataset,
    )


def stream_current_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts covering the last 15 minutes after every batch, and return the aircraft in the final refresh."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    return _process_backlog_and_read(
        CurrentMarts(
            lake, lake.stream_folder("current-marts"), dataset.airports, dataset.regions
        ),
        dataset,
    )


def stream_lost_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when contact with each aircraft was established and lost."""
    return _process_backlog_and_read(
        ContactPeriods(spark, new_scratch_path(spark, "contact-periods")),
        Dataset(spark, data_dir),
    )


def stream_low_altitude_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-altitude alerts generated directly from the raw topic."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    output_path = lake.stream_folder("alerts")
    schedule = lake.schedule("alerts")
    alert_on_low_altitude(
        dataset.stream("state_messages"), dataset.airports, output_path, schedule
    ).awaitTermination()
    return spark.read.schema(to_ddl(ALERT_SCHEMA)).parquet(output_path)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final airport counts for closed hourly windows. Windows still accepting late data are not yet emitted."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    output_path = lake.stream_folder("closed-hours")
    schedule = lake.schedule("closed-hours")
    write_closed_hours(
        dataset.stream("flight_states"), dataset.airports, output_path, schedule
    ).awaitTermination()
    return spark.read.schema(to_ddl(CLOSED_HOUR_SCHEMA)).parquet(output_path)


def _compute_airport_hours(dataset: Dataset) -> DataFrame:
    return _process_backlog_and_read(
        AirportHours(
            dataset.spark,
            new_scratch_path(dataset.spark, "airport-hours"),
            dataset.airports,
        ),
        dataset,
    )


def _process_backlog_and_read(job: ReportStream, dataset: Dataset) -> DataFrame:
    job.start(
        dataset.stream("flight_states"),
        Schedule(new_scratch_path(dataset.spark, "progress")),
    ).awaitTermination()
    return job.read()
