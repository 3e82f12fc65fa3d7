"""Finalized hourly aircraft counts per airport, computed from an unbounded stream with bounded state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions import clock
from aerolake.operators.spatial import join_nearby_airports
from aerolake.plans.detail.facts import track_points
from aerolake.streaming.schedule import Schedule

ALLOWED_LATENESS = timedelta(minutes=15)

# How far a transponder's clock may run ahead of the poller's.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=1)

CLOSED_HOUR_SCHEMA = {
    "airport_iata": "string",
    "airport_name": "string",
    "hour": "timestamp",
    "unique_aircraft": "bigint",
}


def aggregate_closed_hours(
    reports_df: DataFrame,
    airports_df: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count distinct aircraft per airport and event hour, emitting each row ``lateness`` after its window ends.

    A report counts if it was polled before that cutoff and arrives before the window closes. One with no ingestion time
    counts while its window is open, but does not advance the watermark. Reports dated after their ingestion time are
    dropped, since one could advance the watermark by days. The ``left_out`` observed metrics count drops by reason.

    State is one row per open window, airport and aircraft, and is evicted when the window closes. For counts that
    include all late data, see :class:`revised.AirportHours`.
    """
    polled_at = col("ingestion_ts")
    points_df = track_points(reports_df).withColumn("event_time", clock.event_time())
    points_df = points_df.select(
        "icao24", "latitude", "longitude", "time_position", "event_time", "ingestion_ts"
    )
    is_future = col("event_time") > polled_at + CLOCK_SKEW_TOLERANCE
    is_late = polled_at >= clock.event_hour() + (clock.HOUR + lateness)
    on_time_df = (
        points_df.observe(
            "left_out",
            count_if(is_future).alias("dated_ahead"),
            count_if(is_late).alias("too_late"),
        )
        .filter(~is_future & ~is_late)
        .withWatermark(
            "event_time", f"{(lateness + CLOCK_SKEW_TOLERANCE).total_seconds()} seconds"
        )
        .union(points_df.filter(polled_at.isNull()))
    )
    key_cols = ("airport_iata", "airport_name")
    aircraft_df = (
        join_nearby_airports(on_time_df, airports_df)
        .groupBy(window("event_time", "1 hour"), *key_cols, "icao24")
        .count()
    )
    counts_df = aircraft_df.groupBy("window", *key_cols).agg(
        count("icao24").alias("unique_aircraft")
    )
    return counts_df.withColumn("hour", col("window.start")).select(*CLOSED_HOUR_SCHEMA)


def write_closed_hours(
    reports_df: DataFrame,
    airports_df: DataFrame,
    path: str,
    schedule: Schedule,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append the output of :func:`aggregate_closed_hours` to ``path`` as Parquet, with exactly-once semantics."""
    return schedule.start(
        aggregate_closed_hours(reports_df, airports_df, lateness)
        .writeStream.format("parquet")
        .option("path", path)
    )
