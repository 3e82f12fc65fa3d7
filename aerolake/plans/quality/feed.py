"""Completeness and latency checks for staged reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from aerolake.functions import clock, text
from aerolake.functions.clock import MICROSECOND, RECENT_WINDOW, REFRESH_INTERVAL
from aerolake.functions.geo import has_position
from aerolake.functions.regions import Regions, classify_region
from aerolake.operators.quantiles import count_values, quantiles_from_counts
from aerolake.operators.sequences import with_previous
from aerolake.schemas import FACT_KEY


def compute_staging_quality(states: DataFrame) -> DataFrame:
    """Count rows per ingestion hour for each data quality issue that excludes a report from at least one mart."""
    issue_conditions = {
        "bad_address": ~text.is_valid_address().eqNullSafe(True),
        "no_time": col("time_position").isNull(),
        "bad_time": ~clock.has_event_time(),
        "future_time": clock.event_time() > col("ingestion_ts"),
        "no_position": ~has_position(),
        "no_altitude": col("baro_altitude").isNull(),
        "no_velocity": col("velocity").isNull(),
        "no_callsign": coalesce(text.clean_callsign(), lit("")) == "",
        "no_airline": text.airline_code() == "",
    }
    counts = (
        count_if(condition).alias(name) for name, condition in issue_conditions.items()
    )
    return states.groupBy(clock.ingestion_hour()).agg(
        count("*").alias("row_count"), *counts
    )


def compute_ingestion_lag(
    states: DataFrame, late_threshold: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Compute hourly lag statistics, in seconds from event time to first ingestion, for sizing stream watermarks."""
    first_arrivals = (
        states.filter(clock.has_event_time() & col("ingestion_ts").isNotNull())
        .groupBy(*FACT_KEY)
        .agg(F.min("ingestion_ts").alias("ingestion_ts"))
        .select(
            clock.ingestion_hour(),
            (unix_seconds("ingestion_ts") - col("time_position")).alias("lag"),
        )
    )
    lag_counts = count_values(first_arrivals, ["ingestion_hour"], "lag")
    late_count = when(
        col("value") > late_threshold.total_seconds(), col("copies")
    ).otherwise(0)
    hourly_stats = lag_counts.groupBy("ingestion_hour").agg(
        F.sum("copies").alias("positions"),
        F.sum(late_count).alias("late_positions"),
        F.max("value").alias("max_lag"),
    )
    probabilities = {"p50_lag": 0.5, "p95_lag": 0.95}
    quantiles = quantiles_from_counts(
        lag_counts, ["ingestion_hour"], probabilities
    ).select("ingestion_hour", *probabilities)
    return hourly_stats.join(quantiles, "ingestion_hour")


def detect_feed_outages(states: DataFrame) -> DataFrame:
    """Return ingestion gaps longer than one refresh interval, with the number of scheduled runs in each gap.

    Such a gap cannot fit within one interval, so only the first and last poll of each interval need to be sorted.
    """
    intervals = (
        states.dropna(subset="ingestion_ts")
        .groupBy(clock.floor_time("ingestion_ts", REFRESH_INTERVAL))
        .agg(
            F.min("ingestion_ts").alias("first_after"),
            F.max("ingestion_ts").alias("last_before"),
        )
    )
    interval_pairs = with_previous(
        intervals, [], "first_after", clock.date_of("first_after"), ["last_before"]
    )
    interval_micros = REFRESH_INTERVAL // MICROSECOND
    gap_micros = unix_micros("first_after") - unix_micros("last_before")
    run_before = clock.floor_time("last_before", REFRESH_INTERVAL)
    run_after = clock.first_refresh_time("first_after")
    idle_runs = (
        (unix_micros(run_after) - unix_micros(run_before)) / interval_micros
    ).cast("bigint") - 1
    return (
        interval_pairs.select("previous.last_before", "first_after")
        .filter(gap_micros > interval_micros)
        .withColumns({"gap_seconds": gap_micros / 1e6, "idle_runs": idle_runs})
    )


def detect_position_blackouts(
    states: DataFrame, regions: Regions, min_aircraft: int = 3
) -> DataFrame:
    """Count aircraft with new reports per run and region, and how many of them reported no position.

    The marts classify aircraft without a position as ``Other``, which hides receiver failures and GNSS jamming. Here
    they keep their last known region, regardless of its age (see ``oldest_fix``). A ``blackout`` is flagged when they
    number at least ``min_aircraft`` and form the majority. Aircraft with no known position have a null region and
    never trigger a blackout. Each window partition has one row per run for an address, so at most 288 rows per day.
    """
    position_fix = when(
        has_position(),
        struct("ingestion_ts", "seq", classify_region(regions).alias("region")),
    )
    by_aircraft_run = states.dropna(subset="ingestion_ts").groupBy(
        "icao24", clock.first_refresh_time().alias("run_at")
    )
    unlocated = col("unlocated")
    is_blackout = (
        col("region").isNotNull()
        & (unlocated >= min_aircraft)
        & (2 * unlocated > col("aircraft"))
    )
    return (
        by_aircraft_run.agg(F.max(position_fix).alias("fix"))
        .withColumn(
            "last_fix",
            F.max("fix").over(Window.partitionBy("icao24").orderBy("run_at")),
        )
        .groupBy("run_at", "last_fix.region")
        .agg(
            count("*").alias("aircraft"),
            count_if(col("fix").isNull()).alias("unlocated"),
            F.min("last_fix.ingestion_ts").alias("oldest_fix"),
        )
        .withColumn("blackout", is_blackout)
    )


def find_frequent_values(
    states: DataFrame,
    columns: Sequence[str] = ("icao24", "callsign", "origin_country"),
    support_denominator: int = 500,
) -> DataFrame:
    """Return the values of each column that occur in at least ``1 / support_denominator`` of all rows.

    Counts are exact. Partial aggregation keeps the shuffle proportional to the fleet size, so an approximate sketch
    would save little.
    """
    total_rows = states.count()
    return (
        states.unpivot([], list(columns), "field", "value")
        .dropna()
        .groupBy("field", "value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") * support_denominator >= total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
