"""Detect emergencies declared through transponder squawk codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lit,
    map_from_arrays,
    struct,
    timestamp_seconds,
    when,
)

from aerolake.functions.clock import has_event_time
from aerolake.functions.geo import has_position
from aerolake.plans.tracks.flights import MAX_GAP_SECONDS

# Squawk codes reserved for emergencies worldwide.
EMERGENCY_SQUAWK_CODES = {"7500": "hijack", "7600": "radio_failure", "7700": "general"}


def detect_emergency_episodes(states: DataFrame) -> DataFrame:
    """Sessionize emergency reports into episodes per aircraft and squawk code, splitting on gaps over 15 minutes.

    Each report counts once, at its last contact time, even without a position. Each episode is one row with its first
    reported callsign and last reported position. A 15-minute bucket cannot span two episodes, so reports are
    pre-aggregated by bucket. This limits each window partition to 96 rows per day, even for a shared address.
    """
    report_time = coalesce(
        *(
            when(has_event_time(name), col(name))
            for name in ("last_contact", "time_position")
        )
    )
    emergency_states = (
        states.filter(col("squawk").isin(*EMERGENCY_SQUAWK_CODES))
        .withColumn("time", report_time)
        .dropna(subset="time")
    )
    reports = emergency_states.select(
        "seq",
        "icao24",
        "squawk",
        col("time").alias("started"),
        col("time").alias("ended"),
        lit(1).alias("reports"),
        when(col("callsign") != "", struct("time", "seq", "callsign")).alias("named"),
        when(has_position(), struct("time", "seq", "latitude", "longitude")).alias(
            "located"
        ),
    )
    agg_funcs = {
        "started": F.min,
        "ended": F.max,
        "reports": F.sum,
        "named": F.min,
        "located": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    time_buckets = (
        reports.distinct()
        .groupBy("icao24", "squawk", floor(col("started") / MAX_GAP_SECONDS))
        .agg(*agg_exprs)
    )

    window = Window.partitionBy("icao24", "squawk").orderBy("started")
    emergency_types = map_from_arrays(
        lit(list(EMERGENCY_SQUAWK_CODES)), lit(list(EMERGENCY_SQUAWK_CODES.values()))
    )
    return (
        time_buckets.withColumn("silence", col("started") - lag("ended").over(window))
        .withColumn("episode", count_if(col("silence") > MAX_GAP_SECONDS).over(window))
        .groupBy("icao24", "squawk", "episode")
        .agg(*agg_exprs)
        .select(
            "icao24",
            "squawk",
            emergency_types[col("squawk")].alias("emergency"),
            timestamp_seconds("started").alias("started_at"),
            timestamp_seconds("ended").alias("ended_at"),
            "reports",
            "named.callsign",
            "located.latitude",
            "located.longitude",
        )
    )
