"""Holding pattern detection for arriving flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lag,
    lit,
    pmod,
    struct,
    timestamp_seconds,
)

from aerolake.functions.clock import event_hour
from aerolake.operators.sequences import blocks_within, time_block
from aerolake.plans.airports.network import LEG_KEY, extract_flights_and_landings
from aerolake.plans.tracks.flights import km_between

# A loop is a return to nearly the same position within the time limit, after an almost full turn in one direction.
MAX_LOOP_SECONDS = 10 * 60
MAX_LOOP_KM = 3.0
MIN_LOOP_DEGREES = 300


def detect_holding_patterns(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return one row per landing whose flight contained a loop, with its total holding time. Overlaps count once.

    ``hour_holds`` and ``hour_lost_seconds`` are totals for the landing's airport and hour. The shared address is
    excluded because it does not represent a single aircraft's track.
    """
    airborne_df, landings_df = extract_flights_and_landings(
        facts_df, airports_df, "true_track"
    )
    preceding_window = (
        Window.partitionBy(*LEG_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlap_seconds = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    loops_df = _find_loops(airborne_df.dropna(subset="true_track")).withColumn(
        "added", non_overlap_seconds
    )
    holds_df = loops_df.groupBy(*LEG_KEY).agg(
        timestamp_seconds(F.min("start")).alias("started_at"),
        timestamp_seconds(F.max("end")).alias("ended_at"),
        F.sum("added").alias("lost_seconds"),
    )

    # Hourly runway capacity bounds the size of each window partition.
    airport_hour_window = Window.partitionBy("airport_iata", "hour")
    return (
        landings_df.join(holds_df.hint("merge"), LEG_KEY)
        .withColumns(
            {"landed_at": timestamp_seconds("time_position"), "hour": event_hour()}
        )
        .select(
            "icao24",
            "landed_at",
            "airport_iata",
            "hour",
            "started_at",
            "ended_at",
            "lost_seconds",
        )
        .withColumn("hour_holds", count("*").over(airport_hour_window))
        .withColumn(
            "hour_lost_seconds", F.sum("lost_seconds").over(airport_hour_window)
        )
    )


def _find_loops(track_df: DataFrame) -> DataFrame:
    """Return the ``end`` time and earliest ``start`` time for each point that completes a loop.

    Flights are partitioned into time blocks, each including the last ten minutes of the previous block. Each point is
    compared with at most 600 earlier points, regardless of flight length.
    """
    time = col("time_position")
    total_turn = col("turned")
    block_window = Window.partitionBy(*LEG_KEY, "block").orderBy(time)
    course = floor(pmod("true_track", lit(360)))
    course_delta = coalesce(
        pmod(course - lag(course).over(block_window) + 180, lit(360)) - 180, lit(0)
    )
    point = struct(time, "latitude", "longitude", total_turn)

    def is_loop_start(start: Column) -> Column:
        return (F.abs(total_turn - start["turned"]) >= MIN_LOOP_DEGREES) & (
            km_between(start, point) <= MAX_LOOP_KM
        )

    return (
        track_df.withColumn("block", explode(blocks_within(0, MAX_LOOP_SECONDS)))
        .withColumn("turn", course_delta)
        .withColumn("turned", F.sum("turn").over(block_window))
        .withColumn(
            "recent",
            collect_list(point).over(block_window.rangeBetween(-MAX_LOOP_SECONDS, -1)),
        )
        .filter(col("block") == time_block())
        .select(
            *LEG_KEY,
            array_min(F.filter("recent", is_loop_start))["time_position"].alias(
                "start"
            ),
            time.alias("end"),
        )
        .dropna(subset="start")
    )
