"""Missed approach (go-around) detection and outcome classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
    timestamp_seconds,
    when,
)

from aerolake.functions.clock import event_hour
from aerolake.operators.sequences import blocks_within, time_block
from aerolake.operators.spatial import with_nearest_airport
from aerolake.plans.airports.network import LEG_KEY, extract_flights_and_landings

# Maximum distance from the airport and maximum ground speed (m/s) at a go-around's lowest point.
MAX_RUNWAY_KM = 5.0
MAX_APPROACH_SPEED = 120.0

# A dip is a descent followed by a climb, each of at least MIN_DIP_METRES within DIP_SECONDS.
MIN_DIP_METRES = 150.0
DIP_SECONDS = 180

# Vertical speeds above this threshold (m/s) indicate a bad altitude reading.
MAX_VERTICAL_SPEED = 25.0


def detect_go_arounds(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return one row per go-around, at its lowest point, with the go-around count for that airport and hour.

    ``outcome`` is ``landed`` if the flight ended at the same airport, ``diverted`` if it ended at another, and
    ``unknown`` if no landing was observed at a known airport. ``lost_seconds`` is the time until that landing.
    Touch-and-goes are not counted because ground contact ends a flight. The shared address is excluded because it does
    not represent a single aircraft's track.
    """
    airborne_df, landings_df = extract_flights_and_landings(
        facts_df, airports_df, "baro_altitude", "velocity"
    )
    slow_dips_df = _find_altitude_dips(
        airborne_df.dropna(subset="baro_altitude")
    ).filter(coalesce("velocity", lit(0)) <= MAX_APPROACH_SPEED)
    go_arounds_df = with_nearest_airport(
        slow_dips_df, airports_df, MAX_RUNWAY_KM
    ).dropna(subset="airport_iata")
    arrivals_df = landings_df.select(
        *LEG_KEY,
        col("airport_iata").alias("landing_iata"),
        col("time_position").alias("landed"),
    )
    is_same_airport = col("landing_iata") == col("airport_iata")

    # Hourly runway capacity bounds the size of each window partition.
    airport_hour_window = Window.partitionBy("airport_iata", event_hour())
    return go_arounds_df.join(arrivals_df.hint("merge"), LEG_KEY, "left").select(
        "icao24",
        timestamp_seconds("time_position").alias("lowest_at"),
        "airport_iata",
        event_hour().alias("hour"),
        col("baro_altitude").alias("lowest_altitude"),
        when(is_same_airport, "landed")
        .when(~is_same_airport, "diverted")
        .otherwise("unknown")
        .alias("outcome"),
        "landing_iata",
        (col("landed") - col("time_position")).alias("lost_seconds"),
        count("*").over(airport_hour_window).alias("hour_go_arounds"),
    )


def _find_altitude_dips(track_df: DataFrame) -> DataFrame:
    """Return the local altitude minima where a descent turns into a climb, breaking ties by earliest time.

    Flights are partitioned into time blocks padded by three minutes on each side, and each point is compared with at
    most 360 others. A single altitude outlier cannot produce a dip: a low one fails the vertical speed check against
    its neighbours, and a high one is insufficient because each side requires two higher points.
    """
    time = col("time_position")
    altitude = col("baro_altitude")
    block_window = Window.partitionBy(*LEG_KEY, "block").orderBy(time)
    collected_points = collect_list(struct(time, altitude))

    def has_valid_rise(points: Column, neighbour: Column) -> Column:
        higher_points = F.filter(
            points, lambda point: point["baro_altitude"] >= altitude + MIN_DIP_METRES
        )
        max_altitude_change = (
            F.abs(neighbour["time_position"] - time) * MAX_VERTICAL_SPEED
        )
        return (size(higher_points) >= 2) & (
            neighbour["baro_altitude"] <= altitude + max_altitude_change
        )

    before, after = col("before"), col("after")
    return (
        track_df.withColumn("block", explode(blocks_within(DIP_SECONDS, DIP_SECONDS)))
        .withColumn(
            "before", collected_points.over(block_window.rangeBetween(-DIP_SECONDS, -1))
        )
        .withColumn(
            "after", collected_points.over(block_window.rangeBetween(1, DIP_SECONDS))
        )
        .filter(col("block") == time_block())
        .filter(
            (altitude < array_min(before["baro_altitude"]))
            & (altitude <= array_min(after["baro_altitude"]))
        )
        .filter(
            has_valid_rise(before, array_max(before))
            & has_valid_rise(after, array_min(after))
        )
        .select(*track_df.columns)
    )
