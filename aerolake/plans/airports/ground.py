"""Aircraft turnaround times and airport ground occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    timestamp_seconds,
)

from aerolake.functions.clock import event_date
from aerolake.operators.quantiles import exact_quantiles
from aerolake.operators.ranking import latest_per_key
from aerolake.operators.sequences import time_block, with_previous
from aerolake.operators.spatial import CATCHMENT_KM, with_nearest_airport
from aerolake.plans.airports.network import detect_movements
from aerolake.plans.detail.facts import track_points
from aerolake.session import materialize, materialize_iteration

DAY_SECONDS = 24 * 3600

# Shorter stays indicate a touch-and-go or an incorrect on_ground flag.
MIN_TURNAROUND_SECONDS = 10 * 60


def find_ground_stays(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return landings whose next movement is a take-off from the same airport, with both times in epoch seconds."""
    # A single ground point yields a landing and a take-off in the same second, so sort the landing first.
    sort_key = 2 * col("time_position") + (~col("is_landing")).cast("int")
    movements_df = materialize(
        detect_movements(facts_df, airports_df).select(
            "icao24", "airport_iata", "time_position", "is_landing"
        )
    )
    lag_cols = ["airport_iata", "time_position", "is_landing"]
    return (
        with_previous(
            movements_df.withColumn("turn", sort_key),
            ["icao24"],
            "turn",
            time_block(),
            lag_cols,
        )
        .filter(
            "previous.is_landing AND NOT is_landing AND previous.airport_iata = airport_iata"
        )
        .selectExpr(
            "icao24",
            "airport_iata",
            "previous.time_position AS landed",
            "time_position AS took_off",
        )
    )


def compute_turnaround_times(stays_df: DataFrame) -> DataFrame:
    """Count ``turnarounds`` and ``touch_and_goes`` per airport, with the exact median and p90 turnaround time."""
    durations_df = materialize(
        stays_df.selectExpr("airport_iata", "took_off - landed AS seconds")
    )
    is_turnaround = col("seconds") >= MIN_TURNAROUND_SECONDS
    counts_df = durations_df.groupBy("airport_iata").agg(
        count_if(is_turnaround).alias("turnarounds"),
        count_if(~is_turnaround).alias("touch_and_goes"),
    )
    probabilities = {"median_seconds": 0.5, "p90_seconds": 0.9}
    quantiles_df = exact_quantiles(
        durations_df.filter(is_turnaround), ["airport_iata"], "seconds", probabilities
    )
    return counts_df.join(
        quantiles_df.select("airport_iata", *probabilities), "airport_iata", "left"
    )


def compute_daily_peak_occupancy(
    facts_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Return peak ground occupancy and when it was first reached, for each airport and date with an occupancy event.

    An aircraft is counted from the first to the last of its consecutive ground points at an airport. Parked aircraft
    stop transmitting, so one with no further reports is assumed to remain. ``confirmed_peak`` counts it only up to its
    last point.

    Deltas are pre-aggregated per second, so even a hub's daily running sum covers at most 86,400 rows, plus the
    opening balance carried over from earlier days.
    """
    metrics = ("present", "confirmed")
    day_keys = ["airport_iata", "midnight"]
    sums = [F.sum(name).alias(name) for name in metrics]
    midnight = (col("second") - pmod("second", lit(DAY_SECONDS))).alias("midnight")
    deltas_df = materialize_iteration(
        _compute_occupancy_deltas(facts_df, airports_df)
        .groupBy("airport_iata", midnight, "second")
        .agg(*sums)
    )

    airport_window = Window.partitionBy("airport_iata").orderBy("midnight")
    opening_balances = {
        name: F.sum(name).over(airport_window) - col(name) for name in metrics
    }
    opening_df = (
        deltas_df.groupBy(*day_keys)
        .agg(*sums)
        .withColumns({"second": col("midnight"), **opening_balances})
    )
    day_window = Window.partitionBy(*day_keys).orderBy("second")
    occupancy_df = deltas_df.unionByName(opening_df).withColumns(
        {name: F.sum(name).over(day_window) for name in metrics}
    )
    return occupancy_df.groupBy(
        "airport_iata", event_date("midnight").alias("date")
    ).agg(
        F.max("present").alias("peak_aircraft"),
        timestamp_seconds(min_by("second", struct(-col("present"), "second"))).alias(
            "peak_at"
        ),
        F.max("confirmed").alias("confirmed_peak"),
    )


def _compute_occupancy_deltas(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return the deltas to each airport's ``present`` and ``confirmed`` aircraft counts, timestamped by ``second``."""

    def build_delta(
        airport_col: str, second: Column, present: int, confirmed: int
    ) -> list[Column]:
        values = {
            "airport_iata": col(airport_col),
            "second": second,
            "present": present,
            "confirmed": confirmed,
        }
        return [lit(value).alias(name) for name, value in values.items()]

    # A timestamp of 0 comes from an unset clock and would make the aircraft appear parked for decades.
    valid_df = track_points(facts_df).filter("time_position <> 0")
    enriched_df = with_nearest_airport(
        valid_df, airports_df, CATCHMENT_KM, where=col("on_ground")
    )
    points_df = materialize_iteration(
        enriched_df.select("icao24", "time_position", "airport_iata")
    )
    time = col("time_position")
    lagged_df = with_previous(
        points_df, ["icao24"], "time_position", time_block(), ["airport_iata"]
    )
    arrival = struct(*build_delta("airport_iata", time, 1, 1))
    departure = struct(
        *build_delta("previous.airport_iata", col("previous.time_position") + 1, -1, -1)
    )
    transitions_df = lagged_df.filter(
        "airport_iata IS DISTINCT FROM previous.airport_iata"
    ).select(inline(array(arrival, departure)))
    last_seen_df = latest_per_key(points_df, ["icao24"], ["time_position"]).select(
        *build_delta("airport_iata", time + 1, 0, -1)
    )
    return transitions_df.unionByName(last_seen_df).dropna(subset="airport_iata")
