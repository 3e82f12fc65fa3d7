"""Track analytics. An aircraft's track is its facts that have an event time and a position, ordered by time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from aerolake.functions.clock import event_date
from aerolake.functions.geo import haversine_km, shorter_turn
from aerolake.functions.regions import Regions, classify_region
from aerolake.functions.text import SHARED_ADDRESS, airline_code
from aerolake.operators.sequences import Measure, Runs, time_block, with_previous
from aerolake.operators.simplify import simplify_runs
from aerolake.operators.spatial import CATCHMENT_KM, with_nearest_airport
from aerolake.plans.detail.facts import track_points
from aerolake.plans.marts.anomalies import is_low_altitude
from aerolake.session import materialize_iteration

# Maximum time between consecutive points for a track to count as continuous.
MAX_GAP_SECONDS = 15 * 60

# Plausible flying speeds in m/s. Slower aircraft are taxiing, and faster values are data errors.
MIN_FLYING_SPEED = 20.0
MAX_FLYING_SPEED = 500.0

# Below this distance, an impossible speed may be caused by coarse timestamp resolution alone.
MIN_JUMP_KM = 10.0


def steps(points: DataFrame, lag_columns: Sequence[str]) -> DataFrame:
    """Add the ``previous`` point's ``lag_columns`` and the elapsed ``seconds``, dropping each aircraft's first row."""
    lagged_df = with_previous(
        points, ["icao24"], "time_position", time_block(), lag_columns
    )
    seconds = col("time_position") - col("previous.time_position")
    return lagged_df.filter(col("previous").isNotNull()).withColumn("seconds", seconds)


def is_jump(earlier: Column, later: Column) -> Column:
    """Return whether two points imply an impossible speed. Each is a struct of time, latitude and longitude."""
    max_distance_km = (
        (later["time_position"] - earlier["time_position"]) * MAX_FLYING_SPEED / 1000
    )
    return km_between(earlier, later) > greatest(max_distance_km, lit(MIN_JUMP_KM))


def km_between(earlier: Column, later: Column) -> Column:
    """Return the haversine distance in km between two structs with latitude and longitude fields."""
    return haversine_km(
        earlier["latitude"], earlier["longitude"], later["latitude"], later["longitude"]
    )


def sessionize_flights(facts: DataFrame) -> Runs:
    """Sessionize tracks into flights: maximal runs of airborne points with no gap over ``MAX_GAP_SECONDS``."""
    return Runs(track_points(facts), ~col("on_ground"), MAX_GAP_SECONDS)


def summarize_flight_legs(facts: DataFrame) -> DataFrame:
    """Return one row per flight with start and end times, distance, maximum altitude and first non-empty callsign."""
    measures = {
        "max_altitude": Measure(F.max, col("baro_altitude")),
        "named": _first_callsign(),
    }
    return (
        sessionize_flights(facts)
        .summarize(measures, step_length=km_between)
        .select(
            "icao24",
            *_start_end_columns(),
            "points",
            col("length").alias("distance_km"),
            "max_altitude",
            "named.callsign",
        )
    )


def compute_fleet_utilization(facts: DataFrame) -> DataFrame:
    """Compute daily fleet utilization per airline. Each flight is attributed to its start date and first callsign.

    Position jumps are excluded from the distance. The shared address represents many aircraft, so its ``points`` are
    reported in a separate row per day, with a null airline and all other metrics null.
    """
    flights_df = sessionize_flights(facts).summarize(
        {"named": _first_callsign()},
        lambda *segment: when(is_jump(*segment), 0.0).otherwise(km_between(*segment)),
    )
    airline = when(
        col("icao24") != SHARED_ADDRESS, airline_code("named.callsign")
    ).alias("airline_code")
    daily_df = flights_df.groupBy(airline, event_date("run_start").alias("date")).agg(
        F.sum("points").alias("points"),
        count_distinct("icao24").alias("aircraft"),
        count("*").alias("flights"),
        (F.sum(col("run_end") - col("run_start")) / 3600).alias("airborne_hours"),
        F.sum("length").alias("distance_km"),
    )
    totals = {"flights": "flights", "hours": "airborne_hours", "km": "distance_km"}
    metrics = {name: col(name) for name in ("aircraft", *totals.values())}
    metrics |= {
        f"{unit}_per_aircraft": col(name) / col("aircraft")
        for unit, name in totals.items()
    }
    airline_metrics = {
        name: when(col("airline_code").isNotNull(), metric)
        for name, metric in metrics.items()
    }
    return daily_df.filter(~col("airline_code").eqNullSafe("")).withColumns(
        airline_metrics
    )


def resample_tracks(facts: DataFrame, interval_seconds: int = 60) -> DataFrame:
    """Resample each track at multiples of ``interval_seconds``, so aircraft can be compared at the same timestamp.

    A point that falls exactly on a tick is returned unchanged. Other ticks are interpolated between the surrounding
    points, unless those are separated by a long gap or a position jump, or belong to the shared address. This bounds
    the number of rows per step. ``step_seconds`` is the length of the interpolated interval, which indicates how
    reliable the position is, and is 0 for a measured position.
    """
    coordinate_columns = ["latitude", "longitude"]
    start_time = col("previous.time_position")
    end_time = col("time_position")
    is_continuous = (
        (end_time - start_time <= MAX_GAP_SECONDS)
        & ~is_jump(col("previous"), struct("time_position", *coordinate_columns))
        & (col("icao24") != SHARED_ADDRESS)
    )
    earliest_time = when(is_continuous, start_time + 1).otherwise(end_time)
    is_measured = col("tick") == end_time

    def interpolate(
        name: str, wrap: Callable[[Column], Column] = lambda value: value
    ) -> Column:
        prev = col(f"previous.{name}")
        fraction = (col("tick") - start_time) / (end_time - start_time)
        return (
            when(is_measured, col(name))
            .otherwise(wrap(prev + fraction * wrap(col(name) - prev)))
            .alias(name)
        )

    return (
        with_previous(
            track_points(facts),
            ["icao24"],
            "time_position",
            time_block(),
            [*coordinate_columns, "baro_altitude"],
        )
        .withColumn(
            "first_tick", earliest_time + pmod(-earliest_time, lit(interval_seconds))
        )
        .filter(col("first_tick") <= end_time)
        .withColumn(
            "tick",
            explode(
                sequence(least("first_tick", end_time), end_time, lit(interval_seconds))
            ),
        )
        .select(
            "icao24",
            timestamp_seconds("tick").alias("tick"),
            interpolate("latitude"),
            interpolate("longitude", shorter_turn),
            interpolate("baro_altitude"),
            when(is_measured, 0).otherwise(end_time - start_time).alias("step_seconds"),
        )
    )


def simplify_tracks(facts: DataFrame, tolerance_km: float = 2.0) -> DataFrame:
    """Simplify each flight to the points needed to reconstruct it within ``tolerance_km``."""
    points = sessionize_flights(
        facts.select("icao24", "time_position", "latitude", "longitude", "on_ground")
    ).label_points()
    simplified_df = simplify_runs(points, tolerance_km)
    return simplified_df.select(
        "icao24",
        "time_position",
        col("run_start").alias("leg_start"),
        "latitude",
        "longitude",
    )


def detect_low_altitude_episodes(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per continuous low-altitude episode far from airports, located at its first point."""
    points = with_nearest_airport(
        track_points(facts), airports, CATCHMENT_KM, where=is_low_altitude()
    )
    is_remote = coalesce(col("distance_km") >= CATCHMENT_KM, lit(True))
    measures = {
        "min_altitude": Measure(F.min, col("baro_altitude")),
        "first": Measure(F.min, struct("time_position", "latitude", "longitude")),
    }
    episodes = Runs(points, is_low_altitude() & is_remote, MAX_GAP_SECONDS).summarize(
        measures
    )
    return episodes.select(
        "icao24",
        *_start_end_columns(),
        "points",
        "min_altitude",
        "first.latitude",
        "first.longitude",
    )


def detect_position_jumps(
    facts: DataFrame, min_km: float = MIN_JUMP_KM, min_speed: float = MAX_FLYING_SPEED
) -> DataFrame:
    """Return steps over ``min_km`` with an implied speed over ``min_speed`` m/s: bad positions or a shared address."""
    return (
        steps(track_points(facts), ["latitude", "longitude"])
        .select(
            "icao24",
            "time_position",
            col("previous.time_position").alias("previous_time_position"),
            haversine_km(
                "previous.latitude", "previous.longitude", "latitude", "longitude"
            ).alias("distance_km"),
            "seconds",
        )
        .withColumn("implied_speed", col("distance_km") * 1000 / col("seconds"))
        .filter((col("implied_speed") > min_speed) & (col("distance_km") > min_km))
        .drop("seconds")
    )


def detect_position_outliers(facts: DataFrame) -> DataFrame:
    """Return isolated outliers: points with a jump on both sides, where the track is plausible without them.

    No other jump may occur within 15 minutes on either side. This distinguishes an outlier from two aircraft sharing an
    address, whose track jumps back and forth. ``error_km`` is the distance to the nearer adjacent point.
    """
    lag_columns = ["latitude", "longitude", "seq"]
    steps_df = steps(
        track_points(facts).filter(col("icao24") != SHARED_ADDRESS), lag_columns
    )
    endpoints = [
        col("previous").alias("start"),
        struct("time_position", *lag_columns).alias("end"),
    ]
    jumps = steps_df.select("icao24", "time_position", *endpoints).filter(
        is_jump(col("start"), col("end"))
    )
    follows_jump = (
        col("start.time_position") - col("previous.time_position") <= MAX_GAP_SECONDS
    )
    jumps = with_previous(
        materialize_iteration(jumps), ["icao24"], "time_position", time_block(), ["end"]
    )
    jumps = materialize_iteration(
        jumps.withColumn("crowded", follows_jump.eqNullSafe(True))
    )

    before = col("before")
    candidate = col("fix")
    after = col("after")
    incoming_jumps = jumps.filter("NOT crowded").selectExpr(
        "icao24", "start AS before", "end AS fix"
    )
    outgoing_jumps = jumps.selectExpr("icao24", "start AS fix", "end AS after")
    followed_by_jump_df = jumps.filter("crowded").selectExpr(
        "icao24", "previous.end AS after"
    )
    return (
        incoming_jumps.join(outgoing_jumps.hint("merge"), ["icao24", "fix"])
        .join(followed_by_jump_df.hint("merge"), ["icao24", "after"], "left_anti")
        .filter(~is_jump(before, after))
        .select(
            "icao24",
            "fix.*",
            least(km_between(before, candidate), km_between(candidate, after)).alias(
                "error_km"
            ),
        )
    )


def count_region_crossings(facts: DataFrame, regions: Regions) -> DataFrame:
    """Count daily crossings between regions, dated by the first point in the destination region."""
    points = track_points(facts).withColumn("region", classify_region(regions))
    return (
        steps(points, ["region"])
        .filter(
            (col("seconds") <= MAX_GAP_SECONDS)
            & (col("region") != col("previous.region"))
        )
        .withColumns(
            {
                "date": event_date(),
                "from_region": col("previous.region"),
                "to_region": col("region"),
            }
        )
        .groupBy("date", "from_region", "to_region")
        .agg(count("*").alias("crossings"), count_distinct("icao24").alias("aircraft"))
    )


def _first_callsign() -> Measure:
    return Measure(
        F.min, when(col("callsign") != "", struct("time_position", "callsign"))
    )


def _start_end_columns() -> tuple[Column, Column]:
    return timestamp_seconds("run_start").alias("started_at"), timestamp_seconds(
        "run_end"
    ).alias("ended_at")
