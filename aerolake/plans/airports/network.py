"""Take-offs, landings and trips inferred from aircraft ground positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    median,
    when,
)

from aerolake.functions.clock import event_hour
from aerolake.functions.text import SHARED_ADDRESS
from aerolake.operators.graphs import hop_counts, page_rank
from aerolake.operators.spatial import CATCHMENT_KM, with_nearest_airport
from aerolake.plans.detail.facts import track_points
from aerolake.plans.tracks.flights import MAX_GAP_SECONDS, sessionize_flights, steps
from aerolake.session import materialize, materialize_iteration

MIN_TRIP_SECONDS = 10 * 60
MAX_TRIP_SECONDS = 24 * 3600

LEG_KEY = ["icao24", "run_end"]
ROUTE_KEY = ["origin_iata", "destination_iata"]


def detect_movements(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return one row per take-off or landing, using the time and nearest airport of its ground point.

    ``seconds`` is the time between the ground point and the adjacent airborne point.
    """
    point_cols = ["time_position", "latitude", "longitude"]
    transitions_df = steps(
        track_points(facts_df), ["latitude", "longitude", "on_ground"]
    ).filter(
        (col("seconds") <= MAX_GAP_SECONDS)
        & (col("on_ground") != col("previous.on_ground"))
    )
    ground_points_df = transitions_df.select(
        "icao24",
        col("on_ground").alias("is_landing"),
        "seconds",
        *(
            when(col("on_ground"), col(name))
            .otherwise(col(f"previous.{name}"))
            .alias(name)
            for name in point_cols
        ),
    )
    return with_nearest_airport(ground_points_df, airports_df, CATCHMENT_KM).dropna(
        subset="airport_iata"
    )


def extract_flights_and_landings(
    facts_df: DataFrame, airports_df: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the airborne points (including ``extra_cols``) and the landings, both keyed by :data:`LEG_KEY`.

    The shared address is excluded because it does not represent a single aircraft's track.
    """
    tracks_df = track_points(facts_df).filter(col("icao24") != SHARED_ADDRESS)
    points_df = materialize_iteration(
        tracks_df.select(
            "icao24", "time_position", "latitude", "longitude", "on_ground", *extra_cols
        )
    )
    landings_df = (
        detect_movements(points_df, airports_df)
        .filter("is_landing")
        .withColumn("run_end", expr("time_position - seconds"))
    )
    return sessionize_flights(points_df).label_points(), landings_df


def count_hourly_movements(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Count take-offs and landings per airport and hour."""
    return (
        detect_movements(facts_df, airports_df)
        .groupBy("airport_iata", event_hour().alias("hour"))
        .agg(
            count_if(~col("is_landing")).alias("takeoffs"),
            count_if("is_landing").alias("landings"),
        )
    )


def extract_trips(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Infer trips from an aircraft's consecutive ground points at different airports, 10 minutes to 24 hours apart."""
    ground_points_df = track_points(facts_df).filter("on_ground")
    airport_points_df = with_nearest_airport(
        ground_points_df, airports_df, CATCHMENT_KM
    ).dropna(subset="airport_iata")
    return (
        steps(airport_points_df, ["airport_iata"])
        .filter(col("airport_iata") != col("previous.airport_iata"))
        .filter(col("seconds").between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS))
        .select(
            "icao24",
            col("previous.airport_iata").alias("origin_iata"),
            col("airport_iata").alias("destination_iata"),
            col("previous.time_position").alias("departed"),
            col("time_position").alias("arrived"),
            "seconds",
        )
    )


def compute_route_traffic(trips_df: DataFrame) -> DataFrame:
    """Return the trip count, distinct aircraft count and exact median duration per route.

    Durations are whole seconds of at most one day, which bounds the median's aggregation buffer for any route.
    """
    return trips_df.groupBy(*ROUTE_KEY).agg(
        count("*").alias("trips"),
        count_distinct("icao24").alias("aircraft"),
        median("seconds").alias("median_seconds"),
    )


def airport_importance(trips_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return each airport's departure count and PageRank ``score`` in the route graph, weighted by trip count."""
    routes_df = materialize(
        trips_df.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight")
    )
    departures_df = routes_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    scores_df = page_rank(
        airports_df.select(col("iata").alias("node")), routes_df
    ).join(departures_df, "node", "left")
    return scores_df.select(
        col("node").alias("airport_iata"), "departures", "score"
    ).fillna(0)


def airport_hops(trips_df: DataFrame) -> DataFrame:
    """Return the shortest-path hop count for every reachable origin-destination pair."""
    return hop_counts(trips_df.select(*ROUTE_KEY).toDF("source", "target")).toDF(
        *ROUTE_KEY, "hops"
    )
