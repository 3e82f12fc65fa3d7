"""The four traffic marts. ``run_facts`` holds enriched facts tagged with ``run_at`` by :mod:`runs`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from aerolake.functions import clock
from aerolake.functions.numbers import (
    combined_mean,
    partial_mean_aggregates,
    round_half_even,
)
from aerolake.operators.ranking import latest_per_key
from aerolake.operators.spatial import join_nearby_airports
from aerolake.plans.detail.history import get_current_versions
from aerolake.plans.marts.store import AIRLINE_STATS, FLIGHTS_CURRENT, REGION_TRAFFIC

VISITOR_SCHEMA = {
    "hour": "timestamp",
    "airport_iata": "string",
    "icao24": "string",
    "arrival": "timestamp",
}
AIRPORT_HOUR_KEY = ("hour", "airport_iata")

AIRLINE_PARTIAL_SCHEMA = {
    "date": "date",
    "airline_code": "string",
    "icao24": "string",
    "region": "string",
    "reports": "bigint",
    "baro_altitude_sum": "double",
    "baro_altitude_count": "bigint",
    "velocity_sum": "double",
    "velocity_count": "bigint",
}
AIRLINE_DAY_KEY = ("date", "airline_code")


def latest_positions(run_facts: DataFrame) -> DataFrame:
    """Return the fact with the latest ``time_position`` per run and aircraft, without checking plausibility."""
    return latest_per_key(
        run_facts, ["icao24", "run_at"], ["time_position", "ingestion_ts", "seq"]
    )


def add_origin_country(df: DataFrame, history: DataFrame) -> DataFrame:
    """Set ``origin_country`` from the aircraft's current history version, using the latest if there are several."""
    countries = latest_per_key(
        get_current_versions(history), ["icao24"], ["valid_from"]
    ).select("icao24", "origin_country")
    # Force a sort-merge join: both sides grow with the fleet, so neither is safe to broadcast.
    return df.drop("origin_country").join(countries.hint("merge"), "icao24", "left")


def build_flights_current(positions: DataFrame, history: DataFrame) -> DataFrame:
    """Build the current-flights mart, including aircraft on the ground. ``last_seen`` falls back to the run time."""
    timestamp_columns = {
        "last_seen": coalesce(clock.event_time(), "run_at"),
        "updated_at": col("run_at"),
    }
    flights = add_origin_country(positions, history).withColumns(timestamp_columns)
    return flights.select(*FLIGHTS_CURRENT.columns, *FLIGHTS_CURRENT.internal).fillna(
        ""
    )


def compute_region_traffic(positions: DataFrame) -> DataFrame:
    """Count aircraft per run and region, based on their latest positions."""
    counts = positions.groupBy("run_at", "region").agg(
        count("*").alias("aircraft_count")
    )
    timestamped_df = counts.withColumns(
        {"snapshot_time": col("run_at"), "updated_at": col("run_at")}
    )
    return timestamped_df.select(*REGION_TRAFFIC.columns)


def find_airport_visits(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Join each report that has an event time to every nearby airport and add its event ``hour``."""
    return join_nearby_airports(
        reports.filter(clock.has_event_time()), airports
    ).withColumn("hour", clock.event_hour())


def get_distinct_airport_visitors(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per aircraft, airport and event hour, with the earliest ingestion time as ``arrival``."""
    visits = find_airport_visits(reports, airports)
    return visits.groupBy(*AIRPORT_HOUR_KEY, "icao24").agg(
        F.min("ingestion_ts").alias("arrival")
    )


def airport_traffic_hourly(
    facts: DataFrame, airports: DataFrame, as_of: datetime
) -> DataFrame:
    """Count distinct aircraft near each airport per event hour, at any altitude. Hours without traffic are omitted."""
    counts = count_unique_aircraft(find_airport_visits(facts, airports))
    return add_airport_name(counts, airports).withColumn(
        "updated_at", clock.instant(as_of)
    )


def count_unique_aircraft(visits: DataFrame) -> DataFrame:
    """Count ``unique_aircraft`` per airport and hour. The shuffle key includes the aircraft, avoiding skew at hubs."""
    return visits.groupBy("airport_iata", "hour").agg(
        count_distinct("icao24").alias("unique_aircraft")
    )


def add_airport_name(counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``airport_name`` after ``airport_iata``. Joining after aggregation keeps names out of the large shuffles."""
    airport_names = airports.select(
        col("iata").alias("airport_iata"), col("name").alias("airport_name")
    )
    return airport_names.join(counts, "airport_iata")


def compute_airline_partials(reports: DataFrame, period: Column) -> DataFrame:
    """Compute partial aggregates per known airline, ``period``, aircraft and region for :func:`airline_agg_exprs`.

    Pre-aggregating by aircraft avoids skew from large airlines and reduces the input to the distinct counts.
    """
    return (
        reports.filter(col("airline_code") != "")
        .groupBy("airline_code", period, "icao24", "region")
        .agg(
            count("*").alias("reports"),
            *partial_mean_aggregates("baro_altitude", "velocity"),
        )
    )


def airline_agg_exprs() -> list[Column]:
    """Return final aggregates. ``flight_count`` counts aircraft, ``countries`` counts regions, and means are per report."""

    def rounded_mean(name: str) -> Column:
        return round_half_even(coalesce(combined_mean(name), lit(0.0)), 1)

    return [
        count_distinct("icao24").alias("flight_count"),
        rounded_mean("baro_altitude").alias("avg_altitude"),
        rounded_mean("velocity").alias("avg_speed"),
        count_distinct("region").cast("int").alias("countries"),
    ]


def compute_airline_stats_daily(run_facts: DataFrame) -> DataFrame:
    """Compute each airline's statistics for the run date."""
    return merge_airline_partials(compute_airline_partials(run_facts, col("run_at")))


def merge_airline_partials(partials: DataFrame) -> DataFrame:
    """Merge the output of :func:`compute_airline_partials` into daily statistics per airline and ``run_at``."""
    stats_df = partials.groupBy("airline_code", "run_at").agg(*airline_agg_exprs())
    timestamped_df = stats_df.withColumns(
        {"date": clock.date_of("run_at"), "updated_at": col("run_at")}
    )
    return timestamped_df.select(*AIRLINE_STATS.columns)
