"""Answers to the questions that people ask most. Like the panels, they take a mart's rows with all their versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, rank

from aerolake.functions.clock import instant
from aerolake.functions.text import airline_code
from aerolake.operators.joins import broadcast_if_small
from aerolake.plans.marts.store import AIRPORT_TRAFFIC
from aerolake.plans.serving.dashboard import get_today_airline_stats, top_airlines


def get_busiest_airport(airport_mart: DataFrame, as_of: datetime) -> DataFrame:
    """The leading airport of the latest hour with traffic that began before ``as_of``."""
    begun = AIRPORT_TRAFFIC.newest(airport_mart).filter(col("hour") < instant(as_of))
    return (
        begun.orderBy(desc("hour"), desc("unique_aircraft"), "airport_iata")
        .limit(1)
        .drop("updated_at")
    )


def count_aircraft_in_region(positions: DataFrame, region: str) -> DataFrame:
    """How many of the aircraft's current positions are in ``region``, and how many of those are airborne."""
    return positions.filter(col("region") == region).agg(
        lit(region).alias("region"),
        count("*").alias("aircraft_count"),
        count_if(~col("on_ground").eqNullSafe(True)).alias("airborne_count"),
    )


def add_airline_name(rows: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the listed ``airline_name`` of each row's ``airline_code``, or null for an unlisted code."""
    return rows.join(broadcast_if_small(_listed(airlines)), "airline_code", "left")


def compute_airline_usage(reports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every code that is listed or in use, with its reports and aircraft, which shows unlisted and idle airlines."""
    # Far fewer callsigns than reports remain after the first step, and only those are matched against the pattern.
    in_use = (
        reports.groupBy("callsign", "icao24")
        .count()
        .groupBy(airline_code().alias("airline_code"))
        .agg(
            F.sum("count").alias("reports"), count_distinct("icao24").alias("aircraft")
        )
    )
    return (
        _listed(airlines)
        .join(in_use, "airline_code", "full")
        .filter(col("airline_code") != "")
        .fillna(0)
    )


def get_top_airlines_with_names(
    airline_mart: DataFrame, airlines: DataFrame, as_of: datetime, k: int = 5
) -> DataFrame:
    """Today's airlines with the most aircraft, by name. An unlisted code keeps its place."""
    named = add_airline_name(top_airlines(airline_mart, as_of, k), airlines)
    return named.select("rank_no", "airline_code", "airline_name", "flight_count")


def compare_airline_speed(
    airline_mart: DataFrame,
    airlines: DataFrame,
    as_of: datetime,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Today's mean speed of the named airlines, or of all listed ones, with each one's gap to the fastest.

    The ranking holds at most one row per listed airline.
    """
    fastest_first = Window.orderBy(desc("avg_speed"))
    return (
        _listed(airlines, names)
        .join(
            get_today_airline_stats(airline_mart, as_of).select(
                "airline_code", "avg_speed"
            ),
            "airline_code",
        )
        .withColumn(
            "speed_gap", F.max("avg_speed").over(fastest_first) - col("avg_speed")
        )
        .withColumn("rank_no", rank().over(fastest_first))
    )


def get_airline_altitude(
    airline_mart: DataFrame,
    airlines: DataFrame,
    as_of: datetime,
    name: str | None = None,
) -> DataFrame:
    """Today's mean altitude of the airline with this name, or of all listed ones; null where it has no data."""
    today = get_today_airline_stats(airline_mart, as_of).select(
        "airline_code", "avg_altitude"
    )
    answered = _listed(airlines, None if name is None else [name]).join(
        today, "airline_code", "left"
    )
    has_data = col("avg_altitude").isNotNull().alias("has_data")
    return answered.select("airline_code", "airline_name", has_data, "avg_altitude")


def _listed(airlines: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    listed = airlines.select(col("icao_code").alias("airline_code"), "airline_name")
    return (
        listed
        if names is None
        else listed.filter(col("airline_name").isin(list(names)))
    )
