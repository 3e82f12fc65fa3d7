"""Queries for the seven dashboard panels. Each takes a versioned mart and uses the latest version of each row."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from aerolake.functions import clock
from aerolake.functions.numbers import round_half_even
from aerolake.operators.ranking import top_k
from aerolake.plans.marts.store import (
    AIRLINE_STATS,
    AIRPORT_TRAFFIC,
    ANOMALIES,
    REGION_TRAFFIC,
    MartStore,
)

TOP_AIRPORTS_LOOKBACK = timedelta(hours=6)
ANOMALY_COUNT_LOOKBACK = timedelta(hours=1)
ANOMALY_LIST_LOOKBACK = timedelta(hours=24)


def refresh_dashboard(marts: MartStore, as_of: datetime) -> dict[str, DataFrame]:
    """Return a DataFrame for each panel, keyed by name. Panels that share a mart read the same snapshot."""
    airports = marts[AIRPORT_TRAFFIC].read()
    airlines = marts[AIRLINE_STATS].read()
    regions = marts[REGION_TRAFFIC].read()
    anomalies = marts[ANOMALIES].read()
    return {
        "hourly_traffic": hourly_traffic(airports),
        "total_aircraft": total_aircraft(regions, as_of),
        "anomaly_count": anomaly_count(anomalies, as_of),
        "top_airports": top_airports(airports, as_of),
        "region_ranking": region_ranking(regions),
        "top_airlines": top_airlines(airlines, as_of),
        "latest_anomalies": latest_anomalies(anomalies, as_of),
    }


def hourly_traffic(airport_mart: DataFrame) -> DataFrame:
    """Sum aircraft counts across all airports per hour.

    An aircraft near two airports is counted twice. The ranking window runs only over the hourly totals.
    """
    hourly_totals = (
        AIRPORT_TRAFFIC.newest(airport_mart)
        .groupBy("hour")
        .agg(F.sum("unique_aircraft").alias("aircraft"))
    )
    return hourly_totals.withColumn(
        "rank_no", row_number().over(Window.orderBy("hour"))
    )


def total_aircraft(region_mart: DataFrame, as_of: datetime) -> DataFrame:
    """Sum the region counts. A region that becomes empty keeps a stale count, which ``fresh_total`` excludes."""
    is_fresh = col("updated_at") > clock.instant(as_of - clock.REFRESH_INTERVAL)
    totals = REGION_TRAFFIC.newest(region_mart).agg(
        F.sum("aircraft_count").alias("total"),
        F.sum(when(is_fresh, col("aircraft_count"))).alias("fresh_total"),
    )
    return totals.fillna(0)


def get_recent_anomalies(
    anomaly_mart: DataFrame,
    as_of: datetime,
    lookback: timedelta = ANOMALY_COUNT_LOOKBACK,
) -> DataFrame:
    """Return anomalies detected within ``lookback``. A report is flagged again by every run that reads it."""
    return ANOMALIES.newest(anomaly_mart, since=as_of - lookback).drop("updated_at")


def anomaly_count(
    anomaly_mart: DataFrame,
    as_of: datetime,
    lookback: timedelta = ANOMALY_COUNT_LOOKBACK,
) -> DataFrame:
    """Count the anomalies returned by :func:`get_recent_anomalies`."""
    return get_recent_anomalies(anomaly_mart, as_of, lookback).agg(
        count("*").alias("anomalies")
    )


def top_airports(
    airport_mart: DataFrame,
    as_of: datetime,
    lookback: timedelta = TOP_AIRPORTS_LOOKBACK,
    k: int = 15,
) -> DataFrame:
    """Return the top ``k`` airports by ``aircraft_hours``, the sum of counts for hours starting within ``lookback``."""
    airport_totals = (
        AIRPORT_TRAFFIC.newest(airport_mart, since=as_of - lookback)
        .groupBy("airport_iata", "airport_name")
        .agg(F.sum("unique_aircraft").alias("aircraft_hours"))
    )
    return top_k(airport_totals, [desc("aircraft_hours"), col("airport_iata")], k)


def region_ranking(region_mart: DataFrame) -> DataFrame:
    """Rank the small set of regions by descending aircraft count, keeping the timestamp of each count."""
    rank = row_number().over(Window.orderBy(desc("aircraft_count"), "region"))
    return (
        REGION_TRAFFIC.newest(region_mart)
        .drop("updated_at")
        .withColumn("rank_no", rank)
    )


def get_today_airline_stats(airline_mart: DataFrame, as_of: datetime) -> DataFrame:
    """Return the airline mart's rows for the date of ``as_of``."""
    latest_stats = AIRLINE_STATS.newest(airline_mart, since=clock.start_of_day(as_of))
    return latest_stats.filter(col("date") == clock.date_of(clock.instant(as_of))).drop(
        "date", "updated_at"
    )


def top_airlines(airline_mart: DataFrame, as_of: datetime, k: int = 20) -> DataFrame:
    """Return today's top ``k`` airlines by aircraft count, with averages rounded to whole numbers."""
    top_airlines = top_k(
        get_today_airline_stats(airline_mart, as_of),
        [desc("flight_count"), col("airline_code")],
        k,
    )
    return top_airlines.withColumns(
        {name: round_half_even(name) for name in ("avg_altitude", "avg_speed")}
    )


def latest_anomalies(
    anomaly_mart: DataFrame,
    as_of: datetime,
    lookback: timedelta = ANOMALY_LIST_LOOKBACK,
    k: int = 50,
) -> DataFrame:
    """Return the latest ``k`` anomalies within ``lookback``, with coordinates rounded to two decimal places."""
    sort_keys = [desc("detected_at"), col("anomaly_type"), col("icao24")]
    latest_anomalies = top_k(
        get_recent_anomalies(anomaly_mart, as_of, lookback), sort_keys, k
    )
    return latest_anomalies.withColumns(
        {name: round_half_even(name, 2) for name in ("latitude", "longitude")}
    )
