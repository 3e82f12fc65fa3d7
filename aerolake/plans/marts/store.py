"""Mart schemas, keys and storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aerolake.session import map_concurrently
from aerolake.sources.batch_table import Batch
from aerolake.sources.keyed_table import KeyedTable, TableLayout

FLIGHTS_CURRENT = TableLayout(
    "mart_flights_current",
    {
        "icao24": "string",
        "callsign": "string",
        "airline_code": "string",
        "longitude": "double",
        "latitude": "double",
        "baro_altitude": "double",
        "velocity": "double",
        "true_track": "double",
        "origin_country": "string",
        "region": "string",
        "last_seen": "timestamp",
        "updated_at": "timestamp",
    },
    key=("icao24",),
    internal={"seq": "bigint", "on_ground": "boolean"},
)

AIRPORT_TRAFFIC = TableLayout(
    "mart_airport_traffic_hourly",
    {
        "airport_iata": "string",
        "airport_name": "string",
        "hour": "timestamp",
        "unique_aircraft": "bigint",
        "updated_at": "timestamp",
    },
    key=("airport_iata", "hour"),
    by_month="hour",
)

AIRLINE_STATS = TableLayout(
    "mart_airline_stats_daily",
    {
        "airline_code": "string",
        "date": "date",
        "flight_count": "bigint",
        "avg_altitude": "double",
        "avg_speed": "double",
        "countries": "int",
        "updated_at": "timestamp",
    },
    key=("airline_code", "date"),
    by_month="date",
)

REGION_TRAFFIC = TableLayout(
    "mart_region_traffic_current",
    {
        "region": "string",
        "aircraft_count": "bigint",
        "snapshot_time": "timestamp",
        "updated_at": "timestamp",
    },
    key=("region",),
)

ANOMALIES = TableLayout(
    "mart_flight_anomalies",
    {
        "icao24": "string",
        "callsign": "string",
        "anomaly_type": "string",
        "detected_at": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "details": "string",
        "updated_at": "timestamp",
    },
    key=("anomaly_type", "detected_at", "icao24"),
    by_month="detected_at",
    internal={"seq": "bigint"},
)

MARTS = (FLIGHTS_CURRENT, AIRPORT_TRAFFIC, AIRLINE_STATS, REGION_TRAFFIC, ANOMALIES)

# SQL aggregate used to reconcile two copies of each mart.
CONTROL_TOTALS = {
    FLIGHTS_CURRENT: "count_if(origin_country <> '')",
    AIRPORT_TRAFFIC: "sum(unique_aircraft)",
    AIRLINE_STATS: "sum(flight_count)",
    REGION_TRAFFIC: "sum(aircraft_count)",
    ANOMALIES: "count_if(anomaly_type = 'low_altitude')",
}

MartBuilders = dict[TableLayout, Callable[[], DataFrame]]
"""Maps each mart being updated to a function that builds the rows to write."""


class MartStore:
    """The five marts under one root directory. ``store[layout]`` returns a mart's table, empty if never written."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __getitem__(self, mart: TableLayout) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.location}/{mart.name}", mart)

    def upsert(self, builders: MartBuilders) -> dict[TableLayout, Batch | None]:
        """Build and write several marts concurrently. No batch is written for an empty result."""
        batches = map_concurrently(
            self.spark, lambda mart: self[mart].append(builders[mart]()), builders
        )
        return dict(zip(builders, batches))

    def newest_run(self, mart: TableLayout) -> DataFrame:
        """Read a mart's latest run, excluding stale keys such as aircraft that have stopped reporting."""
        versions = self[mart].read()
        return mart.newest(
            versions.filter(is_in_latest_run(versions)), with_internal=True
        )


def is_in_latest_run(versions: DataFrame) -> Column:
    """True for rows of ``versions`` written by the latest run."""
    return col("updated_at") == versions.agg(F.max("updated_at")).scalar()
