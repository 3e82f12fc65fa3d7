"""Mart queries and jobs over a directory of input tables. Jobs that write output use a new scratch location."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from aerolake import schemas
from aerolake.functions import clock
from aerolake.functions.clock import RECENT_WINDOW
from aerolake.functions.regions import WORLD_REGIONS
from aerolake.operators.joins import union_batches
from aerolake.plans.detail.facts import dedup_states, enrich_states
from aerolake.plans.lake import Lake
from aerolake.plans.marts import anomalies, export, runs, staged, traffic
from aerolake.plans.marts.store import (
    AIRLINE_STATS,
    ANOMALIES,
    CONTROL_TOTALS,
    FLIGHTS_CURRENT,
    MARTS,
    is_in_latest_run,
)
from aerolake.session import is_local_mode, map_concurrently, materialize
from aerolake.sources.dataset import DEFAULT_AS_OF, Dataset
from aerolake.sources.keyed_table import KeyedTable

EXPORT_TARGET_SETTING = "spark.aerolake.export.target"

ANOMALY_COLUMNS = (
    "seq",
    "icao24",
    "callsign",
    "anomaly_type",
    "detected_at",
    "latitude",
    "longitude",
)

FLIGHT_RUN_TIMES = tuple(
    DEFAULT_AS_OF - timedelta(minutes=minutes) for minutes in (40, 20, 5, 0)
)
AIRLINE_RUN_TIMES = tuple(
    DEFAULT_AS_OF - timedelta(hours=hours, minutes=5) for hours in (48, 36, 24, 12, 0)
)


def flights_current(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last known position of each aircraft that reported in the last 15 minutes."""
    dataset = Dataset(spark, data_dir)
    flights = traffic.build_flights_current(
        staged.load_latest_positions(dataset, as_of), dataset.table("aircraft_dim")
    )
    return flights.select(*FLIGHTS_CURRENT.columns)


def airport_traffic_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the distinct aircraft near each airport per hour, over the full history."""
    return staged.build_airport_traffic(Dataset(spark, data_dir), as_of)


def airline_stats_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return today's aircraft count, mean altitude, mean speed and region count per airline."""
    dataset = Dataset(spark, data_dir)
    return staged.build_airline_stats(dataset, as_of, dataset.regions)


def region_traffic_current(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the aircraft currently in each world region."""
    return traffic.compute_region_traffic(
        staged.load_latest_positions(Dataset(spark, data_dir), as_of)
    )


def low_altitude_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all recent low-altitude reports that are not near any airport."""
    dataset = Dataset(spark, data_dir)
    anomalies_df = anomalies.detect_low_altitude_anomalies(
        staged.load_recent_facts(dataset, as_of), dataset.airports
    )
    return anomalies_df.select(*ANOMALY_COLUMNS, "baro_altitude", "details")


def unusual_speed_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 50 fastest recent reports above the exact 95th percentile of recent speeds."""
    anomalies_df = anomalies.detect_speed_anomalies(
        staged.prepare_rule_input(
            staged.load_recent_facts(Dataset(spark, data_dir), as_of)
        )
    )
    return anomalies_df.select(*ANOMALY_COLUMNS, "velocity", "p95_threshold", "details")


def flight_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a single run's anomalies, deduplicated to one row per anomaly type and aircraft."""
    dataset = Dataset(spark, data_dir)
    return ANOMALIES.newest(
        anomalies.detect_flight_anomalies(
            staged.prepare_rule_input(staged.load_recent_facts(dataset, as_of)),
            dataset.airports,
        )
    )


def speed_threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact speed anomaly threshold for every historical five-minute run."""
    return anomalies.compute_speed_thresholds(
        runs.replay_recent(dedup_states(Dataset(spark, data_dir).states))
    )


def upsert_flights_current(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = FLIGHT_RUN_TIMES
) -> DataFrame:
    """Upsert several runs into the current-flights mart and flag the aircraft present in the latest run."""
    lake = Lake.scratch(spark)
    first_run = min(run_times)
    facts = dedup_states(
        Dataset(spark, data_dir).states, ingested_since=first_run - RECENT_WINDOW
    )
    run_facts = runs.replay_recent(facts, first_run, max(run_times)).filter(
        col("run_at").isin(*map(clock.instant, run_times))
    )
    positions = enrich_states(traffic.latest_positions(run_facts), WORLD_REGIONS)
    table = lake.marts[FLIGHTS_CURRENT]
    _write_batch_per_run(
        table,
        traffic.build_flights_current(positions, lake.history.open_versions()),
        run_times,
    )
    flights = table.newest().withColumn("in_newest_run", is_in_latest_run(table.read()))
    return flights.drop("airline_code", "origin_country", "region")


def upsert_airline_stats(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = AIRLINE_RUN_TIMES,
) -> DataFrame:
    """Upsert runs spanning several days into the daily airline mart. Each run updates the stats for its own date."""
    facts = dedup_states(
        Dataset(spark, data_dir).states,
        happened_since=clock.start_of_day(min(run_times)),
    )
    run_facts = runs.replay_today(enrich_states(facts, WORLD_REGIONS), run_times)
    table = Lake.scratch(spark).marts[AIRLINE_STATS]
    _write_batch_per_run(
        table, traffic.compute_airline_stats_daily(run_facts), run_times
    )
    return table.newest().drop("countries")


def _write_batch_per_run(
    table: KeyedTable, versions: DataFrame, run_times: Sequence[datetime]
) -> None:
    """Materialize all runs once and append one batch per run. Reads use ``updated_at``, so write order is irrelevant."""
    versions = materialize(versions)
    map_concurrently(
        table.spark,
        lambda run_time: table.append(
            versions.filter(col("updated_at") == clock.instant(run_time))
        ),
        run_times,
    )


def _summarize_table(
    rows: DataFrame, table_name: str, metrics: Mapping[str, Column]
) -> DataFrame:
    return rows.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
        F.max("updated_at").alias("updated_at"),
    )
