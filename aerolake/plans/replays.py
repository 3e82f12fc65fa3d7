"""Replay scheduled jobs over a directory of input tables in ingestion order, writing to a new scratch lake."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from aerolake.functions.clock import event_hour, instant
from aerolake.operators.joins import union_batches
from aerolake.plans.cycle import run_cycle
from aerolake.plans.detail import retention
from aerolake.plans.detail.facts import enrich_states
from aerolake.plans.lake import Lake
from aerolake.plans.marts.refresh import audit_airport_mart, revise_airport_hours
from aerolake.plans.marts.store import AIRPORT_TRAFFIC, CONTROL_TOTALS
from aerolake.plans.serving import adhoc
from aerolake.session import materialize
from aerolake.sources.dataset import DEFAULT_AS_OF, Dataset

MART_RUN_TIMES = tuple(
    DEFAULT_AS_OF + timedelta(minutes=minutes) for minutes in (-720, -30, 5)
)
FACT_RUN_TIMES = tuple(
    DEFAULT_AS_OF + timedelta(minutes=minutes) for minutes in (-10, -5, 0, 5)
)
CYCLE_RUN_TIMES = tuple(
    DEFAULT_AS_OF + timedelta(minutes=minutes) for minutes in (-30, 0)
)


def incremental_airport_mart(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = MART_RUN_TIMES
) -> DataFrame:
    """Update the airport mart incrementally and return its counts alongside those of a full recompute."""
    dataset = Dataset(spark, data_dir)
    lake = _create_lake_with_facts(dataset)
    for run_at in _append_facts_per_run(lake, dataset, runs):
        revise_airport_hours(lake, dataset.airports, run_at)
    join_keys = [*AIRPORT_TRAFFIC.key, "unique_aircraft"]
    first_written = (
        lake.marts[AIRPORT_TRAFFIC]
        .read()
        .groupBy(*join_keys)
        .agg(F.min("updated_at").alias("changed_at"))
    )
    return (
        audit_airport_mart(lake, dataset.airports)
        .join(first_written, join_keys, "left")
        .select(
            "airport_iata",
            "airport_name",
            "hour",
            "unique_aircraft",
            "changed_at",
            "full_count",
            "updated_at",
        )
    )


def compact_facts(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = FACT_RUN_TIMES
) -> DataFrame:
    """Compact the facts before the second-to-last run's mart refresh; return reconciliation counts per event hour."""
    dataset = Dataset(spark, data_dir)
    lake = _create_lake_with_facts(dataset)
    snapshots = {}
    for run_at in _append_facts_per_run(lake, dataset, runs):
        if run_at == runs[-2]:
            snapshots["before"] = lake.facts.read()
            lake.facts.compact()
            snapshots["after"] = lake.facts.read()
        revise_airport_hours(lake, dataset.airports, run_at)

    hour = event_hour().alias("event_hour")
    mart = lake.marts[AIRPORT_TRAFFIC].newest()
    fact_aggs = [
        count("*").alias("final_rows"),
        count_distinct("icao24").alias("aircraft"),
    ]
    mart_aggs = [
        F.sum("unique_aircraft").alias("mart_aircraft"),
        F.max("updated_at").alias("counted_at"),
    ]
    metrics = union_batches(
        *(
            facts.groupBy(hour).agg(count("*").alias(f"rows_{phase}"))
            for phase, facts in snapshots.items()
        ),
        lake.facts.read().groupBy(hour).agg(*fact_aggs),
        mart.groupBy(col("hour").alias("event_hour")).agg(*mart_aggs),
    )
    file_counts = {
        f"files_{phase}": lit(len(facts.inputFiles())).cast("bigint")
        for phase, facts in snapshots.items()
    }
    hourly_metrics = metrics.groupBy("event_hour").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )
    return hourly_metrics.fillna(0).withColumns(file_counts)


def expire_staging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    keep: timedelta = retention.STAGING_RETENTION,
) -> DataFrame:
    """Stage all reports, expire old ones already stored as facts, and return row counts per hourly partition."""
    dataset = Dataset(spark, data_dir)
    lake = _create_lake_with_facts(dataset)
    lake.staging.append(dataset.states)
    counts_before = lake.staging.inventory().selectExpr(
        "ingestion_hour AS hour", "rows AS rows_before"
    )
    retention.expire_staging(lake, as_of, keep)
    joined = counts_before.join(
        lake.staging.inventory(), col("hour").eqNullSafe(col("ingestion_hour")), "left"
    ).fillna(0)
    return joined.select(
        col("hour").alias("ingestion_hour"),
        (col("hour") <= instant(retention.get_latest_expired_hour(as_of, keep)))
        .eqNullSafe(True)
        .alias("due"),
        "rows_before",
        (col("rows_before") - col("rows")).alias("rows_removed"),
        col("rows").alias("rows_after"),
        "aircraft",
    )


def live_mart_database(
    spark: SparkSession, data_dir: str, cycles: Sequence[datetime] = CYCLE_RUN_TIMES
) -> DataFrame:
    """Register the mart views once; return the control totals seen by one SQL session before and after each cycle."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    adhoc.register_mart_views(lake.marts, database=adhoc.DATABASE)
    statement = " UNION ALL ".join(
        f"SELECT '{adhoc.DATABASE}.{mart.name}' AS table_name, count(*) AS row_count, coalesce({total}, 0) AS total,"
        f" max(updated_at) AS updated_at FROM {adhoc.DATABASE}.{mart.name}"
        for mart, total in CONTROL_TOTALS.items()
    )
    results = [materialize(adhoc.run_read_only_query(spark, statement))]
    for run_at, reports in _iter_run_reports(dataset.states, cycles):
        lake.staging.append(reports)
        run_cycle(lake, dataset.airports, run_at, dataset.regions)
        results.append(materialize(adhoc.run_read_only_query(spark, statement)))
    return union_batches(
        *(
            df.select(lit(stage).alias("stage_no"), "*")
            for stage, df in enumerate(results)
        )
    )


def _create_lake_with_facts(dataset: Dataset) -> Lake:
    lake = Lake.scratch(dataset.spark)
    lake.facts.append(enrich_states(dataset.table("stored_facts"), dataset.regions))
    return lake


def _iter_run_reports(
    states: DataFrame, runs: Sequence[datetime]
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each run time with the reports ingested since the previous run."""
    pending = states
    for run_at in runs:
        is_ingested = col("ingestion_ts") <= instant(run_at)
        yield run_at, pending.filter(is_ingested)
        pending = states.filter(~is_ingested)


def _append_facts_per_run(
    lake: Lake, dataset: Dataset, runs: Sequence[datetime]
) -> Iterator[datetime]:
    """Append each run's new facts, then yield its run time.

    The last run loads all remaining reports, including those with a null ``ingestion_ts``.
    """
    ingestion_ts = col("ingestion_ts")
    remaining = dataset.states.filter(
        ingestion_ts.isNull() | (ingestion_ts > instant(runs[-2]))
    )
    for run_at, reports in [
        *_iter_run_reports(dataset.states, runs[:-1]),
        (runs[-1], remaining),
    ]:
        lake.facts.insert_new(enrich_states(reports, dataset.regions))
        yield run_at
