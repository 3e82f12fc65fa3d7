"""Detail layer jobs that run on a directory of input tables. Jobs that write use a new scratch location."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aerolake import schemas
from aerolake.functions import clock
from aerolake.plans.detail import facts, history
from aerolake.plans.lake import Lake
from aerolake.sources.batch_table import Batch
from aerolake.sources.dataset import DEFAULT_AS_OF, Dataset


def dedup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by aircraft and position time, returning the last ingested report and the row count for each key."""
    return facts.dedup_with_counts(Dataset(spark, data_dir).states)


def enrich_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged reports in the fact schema, enriched with airline code, region and event time."""
    data = Dataset(spark, data_dir)
    time_columns = {
        "event_time": clock.event_time(),
        "event_hour": clock.event_hour(),
        "event_date": clock.event_date(),
    }
    return (
        facts.enrich_states(data.states, data.regions)
        .select(*schemas.FACT_SCHEMA)
        .withColumns(time_columns)
    )


def aircraft_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each aircraft's latest callsign and country with its current history version."""
    data = Dataset(spark, data_dir)
    return history.compare_with_history(
        history.get_latest_attributes(data.states), data.table("aircraft_dim")
    )


def scd2_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the latest attributes into the stored aircraft history and return all versions, flagging the new ones."""
    data = Dataset(spark, data_dir)
    table = Lake.scratch(spark).history
    table.initialize(data.table("aircraft_dim"))
    table.merge(data.states, as_of)
    return _versions(table, _is_opened_at(as_of).alias("is_new"))


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts whose key is not already stored and return the full table, flagging the new rows."""
    data = Dataset(spark, data_dir)
    table = Lake.scratch(spark).facts
    table.append(facts.enrich_states(data.table("stored_facts"), data.regions))
    inserted_batch = table.insert_new(facts.enrich_states(data.states, data.regions))
    return table.read().select(
        *schemas.FACT_SCHEMA, _is_in_batch(inserted_batch).alias("is_new")
    )


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the aircraft history table to match the result of incremental merges run every five minutes."""
    table = Lake.scratch(spark).history
    table.initialize(history.backfill_history(Dataset(spark, data_dir).states))
    return _versions(table)


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table to match five-minute incremental runs and return each fact with its run."""
    data = Dataset(spark, data_dir)
    table = Lake.scratch(spark).facts
    table.append(facts.enrich_states(facts.backfill_facts(data.states), data.regions))
    return facts.add_ignored_report_counts(
        table.read().select(*schemas.FACT_SCHEMA), data.states
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly row counts between staging and the fact table."""
    data = Dataset(spark, data_dir)
    return facts.reconcile_layers(data.states, data.table("stored_facts"))


def facts_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored fact to the aircraft version that was valid at its ingestion time."""
    data = Dataset(spark, data_dir)
    return history.join_versions_as_of(
        data.table("stored_facts"), data.table("aircraft_dim")
    )


def _versions(table: history.HistoryTable, *more: Column) -> DataFrame:
    valid_to = clock.format_timestamp("valid_to").alias("valid_to")
    return table.read().select(
        "icao24",
        *history.TRACKED_COLUMNS,
        "airline_code",
        "valid_from",
        valid_to,
        "is_current",
        *more,
    )


def _is_opened_at(as_of: datetime) -> Column:
    return col("merged_at").eqNullSafe(clock.instant(as_of))


def _is_in_batch(batch: Batch | None) -> Column:
    return lit(False) if batch is None else col("batch") == batch.id
