"""Entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.joins import union_batches
from aerolake.plans.quality import feed, fleet
from aerolake.sources.dataset import Dataset


def staging_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of data quality issues in the staged reports."""
    return feed.compute_staging_quality(Dataset(spark, data_dir).states)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion lag statistics, based on each position's first arrival."""
    return feed.compute_ingestion_lag(Dataset(spark, data_dir).states)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion gaps longer than five minutes."""
    return feed.detect_feed_outages(Dataset(spark, data_dir).states)


def position_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft reporting without a position and flag blackouts, by run and last known region."""
    dataset = Dataset(spark, data_dir)
    return feed.detect_position_blackouts(dataset.states, dataset.regions)


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses, callsigns and countries that account for a disproportionate share of reports."""
    return feed.find_frequent_values(Dataset(spark, data_dir).states)


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored aircraft dimension for gaps, overlaps, redundant versions and multiple open versions."""
    return fleet.audit_history(Dataset(spark, data_dir).table("aircraft_dim"))


def callsign_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft linked by shared callsigns in the staged reports or the stored history."""
    dataset = Dataset(spark, data_dir)
    return fleet.callsign_pools(
        union_batches(dataset.states, dataset.table("aircraft_dim"))
    )
