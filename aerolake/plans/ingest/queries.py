"""Ingestion jobs over a directory of input tables. Output is written to a new scratch location and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerolake import schemas
from aerolake.plans.ingest import messages, snapshots
from aerolake.plans.lake import Lake
from aerolake.sources.dataset import Dataset
from aerolake.sources.staging import staging_partition_path
from aerolake.streaming.ingest import land_messages, publish_snapshots


def publish_state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed JSON message per polled report and return the messages with their parsed fields."""
    lake = Lake.scratch(spark)
    snapshot_stream = Dataset(spark, data_dir).stream("feed_snapshots")
    publish_snapshots(
        snapshot_stream, lake.topic, lake.schedule("publish")
    ).awaitTermination()
    published = messages.coerce_states(messages.parse_messages(lake.topic.read(spark)))
    return published.select(
        *schemas.LINEAGE_SCHEMA, "msg_key", "msg_value", *schemas.REPORT_SCHEMA
    )


def bootstrap_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots into staging, bypassing the topic, and return the reports with their hourly partition path."""
    staging = Lake.scratch(spark).staging
    snapshots.bootstrap_snapshots(
        Dataset(spark, data_dir).table("feed_snapshots"), staging
    )
    return staging.read().select(
        *schemas.LINEAGE_SCHEMA, *schemas.REPORT_SCHEMA, staging_partition_path()
    )


def stream_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw topic into staging and return the reports with their hourly partition path."""
    lake = Lake.scratch(spark)
    message_stream = Dataset(spark, data_dir).stream("state_messages")
    land_messages(
        message_stream, lake.staging, lake.quarantine, lake.schedule("land")
    ).awaitTermination()
    return lake.staging.read().select(
        col("seq").alias("msg_offset"), *schemas.REPORT_SCHEMA, staging_partition_path()
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed or invalid messages from the raw topic and return them with their rejection reasons."""
    quarantine = Lake.scratch(spark).quarantine
    quarantine.append(
        messages.get_rejected_messages(
            messages.parse_messages(Dataset(spark, data_dir).table("state_messages"))
        )
    )
    return quarantine.read().select(*messages.REJECT_SCHEMA)


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot against the feed schema to detect failed polls and schema drift."""
    return snapshots.validate_snapshots(
        Dataset(spark, data_dir).table("feed_snapshots")
    )
