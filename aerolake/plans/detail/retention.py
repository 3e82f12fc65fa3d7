"""Retention policy for the staging table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from aerolake.functions.clock import HOUR, utc
from aerolake.plans.lake import Lake
from aerolake.schemas import FACT_KEY
from aerolake.session import materialize_iteration
from aerolake.sources.batch_table import NULL_PARTITION
from aerolake.sources.staging import staging_partition_path

# Matches the raw topic's retention period.
STAGING_RETENTION = timedelta(hours=48)


def get_latest_expired_hour(as_of: datetime, retention: timedelta) -> datetime:
    """Return the start of the latest hour that ended at least ``retention`` before ``as_of``."""
    return (utc(as_of) - retention - HOUR).replace(minute=0, second=0, microsecond=0)


def expire_staging(
    lake: Lake, as_of: datetime, retention: timedelta = STAGING_RETENTION
) -> int:
    """Delete reports from expired hourly partitions if their key is in the fact table. Return the number deleted.

    The remaining reports are rewritten and the old folders superseded atomically. Partitions with nothing to delete
    and reports without a timestamp are left untouched. Storage is reclaimed when the superseded folders are cleaned
    up. Must not run concurrently with compaction.
    """
    cutoff_partition = (
        f"{get_latest_expired_hour(as_of, retention):year=%Y/month=%m/day=%d/hour=%H}"
    )
    folders = lake.staging.folders_to_rewrite(
        lambda hour, _: NULL_PARTITION not in hour and hour <= cutoff_partition
    )
    expired = lake.staging.read_folders(folders).select("*", staging_partition_path())
    fact_keys = lake.facts.around(expired).select(
        *(col(name).alias(f"_{name}") for name in FACT_KEY)
    )
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in FACT_KEY]
    retained = materialize_iteration(
        expired.join(fact_keys.hint("merge"), join_condition, "left_anti")
    )

    row_deltas = expired.selectExpr("staging_folder", "1 AS gone").union(
        retained.selectExpr("staging_folder", "-1")
    )
    deleted_counts = {
        hour: count
        for hour, count in row_deltas.groupBy("staging_folder").sum("gone").collect()
        if count
    }
    if deleted_counts:
        # Supersede only the folders that were read, since concurrent writes may add more to these partitions.
        scanned_prefixes = tuple(f"{folder}/" for folder in folders)
        folders_by_hour = lake.staging.partition_folders()
        superseded = [
            folder
            for hour in deleted_counts
            for folder in folders_by_hour[hour]
            if f"{folder}/".startswith(scanned_prefixes)
        ]
        lake.staging.append(
            retained.filter(col("staging_folder").isin(*deleted_counts)),
            supersedes=superseded,
        )
    return sum(deleted_counts.values())
