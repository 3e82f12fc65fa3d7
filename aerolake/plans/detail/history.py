"""Aircraft history: an SCD Type 2 dimension that tracks each aircraft's callsign and country.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Attributes are compared using exact,
null-safe equality.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when

from aerolake import schemas
from aerolake.functions.clock import MICROSECOND, first_refresh_time, instant, utc
from aerolake.functions.text import airline_code
from aerolake.operators.intervals import with_valid_version
from aerolake.operators.ranking import max_timestamp, latest_per_key
from aerolake.schemas import conform_to_schema
from aerolake.sources.batch_table import Batch, BatchTable, Partitioning

OPEN_END = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
TRACKED_COLUMNS = ("callsign", "origin_country")

# ``merged_at`` is the time of the run that created the version, or null if it was imported. ``applied`` identifies the
# latest report compared with the version, so a late-arriving older report cannot revert the aircraft's attributes.
STORED_VERSION_SCHEMA = schemas.AIRCRAFT_VERSION_SCHEMA | {
    "airline_code": "string",
    "merged_at": "timestamp",
    "applied": "struct<ingestion_ts: timestamp, seq: bigint>",
}


def get_latest_attributes(reports: DataFrame) -> DataFrame:
    """Return the tracked attributes and ``arrival`` of each aircraft's latest report. Nulls are not forward-filled.

    Deduplication always retains that report, so staged rows and the facts derived from them give the same result.
    """
    latest = latest_per_key(
        reports.filter("icao24 IS NOT NULL"), ["icao24"], ["ingestion_ts", "seq"]
    )
    return latest.select(
        "icao24", *TRACKED_COLUMNS, struct("ingestion_ts", "seq").alias("arrival")
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.filter("is_current")


def compare_with_history(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``change_kind`` and old and new attributes for each current version and each aircraft without one."""
    old = get_current_versions(history).select(
        "icao24", struct("valid_from", *TRACKED_COLUMNS).alias("old")
    )
    new = updates.select("icao24", struct(*TRACKED_COLUMNS).alias("new"))
    callsign_changed, country_changed = (
        ~col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in TRACKED_COLUMNS
    )
    change_kind = (
        when(col("old").isNull(), "new")
        .when(col("new").isNull(), "absent")
        .when(callsign_changed & country_changed, "both")
        .when(callsign_changed, "callsign")
        .when(country_changed, "country")
        .otherwise("unchanged")
    )
    return old.join(new, "icao24", "full").select(
        "icao24",
        col("old.valid_from").alias("old_valid_from"),
        change_kind.alias("change_kind"),
        col("old.callsign").alias("old_callsign"),
        col("old.origin_country").alias("old_country"),
        col("new.callsign").alias("new_callsign"),
        col("new.origin_country").alias("new_country"),
    )


def scd2_merge(
    current_versions: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge ``updates`` into ``current_versions`` at ``as_of``, returning the unchanged, closed and new versions.

    An aircraft gets one new version if it has no current version or any of them differs; all its current versions
    are then closed. Updates from a report older than one already applied are ignored.
    """
    current_versions = conform_to_schema(current_versions, STORED_VERSION_SCHEMA)
    attributes = struct(*TRACKED_COLUMNS)
    # If both the min and the max of the current attributes match the update, every current version matches it.
    current_summary = current_versions.groupBy("icao24").agg(
        F.min(attributes).alias("least"),
        F.max(attributes).alias("greatest"),
        F.max("applied").alias("applied"),
    )
    flagged_updates = (
        updates.join(current_summary, "icao24", "left")
        .filter(col("applied").isNull() | (col("arrival") > col("applied")))
        .withColumn(
            "changed",
            ~(
                attributes.eqNullSafe(col("least"))
                & attributes.eqNullSafe(col("greatest"))
            ),
        )
    )
    should_close = col("changed").eqNullSafe(True)
    existing_versions = current_versions.join(
        flagged_updates.select("icao24", "changed", "arrival"), "icao24", "left"
    ).withColumns(
        {
            "valid_to": when(should_close, instant(as_of)).otherwise(col("valid_to")),
            "is_current": ~should_close,
            "applied": coalesce("arrival", "applied"),
        }
    )
    new_versions = flagged_updates.filter("changed").withColumns(
        {
            "valid_from": instant(as_of),
            "valid_to": instant(OPEN_END),
            "is_current": lit(True),
            "merged_at": instant(as_of),
            "applied": col("arrival"),
        }
    )
    versions = conform_to_schema(existing_versions, STORED_VERSION_SCHEMA).unionByName(
        conform_to_schema(new_versions, STORED_VERSION_SCHEMA)
    )
    return versions.withColumn("airline_code", airline_code())


def backfill_history(states: DataFrame) -> DataFrame:
    """Rebuild in one pass the history that merging at every scheduled run would produce.

    Reports are first deduplicated per aircraft and run, so even a shared ICAO address contributes at most 288 rows
    per day to its window partition.
    """
    reports = states.dropna(subset="ingestion_ts").withColumn(
        "valid_from", first_refresh_time()
    )
    latest_per_run = latest_per_key(
        reports, ["icao24", "valid_from"], ["ingestion_ts", "seq"]
    )
    aircraft_window = Window.partitionBy("icao24").orderBy("valid_from")
    attributes = struct(*TRACKED_COLUMNS)
    next_valid_from = lead("valid_from").over(aircraft_window)
    versions = latest_per_run.withColumns(
        {
            "opens": ~attributes.eqNullSafe(lag(attributes).over(aircraft_window)),
            "applied": F.max(struct("ingestion_ts", "seq")).over(
                Window.partitionBy("icao24")
            ),
        }
    ).filter("opens")
    return versions.withColumns(
        {
            "valid_to": coalesce(next_valid_from, instant(OPEN_END)),
            "is_current": next_valid_from.isNull(),
            "merged_at": col("valid_from"),
        }
    )


def join_versions_as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Join each distinct fact to the aircraft version valid at its ingestion time, if any."""
    versions = history.select(
        "icao24",
        "valid_from",
        "valid_to",
        col("callsign").alias("version_callsign"),
        "origin_country",
    )
    events = facts.select("seq", "icao24", "ingestion_ts")
    return with_valid_version(
        events, versions, key="icao24", time="ingestion_ts", event_id="seq"
    ).drop("valid_to")


class HistoryTable:
    """Aircraft history table. Each merge writes one batch with the newly closed versions and all current versions.

    Closed versions are written once and never read by a merge, so merge cost scales with the number of aircraft
    rather than the length of the history.
    """

    def __init__(self, spark: SparkSession, location: str):
        partitioning = Partitioning({"is_current": "boolean"})
        self.table = BatchTable(
            spark,
            location,
            STORED_VERSION_SCHEMA,
            partitioning,
            sort_by=["icao24", "valid_from"],
        )

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self.table.last() is not None

    def read(self) -> DataFrame:
        """Read all versions."""
        return self._versions(self.table.contents().batches)

    def open_versions(self) -> DataFrame:
        """Read the current versions, scanning only the latest batch."""
        latest_batch = self.table.last()
        return get_current_versions(
            self._versions([latest_batch] if latest_batch else [])
        )

    def initialize(self, versions: DataFrame, label: str = "") -> Batch | None:
        """Initialize the table with imported or backfilled history. Repeatable only as a retry with the same label."""
        if self.exists() and not self.table.labelled(label):
            raise ValueError(f"{self.table.folder.location} already holds a history")
        return self.table.append(
            versions.withColumn("airline_code", airline_code()), label
        )

    def merge(
        self, reports: DataFrame, as_of: datetime, label: str = ""
    ) -> Batch | None:
        """Merge each aircraft's latest attributes from ``reports``, effective at ``as_of``.

        ``as_of`` is clamped to after the previous merge, so a backdated rerun cannot close a version before it starts.
        """
        current_versions = self.open_versions()
        if last_merged_at := max_timestamp(current_versions, "merged_at"):
            as_of = max(utc(as_of), last_merged_at + MICROSECOND)
        return self.table.append(
            scd2_merge(current_versions, get_latest_attributes(reports), as_of), label
        )

    def compact(self) -> Batch | None:
        """Compact the history into one batch, dropping stale current rows. Must not run concurrently with a merge."""
        active_batches = self.table.contents().batches
        if len(active_batches) < 2:
            return None
        return self.table.append(
            self._versions(active_batches),
            supersedes=[batch.folder for batch in active_batches],
        )

    def _versions(self, batches: list[Batch]) -> DataFrame:
        latest_batch_id = batches[-1].id if batches else None
        return (
            self.table.read(batches)
            .filter(~col("is_current") | (col("batch") == latest_batch_id))
            .drop("batch")
        )
