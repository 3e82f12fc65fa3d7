"""Streaming jobs that maintain per-aircraft tables from staged reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.functions.clock import EPOCH, MICROSECOND
from aerolake.functions.regions import Regions
from aerolake.operators.ranking import max_timestamp
from aerolake.plans.detail.history import TRACKED_COLUMNS
from aerolake.plans.detail.refresh import apply_reports, detail_columns
from aerolake.plans.lake import Lake
from aerolake.sources.keyed_table import KeyedTable, TableLayout
from aerolake.sources.unique_table import DeduplicatedTable
from aerolake.streaming.schedule import Schedule

POSITION_COLUMNS = ("longitude", "latitude", "baro_altitude", "velocity")

FIRST_ARRIVAL_SCHEMA = {
    name: schemas.STATE_SCHEMA[name]
    for name in (
        "icao24",
        "time_position",
        "seq",
        "callsign",
        *POSITION_COLUMNS,
        "ingestion_ts",
    )
}

LATEST_POSITIONS = TableLayout(
    "latest_positions",
    {
        name: schemas.STATE_SCHEMA[name]
        for name in (
            "icao24",
            "seq",
            "callsign",
            "time_position",
            *POSITION_COLUMNS,
            "true_track",
            "on_ground",
            "ingestion_ts",
        )
    },
    key=("icao24",),
)


class DetailTables:
    """Maintains a lake's fact table and aircraft history. Streaming replacement for the batch detail job."""

    def __init__(self, lake: Lake, regions: Regions):
        self.lake, self.regions = lake, regions

    def start(self, reports: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query over staged reports."""
        return schedule.start_batches(
            detail_columns(reports), self.apply, [self.lake.facts, self.lake.history]
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply a micro-batch as of its latest ingestion time, but always after the latest ``valid_from``.

        This keeps version intervals free of gaps and overlaps even when batches arrive out of order.
        """
        max_valid_from = max_timestamp(self.lake.history.open_versions(), "valid_from")
        as_of = max_timestamp(batch_df, "ingestion_ts") or EPOCH
        if max_valid_from is not None:
            as_of = max(as_of, max_valid_from + MICROSECOND)
        apply_reports(self.lake, batch_df, as_of, self.regions, batch_label)

    def read(self) -> DataFrame:
        """Return the fact count, version counts and current attributes of each aircraft."""
        current_version = when(
            col("is_current"), struct(*TRACKED_COLUMNS, "airline_code")
        )
        version_summary = (
            self.lake.history.read()
            .groupBy("icao24")
            .agg(
                count_if("is_current").alias("open_versions"),
                F.max(current_version).alias("open"),
                count("*").alias("versions"),
            )
        )
        fact_counts = (
            self.lake.facts.read().groupBy("icao24").agg(count("*").alias("fact_rows"))
        )
        joined = fact_counts.join(version_summary, "icao24", "full")
        return joined.select(
            "icao24", "fact_rows", "open_versions", "open.*", "versions"
        )


class FirstArrivals:
    """Deduplicates aircraft positions, emitting each one in the micro-batch where it first arrives.

    Duplicates can arrive days later, so a watermark could never safely evict a key. Deduplicating against the output
    table instead needs no state store, and each batch is checked against only the days that it touches.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = DeduplicatedTable(
            spark, location, FIRST_ARRIVAL_SCHEMA, schemas.FACT_KEY
        )

    def start(self, reports: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query over staged reports."""
        return schedule.start_batches(
            reports.select(*FIRST_ARRIVAL_SCHEMA), self.table.insert_new, [self.table]
        )

    def read(self) -> DataFrame:
        """Return all deduplicated positions written so far."""
        return self.table.read().select(*FIRST_ARRIVAL_SCHEMA)


class LatestPositions:
    """Maintains each aircraft's latest report by position time. The state is one row per aircraft."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, location, LATEST_POSITIONS)

    def start(self, reports: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query over staged reports, upserting the aircraft seen in each micro-batch."""
        order_cols = ["time_position", "ingestion_ts", "seq"]
        value_cols = [
            name
            for name in LATEST_POSITIONS.columns
            if name not in ("icao24", *order_cols)
        ]
        latest = reports.groupBy("icao24").agg(
            F.max(struct(*order_cols, *value_cols)).alias("latest")
        )
        return schedule.start_batches(
            latest.select("icao24", "latest.*"), self._publish, [self.table], "update"
        )

    def read(self) -> DataFrame:
        """Return the latest position of every aircraft seen so far."""
        return self.table.newest()

    def _publish(self, updates: DataFrame, batch_label: str) -> None:
        """Upsert the updated rows.

        The label is ignored because a replayed batch must run again to restore its state. The upsert is idempotent.
        """
        self.table.append(updates)
