"""Exact windowed aggregates that support arbitrarily late data.

A watermark would drop late reports, and without one Spark's state store would grow unbounded. Instead, each micro-batch
is reduced to per-aircraft partial aggregates, stored by day. The affected groups are then recomputed from their partials
and upserted. The cost of a batch depends only on the days it touches, and the streaming query itself is stateless.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.functions import clock
from aerolake.functions.clock import HOUR, RECENT_WINDOW, REFRESH_INTERVAL
from aerolake.functions.regions import Regions, classify_region
from aerolake.operators.ranking import latest_per_key
from aerolake.plans.detail.facts import enrich_states
from aerolake.plans.marts import traffic
from aerolake.schemas import Schema
from aerolake.sources.keyed_table import KeyedTable, TableLayout
from aerolake.sources.parts_table import PartialAggregateTable
from aerolake.sources.unique_table import DeduplicatedTable
from aerolake.streaming.schedule import Schedule


class IncrementalAggregate(ABC):
    """Base class for incrementally maintained aggregates.

    Subclasses define the report columns to read (``inputs``), the output table ``layout``, the partial aggregate schema
    (``part``), and the key of the groups that are recomputed as a whole (``unit``), with its time column first.
    """

    inputs = ("seq", "icao24", "time_position", "latitude", "longitude", "ingestion_ts")
    layout: TableLayout
    part: Schema
    unit: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        self.parts = PartialAggregateTable(
            spark, f"{location}/parts", self.part, self.unit
        )
        self.table = KeyedTable(spark, f"{location}/{self.layout.name}", self.layout)
        self.own_tables = [self.parts, self.table]

    @abstractmethod
    def reduce(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        """Compute partial aggregates for a micro-batch of staged reports."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into result rows. The input must contain all partials for each of its groups."""

    def start(self, reports: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query over staged reports.

        Columns are pruned here because projections inside ``foreachBatch`` are not pushed down to the scan.
        """
        return schedule.start_batches(
            reports.select(*self.inputs), self.apply, self.own_tables
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Store a micro-batch's partial aggregates and upsert the affected groups. Idempotent per batch label."""
        if appended := self.parts.append(
            self.reduce(batch_df, batch_label), batch_label
        ):
            self.table.append(
                self.combine(self.parts.of_units_in([appended])), batch_label
            )

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self.table.newest()


class AirportHours(IncrementalAggregate):
    """Counts distinct aircraft near each airport per event hour, and how many appear only in late reports.

    An aircraft is late if its first report for that airport and hour was ingested after the refresh following the
    end of the hour. ``settled_at`` is when the last aircraft was first seen.
    """

    layout = TableLayout(
        "airport_hours",
        {
            "airport_iata": "string",
            "airport_name": "string",
            "hour": "timestamp",
            "unique_aircraft": "bigint",
            "late_aircraft": "bigint",
            "settled_at": "timestamp",
        },
        key=("airport_iata", "hour"),
        by_month="hour",
    )
    part = traffic.VISITOR_SCHEMA
    unit = traffic.AIRPORT_HOUR_KEY

    def __init__(self, spark: SparkSession, location: str, airports: DataFrame):
        super().__init__(spark, location)
        self.airports = airports

    def reduce(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        return traffic.get_distinct_airport_visitors(batch_df, self.airports)

    def combine(self, partials: DataFrame) -> DataFrame:
        first_arrivals = partials.groupBy(*self.unit, "icao24").agg(
            F.min("arrival").alias("arrival")
        )
        counts = first_arrivals.groupBy(*self.unit).agg(
            count("icao24").alias("unique_aircraft"),
            count_if(col("arrival") > col("hour") + (HOUR + REFRESH_INTERVAL)).alias(
                "late_aircraft"
            ),
            F.max("arrival").alias("settled_at"),
        )
        return traffic.add_airport_name(counts, self.airports)


class AirlineDays(IncrementalAggregate):
    """Computes airline metrics per full event day, including the final minutes that the daily mart misses."""

    inputs = (
        "seq",
        "icao24",
        "callsign",
        "time_position",
        "latitude",
        "longitude",
        "baro_altitude",
        "velocity",
    )
    layout = TableLayout(
        "airline_days",
        {
            "airline_code": "string",
            "date": "date",
            "reports": "bigint",
            "flight_count": "bigint",
            "avg_altitude": "double",
            "avg_speed": "double",
            "countries": "int",
        },
        key=("airline_code", "date"),
        by_month="date",
    )
    part = traffic.AIRLINE_PARTIAL_SCHEMA
    unit = traffic.AIRLINE_DAY_KEY

    def __init__(self, spark: SparkSession, location: str, regions: Regions):
        super().__init__(spark, location)
        self.regions = regions
        dedup_key = ("seq", *schemas.FACT_KEY)
        counted_schema = {
            name: schemas.FACT_SCHEMA[name]
            for name in (
                *dedup_key,
                "airline_code",
                "region",
                "baro_altitude",
                "velocity",
            )
        }
        # Sums would double-count a report ingested twice, so store the counted reports for deduplication.
        self.counted = DeduplicatedTable(
            spark, f"{location}/counted", counted_schema, dedup_key
        )
        self.own_tables.append(self.counted)

    def reduce(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        reports = enrich_states(
            batch_df.filter(clock.has_event_time()), self.regions
        ).filter(col("airline_code") != "")
        inserted = self.counted.insert_new(
            reports.select(*self.counted.schema), batch_label
        )
        return traffic.compute_airline_partials(
            self.counted.read([inserted] if inserted else []),
            col("event_date").alias("date"),
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.unit).agg(
            F.sum("reports").alias("reports"), *traffic.airline_agg_exprs()
        )


class RegionWindows(IncrementalAggregate):
    """Counts aircraft per region in 15-minute ingestion-time windows (end exclusive) that slide every five minutes."""

    layout = TableLayout(
        "region_windows",
        {"window_end": "timestamp", "region": "string", "aircraft_count": "bigint"},
        key=("window_end", "region"),
        by_month="window_end",
    )
    part = {
        "window_end": "timestamp",
        "icao24": "string",
        "time_position": "bigint",
        "ingestion_ts": "timestamp",
        "seq": "bigint",
        "region": "string",
    }
    unit = ("window_end",)
    order = ("time_position", "ingestion_ts", "seq")

    def __init__(self, spark: SparkSession, location: str, regions: Regions):
        super().__init__(spark, location)
        self.regions = regions

    def reduce(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        """Explode each aircraft's latest report per five-minute bucket into its three overlapping windows.

        Earlier reports in a bucket can never be the latest in a window, so they are dropped first.
        """
        bucket_start = col("slot")
        bucketed = batch_df.withColumn(
            "slot", clock.floor_time("ingestion_ts", REFRESH_INTERVAL)
        ).dropna(subset="slot")
        window_ends = sequence(
            bucket_start + REFRESH_INTERVAL,
            bucket_start + RECENT_WINDOW,
            lit(REFRESH_INTERVAL),
        )
        latest = latest_per_key(bucketed, ["icao24", "slot"], self.order)
        return latest.withColumn("region", classify_region(self.regions)).withColumn(
            "window_end", explode(window_ends)
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        """Count each aircraft in the region of its latest report per window.

        Superseded partials still produce a row for their region, so a region emptied by a late report is reset to 0.
        """
        latest_first = Window.partitionBy("window_end", "icao24").orderBy(
            *map(desc_nulls_last, self.order)
        )
        ranked = partials.withColumn("wins", row_number().over(latest_first) == 1)
        return ranked.groupBy("window_end", "region").agg(
            count_if("wins").alias("aircraft_count")
        )

    def read(self) -> DataFrame:
        return super().read().filter(col("aircraft_count") > 0)
