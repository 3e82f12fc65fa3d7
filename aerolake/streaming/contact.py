"""Sessionize reports into periods of continuous contact with each aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.clock import RECENT_WINDOW, floor_time
from aerolake.operators.ranking import min_timestamp
from aerolake.sources.keyed_table import KeyedTable, TableLayout
from aerolake.streaming.schedule import Schedule

# A period merged into an earlier one is overwritten with an ``absorbed`` tombstone that has the merged period's end time.
CONTACT_PERIODS = TableLayout(
    "contact_periods",
    {
        "icao24": "string",
        "first_heard": "timestamp",
        "last_heard": "timestamp",
        "reports": "bigint",
    },
    key=("icao24", "first_heard"),
    by_month="last_heard",
    internal={"absorbed": "boolean"},
    version=("last_heard", "batch"),
)


class ContactPeriods:
    """Maintains ingestion-time sessions with a 15-minute inactivity gap.

    A watermarked session window would drop out-of-order reports. Here they can extend a period or merge two at any
    time, because each micro-batch is merged into the stored periods that are recent enough to be affected.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, location, CONTACT_PERIODS)

    def start(self, reports_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a streaming query that consumes staged reports."""
        return schedule.start_batches(
            reports_df.select("icao24", "ingestion_ts").dropna(),
            self.apply,
            [self.table],
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge one micro-batch and upsert the changed periods. Idempotent for a given ``label``."""
        min_ts = min_timestamp(batch_df, "ingestion_ts")
        if min_ts is None:
            return
        # Pre-aggregate into 15-minute buckets, which cannot contain a session gap: at most 96 rows per aircraft per day.
        new_df = batch_df.groupBy(
            "icao24", floor_time("ingestion_ts", RECENT_WINDOW)
        ).agg(
            F.min("ingestion_ts").alias("first_heard"),
            F.max("ingestion_ts").alias("last_heard"),
            count("*").alias("reports"),
        )
        stored_df = self._periods(
            CONTACT_PERIODS.newest(
                self.table.read(), since=min_ts - RECENT_WINDOW, with_internal=True
            )
        )
        union_df = new_df.selectExpr(
            *CONTACT_PERIODS.columns, "true AS new"
        ).unionByName(stored_df.selectExpr("*", "false AS new"))
        self.table.append(_merge_changed_periods(union_df), label)

    def read(self) -> DataFrame:
        """Return all periods, flagged ``lost`` if they ended over 15 minutes before the latest report of any aircraft."""
        versions_df = self.table.read()
        as_of = versions_df.agg(F.max("last_heard")).scalar()
        periods_df = self._periods(
            CONTACT_PERIODS.newest(versions_df, with_internal=True)
        )
        return periods_df.withColumn("lost", col("last_heard") + RECENT_WINDOW < as_of)

    @staticmethod
    def _periods(latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(~col("absorbed")).drop("absorbed")


def _merge_changed_periods(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals at most 15 minutes apart. Return periods with new data and tombstones for absorbed stored periods."""
    aircraft_window = Window.partitionBy("icao24").orderBy("first_heard", "new")
    previous_end = F.max("last_heard").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    period_window = Window.partitionBy("icao24", "start")
    return (
        intervals_df.withColumn(
            "opens",
            coalesce(col("first_heard") > previous_end + RECENT_WINDOW, lit(True)),
        )
        .withColumn(
            "start", F.max(when(col("opens"), col("first_heard"))).over(aircraft_window)
        )
        .withColumns(
            {
                "last_heard": F.max("last_heard").over(period_window),
                "reports": F.sum("reports").over(period_window),
                "changed": F.max("new").over(period_window),
                "absorbed": col("first_heard") > col("start"),
            }
        )
        .filter(col("changed") & (col("opens") | (col("absorbed") & ~col("new"))))
    )
