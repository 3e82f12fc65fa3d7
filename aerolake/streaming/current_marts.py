"""Refresh the three marts that cover the last 15 minutes after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.functions.clock import RECENT_WINDOW
from aerolake.functions.regions import Regions
from aerolake.operators.ranking import max_timestamp
from aerolake.plans.detail.facts import dedup_states, enrich_states
from aerolake.plans.lake import Lake
from aerolake.plans.marts import runs
from aerolake.plans.marts.anomalies import LOW_ALTITUDE, UNUSUAL_SPEED
from aerolake.plans.marts.refresh import current_marts
from aerolake.plans.marts.store import ANOMALIES, FLIGHTS_CURRENT
from aerolake.session import map_concurrently
from aerolake.sources.batch_table import BatchTable
from aerolake.sources.keyed_table import TableLayout
from aerolake.streaming.schedule import Schedule


class CurrentMarts:
    """Keeps the current-flights, region and anomaly marts of a lake up to date from staged reports.

    The as-of time is the maximum ingestion time seen so far, so it is monotonic and replays are deterministic. The state
    is the facts from the preceding 15 minutes, which each micro-batch writes as a new snapshot at ``location``.
    """

    def __init__(
        self, lake: Lake, location: str, airports: DataFrame, regions: Regions
    ):
        self.lake = lake
        self.airports = airports
        self.regions = regions
        self.windows = BatchTable(lake.spark, location, schemas.FACT_SCHEMA)

    def start(self, reports_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a streaming query that consumes staged reports."""
        return schedule.start_batches(
            reports_df.select(*schemas.BASE_FACT_SCHEMA).dropna(subset="icao24"),
            self.apply,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Advance the window and refresh the marts, replacing the previous refresh if the as-of time is unchanged."""
        committed = self.windows.labelled(label)
        prior_windows = (
            window
            for window in self.windows.newest_first()
            if committed is None or window.number < committed.number
        )
        previous_window = next(prior_windows, None)
        expired_window = next(prior_windows, None)
        previous_df = self.windows.read(
            [previous_window] if previous_window else []
        ).select(*schemas.BASE_FACT_SCHEMA)
        reports_df = previous_df.unionByName(batch_df.select(*schemas.BASE_FACT_SCHEMA))
        as_of = max_timestamp(reports_df, "ingestion_ts")
        if as_of is None:
            return
        # Retain the previous window until the next micro-batch, because a replay of this one starts from it.
        facts_df = enrich_states(
            dedup_states(reports_df, ingested_since=as_of - RECENT_WINDOW), self.regions
        )
        window = self.windows.append(
            facts_df, label, [expired_window.folder] if expired_window else ()
        )
        recent_df = runs.filter_recent_states(
            self.windows.read([window]).drop("batch"), as_of
        )
        as_of_unchanged = (
            previous_window is not None
            and max_timestamp(previous_df, "ingestion_ts") == as_of
        )

        def write_mart(mart: TableLayout) -> None:
            table = self.lake.marts[mart]
            mart_df = builders[mart]()
            if as_of_unchanged:
                table.revise(mart_df, as_of, window.id, label)
            else:
                table.append(mart_df, label)

        with current_marts(
            recent_df, self.lake.history.open_versions(), self.airports
        ) as builders:
            map_concurrently(self.lake.spark, write_mart, builders)

    def read(self) -> DataFrame:
        """Return the aircraft from the latest refresh, with flags for the anomaly rules they triggered."""
        flights_df = self.lake.marts.newest_run(FLIGHTS_CURRENT).select(
            "icao24", "seq", "region", "updated_at"
        )
        anomaly_types = (LOW_ALTITUDE, UNUSUAL_SPEED)
        flags_df = (
            self.lake.marts.newest_run(ANOMALIES)
            .groupBy("icao24", "updated_at")
            .agg(
                *(
                    bool_or(col("anomaly_type") == anomaly_type).alias(anomaly_type)
                    for anomaly_type in anomaly_types
                )
            )
        )
        flagged_df = flights_df.join(flags_df, ["icao24", "updated_at"], "left").fillna(
            False
        )
        return flagged_df.select(
            "icao24", "seq", "region", *anomaly_types, col("updated_at").alias("as_of")
        )
