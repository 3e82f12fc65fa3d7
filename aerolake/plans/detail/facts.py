"""Facts: one report per aircraft and position time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    struct,
)

from aerolake import schemas
from aerolake.functions import clock
from aerolake.functions.geo import has_position
from aerolake.functions.regions import Regions, classify_region
from aerolake.functions.text import airline_code
from aerolake.operators.ranking import latest_per_key, top_per_key
from aerolake.schemas import FACT_KEY, get_arrival_order_columns
from aerolake.sources.batch_table import Partitioning
from aerolake.sources.unique_table import DeduplicatedTable


def dedup_states(
    states: DataFrame,
    ingested_since: datetime | None = None,
    happened_since: datetime | None = None,
) -> DataFrame:
    """Keep the last ingested report per aircraft and position time. Null position times are treated as equal.

    Both cutoffs are pushed down to the scan, before any shuffle. This is equivalent to filtering after deduplication,
    because the event time is part of the key and the retained row has the latest ingestion time for its key.
    """
    if ingested_since is not None:
        states = states.filter(col("ingestion_ts") >= clock.instant(ingested_since))
    if happened_since is not None:
        states = states.filter(clock.is_event_since(happened_since))
    return latest_per_key(states, FACT_KEY, get_arrival_order_columns(states))


def dedup_with_counts(states: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedup_states`, adding each key's input row count as ``copies``."""
    order_cols = get_arrival_order_columns(states)
    payload_cols = [
        name for name in states.columns if name not in (*FACT_KEY, *order_cols)
    ]
    return (
        states.groupBy(*FACT_KEY)
        .agg(
            F.max(struct(*order_cols, *payload_cols)).alias("winner"),
            count("*").alias("copies"),
        )
        .select(*FACT_KEY, "winner.*", "copies")
        .select(*states.columns, "copies")
    )


def enrich_states(states: DataFrame, regions: Regions) -> DataFrame:
    """Add ``airline_code`` and ``region``."""
    return states.withColumns(
        {"airline_code": airline_code(), "region": classify_region(regions)}
    )


def track_points(facts: DataFrame) -> DataFrame:
    """Keep the facts usable as track points: those with an event time and both coordinates."""
    return facts.filter(clock.has_event_time() & has_position())


def backfill_facts(states: DataFrame) -> DataFrame:
    """Rebuild in one pass the facts that scheduled runs would store: each key's latest report in its first run."""
    order_cols = [
        clock.first_refresh_time(),
        *map(desc, get_arrival_order_columns(states)),
    ]
    return top_per_key(
        states.dropna(subset="ingestion_ts"), FACT_KEY, order_cols, 1
    ).drop("rank_no")


def add_ignored_report_counts(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``run_at`` and ``ignored_later`` (the key's distinct report count in later runs) to backfilled facts."""
    reports = states.dropna(subset="ingestion_ts").select(
        *FACT_KEY, "seq", clock.first_refresh_time().alias("run_at")
    )
    late_report_counts = (
        reports.groupBy(*FACT_KEY, "run_at")
        .agg(count_distinct("seq").alias("reports"))
        .groupBy(*(col(name).alias(f"_{name}") for name in FACT_KEY))
        .agg((F.sum("reports") - min_by("reports", "run_at")).alias("ignored_later"))
        .filter("ignored_later > 0")
    )
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in FACT_KEY]
    ignored_count = coalesce("ignored_later", lit(0)).alias("ignored_later")
    return facts.join(late_report_counts, join_condition, "left").select(
        *facts.columns, clock.first_refresh_time().alias("run_at"), ignored_count
    )


def reconcile_layers(states: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Count each ingestion hour's rows as ``replayed``, ``superseded``, ``already_stored`` or ``appended``."""
    counts_by_seq = states.groupBy("seq", clock.ingestion_hour()).count()
    staged = counts_by_seq.select(
        "ingestion_hour", col("count").alias("rows"), lit(1).alias("reports")
    )
    # Deduplication keeps each key's last ingested report, so max(ingestion_ts) is enough to derive the fact's hour.
    facts = (
        states.select(*FACT_KEY, "ingestion_ts", lit(False).alias("stored"))
        .unionByName(
            stored_facts.select(*FACT_KEY, lit(True).alias("stored")),
            allowMissingColumns=True,
        )
        .groupBy(*FACT_KEY)
        .agg(
            F.max("ingestion_ts").alias("ingestion_ts"),
            F.max("stored").alias("known"),
            F.min("stored").alias("old"),
        )
        .filter(~col("old"))
        .select(clock.ingestion_hour(), "known")
    )
    return (
        staged.unionByName(facts, allowMissingColumns=True)
        .groupBy("ingestion_hour")
        .agg(
            F.sum("rows").alias("staged"),
            (F.sum("rows") - F.sum("reports")).alias("replayed"),
            (F.sum("reports") - count("known")).alias("superseded"),
            count_if("known").alias("already_stored"),
            count_if(~col("known")).alias("appended"),
        )
    )


class FactTable(DeduplicatedTable):
    """Fact table partitioned by event date and ingestion date, so filters on either can prune partitions."""

    def __init__(self, spark: SparkSession, location: str):
        partitioning = Partitioning(
            {"event_date": "date", "ingestion_date": "date"},
            lambda: {
                "event_date": clock.event_date(),
                "ingestion_date": clock.date_of("ingestion_ts"),
            },
            cluster=clock.event_hour,
        )
        super().__init__(spark, location, schemas.FACT_SCHEMA, FACT_KEY, partitioning)

    def ingested_since(self, cutoff: datetime) -> DataFrame:
        """Return the facts ingested at or after ``cutoff``."""
        start_date = clock.utc(cutoff).date().isoformat()
        facts = self.read_partitions(
            "ingestion_date", lambda date: date is not None and date >= start_date
        )
        return facts.filter(col("ingestion_ts") >= clock.instant(cutoff)).select(
            *self.schema
        )
