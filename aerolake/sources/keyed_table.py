"""Merge-on-read Parquet upserts: writers append versions, readers select the latest per key, compaction drops the rest."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from aerolake.functions.clock import instant, month_of, utc
from aerolake.operators.joins import union_batches
from aerolake.operators.ranking import latest_per_key
from aerolake.schemas import Schema, create_empty_df
from aerolake.sources.batch_table import (
    APPEND,
    NULL_PARTITION,
    SUPERSEDES_DIR,
    UNPARTITIONED,
    Batch,
    Partitioning,
)
from aerolake.sources.watched_table import StreamableTable

# These columns are null except in rows written by :meth:`KeyedTable.revise`.
REVISION_SCHEMA = {"revision": "bigint", "retracted": "boolean"}


@dataclass(frozen=True, eq=False)
class TableLayout:
    """The schema, key, partitioning and version ordering of a keyed table.

    Readers see ``columns``; ``internal`` columns are stored but hidden. ``by_month`` optionally names a time column
    for monthly partitioning. The ``version`` columns that are present determine the latest row for each key: by default
    the run time, then the run's revision, then the write batch, then the report sequence number.
    """

    name: str
    columns: Schema
    key: tuple[str, ...]
    by_month: str | None = None
    internal: Schema = field(default_factory=dict)
    version: tuple[str, ...] = ("updated_at", "revision", "batch", "seq")

    def newest(
        self,
        versions_df: DataFrame,
        since: datetime | None = None,
        with_internal: bool = False,
    ) -> DataFrame:
        """Return the latest row per key. ``since`` is an inclusive lower bound on ``by_month`` and prunes older months."""
        available_cols = versions_df.columns
        if since is not None:
            versions_df = versions_df.filter(col(self.by_month) >= instant(since))
            if "month" in available_cols:
                versions_df = versions_df.filter(col("month") >= f"{utc(since):%Y%m}")
        latest_df = latest_per_key(
            versions_df,
            self.key,
            [name for name in self.version if name in available_cols],
        )
        if "retracted" in available_cols:
            latest_df = latest_df.filter("retracted IS NOT TRUE")
        return latest_df.select(
            *self.columns, *(self.internal if with_internal else ())
        )


class KeyedTable(StreamableTable):
    """A table where :meth:`append` upserts: newer rows replace those with the same key, and other keys are unchanged."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout):
        monthly_partitioning = Partitioning(
            {"month": "string"}, lambda: {"month": month_of(layout.by_month)}
        )
        partitioning = monthly_partitioning if layout.by_month else UNPARTITIONED
        super().__init__(
            spark,
            location,
            layout.columns | layout.internal | REVISION_SCHEMA,
            partitioning,
            sort_by=layout.key,
        )
        self.layout = layout

    def newest(self, since: datetime | None = None) -> DataFrame:
        """Return the latest row per key, excluding retracted keys."""
        return self.layout.newest(self.read(), since)

    def revise(
        self, df: DataFrame, run_at: datetime, revision: int, label: str = ""
    ) -> Batch | None:
        """Replace the output of the run at ``run_at`` with ``df``, writing tombstones for its keys missing from ``df``."""
        run_keys_df = (
            self.read()
            .filter(col("updated_at") == instant(run_at))
            .select(*self.layout.key, "updated_at")
        )
        tombstones_df = (
            run_keys_df.distinct()
            .join(df, [*self.layout.key], "left_anti")
            .withColumn("retracted", lit(True))
        )
        return self.append(
            union_batches(df, tombstones_df).withColumn("revision", lit(revision)),
            label,
        )

    def as_sql(self) -> str:
        """Return the SQL for a view equivalent to :meth:`newest`, evaluated at query time.

        Each query lists the table directory but opens no files superseded by a batch in its final location. An empty
        batch 0 is written first, so that the schema can be inferred while the table has no rows.
        """
        seed_path = f"kind={APPEND}/batch=0" + "".join(
            f"/{name}=0" for name in self.partitioning.schema
        )
        if not self.folder.exists(f"{SUPERSEDES_DIR}/0"):
            create_empty_df(self.spark, self.schema).write.mode("append").parquet(
                self.folder / seed_path
            )
            self.folder.create(f"{SUPERSEDES_DIR}/0")
        location = self.folder.uri.replace("`", "``")
        layout = self.layout
        order_by = ", ".join(
            f"{name} DESC" for name in layout.version if name in self._stored_schema
        )
        batch_path_sql = "concat('kind=', kind, '/batch=', batch)"
        partition_path_sql = " || ".join(
            [
                batch_path_sql,
                *(f"'/{name}=' || {name}" for name in self.partitioning.schema),
            ]
        )
        return f"""
            WITH superseded AS (
                SELECT collect_set(value) FROM text.`{location}/{SUPERSEDES_DIR}/*`
                WHERE _metadata.file_name IN (SELECT string(batch) FROM parquet.`{location}` WHERE kind <> '{APPEND}')
            )
            SELECT {", ".join(layout.columns)}
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {", ".join(layout.key)} ORDER BY {order_by}) AS rank_no
                FROM parquet.`{location}`
                WHERE NOT arrays_overlap((SELECT * FROM superseded), array_compact(array({batch_path_sql}, {partition_path_sql})))
            )
            WHERE rank_no = 1 AND retracted IS NOT TRUE
        """

    def compact(self) -> Batch | None:
        """Compact to one row per key. Only partitions with superseded rows are rewritten, and readers see no change."""
        partition = concat(lit("month="), coalesce("month", lit(NULL_PARTITION)))
        key_groups = self.read().groupBy(
            (partition if self.layout.by_month else lit("")).alias("part"),
            *self.layout.key,
        )
        stale_partitions = {
            name
            for (name,) in key_groups.count()
            .filter("count > 1")
            .select("part")
            .distinct()
            .collect()
        }
        stale_paths = self.folders_to_rewrite(
            lambda name, paths: name in stale_partitions
        )
        if not stale_paths:
            return None
        return self.append(
            self.layout.newest(self.read_folders(stale_paths), with_internal=True),
            supersedes=stale_paths,
        )
