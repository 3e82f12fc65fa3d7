"""Per-aircraft partial aggregates, used to recompute exact metrics without rescanning the reports.

Distinct counts are not additive, so any metric affected by a late report must be recomputed. Each batch of reports
is therefore pre-aggregated once, to about one row per aircraft, and only these partial aggregates are read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from aerolake.functions.clock import utc
from aerolake.operators.joins import broadcast_if_small
from aerolake.schemas import Schema
from aerolake.sources.batch_table import (
    Batch,
    BatchTable,
    Partitioning,
    get_partition_value,
)

SOURCE_LABEL = "source"


class PartialAggregateTable(BatchTable):
    """Partial aggregates for metrics grouped by ``group_cols``. The first is a date or timestamp used to partition by day."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        group_cols: Sequence[str],
    ):
        time_col = col(group_cols[0])
        by_day = Partitioning(
            {"day": "string"},
            lambda: {"day": date_format(time_col, "yyyyMMdd")},
            cluster=lambda: time_col,
        )
        super().__init__(spark, location, schema, by_day)
        self.unit = list(group_cols)

    def follow(
        self,
        source: BatchTable,
        aggregate: Callable[[DataFrame], DataFrame],
        fingerprint: str = "",
        full_refresh: bool = False,
    ) -> None:
        """Append partial aggregates for the unprocessed ``source`` batches.

        ``fingerprint`` identifies everything else that ``aggregate`` depends on. If it has changed or ``full_refresh``
        is set, all partial aggregates are replaced atomically.
        """
        last_fingerprint, _, last_processed = self.last_label(SOURCE_LABEL) or (
            fingerprint,
            "",
            0,
        )
        full_refresh = full_refresh or last_fingerprint != fingerprint
        if new_batches := source.added_since(
            0 if full_refresh else int(last_processed)
        ):
            last_batch_number, live_batches, _ = self.contents()
            label = f"{SOURCE_LABEL}-{fingerprint}-{last_batch_number}-{new_batches[-1].number}"
            self.append(
                aggregate(source.read(new_batches)),
                label,
                [b.folder for b in live_batches] if full_refresh else (),
            )

    def since(self, start_time: datetime) -> DataFrame:
        """Return the partial aggregates from the day of ``start_time`` onwards."""
        return self.read_partitions(
            "day", lambda day: day is not None and day >= f"{utc(start_time):%Y%m%d}"
        )

    def of_units_in(self, batches: Sequence[Batch]) -> DataFrame:
        """Return all partial aggregates for the groups affected by the latest ``batches``."""
        new_df = self.read(batches)
        if batches[0].number == 1:
            return new_df
        days = {
            get_partition_value(partition, "day")
            for partition in self.partition_folders(batches)
        }
        group_keys_df = broadcast_if_small(new_df.select(*self.unit).distinct())
        return self.read_partitions("day", lambda day: day in days).join(
            group_keys_df, self.unit, "left_semi"
        )
