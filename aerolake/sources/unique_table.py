"""An insert-only table of reports, deduplicated by key with first-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, lit, when

from aerolake.functions.clock import event_date, event_hour, has_event_time
from aerolake.operators.joins import latest_for_new_keys
from aerolake.operators.ranking import latest_per_key
from aerolake.schemas import Schema, get_arrival_order_columns
from aerolake.sources.batch_table import Batch, BatchTable, Partitioning

BY_EVENT_DATE = Partitioning(
    {"event_date": "date"}, lambda: {"event_date": event_date()}, cluster=event_hour
)

# More range predicates would cost the scan more than they save. Merging the closest ranges only reads extra rows.
MAX_TIME_RANGES = 64


class DeduplicatedTable(BatchTable):
    """A table partitioned by event date and sorted by ``time_position``, which is part of the key. Deduplicating a
    batch therefore scans only the minutes that it covers, regardless of the table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        partitioning: Partitioning = BY_EVENT_DATE,
    ):
        super().__init__(
            spark, location, schema, partitioning, sort_by=["time_position"]
        )
        self.key = key

    def insert_new(self, rows: DataFrame, label: str = "") -> Batch | None:
        """Insert the latest row by arrival order for each key not yet in the table. Key comparison is null-safe."""
        if existing_batch := self.labelled(label):
            return existing_batch
        if self.last() is None:
            return self.append(
                latest_per_key(rows, self.key, get_arrival_order_columns(rows)), label
            )
        return self.append(
            latest_for_new_keys(
                rows, self.around(rows), self.key, get_arrival_order_columns(rows)
            ),
            label,
        )

    def around(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose ``time_position`` may occur in ``rows``.

        Other date partitions are not listed, and the time filter is pushed down to the scan. The driver collects one
        row per affected hour, with a bitmask of its minutes; the range of event times bounds the number of rows.
        """
        hour = when(has_event_time(), floor(col("time_position") / 3600))
        minute_mask = expr(
            "bit_or(shiftleft(1L, int(pmod(time_position, 3600) div 60)))"
        )
        hourly_masks = (
            rows.groupBy(event_date().cast("string"), hour).agg(minute_mask).collect()
        )
        dates = {date for date, _, _ in hourly_masks}
        starts = [
            3600 * hour + 60 * n
            for date, hour, mask in hourly_masks
            if date
            for n in range(60)
            if mask >> n & 1
        ]
        no_event_time = lit(None in dates) & (
            col("time_position").isNull() | ~has_event_time()
        )
        return self.read_partitions("event_date", lambda date: date in dates).filter(
            _build_minute_filter(starts) | no_event_time
        )


def _build_minute_filter(minute_starts: list[int]) -> Column:
    """Build a ``time_position`` predicate that covers at least the minutes beginning at ``minute_starts``."""
    if not minute_starts:
        return lit(False)
    sorted_starts = np.sort(minute_starts)
    gaps = np.diff(sorted_starts)
    largest_gap_indices = np.sort(np.argsort(-gaps)[: MAX_TIME_RANGES - 1])
    ranges = np.split(
        sorted_starts, largest_gap_indices[gaps[largest_gap_indices] > 60] + 1
    )
    return expr(
        " OR ".join(
            f"time_position >= {starts[0]} AND time_position < {starts[-1] + 60}"
            for starts in ranges
        )
    )
