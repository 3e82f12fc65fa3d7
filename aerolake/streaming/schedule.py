"""Trigger and checkpoint configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class Compactable(Protocol):
    """A table that supports compaction."""

    def compact(self) -> object:
        """Merge the table's batches without changing the data visible to readers."""


@dataclass(frozen=True)
class Schedule:
    """Trigger, checkpoint and compaction settings for a streaming query.

    If ``every`` is set, the query triggers at that interval until stopped. Otherwise it processes all available data and
    terminates. Its tables are compacted every ``compact_after`` batches; the default is daily at a five-minute trigger.
    """

    checkpoint: str
    every: timedelta | None = None
    compact_after: int = 288

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query, or resume it from its checkpoint."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{self.every.total_seconds()} seconds"
        ).start()

    def start_batches(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        tables_to_compact: Sequence[Compactable] = (),
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler(batch_df, batch_label)`` for every micro-batch.

        The label is unique across batches and queries, and stays the same when a batch is replayed after a failure.
        Use it as an idempotency key for exactly-once writes.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id and batch_id % self.compact_after == 0:
                for table in tables_to_compact:
                    table.compact()
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"{query_id}-{batch_id}")

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )
