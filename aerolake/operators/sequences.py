"""Skew-resistant lag and sessionization over ordered data.

A window partitioned only by aircraft would sort every report of a shared address in one task. Both operators instead
partition each key's rows into time blocks and process the blocks independently. A second pass links only the first and
last item of each block across the key, so the results are exact regardless of the block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    floor,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

# An aircraft has at most one point per second, so this is also the maximum number of points per block.
BLOCK_SECONDS = 3600


def time_block(epoch_col: str = "time_position") -> Column:
    """Return the time block index for a column of epoch seconds."""
    return floor(col(epoch_col) / BLOCK_SECONDS)


def blocks_within(seconds_before: int, seconds_after: int) -> Column:
    """Return the indices of the blocks that overlap the given time range around a point.

    Exploding the result replicates the point into each block, making it visible to that block's window.
    """
    bounds = col("time_position") - seconds_before, col("time_position") + seconds_after
    return sequence(*(floor(bound / BLOCK_SECONDS) for bound in bounds))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_by`` and ``lag_cols``, null for a key's first row.

    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in ``order_by``.
    """
    payload = struct(order_by, *lag_cols)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    lagged_df = (
        df.withColumn("_block", block)
        .withColumns(
            {
                "previous": lag(payload).over(block_window),
                "_closes": lead(order_by).over(block_window).isNull(),
            }
        )
        .withColumn("_opens", col("previous").isNull())
    )
    block_starts_df = (
        lagged_df.filter(col("_opens") | col("_closes"))
        .withColumn(
            "previous", lag(payload).over(Window.partitionBy(*keys).orderBy(order_by))
        )
        .filter("_opens")
    )
    return (
        lagged_df.filter(~col("_opens"))
        .unionByName(block_starts_df)
        .drop("_block", "_opens", "_closes")
    )


class Measure(NamedTuple):
    """A per-run aggregate. ``combine`` must also be able to merge its own partial results, like sum, min and max."""

    combine: Callable[[Column], Column]
    value: Column


class Runs:
    """Sessionize each aircraft's points into runs (gaps and islands).

    A run is a maximal sequence of consecutive points that satisfy ``member`` and are at most ``max_gap_seconds`` apart.
    ``points`` must have ``icao24``, ``latitude``, ``longitude`` and a ``time_position`` that is unique per aircraft.
    """

    def __init__(self, points: DataFrame, member: Column, max_gap_seconds: int):
        if max_gap_seconds > BLOCK_SECONDS:
            raise ValueError(
                f"A run's points may be at most {BLOCK_SECONDS} seconds apart"
            )
        self._columns = points.columns
        self._max_gap = max_gap_seconds
        self._members = self._cut_into_pieces(points, member)

    def summarize(
        self,
        measures: Mapping[str, Measure],
        step_length: Callable[[Column, Column], Column] | None = None,
    ) -> DataFrame:
        """Return one row per run with ``icao24``, ``run_start``, ``run_end``, ``points`` and the given measures.

        ``length`` is the sum of ``step_length`` over each pair of consecutive points, which are passed as structs.
        """
        length_fn = step_length or (lambda earlier, later: lit(0.0))
        inner_length = when(
            col("_continues"), length_fn(col("_before"), col("_point"))
        ).otherwise(0.0)
        measures = {
            "points": Measure(F.sum, lit(1)),
            "length": Measure(F.sum, inner_length),
            **measures,
        }
        boundary_length = when(
            col("_continues"), length_fn(col("_before"), col("_first"))
        ).otherwise(0.0)
        return (
            self._stitched_pieces(measures)
            .withColumn("length", col("length") + boundary_length)
            .groupBy("icao24", "_lane", "run_start")
            .agg(
                F.max("_last.time_position").alias("run_end"),
                *(
                    measure.combine(col(name)).alias(name)
                    for name, measure in measures.items()
                ),
            )
            .drop("_lane")
        )

    def label_points(self) -> DataFrame:
        """Return the points that belong to a run, with its ``run_start``, ``run_end`` and ``run_points`` count."""
        run_window = Window.partitionBy("icao24", "_lane", "run_start")
        partial_runs_df = self._stitched_pieces({"points": Measure(F.sum, lit(1))})
        run_cols = {
            "run_end": F.max("_last.time_position").over(run_window),
            "run_points": F.sum("points").over(run_window),
        }
        labels_df = partial_runs_df.withColumns(run_cols).select(
            "icao24", "_piece", "run_start", *run_cols
        )
        return self._members.join(labels_df, ["icao24", "_piece"]).select(
            *self._columns, "run_start", *run_cols
        )

    def _cut_into_pieces(self, points: DataFrame, member: Column) -> DataFrame:
        """Split the points that satisfy ``member`` into per-block partial runs, keyed by start time in ``_piece``."""
        block_window = Window.partitionBy("icao24", "_block").orderBy("time_position")
        within_max_gap = (
            col("time_position") - col("_before.time_position") <= self._max_gap
        )
        return (
            points.withColumns(
                {"_block": time_block(), "_member": member.eqNullSafe(True)}
            )
            .withColumns(
                {
                    "_before": lag(_point_struct()).over(block_window),
                    "_after_member": lag("_member", default=False).over(block_window),
                    "_closes": lead("time_position").over(block_window).isNull(),
                }
            )
            .withColumns(
                {
                    "_point": _point_struct(),
                    "_continues": col("_after_member") & within_max_gap,
                }
            )
            .withColumn(
                "_piece",
                F.max(when(~col("_continues"), col("time_position"))).over(
                    block_window
                ),
            )
            .filter("_member")
        )

    def _stitched_pieces(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Aggregate each partial run to one row and assign the ``run_start`` of the full run it belongs to.

        Partial runs at a block boundary get a null ``_lane``, which puts them in one window partition per aircraft so
        they can be merged. The rest are already complete runs and stay partitioned by block.
        """
        partial_runs_df = self._members.groupBy("icao24", "_block", "_piece").agg(
            F.min("_point").alias("_first"),
            F.max("_point").alias("_last"),
            bool_or(col("_before").isNull()).alias("_opens"),
            bool_or("_closes").alias("_closes"),
            *(
                measure.combine(measure.value).alias(name)
                for name, measure in measures.items()
            ),
        )
        window = Window.partitionBy("icao24", "_lane").orderBy("_piece")
        within_max_gap = col("_piece") - col("_before.time_position") <= self._max_gap
        return (
            partial_runs_df.withColumn(
                "_lane", when(~col("_opens") & ~col("_closes"), col("_block"))
            )
            .withColumns(
                {
                    "_before": lag("_last").over(window),
                    "_after_edge": lag("_closes", default=False).over(window),
                }
            )
            .withColumn(
                "_continues", col("_opens") & col("_after_edge") & within_max_gap
            )
            .withColumn(
                "run_start", F.max(when(~col("_continues"), col("_piece"))).over(window)
            )
        )


def _point_struct() -> Column:
    return struct("time_position", "latitude", "longitude")
