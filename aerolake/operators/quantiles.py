"""Exact quantiles without buffering or sorting a large group in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module first aggregates to value counts,
which usually leaves few enough rows to sort. While any group is still too large, values are binned at increasing
resolution, and each bin without a target rank is collapsed into one weighted value. This preserves the target ranks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    lit,
    log,
    signum,
    when,
)

from aerolake.operators.joins import broadcast_if_small, is_broadcastable
from aerolake.session import materialize, materialize_iteration

MAX_TASK_VALUES = 100_000

# Bins per unit of log magnitude in each pass. All doubles fit in under 200,000 first-pass bins, each bin splits into
# 32,768 in the next pass, and a last-pass bin holds at most 131,072 doubles, so three passes suffice for any distribution.
RESOLUTIONS = (2**6, 2**21, 2**36)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null, finite ``value`` per group of non-null ``keys``.

    Returns the keys, the number of values ``n`` and, for each name in ``quantiles``, a column of that name with the
    value at rank ``q * (n - 1)`` and a column ``<name>_above`` with the number of strictly greater values.
    """
    return quantiles_from_counts(
        count_values(rows, keys, value), keys, quantiles, max_task_values
    )


def count_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences of each distinct ``value`` per group as ``copies``, and materialize the result."""
    groups = rows.dropna(subset=[*keys, value]).groupBy(
        *keys, col(value).alias("value")
    )
    return materialize(groups.agg(count("*").alias("copies")))


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Compute :func:`exact_quantiles` from the output of :func:`count_values`."""
    for resolution in RESOLUTIONS:
        oversized_groups = (
            counts.groupBy(*keys).count().filter(col("count") > max_task_values)
        )
        if is_broadcastable(counts, max_task_values) or oversized_groups.isEmpty():
            break
        counts = materialize_iteration(
            _compact_counts(counts, keys, quantiles.values(), resolution)
        )

    bound_aggs, results = [], []
    for name, quantile in quantiles.items():
        position = _quantile_position(quantile)
        for bound, index in (("low", floor(position)), ("high", ceil(position))):
            for column in ("value", "through"):
                bound_aggs.append(
                    F.max(when(_contains_index(index), col(column))).alias(
                        f"{name}_{bound}_{column}"
                    )
                )
        low, high = (
            col(f"{name}_{bound}_value").cast("double") for bound in ("low", "high")
        )
        interpolated = low + (position - floor(position)) * (high - low)
        cumulative_count = when(
            interpolated < high, col(f"{name}_low_through")
        ).otherwise(col(f"{name}_high_through"))
        results += [
            interpolated.alias(name),
            (col("n") - cumulative_count).alias(f"{name}_above"),
        ]
    return (
        _with_cumulative_counts(counts, keys)
        .groupBy(*keys, "n")
        .agg(*bound_aggs)
        .select(*keys, "n", *results)
    )


def _compact_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Iterable[float], resolution: int
) -> DataFrame:
    """Keep the values in bins containing a quantile's lower or upper rank, and collapse each other bin into one row."""
    magnitude = coalesce(floor(log(F.abs("value")) * resolution), lit(0))
    binned = counts.withColumn("bin", 3 * magnitude + signum("value").cast("int"))
    bin_totals = binned.groupBy(*keys, "bin").agg(
        F.max("value").alias("value"), F.sum("copies").alias("copies")
    )
    target_ranks = array(
        *(
            round_fn(_quantile_position(quantile))
            for quantile in quantiles
            for round_fn in (floor, ceil)
        )
    )
    bins = materialize(
        _with_cumulative_counts(bin_totals, keys).withColumn(
            "wanted", exists(target_ranks, _contains_index)
        )
    )
    candidates = binned.join(
        broadcast_if_small(bins.filter("wanted").select(*keys, "bin")),
        [*keys, "bin"],
        "left_semi",
    )
    return candidates.select(*counts.columns).unionByName(
        bins.filter("NOT wanted").select(*counts.columns)
    )


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group size ``n`` and the inclusive cumulative count ``through``, in ascending order of value."""
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n": F.sum("copies").over(group_window),
            "through": F.sum("copies").over(cumulative_window),
        }
    )


def _quantile_position(quantile: float) -> Column:
    return (col("n") - 1) * float(quantile)


def _contains_index(index: Column) -> Column:
    """Return whether a row's range of ranks contains the zero-based ``index``."""
    return (col("through") - col("copies") <= index) & (index < col("through"))
