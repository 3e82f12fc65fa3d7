"""Helpers for rounding and for computing means from partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide

from aerolake.functions.columns import ColumnOrName, column


def round_half_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round a double as NumPy does: scale, round to the nearest integer with ties to even, and scale back.

    ``bround`` uses the double's decimal representation instead and differs on values such as 1.015.
    """
    scale = 10.0**digits
    return rint(column(value) * scale) / scale


def partial_mean_aggregates(*names: str) -> list[Column]:
    """Build the ``<name>_sum`` and ``<name>_count`` partial aggregates used by :func:`combined_mean`."""
    return [
        agg
        for name in names
        for agg in (
            F.sum(name).alias(f"{name}_sum"),
            count(name).alias(f"{name}_count"),
        )
    ]


def combined_mean(name: str) -> Column:
    """Compute the overall mean from :func:`partial_mean_aggregates`, or null if there were no non-null values."""
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
