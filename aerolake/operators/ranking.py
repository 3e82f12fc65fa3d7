"""Top-k selection, latest-record deduplication and timestamp bounds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, unix_micros

from aerolake.functions.clock import EPOCH, MICROSECOND
from aerolake.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their row number in ``rank_no``. Null keys form their own group.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls rank last."""
    return top_per_key(df, keys, [desc_nulls_last(name) for name in order_by], 1).drop(
        "rank_no"
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the global top ``k`` rows, with ``rank_no`` as the first column.

    Each task keeps its local top ``k``, and the ranking window runs only on the final ``k`` rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def max_timestamp(df: DataFrame, col_name: str) -> datetime | None:
    """Return the maximum of a timestamp column, or None if it has no non-null values."""
    return _collect_timestamp(df, F.max(col_name))


def min_timestamp(df: DataFrame, col_name: str) -> datetime | None:
    """Return the minimum of a timestamp column, or None if it has no non-null values."""
    return _collect_timestamp(df, F.min(col_name))


def _collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    micros = df.agg(unix_micros(agg_expr)).first()[0]
    return None if micros is None else EPOCH + micros * MICROSECOND
