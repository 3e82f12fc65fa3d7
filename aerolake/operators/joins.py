"""Join helpers that broadcast a DataFrame only when its size is measured or fixed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from aerolake.operators.ranking import latest_per_key

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 128 * 2**20

# Size of each field's fixed-width slot in a Spark row. Variable-length data, such as strings and arrays, follows the slots.
SLOT_BYTES = 8


def is_broadcastable(rows: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``rows`` is within the broadcast row and byte limits. ``max_rows`` overrides the row limit.

    This triggers one scan to count the rows and estimate their size, so the input should be cheap to read.
    """
    row_count, size_bytes = rows.agg(
        count("*"), F.sum(_estimate_bytes(struct("*"), rows.schema))
    ).first()
    return (
        row_count <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows)
        and (size_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` is small, otherwise a sort-merge join, where Spark splits skewed partitions."""
    return broadcast(rows) if is_broadcastable(rows) else rows.hint("merge")


def latest_for_new_keys(
    batch: DataFrame, existing: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest ``batch`` row by ``order_by`` for each key not in ``existing``. Key comparison is null-safe.

    Existing keys are unioned with the batch and outrank its rows, which avoids the shuffle of an anti join. They usually
    far outnumber the batch, so if its keys are broadcastable, a semi join first filters the existing keys during the scan.
    """
    existing_keys = existing.select(*key, lit(True).alias("_stored"))
    batch_keys = batch.select(*(col(name).alias(f"_{name}") for name in key))
    if is_broadcastable(batch_keys):
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in key]
        existing_keys = existing_keys.join(
            broadcast(batch_keys), join_condition, "left_semi"
        )
    latest = latest_per_key(
        union_batches(batch, existing_keys), key, ["_stored", *order_by]
    )
    return latest.filter(col("_stored").isNull()).drop("_stored")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in a broadcast table, in bytes."""
    slot_bytes = lit(SLOT_BYTES).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(map_values(value), ArrayType(kind.valueType))
    return slot_bytes
