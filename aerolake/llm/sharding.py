"""Assign rows to size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose key hashes share a bit prefix. An oversized bucket splits on the next bit without
affecting the others, so when a corpus grows, only rows in oversized shards are reassigned. No Python UDFs are used.

Null and empty texts count as zero bytes, a text above the limit gets its own shard, and rows with equal or null keys
are co-located as far as the limit allows. An empty table has no shards. An existing ``shard`` column is overwritten;
all other columns are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from aerolake.functions.columns import ColumnOrName, column
from aerolake.llm.columns import unique_column_name
from aerolake.operators.joins import broadcast_if_small, union_batches
from aerolake.session import materialize_iteration

HASH_BITS = 60

# Number of split levels computed in one pass over the keys; enough for a million shards.
BITS_PER_PASS = 20

SHARD_BYTES = 256 * 2**20


def build_directory(
    rows: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: ColumnOrName = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Build the directory that maps each occupied ``slot`` (the first ``global_depth`` bits of a hash) to its bucket.

    A bucket is identified by ``depth`` and ``prefix``, and records its total ``bytes``, its number of ``rows`` and the
    size of its ``largest`` row. ``size`` is the row size in bytes and defaults to the byte length of ``text``. Empty
    slots are not stored.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    pending = rows.select(_hash(key).alias("hash"), _row_bytes(size).alias("bytes"))
    hashed_keys, bucket_batches = pending, []
    for depth in range(BITS_PER_PASS, HASH_BITS + 1, BITS_PER_PASS):
        pass_buckets = materialize_iteration(_split_buckets(pending, depth, max_bytes))
        bucket_batches.append(pass_buckets.filter("NOT oversized"))
        oversized = pass_buckets.filter("oversized").select("prefix")
        if oversized.isEmpty():
            break
        pending = hashed_keys.join(
            broadcast_if_small(oversized),
            _prefix("hash", depth) == col("prefix"),
            "left_semi",
        )

    buckets = union_batches(*bucket_batches).drop("oversized")
    depths = [depth for (depth,) in buckets.select("depth").distinct().collect()] or [0]
    global_depth = max(depths)
    slots = hashed_keys.select(
        lit(global_depth).alias("global_depth"),
        _prefix("hash", global_depth).alias("slot"),
    ).distinct()
    bucket_keys = [
        struct(
            lit(n).alias("depth"), shiftright("slot", global_depth - n).alias("prefix")
        )
        for n in depths
    ]
    return materialize_iteration(
        slots.select("*", inline(array(*bucket_keys))).join(
            buckets, ["depth", "prefix"]
        )
    )


def assign_shards(
    rows: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: ColumnOrName = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add a ``shard`` column: ``b`` followed by the bit prefix of the row's bucket, e.g. ``b0110``.

    The input rows are shuffled only if the directory is too large to broadcast.

    A null size counts as 0, and a null key is hashed like any other. Splitting cannot separate rows with the same key,
    so if they exceed the limit they go to overflow pages, e.g. ``b0110-3-0``. A shard exceeds ``max_bytes`` only if it
    consists of a single oversized row.
    """
    directory = build_directory(rows, max_bytes, key, size)
    directory = directory.withColumn(
        "overflows", (col("bytes") > max_bytes) & (col("rows") > 1)
    )
    global_depth, has_overflow = directory.agg(
        F.max("global_depth"), F.max("overflows")
    ).first()
    entry_col = unique_column_name(rows, "entry")
    bucket = col(entry_col)
    row_bytes = _row_bytes(size)
    entries = broadcast_if_small(directory.select(struct("*").alias(entry_col)))
    joined = rows.join(
        entries, _prefix(_hash(key), global_depth or 0) == bucket["slot"]
    )

    shard_name = concat(
        lit("b"), lpad(F.bin(bucket["prefix"]), bucket["depth"], lit("0"))
    )
    fits = ~bucket["overflows"]
    assigned = joined.filter(fits).withColumn("shard", shard_name)
    if has_overflow:
        assigned = assigned.union(
            _assign_overflow_pages(
                joined.filter(~fits),
                shard_name,
                row_bytes,
                bucket["largest"],
                max_bytes,
            )
        )
    return assigned.drop(entry_col)


def write_shards(sharded: DataFrame, location: str) -> DataFrame:
    """Write each shard as a Parquet partition ``shard=<name>`` under a new ``location`` and read the result back."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(location)


def _split_buckets(hashed_keys: DataFrame, max_depth: int, max_bytes: int) -> DataFrame:
    """Return the leaf buckets after :data:`BITS_PER_PASS` levels of splitting, down to ``max_depth``.

    Bytes are aggregated by prefix at ``max_depth``, then rolled up to every shorter prefix. A child node is a bucket if
    and only if its parent had to split. It is returned if it needs no further split, or if it is still ``oversized`` at
    ``max_depth`` and left for the next pass.
    """
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.max("largest").alias("largest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    row_stats = hashed_keys.selectExpr(
        "*", "1 AS rows", "bytes AS largest", "hash AS lowest", "hash AS highest"
    )
    leaf_stats = row_stats.groupBy(_prefix("hash", max_depth).alias("finest")).agg(
        *aggregations
    )
    levels = leaf_stats.withColumn(
        "depth", explode(sequence(lit(max_depth - BITS_PER_PASS), lit(max_depth)))
    )
    tree = levels.groupBy(
        "depth", expr(f"shiftright(finest, {max_depth} - depth)").alias("prefix")
    ).agg(*aggregations)

    parent_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("bytes").over(parent_window) > max_bytes) & (
        F.min("lowest").over(parent_window) < F.max("highest").over(parent_window)
    )
    oversized = (col("bytes") > max_bytes) & (col("lowest") < col("highest"))
    return (
        tree.withColumns(
            {"exists": parent_splits | (col("depth") == 0), "oversized": oversized}
        )
        .filter(col("exists") & (~col("oversized") | (col("depth") == max_depth)))
        .select("depth", "prefix", "bytes", "rows", "largest", "oversized")
    )


def _assign_overflow_pages(
    rows: DataFrame, bucket: Column, size: Column, max_row_bytes: Column, max_bytes: int
) -> DataFrame:
    """Assign overflow pages per input partition, so that a heavily skewed key is never shuffled to a single task.

    A row larger than half the limit gets its own page. Smaller rows share pages, with headroom for one more such row.
    """
    partition_col = unique_column_name(rows, "part")
    needs_own_page = size > max_bytes // 2
    window = (
        Window.partitionBy(bucket, partition_col)
        .orderBy(size)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    page_capacity = max_bytes + 1 - least(max_row_bytes, lit(max_bytes // 2))
    shared_page = call_function(
        "div", F.sum(size).over(window) - size, page_capacity
    ).cast("string")
    page = when(needs_own_page, concat(lit("r"), count("*").over(window))).otherwise(
        shared_page
    )
    with_partition_id = rows.withColumn(partition_col, spark_partition_id())
    return with_partition_id.withColumn(
        "shard", concat_ws("-", bucket, partition_col, page)
    ).drop(partition_col)


def _hash(key: ColumnOrName) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - HASH_BITS)


def _prefix(hash_col: ColumnOrName, depth: int) -> Column:
    return shiftright(column(hash_col), HASH_BITS - depth)


def _row_bytes(size: Column | None) -> Column:
    return coalesce(
        (octet_length("text") if size is None else size).cast("bigint"), lit(0)
    )
