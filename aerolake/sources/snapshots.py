"""Read landed feed snapshots, one per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from aerolake import schemas
from aerolake.session import configure
from aerolake.sources.dataset import MICRO_BATCH_BYTES


def read_snapshots(
    spark: SparkSession, location: str, streaming: bool = False, raw: bool = False
) -> DataFrame:
    """Read snapshots as a batch or streaming DataFrame of ``snapshot_id``, ``fetched_at`` and ``body``.

    By default, the input is Parquet with these columns. With ``raw``, each file is one response saved by a poller:
    ``snapshot_id`` is the hash of its path and ``fetched_at`` is its modification time.
    """
    configure(spark)
    reader = (
        spark.readStream.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        if streaming
        else spark.read
    )
    if not raw:
        return reader.schema(schemas.to_ddl(schemas.SNAPSHOT_SCHEMA)).parquet(
            str(location)
        )
    return reader.text(str(location), wholetext=True).select(
        xxhash64("_metadata.file_path").alias("snapshot_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
