"""The staging layer: all ingested reports, including duplicates, partitioned by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    format_string,
    input_file_name,
    least,
    pmod,
    to_timestamp,
    when,
    xxhash64,
)

from aerolake import schemas
from aerolake.functions.clock import partition_columns
from aerolake.operators.joins import broadcast_if_small
from aerolake.schemas import to_ddl
from aerolake.session import materialize
from aerolake.sources.batch_table import APPEND, Batch, Partitioning
from aerolake.sources.dataset import MICRO_BATCH_BYTES
from aerolake.sources.watched_table import StreamableTable

# Partition by ingestion time, falling back to the broker timestamp when it cannot be parsed.
HOURLY_PARTITIONING = Partitioning(
    {"year": "string", "month": "string", "day": "string", "hour": "string"},
    lambda: partition_columns(coalesce("ingestion_ts", "sent_at")),
)

APPEND_DIR = f"kind={APPEND}"
COMPACTED_FILE_BYTES = 128 * 2**20


def staging_partition_path() -> Column:
    """Return a staged row's partition path, ``year=YYYY/month=MM/day=DD/hour=HH``, or null for the null partition."""
    path_format = "/".join(f"{name}=%s" for name in HOURLY_PARTITIONING.schema)
    return when(
        col("year").isNotNull(), format_string(path_format, *HOURLY_PARTITIONING.schema)
    ).alias("staging_folder")


class StagingTable(StreamableTable):
    """A single table and schema for streamed, bootstrapped and imported reports."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, schemas.STAGED_SCHEMA, HOURLY_PARTITIONING)

    def read_stream(self) -> DataFrame:
        """Stream the reports of each published batch once. Compacted copies are not redelivered."""
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MICRO_BATCH_BYTES}
        return reader.options(**options).parquet(self.folder / f"{APPEND_DIR}/batch=*")

    def compact(self, target_file_bytes: int = COMPACTED_FILE_BYTES) -> Batch | None:
        """Compact each hourly partition that has new files, dropping exact duplicates.

        A partition gets one file per ``target_file_bytes`` and never more files than it had. Readers switch to the new
        files atomically, and rows appended concurrently are left for the next compaction.
        """
        pending_paths = self.folders_to_rewrite(
            lambda hour, paths: any(path.startswith(APPEND_DIR) for path in paths)
        )
        if not pending_paths:
            return None
        df = self.read_folders(pending_paths).withColumn(
            "_hour", concat_ws("/", *HOURLY_PARTITIONING.schema)
        )
        target_file_count = least(
            count("*"), ceil(F.sum("file_size") / target_file_bytes)
        )
        files_df = df.select(
            "_hour", "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        file_counts_df = materialize(
            files_df.groupBy("_hour").agg(target_file_count.alias("_files"))
        )
        repartitioned_df = (
            df.drop("batch")
            .distinct()
            .join(broadcast_if_small(file_counts_df), "_hour")
            .repartition("_hour", pmod(xxhash64("seq"), col("_files")))
        )
        return self.write_arranged(
            repartitioned_df.drop("_hour", "_files"), supersedes=pending_paths
        )

    def inventory(self) -> DataFrame:
        """Count ``rows``, distinct ``aircraft`` and ``files`` per ``ingestion_hour`` partition, as of this call."""
        ingestion_hour = to_timestamp(
            concat(*HOURLY_PARTITIONING.schema), "yyyyMMddHH"
        ).alias("ingestion_hour")
        return (
            self.read()
            .select(
                *HOURLY_PARTITIONING.schema,
                "icao24",
                xxhash64(input_file_name()).alias("file"),
            )
            .groupBy(*HOURLY_PARTITIONING.schema, "icao24", "file")
            .count()
            .groupBy(ingestion_hour)
            .agg(
                F.sum("count").alias("rows"),
                count_distinct("icao24").alias("aircraft"),
                count_distinct("file").alias("files"),
            )
        )
