"""A directory of input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aerolake import schemas
from aerolake.functions.regions import Regions, regions_from_table
from aerolake.schemas import Schema, to_ddl
from aerolake.session import configure
from aerolake.sources.files import Folder

# Default as-of timestamp that the built-in queries use as the current time.
DEFAULT_AS_OF = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
MICRO_BATCH_BYTES = 64 * 2**30

TABLE_SCHEMAS: dict[str, Schema] = {
    "feed_snapshots": schemas.SNAPSHOT_SCHEMA,
    "state_messages": schemas.MESSAGE_SCHEMA,
    "flight_states": schemas.STATE_SCHEMA,
    "approach_states": schemas.STATE_SCHEMA,
    "stored_facts": schemas.BASE_FACT_SCHEMA,
    "aircraft_dim": schemas.AIRCRAFT_VERSION_SCHEMA,
    "airports": schemas.AIRPORT_SCHEMA,
    "airlines": schemas.AIRLINE_SCHEMA,
    "region_boxes": schemas.REGION_BOX_SCHEMA,
}

JSON_TABLES = ("feed_snapshots", "state_messages")

# Approximate maximum on-disk bytes per partition of a JSON table. The text is several times larger in a shuffle.
SHARE_BYTES = 32 * 2**20


def stream_files(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Stream existing and new Parquet files from ``location``, oldest first."""
    reader = configure(spark).readStream.schema(to_ddl(schema))
    return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(str(location))


class Dataset:
    """Input tables for the built-in queries. Schemas are explicit, so opening a table triggers no Spark job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table listed in :data:`TABLE_SCHEMAS`."""
        return self._spread(name, self._scan(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. The braces make the path a glob, which can also match a single file."""
        return self._spread(
            name,
            stream_files(
                self.spark, f"{self.folder}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
            ),
        )

    @property
    def states(self) -> DataFrame:
        """The staged reports, including duplicates."""
        return self.table("flight_states")

    @property
    def airports(self) -> DataFrame:
        """The airport lookup table."""
        return self.table("airports")

    @property
    def airlines(self) -> DataFrame:
        """The airline lookup table."""
        return self.table("airlines")

    @cached_property
    def regions(self) -> Regions:
        """The region bounding boxes in priority order."""
        return regions_from_table(self.table("region_boxes"))

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _spread(self, name: str, rows: DataFrame) -> DataFrame:
        """Repartition a JSON table with fewer files than cores, since parsing costs far more than shuffling.

        Creates at least one partition per core, and more for large files to keep the partition size bounded.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        if name not in JSON_TABLES or len(self._scan(name).inputFiles()) >= parallelism:
            return rows
        num_partitions = math.ceil(
            Folder(self.spark, self.folder).size(f"{name}.parquet") / SHARE_BYTES
        )
        return rows.repartition(max(parallelism, num_partitions))
