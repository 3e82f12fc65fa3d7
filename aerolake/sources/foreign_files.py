"""Read a directory tree of externally written Parquet files with schema drift.

No single schema can read such a tree, and ``ignoreCorruptFiles`` would silently drop every file with mismatched types.
Instead, tasks first validate each file and report its schema. Spark then reads each group of files with the same schema
natively, and the groups are cast to the target schema.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros, xxhash64

from aerolake import schemas
from aerolake.functions.parsing import coerce, finite_or_null
from aerolake.operators.joins import union_batches
from aerolake.schemas import Schema, create_empty_df
from aerolake.session import configure, materialize
from aerolake.sources.files import Folder

log = logging.getLogger(__name__)

CHECKED_FILE_SCHEMA = {"path": "string", "layout": "string", "problem": "string"}
UNREADABLE_FILE_SCHEMA = {"path": "string", "problem": "string"}


class ExternalFiles(NamedTuple):
    """The readable ``rows`` cast to the target schema, and the ``unreadable`` files with their error messages."""

    rows: DataFrame
    unreadable: DataFrame


def read_external_files(
    spark: SparkSession,
    location: str,
    schema: Schema = schemas.STATE_SCHEMA,
    strict: bool = False,
) -> ExternalFiles:
    """Read every ``*.parquet`` file under ``location``, as staged reports by default. A missing path yields no rows.

    Corrupt files are skipped with a warning, or raise ``ValueError`` if ``strict`` is set.
    """
    paths = _list_data_files(configure(spark), location)
    if not paths:
        return ExternalFiles(
            create_empty_df(spark, schema),
            create_empty_df(spark, UNREADABLE_FILE_SCHEMA),
        )

    files_df = spark.createDataFrame(pa.table({"path": paths})).repartition(
        spark.sparkContext.defaultParallelism
    )
    checked_df = materialize(
        files_df.mapInPandas(_check_files, schemas.to_ddl(CHECKED_FILE_SCHEMA))
    )
    # Collect each distinct layout once. Per file, the driver keeps only the path, which Spark needs for any scan.
    layout_id = xxhash64("layout")
    layouts_by_id = dict(checked_df.select(layout_id, "layout").distinct().collect())
    paths_by_layout: dict[str | None, list[str]] = {}
    for path, layout in checked_df.select("path", layout_id).toLocalIterator():
        paths_by_layout.setdefault(layouts_by_id[layout], []).append(_escape_glob(path))
    if corrupt_paths := paths_by_layout.pop(None, None):
        if strict:
            raise ValueError(
                f"{len(corrupt_paths)} files below {location} are unreadable, such as {corrupt_paths[0]}"
            )
        log.warning(
            "Skipping %d unreadable files below %s, such as %s",
            len(corrupt_paths),
            location,
            corrupt_paths[0],
        )

    dfs = [
        _read_files_with_layout(spark, group, json.loads(layout), schema)
        for layout, group in paths_by_layout.items()
    ]
    combined_df = union_batches(create_empty_df(spark, schema), *dfs)
    return ExternalFiles(
        combined_df,
        checked_df.where(col("layout").isNull()).select(*UNREADABLE_FILE_SCHEMA),
    )


def _list_data_files(spark: SparkSession, location: str) -> list[str]:
    if not Folder(spark, location).exists():
        return []
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(str(location)).inputFiles()


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob characters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _check_files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        yield pd.DataFrame(
            [(path, *_check_file(path)) for path in pdf["path"]],
            columns=list(CHECKED_FILE_SCHEMA),
        )


def _check_file(uri: str) -> tuple[str | None, str | None]:
    """Return a file's column types or its error. Decodes all pages, as a valid footer does not rule out corruption.

    The file is downloaded first and decoded in memory, so a storage outage fails the job and is never mistaken for
    corruption.
    """
    content = _fetch(uri)
    try:
        parquet_file = pq.ParquetFile(content)
        parquet_file.scan_contents()
    except (pa.ArrowInvalid, OSError) as error:
        return None, str(error)
    return (
        json.dumps(
            {
                field.path: f"{field.physical_type} {field.logical_type}"
                for field in parquet_file.schema
            }
        ),
        None,
    )


def _fetch(uri: str) -> pa.BufferReader:
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with filesystem.open_input_file(path) as source:
        return pa.BufferReader(source.read_buffer())


def _read_files_with_layout(
    spark: SparkSession, paths: list[str], layout: dict[str, str], schema: Schema
) -> DataFrame:
    """Read files that share a layout and cast them to ``schema``. A missing ``seq`` column is filled with a row hash."""
    nanosecond_cols = {
        name for name, parquet_type in layout.items() if "nanoseconds" in parquet_type
    }
    if nanosecond_cols:
        # pandas writes nanosecond timestamps, which Spark can only read as longs.
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.option("recursiveFileLookup", True).parquet(*paths)
    source_types = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if name not in source_types:
            return lit(None).cast(data_type)
        if name in nanosecond_cols:
            return timestamp_micros(expr(f"`{name}` div 1000")).cast(data_type)
        if source_types[name] == data_type:
            return finite_or_null(col(name)) if data_type == "double" else col(name)
        return coerce(col(name).cast("string"), data_type)

    columns = {name: cast_column(name, data_type) for name, data_type in schema.items()}
    if "seq" in schema and "seq" not in source_types:
        columns["seq"] = xxhash64(*columns.values())
    return df.select(*(column.alias(name) for name, column in columns.items()))
