"""Read and write the airport, airline and region lookup tables as UTF-8 CSV files with a header row."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from aerolake import schemas
from aerolake.functions.parsing import finite_or_null
from aerolake.functions.regions import Regions, regions_from_table
from aerolake.schemas import Schema, to_ddl, create_empty_df
from aerolake.sources.files import Folder

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport lookup. A missing file logs a warning and yields no rows; a non-numeric coordinate is an error."""

    def validate_coordinate(name: str) -> Column:
        error_message = concat(
            lit(f"The {name} of an airport is not a number: "), "iata"
        )
        return coalesce(finite_or_null(col(name)), raise_error(error_message))

    airports_df = _read_lookup_csv(spark, path, schemas.AIRPORT_SCHEMA)
    return airports_df.withColumns(
        {name: validate_coordinate(name) for name in ("latitude", "longitude")}
    )


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    """Read the airline lookup. A missing file logs a warning and yields no rows."""
    return _read_lookup_csv(spark, path, schemas.AIRLINE_SCHEMA)


def read_regions(spark: SparkSession, path: str) -> Regions:
    """Read region bounding boxes in priority order. A missing file is an error, since regions are stored with the facts."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    return regions_from_table(_read_lookup_csv(spark, path, schemas.REGION_BOX_SCHEMA))


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write a lookup table in the CSV format that the readers expect."""
    df.write.options(**CSV_OPTIONS).csv(path)


def _read_lookup_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV whose header must match ``schema``. Null strings become empty, as CSV cannot distinguish the two."""
    if not Folder(spark, path).exists():
        log.warning("%s does not exist; continuing with an empty list", path)
        return create_empty_df(spark, schema)
    reader = spark.read.schema(to_ddl(schema)).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(str(path)).fillna("")
