"""Helpers for adding result columns to DataFrames with arbitrary existing column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from aerolake.functions.columns import ColumnOrName, column, evaluate_once


def to_valid_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(column(text).cast("string"), lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column. The struct is evaluated once, however its fields are used."""
    temp_name = unique_column_name(df, "fields")
    df = df.select("*", evaluate_once(struct_col).alias(temp_name))
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)
