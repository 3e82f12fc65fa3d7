"""Builders for small test tables. All aircraft, airlines and airports are fictional."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerolake import schemas
from aerolake.functions.clock import utc
from aerolake.plans.detail.history import OPEN_END
from aerolake.schemas import Schema

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(clock_time: str, day: str = "2024-02-01") -> datetime:
    """Return a UTC datetime for the given time and day."""
    return utc(f"{day}T{clock_time}")


def naive_datetime(clock_time: str, day: str = "2024-02-01") -> datetime:
    """Return the given UTC time as a naive datetime, matching collected results."""
    return at(clock_time, day).replace(tzinfo=None)


def epoch_seconds(clock_time: str, day: str = "2024-02-01") -> int:
    """Return the given UTC time in epoch seconds."""
    return int(at(clock_time, day).timestamp())


NOON = at("12:00")

CRUISING_REPORT = {
    "icao24": "a00001",
    "callsign": "XAB101",
    "origin_country": "Freedonia",
    "time_position": epoch_seconds("11:55"),
    "latitude": 52.0,
    "longitude": 30.0,
    "baro_altitude": 9000.0,
    "velocity": 220.0,
    "vertical_rate": 0.0,
    "on_ground": False,
    "ingestion_ts": at("11:55:05"),
}


def make_arrow_table(schema: Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in schema order. Missing columns are null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def table(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_reports(
    spark: SparkSession, *overrides: dict, first_seq: int = 1
) -> DataFrame:
    """Build sequentially numbered staged reports, applying each dict of overrides to :data:`CRUISING_REPORT`."""
    return table(
        spark,
        schemas.STATE_SCHEMA,
        (
            {"seq": seq} | CRUISING_REPORT | fields
            for seq, fields in enumerate(overrides, first_seq)
        ),
    )


def airports(spark: SparkSession, **coords_by_code: tuple[float, float]) -> DataFrame:
    """Build an airports DataFrame from ``code=(latitude, longitude)`` arguments."""
    return table(
        spark,
        schemas.AIRPORT_SCHEMA,
        (
            (code, None, f"{code} Field", *coords)
            for code, coords in coords_by_code.items()
        ),
    )


def version(
    icao24: str,
    callsign: str | None,
    valid_from: datetime,
    valid_to: datetime = OPEN_END,
    country="Freedonia",
) -> tuple:
    """Build an aircraft history row."""
    return icao24, callsign, country, valid_from, valid_to, valid_to == OPEN_END


def distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the great-circle (haversine) distance, for brute-force comparisons."""
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1, haversine)))
