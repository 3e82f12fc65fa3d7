"""Region classification from a short ordered list of bounding boxes, compiled into one ``CASE`` expression."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

OTHER_REGION = "Other"
MAX_REGIONS = 256


class RegionBox(NamedTuple):
    """A named bounding box with inclusive bounds in degrees."""

    region: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


Regions = Sequence[RegionBox]

# Default regions. The bounding boxes overlap, and the first match takes precedence.
WORLD_REGIONS: Regions = (
    RegionBox("Europe", 35, 72, -25, 45),
    RegionBox("Asia", -10, 55, 45, 180),
    RegionBox("NorthAmerica", 15, 72, -170, -50),
    RegionBox("SouthAmerica", -56, 15, -82, -34),
    RegionBox("Africa", -35, 37, -18, 52),
    RegionBox("Oceania", -50, 0, 110, 180),
)


def regions_from_table(regions_df: DataFrame) -> Regions:
    """Collect bounding boxes from a config table, sorted by ascending ``priority``."""
    rows = regions_df.take(MAX_REGIONS + 1)
    if len(rows) > MAX_REGIONS:
        raise ValueError(f"A region table may hold at most {MAX_REGIONS} boxes")
    rows.sort(key=lambda row: row.priority)
    return [RegionBox(*(row[name] for name in RegionBox._fields)) for row in rows]


def region_sql(
    regions: Regions, latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Build the SQL expression for :func:`classify_region`."""
    branches = [
        f"WHEN {latitude} >= {box.lat_min!r}D AND {latitude} <= {box.lat_max!r}D"
        f" AND {longitude} >= {box.lon_min!r}D AND {longitude} <= {box.lon_max!r}D THEN {_sql_string_literal(box.region)}"
        for box in regions
    ]
    return (
        f"CASE {' '.join(branches)} ELSE {_sql_string_literal(OTHER_REGION)} END"
        if branches
        else _sql_string_literal(OTHER_REGION)
    )


def classify_region(
    regions: Regions, latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return the first region containing the position, or ``Other`` if none does or a coordinate is null or NaN."""
    return expr(region_sql(regions, latitude, longitude))


def _sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal. Braces are also escaped to prevent Spark variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
