"""Domain logic exposed as SQL functions. Catalyst inlines them, so they are as fast as the column expressions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aerolake.functions.geo import EARTH_RADIUS_KM
from aerolake.functions.regions import WORLD_REGIONS, Regions, region_sql
from aerolake.functions.text import AIRLINE_PREFIX_PATTERN


def register_functions(spark: SparkSession, regions: Regions = WORLD_REGIONS) -> None:
    """Register ``airline_code``, ``classify_region`` and ``haversine_km`` as temporary SQL functions. Idempotent."""
    definitions = {
        "airline_code(callsign STRING) RETURNS STRING": (
            f"coalesce(upper(regexp_extract(callsign, r'{AIRLINE_PREFIX_PATTERN}', 1)), '')"
        ),
        "classify_region(latitude DOUBLE, longitude DOUBLE) RETURNS STRING": region_sql(
            regions
        ),
        "haversine_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE": f"""
            {2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt(
                pow(sin(radians(lat2 - lat1) / 2), 2)
                + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)
            )), pi() / 2)""",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
