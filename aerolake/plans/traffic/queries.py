"""Global traffic queries over a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.detail.facts import dedup_states, enrich_states
from aerolake.plans.marts import staged
from aerolake.plans.marts.traffic import latest_positions
from aerolake.plans.traffic import airspace
from aerolake.sources.dataset import DEFAULT_AS_OF, Dataset


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic by date, region and airline, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return airspace.build_traffic_cube(
        enrich_states(dedup_states(dataset.states), dataset.regions)
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a global heat map of airborne traffic at three grid resolutions."""
    return airspace.build_density_grid(dedup_states(Dataset(spark, data_dir).states))


def low_altitude_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return areas with repeated low-altitude flight, which suggest airfields missing from the airport list."""
    dataset = Dataset(spark, data_dir)
    return airspace.find_low_altitude_hotspots(
        dedup_states(dataset.states), dataset.airports
    )


def unlisted_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and elevations of active airfields missing from the airport list."""
    dataset = Dataset(spark, data_dir)
    return airspace.find_unlisted_airfields(
        dedup_states(dataset.states), dataset.airports
    )


def nearby_traffic(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the aircraft within 10 km horizontally and 300 m vertically of each aircraft airborne at ``as_of``."""
    return airspace.find_nearby_traffic(
        latest_positions(staged.load_recent_facts(Dataset(spark, data_dir), as_of))
    )


def approx_speed_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 95th percentile of speed over the full history, per region and overall."""
    dataset = Dataset(spark, data_dir)
    return airspace.approx_speed_threshold(dataset.states, dataset.regions)
