"""Airport analytics queries over a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.clock import HOUR
from aerolake.operators import spatial
from aerolake.plans.airports import (
    catchments,
    ground,
    holding,
    missed_approaches,
    network,
)
from aerolake.plans.detail.facts import dedup_states
from aerolake.session import new_scratch_path
from aerolake.sources.dataset import DEFAULT_AS_OF, Dataset


def near_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to every airport whose catchment area contains it, including the distance."""
    dataset = Dataset(spark, data_dir)
    pairs = spatial.join_nearby_airports(dedup_states(dataset.states), dataset.airports)
    return pairs.select("seq", "airport_iata", "icao24", "time_position", "distance_km")


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with its nearest airport, regardless of distance."""
    dataset = Dataset(spark, data_dir)
    enriched = spatial.with_nearest_airport(
        dedup_states(dataset.states), dataset.airports
    )
    return enriched.select(
        "seq", "icao24", "time_position", "airport_iata", "distance_km"
    )


def airport_circle_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily aircraft within 50 km of each airport, and how many the mart's bounding box misses."""
    dataset = Dataset(spark, data_dir)
    return catchments.compute_radius_traffic(
        dedup_states(dataset.states), dataset.airports
    )


def airport_airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airlines at each airport."""
    dataset = Dataset(spark, data_dir)
    return catchments.compute_airline_share(
        dedup_states(dataset.states), dataset.airports, dataset.airlines
    )


def airport_traffic_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = 60
) -> DataFrame:
    """Return gap-filled airport traffic for the last complete ``hours``, with rolling total and day-over-day change."""
    dataset = Dataset(spark, data_dir)
    end = as_of.replace(minute=0, second=0, microsecond=0)
    series = catchments.build_hourly_series(
        dedup_states(dataset.states), dataset.airports, end - hours * HOUR, end
    )
    return catchments.add_traffic_trend(series)


def approx_airport_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches, then estimate daily and overall distinct aircraft per airport from the sketches only."""
    dataset = Dataset(spark, data_dir)
    sketches = catchments.AircraftSketchTable(
        spark, new_scratch_path(spark, "sketches")
    )
    sketches.add(dataset.states, dataset.airports)
    return sketches.daily_estimates()


def airport_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports with overlapping catchment areas into systems, with aircraft counts per airport and system."""
    dataset = Dataset(spark, data_dir)
    return catchments.group_airport_systems(
        dedup_states(dataset.states), dataset.airports
    )


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count take-offs and landings per airport and hour, excluding overflights."""
    dataset = Dataset(spark, data_dir)
    return network.count_hourly_movements(
        dedup_states(dataset.states), dataset.airports
    )


def airport_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround times, from landing to the next take-off, at each airport."""
    dataset = Dataset(spark, data_dir)
    return ground.compute_turnaround_times(
        ground.find_ground_stays(dedup_states(dataset.states), dataset.airports)
    )


def airport_ground_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak ground occupancy per airport and day, which indicates the number of stands required."""
    dataset = Dataset(spark, data_dir)
    return ground.compute_daily_peak_occupancy(
        dedup_states(dataset.states), dataset.airports
    )


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect arrivals that flew a holding pattern, with the resulting delay per airport and hour."""
    dataset = Dataset(spark, data_dir)
    return holding.detect_holding_patterns(
        dedup_states(dataset.table("approach_states")), dataset.airports
    )


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect approaches aborted near the runway, per airport and hour, and report where those flights ended."""
    dataset = Dataset(spark, data_dir)
    return missed_approaches.detect_go_arounds(
        dedup_states(dataset.table("approach_states")), dataset.airports
    )


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per origin-destination pair."""
    return network.compute_route_traffic(_load_trips(Dataset(spark, data_dir)))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the graph of observed trips."""
    dataset = Dataset(spark, data_dir)
    return network.airport_importance(_load_trips(dataset), dataset.airports)


def airport_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of hops between each pair of airports over observed routes."""
    return network.airport_hops(_load_trips(Dataset(spark, data_dir)))


def _load_trips(dataset: Dataset) -> DataFrame:
    return network.extract_trips(dedup_states(dataset.states), dataset.airports)
