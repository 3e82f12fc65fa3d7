"""Track analytics queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.detail.facts import dedup_states
from aerolake.plans.tracks import emergencies, flights
from aerolake.sources.dataset import Dataset


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flights, with duration and distance flown."""
    return flights.summarize_flight_legs(dedup_states(Dataset(spark, data_dir).states))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's daily flights, airborne hours and distance, in total and per aircraft."""
    return flights.compute_fleet_utilization(
        dedup_states(Dataset(spark, data_dir).states)
    )


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's measured or interpolated position at every whole minute while it was tracked."""
    return flights.resample_tracks(dedup_states(Dataset(spark, data_dir).states))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points needed to reconstruct each flight within a 2 km tolerance."""
    return flights.simplify_tracks(dedup_states(Dataset(spark, data_dir).states))


def low_altitude_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-altitude flight far from airports over the full history, one row per episode rather than report."""
    dataset = Dataset(spark, data_dir)
    return flights.detect_low_altitude_episodes(
        dedup_states(dataset.states), dataset.airports
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physically impossible jumps between an aircraft's consecutive positions."""
    return flights.detect_position_jumps(dedup_states(Dataset(spark, data_dir).states))


def wild_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated position outliers in otherwise valid tracks. Drop these before computing distances."""
    return flights.detect_position_outliers(
        dedup_states(Dataset(spark, data_dir).states)
    )


def region_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of aircraft crossings between world regions."""
    dataset = Dataset(spark, data_dir)
    return flights.count_region_crossings(dedup_states(dataset.states), dataset.regions)


def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emergencies declared by arriving aircraft via squawk code, one row per episode."""
    return emergencies.detect_emergency_episodes(
        Dataset(spark, data_dir).table("approach_states")
    )
