"""Machine learning queries over a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.clock import HOUR, start_of_day
from aerolake.plans.airports.catchments import build_hourly_series
from aerolake.plans.detail.facts import dedup_states
from aerolake.plans.learning import forecast, reports, routes
from aerolake.sources.dataset import DEFAULT_AS_OF, Dataset


def learned_speed_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare today's airborne reports with the expected speed for their altitude, learned from earlier days."""
    return reports.compute_speed_residuals(
        dedup_states(Dataset(spark, data_dir).states), start_of_day(as_of)
    )


def ground_state_classifier(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the on-ground probability of today's reports with a classifier trained on earlier days."""
    return reports.classify_ground_state(
        dedup_states(Dataset(spark, data_dir).states), start_of_day(as_of)
    )


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plausible airborne reports into five flight phases, such as climb, cruise and descent."""
    return reports.cluster_flight_phases(dedup_states(Dataset(spark, data_dir).states))


def airport_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    train_hours: int = 36,
    test_hours: int = 12,
) -> DataFrame:
    """Backtest one-hour-ahead forecasts on yesterday's last ``test_hours``, training on the preceding hours."""
    dataset = Dataset(spark, data_dir)
    end = start_of_day(as_of)
    train_cutoff = end - test_hours * HOUR
    series = build_hourly_series(
        dedup_states(dataset.states),
        dataset.airports,
        train_cutoff - train_hours * HOUR,
        end,
    )
    return forecast.forecast_next_hour(series, train_cutoff)


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each observed flight by its deviation from the route's typical path, altitude and speed."""
    dataset = Dataset(spark, data_dir)
    return routes.score_flights(dedup_states(dataset.states), dataset.airports)
