"""Tests for the models against simple baselines on held-out rows, and on flights with injected anomalies."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from aerolake.catalog import QUERIES
from aerolake.functions.clock import HOUR
from aerolake.functions.text import SHARED_ADDRESS
from aerolake.plans.learning import forecast, routes
from aerolake.plans.learning import reports as models
from tests.builders import (
    NOON,
    airports,
    at,
    epoch_seconds,
    make_reports,
    naive_datetime,
    table,
)
from tests.comparison import (
    data_dir,
    run_reference_query,
    collect_as_arrow,
    collect_sorted_rows,
)

MIDNIGHT = naive_datetime("00:00")
YESTERDAY = {"ingestion_ts": at("09:00", "2024-01-31")}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def facts(folder):
    return (
        run_reference_query("facts", folder)
        .drop_columns(["event_time", "event_hour"])
        .to_pandas()
    )


def test_speed_model_is_no_worse_than_linear_baseline(spark, folder, facts):
    eligible = facts[
        ~facts.on_ground
        & facts.velocity.notna()
        & facts.baro_altitude.between(0, 15_000)
    ]
    training = eligible[eligible.ingestion_ts < MIDNIGHT]
    held_out = eligible[eligible.ingestion_ts >= MIDNIGHT]
    baseline = np.polyval(
        np.polyfit(training.baro_altitude, training.velocity, 1), held_out.baro_altitude
    )
    scored = collect_as_arrow(
        QUERIES["learned_speed_anomalies"](spark, folder)
    ).to_pandas()
    assert sorted(scored.seq) == sorted(held_out.seq)
    assert scored.residual.abs().mean() <= (held_out.velocity - baseline).abs().mean()
    assert scored.unusual.equals(scored.residual > scored.residual.quantile(0.95))


def test_ground_classifier_is_no_worse_than_speed_threshold_baseline(
    spark, folder, facts
):
    held_out = facts[facts.velocity.notna() & (facts.ingestion_ts >= MIDNIGHT)]
    scored = collect_as_arrow(
        QUERIES["ground_state_classifier"](spark, folder)
    ).to_pandas()
    assert (
        sorted(scored.seq) == sorted(held_out.seq)
        and scored.ground_probability.between(0, 1).all()
    )
    baseline_correct = (held_out.velocity < 20) == held_out.on_ground
    assert (
        scored.predicted_ground == scored.on_ground
    ).mean() >= baseline_correct.mean()


def test_models_require_training_data(spark):
    assert (
        collect_sorted_rows(
            models.compute_speed_residuals(make_reports(spark, {}), at("00:00"))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            models.classify_ground_state(
                make_reports(spark, YESTERDAY, {}), at("00:00")
            )
        )
        == []
    )
    residuals_df = models.compute_speed_residuals(
        make_reports(spark, YESTERDAY, {"velocity": 230.0}), at("00:00")
    )
    assert collect_sorted_rows(residuals_df, "residual", "unusual") == [(10.0, False)]


def test_phase_clusters_are_compact_and_ordered_by_altitude(spark, folder):
    clustered = collect_as_arrow(
        QUERIES["flight_phase_clusters"](spark, folder)
    ).to_pandas()
    features = clustered[list(models.PHASE_FEATURE_RANGES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clustered.phase).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.baro_altitude.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == clustered.phase).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clustered)), clustered.phase].sum()
        <= 0.3 * (scaled**2).sum().sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 8])
def test_phase_count_equals_distinct_report_count_up_to_five(spark, distinct):
    rows = [{"baro_altitude": 1000.0 + step} for step in range(distinct)] + [
        {"baro_altitude": 1000.0}
    ] * 200
    phases_df = models.cluster_flight_phases(
        make_reports(spark, *rows, {"velocity": None}, {"on_ground": True})
    )
    assert phases_df.count() == len(rows)
    assert collect_sorted_rows(phases_df.select("phase").distinct()) == [
        (phase,) for phase in range(min(distinct, 5))
    ]


def test_forecast_is_no_worse_than_three_lag_autoregressive_baseline(spark, folder):
    series = run_reference_query("airport_traffic_trend", folder).to_pandas()
    counts = series.pivot(
        index="airport_iata", columns="hour", values="unique_aircraft"
    ).to_numpy(float)

    def build_lag_features(start: int, end: int) -> np.ndarray:
        lags = [counts[:, start - lag : end - lag].ravel() for lag in (1, 2, 3)]
        return np.column_stack([*lags, np.ones_like(lags[0])])

    actual = counts[:, 36:48].ravel()
    baseline = (
        build_lag_features(36, 48)
        @ np.linalg.lstsq(
            build_lag_features(3, 36), counts[:, 3:36].ravel(), rcond=None
        )[0]
    )
    predictions = collect_as_arrow(
        QUERIES["airport_traffic_forecast"](spark, folder)
    ).to_pandas()
    predictions = predictions.sort_values(["airport_iata", "hour"])
    assert (
        list(predictions.actual) == list(actual) and (predictions.forecast >= 0).all()
    )
    assert np.linalg.norm(predictions.forecast - actual) <= np.linalg.norm(
        baseline - actual
    )


def test_forecast_has_no_target_leakage(spark):
    def compute_forecasts(last_count: int) -> list[float]:
        counts = [*(hour * 7 % 5 for hour in range(29)), last_count]
        rows = [("HUB", NOON + hour * HOUR, count) for hour, count in enumerate(counts)]
        series_df = table(
            spark,
            {
                "airport_iata": "string",
                "hour": "timestamp",
                "unique_aircraft": "bigint",
            },
            rows,
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                forecast.forecast_next_hour(series_df, NOON + 25 * HOUR)
            )
        ]

    assert compute_forecasts(0) == pytest.approx(compute_forecasts(1000))


@pytest.mark.parametrize("spacing_minutes", [1, 5])
def test_detects_injected_flight_anomalies(spark, spacing_minutes):
    rng, degrees_per_minute = Random(8), 0.125

    def make_flight(
        icao24: str, courses: list[float], altitude: float = 9000.0
    ) -> list[dict]:
        """Build a flight from (0, 0) with one course per minute, in degrees counterclockwise from east."""
        angles = np.radians(courses)
        latitudes, longitudes = (
            np.cumsum([0, *axis]) * degrees_per_minute
            for axis in (np.sin(angles), np.cos(angles))
        )
        return [
            {
                "icao24": icao24,
                "time_position": epoch_seconds("06:00") + 60 * minute,
                "latitude": latitudes[minute] + rng.gauss(0, 0.01),
                "longitude": longitudes[minute],
                "baro_altitude": rng.choice([None] + [altitude + rng.gauss(0, 50)] * 9),
                "velocity": 232.0,
                "on_ground": minute in (0, len(courses)),
            }
            for minute in range(0, len(courses) + 1, spacing_minutes)
        ]

    direct_route = [0] * 80
    flights = {
        f"usual{n}": make_flight(f"usual{n}", direct_route) for n in range(12)
    } | {
        "usual but alone on its route": make_flight("alone", [-90] * 80),
        "diversion": make_flight("diverted", [0] * 40 + [90] * 40),
        "off_route": make_flight("detour", [60] * 20 + [0] * 60 + [-60] * 20),
        "off_level": make_flight("low", direct_route, altitude=3000),
        "holding": make_flight("held", [0] * 70 + [0, 90, 180, 270] * 5 + [0] * 10),
        "stopover": make_flight("landed", direct_route),
        "shared_address": make_flight(SHARED_ADDRESS, direct_route),
    }
    flights["usual0"][8] |= {"latitude": -80.0}
    flights["stopover"][8] |= {"on_ground": True, "velocity": 4.0}
    facts_df = make_reports(
        spark, *(point for points in flights.values() for point in points)
    )
    scored_df = routes.score_flights(
        facts_df, airports(spark, WST=(0, 0), EST=(0, 10), NTH=(5, 5), STH=(-10, 0))
    )
    assert collect_sorted_rows(
        scored_df, "icao24", "finding", "intended_iata"
    ) == sorted(
        (
            points[0]["icao24"],
            "usual" if scenario.startswith("usual") else scenario,
            "EST" if scenario == "diversion" else None,
        )
        for scenario, points in flights.items()
    )


@pytest.mark.parametrize(
    ("name", "estimate"),
    [
        ("learned_speed_anomalies", "expected_velocity"),
        ("ground_state_classifier", "ground_probability"),
        ("flight_phase_clusters", "phase"),
        ("airport_traffic_forecast", "forecast"),
        ("unusual_tracks", "score"),
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, folders, name, estimate):
    values = collect_as_arrow(QUERIES[name](spark, folders["odd"]))[estimate].to_numpy()
    assert len(values) and np.isfinite(values).all()
