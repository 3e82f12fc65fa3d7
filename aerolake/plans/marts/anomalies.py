"""Low-altitude and speed anomaly rules. ``run_facts`` holds facts tagged with ``run_at`` by :mod:`runs`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from aerolake.functions.geo import has_position
from aerolake.functions.numbers import round_half_even
from aerolake.functions.parsing import json_object
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.quantiles import exact_quantiles
from aerolake.operators.ranking import top_per_key
from aerolake.operators.spatial import exclude_near_airports
from aerolake.plans.marts.store import ANOMALIES
from aerolake.session import materialize

LOW_ALTITUDE_METRES = 500
SPEED_QUANTILE = 0.95
MIN_SPEED_SAMPLES = 11
MAX_SPEED_ANOMALIES = 50

LOW_ALTITUDE = "low_altitude"
UNUSUAL_SPEED = "unusual_speed"

# Fact columns required by the anomaly rules.
RULE_INPUT_COLUMNS = (
    "seq",
    "icao24",
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "on_ground",
)


def is_low_altitude(max_metres: float = LOW_ALTITUDE_METRES) -> Column:
    """True for an airborne report with a position and an altitude strictly between 0 and ``max_metres``."""
    altitude = col("baro_altitude")
    return (altitude > 0) & (altitude < max_metres) & ~col("on_ground") & has_position()


def filter_remote_low_altitude(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return low-altitude reports that are not near any airport. ``reports`` may be a streaming DataFrame."""
    return exclude_near_airports(reports.filter(is_low_altitude()), airports)


def detect_low_altitude_anomalies(
    run_facts: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one anomaly per run for each low-altitude fact that is not near an airport."""
    return _to_anomaly_rows(
        filter_remote_low_altitude(run_facts, airports),
        LOW_ALTITUDE,
        json_object("baro_altitude"),
    )


def compute_speed_thresholds(
    run_facts: DataFrame,
    quantile: float = SPEED_QUANTILE,
    min_samples: int = MIN_SPEED_SAMPLES,
) -> DataFrame:
    """Compute the exact ``p95_threshold`` and the count ``above`` it per run with at least ``min_samples`` speeds."""
    return (
        exact_quantiles(run_facts, ["run_at"], "velocity", {"p95_threshold": quantile})
        .withColumnsRenamed({"n": "speeds", "p95_threshold_above": "above"})
        .filter(col("speeds") >= min_samples)
    )


def detect_speed_anomalies(
    run_facts: DataFrame,
    quantile: float = SPEED_QUANTILE,
    top_n: int = MAX_SPEED_ANOMALIES,
) -> DataFrame:
    """Return each run's ``top_n`` fastest facts strictly above its threshold, breaking ties by lowest ``icao24``."""
    thresholds = broadcast_if_small(
        materialize(compute_speed_thresholds(run_facts, quantile))
    )
    above_threshold_df = run_facts.join(thresholds, "run_at").filter(
        col("velocity") > col("p95_threshold")
    )
    fastest_df = top_per_key(
        above_threshold_df, ["run_at"], [desc("velocity"), "icao24", "seq"], top_n
    )
    details = json_object(
        "velocity", round_half_even("p95_threshold", 1).alias("p95_threshold")
    )
    return _to_anomaly_rows(fastest_df, UNUSUAL_SPEED, details)


def detect_flight_anomalies(run_facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Union the anomalies from both rules as mart rows. The mart deduplicates by rule, run and aircraft on read.

    ``run_facts`` is scanned three times, so it should be cached or materialized.
    """
    columns = [*ANOMALIES.columns, *ANOMALIES.internal]
    altitude_anomalies = detect_low_altitude_anomalies(run_facts, airports)
    speed_anomalies = detect_speed_anomalies(run_facts)
    return altitude_anomalies.select(*columns).unionByName(
        speed_anomalies.select(*columns)
    )


def _to_anomaly_rows(df: DataFrame, anomaly_type: str, details: Column) -> DataFrame:
    return df.withColumns(
        {
            "callsign": coalesce("callsign", lit("")),
            "anomaly_type": lit(anomaly_type),
            "detected_at": col("run_at"),
            "updated_at": col("run_at"),
            "details": details,
        }
    )
