"""Tests for mart boundary conditions, incremental refresh and export."""

from __future__ import annotations

import json
import uuid

import pytest

from aerolake import schemas
from aerolake.functions.clock import instant
from aerolake.functions.regions import WORLD_REGIONS
from aerolake.plans.detail.facts import enrich_states
from aerolake.plans.marts import anomalies, export, queries, runs, traffic
from aerolake.plans.marts.store import AIRPORT_TRAFFIC
from aerolake.sources.dataset import Dataset
from tests.builders import (
    NOON,
    airports,
    at,
    epoch_seconds,
    make_reports,
    naive_datetime,
    table,
)
from tests.comparison import physical_plan, collect_sorted_rows


def make_recent_states(spark, *overrides: dict):
    return runs.filter_recent_states(
        enrich_states(make_reports(spark, *overrides), WORLD_REGIONS), NOON
    )


def test_recent_window_has_inclusive_start_and_no_upper_bound(spark):
    ingestion_times = [at("11:44:59.999999"), at("11:45"), at("13:00"), None]
    assert collect_sorted_rows(
        make_recent_states(spark, *({"ingestion_ts": ts} for ts in ingestion_times)),
        "seq",
    ) == [(2,), (3,)]


def test_flight_without_time_or_history_gets_defaults(spark):
    positions_df = traffic.latest_positions(
        make_recent_states(
            spark, {"time_position": None, "callsign": None, "velocity": None}
        )
    )
    flights_df = traffic.build_flights_current(
        positions_df, table(spark, schemas.AIRCRAFT_VERSION_SCHEMA, [])
    )
    assert collect_sorted_rows(
        flights_df, "callsign", "origin_country", "velocity", "last_seen"
    ) == [("", "", None, naive_datetime("12:00"))]


def test_airline_stats_daily_counts_aircraft_and_regions_including_future_reports(
    spark,
):
    no_altitude_report = {"baro_altitude": None, "velocity": 0.25}
    future_report = no_altitude_report | {
        "time_position": epoch_seconds("00:00", "2024-02-09"),
        "latitude": None,
    }
    yesterday_report = {"time_position": epoch_seconds("23:59:59", "2024-01-31")}
    facts_df = enrich_states(
        make_reports(
            spark,
            no_altitude_report,
            future_report,
            yesterday_report,
            {"callsign": "N123"},
        ),
        WORLD_REGIONS,
    )
    stats_df = traffic.compute_airline_stats_daily(
        runs.filter_today_states(facts_df, NOON)
    )
    assert collect_sorted_rows(stats_df.drop("updated_at")) == [
        ("XAB", NOON.date(), 1, 0.0, 0.2, 2)
    ]


def test_low_altitude_anomaly_requires_airborne_strictly_between_0_and_500_metres(
    spark,
):
    altitude_reports = [
        {"baro_altitude": altitude} for altitude in (0, 0.1, 499.9, 500, None)
    ]
    states_df = make_recent_states(
        spark,
        *altitude_reports,
        {"baro_altitude": 300, "on_ground": True},
        {"baro_altitude": 300, "longitude": None},
    )
    assert collect_sorted_rows(
        anomalies.detect_low_altitude_anomalies(states_df, airports(spark)),
        "baro_altitude",
    ) == [(0.1,), (499.9,)]


@pytest.mark.parametrize(
    ("speeds", "details"),
    [
        (range(1, 11), []),
        ([7] * 11, []),
        (range(1, 12), [{"velocity": 11, "p95_threshold": 10.5}]),
    ],
    ids=["too few", "all equal", "just enough"],
)
def test_speed_anomaly_requires_eleven_samples_and_speed_above_p95(
    spark, speeds, details
):
    anomalies_df = anomalies.detect_speed_anomalies(
        make_recent_states(spark, *({"velocity": speed} for speed in [*speeds, None]))
    )
    assert [
        json.loads(details_json)
        for (details_json,) in collect_sorted_rows(anomalies_df, "details")
    ] == details


def test_time_filters_are_pushed_down_to_scan(spark, folders):
    plan = physical_plan(queries.region_traffic_current(spark, folders["sample"]))
    assert "GreaterThanOrEqual(ingestion_ts" in plan and "squawk" not in plan
    assert "GreaterThanOrEqual(time_position" in physical_plan(
        queries.airline_stats_daily(spark, folders["sample"])
    )


@pytest.mark.parametrize(
    "address", ["jdbc:derby:memory:{name};create=true", "{root}/load-files"]
)
def test_export_writes_each_batch_once_with_second_precision_and_no_null_strings(
    spark, lake, address
):
    target = export.open_target(
        address.format(name=uuid.uuid4().hex, root=lake.root), text_type="varchar(99)"
    )

    def export_and_count_rows() -> int:
        return sum(
            export.export_marts(lake.marts, target, lake.export_progress).values()
        )

    assert export_and_count_rows() == 0
    for count, run_at in ((1, at("11:55:00.999")), (2, NOON)):
        lake.marts[AIRPORT_TRAFFIC].append(
            table(spark, AIRPORT_TRAFFIC.columns, [("HUB", None, NOON, count, run_at)])
        )
        assert export_and_count_rows() == 1
    assert lake.marts[AIRPORT_TRAFFIC].compact() and export_and_count_rows() == 0
    assert collect_sorted_rows(
        target.read(spark, AIRPORT_TRAFFIC),
        "airport_name",
        "unique_aircraft",
        "updated_at",
    ) == [
        ("", 1, naive_datetime("11:55")),
        ("", 2, naive_datetime("12:00")),
    ]
