"""Tests for dashboard panels, analytical queries and ad hoc SQL over marts that contain stale row versions."""

from __future__ import annotations

import json

import pytest

from aerolake import schemas
from aerolake.plans.marts.store import (
    AIRLINE_STATS,
    AIRPORT_TRAFFIC,
    REGION_TRAFFIC,
    MartStore,
)
from aerolake.plans.serving import adhoc, dashboard, queries, questions
from tests.builders import NOON, at, make_reports, naive_datetime, table
from tests.comparison import run_reference_query, collect_sorted_rows
from tests.odd_tables import AIRLINES

EARLIER = at("11:55")
TODAY = NOON.date()
YESTERDAY = at("00:00", "2024-01-31").date()

MART_ROWS = {
    AIRPORT_TRAFFIC: [
        ("HUB", "Hub", at("11:00"), 90, EARLIER),
        ("HUB", "Hub", at("11:00"), 3, NOON),
        ("ADJ", "Adjoining", at("06:00"), 3, NOON),
        ("OLD", "Too early", at("05:00"), 50, NOON),
        ("FUT", "Dated ahead", at("12:00"), 1, NOON),
    ],
    REGION_TRAFFIC: [
        ("Europe", 9, EARLIER, EARLIER),
        ("Asia", 5, EARLIER, EARLIER),
        ("Europe", 2, NOON, NOON),
    ],
    AIRLINE_STATS: [
        ("XAB", TODAY, 1, 1.0, 1.0, 1, EARLIER),
        ("XAB", TODAY, 4, 100.5, 201.5, 1, NOON),
        ("XAC", TODAY, 4, 0.0, 250.0, 2, NOON),
        ("XAD", YESTERDAY, 99, 1.0, 1.0, 1, EARLIER),
    ],
}


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    store = MartStore(spark, tmp_path_factory.mktemp("marts"))
    for mart, rows in MART_ROWS.items():
        store[mart].append(table(spark, mart.columns, rows))
    return store


@pytest.fixture
def ask(spark, marts):
    adhoc.register_mart_views(marts, [REGION_TRAFFIC])
    return lambda sql, **options: json.loads(adhoc.run_sql(spark, sql, **options))


def test_dashboard_panels_use_latest_row_versions(marts):
    hourly_counts = {"05:00": 50, "06:00": 3, "11:00": 3, "12:00": 1}
    assert {
        panel: collect_sorted_rows(df)
        for panel, df in dashboard.refresh_dashboard(marts, NOON).items()
    } == {
        "hourly_traffic": [
            (naive_datetime(hour), count, rank)
            for rank, (hour, count) in enumerate(hourly_counts.items(), 1)
        ],
        "total_aircraft": [(7, 2)],
        "anomaly_count": [(0,)],
        "top_airports": [
            (1, "ADJ", "Adjoining", 3),
            (2, "HUB", "Hub", 3),
            (3, "FUT", "Dated ahead", 1),
        ],
        "region_ranking": [
            ("Asia", 5, naive_datetime("11:55"), 1),
            ("Europe", 2, naive_datetime("12:00"), 2),
        ],
        "top_airlines": [(1, "XAB", 4, 100.0, 202.0, 1), (2, "XAC", 4, 0.0, 250.0, 2)],
        "latest_anomalies": [],
    }


def test_analytical_queries_accept_names_as_parameters(spark, marts):
    stats_df = marts[AIRLINE_STATS].read()
    airlines_df = table(spark, schemas.AIRLINE_SCHEMA, AIRLINES)
    altitude_df = questions.get_airline_altitude(stats_df, airlines_df, NOON, "Abé Air")
    assert collect_sorted_rows(
        altitude_df, "airline_code", "has_data", "avg_altitude"
    ) == [("XAB", True, 100.5), ("XAD", False, None)]
    speeds_df = questions.compare_airline_speed(
        stats_df, airlines_df, NOON, ["Abé Air", 'Air "C", Ltd', "Nobody"]
    )
    assert collect_sorted_rows(speeds_df, "airline_code", "speed_gap", "rank_no") == [
        ("XAB", 48.5, 2),
        ("XAC", 0.0, 1),
    ]
    busiest_df = questions.get_busiest_airport(marts[AIRPORT_TRAFFIC].read(), NOON)
    assert collect_sorted_rows(busiest_df) == [
        ("HUB", "Hub", naive_datetime("11:00"), 3)
    ]
    europe_df = make_reports(spark, {}).selectExpr("*", "'Europe' AS region")
    assert collect_sorted_rows(
        questions.count_aircraft_in_region(europe_df, "Asia")
    ) == [("Asia", 0, 0)]


def test_sql_returns_one_row_per_key_and_respects_max_rows(ask):
    sql = "\n /* note */ select region, aircraft_count, null AS n FROM mart_region_traffic_current ORDER BY 2;"
    assert ask(sql, max_rows=1) == [
        {"region": "Europe", "aircraft_count": 2, "n": None}
    ]
    assert len(ask(sql)) == 2


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW mart_region_traffic_current",
        "SELECT 1; DROP VIEW mart_region_traffic_current",
        "WITH t AS (SELECT 1 AS n) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM t",
        "FROM mart_region_traffic_current INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW mart_region_traffic_current'",
        "SELECT TRANSFORM(region) USING 'touch {folder}' FROM mart_region_traffic_current",
        "WITH t AS (SELECT (SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')) AS n) SELECT * FROM t",
        "SELECT 1 WHERE try_reflect('java.lang.Math', 'random') IS NOT NULL",
        "SELECT * FROM text.`{file}`",
        "WITH t AS (SELECT * FROM text.`{file}`) SELECT * FROM t",
        "SELECT (SELECT max(value) FROM text.`{file}`)",
        "SELECT CASE WHEN true THEN (WITH t AS (FROM text.`{file}`) SELECT max(value) FROM t) END",
        "SELECT * FROM VALUES ((SELECT max(value) FROM text.`{file}`))",
        "SELECT * FROM range(1), LATERAL (SELECT * FROM text.`{file}`)",
        "SELECT * FROM IDENTIFIER('text.`' || '{file}`')",
        "SELECT * FROM IDENTIFIER('text.`{file}`')",
        "SELECT * FROM no_mart",
        "SELECT '${{system:user.name}}'",
        "SET spark.sql.session.timeZone = CET",
        "SELECT nothing FROM nowhere",
        "SELECT raise_error(region) FROM mart_region_traffic_current",
        "",
    ],
)
def test_unsafe_or_invalid_sql_returns_error_without_side_effects(
    spark, ask, tmp_path, text
):
    (tmp_path / "private").write_text("made-up secret")
    spark.range(1).createOrReplaceTempView("no_mart")
    assert ask(text.format(folder=tmp_path / "written", file=tmp_path / "private"))[
        "error"
    ]
    assert (
        spark.catalog.tableExists(REGION_TRAFFIC.name)
        and not (tmp_path / "written").exists()
    )


def test_database_views_reflect_committed_writes_across_sessions(
    spark, tmp_path, monkeypatch
):
    def read_counts() -> list[tuple]:
        return collect_sorted_rows(
            adhoc.run_read_only_query(
                spark, f"SELECT aircraft_count FROM live.{REGION_TRAFFIC.name}", "live"
            )
        )

    def write_count(count: int) -> None:
        writer.append(
            table(writer.spark, REGION_TRAFFIC.columns, [("Europe", count, NOON, NOON)])
        )

    marts_dir = tmp_path / "live marts"
    writer = MartStore(spark.newSession(), marts_dir)[REGION_TRAFFIC]
    adhoc.register_mart_views(MartStore(spark, marts_dir), [REGION_TRAFFIC], "live")
    assert read_counts() == []
    write_count(1)
    write_count(2)
    with monkeypatch.context() as publish_patch, pytest.raises(TypeError):
        publish_patch.setattr(writer, "_publish", None)
        writer.compact()
    assert read_counts() == [(2,)]

    writer.compact()
    for superseded_folder in writer.superseded_folders():
        next(
            (marts_dir / REGION_TRAFFIC.name / superseded_folder).glob("part-*")
        ).write_bytes(b"made-up damage")
    write_count(3)
    assert read_counts() == [(3,)]
    adhoc.register_mart_views(MartStore(spark, marts_dir), [REGION_TRAFFIC], "live")
    assert read_counts() == [(3,)]


def test_sample_statements_return_expected_errors_and_results(spark, folders):
    results = collect_sorted_rows(
        queries.run_sql(spark.newSession(), folders["sample"])
    )
    hourly_rows = run_reference_query(
        "airport_traffic_hourly", folders["sample"]
    ).to_pylist()
    expected_busiest = sorted(
        (-row["unique_aircraft"], row["airport_iata"]) for row in hourly_rows
    )[:500]
    assert [row[:3] for row in results if row[5]] == [
        (statement_id, 0, "error") for statement_id in (1, 2, 3)
    ]
    assert [
        (-count, label)
        for statement_id, _, _, label, count, _ in results
        if statement_id == 4
    ] == expected_busiest
