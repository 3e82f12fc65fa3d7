"""Test the CLI commands in the order an operator would run them."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest

from aerolake import cli
from aerolake.catalog import QUERIES
from aerolake.sources import lookups
from aerolake.sources.dataset import Dataset
from aerolake.streaming.detail import LatestPositions
from tests.builders import make_reports
from tests.comparison import assert_tables_equal, run_reference_query, execute_sql

AS_OF_NOON_ARGS = ("--as-of", "2024-02-01T12:00")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object, status: int = 0) -> list:
        assert cli.main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


@pytest.fixture(scope="module")
def listed(spark, folders, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lists") / "airports")
    lookups.write_lookup_csv(Dataset(spark, folders["odd"]).airports, path)
    return "--airports", path


def test_imports_and_maintains_tables_from_external_system(
    spark, run, folders, listed, tmp_path
):
    source_dir = folders["odd"]
    lake_path = tmp_path / "lake"
    run(
        "import-detail",
        f"{source_dir}/stored_facts.parquet",
        f"{source_dir}/aircraft_dim.parquet",
        lake_path,
    )
    staged_count = execute_sql("FROM flight_states", source_dir).num_rows
    assert run("import-staging", f"{source_dir}/flight_states.parquet", lake_path) == [
        {"rows_written": staged_count}
    ]
    run("refresh-detail", lake_path, *AS_OF_NOON_ARGS)
    assert run("compact", lake_path)[0]["staging"] < staged_count and run(
        "superseded", lake_path
    ) != [[]]

    row_counts = {
        row["table_name"]: row["row_count"] for row in run("sizes", lake_path)
    }
    assert (
        row_counts["flight_states_fact"]
        == run_reference_query("append_facts", source_dir).num_rows
    )
    assert (
        row_counts["aircraft_dim"]
        == run_reference_query("scd2_merge", source_dir).num_rows
    )
    run("follow", "latest-positions", lake_path, *listed, "--once")
    latest_positions = LatestPositions(spark, lake_path / "streams/latest-positions")
    assert_tables_equal(
        latest_positions.read(),
        run_reference_query("stream_latest_positions", source_dir),
    )


def test_every_stream_can_read_from_staging(spark, run, lake, listed):
    run("follow", "detail", lake.root, *listed, "--once")
    lake.staging.append(make_reports(spark, {}))
    for stream in cli.STREAMS:
        run("follow", stream, lake.root, *listed, "--once")
    assert {path.name for path in Path(lake.root, "streams").iterdir()} == set(
        cli.STREAMS
    ) - {"detail"}
    [rows_written] = run(
        "refresh-marts", lake.root, *listed, *AS_OF_NOON_ARGS, "--all-hours"
    )
    assert list(rows_written.values()) == [1, 3, 1, 1, 0]


def test_expiry_reports_removed_rows_and_audit_reports_missing_data(
    spark, run, lake, listed
):
    lake.staging.append(make_reports(spark, {}, {"icao24": "not yet a fact"}))
    lake.facts.append(make_reports(spark, {}))
    assert run("expire-staging", lake.root, *AS_OF_NOON_ARGS) == [{"rows_removed": 0}]
    assert run(
        "expire-staging", lake.root, *AS_OF_NOON_ARGS, "--retention-hours", "0"
    ) == [{"rows_removed": 1}]
    assert [row["status"] for row in run("audit", lake.root, *listed)] == [
        "missing"
    ] * 3
    assert run(
        "sql", lake.marts.location, "SELECT * FROM flights.mart_airport_traffic_hourly"
    ) == [[]]


def test_alert_command_reads_from_given_topic(spark, run, folders, lake, listed):
    Dataset(spark, folders["odd"]).table("state_messages").write.parquet(
        f"{lake.root}-topic"
    )
    run("alert", lake.root, *listed, "--topic", f"{lake.root}-topic", "--once")
    assert_tables_equal(
        spark.read.parquet(lake.stream_folder("alerts")),
        run_reference_query("stream_low_altitude_alerts", folders["odd"]),
    )


def test_bootstrap_reports_rows_written(run, folders, tmp_path):
    output = run("bootstrap", f"{folders['odd']}/feed_snapshots.parquet", tmp_path)
    assert output == [
        {
            "rows_written": run_reference_query(
                "decoded_reports", folders["odd"]
            ).num_rows
        }
    ]


def test_lists_and_runs_catalog_queries(spark, run, folders, tmp_path):
    assert [row["query"] for row in run("queries") if row["purpose"]] == list(QUERIES)
    run(
        "query",
        "region_traffic_current",
        folders["sample"],
        *AS_OF_NOON_ARGS,
        "--output",
        tmp_path / "result",
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "result")),
        run_reference_query("region_traffic_current", folders["sample"]),
    )
