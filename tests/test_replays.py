"""Tests for the replayed jobs against counts recomputed over the full history."""

from __future__ import annotations

import pytest

from aerolake.plans import replays
from aerolake.plans.marts.store import MARTS
from tests.builders import naive_datetime
from tests.comparison import (
    assert_tables_equal,
    run_reference_query,
    collect_as_arrow,
    collect_sorted_rows,
)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_incremental_mart_matches_full_recompute(spark, folders, tables):
    mart = collect_as_arrow(replays.incremental_airport_mart(spark, folders[tables]))
    assert_tables_equal(
        mart.drop_columns("updated_at"),
        run_reference_query("airport_counts_by_run", folders[tables]),
    )
    assert all(row["changed_at"] <= row["updated_at"] for row in mart.to_pylist())
    assert naive_datetime("00:00") in mart["updated_at"].to_pylist()


def test_compaction_preserves_facts_and_mart_counts(spark, folders):
    hourly_stats = collect_as_arrow(
        replays.compact_facts(spark, folders["odd"], replays.MART_RUN_TIMES)
    ).to_pylist()
    assert all(
        row["rows_before"] == row["rows_after"] <= row["final_rows"]
        for row in hourly_stats
    )
    assert (
        sum(row["final_rows"] for row in hourly_stats)
        == run_reference_query("append_facts", folders["odd"]).num_rows
    )
    expected_counts = run_reference_query("airport_counts_by_run", folders["odd"])[
        "full_count"
    ].to_pylist()
    assert sum(row["mart_aircraft"] for row in hourly_stats) == sum(expected_counts)
    assert hourly_stats[0]["files_after"] < hourly_stats[0]["files_before"]
    assert naive_datetime("00:00") in [row["counted_at"] for row in hourly_stats]


def test_session_reads_empty_marts_then_reflects_each_refresh(spark, folders):
    rows = collect_sorted_rows(replays.live_mart_database(spark, folders["sample"]))
    table_names = sorted(f"flights.{mart.name}" for mart in MARTS)
    assert rows[:5] == [(0, name, 0, 0, None) for name in table_names]
    expected_stages = [
        (stage, name, naive_datetime(time))
        for stage, time in ((1, "11:30"), (2, "12:00"))
        for name in table_names
    ]
    assert [
        (stage, name, updated_at) for stage, name, _, _, updated_at in rows[5:]
    ] == expected_stages
