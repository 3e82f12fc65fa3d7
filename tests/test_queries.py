"""Tests for the catalog queries against their reference SQL, on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from aerolake.catalog import QUERIES
from aerolake.plans.definitions import find_definition_files
from tests.comparison import (
    assert_tables_equal,
    run_reference_query,
    collect_as_arrow,
    physical_plan,
)

QUERIES_WITH_REFERENCE = [name for name in QUERIES if name in find_definition_files()]
QUERIES_WITHOUT_REFERENCE = [
    name for name in QUERIES if name not in QUERIES_WITH_REFERENCE
]

# These queries report on the marts or on SQL statements, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"list_tables": 36, "run_sql": 3, "live_mart_database": 15}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def documented_columns(query_name: str) -> list[str]:
    lines = (
        (Path(__file__).parents[1] / "QUERIES.md")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    [entry] = [line for line in lines if line.startswith(f"| `{query_name}` |")]
    return entry.split("|")[3].strip().split(", ")


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Yield futures for each selected case's rows and physical plan. The jobs are small, so cases run concurrently."""

    def run_query(name: str, tables: str):
        df = QUERIES[name](spark.newSession(), folders[tables])
        return collect_as_arrow(df), physical_plan(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_reference_sql(outcomes, folders, name, tables):
    actual, plan = outcomes[name, tables].result()
    assert_tables_equal(actual, run_reference_query(name, folders[tables]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert actual.schema.names == documented_columns(name)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE)
def test_query_without_reference_sql_handles_empty_tables(outcomes, name, tables):
    actual, _ = outcomes[name, tables].result()
    assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert actual.schema.names == documented_columns(name)
