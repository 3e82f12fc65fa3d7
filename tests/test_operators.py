"""Tests for the generic operators against brute-force results. Lowered size limits force the large-data code paths."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerolake import schemas
from aerolake.functions.clock import HOUR
from aerolake.operators import graphs, joins
from aerolake.operators.intervals import with_valid_version
from aerolake.operators.quantiles import exact_quantiles
from aerolake.operators.ranking import latest_per_key
from aerolake.operators.sequences import (
    BLOCK_SECONDS,
    Measure,
    Runs,
    time_block,
    with_previous,
)
from aerolake.operators.simplify import simplify_runs
from tests import brute_force
from tests.builders import NOON, make_reports, table, version
from tests.comparison import physical_plan, collect_sorted_rows

EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}


@pytest.mark.parametrize("max_task_values", [10**6, 1])
def test_quantiles_are_exact(spark, max_task_values):
    rng = Random(1)
    groups = {
        "spread": [rng.uniform(-300, 300) for _ in range(400)],
        "crowded": [250 + rng.random() * 1e-9 for _ in range(400)],
        "tiny": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, -1) for _ in range(200)
        ],
        "equal": [7.0] * 30,
        "single": [-1.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles_df = exact_quantiles(
        table(spark, {"name": "string", "x": "double"}, rows),
        ["name"],
        "x",
        {"p50": 0.5, "p95": 0.95},
        max_task_values,
    )
    assert [row[0] for row in collect_sorted_rows(quantiles_df)] == sorted(groups)
    for name, count, median, _, p95, count_above_p95 in collect_sorted_rows(
        quantiles_df
    ):
        assert [median, p95] == pytest.approx(
            np.quantile(groups[name], [0.5, 0.95]), rel=1e-15, abs=0
        )
        assert (count, count_above_p95) == (
            len(groups[name]),
            sum(value > p95 for value in groups[name]),
        )


@pytest.mark.parametrize("max_task_edges", [10**6, 1])
def test_connected_components_handle_long_chains(spark, max_task_edges):
    rng = Random(2)
    chain = list(pairwise(range(40)))
    star = [(100, leaf) for leaf in range(101, 130)]
    edges = (
        chain
        + star
        + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
        + [(7, 7)]
    )
    nodes_by_component: dict[int, set] = {}
    for node, component in collect_sorted_rows(
        graphs.connected_components(table(spark, EDGE_SCHEMA, edges), max_task_edges)
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    expected = {
        members
        for members in brute_force.connected_components(edges).values()
        if len(members) > 1
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 0])
def test_hop_counts_respect_edge_direction(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    edges = [*pairwise(range(8)), (5, 2), (0, 3), (0, 3), (8, 9), (9, 9)]
    assert collect_sorted_rows(
        graphs.hop_counts(table(spark, EDGE_SCHEMA, edges))
    ) == brute_force.shortest_path_lengths(edges)


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 0])
def test_page_rank_handles_dangling_nodes_cycles_and_isolated_nodes(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    weights = {
        (0, 1): 3,
        (0, 2): 1,
        (1, 0): 2,
        (1, 3): 1,
        (4, 0): 5,
        (4, 6): 1,
        (6, 7): 1,
        (7, 6): 1,
    }
    edges_df = table(
        spark,
        EDGE_SCHEMA | {"weight": "bigint"},
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores_df = graphs.page_rank(spark.range(8).toDF("node"), edges_df)
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        brute_force.page_rank(range(8), weights, 0.85), rel=1e-8
    )


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 0])
def test_returns_latest_rows_for_new_keys_with_or_without_broadcast(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    batch_keys = [("a", time) for time in [None, *range(300)]] + [("b", None)]
    existing_keys = [("a", time) for time in [None, None, *range(0, 900, 3)]] + [
        ("A", 1)
    ]
    batch_rows = [(*key, seq) for key in batch_keys for seq in (2, 1)]
    batch_df = table(
        spark, {"icao24": "string", "time_position": "int", "seq": "int"}, batch_rows
    )
    existing_df = table(
        spark, {"icao24": "string", "time_position": "bigint"}, existing_keys
    )
    new_rows_df = joins.latest_for_new_keys(
        batch_df, existing_df, schemas.FACT_KEY, ["seq"]
    )
    assert collect_sorted_rows(new_rows_df) == [
        (*key, 2) for key in batch_keys if key not in existing_keys
    ]


def test_broadcast_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    small_join_df, large_join_df = (
        spark.range(99).join(joins.broadcast_if_small(spark.range(size)), "id")
        for size in (10, 11)
    )
    assert "BroadcastHashJoin" in physical_plan(small_join_df)
    assert "BroadcastHashJoin" not in physical_plan(large_join_df)


@pytest.mark.parametrize(
    "value", ["text", "binary(text)", "array(struct(id, text), NULL)", "map(id, text)"]
)
def test_broadcast_respects_byte_limit(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    text_df = spark.range(3).selectExpr(
        "id", "CASE id WHEN 1 THEN 'light' WHEN 2 THEN repeat('é', 500) END AS text"
    )
    df = text_df.selectExpr("id", f"if(id > 0, {value}, NULL) AS `a.b`")
    assert (
        joins.is_broadcastable(df.filter("id < 2"))
        and joins.is_broadcastable(df.limit(0))
        and not joins.is_broadcastable(df)
    )


def test_join_with_empty_table_is_optimized_away(spark):
    empty_df = schemas.create_empty_df(spark, {"id": "bigint"})
    assert "Join" not in physical_plan(empty_df.join(spark.range(9), "id", "left"))


def test_hot_key_is_reduced_before_the_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert "row_number(), 1, Partial" in physical_plan(
        latest_per_key(df, ["key"], ["id"])
    )


@pytest.mark.parametrize("max_versions_per_event", [16, 0])
def test_point_in_time_join_selects_latest_valid_version(spark, max_versions_per_event):
    rng = Random(3)
    start_offsets = rng.sample(range(-3000, 3000), 60)
    intervals = [
        (
            NOON + n * HOUR / 4,
            NOON + (n + rng.choice([-1, 0, 1, 9, 70, 2000])) * HOUR / 4,
        )
        for n in start_offsets
    ]
    versions = [version("a", None, *interval) for interval in intervals] + [
        version("b", None, NOON)
    ]
    times = [
        None,
        *(time for interval in intervals for time in interval),
        *(NOON + n * HOUR for n in range(-800, 1300, 37)),
    ]
    events = [
        {"icao24": icao24, "ingestion_ts": time} for icao24 in "abc" for time in times
    ]

    def get_expected_valid_from(icao24, ingestion_ts):
        candidates = [row for row in versions if row[0] == icao24 and ingestion_ts]
        return max(
            (
                row[3].replace(tzinfo=None)
                for row in candidates
                if row[3] <= ingestion_ts < row[4]
            ),
            default=None,
        )

    facts_df = make_reports(spark, *events).select("seq", "icao24", "ingestion_ts")
    history_df = table(spark, schemas.AIRCRAFT_VERSION_SCHEMA, versions)
    joined_df = with_valid_version(
        facts_df.union(facts_df),
        history_df,
        "icao24",
        "ingestion_ts",
        "seq",
        max_versions_per_event,
    )
    assert collect_sorted_rows(joined_df, "seq", "valid_from") == [
        (seq, get_expected_valid_from(**event)) for seq, event in enumerate(events, 1)
    ]


@pytest.fixture(scope="module")
def track():
    """Build a random walk across the antimeridian and Unix epoch, with gaps and landings at and between block boundaries."""
    rng = Random(4)
    points = []
    time = -3 * BLOCK_SECONDS
    latitude = 10.0
    longitude = 179.0
    for _ in range(400):
        time += rng.choice([1, 30, 300, 900, -time % 900 or 1] * 12 + [901, 9000])
        latitude = latitude + rng.gauss(0, 0.01)
        longitude = (longitude + rng.gauss(0.01, 0.01) + 180) % 360 - 180
        points.append(
            {
                "time_position": time,
                "latitude": latitude,
                "longitude": longitude,
                "on_ground": rng.random() < 0.04,
            }
        )
    return points


def test_previous_row_is_found_across_block_boundaries(spark, track):
    lagged_df = with_previous(
        make_reports(spark, *track), ["icao24"], "time_position", time_block(), ["seq"]
    )
    assert collect_sorted_rows(lagged_df, "seq", "previous.time_position") == [
        (seq, point and point["time_position"])
        for seq, point in enumerate([None, *track[:-1]], 1)
    ]


def test_runs_span_block_boundaries(spark, track):
    runs = Runs(make_reports(spark, *track), ~col("on_ground"), 900)
    summary_df = runs.summarize(
        {"north": Measure(F.max, col("latitude"))}, lambda previous, current: lit(1.0)
    )
    assert collect_sorted_rows(
        summary_df, "run_start", "run_end", "points", "length", "north"
    ) == [
        (
            leg[0]["time_position"],
            leg[-1]["time_position"],
            len(leg),
            len(leg) - 1,
            max(p["latitude"] for p in leg),
        )
        for leg in brute_force.split_into_legs(track)
    ]


@pytest.mark.parametrize("max_task_points", [10**6, 25])
def test_track_simplification_is_independent_of_partitioning(
    spark, track, max_task_points
):
    labelled_df = Runs(
        make_reports(spark, *track), ~col("on_ground"), 900
    ).label_points()
    assert max(map(len, brute_force.split_into_legs(track))) > 25
    assert collect_sorted_rows(
        simplify_runs(labelled_df, 2.0, max_task_points), "run_start", "time_position"
    ) == [
        (leg[0]["time_position"], point["time_position"])
        for leg in brute_force.split_into_legs(track)
        for point in brute_force.simplify_leg(leg, 2.0)
    ]
