"""Test queries with no SQL equivalent: exact results against brute force, estimates against error bounds."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import groupby

import pytest

from aerolake.catalog import QUERIES
from aerolake.functions.text import SHARED_ADDRESS
from aerolake.plans.airports.catchments import AircraftSketchTable
from tests import brute_force
from tests.builders import airports, epoch_seconds, make_reports
from tests.comparison import run_reference_query, execute_sql, collect_sorted_rows


@pytest.fixture(params=["sample", "odd"])
def folder(request, folders):
    return folders[request.param]


def count_trips_by_route(data_dir: str) -> Counter:
    return Counter(
        (trip["origin_iata"], trip["destination_iata"])
        for trip in run_reference_query("trips", data_dir).to_pylist()
    )


def test_min_hops_match_brute_force(spark, folder):
    assert (
        collect_sorted_rows(QUERIES["airport_hops"](spark, folder))
        == brute_force.shortest_path_lengths(count_trips_by_route(folder))
        != []
    )


def test_airport_pagerank_matches_brute_force(spark, folder):
    iata_codes = sorted(
        execute_sql("SELECT iata FROM airports", folder)["iata"].to_pylist()
    )
    route_counts = count_trips_by_route(folder)
    scores = brute_force.page_rank(iata_codes, route_counts, 0.85)
    departures = Counter(origin for origin, _ in route_counts.elements())
    assert collect_sorted_rows(QUERIES["airport_importance"](spark, folder)) == [
        (code, departures[code], pytest.approx(scores[code], rel=1e-9))
        for code in iata_codes
    ]


def test_callsign_pools_match_brute_force(spark, folder):
    pairs_sql = "SELECT icao24, callsign FROM flight_states UNION SELECT icao24, callsign FROM aircraft_dim"
    uppercase_map = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    edges = []
    for row in execute_sql(pairs_sql, folder).to_pylist():
        callsign = (row["callsign"] or "").strip().translate(uppercase_map)
        aircraft_node = ("aircraft", row["icao24"])
        if row["icao24"] != SHARED_ADDRESS:
            edges.append(
                (aircraft_node, ("callsign", callsign) if callsign else aircraft_node)
            )
    expected = []
    for (node_type, address), component in brute_force.connected_components(
        edges
    ).items():
        type_counts = Counter(node[0] for node in component)
        if node_type == "aircraft":
            expected.append(
                (
                    address,
                    min(component)[1],
                    type_counts["aircraft"],
                    type_counts["callsign"],
                )
            )
    assert collect_sorted_rows(QUERIES["callsign_pools"](spark, folder)) == sorted(
        expected
    )


def test_simplify_tracks_matches_brute_force(spark, folder):
    points = run_reference_query("track_points", folder).sort_by(
        [("icao24", "ascending"), ("time_position", "ascending")]
    )
    assert collect_sorted_rows(QUERIES["simplify_tracks"](spark, folder)) == [
        (
            address,
            point["time_position"],
            leg[0]["time_position"],
            point["latitude"],
            point["longitude"],
        )
        for address, track in groupby(
            points.to_pylist(), key=lambda point: point["icao24"]
        )
        for leg in brute_force.split_into_legs(list(track))
        for point in brute_force.simplify_leg(leg, 2.0)
    ]


def test_estimated_speed_threshold_rank_error_is_within_half_a_percent(spark, folder):
    reports_with_speed = [
        row
        for row in run_reference_query("enriched_reports", folder).to_pylist()
        if row["velocity"] is not None
    ]
    actual = collect_sorted_rows(QUERIES["approx_speed_threshold"](spark, folder))
    assert {region for region, *_ in actual} == {
        None,
        *(row["region"] for row in reports_with_speed),
    }
    for region, count, estimate in actual:
        speeds = sorted(
            row["velocity"]
            for row in reports_with_speed
            if region in (None, row["region"])
        )
        assert count == len(speeds)
        assert (
            speeds[max(math.floor(0.945 * count), 1) - 1]
            <= estimate
            <= speeds[math.ceil(0.955 * count) - 1]
        )


def test_estimated_airport_aircraft_are_close_to_exact_counts(spark, folder):
    exact = {
        tuple(row.values())[:3]: row["aircraft"]
        for row in run_reference_query("exact_airport_aircraft", folder).to_pylist()
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            QUERIES["approx_airport_aircraft"](spark, folder)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_hub_sketches_have_bounded_size_and_ignore_duplicates(spark, tmp_path):
    sketch_table = AircraftSketchTable(spark, tmp_path)
    num_aircraft = 50_000
    two_hours_df = make_reports(
        spark, {}, {"time_position": epoch_seconds("09:00")}
    ).drop("icao24")
    reports_df = two_hours_df.selectExpr(
        "*", f"explode(sequence(1, {num_aircraft})) AS n"
    ).selectExpr("*", "hex(n) AS icao24")
    for _ in range(2):
        sketch_table.add(reports_df, airports(spark, HUB=(52, 30)))
    estimates = collect_sorted_rows(
        sketch_table.daily_estimates(), "active_hours", "aircraft"
    )
    assert estimates == [(2, pytest.approx(num_aircraft, rel=0.05))] * 2

    sketch_table.compact()
    assert [
        len(sketch) < 20_000
        for (sketch,) in collect_sorted_rows(sketch_table.read(), "sketch")
    ] == [True, True]
    assert (
        collect_sorted_rows(sketch_table.daily_estimates(), "active_hours", "aircraft")
        == estimates
    )
