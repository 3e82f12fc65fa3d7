"""Tests for grid-based spatial joins against brute-force results, including at the poles and the antimeridian."""

from __future__ import annotations

from random import Random

import pytest

from aerolake.operators import joins
from aerolake.operators.proximity import count_neighbours
from aerolake.operators.spatial import (
    exclude_near_airports,
    join_nearby_airports,
    with_nearest_airport,
)
from tests.builders import airports, distance_km, make_reports
from tests.comparison import collect_sorted_rows

AIRPORT_COORDINATES = {
    "HUB": (52.0, 30.0),
    "TWN": (52.0, 30.0),
    "ADJ": (52.4, 30.3),
    "EST": (-17.0, 179.9),
    "WST": (66.0, -180.0),
    "ARC": (89.2, 10.0),
    "POL": (-90.0, 0.0),
    "NUL": (0.0, 0.0),
}


def _positions() -> dict[int, tuple[float, float]]:
    rng = Random(5)
    positions = [
        (52.0, 30.6),
        (52.0, 30.5),
        (-17.0, -180.0),
        (90.0, 0.0),
        *AIRPORT_COORDINATES.values(),
    ]
    for latitude, longitude in AIRPORT_COORDINATES.values():
        max_lon_offset = 180 if abs(latitude) > 80 else 1.2
        for _ in range(60):
            sample_lat = latitude + rng.uniform(-0.6, 0.6)
            sample_lon = longitude + rng.uniform(-max_lon_offset, max_lon_offset)
            positions.append(
                (max(-90.0, min(90.0, sample_lat)), (sample_lon + 180) % 360 - 180)
            )
    positions += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    return dict(enumerate(positions, 1))


POSITIONS = _positions()
DISTANCES = {
    seq: {
        code: distance_km(*position, *airport_coords)
        for code, airport_coords in AIRPORT_COORDINATES.items()
    }
    for seq, position in POSITIONS.items()
}


@pytest.fixture(params=[joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"])
def located(request, spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", request.param)
    return make_reports(
        spark, *({"latitude": lat, "longitude": lon} for lat, lon in POSITIONS.values())
    )


def test_nearby_airport_join_applies_radius_and_optional_bounding_box(spark, located):
    radius_matches = sorted(
        (seq, code)
        for seq, distances in DISTANCES.items()
        for code, km in distances.items()
        if km <= 50
    )
    bbox_matches = [
        (seq, code)
        for seq, code in radius_matches
        if all(
            abs(a - b) <= 0.5 for a, b in zip(POSITIONS[seq], AIRPORT_COORDINATES[code])
        )
    ]
    assert (
        (1, "HUB") in radius_matches
        and (1, "HUB") not in bbox_matches
        and (2, "HUB") in bbox_matches
    )
    airports_df = airports(spark, **AIRPORT_COORDINATES)
    assert (
        collect_sorted_rows(
            join_nearby_airports(located, airports_df, box_degrees=None),
            "seq",
            "airport_iata",
        )
        == radius_matches
    )
    assert (
        collect_sorted_rows(
            join_nearby_airports(located, airports_df), "seq", "airport_iata"
        )
        == bbox_matches
    )


def test_excludes_positions_within_airport_radius(spark, located):
    expected = [
        (seq,) for seq, distances in DISTANCES.items() if min(distances.values()) >= 50
    ]
    assert (
        collect_sorted_rows(
            exclude_near_airports(located, airports(spark, **AIRPORT_COORDINATES)),
            "seq",
        )
        == expected
    )
    assert exclude_near_airports(located, airports(spark)).count() == len(POSITIONS)


@pytest.mark.parametrize("max_km", [None, 50])
def test_nearest_airport(spark, located, max_km):
    nearest = {
        seq: min((km, code) for code, km in distances.items())
        for seq, distances in DISTANCES.items()
    }
    expected = [
        (seq, code if max_km is None or km <= max_km else None)
        for seq, (km, code) in nearest.items()
    ]
    assert (
        collect_sorted_rows(
            with_nearest_airport(
                located, airports(spark, **AIRPORT_COORDINATES), max_km
            ),
            "seq",
            "airport_iata",
        )
        == expected
    )


def test_nearest_airport_is_null_without_position_or_airports(spark):
    no_position_df = with_nearest_airport(
        make_reports(spark, {"latitude": None}), airports(spark, HUB=(52, 30))
    )
    no_airports_df = with_nearest_airport(make_reports(spark, {}), airports(spark))
    assert (
        collect_sorted_rows(
            no_position_df.union(no_airports_df), "airport_iata", "distance_km"
        )
        == [(None, None)] * 2
    )


@pytest.mark.parametrize("spots_per_shard", [500, 7])
def test_count_neighbours_handles_dense_clusters_and_identical_positions(
    spark, spots_per_shard
):
    rng = Random(6)
    positions = [(0.0, 0.0, 1000.0)] * 40 + [
        (0.0, 0.0, 1300.0),
        (0.0, 0.0, 1300.25),
        (40.0, 40.0, 0.0),
    ]
    for latitude, longitude, max_lon_offset in (
        (0, 0, 0.1),
        (-17, 180, 0.15),
        (89.9, 0, 180),
    ):
        for _ in range(70):
            sample_lon = (
                longitude + rng.uniform(-max_lon_offset, max_lon_offset) + 180
            ) % 360 - 180
            positions.append(
                (
                    latitude + rng.uniform(-0.1, 0.1),
                    sample_lon,
                    rng.randrange(600, 1800, 50),
                )
            )
    position_by_icao24 = {
        f"{rng.getrandbits(24):06x}": position for position in positions
    }

    def compute_expected_row(icao24: str) -> tuple:
        *coords, altitude = position_by_icao24[icao24]
        altitude_matches = [
            other
            for other in position_by_icao24
            if other != icao24 and abs(position_by_icao24[other][2] - altitude) <= 300
        ]
        neighbours = [
            (km, other)
            for other in altitude_matches
            if (km := distance_km(*coords, *position_by_icao24[other][:2])) <= 10
        ]
        km, nearest = min(neighbours, default=(None, None))
        return icao24, len(neighbours), nearest, km and pytest.approx(km, abs=1e-9)

    columns = ("icao24", "latitude", "longitude", "baro_altitude")
    reports_df = make_reports(
        spark,
        *(
            dict(zip(columns, (icao24, *position)))
            for icao24, position in position_by_icao24.items()
        ),
    )
    assert collect_sorted_rows(
        count_neighbours(reports_df, 10, 300, spots_per_shard)
    ) == [compute_expected_row(icao24) for icao24 in sorted(position_by_icao24)]
