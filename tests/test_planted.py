"""Tests for the track and airport analyses on synthetic flights with hand-computed expected results."""

from __future__ import annotations

import math

import pytest

from aerolake.functions.regions import WORLD_REGIONS
from aerolake.functions.text import SHARED_ADDRESS
from aerolake.plans.airports import ground
from aerolake.plans.airports.holding import detect_holding_patterns
from aerolake.plans.airports.missed_approaches import detect_go_arounds
from aerolake.plans.quality.feed import detect_position_blackouts
from aerolake.plans.tracks import flights
from aerolake.plans.tracks.emergencies import detect_emergency_episodes
from tests.builders import (
    NOON,
    airports,
    at,
    epoch_seconds,
    make_reports,
    naive_datetime,
)
from tests.comparison import collect_sorted_rows

KM_PER_DEGREE = 6371 * math.pi / 180
TOMORROW = "2024-02-02"


def make_eastbound_track(
    icao24: str, start: str, minutes: int, latitude: float = 0.0
) -> list[dict]:
    """Build a track with one point per minute, each 0.1 degrees further east."""
    return [
        {
            "icao24": icao24,
            "time_position": epoch_seconds(start) + 60 * n,
            "latitude": latitude,
            "longitude": n / 10,
        }
        for n in range(minutes + 1)
    ]


def make_ground_visit(
    icao24: str, *ground_times: int, leaves: bool = True
) -> list[dict]:
    """Build ground points at the given times, plus an earlier airborne point and, if `leaves` is set, a later one."""
    airborne_times = [ground_times[0] - 60, ground_times[-1] + 60][: 1 + leaves]
    return [
        {"icao24": icao24, "time_position": time, "on_ground": time in ground_times}
        for time in (*ground_times, *airborne_times)
    ]


def test_utilization_excludes_position_jumps_and_reports_shared_address_separately(
    spark,
):
    points = (
        make_eastbound_track("a", "06:00", 60)
        + make_eastbound_track("a", "09:00", 30)
        + make_eastbound_track("b", "06:00", 30)
    )
    points[10] |= {"latitude": 60.0}
    shared_address_points = make_eastbound_track(
        SHARED_ADDRESS, "06:00", 4
    ) + make_eastbound_track(SHARED_ADDRESS, "06:00:30", 4, latitude=40)
    expected_km = 11.8 * KM_PER_DEGREE
    assert collect_sorted_rows(
        flights.compute_fleet_utilization(
            make_reports(spark, *points, *shared_address_points)
        )
    ) == [
        (None, NOON.date(), 10, *[None] * 7),
        (
            "XAB",
            NOON.date(),
            123,
            2,
            3,
            2.0,
            pytest.approx(expected_km),
            1.5,
            1.0,
            pytest.approx(expected_km / 2),
        ),
    ]


def test_resampling_keeps_minute_aligned_points_and_does_not_interpolate_across_jumps(
    spark,
):
    observations = [
        ("10:00", 0.0, None),
        ("10:02", 0.2, 9000.0),
        ("10:03:30", 0.35, 9300.0),
        ("10:05:30", 50.0, 9300.0),
    ]
    points = [
        {
            "time_position": epoch_seconds(time),
            "longitude": longitude,
            "baro_altitude": altitude,
        }
        for time, longitude, altitude in observations
    ]
    shared_address_points = [point | {"icao24": SHARED_ADDRESS} for point in points[1:]]
    resampled_df = flights.resample_tracks(
        make_reports(spark, *points, *shared_address_points)
    )
    assert collect_sorted_rows(
        resampled_df, "icao24", "tick", "longitude", "baro_altitude", "step_seconds"
    ) == [
        (SHARED_ADDRESS, naive_datetime("10:02"), 0.2, 9000.0, 0),
        ("a00001", naive_datetime("10:00"), 0.0, None, 0),
        ("a00001", naive_datetime("10:01"), 0.1, None, 120),
        ("a00001", naive_datetime("10:02"), 0.2, 9000.0, 0),
        ("a00001", naive_datetime("10:03"), pytest.approx(0.3), 9200.0, 90),
    ]


def test_position_outliers_include_bad_fixes_but_not_address_collisions(spark):
    single_aircraft = make_eastbound_track("sound", "06:00", 60)
    for minute in (10, 40):
        single_aircraft[minute] |= {"latitude": 9.0}
    dense_collision = make_eastbound_track("both", "06:00", 60) + make_eastbound_track(
        "both", "06:00:30", 59, latitude=40
    )
    sparse_collision = (
        make_eastbound_track("seldom", "06:00", 60)
        + make_eastbound_track("seldom", "06:00:30", 59, latitude=40)[::10]
    )
    outliers_df = flights.detect_position_outliers(
        make_reports(spark, *single_aircraft, *dense_collision, *sparse_collision)
    )
    assert collect_sorted_rows(outliers_df, "icao24", "time_position", "error_km") == [
        ("sound", epoch_seconds(time), pytest.approx(9 * KM_PER_DEGREE, abs=1))
        for time in ("06:10", "06:40")
    ]


def test_short_and_very_long_stays_are_counted(spark):
    start = epoch_seconds("06:00")
    points = [
        point
        for hours in (0.01, 1, 2, 30)
        for point in make_ground_visit(f"{hours}", start, start + int(3600 * hours))
    ]
    stays_df = ground.find_ground_stays(
        make_reports(spark, *points), airports(spark, HUB=(52, 30))
    )
    assert collect_sorted_rows(ground.compute_turnaround_times(stays_df)) == [
        ("HUB", 3, 1, 7200, pytest.approx(24.4 * 3600))
    ]


def test_peak_occupancy_counts_parked_aircraft_with_or_without_departure(spark):
    points = [
        *make_ground_visit("silent", epoch_seconds("08:00"), leaves=False),
        *make_ground_visit(
            "stays", epoch_seconds("09:00"), epoch_seconds("11:00"), leaves=False
        ),
        *make_ground_visit("leaves", epoch_seconds("10:00"), epoch_seconds("10:30")),
        *make_ground_visit(
            "never seen landing", epoch_seconds("09:30"), epoch_seconds("11:00")
        )[:2],
        *make_ground_visit("next day", epoch_seconds("07:00", TOMORROW)),
    ]
    assert collect_sorted_rows(
        ground.compute_daily_peak_occupancy(
            make_reports(spark, *points), airports(spark, HUB=(52, 30))
        )
    ) == [
        ("HUB", NOON.date(), 4, naive_datetime("10:00"), 3),
        ("HUB", at("07:00", TOMORROW).date(), 4, naive_datetime("07:00", TOMORROW), 1),
    ]


def test_blackout_continues_while_aircraft_report_without_position(spark):
    observations = [("08:00", 52.0), ("08:05", None), ("11:00", None), ("11:05", 52.0)]
    rows = [
        {"icao24": icao24, "ingestion_ts": at(time), "latitude": latitude}
        for icao24 in "abc"
        for time, latitude in observations
    ]
    blackouts_df = detect_position_blackouts(
        make_reports(spark, *rows, {"icao24": "never located", "latitude": None}),
        WORLD_REGIONS,
    )
    assert collect_sorted_rows(blackouts_df) == [
        (naive_datetime("08:00"), "Europe", 3, 0, naive_datetime("08:00"), False),
        (naive_datetime("08:05"), "Europe", 3, 3, naive_datetime("08:00"), True),
        (naive_datetime("11:00"), "Europe", 3, 3, naive_datetime("08:00"), True),
        (naive_datetime("11:05"), "Europe", 3, 0, naive_datetime("11:05"), False),
        (naive_datetime("12:00"), None, 1, 1, None, False),
    ]


def test_emergency_episode_ends_after_gap_over_fifteen_minutes(spark):
    def make_squawk_report(code: str, time: str, **overrides) -> dict:
        return {"squawk": code, "last_contact": epoch_seconds(time)} | overrides

    reports_df = make_reports(
        spark,
        make_squawk_report("7700", "10:14", callsign=""),
        make_squawk_report("7000", "10:20"),
        make_squawk_report("7700", "10:29", callsign=" xab2", latitude=53.0),
        make_squawk_report("7700", "10:30", latitude=None),
        make_squawk_report("7700", "10:45:01", longitude=None),
        {"squawk": "7500", "last_contact": 2**62},
        {"squawk": "7600", "time_position": None},
    )
    assert collect_sorted_rows(
        detect_emergency_episodes(reports_df.union(reports_df)).drop("icao24")
    ) == [
        (
            "7500",
            "hijack",
            naive_datetime("11:55"),
            naive_datetime("11:55"),
            1,
            "XAB101",
            52.0,
            30.0,
        ),
        (
            "7700",
            "general",
            naive_datetime("10:14"),
            naive_datetime("10:30"),
            3,
            " xab2",
            53.0,
            30.0,
        ),
        (
            "7700",
            "general",
            naive_datetime("10:45:01"),
            naive_datetime("10:45:01"),
            1,
            "XAB101",
            None,
            None,
        ),
    ]


def test_detects_holding_patterns_before_landing_across_hour_boundary(spark):
    def make_arrival(icao24: str, courses: list[int], lands: bool = True) -> list[dict]:
        points, latitude, longitude = [], 0.0, 0.0
        for minute, course in enumerate(courses):
            position = {
                "latitude": latitude,
                "longitude": longitude,
                "true_track": course % 360,
            }
            points.append(
                {
                    "icao24": icao24,
                    "time_position": epoch_seconds("09:55") + 60 * minute,
                    **position,
                }
            )
            latitude = latitude + 0.05 * math.cos(math.radians(course))
            longitude = longitude + 0.05 * math.sin(math.radians(course))
        return [*points[:-1], points[-1] | {"on_ground": lands}]

    two_laps = [90 * n for n in range(9)] + [0, 0]
    one_left_lap = [-90 * n for n in range(5)] + [0, 0]
    reports = [
        *make_arrival("two laps", two_laps),
        *make_arrival("one lap", one_left_lap),
        *make_arrival("s-turns", [0, 90, 0, 270, 0, 90, 0, 270, 0]),
        *make_arrival("flies on", two_laps, lands=False),
        *make_arrival(SHARED_ADDRESS, two_laps),
    ]
    # Exiting the second lap retraces the first side of the pattern, which closes one more loop a minute later.
    assert collect_sorted_rows(
        detect_holding_patterns(
            make_reports(spark, *reports), airports(spark, HUB=(0, 0))
        )
    ) == [
        (
            "one lap",
            naive_datetime("10:01"),
            "HUB",
            naive_datetime("10:00"),
            naive_datetime("09:55"),
            naive_datetime("09:59"),
            240,
            2,
            780,
        ),
        (
            "two laps",
            naive_datetime("10:05"),
            "HUB",
            naive_datetime("10:00"),
            naive_datetime("09:55"),
            naive_datetime("10:04"),
            540,
            2,
            780,
        ),
    ]


def test_detects_go_arounds_across_hour_boundary_without_false_positives(spark):
    def make_flight(
        icao24: str, altitudes: list[int | None], **overrides
    ) -> list[dict]:
        """Build a flight over the hub with one point every 30 seconds. Altitude 0 marks a ground point."""
        base_report = {
            "icao24": icao24,
            "latitude": 0.0,
            "longitude": 0.0,
            "velocity": 70.0,
        } | overrides
        return [
            base_report
            | {
                "time_position": epoch_seconds("09:58:30") + 30 * n,
                "baro_altitude": altitude,
                "on_ground": altitude == 0,
            }
            for n, altitude in enumerate(altitudes)
        ]

    go_around_profile = [500, 400, 250, 100, 100, None, 400, 700, 700, 700]
    landing_profile = [500, 300, 100, 0]
    diverted_flight = make_flight("diverted", go_around_profile + landing_profile)
    diverted_flight[-1] |= {"longitude": 0.3}
    reports = [
        *make_flight("twice", go_around_profile + go_around_profile + landing_profile),
        *diverted_flight,
        *make_flight("lost", go_around_profile, velocity=None),
        *make_flight("direct", landing_profile),
        *make_flight("touch and go", [500, 400, 250, 100, 0, 100, 400, 700]),
        *make_flight("low reading", [2000, 2000, 2000, 100, 2000, 2000]),
        *make_flight("high reading", [500, 400, 250, 100, 100, 9000, 100]),
        *make_flight("far away", go_around_profile, latitude=0.1),
        *make_flight("fast", go_around_profile, velocity=200.0),
        *make_flight(SHARED_ADDRESS, go_around_profile),
    ]
    common_fields = "HUB", naive_datetime("10:00"), 100.0
    assert collect_sorted_rows(
        detect_go_arounds(
            make_reports(spark, *reports), airports(spark, HUB=(0, 0), ALT=(0, 0.3))
        )
    ) == [
        (
            "diverted",
            naive_datetime("10:00"),
            *common_fields,
            "diverted",
            "ALT",
            300,
            4,
        ),
        ("lost", naive_datetime("10:00"), *common_fields, "unknown", None, None, 4),
        ("twice", naive_datetime("10:00"), *common_fields, "landed", "HUB", 600, 4),
        ("twice", naive_datetime("10:05"), *common_fields, "landed", "HUB", 300, 4),
    ]
