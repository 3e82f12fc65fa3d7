"""Test the SCD Type 2 aircraft history and the staging-to-detail job."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from aerolake import schemas
from aerolake.functions.clock import first_refresh_time, instant
from aerolake.plans.detail import facts, history
from tests.builders import (
    NOON,
    airports,
    at,
    make_reports,
    naive_datetime,
    table,
    version,
)
from tests.comparison import collect_sorted_rows

HISTORY_COLUMNS = ("icao24", "callsign", "valid_from", "is_current")


def test_scd2_merge_opens_closes_and_preserves_versions(spark, lake):
    existing_callsigns = {
        "same": "A",
        "renamed": "A",
        "moved": "A",
        "absent": "A",
        "null": None,
        "blank": None,
        "undone": "A",
    }
    versions = [
        version(address, callsign, at("01:00"))
        for address, callsign in existing_callsigns.items()
    ]
    overlapping_versions = [
        version("twice", "A", at("01:00")),
        version("twice", "B", at("02:00")),
    ]
    lake.history.initialize(
        table(spark, schemas.AIRCRAFT_VERSION_SCHEMA, versions + overlapping_versions)
    )
    updates = [
        ("same", "A"),
        ("renamed", "a"),
        ("null", None),
        ("blank", ""),
        ("undone", "B"),
        ("undone", "A"),
    ]
    updates += [("new", "A"), ("twice", "B")]
    country_update = {"icao24": "moved", "callsign": "A", "origin_country": None}
    batch_df = make_reports(
        spark,
        country_update,
        *({"icao24": address, "callsign": callsign} for address, callsign in updates),
    )

    lake.history.merge(batch_df, NOON)
    merged_df = lake.history.read()
    changed_keys = [("blank",), ("moved",), ("renamed",), ("twice",)]
    assert collect_sorted_rows(
        merged_df.filter(col("valid_from") == instant(NOON)), "icao24"
    ) == sorted([*changed_keys, ("new",)])
    assert collect_sorted_rows(
        merged_df.filter(col("valid_to") == instant(NOON)), "icao24"
    ) == [*changed_keys, ("twice",)]
    assert collect_sorted_rows(lake.history.open_versions(), "icao24") == sorted(
        (address,) for address in [*existing_callsigns, "new", "twice"]
    )

    lake.history.merge(batch_df, at("12:05"))
    assert collect_sorted_rows(
        lake.history.read(), *HISTORY_COLUMNS
    ) == collect_sorted_rows(merged_df, *HISTORY_COLUMNS)
    assert lake.history.compact() and not lake.history.compact()
    assert collect_sorted_rows(
        lake.history.read(), *HISTORY_COLUMNS
    ) == collect_sorted_rows(merged_df, *HISTORY_COLUMNS)


def test_late_arriving_report_does_not_replace_current_version(spark, lake):
    lake.history.merge(make_reports(spark, {"callsign": "NEW1"}), NOON)
    lake.history.merge(
        make_reports(
            spark, {"callsign": "OLD1", "ingestion_ts": at("08:00")}, first_seq=9
        ),
        at("12:05"),
    )
    assert collect_sorted_rows(lake.history.read(), *HISTORY_COLUMNS) == [
        ("a00001", "NEW1", naive_datetime("12:00"), True)
    ]
