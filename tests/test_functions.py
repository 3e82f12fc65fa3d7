"""Test edge cases of the row-level column functions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from aerolake import schemas
from aerolake.functions import clock, geo, parsing, text
from aerolake.functions.numbers import round_half_even
from aerolake.functions.regions import (
    MAX_REGIONS,
    WORLD_REGIONS,
    RegionBox,
    classify_region,
    regions_from_table,
)
from aerolake.functions.sql import register_functions
from tests.builders import at, naive_datetime, table
from tests.comparison import collect_as_arrow

AIRLINE_CODE_CASES = {
    "XAB101": "XAB",
    " xab1 ": "XAB",
    "\t\xa0XAB": "XAB",
    "DABCD": "DAB",
    "ωro7": "ΩRO",
    "N123": "",
    "X AB": "",
    "XA": "",
    "": "",
    None: "",
}

REGION_CASES = {
    (36, 10): "Europe",
    (40, 45): "Europe",
    (35, -25): "Europe",
    (20, 50): "Asia",
    (-5, 120): "Asia",
    (15, -70): "NorthAmerica",
    (-20, -50): "SouthAmerica",
    (0, 20): "Africa",
    (-30, 150): "Oceania",
    (60, 100): "Other",
    (None, 10): "Other",
    (math.nan, 10): "Other",
}

DISTANCE_CASES = {
    (0, 0, 0, 1): pytest.approx(111.19493),
    (0, 179.5, 0, -179.5): pytest.approx(111.19493),
    (52, 30, 52, 30): 0,
    (8.3, 10, -8.3, -170): pytest.approx(math.pi * 6371),
    (None, 0, 0, 0): None,
}


def assert_expression_results(
    spark, data_type: str, expression: Column, cases: dict
) -> None:
    """Assert that ``expression`` maps each key in ``cases`` to its value, with inputs in columns ``a``, ``b``, etc."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    input_df = table(spark, dict.fromkeys("abcd"[: len(inputs[0])], data_type), inputs)
    assert (
        dict(zip(cases, collect_as_arrow(input_df.select(expression))[0].to_pylist()))
        == cases
    )


def test_airline_code(spark):
    assert_expression_results(
        spark, "string", text.airline_code("a"), AIRLINE_CODE_CASES
    )


def test_clean_callsign_trims_only_surrounding_whitespace(spark):
    assert_expression_results(
        spark,
        "string",
        text.clean_callsign("a"),
        {"\tX B1\xa0 ": "X B1", "        ": "", None: None},
    )


def test_valid_address_is_six_lowercase_hex_digits(spark):
    cases = {"a0f9c3": True, "A0F9C3": False, "a0f9c3\n": False, "a0f9c": False}
    assert_expression_results(spark, "string", text.is_valid_address("a"), cases)


def test_classify_region_returns_first_match(spark):
    assert_expression_results(
        spark, "double", classify_region(WORLD_REGIONS, "a", "b"), REGION_CASES
    )


def test_region_names_support_special_characters(spark):
    name = "Côte d'Or \\ ${env:HOME} {x}"
    assert_expression_results(
        spark,
        "double",
        classify_region([RegionBox(name, 0, 1, 0, 1)], "a", "b"),
        {(0.5, 1): name, (2, 2): "Other"},
    )


def test_rejects_region_table_exceeding_max_regions(spark):
    boxes_df = table(
        spark,
        schemas.REGION_BOX_SCHEMA,
        [(str(n), n, 0, 1, 0, 1) for n in range(MAX_REGIONS + 1)],
    )
    with pytest.raises(ValueError, match="at most"):
        regions_from_table(boxes_df)


def test_great_circle_distance(spark):
    assert_expression_results(
        spark, "double", geo.haversine_km(*"abcd"), DISTANCE_CASES
    )


def test_sql_functions_match_column_functions_and_can_be_reregistered(spark):
    register_functions(spark, [])
    register_functions(spark)
    assert_expression_results(
        spark, "string", expr("airline_code(a)"), AIRLINE_CODE_CASES
    )
    assert_expression_results(
        spark, "double", expr("classify_region(a, b)"), REGION_CASES
    )
    assert_expression_results(
        spark, "double", expr("haversine_km(a, b, c, d)"), DISTANCE_CASES
    )


def test_rounds_ties_to_even(spark):
    assert_expression_results(
        spark,
        "double",
        round_half_even("a", 1),
        {0.25: 0.2, 0.75: 0.8, -0.25: -0.2, None: None},
    )
    assert_expression_results(spark, "double", round_half_even("a", 2), {1.015: 1.01})


def test_event_time_is_null_when_out_of_range(spark):
    limit = clock.MAX_EPOCH_SECONDS
    hour_cases = {
        -1: datetime(1969, 12, 31, 23),
        limit: datetime(2262, 4, 11, 23),
        limit + 1: None,
        -(2**63): None,
    }
    assert_expression_results(spark, "bigint", clock.event_hour("a"), hour_cases)
    assert_expression_results(
        spark,
        "bigint",
        clock.event_date("a"),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1), None: None},
    )


def test_first_refresh_time_rounds_up_to_refresh_boundary(spark):
    cases = {
        at("11:55"): naive_datetime("11:55"),
        at("11:55:00.000001"): naive_datetime("12:00"),
        None: None,
    }
    assert_expression_results(spark, "timestamp", clock.first_refresh_time("a"), cases)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "bigint",
            {
                "17": 17,
                "17.0": 17,
                "-17.9": -17,
                "1e3": 1000,
                str(2**53 + 1): 2**53 + 1,
            },
        ),
        ("bigint", {"1e30": None, "x": None, "": None, None: None}),
        ("int", {"3.0": 3, "4294967296": None}),
        (
            "double",
            {
                " 1.5 ": 1.5,
                "NaN": None,
                "Infinity": None,
                "1e999": None,
                "1.5d": None,
                "true": None,
            },
        ),
        ("boolean", {"true": True, "false": False, "perhaps": None}),
        (
            "timestamp",
            {
                "2024-02-01T14:30:00+03:00": naive_datetime("11:30"),
                "20240201T1130Z": naive_datetime("11:30"),
            },
        ),
        (
            "timestamp",
            {
                "2024-02-01 11:30:00.25": naive_datetime("11:30:00.25"),
                "2024-02-30T00:00:00": None,
                "2024": None,
            },
        ),
    ],
)
def test_coerce_casts_strings_or_returns_null(spark, kind, cases):
    assert_expression_results(spark, "string", parsing.coerce(col("a"), kind), cases)


def test_document_must_be_exactly_one_json_object(spark):
    # The malformed documents are synthetic test data.
    valid_cases = {
        '{"n": 1}': "1",
        ' {"other": [], "n": "x"}\n': "x",
        "{}": "absent",
        '{"N": 1}': "absent",
    }
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        '{}],"items":[{},{}',
        "{'n': 1}",
        '{"n": NaN}',
    ]
    non_objects = ['[{"n": 1}]', "null", "7", "", None]
    parsed = parsing.parse_object("a", "n string")
    field_value = when(parsed.isNotNull(), coalesce(parsed["n"], lit("absent")))
    assert_expression_results(
        spark,
        "string",
        field_value,
        valid_cases | dict.fromkeys(malformed + non_objects),
    )
    assert_expression_results(
        spark,
        "string",
        parsing.is_json("a"),
        dict.fromkeys(malformed, False) | dict.fromkeys(non_objects[:3], True),
    )
