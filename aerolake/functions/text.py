"""Callsign normalization and ICAO aircraft address validation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    translate,
    upper,
)

from aerolake.functions.columns import ColumnOrName, column

# The characters with the Unicode White_Space property.
WHITE_SPACE = string.whitespace + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Captures the first three characters of a callsign after leading whitespace, if all are letters.
AIRLINE_PREFIX_PATTERN = r"^\p{IsWhite_Space}*+(\p{L}{3})"

# Default address sent by unconfigured transponders, so it does not identify a unique aircraft.
SHARED_ADDRESS = "000000"


def clean_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Trim whitespace from a callsign. Nulls are preserved and blank values become empty strings."""
    return btrim(callsign, lit(WHITE_SPACE))


def comparable_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Trim a callsign and uppercase its ASCII letters. Return null if the result is empty."""
    return nullif(
        translate(
            clean_callsign(callsign), string.ascii_lowercase, string.ascii_uppercase
        ),
        lit(""),
    )


def airline_code(callsign: ColumnOrName = "callsign") -> Column:
    """Extract a callsign's three-letter prefix in uppercase. Return an empty string for null or non-matching input."""
    return coalesce(upper(regexp_extract(callsign, AIRLINE_PREFIX_PATTERN, 1)), lit(""))


def is_valid_address(address: ColumnOrName = "icao24") -> Column:
    """Check whether the address is exactly six lowercase hexadecimal digits."""
    return column(address).rlike(r"\A[0-9a-f]{6}\z")
