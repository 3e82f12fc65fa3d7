"""Strict JSON parsing and lenient casting: malformed documents are rejected, while invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from aerolake.functions.columns import ColumnOrName, column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Groups: year, month, day, hour, minute, second, fraction, zone.
ISO_DATE_TIME_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)[Tt ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse ``text`` as a struct, returning null unless it is exactly one valid JSON object matching ``fields_ddl``.

    ``from_json`` ignores trailing content and continues after an error inside a field. To detect both, the text is
    parsed in an array between two sentinels, and accepted only if both are intact and the record is not corrupt.
    """
    sentinel = _hash_sentinel(text)
    sentinel_json = concat(lit('{"_edge":'), sentinel, lit("}"))
    wrapped = concat(
        lit('{"items":['),
        sentinel_json,
        lit(","),
        column(text),
        lit(","),
        sentinel_json,
        lit("]}"),
    )
    schema = f"items array<struct<{fields_ddl}, _edge string>>, corrupt string"
    parsed = from_json(
        wrapped, schema, STRICT_JSON | {"columnNameOfCorruptRecord": "corrupt"}
    )

    def extract_payload(wrapper: Column) -> Column:
        items = wrapper["items"]
        sentinels_intact = (get(items, 0)["_edge"] == sentinel) & (
            get(items, 2)["_edge"] == get(items, 0)["_edge"]
        )
        return when(
            wrapper["corrupt"].isNull() & (size(items) == 3) & sentinels_intact,
            get(items, 1),
        )

    # Passing the result through a lambda makes Spark parse the text only once.
    return get(transform(array(parsed), extract_payload), 0)


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value of any type."""
    sentinel = _hash_sentinel(text)
    wrapped = concat(lit("["), column(text), lit(","), sentinel, lit("]"))
    return F.slice(from_json(wrapped, "array<string>", STRICT_JSON), 2, 2).eqNullSafe(
        array(sentinel)
    )


def json_object(*cols: ColumnOrName) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*cols), {"ignoreNullFields": "false"})


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number with an optional fraction and exponent."""
    return text.rlike(NUMBER_PATTERN)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. Spark would sort NaN and positive infinity above every finite value."""
    return when(F.abs(number) < float("inf"), number)


def to_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date and time, assuming UTC if it has no offset. Return null for any other input."""
    normalized = regexp_replace(text, ISO_DATE_TIME_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    return when(text.rlike(ISO_DATE_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def coerce(text: Column, data_type: str) -> Column:
    """Cast a string to the SQL type ``data_type``, or null if invalid. Integer types truncate any fraction."""
    if data_type == "timestamp":
        return to_timestamp(text)
    if data_type == "double":
        return when(is_number(text), finite_or_null(text.try_cast("double")))
    if data_type in ("bigint", "int"):
        has_fraction = text.rlike("[.eE]")
        int_value = when(
            has_fraction, text.try_cast("double").try_cast(data_type)
        ).otherwise(text.try_cast(data_type))
        return when(is_number(text), int_value)
    return text.try_cast(data_type)


def _hash_sentinel(text: ColumnOrName) -> Column:
    """Derive a numeric sentinel from the text's own hash, so the input is very unlikely to contain it."""
    return xxhash64(text).cast("string")
