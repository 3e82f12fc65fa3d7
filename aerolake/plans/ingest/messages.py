"""Parse and validate raw topic messages. All transformations are row-level and support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from aerolake import schemas
from aerolake.functions.columns import evaluate_once
from aerolake.functions.parsing import (
    coerce,
    is_json,
    is_number,
    parse_object,
    to_timestamp,
)
from aerolake.sources.batch_table import BatchTable, Partitioning

REJECT_SCHEMA = {
    "msg_offset": "bigint",
    "msg_key": "string",
    "msg_value": "string",
    "reason": "string",
    "dropped": "boolean",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``members``: the report's fields as strings, or null unless the value is exactly one JSON object."""
    string_schema = schemas.to_ddl(dict.fromkeys(schemas.REPORT_SCHEMA, "string"))
    return messages.withColumn(
        "members", evaluate_once(parse_object("msg_value", string_schema))
    )


def coerce_states(parsed: DataFrame) -> DataFrame:
    """Convert each JSON object message to a typed report, with its offset as ``seq``. Invalid values become null."""
    fields = {
        name: coerce(col("members")[name], dtype)
        for name, dtype in schemas.REPORT_SCHEMA.items()
    }
    return (
        parsed.filter(col("members").isNotNull())
        .withColumns(fields | {"seq": col("msg_offset")})
        .drop("members")
    )


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their first failure ``reason``. Non-objects are ``dropped`` and never staged."""
    value = col("msg_value")
    is_dropped = col("members").isNull()
    reason = (
        when(value.isNull() | value.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(is_dropped, when(is_json(value), "not_object").otherwise("malformed"))
        .when(coalesce("members.icao24", lit("")) == "", "no_icao24")
        .when(~is_number(col("members.time_position")), "bad_time_position")
        .when(to_timestamp(col("members.ingestion_ts")).isNull(), "bad_ingestion_ts")
    )
    return (
        parsed.withColumns({"reason": reason, "dropped": is_dropped})
        .dropna(subset="reason")
        .select(*REJECT_SCHEMA)
    )


class QuarantineTable(BatchTable):
    """Rejected messages, stored unmodified and partitioned by reason."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, REJECT_SCHEMA, Partitioning({"reason": "string"})
        )
