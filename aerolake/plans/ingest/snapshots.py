"""Decode and validate polled snapshots. All transformations are row-level and support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    forall,
    get,
    lit,
    posexplode,
    shiftleft,
    size,
    transform,
    when,
)

from aerolake import schemas
from aerolake.functions.clock import format_iso_utc
from aerolake.functions.columns import evaluate_once
from aerolake.functions.parsing import coerce, json_object, parse_object
from aerolake.functions.text import clean_callsign
from aerolake.sources.batch_table import Batch
from aerolake.sources.staging import StagingTable

# A report's ``seq`` packs the snapshot ID into the high bits and the vector index into this many low bits.
VECTOR_INDEX_BITS = 20

# Topic offsets are never negative, so reports that bypass the topic use negative ``seq`` values, preserving order.
BOOTSTRAP_SEQ_START = -(2**63)


def explode_states(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per ``vector`` of strings. Emit no rows unless ``states`` is an array of arrays."""
    vectors = when(_has_state_vectors(), col("envelope.states"))
    return _parse_envelope(snapshots).select(
        "snapshot_id", "fetched_at", posexplode(vectors).alias("vector_index", "vector")
    )


def decode_state_vectors(vectors: DataFrame) -> DataFrame:
    """Decode vectors into typed columns. Missing or invalid values become null; receivers and extra fields are dropped."""
    fields = {
        name: coerce(get("vector", index), dtype)
        for index, (name, dtype) in enumerate(schemas.STATE_VECTOR_SCHEMA.items())
        if name in schemas.REPORT_SCHEMA
    }
    return vectors.withColumns(fields).drop("vector")


def normalize_states(reports: DataFrame, ingestion_ts: Column) -> DataFrame:
    """Trim the callsign, default a null ``on_ground`` to false, and add the ingestion timestamp."""
    return reports.withColumns(
        {
            "callsign": clean_callsign(),
            "on_ground": coalesce("on_ground", lit(False)),
            "ingestion_ts": ingestion_ts,
        }
    )


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one typed report per state vector, duplicates included, with its lineage and a ``seq`` derived from it."""
    reports = normalize_states(
        decode_state_vectors(explode_states(snapshots)), col("fetched_at")
    )
    seq = shiftleft("snapshot_id", VECTOR_INDEX_BITS).bitwiseAND(2**63 - 1) + col(
        "vector_index"
    )
    return reports.select(
        seq.alias("seq"), *schemas.LINEAGE_SCHEMA, *schemas.REPORT_SCHEMA
    )


def to_messages(reports: DataFrame) -> DataFrame:
    """Serialize all fields of each decoded report into a JSON message keyed by aircraft."""
    fields = [
        format_iso_utc(name).alias(name) if dtype == "timestamp" else name
        for name, dtype in schemas.REPORT_SCHEMA.items()
    ]
    return reports.select(
        col("seq").alias("msg_offset"),
        col("icao24").alias("msg_key"),
        json_object(*fields).alias("msg_value"),
        col("ingestion_ts").alias("sent_at"),
        *schemas.LINEAGE_SCHEMA,
    )


def bootstrap_snapshots(snapshots: DataFrame, staging: StagingTable) -> Batch | None:
    """Load snapshots directly into staging. Previously loaded snapshots are skipped before parsing."""
    loaded_ids = staging.read().select("snapshot_id").dropna().distinct()
    reports = decode_snapshots(snapshots.join(loaded_ids, "snapshot_id", "left_anti"))
    return staging.append(reports.withColumn("seq", col("seq") + BOOTSTRAP_SEQ_START))


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's status (``ok``, ``no_states`` or ``unreadable``) and vector schema validation counts."""
    states = col("envelope.states")
    expected_length = len(schemas.STATE_VECTOR_SCHEMA)
    status = (
        when(col("envelope").isNull(), "unreadable")
        .when(states.isNull() | (size(states) == 0), "no_states")
        .when(_has_state_vectors(), "ok")
        .otherwise("unreadable")
    )
    arrays_by_metric = {
        "vectors": states,
        "short_vectors": F.filter(
            states, lambda vector: size(vector) < expected_length
        ),
        "long_vectors": F.filter(states, lambda vector: size(vector) > expected_length),
        "aircraft": array_distinct(
            array_compact(transform(states, lambda vector: get(vector, 0)))
        ),
    }
    counts = [
        when(_has_state_vectors(), size(items)).otherwise(0).cast("bigint").alias(name)
        for name, items in arrays_by_metric.items()
    ]
    return _parse_envelope(snapshots).select(
        "snapshot_id", "fetched_at", status.alias("status"), *counts
    )


def _parse_envelope(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        "envelope", evaluate_once(parse_object("body", "states array<array<string>>"))
    )


def _has_state_vectors() -> Column:
    return forall("envelope.states", lambda vector: vector.isNotNull())
