"""Point-in-time join of events to the version valid at event time.

Joining on the key alone would compare every event of a hot key with all of its versions. Instead, time is partitioned
into slots, and each event is compared only with its slot's candidates: the latest version spanning the slot, and later
ones that start or end inside it. Slots are split until few candidates remain, so cost stays linear for dense histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    unix_micros,
    when,
)

from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.ranking import latest_per_key
from aerolake.session import materialize_iteration

# A slot is 2**bits microseconds wide: just over an hour initially, divided by 16 on each split.
SLOT_BITS = 32
SPLIT_BITS = 4

# Grid levels, with 2**level initial slots per bucket. The coarsest bucket is wider than the entire timestamp range.
LEVELS = (0, 4, 8, 12, 16, 32)

MAX_VERSIONS_PER_EVENT = 16


def with_valid_version(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    event_id: str,
    max_versions_per_event: float = MAX_VERSIONS_PER_EVENT,
) -> DataFrame:
    """Return one row per ``event_id``, left-joined on ``key`` to the version where ``valid_from <= time < valid_to``.

    If versions overlap, the one with the latest ``valid_from`` is used. If none matches, the version columns are null.
    """

    def count_events_per_slot(bits: int) -> DataFrame:
        return events.groupBy(key, _slot(time, bits).alias("_slot")).agg(
            count("*").alias("_events")
        )

    bits, max_comparisons = SLOT_BITS, max_versions_per_event * events.count()
    candidates = materialize_iteration(
        _drop_superseded_versions(
            _join_overlapping_versions(count_events_per_slot(bits), versions, key),
            key,
            bits,
        )
    )
    while (
        bits > 0
        and (candidates.agg(F.sum("_events")).first()[0] or 0) > max_comparisons
    ):
        bits -= SPLIT_BITS
        subslots = _split_slots(candidates.drop("_events"), bits).join(
            count_events_per_slot(bits), [key, "_slot"]
        )
        candidates = materialize_iteration(
            _drop_superseded_versions(subslots, key, bits)
        )

    join_condition = (
        (col(key) == col("_key"))
        & (_slot(time, bits) == col("_slot"))
        & (col("valid_from") <= col(time))
        & (col(time) < col("valid_to"))
    )
    matched = events.join(
        broadcast_if_small(candidates.withColumnRenamed(key, "_key")),
        join_condition,
        "left",
    )
    return latest_per_key(
        matched.drop("_key", "_slot", "_events"), [event_id], ["valid_from"]
    )


def _slot(time: str, bits: int) -> Column:
    return shiftright(unix_micros(time), bits)


def _slot_before(time: str, bits: int) -> Column:
    return shiftright(unix_micros(time) - 1, bits)


def _join_overlapping_versions(
    slots: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Join each initial slot to every version that overlaps it.

    Each version is indexed at the finest grid level where it overlaps at most two buckets, regardless of its duration.
    Each slot probes its enclosing bucket at every level.
    """
    first_slot = col("_first")
    last_slot = col("_last")
    eligible_levels = [
        when(shiftright(last_slot, level) - shiftright(first_slot, level) <= 1, level)
        for level in LEVELS
    ]
    indexed_versions = (
        versions.filter(col("valid_from") < col("valid_to"))
        .withColumns(
            {
                "_first": _slot("valid_from", SLOT_BITS),
                "_last": _slot_before("valid_to", SLOT_BITS),
            }
        )
        .withColumn("_level", coalesce(*eligible_levels))
        .withColumn(
            "_bucket",
            explode(
                expr("sequence(shiftright(_first, _level), shiftright(_last, _level))")
            ),
        )
    )
    probes = slots.withColumn("_level", explode(lit(list(LEVELS))))
    return (
        probes.withColumn("_bucket", expr("shiftright(_slot, _level)"))
        .join(indexed_versions.hint("merge"), [key, "_level", "_bucket"])
        .filter(col("_slot").between(first_slot, last_slot))
        .select("_slot", "_events", *versions.columns)
    )


def _split_slots(candidates: DataFrame, bits: int) -> DataFrame:
    """Split each slot and explode its candidate versions into one row per overlapping subslot."""
    base_subslot = shiftleft("_slot", SPLIT_BITS)
    first_subslot = greatest(base_subslot, _slot("valid_from", bits))
    last_subslot = least(
        base_subslot + (2**SPLIT_BITS - 1), _slot_before("valid_to", bits)
    )
    return candidates.withColumn(
        "_slot", explode(sequence(first_subslot, last_subslot))
    )


def _drop_superseded_versions(candidates: DataFrame, key: str, bits: int) -> DataFrame:
    """Drop each slot's versions that are superseded by a later version spanning the entire slot."""
    spans_slot = (_slot_before("valid_from", bits) < col("_slot")) & (
        col("_slot") < _slot("valid_to", bits)
    )
    latest_spanning = candidates.groupBy(key, "_slot").agg(
        F.max(when(spans_slot, col("valid_from"))).alias("_spanned_from")
    )
    return (
        candidates.join(latest_spanning.hint("merge"), [key, "_slot"])
        .filter(
            col("_spanned_from").isNull() | (col("valid_from") >= col("_spanned_from"))
        )
        .drop("_spanned_from")
    )
