"""Data quality checks for aircraft identifiers: ICAO addresses and callsigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, struct

from aerolake.functions.clock import HOUR, floor_time
from aerolake.functions.text import SHARED_ADDRESS, comparable_callsign
from aerolake.operators.graphs import connected_components
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.sequences import with_previous
from aerolake.plans.detail.history import TRACKED_COLUMNS
from aerolake.session import materialize


def audit_history(history: DataFrame) -> DataFrame:
    """Count gaps, overlaps and redundant versions in each aircraft's SCD Type 2 history.

    A history is ``sound`` if it has no gaps or overlaps and exactly one open version.
    """
    versions = history.select(
        "icao24",
        "valid_from",
        "valid_to",
        "is_current",
        struct(*TRACKED_COLUMNS).alias("attributes"),
    )
    start = col("valid_from")
    previous_end = col("previous.valid_to")
    return (
        with_previous(
            versions,
            ["icao24"],
            "valid_from",
            floor_time("valid_from", HOUR),
            ["valid_to", "attributes"],
        )
        .groupBy("icao24")
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("open_versions"),
            count_if(start > previous_end).alias("gap_count"),
            count_if(start < previous_end).alias("overlap_count"),
            count_if(col("attributes").eqNullSafe(col("previous.attributes"))).alias(
                "redundant_count"
            ),
        )
        .withColumn(
            "sound", expr("open_versions = 1 AND gap_count = 0 AND overlap_count = 0")
        )
    )


def callsign_pools(sightings: DataFrame) -> DataFrame:
    """Group aircraft into pools: connected components over shared callsigns, identified by their lowest address.

    ``sightings`` must contain ``icao24`` and ``callsign``. Each aircraft is linked to the lowest address that used the
    same callsign. This gives the same components as pairwise linking, with only one edge per aircraft and callsign.
    """
    distinct_pairs = (
        sightings.select("icao24", "callsign")
        .filter(col("icao24") != SHARED_ADDRESS)
        .distinct()
    )
    aircraft_callsigns = materialize(
        distinct_pairs.withColumn("callsign", comparable_callsign())
    )
    owners = materialize(
        aircraft_callsigns.dropna()
        .groupBy("callsign")
        .agg(F.min("icao24").alias("owner"))
    )
    edges = (
        aircraft_callsigns.join(broadcast_if_small(owners), "callsign")
        .select("icao24", "owner")
        .toDF("source", "target")
    )

    callsign_counts = owners.groupBy(col("owner").alias("icao24")).agg(
        count("*").alias("owned")
    )
    members = materialize(
        aircraft_callsigns.select("icao24")
        .distinct()
        .join(callsign_counts.hint("merge"), "icao24", "left")
        .join(
            connected_components(edges)
            .withColumnRenamed("node", "icao24")
            .hint("merge"),
            "icao24",
            "left",
        )
        .select("icao24", coalesce("component", "icao24").alias("component"), "owned")
    )
    pools = members.groupBy("component").agg(
        F.min("icao24").alias("pool_icao24"),
        count("*").alias("pool_aircraft"),
        F.sum("owned").alias("pool_callsigns"),
    )
    return (
        members.join(broadcast_if_small(pools), "component")
        .drop("component", "owned")
        .fillna(0)
    )
