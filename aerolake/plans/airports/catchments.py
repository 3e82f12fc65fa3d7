"""Traffic metrics for airport catchment areas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    sequence,
    xxhash64,
)

from aerolake.functions import clock
from aerolake.functions.geo import within_box
from aerolake.functions.text import airline_code
from aerolake.operators.graphs import connected_components
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.ranking import top_per_key
from aerolake.operators.spatial import (
    CATCHMENT_BOX_DEGREES,
    CATCHMENT_KM,
    join_nearby_airports,
)
from aerolake.plans.detail.facts import track_points
from aerolake.plans.marts.traffic import find_airport_visits, count_unique_aircraft
from aerolake.plans.serving.questions import add_airline_name
from aerolake.session import materialize
from aerolake.sources.batch_table import Batch, BatchTable, Partitioning

# 2**14 registers: at most about 8 kB per sketch, for a standard error under 1%.
HLL_LG_CONFIG_K = 14


def select_airport_codes(airports_df: DataFrame) -> DataFrame:
    """Select each airport's IATA code as ``airport_iata``."""
    return airports_df.select(col("iata").alias("airport_iata"))


def compute_radius_traffic(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Count daily distinct aircraft within each airport's radius, and how many the mart's bounding box misses."""
    in_bounding_box = within_box(
        "airport_latitude", "airport_longitude", CATCHMENT_BOX_DEGREES
    )
    return (
        join_nearby_airports(track_points(facts_df), airports_df, box_degrees=None)
        .groupBy("airport_iata", clock.event_date().alias("date"), "icao24")
        .agg(bool_or(in_bounding_box).alias("boxed"))
        .groupBy("airport_iata", "date")
        .agg(
            count("*").alias("circle_aircraft"),
            count_if("boxed").alias("boxed_aircraft"),
            count_if(~col("boxed")).alias("missed_aircraft"),
        )
    )


def compute_airline_share(
    facts_df: DataFrame, airports_df: DataFrame, airlines_df: DataFrame, k: int = 3
) -> DataFrame:
    """Return each airport's top ``k`` airlines by distinct nearby aircraft, with their share among all airlines."""
    counts_df = (
        join_nearby_airports(facts_df, airports_df)
        .withColumn("airline_code", airline_code())
        .filter(col("airline_code") != "")
        .groupBy("airport_iata", "airline_code")
        .agg(count_distinct("icao24").alias("aircraft"))
        .withColumn(
            "share",
            col("aircraft")
            / F.sum("aircraft").over(Window.partitionBy("airport_iata")),
        )
    )
    top_airlines_df = top_per_key(
        counts_df, ["airport_iata"], [desc("aircraft"), "airline_code"], k
    )
    enriched_df = add_airline_name(top_airlines_df, airlines_df)
    return enriched_df.select(
        "airport_iata", "rank_no", "airline_code", "airline_name", "aircraft", "share"
    )


def build_hourly_series(
    facts_df: DataFrame, airports_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return ``unique_aircraft`` for every airport and hour in ``[start, end)``, zero-filling hours without traffic."""
    first = clock.instant(start)
    last = clock.instant(end - clock.HOUR)
    spine_df = select_airport_codes(airports_df).withColumn(
        "hour", explode(sequence(first, last, lit(clock.HOUR)))
    )
    period_df = facts_df.filter(
        clock.is_event_since(start) & ~clock.is_event_since(end)
    )
    return spine_df.join(
        count_unique_aircraft(find_airport_visits(period_df, airports_df)),
        ["airport_iata", "hour"],
        "left",
    ).fillna(0)


def add_traffic_trend(hourly_df: DataFrame) -> DataFrame:
    """Add a rolling six-hour total and the day-over-day change to the output of :func:`build_hourly_series`."""
    airport_window = Window.partitionBy("airport_iata").orderBy("hour")
    return hourly_df.withColumns(
        {
            "last_six_hours": F.sum("unique_aircraft").over(
                airport_window.rowsBetween(-5, 0)
            ),
            "day_change": col("unique_aircraft")
            - lag("unique_aircraft", 24).over(airport_window),
        }
    )


def group_airport_systems(facts_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Group airports into connected components of overlapping catchments and count distinct aircraft per group."""
    positions_df = airports_df.select(
        col("iata").alias("source"), "latitude", "longitude"
    )
    edges_df = join_nearby_airports(
        positions_df, airports_df, km=2 * CATCHMENT_KM, box_degrees=None
    )
    components_df = connected_components(
        edges_df.select("source", col("airport_iata").alias("target"))
    )
    membership_df = materialize(
        select_airport_codes(airports_df)
        .join(
            components_df.withColumnRenamed("node", "airport_iata"),
            "airport_iata",
            "left",
        )
        .withColumn("component", coalesce("component", "airport_iata"))
    )
    systems_df = membership_df.groupBy("component").agg(
        F.min("airport_iata").alias("system_iata"), count("*").alias("system_airports")
    )
    aircraft_df = materialize(
        join_nearby_airports(facts_df, airports_df)
        .select("airport_iata", "icao24")
        .distinct()
    )
    airport_counts_df = aircraft_df.groupBy("airport_iata").agg(
        count("*").alias("airport_aircraft")
    )
    system_counts_df = (
        aircraft_df.join(broadcast_if_small(membership_df), "airport_iata")
        .groupBy("component")
        .agg(count_distinct("icao24").alias("system_aircraft"))
    )
    return (
        membership_df.join(airport_counts_df, "airport_iata", "left")
        .join(systems_df.join(system_counts_df, "component", "left"), "component")
        .select(
            "airport_iata",
            "system_iata",
            "system_airports",
            "airport_aircraft",
            "system_aircraft",
        )
        .fillna(0)
    )


class AircraftSketchTable(BatchTable):
    """HyperLogLog sketches of nearby aircraft per airport and event hour.

    Distinct counts are not additive, but sketches can be merged. This also handles duplicate and late-arriving
    reports, which are appended as additional sketches for their event hours.
    """

    def __init__(self, spark: SparkSession, location: str):
        by_month = Partitioning(
            {"month": "string"}, lambda: {"month": clock.month_of("hour")}
        )
        super().__init__(
            spark,
            location,
            {"airport_iata": "string", "hour": "timestamp", "sketch": "binary"},
            by_month,
        )

    def add(self, reports_df: DataFrame, airports_df: DataFrame) -> Batch | None:
        """Append sketches for the given reports. Addresses are hashed first because sketches ignore empty strings."""
        visits_df = (
            find_airport_visits(reports_df, airports_df)
            .select("airport_iata", "hour", "icao24")
            .distinct()
        )
        sketch = hll_sketch_agg(xxhash64("icao24"), HLL_LG_CONFIG_K).alias("sketch")
        return self.append(visits_df.groupBy("airport_iata", "hour").agg(sketch))

    def compact(self) -> Batch | None:
        """Merge sketches from multiple batches into one per airport and hour."""
        fragmented_folders = self.folders_to_rewrite(
            lambda month, folders: len(folders) > 1
        )
        by_airport_hour = self.read_folders(fragmented_folders).groupBy(
            "airport_iata", "hour"
        )
        merged_df = by_airport_hour.agg(hll_union_agg("sketch").alias("sketch"))
        return (
            self.append(merged_df, supersedes=fragmented_folders)
            if fragmented_folders
            else None
        )

    def daily_estimates(self) -> DataFrame:
        """Return active hours and approximate distinct aircraft per airport and date.

        Rows with a null date hold the airport's all-time rollup.
        """
        hourly_df = self.read().withColumn("date", clock.date_of("hour"))
        return hourly_df.groupingSets(
            [["airport_iata", "date"], ["airport_iata"]], "airport_iata", "date"
        ).agg(
            count_distinct("hour").alias("active_hours"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
        )
