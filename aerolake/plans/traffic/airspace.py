"""Spatial distribution and density of air traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    sequence,
    shiftleft,
    struct,
    when,
)

from aerolake.functions import clock
from aerolake.functions.geo import has_position
from aerolake.functions.numbers import combined_mean, partial_mean_aggregates
from aerolake.functions.regions import Regions, classify_region
from aerolake.operators.graphs import connected_components
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.proximity import count_neighbours
from aerolake.operators.spatial import exclude_near_airports
from aerolake.plans.marts.anomalies import SPEED_QUANTILE, filter_remote_low_altitude
from aerolake.plans.tracks.flights import MIN_FLYING_SPEED
from aerolake.session import materialize

# The heat map's finest cells are 0.25 degrees wide, and each lower zoom level is four times coarser.
FINEST_ZOOM = 2
FINEST_CELLS_PER_DEGREE = 4

HOTSPOT_CELLS_PER_DEGREE = 8
AIRFIELD_CELLS_PER_DEGREE = 32

# Plausible elevations in metres. Every airfield on Earth falls within this range.
AIRFIELD_ELEVATION_RANGE = (-500, 5000)

# The approximate percentile has a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def build_traffic_cube(enriched_df: DataFrame) -> DataFrame:
    """Cube report count, distinct aircraft and mean speed by date, region and airline. Null marks a total.

    Facts are pre-aggregated per aircraft, so the cube's eightfold expansion applies to far fewer rows.
    """
    dimensions = ["date", "region", "airline_code"]
    return (
        enriched_df.filter(clock.has_event_time())
        .withColumn("date", clock.event_date())
        .groupBy(*dimensions, "icao24")
        .agg(count("*").alias("reports"), *partial_mean_aggregates("velocity"))
        .cube(*dimensions)
        .agg(
            *_report_and_aircraft_counts(), combined_mean("velocity").alias("avg_speed")
        )
    )


def build_density_grid(facts: DataFrame) -> DataFrame:
    """Aggregate airborne reports, aircraft and mean altitude per 0.25-degree cell, and roll up to 1 and 4 degrees."""
    finest_grid_df = (
        facts.filter(~col("on_ground") & has_position())
        .groupBy(*_grid_cell_columns(FINEST_CELLS_PER_DEGREE), "icao24")
        .agg(count("*").alias("reports"), *partial_mean_aggregates("baro_altitude"))
    )
    zoom_cell_columns = (
        expr(f"shiftright({axis}, 2 * ({FINEST_ZOOM} - zoom))").alias(axis)
        for axis in ("cell_y", "cell_x")
    )
    return (
        finest_grid_df.withColumn("zoom", explode(sequence(lit(0), lit(FINEST_ZOOM))))
        .groupBy("zoom", *zoom_cell_columns)
        .agg(
            *_report_and_aircraft_counts(),
            combined_mean("baro_altitude").alias("avg_altitude"),
        )
    )


def find_low_altitude_hotspots(
    facts: DataFrame, airports: DataFrame, min_reports: int = 3
) -> DataFrame:
    """Find clusters of adjacent cells with repeated low-altitude reports far from airports, keyed by minimum cell."""
    return (
        _aggregate_dense_area_visits(
            filter_remote_low_altitude(facts, airports),
            HOTSPOT_CELLS_PER_DEGREE,
            min_reports,
        )
        .groupBy("area")
        .agg(
            F.min("cell").alias("lowest"),
            count_distinct("cell").alias("cells"),
            *_report_and_aircraft_counts(),
        )
        .select("lowest.*", "cells", "reports", "aircraft")
    )


def find_unlisted_airfields(
    facts: DataFrame,
    airports: DataFrame,
    min_distance_km: float = 10.0,
    min_reports: int = 3,
    min_aircraft: int = 2,
) -> DataFrame:
    """Find the coordinates of sites where aircraft taxi at least ``min_distance_km`` from any listed airport.

    Until a site is added to the airport list, every approach to it is flagged as a low-altitude anomaly. Requiring
    several aircraft rules out a single faulty transponder. The placeholder position (0, 0) is excluded.
    """
    is_taxiing = (
        col("on_ground") & (col("velocity") < MIN_FLYING_SPEED) & has_position()
    )
    taxiing_df = facts.filter(
        is_taxiing & ((col("latitude") != 0) | (col("longitude") != 0))
    )
    elevation = when(
        col("baro_altitude").between(*AIRFIELD_ELEVATION_RANGE), col("baro_altitude")
    )
    remote_df = exclude_near_airports(taxiing_df, airports, min_distance_km)
    mean_columns = ("latitude", "longitude", "elevation")
    return (
        _aggregate_dense_area_visits(
            remote_df.withColumn("elevation", elevation),
            AIRFIELD_CELLS_PER_DEGREE,
            min_reports,
            mean_columns,
        )
        .groupBy("area")
        .agg(
            *(combined_mean(name).alias(name) for name in mean_columns),
            *_report_and_aircraft_counts(),
        )
        .filter(col("aircraft") >= min_aircraft)
        .drop("area")
    )


def find_nearby_traffic(
    positions: DataFrame, radius_km: float = 10.0, max_altitude_diff_m: float = 300.0
) -> DataFrame:
    """Return the neighbour count and nearest neighbour of each airborne aircraft with a position and altitude."""
    airborne_df = positions.filter(
        ~col("on_ground") & has_position() & col("baro_altitude").isNotNull()
    )
    return count_neighbours(airborne_df, radius_km, max_altitude_diff_m)


def approx_speed_threshold(
    states: DataFrame, regions: Regions, quantile: float = SPEED_QUANTILE
) -> DataFrame:
    """Estimate a speed percentile per region and overall (null region) in one scan, using bounded-size sketches."""
    approx_percentile = percentile_approx("velocity", quantile, PERCENTILE_ACCURACY)
    return (
        states.dropna(subset="velocity")
        .withColumn("region", classify_region(regions))
        .rollup("region")
        .agg(count("*").alias("speeds"), approx_percentile.alias("p95_speed"))
    )


def _aggregate_dense_area_visits(
    positions: DataFrame,
    cells_per_degree: int,
    min_reports: int,
    mean_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per aircraft and cell, for cells with at least ``min_reports``. Connected cells share an ``area``."""
    grouped = positions.groupBy(
        struct(*_grid_cell_columns(cells_per_degree)).alias("cell"), "icao24"
    )
    visits = materialize(
        grouped.agg(
            count("*").alias("reports"), *partial_mean_aggregates(*mean_columns)
        )
    )
    cell_counts = visits.groupBy("cell").agg(F.sum("reports").alias("reports"))
    dense_cells = materialize(
        cell_counts.filter(col("reports") >= min_reports).select("cell")
    )

    def node_id(dy: int, dx: int) -> Column:
        return (
            shiftleft(col("cell.cell_y").cast("bigint") + dy, 32)
            + col("cell.cell_x")
            + dx
        )

    # Edges are undirected, so four of the eight neighbours suffice.
    neighbour_id = explode(
        array(node_id(0, 1), node_id(1, -1), node_id(1, 0), node_id(1, 1))
    )
    edges = dense_cells.select(
        node_id(0, 0).alias("source"), neighbour_id.alias("target")
    ).join(dense_cells.select(node_id(0, 0).alias("target")), "target", "left_semi")
    labelled_cells = dense_cells.join(
        connected_components(edges), node_id(0, 0) == col("node"), "left"
    )
    areas = materialize(
        labelled_cells.select(
            "cell", coalesce("component", node_id(0, 0)).alias("area")
        )
    )
    return visits.join(broadcast_if_small(areas), "cell")


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    axes = {"cell_y": "latitude", "cell_x": "longitude"}
    return [
        floor(col(coordinate) * cells_per_degree).cast("int").alias(axis)
        for axis, coordinate in axes.items()
    ]


def _report_and_aircraft_counts() -> list[Column]:
    return [
        F.sum("reports").alias("reports"),
        count_distinct("icao24").alias("aircraft"),
    ]
