"""Spatial joins between positions and airports, using a grid index to avoid a cross join.

Each airport is indexed under every grid cell in which it could match. Positions are equi-joined to candidate airports
on cell ID, then matched by exact distance. The index is broadcast when small enough, which avoids shuffling the
positions. The positions may be a batch or streaming DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asin,
    broadcast,
    collect_list,
    cos,
    degrees,
    explode,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from aerolake.functions.columns import evaluate_once
from aerolake.functions.geo import (
    EARTH_RADIUS_KM,
    has_position,
    haversine_km,
    unit_vector,
    within_box,
)
from aerolake.operators.joins import broadcast_if_small, is_broadcastable
from aerolake.session import materialize

CATCHMENT_KM = 50.0
CATCHMENT_BOX_DEGREES = 0.5

CELL_DEGREES = 0.5

# Cell sizes in degrees for the coarse-to-fine nearest-airport search. Each evenly divides the previous one.
NEAREST_CELL_DEGREES = (45.0, 9.0, 3.0, 1.0)

# Pads every bound by well over its floating-point error, so that no candidate is dropped at a cell boundary.
EPSILON = 1e-9


def join_nearby_airports(
    positions_df: DataFrame,
    airports_df: DataFrame,
    km: float = CATCHMENT_KM,
    box_degrees: float | None = CATCHMENT_BOX_DEGREES,
) -> DataFrame:
    """Join each position to every airport within ``km``, adding the ``airport_*`` columns and ``distance_km``.

    The position must also be within ``box_degrees`` of the airport in both coordinates. Away from the equator this
    bounding box is narrower than the circle; pass None to filter by radius only.
    """
    cells_df = broadcast_if_small(_explode_catchment_cells(airports_df, km))
    pairs_df = (
        positions_df.filter(has_position())
        .join(cells_df, _point_cell_id(CELL_DEGREES) == F.col("_cell"))
        .drop("_cell")
    )
    if box_degrees is not None:
        pairs_df = pairs_df.filter(
            within_box("airport_latitude", "airport_longitude", box_degrees)
        )
    return pairs_df.withColumn("distance_km", _distance_to_airport()).filter(
        F.col("distance_km") <= km
    )


def exclude_near_airports(
    positions_df: DataFrame, airports_df: DataFrame, km: float = CATCHMENT_KM
) -> DataFrame:
    """Return the rows with no airport closer than ``km``.

    No bounding-box filter is applied. If ``airports_df`` is empty, all rows are returned.
    """
    cells_df = broadcast_if_small(_explode_catchment_cells(airports_df, km))
    return positions_df.join(
        cells_df,
        (_point_cell_id(CELL_DEGREES) == F.col("_cell"))
        & (_distance_to_airport() < km),
        "left_anti",
    )


def with_nearest_airport(
    positions_df: DataFrame,
    airports_df: DataFrame,
    max_km: float | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add the nearest airport's ``airport_iata`` and ``distance_km``, breaking ties by lowest IATA code.

    Every input row is returned exactly once. Both columns are null if the row has no position, no airport is within
    ``max_km``, or ``where`` is given and evaluates to false or null.
    """
    if max_km is None:
        cell_size = NEAREST_CELL_DEGREES[-1]
        cells_df = materialize(_build_nearest_candidates(airports_df))
    else:
        cell_size = CELL_DEGREES
        cells_df = _explode_catchment_cells(airports_df, max_km)
    candidates_df = cells_df.groupBy("_cell").agg(
        collect_list(
            struct("airport_iata", "airport_latitude", "airport_longitude")
        ).alias("_candidates")
    )
    candidates_df = (
        broadcast(candidates_df)
        if is_broadcastable(cells_df)
        else candidates_df.hint("merge")
    )

    def to_distance_struct(airport: Column) -> Column:
        km = haversine_km(
            "latitude",
            "longitude",
            airport["airport_latitude"],
            airport["airport_longitude"],
        )
        return struct(
            km.alias("distance_km"), airport["airport_iata"].alias("airport_iata")
        )

    distances = transform("_candidates", to_distance_struct)
    if max_km is not None:
        distances = F.filter(
            distances, lambda candidate: candidate["distance_km"] <= max_km
        )
    cell_id = (
        _point_cell_id(cell_size)
        if where is None
        else when(where, _point_cell_id(cell_size))
    )
    return (
        positions_df.join(candidates_df, cell_id == F.col("_cell"), "left")
        .withColumn("_nearest", evaluate_once(array_min(distances)))
        .select(*positions_df.columns, "_nearest.*")
    )


def _select_airport_locations(airports_df: DataFrame) -> DataFrame:
    col_names = ("iata", "name", "latitude", "longitude")
    return airports_df.select(
        *(F.col(name).alias(f"airport_{name}") for name in col_names)
    )


def _distance_to_airport() -> Column:
    return haversine_km(
        "latitude", "longitude", "airport_latitude", "airport_longitude"
    )


def _cell_id(row: Column, col: Column, cell_size: float) -> Column:
    """Return the row-major cell ID. Rows start at the south pole; columns start and wrap at the antimeridian."""
    num_cols = round(360 / cell_size)
    return row.cast("bigint") * num_cols + pmod(col, lit(num_cols))


def _grid_row(latitude: Column, cell_size: float) -> Column:
    return floor(
        (when(latitude >= 90 - cell_size, 90 - cell_size).otherwise(latitude) + 90)
        / cell_size
    )


def _grid_column(longitude: Column, cell_size: float) -> Column:
    return floor((longitude + 180) / cell_size)


def _point_cell_id(cell_size: float) -> Column:
    return _cell_id(
        _grid_row(F.col("latitude"), cell_size),
        _grid_column(F.col("longitude"), cell_size),
        cell_size,
    )


def _explode_catchment_cells(airports_df: DataFrame, km: float) -> DataFrame:
    """Explode each airport into one row per grid cell that intersects its catchment's bounding box."""
    lat = F.col("airport_latitude")
    lon = F.col("airport_longitude")
    angle = km / EARTH_RADIUS_KM + EPSILON
    delta_lat = math.degrees(angle)
    excludes_poles = F.abs(lat) + delta_lat < 90 - EPSILON
    delta_lon = when(
        excludes_poles, degrees(asin(math.sin(angle) / cos(radians(lat))))
    ).otherwise(180.0)
    south = _grid_row(lat - delta_lat, CELL_DEGREES)
    north = _grid_row(lat + delta_lat, CELL_DEGREES)
    west = _grid_column(lon - delta_lon, CELL_DEGREES)
    east = least(
        _grid_column(lon + delta_lon, CELL_DEGREES),
        west + round(360 / CELL_DEGREES) - 1,
    )
    return (
        _select_airport_locations(airports_df)
        .withColumn("_row", explode(sequence(south, north)))
        .withColumn("_col", explode(sequence(west, east)))
        .withColumn("_cell", _cell_id(F.col("_row"), F.col("_col"), CELL_DEGREES))
        .drop("_row", "_col")
    )


def _build_nearest_candidates(airports_df: DataFrame) -> DataFrame:
    """Map every cell of the global grid to the airports that could be nearest to some point in it.

    Cells are subdivided level by level, and each child cell inherits only its parent's candidates.
    """
    candidates_df = (
        _select_airport_locations(airports_df)
        .drop("airport_name")
        .withColumns(
            unit_vector("airport_latitude", "airport_longitude")
            | {"_row": lit(0), "_col": lit(0)}
        )
    )
    height, width = 180.0, 360.0
    for cell_size in NEAREST_CELL_DEGREES:
        for name, num_children in (
            ("_row", round(height / cell_size)),
            ("_col", round(width / cell_size)),
        ):
            first = F.col(name) * num_children
            candidates_df = candidates_df.withColumn(
                name, explode(sequence(first, first + num_children - 1))
            )
        candidates_df = _prune_dominated_candidates(candidates_df, cell_size)
        height = width = cell_size
    cell_id = _cell_id(F.col("_row"), F.col("_col"), NEAREST_CELL_DEGREES[-1])
    return candidates_df.select(
        cell_id.alias("_cell"), "airport_iata", "airport_latitude", "airport_longitude"
    )


def _prune_dominated_candidates(
    candidates_df: DataFrame, cell_size: float
) -> DataFrame:
    """Drop candidates that are farther from every point in a cell than the airport nearest the cell's centre.

    Points equidistant from two airports lie on their bisector plane. A candidate is dominated if the distance from
    the centre to that plane exceeds the cell radius.
    """
    centre = unit_vector(
        (F.col("_row") + 0.5) * cell_size - 90, (F.col("_col") + 0.5) * cell_size - 180
    )
    dot_product = sum(F.col(axis) * value for axis, value in centre.items())
    nearest_to_centre = F.max(struct("_closeness", *centre)).over(
        Window.partitionBy("_row", "_col")
    )
    chord_length = sqrt(
        sum(F.pow(F.col(f"_leader.{axis}") - F.col(axis), 2) for axis in centre)
    )
    cell_radius = math.radians(cell_size) / math.sqrt(2)
    return (
        candidates_df.withColumn("_closeness", dot_product)
        .withColumn("_leader", nearest_to_centre)
        .filter(
            F.col("_leader._closeness") - F.col("_closeness")
            <= chord_length * math.sin(cell_radius) + EPSILON
        )
        .drop("_leader", "_closeness")
    )
