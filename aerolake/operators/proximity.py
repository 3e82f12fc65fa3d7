"""Count each aircraft's neighbours with a three-dimensional, grid-based spatial join.

Aircraft reporting identical coordinates, such as a default position, are collapsed into one weighted position. Positions
are compared only within the same or adjacent cells of space and altitude. Dense cells are split into bounded-size tiles
distributed across the cluster. Each task aggregates its tiles' matches as arrays, so pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aerolake.functions.geo import EARTH_RADIUS_KM, unit_vector
from aerolake.operators.ranking import top_per_key
from aerolake.session import materialize

POSITION_COLUMNS = ["latitude", "longitude", "baro_altitude"]
CELL_COLUMNS = ["cell_x", "cell_y", "cell_z", "cell_altitude"]
POSITIONS_PER_SHARD = 500
TILE_RESULT_SCHEMA = "first string, found bigint, chord double, nearest string"

# Pads each search radius to allow for floating-point rounding error.
TOLERANCE_FACTOR = 1 + 1e-6


def count_neighbours(
    aircraft: DataFrame,
    km: float,
    metres: float,
    positions_per_shard: int = POSITIONS_PER_SHARD,
) -> DataFrame:
    """Count the ``neighbours`` of each ``icao24`` within ``km`` horizontally and ``metres`` vertically, and find the nearest.

    ``aircraft`` must have one row per address, with a complete position. Ties are broken by the lowest address.
    """
    aircraft = materialize(aircraft.select("icao24", *POSITION_COLUMNS))
    lowest_addresses = top_per_key(aircraft, POSITION_COLUMNS, ["icao24"], 2).groupBy(
        *POSITION_COLUMNS
    )
    positions = materialize(
        aircraft.groupBy(*POSITION_COLUMNS)
        .agg(count("*").alias("weight"))
        .join(
            lowest_addresses.agg(
                F.min("icao24").alias("first"), F.max("icao24").alias("second")
            ),
            POSITION_COLUMNS,
        )
        .withColumns(
            unit_vector("latitude", "longitude")
            | {"number": monotonically_increasing_id()}
        )
    )
    colocated_address = when(col("icao24") == col("first"), col("second")).otherwise(
        col("first")
    )
    nearest = least(
        when(col("weight") > 1, _neighbour_struct(lit(0.0), colocated_address)),
        "nearest_elsewhere",
    )
    neighbour_counts = positions.join(
        _neighbours_at_other_positions(positions, km, metres, positions_per_shard),
        "first",
        "left",
    )
    return aircraft.join(neighbour_counts, POSITION_COLUMNS).select(
        "icao24",
        (col("weight") - 1 + coalesce("elsewhere", lit(0))).alias("neighbours"),
        nearest["icao24"].alias("nearest_icao24"),
        nearest["km"].alias("nearest_km"),
    )


def _neighbour_struct(km: Column, address: Column) -> Column:
    return struct(km.alias("km"), address.alias("icao24"))


def _neighbours_at_other_positions(
    positions: DataFrame, km: float, metres: float, positions_per_shard: int
) -> DataFrame:
    """For each position, keyed by its ``first`` address, count the in-range aircraft elsewhere and find the nearest."""
    max_chord = 2 * math.sin(km / EARTH_RADIUS_KM / 2)
    radii = {
        "x": max_chord,
        "y": max_chord,
        "z": max_chord,
        "baro_altitude": max(metres, 1.0),
    }

    def get_cell_index(axis: str, offset: int) -> Column:
        """Return the cell index ``offset`` radii away. Cells are two radii wide, so a search covers two per axis."""
        return floor((col(axis) / (radii[axis] * TOLERANCE_FACTOR) + offset) / 2)

    positions = positions.withColumn(
        "spot", struct("first", "number", "weight", *radii)
    )
    candidates = positions.withColumns(
        {name: get_cell_index(axis, 0) for name, axis in zip(CELL_COLUMNS, radii)}
    )
    probes = positions
    for name, axis in zip(CELL_COLUMNS, radii):
        probes = probes.withColumn(
            name, explode(sequence(get_cell_index(axis, -1), get_cell_index(axis, 1)))
        )

    tiles = _build_tiles(probes, candidates, positions_per_shard)
    tile_results = tiles.mapInArrow(
        lambda batches: _search_tiles(batches, max_chord, metres), TILE_RESULT_SCHEMA
    )
    distance = 2 * EARTH_RADIUS_KM * asin(col("chord") / 2)
    return tile_results.groupBy("first").agg(
        F.sum("found").alias("elsewhere"),
        F.min(_neighbour_struct(distance, col("nearest"))).alias("nearest_elsewhere"),
    )


def _build_tiles(
    probes: DataFrame, candidates: DataFrame, positions_per_shard: int
) -> DataFrame:
    """Build one row per tile, with bounded-size arrays of probes (``visitors``) and candidates (``residents``).

    Every probe-candidate pair within a cell appears in exactly one tile.
    """
    sides = {"visitors": probes, "residents": candidates}
    probe_shards, candidate_shards = (
        positions.groupBy(*CELL_COLUMNS).agg(
            ceil(count("*") / positions_per_shard).alias(f"{side}_shards")
        )
        for side, positions in sides.items()
    )
    shard_counts = materialize(probe_shards.join(candidate_shards, CELL_COLUMNS))

    def shard_and_replicate(side: str, other_side: str) -> DataFrame:
        shard = pmod(xxhash64("first"), col(f"{side}_shards")).alias(f"{side}_shard")
        return (
            sides[side]
            .join(shard_counts, CELL_COLUMNS)
            .groupBy(*CELL_COLUMNS, shard, f"{other_side}_shards")
            .agg(sort_array(collect_list("spot")).alias(side))
            .withColumn(
                f"{other_side}_shard",
                explode(sequence(lit(0), col(f"{other_side}_shards") - 1)),
            )
        )

    join_keys = [*CELL_COLUMNS, "visitors_shard", "residents_shard"]
    return (
        shard_and_replicate("visitors", "residents")
        .join(shard_and_replicate("residents", "visitors").hint("merge"), join_keys)
        .select(*sides)
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], max_chord: float, metres: float
) -> Iterator[pa.RecordBatch]:
    """Yield the total in-range candidate weight and the nearest candidate for each probe with a match.

    Candidates must be sorted by address so that ties resolve to the lowest one.
    """
    for batch in batches:
        probe_ids, _, probe_coords, probe_offsets = _flatten_positions(
            batch["visitors"]
        )
        candidate_ids, weights, candidate_coords, candidate_offsets = (
            _flatten_positions(batch["residents"])
        )
        counts, nearest, min_squared_chords = (
            np.zeros(len(probe_ids), dtype)
            for dtype in (np.int64, np.int64, np.float64)
        )
        for tile in range(batch.num_rows):
            probe_slice = slice(*probe_offsets[tile : tile + 2])
            candidate_slice = slice(*candidate_offsets[tile : tile + 2])
            *deltas, altitude_delta = (
                probe_coords[:, probe_slice, None]
                - candidate_coords[:, None, candidate_slice]
            )
            squared_chords = sum(delta * delta for delta in deltas)
            is_self = (
                probe_ids[probe_slice, None] == candidate_ids[None, candidate_slice]
            )
            in_range = (
                (squared_chords <= max_chord**2)
                & (np.abs(altitude_delta) <= metres)
                & ~is_self
            )
            squared_chords[~in_range] = np.inf
            counts[probe_slice], min_squared_chords[probe_slice] = in_range @ weights[
                candidate_slice
            ], squared_chords.min(axis=1)
            nearest[probe_slice] = candidate_slice.start + squared_chords.argmin(axis=1)
        has_neighbours = counts > 0
        yield pa.record_batch(
            {
                "first": batch["visitors"]
                .flatten()
                .field("first")
                .filter(has_neighbours),
                "found": counts[has_neighbours],
                "chord": np.sqrt(min_squared_chords[has_neighbours]),
                "nearest": batch["residents"]
                .flatten()
                .field("first")
                .take(nearest[has_neighbours]),
            }
        )


def _flatten_positions(
    arrays: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of positions into NumPy arrays of IDs, weights, coordinates and list offsets."""
    _, *fields = arrays.flatten().flatten()
    ids, weights, *coordinates = (field.to_numpy() for field in fields)
    return (
        ids,
        weights,
        np.stack(coordinates),
        np.concatenate([[0], np.cumsum(arrays.value_lengths().to_numpy())]),
    )
