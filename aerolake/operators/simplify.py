"""Trajectory simplification using the time-aware Douglas-Peucker algorithm (Meratnia and de By, 2004).

Each segment is split at the point farthest from its time-interpolated position until every error is within the
tolerance. Segments too large for one task are first split using Spark aggregations. Once all segments fit, they are
simplified with vectorized NumPy code, many per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
    when,
)

from aerolake.functions.geo import EARTH_RADIUS_KM, haversine_km, shorter_turn
from aerolake.operators.joins import broadcast_if_small, union_batches
from aerolake.session import materialize, materialize_iteration

# 24 MB of coordinates, or eleven days of continuous flight at one report per second.
MAX_TASK_POINTS = 1_000_000

SEGMENT_KEYS = ["icao24", "run_start", "stretch_start"]
POINT_COLUMNS = ["time_position", "latitude", "longitude"]
SIMPLIFIED_POINT_SCHEMA = "icao24 string, run_start bigint, time_position bigint, latitude double, longitude double"


def simplify_runs(
    points_df: DataFrame, tolerance_km: float, max_task_points: int = MAX_TASK_POINTS
) -> DataFrame:
    """Return each run's simplified track. ``points_df`` needs the labels from :meth:`sequences.Runs.label_points`."""
    initial_df = points_df.withColumns(
        {"stretch_start": col("run_start"), "size": col("run_points")}
    )
    pending_df = materialize_iteration(
        initial_df.select(*SEGMENT_KEYS, *POINT_COLUMNS, "size")
    )
    fits_in_task = col("size") <= max(max_task_points, 2)
    ready_dfs = [pending_df.filter(fits_in_task)]
    while not pending_df.filter(~fits_in_task).isEmpty():
        pending_df = materialize_iteration(
            _split_segments(pending_df.filter(~fits_in_task), tolerance_km)
        )
        ready_dfs.append(pending_df.filter(fits_in_task))

    by_segment = union_batches(*ready_dfs).groupBy(*SEGMENT_KEYS)
    tracks_df = by_segment.agg(
        sort_array(collect_list(struct(*POINT_COLUMNS))).alias("points")
    )
    return tracks_df.mapInArrow(
        lambda batches: _simplify_batches(batches, tolerance_km),
        SIMPLIFIED_POINT_SCHEMA,
    )


def _split_segments(points_df: DataFrame, tolerance_km: float) -> DataFrame:
    """Split each segment at its maximum-error point, which is included in both halves.

    A segment that is already within tolerance is reduced to its endpoints.
    """
    time = col("time_position")
    point = struct(*POINT_COLUMNS)
    endpoints_df = points_df.groupBy(*SEGMENT_KEYS).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    points_df = points_df.drop("size").join(
        broadcast_if_small(materialize(endpoints_df)), SEGMENT_KEYS
    )
    is_endpoint = (time == col("first.time_position")) | (
        time == col("last.time_position")
    )
    split_points_df = (
        points_df.filter(~is_endpoint)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.max(struct(_error_km().alias("km"), (-time).alias("earliness"))).alias(
                "worst"
            )
        )
        .select(
            *SEGMENT_KEYS,
            when(col("worst.km") > tolerance_km, -col("worst.earliness")).alias("cut"),
        )
    )
    split_at = col("cut")
    in_first_half = coalesce(time <= split_at, is_endpoint)
    starts = array_compact(
        array(
            when(in_first_half, col("stretch_start")), when(time >= split_at, split_at)
        )
    )
    split_df = points_df.join(
        broadcast_if_small(materialize(split_points_df)), SEGMENT_KEYS
    ).select(
        "icao24", "run_start", explode(starts).alias("stretch_start"), *POINT_COLUMNS
    )
    sizes_df = split_df.groupBy(*SEGMENT_KEYS).agg(count("*").alias("size"))
    return split_df.join(broadcast_if_small(materialize(sizes_df)), SEGMENT_KEYS)


def _error_km() -> Column:
    def delta(name: str) -> Column:
        return col(f"last.{name}") - col(f"first.{name}")

    fraction = (col("time_position") - col("first.time_position")) / delta(
        "time_position"
    )
    interp_lat = col("first.latitude") + fraction * delta("latitude")
    interp_lon = col("first.longitude") + fraction * shorter_turn(delta("longitude"))
    return haversine_km("latitude", "longitude", interp_lat, interp_lon)


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["points"].value_lengths().to_numpy().astype(np.int64)
        time, latitude, longitude = (
            field.to_numpy() for field in batch["points"].flatten().flatten()
        )
        last = np.cumsum(sizes) - 1
        first = last - sizes + 1
        keep = _inner_points_to_keep(
            first, last, time, latitude, longitude, tolerance_km
        )
        keep[last] = True
        # Adjacent segments share an endpoint, so only a run's first segment emits its start point.
        keep[first[time[first] == batch["run_start"].to_numpy()]] = True
        segment_idx = np.repeat(np.arange(len(sizes)), sizes)[keep]
        key_arrays = [
            batch["icao24"].take(segment_idx),
            batch["run_start"].take(segment_idx),
        ]
        yield pa.record_batch(
            [*key_arrays, time[keep], latitude[keep], longitude[keep]],
            names=["icao24", "run_start", *POINT_COLUMNS],
        )


def _inner_points_to_keep(
    first: np.ndarray,
    last: np.ndarray,
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Return a boolean mask over all points that marks the interior points to keep.

    Each iteration splits all remaining segments in the batch in one vectorized pass.
    """
    keep = np.zeros(len(time), dtype=bool)
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        start = np.repeat(first, sizes)
        end = np.repeat(last, sizes)
        interior = np.arange(sizes.sum()) - np.repeat(offsets, sizes) + start + 1

        fraction = (time[interior] - time[start]) / (time[end] - time[start])
        delta_lon = lon[end] - lon[start]
        delta_lon -= np.where(np.abs(delta_lon) > 180, np.sign(delta_lon) * 360, 0)
        interp_lat = lat[start] + fraction * (lat[end] - lat[start])
        interp_lon = lon[start] + fraction * delta_lon
        error = _distance_km(lat[interior], lon[interior], interp_lat, interp_lon)

        max_error = np.maximum.reduceat(error, offsets)
        argmax_idx = np.minimum.reduceat(
            np.where(error == np.repeat(max_error, sizes), interior, len(time)), offsets
        )
        needs_split = max_error > tolerance_km
        split_idx = argmax_idx[needs_split]
        keep[split_idx] = True
        first = np.concatenate([first[needs_split], split_idx])
        last = np.concatenate([split_idx, last[needs_split]])
    return keep


def _distance_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        np.cos(np.radians(lat1))
        * np.cos(np.radians(lat2))
        * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(lat_term + lon_term, 0, 1)))
