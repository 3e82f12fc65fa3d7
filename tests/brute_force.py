"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Mapping

import numpy as np

from tests.builders import distance_km


def shortest_path_lengths(edges: Iterable[tuple]) -> list[tuple]:
    """Return ``(source, target, hops)`` for each reachable pair of distinct nodes in a directed graph, using BFS."""
    successors, path_lengths = defaultdict(set), []
    for source, target in edges:
        successors[source].add(target)
    for start in list(successors):
        distances, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for neighbor in successors[node] - distances.keys():
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
        path_lengths += [
            (start, node, hops) for node, hops in distances.items() if hops
        ]
    return sorted(path_lengths)


def connected_components(edges: Iterable[tuple]) -> dict[object, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components: dict[object, frozenset] = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def page_rank(nodes: Iterable, weights: Mapping[tuple, int], damping: float) -> dict:
    """Compute PageRank scores, approximating the stationary distribution with a high power of the transition matrix."""
    nodes = list(nodes)
    adjacency = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def split_into_legs(points: list[dict]) -> list[list[dict]]:
    """Split one aircraft's time-ordered points into legs of consecutive airborne points at most 15 minutes apart."""
    legs: list[list[dict]] = [[]]
    for point in points:
        if (
            point["on_ground"]
            or legs[-1]
            and point["time_position"] - legs[-1][-1]["time_position"] > 900
        ):
            legs.append([])
        if not point["on_ground"]:
            legs[-1].append(point)
    return [leg for leg in legs if leg]


def simplify_leg(leg: list[dict], tolerance_km: float) -> list[dict]:
    """Simplify a leg with recursive Douglas-Peucker, measuring error against time-interpolated positions."""
    if len(leg) <= 2:
        return leg
    first, last = leg[0], leg[-1]
    delta_lon = last["longitude"] - first["longitude"]
    delta_lon -= 360 * np.sign(delta_lon) * (abs(delta_lon) > 180)

    def error_km(point: dict) -> float:
        fraction = (point["time_position"] - first["time_position"]) / (
            last["time_position"] - first["time_position"]
        )
        latitude = first["latitude"] + fraction * (last["latitude"] - first["latitude"])
        return distance_km(
            point["latitude"],
            point["longitude"],
            latitude,
            first["longitude"] + fraction * delta_lon,
        )

    split_index = max(range(1, len(leg) - 1), key=lambda index: error_km(leg[index]))
    if error_km(leg[split_index]) <= tolerance_km:
        return [first, last]
    return simplify_leg(leg[: split_index + 1], tolerance_km)[:-1] + simplify_leg(
        leg[split_index:], tolerance_km
    )
