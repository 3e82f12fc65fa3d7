"""Connected components, PageRank and shortest path lengths over an edge list with ``source`` and ``target`` columns.

Each algorithm materializes its passes in the shared directory and uses the same code path regardless of graph size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    try_divide,
    xxhash64,
)

from aerolake.operators.joins import broadcast_if_small, union_batches
from aerolake.session import materialize_iteration

MAX_TASK_EDGES = 500_000

# A multiple of the short cycle lengths, so that rank mass trapped in such a cycle does not oscillate between passes.
ITERATIONS_PER_PASS = 12


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label every ``node`` that has an edge to another node with its ``component``, identified by one of its members.

    In each pass, every task computes the components of its own edges and picks the member with the lowest hash as
    leader. Each node is contracted into the lowest-hash leader proposed by any task, which shrinks the graph by a
    constant factor even for a long path (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). The algorithm
    converges when all tasks agree on every node's leader, and the leaders become the component IDs.
    """
    contractions: list[DataFrame] = []
    while True:
        edges = materialize_iteration(_to_undirected(edges))
        assignments = materialize_iteration(
            _assign_leaders(edges, len(contractions), max_task_edges)
        )
        leaders = assignments.drop("agreed")
        if assignments.where("NOT agreed").isEmpty():
            break
        contractions.append(leaders)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )

    labels = leaders.toDF("node", "component")
    for leaders in reversed(contractions):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` over edges weighted by ``weight``. Scores sum to 1.

    Teleportation is uniform, both from dangling nodes and on random restarts, so scores are proportional to the expected
    visits of one random walk per node up to its first teleport. Each iteration joins the edges and sums per node. Once a
    pass decays the residual mass by the same factor at every node, the remaining visits form a geometric series.
    ``nodes`` must contain both endpoints of every edge.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_prob = (damping * col("weight") / col("outflow")).alias("share")
    transitions = edges.join(out_weights, "source").select(
        col("source").alias("node"), "target", transition_prob
    )
    # Self-loops with a null ``share`` carry each node's accumulated visits into the next iteration.
    links = broadcast_if_small(
        materialize_iteration(
            union_batches(transitions, nodes.selectExpr("node", "node AS target"))
        )
    )
    visits = expr("sum(if(share IS NULL, visits + waiting, 0))").alias("visits")
    residual = expr("coalesce(sum(waiting * share), 0)").alias("waiting")

    state = nodes.selectExpr("node", "0D AS visits", "1D AS waiting")
    while True:
        previous_state = state.toDF("node", "old_visits", "old_waiting")
        for _ in range(ITERATIONS_PER_PASS):
            state = (
                state.join(links, "node")
                .groupBy(col("target").alias("node"))
                .agg(visits, residual)
            )
        state = materialize_iteration(state)
        joined = state.join(previous_state, "node")
        decay = (
            joined.agg(try_divide(F.sum("waiting"), F.sum("old_waiting"))).first()[0]
            or 0.0
        )
        expected_visits = col("visits") + (col("visits") - col("old_visits")) * (
            decay / (1 - decay)
        )
        deviation = F.abs(col("waiting") - decay * col("old_waiting"))
        total, error = (
            joined.agg(
                F.sum(expected_visits).alias("total"), F.sum(deviation).alias("error")
            )
            .fillna(0)
            .first()
        )
        if error <= tolerance * total:
            return joined.select("node", (expected_visits / total).alias("score"))


def hop_counts(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the shortest directed path length ``hops`` for reachable pairs of distinct nodes.

    Runs a breadth-first search from all nodes at once. Each pass extends the frontier by one edge and materializes only
    the newly discovered pairs.
    """
    frontier = materialize_iteration(
        edges.select("source", "target").where("source <> target").distinct()
    )
    adjacency = broadcast_if_small(frontier.toDF("via", "target"))
    distances = frontier.withColumn("hops", lit(1))
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        candidates = (
            frontier.toDF("source", "via")
            .join(adjacency, "via")
            .where("source <> target")
        )
        # Aggregating the union of known and candidate pairs takes one shuffle, whereas an anti join would take two.
        pairs = (
            union_batches(distances, candidates)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        frontier = materialize_iteration(pairs.where("hops IS NULL").drop("hops"))
        distances = distances.union(frontier.withColumn("hops", lit(hops)))
    return distances


def _node_type(edges: DataFrame) -> str:
    return edges.schema["source"].dataType.simpleString()


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = (
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return edges.where("source <> target").select(*endpoints).distinct()


def _assign_leaders(edges: DataFrame, seed: int, max_task_edges: int) -> DataFrame:
    """Assign each ``node`` the lowest-hash ``leader`` proposed by any task. ``agreed`` is true if all proposals match."""
    node_type = _node_type(edges)
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("source", "target")
        }
    )
    proposals = ranked.mapInPandas(
        lambda frames: map(_local_components, _rebatch_frames(frames, max_task_edges)),
        f"node {node_type}, leader {node_type}, rank bigint",
    )
    return proposals.groupBy("node").agg(
        min_by("leader", "rank").alias("leader"),
        (F.min("leader") == F.max("leader")).alias("agreed"),
    )


def _rebatch_frames(
    frames: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    """Rebatch a partition into frames of at most ``batch_size`` rows to bound task memory."""
    buffer: list[pd.DataFrame] = []
    for frame in frames:
        buffer.append(frame)
        while sum(map(len, buffer)) > batch_size:
            rows = pd.concat(buffer)
            buffer = [rows[batch_size:]]
            yield rows[:batch_size]
    if buffer:
        yield pd.concat(buffer)


def _index_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and each edge's source and target as indices into that array."""
    indices, nodes = pd.factorize(np.concatenate([edges["source"], edges["target"]]))
    return nodes, indices[: len(edges)], indices[len(edges) :]


def _local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a batch of edges to the lowest-rank node of its component within that batch."""
    nodes, source, target = _index_nodes(edges)
    root = np.arange(len(nodes))
    rank = np.zeros(len(nodes), np.int64)
    rank[source], rank[target] = edges["source_rank"], edges["target_rank"]
    while (root[source] != root[target]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while (root[root] != root).any():
            root = root[root]
    leader_indices = pd.Series(rank).groupby(root).transform("idxmin").to_numpy()
    return pd.DataFrame(
        {"node": nodes, "leader": nodes[leader_indices], "rank": rank[leader_indices]}
    )
