"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task computes the components of its local edges and proposes the node with the smallest hash
as each component's leader. Each node is merged into its lowest-hash candidate leader, and the resulting self-loops are
dropped. The graph shrinks by at least a constant factor per iteration regardless of topology, so even a long chain
converges in O(log n) iterations. Proposals are aggregated with `min`, so the edges of a high-degree node are never
collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.grouping import with_totals
from reelwire.scratch import materialize, make_iteration_materializer

# Larger partitions allow more local contraction, so the graph is coalesced into fewer partitions as it shrinks.
EDGES_PER_TASK = 500_000
_BATCHES_PER_CHUNK = 50


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with `component`, the smallest node ID in its connected component.

    Nodes without an edge to another node are omitted.
    """
    leader_mappings = []
    materialize_iteration = make_iteration_materializer()
    remaining_df = materialize_iteration(_deduplicate_edges(edges_df))
    while n_edges := remaining_df.count():
        leaders_df = materialize(
            _select_leaders(
                remaining_df.coalesce(n_edges // EDGES_PER_TASK + 1),
                seed=len(leader_mappings),
            )
        )
        leader_mappings.append(leaders_df)
        remaining_df = materialize_iteration(
            _deduplicate_edges(
                _replace_with_leaders(
                    _replace_with_leaders(remaining_df, "a", leaders_df),
                    "b",
                    leaders_df,
                )
            )
        )
    if not leader_mappings:
        return remaining_df.toDF("node", "component")

    # Compose the mappings in reverse order, so every join except the last is between contracted graphs.
    roots_df = leader_mappings.pop()
    while leader_mappings:
        roots_df = _replace_with_leaders(leader_mappings.pop(), "leader", roots_df)
    return with_totals(
        materialize(roots_df), ["leader"], F.min("node").alias("component")
    ).select("node", "component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    node_type = dict(edges_df.dtypes)["a"]
    ranked_df = edges_df.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    proposals_df = ranked_df.mapInArrow(
        _propose, f"node {node_type}, leader {node_type}, rank BIGINT"
    )
    return proposals_df.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader")
    )


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.zeros(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate(
            [batch[column] for column in ("rank_a", "rank_b") for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        leaders = rank_order[
            local_connected_components(
                *np.split(np.argsort(rank_order)[node_indices], 2), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "leader": nodes.take(leaders),
                "rank": ranks[leaders],
            }
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 of an in-memory graph with the smallest node ID in their component."""
    labels = np.arange(n_nodes)
    while np.any(labels[src] != labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while np.any(labels != labels[labels]):
            labels = labels[labels]
    return labels


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders_df: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    mapping_df = leaders_df.select(
        F.col("node").alias(node_col), F.col("leader").alias("_moved")
    )
    return (
        df.join(mapping_df, node_col, "left")
        .withColumn(node_col, F.coalesce("_moved", node_col))
        .drop("_moved")
    )
