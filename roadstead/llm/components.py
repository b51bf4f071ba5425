"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.llm.tasks import Columns, map_batches
from roadstead.runtime import materialize, materialize_with_size

EDGE_SCHEMA = "node long, root long"

_EDGE_BATCH_SIZE = 500_000


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce edges to a spanning forest that links each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the minimum node in its component.

    The minimum node has no row of its own. Large-star and small-star steps alternate, as in Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so even long chains converge in
    few iterations. The neighbors of a high-degree node are never collected: minima are aggregated
    map-side and materialized, so adaptive query execution can split skewed partitions when they
    are joined back.
    """
    while True:
        edges = materialize(
            map_batches(
                edges.distinct(), _compress_paths, EDGE_SCHEMA, _EDGE_BATCH_SIZE
            )
        )
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (center, neighbor)"
        )
        node_stats = summarize(
            symmetric_edges, ["center"], least="min(neighbor)", degree="count(*)"
        )
        unconverged, size = materialize_with_size(
            node_stats.filter("least < center AND degree > 1")
        )
        if not size:
            return edges

        large_star = edges.join(
            unconverged.selectExpr("center AS root", "least"), "root", "left"
        )
        large_star = with_columns(large_star, root="coalesce(least, root)").drop(
            "least"
        )
        small_star = large_star.join(
            materialize(summarize(large_star, ["node"], least="min(root)")), "node"
        )
        edges = small_star.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )


def _compress_paths(edges: pa.RecordBatch) -> Columns:
    return spanning_stars(edges["node"].to_numpy(), edges["root"].to_numpy())
