"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.operators.series import get_chunk_size
from quakelight.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``root``, the smallest node ID in its component.

    Each task finds the local components of a bounded range partition of the edges. Local components that share a node
    form a smaller graph, which is solved recursively. Few passes are needed when adjacent nodes have close IDs.
    """
    num_edges = edges.count()
    num_partitions = max(
        1, math.ceil(num_edges / get_chunk_size(edges.sparkSession, num_edges))
    )
    partitioned_df = edges.select("a", "b").repartitionByRange(num_partitions, "a", "b")
    local_components_df = materialize(
        partitioned_df.mapInArrow(_find_local_components, "node bigint, root bigint")
    )
    if num_partitions == 1:
        return local_components_df
    min_roots_df = aggregate_by(local_components_df, ["node"], root="min(root)")
    root_edges_df = local_components_df.selectExpr("node", "root AS b").join(
        min_roots_df.selectExpr("node", "root AS a"), "node"
    )
    merged_df = connected_components(
        materialize(root_edges_df.where("a != b").select("a", "b").distinct())
    )
    return replace_with_root(min_roots_df, "root", merged_df)


def replace_with_root(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its component root; an isolated node is its own root."""
    roots_df = components.selectExpr(f"node AS {column}", "root AS _root")
    return with_columns(
        df.join(roots_df, column, "left"), **{column: f"coalesce(_root, {column})"}
    ).drop("_root")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)`` by the edges (``src``, ``dst``)."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[find_component_roots(len(nodes), *edges.reshape(2, -1))],
        }
    )
