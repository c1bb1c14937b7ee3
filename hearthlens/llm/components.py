"""Distributed connected components using local contraction and pointer jumping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.workspace import materialize

# Approximate number of edges that a task contracts at a time.
CHUNK_EDGES = 2**20

_EDGE_SCHEMA = "node long, parent long"


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite the edges so that each node points directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = nodes[
        local_connected_components(len(nodes), *endpoints.reshape(edges.shape))
    ]
    return pa.record_batch(
        {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
    )


def _edge_endpoints(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns])


def _contract_by_node(edges_df: DataFrame, chunk_links: int) -> DataFrame:
    """Contract edges in chunks that keep each node's outgoing edges together, so that its parents are merged."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(_edge_endpoints(batch))
            if (num_edges := num_edges + len(batch)) >= chunk_links:
                chunk = np.concatenate(buffer, axis=1)
                last_node_start = np.searchsorted(chunk[0], chunk[0, -1])
                buffer = [chunk[:, last_node_start:]]
                num_edges = 0
                yield _contract_to_stars(chunk[:, :last_node_start])
        if buffer:
            yield _contract_to_stars(np.concatenate(buffer, axis=1))

    return (
        edges_df.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, _EDGE_SCHEMA)
    )


def connected_components(
    edges_df: DataFrame, chunk_links: int = CHUNK_EDGES
) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node id in its component. Root nodes are omitted.

    ``edges_df`` must have two non-null id columns. Each batch is contracted before the first shuffle, so a high-degree
    node emits at most one outgoing edge per batch. The number of iterations is logarithmic in the longest path length.
    """
    pending_df = edges_df.mapInArrow(
        lambda batches: (
            _contract_to_stars(_edge_endpoints(batch)) for batch in batches
        ),
        _EDGE_SCHEMA,
    )
    while True:
        forest_df = materialize(_contract_by_node(pending_df, chunk_links))
        parents_df = materialize(
            forest_df.groupBy("node").agg(
                F.min("parent").alias("component_id"), F.max("parent").alias("rival")
            )
        )
        grandparents_df = materialize(
            forest_df.join(
                parents_df.selectExpr("node AS parent", "component_id"),
                "parent",
                "left",
            )
        )
        unconverged_df = grandparents_df.where("component_id IS NOT NULL").select(
            "node"
        )
        if not unconverged_df.union(
            parents_df.where("rival <> component_id").select("node")
        ).count():
            return parents_df.drop("rival")
        pending_df = grandparents_df.selectExpr(
            "node", "coalesce(component_id, parent) AS parent"
        )


def with_component_id(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Add ``component_id`` by left-joining on ``node_col``, defaulting to the node's own id if there is no match."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", node_col))
