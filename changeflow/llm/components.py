"""Distributed connected components for graphs of any size and topology.

Two steps alternate, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each task
contracts its edges into stars, then every edge is redirected to the parent of its lower endpoint.
Edges are partitioned by their higher endpoint, so a huge star does not skew all its members into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from changeflow.llm.tasks import prepare_workers
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import salted_join

EDGE_SCHEMA = "node long, lower long"

EDGES_PER_BLOCK = 1 << 20


def connected_components(
    edges_df: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` with the smallest node ID in its component, as `component`, omitting that smallest node.

    Every edge points from a `node` to a `lower` one. Each task contracts about `links_per_block` edges at a time.
    """
    prepare_workers(edges_df.sparkSession)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_edge_blocks(batches, links_per_block):
            yield pa.record_batch(list(contract_to_stars(block)), ["node", "lower"])

    while True:
        stars_df = materialize(
            edges_df.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract, EDGE_SCHEMA)
        )
        if _are_disjoint(stars_df):
            return stars_df.withColumnRenamed("lower", "component")
        parents_df = (
            stars_df.groupBy("node").agg(F.min("lower")).toDF("lower", "parent")
        )
        edges_df = salted_join(stars_df, parents_df, ["lower"], ["node"], "left")
        edges_df = edges_df.select("node", coalesce("parent", "lower").alias("lower"))


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Return edges to each component's smallest node from its other nodes. Edge arrays have shape (2, n)."""
    nodes, endpoints = np.unique(edges[:, edges[0] != edges[1]], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def _iter_edge_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[np.ndarray]:
    """Yield blocks of edges from batches sorted by node, keeping each node's edges in the same block."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["lower"].to_numpy()]]
        )
        while (
            buffer.shape[1] > block_size
            and (end := np.searchsorted(buffer[0], buffer[0, block_size - 1], "right"))
            < buffer.shape[1]
        ):
            yield buffer[:, :end]
            buffer = buffer[:, end:]
    yield buffer


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints_df = stars_df.select(
        posexplode(array("node", "lower")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees_df.filter((col("links") > 1) & (col("side") == 0)).isEmpty()
