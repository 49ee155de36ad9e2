"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from loadcast.execution import materialize
from loadcast.llm.runtime import batch_by_size, ship_package

EDGE_SCHEMA = "node BIGINT, root BIGINT"
EDGES_PER_TASK = 500_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` must have two non-null BIGINT columns. Root nodes have no output row. Each iteration
    compacts the edges within each task, then runs a large-star and a small-star step across tasks
    (Kiveris et al., 2014), so a chain of n nodes converges in about log n iterations. Adjacency
    lists are never collected: each step uses a partial aggregate and a join that Spark can split.
    """
    ship_package(edges.sparkSession)

    def compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batch_by_size(batches, len, links_per_task):
            yield to_star_edges(
                *(column.to_numpy() for column in pa.Table.from_batches(group).columns)
            )

    while True:
        edges = materialize(edges)
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = materialize(
            edges.coalesce(num_partitions)
            .mapInArrow(compact_edges, EDGE_SCHEMA)
            .distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each node, keyed by ``join_key``.

    Materialized because Spark splits a skewed join key only if both sides come from a shuffle.
    """
    return materialize(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(relinked_node.alias("node"), col("smallest").alias("root"))
