"""Distributed connected components for graphs too large for a single task.

Each task contracts its local edges into stars. Between contractions, a large-star and a small-star step
(Kiveris et al., 2014) move every node towards the minimum node of its component. These steps use
aggregations and joins, so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import choose_partition_count
from curbsignal.operators.joins import join_with_lookup
from curbsignal.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, links_per_task: int = 2**20) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the minimum node of its component.

    ``edges`` has the same two columns. Edges are undirected and may contain duplicates.
    """
    edges = materialize(edges, "links")
    while True:
        n_tasks = choose_partition_count(
            edges.sparkSession,
            edges.count(),
            max(1, links_per_task // 8),
            links_per_task,
        )
        contracted = edges.coalesce(n_tasks).mapInArrow(
            partial(_contract_batches, links_per_task), EDGE_SCHEMA
        )
        edges = materialize(contracted, "stars")
        if _are_disjoint_stars(edges):
            return edges
        edges = materialize(_small_star(_large_star(edges)), "links")


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract edges into stars, with one edge from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    non_root = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[non_root], "root": nodes[parents[non_root]]})


def _contract_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        while buffer.shape[1] > limit:
            yield contract_edges(*buffer[:, :limit])
            buffer = buffer[:, limit:]
    yield contract_edges(*buffer)


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points = 1 and degree > 1").count() == 0


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = join_with_lookup(edges, _min_root_per_node(edges, "root"), ["root"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the minimum of those roots."""
    joined = join_with_lookup(
        edges, _min_root_per_node(edges, "node"), ["node"], "inner"
    )
    rewired = joined.select(
        F.explode(F.array("node", "root")).alias("node"),
        F.col("smallest").alias("root"),
    )
    return rewired.filter("node != root").distinct()
