"""Connected components of a graph too large for the driver or a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.arrays import iter_block_slices
from propensa.session import materialize

_EDGES_PER_BLOCK = 1 << 20


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each ``adjacency`` row has a ``node`` (bigint) and a possibly partial ``neighbours`` array. Each
    task first reduces its edges to a spanning forest. Then large-star and small-star steps (Kiveris
    et al., 2014) alternate until the graph is a star forest; neither step increases the edge count.
    """
    forest = adjacency.select("node", "neighbours").mapInArrow(
        _build_spanning_forest, "node long, root long"
    )
    edges = materialize(forest.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch["neighbours"], _EDGES_PER_BLOCK):
            neighbours = batch["neighbours"][block]
            sources = np.repeat(
                batch["node"][block].to_numpy(), neighbours.value_lengths().to_numpy()
            )
            nodes, endpoints = np.unique(
                [sources, neighbours.flatten().to_numpy()], return_inverse=True
            )
            parents = np.arange(len(nodes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(parents, grandparents := parents[parents]):
                    parents = grandparents
                endpoints = parents[endpoints]
            is_non_root = nodes[parents] != nodes
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[parents[is_non_root]]}
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter("points = 1 AND n > 1").count() == 0
