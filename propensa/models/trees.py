"""A library-independent representation of boosted-tree models.

As a table, a model has one row per tree: ``tree_id`` in boosting order, ``model_dir``, ``ml_name``
and the array ``nodes``, whose first element is the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.models.tree_walk import Branch, CompiledTree, optimize_tree_layout
from propensa.session import create_small_dataframe
from propensa.sources.tables import SCHEMAS

# Maximum number of nodes loaded and broadcast at once, which take about 150 MB per task. The
# largest model that the default search can produce, 2,000 full trees of depth 8, has one million.
MAX_NODES = 2_500_000
MAX_DEPTH = 256


class InvalidModelError(ValueError):
    """Raised when a model cannot be used for scoring."""


class Node(NamedTuple):
    """A leaf, or a split that routes values strictly below ``threshold`` to ``if_below``."""

    feature: str | None = None
    threshold: float | None = None
    if_below: int | None = None
    if_not_below: int | None = None
    leaf_value: float | None = None


Tree = Sequence[Node]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose leaf values sum to the log-odds of a purchase."""

    family: str
    features: tuple[str, ...]
    trees: Sequence[Tree]
    name: str = ""

    def first(self, n_trees: int) -> TreeModel:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])


def compile_tree(tree: Tree, feature_indices: Mapping[str, int]) -> CompiledTree:
    """Compile a tree for traversal on executors, resolving features through ``feature_indices``.

    Raises ``InvalidModelError`` unless every path from the root ends in a valid leaf.
    """
    leaf_values: list[float] = []

    def compile_node(node_idx: int | None, depth: int) -> Branch:
        if depth > MAX_DEPTH:
            raise InvalidModelError(
                f"A tree leads in a circle or is over {MAX_DEPTH} levels deep"
            )
        node = _get_validated_node(tree, node_idx)
        if node.feature is None:
            leaf_values.append(node.leaf_value)
            check_size(len(leaf_values))
            return len(leaf_values) - 1
        if node.feature not in feature_indices:
            raise InvalidModelError(f"A tree tests the unknown feature {node.feature}")
        left = compile_node(node.if_below, depth + 1)
        right = compile_node(node.if_not_below, depth + 1)
        return feature_indices[node.feature], node.threshold, left, right

    root = compile_node(0, 0)
    return optimize_tree_layout(root, len(leaf_values)), np.array(
        leaf_values, dtype=float
    )


def to_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Convert the model to a DataFrame with one row per tree."""
    rows = [
        (i, model.name, model.family, list(t))
        for i, t in enumerate(model.trees, start=1)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["model_trees"])


def load_latest_models(trees: DataFrame, n: int = 1) -> list[TreeModel]:
    """Load up to ``n`` models from the ``trees`` table, in descending ``model_dir`` order."""
    node_counts = dict(_count_nodes_per_model(trees).take(n))
    check_size(sum(node_counts.values()))
    return _load_models(trees, list(node_counts))


def iter_model_batches(trees: DataFrame) -> Iterator[list[TreeModel]]:
    """Yield all models in the ``trees`` table, in batches small enough to broadcast."""
    batch: dict[str, int] = {}
    for name, n_nodes in _count_nodes_per_model(trees).collect():
        check_size(n_nodes)
        if sum(batch.values()) + n_nodes > MAX_NODES:
            yield _load_models(trees, list(batch))
            batch = {}
        batch[name] = n_nodes
    if batch:
        yield _load_models(trees, list(batch))


def check_size(n_nodes: int) -> None:
    """Raise ``InvalidModelError`` if ``n_nodes`` exceeds ``MAX_NODES``."""
    if n_nodes > MAX_NODES:
        raise InvalidModelError(
            f"{n_nodes:,} nodes are more than the {MAX_NODES:,} allowed"
        )


def _count_nodes_per_model(trees: DataFrame) -> DataFrame:
    return (
        trees.groupBy("model_dir")
        .agg(F.sum(F.size("nodes")))
        .orderBy(F.desc("model_dir"))
    )


def _load_models(trees: DataFrame, names: list[str]) -> list[TreeModel]:
    rows = trees.filter(F.col("model_dir").isin(names)).collect()
    rows.sort(key=itemgetter("model_dir", "tree_id"))
    models = {}
    for name, group in groupby(rows, key=itemgetter("model_dir")):
        model_rows = list(group)
        forest = [[Node(*(node or ())) for node in row["nodes"]] for row in model_rows]
        features = {node.feature for tree in forest for node in tree} - {None}
        models[name] = TreeModel(
            model_rows[0]["ml_name"], tuple(sorted(features)), forest, name
        )
    return [models[name] for name in names]


def _get_validated_node(tree: Tree, node_idx: int | None) -> Node:
    if node_idx is None or not 0 <= node_idx < len(tree):
        raise InvalidModelError(f"A tree has no node at position {node_idx}")
    node = tree[node_idx]
    if node.feature is None:
        if node.leaf_value is None or not math.isfinite(node.leaf_value):
            raise InvalidModelError(
                f"The leaf at position {node_idx} has no finite value"
            )
    elif node.threshold is None or math.isnan(node.threshold):
        raise InvalidModelError(f"The test at position {node_idx} has no threshold")
    return node
