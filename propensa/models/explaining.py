"""Exact Shapley value feature attributions for tree models.

At a split on a feature outside the coalition, a row follows both branches, weighted by the fraction
of baseline rows that took each (Lundberg et al., 2018). One scan counts the baseline rows per leaf,
and a second explains each row within its partition, without a shuffle.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.models import tree_walk
from propensa.models.scoring import broadcast_models, feature_names, with_features
from propensa.models.tree_walk import LeafBox
from propensa.models.trees import Tree, TreeModel
from propensa.settings import Preparation


def explain(
    df: DataFrame,
    baseline: DataFrame,
    model: TreeModel,
    settings: Preparation = Preparation(),
) -> DataFrame:
    """Return one row per input row and model ``feature``, with its ``shapley_value``.

    An input row's Shapley values and the constant ``base_log_odds`` sum to its log-odds.
    """
    features_df = with_features(df, [model], settings)
    names = feature_names(features_df)
    feature_indices = {name: idx for idx, name in enumerate(names)}
    n_features = len(names)
    counts = _count_rows_per_leaf(with_features(baseline, [model], settings), model)
    boxes = [
        box
        for tree, n in zip(model.trees, counts)
        for box in _leaf_boxes(tree, n, feature_indices)
    ]
    base_log_odds = math.fsum(value * bounds[2].prod() for value, _, bounds in boxes)
    # Safe to broadcast: there is one box per leaf, and the model size has already been checked.
    broadcast_boxes = df.sparkSession.sparkContext.broadcast(boxes)

    @F.arrow_udf("array<double>")
    def shapley_values(features: pa.Array) -> pa.Array:
        values = tree_walk.shapley_values(
            broadcast_boxes.value, tree_walk.to_columns(features, n_features)
        )
        offsets = np.arange(len(features) + 1, dtype=np.int32) * n_features
        return pa.ListArray.from_arrays(offsets, values.T.ravel())

    exploded_values = F.posexplode(shapley_values("features")).alias(
        "feature", "shapley_value"
    )
    feature_name = F.lit(names).cast("array<string>")[F.col("feature")]
    shapley_df = features_df.select("*", exploded_values).drop("features")
    return shapley_df.withColumns(
        {"feature": feature_name, "base_log_odds": F.lit(base_log_odds)}
    )


def feature_importance(shapley_df: DataFrame) -> DataFrame:
    """Compute each feature's mean absolute Shapley value from the output of ``explain``."""
    return shapley_df.groupBy("feature").agg(
        F.avg(F.abs("shapley_value")).alias("importance")
    )


def _count_rows_per_leaf(df: DataFrame, model: TreeModel) -> list[np.ndarray]:
    """Count the rows that reach each leaf of each tree, with leaves ordered left to right."""
    n_features = len(feature_names(df))
    forests = broadcast_models(df, [model])
    offsets = np.cumsum([0, *(len(values) for _, values in forests.value[0])])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(offsets[-1], np.int64)
        for batch in batches:
            features = tree_walk.to_columns(batch["features"], n_features)
            for tree, start, end in zip(forests.value[0], offsets, offsets[1:]):
                leaf_idx = np.broadcast_to(
                    tree_walk.leaf_indices(tree, features), len(batch)
                )
                totals[start:end] += np.bincount(leaf_idx, minlength=end - start)
        yield pa.record_batch({"leaf": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = df.select("features").mapInArrow(
        count_partition, "leaf bigint, n bigint"
    )
    leaves, sums = partial_counts.groupBy("leaf").sum("n").toArrow().columns
    counts = np.zeros(offsets[-1], np.int64)
    counts[leaves.to_numpy()] = sums.to_numpy()
    return np.split(counts, offsets[1:-1])


def _leaf_boxes(
    tree: Tree, counts: np.ndarray, feature_indices: Mapping[str, int]
) -> Iterator[LeafBox]:
    leaf_counts = iter(counts.tolist())

    def visit(node_idx: int) -> tuple[int, list[tuple[float, dict]]]:
        """Return a subtree's row count and each leaf's value and per-feature (low, high, fraction)."""
        node = tree[node_idx]
        if node.feature is None:
            return next(leaf_counts), [(node.leaf_value, {})]
        children = [visit(node.if_below), visit(node.if_not_below)]
        n_rows = children[0][0] + children[1][0]
        feature_idx = feature_indices[node.feature]
        for is_right, (n_child_rows, leaves) in enumerate(children):
            for _, bounds in leaves:
                low, high, fraction = bounds.get(
                    feature_idx, (-math.inf, math.nan, 1.0)
                )
                if is_right:
                    low = max(low, node.threshold)
                else:
                    high = np.fmin(high, node.threshold)
                bounds[feature_idx] = (
                    low,
                    high,
                    fraction * (n_child_rows / n_rows if n_rows else 0.5),
                )
        return n_rows, children[0][1] + children[1][1]

    for value, bounds in visit(0)[1]:
        yield value, list(bounds), np.reshape(list(bounds.values()), (-1, 3)).T
