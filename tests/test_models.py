"""Tests for tree model scoring, validation and persistence."""

import math
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.models import comparison, trees
from propensa.models.scoring import score
from propensa.models.trees import InvalidModelError, Node, TreeModel
from propensa.operators.accuracy import accuracy
from propensa.operators.preparation import assemble_features
from propensa.operators.splits import with_folds
from propensa.queries import saved_models_sql
from propensa.queries.inputs import customers
from propensa.session import create_small_dataframe
from propensa.sources.model_store import ModelStore, load_model, read_metadata
from propensa.sources.tables import read_table
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql

STUMP = [Node("x", 1.0, 1, 2), Node(leaf_value=-1.0), Node(leaf_value=2.0)]
MODEL = TreeModel("xgb", ("x",), [STUMP, [Node(leaf_value=0.5)]])


def get_leaf_values(tree):
    return [node.leaf_value for node in tree if node.feature is None]


def test_only_values_strictly_below_threshold_go_left(spark):
    values = [0.9999, 0.99996, 1.0, None, math.nan, math.inf]
    df = create_small_dataframe(spark, enumerate(values), "i int, x double")
    low, high = (pytest.approx(1 / (1 + math.exp(-margin))) for margin in (-0.5, 2.5))
    actual = [prob for _, prob in collect_sorted_rows(score(df, MODEL), "i", "prob")]
    assert actual == [low, high, high, low, low, high]


def test_scores_tree_with_hundreds_of_leaves(spark):
    def make_split_node(index):
        depth = (index + 1).bit_length() - 1
        threshold = (2 * (index + 1 - 2**depth) + 1) * 2 ** (8 - depth)
        return Node("x", float(threshold), 2 * index + 1, 2 * index + 2)

    tree = [
        *map(make_split_node, range(511)),
        *(Node(leaf_value=i / 512) for i in range(512)),
    ]
    scored_df = score(spark.range(512).toDF("x"), replace(MODEL, trees=[tree]))
    assert collect_sorted_rows(scored_df) == [
        (x, pytest.approx(1 / (1 + math.exp(-x / 512)))) for x in range(512)
    ]


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [Node()],
        [Node(leaf_value=math.nan)],
        [Node("x", 1.0, 1, 9), Node(leaf_value=0.0)],
        [Node("x", 1.0, 1, None), Node(leaf_value=0.0)],
        [Node("x", 1.0, 1, 0), Node(leaf_value=0.0)],
        [Node("x", None, 1, 1), Node(leaf_value=0.0)],
        [Node("unheard_of", 1.0, 1, 1), Node(leaf_value=0.0)],
    ],
)
def test_malformed_tree_is_rejected(spark, tree):
    with pytest.raises(InvalidModelError):
        score(spark.range(1).toDF("x"), replace(MODEL, trees=[STUMP, tree]))


def test_missing_numeric_feature_raises_with_feature_name(spark):
    with pytest.raises(InvalidModelError, match="model: x"):
        score(create_small_dataframe(spark, [("text",)], "x string"), MODEL)


def test_models_over_node_limit_are_batched_or_rejected(spark, small_dir, monkeypatch):
    trees_df = read_table(spark, small_dir, "model_trees")
    node_counts = [
        n
        for _, n in trees_df.groupBy("model_dir").agg(F.sum(F.size("nodes"))).collect()
    ]
    monkeypatch.setattr(trees, "MAX_NODES", max(node_counts))
    assert len(list(trees.iter_model_batches(trees_df))) > 1
    metrics_df = comparison.monthly_accuracy(customers(spark, small_dir), trees_df)
    assert_same_table(
        metrics_df, run_sql(small_dir, saved_models_sql.MONTHLY_MODEL_ACCURACY)
    )
    with pytest.raises(InvalidModelError, match="nodes"):
        trees.load_latest_models(trees_df, len(node_counts))


def test_model_store_round_trips_models_and_retains_earlier_versions(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    saved_at = datetime(2020, 1, 1, 12)
    assert store.newest() is None and store.trees().isEmpty()
    model = replace(MODEL, features=("unused", "x"))
    same_timestamp_dirs = [
        store.save(model.first(1), saved_at, {}, {}, {}) for _ in range(2)
    ]
    metadata_args = ({"auc_test": 0.8}, {"max_depth": 1}, {"seed": 4})
    latest_dir = store.save(model, saved_at.replace(hour=13), *metadata_args)
    incomplete_dir = store.save(model, saved_at.replace(hour=14), {}, {}, {})
    Path(incomplete_dir, "xgb_metadata.json").unlink()

    assert sorted(store.folders()) == sorted([*same_timestamp_dirs, latest_dir])
    assert store.newest() == replace(model, name=Path(latest_dir).name)
    assert store.trees().count() == 4
    metadata = read_metadata(spark, latest_dir)
    assert metadata["timestamp"] == "2020-01-01 13:00:00"
    assert metadata["all_hyperparameters"] == {"max_depth": 1, "seed": 4}
    assert metadata["library_versions"]["spark"] == spark.version
    with pytest.raises(FileNotFoundError):
        load_model(spark, incomplete_dir)
