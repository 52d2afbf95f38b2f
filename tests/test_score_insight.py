"""Tests for recalibration and explanations against brute-force reference implementations."""

import math
import random
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from propensa.models.explaining import explain, feature_importance
from propensa.models.trees import Node, TreeModel
from propensa.operators.calibration import calibration, recalibrate
from propensa.queries import monitoring, saved_models
from propensa.session import create_small_dataframe
from tests.comparing import collect_sorted_rows


def test_calibration_metrics(spark):
    rows = [(0.5, 1), (1.0, 0), (1.5, 1), (math.nan, 1), (0.3, None)]
    (actual,) = collect_sorted_rows(
        calibration(create_small_dataframe(spark, rows, "prob double, target int"))
    )
    assert actual == pytest.approx(
        (2, 1, 0.75, 0.5, 0.625, (math.log(2) + math.log(1e15)) / 2)
    )


def test_recalibration_pools_adjacent_violators_and_clips_outside_fitted_range(spark):
    rows = [(0.2, 0), (0.4, 1), (0.6, 0), (0.6, 0), (0.6, 1), (0.8, 1), (2.0, 0)]
    history_df = create_small_dataframe(spark, rows, "prob double, target int")
    scores_df = create_small_dataframe(
        spark, enumerate([0.0, 0.3, 0.5, 1.0, math.nan, -1.0]), "i int, prob double"
    )
    actual = [
        prob
        for _, prob in collect_sorted_rows(
            recalibrate(scores_df, history_df), "i", "prob_calibrated"
        )
    ]
    assert actual == pytest.approx([0, 0.25, 0.5, 1, None, None])
    assert set(
        collect_sorted_rows(
            recalibrate(scores_df, history_df.limit(0)), "prob_calibrated"
        )
    ) == {(None,)}


def test_recalibration_matches_isotonic_regression_across_partitions(
    spark, rough_dir, many_partitions
):
    scores_pdf = pq.read_table(f"{rough_dir}/scored_rows.parquet").to_pandas()
    history_pdf = scores_pdf[~scores_pdf.in_train & (scores_pdf.p_codmes < 201912)]
    history_pdf = history_pdf[
        history_pdf.prob.between(0, 1) & history_pdf.target.isin([0, 1])
    ]
    totals_pdf = history_pdf.groupby("prob").target.agg(["sum", "count"])
    sums, counts = (
        np.append(0, totals_pdf[name].cumsum()) for name in ("sum", "count")
    )
    isotonic_curve = [
        ((sums[i:] - sums[:i, None]) / (counts[i:] - counts[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(sums))
    ]
    actual_pdf = monitoring.recalibrate_scores(spark, rough_dir).toArrow().to_pandas()
    assert len(actual_pdf) == (scores_pdf.p_codmes == 201912).sum()
    expected = np.interp(actual_pdf.prob, totals_pdf.index, isotonic_curve)
    assert actual_pdf.prob_calibrated.to_numpy() == pytest.approx(
        expected, abs=1e-12, nan_ok=True
    )


def expected_value(tree, node_index, row, known_features, baseline):
    """Return the tree's expected output given only the row's values for ``known_features``."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    total = 0.0
    for child, is_below in ((node.if_below, True), (node.if_not_below, False)):
        child_baseline = [
            sample
            for sample in baseline
            if (sample[node.feature] < node.threshold) == is_below
        ]
        weight = len(child_baseline) / len(baseline) if baseline else 0.5
        if node.feature in known_features:
            weight = (row[node.feature] < node.threshold) == is_below
        total += weight * expected_value(
            tree, child, row, known_features, child_baseline
        )
    return total


@pytest.mark.parametrize("n_baseline", [0, 25])
def test_explanations_match_brute_force_shapley_values(spark, n_baseline):
    rng = random.Random(1)

    def make_random_tree():
        split_nodes = [
            Node(rng.choice("abc"), rng.random(), 2 * i + 1, 2 * i + 2)
            for i in range(15)
        ]
        return split_nodes + [Node(leaf_value=rng.gauss()) for _ in range(16)]

    def make_features_df(rows):
        indexed_rows = [(i, *row.values()) for i, row in enumerate(rows)]
        return create_small_dataframe(
            spark, indexed_rows, "i int, a double, b double, c double"
        )

    model = TreeModel(
        "xgb",
        tuple("abc"),
        [make_random_tree(), [Node(leaf_value=0.3)], make_random_tree()],
    )
    values = [-math.inf, 0.125, 0.25, 0.5, 0.75, math.inf]
    rows = [{name: rng.choice(values) for name in "abc"} for _ in range(6 + n_baseline)]
    rows, baseline = rows[:6], rows[6:]

    def evaluate_coalition(row, coalition):
        return sum(
            expected_value(tree, 0, row, coalition, baseline) for tree in model.trees
        )

    def compute_shapley_value(row, feature):
        coalitions = [order[: order.index(feature)] for order in permutations("abc")]
        return np.mean(
            [
                evaluate_coalition(row, (*coalition, feature))
                - evaluate_coalition(row, coalition)
                for coalition in coalitions
            ]
        )

    explanations_df = explain(
        make_features_df(rows).coalesce(1), make_features_df(baseline), model
    )
    actual = collect_sorted_rows(
        explanations_df, "i", "feature", "shapley_value", "base_log_odds"
    )
    expected = np.array(
        [
            (compute_shapley_value(row, name), evaluate_coalition(row, ()))
            for row in rows
            for name in "abc"
        ]
    )
    assert np.array([record[2:] for record in actual]) == pytest.approx(
        expected, abs=1e-12
    )
    importance = [
        value for _, value in collect_sorted_rows(feature_importance(explanations_df))
    ]
    assert importance == pytest.approx(
        np.abs(expected[:, 0]).reshape(-1, 3).mean(axis=0)
    )


def test_product_of_odds_factors_and_base_odds_equals_predicted_odds(
    spark, rough_dir, empty_dir
):
    grouped_explanations = saved_models.explain_scores(spark, rough_dir).groupBy(
        "row_id"
    )
    odds_df = grouped_explanations.agg(
        (F.product("odds_factor") * F.max("base_odds")).alias("odds")
    )
    scores_df = saved_models.score_batch(spark, rough_dir).where("p_codmes = 201912")
    expected = {
        row_id: prob / (1 - prob)
        for row_id, prob in collect_sorted_rows(scores_df, "row_id", "prob")
    }
    assert dict(collect_sorted_rows(odds_df)) == pytest.approx(expected, rel=1e-9)
    assert saved_models.explain_scores(spark, empty_dir).collect() == []
