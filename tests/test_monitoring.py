"""Tests for drift and accuracy metrics, mostly on inputs small enough to verify by hand."""

import json
import math

import numpy as np
import pytest

from propensa.functions.metrics import psi_flag
from propensa.operators.accuracy import accuracy, accuracy_of_ranges, score_range
from propensa.operators.contest import with_champion
from propensa.operators.deciles import recall_by_decile
from propensa.operators.drift import compute_baseline, drift
from propensa.plans.monitor import monitor
from propensa.session import create_small_dataframe
from propensa.sources.monitoring_files import (
    read_monitoring,
    read_recall_report,
    write_monitoring,
)
from tests.comparing import collect_sorted_rows


def make_predictions_df(spark, scores, labels=None):
    rows = zip(map(float, scores), labels or [None] * len(scores))
    return create_small_dataframe(spark, rows, "prob double, target int")


@pytest.mark.parametrize(
    ("validation", "psi", "flag"),
    [
        ([1, 2, 3, 4, 5], 0.0, "OK"),
        ([1, 3, 3, 4, math.nan], 0.103972, "WARN"),
        ([3, 4], 5.364005, "ALERT"),
        ([], None, None),
    ],
)
def test_psi_assigns_edge_value_to_upper_bin(spark, validation, psi, flag):
    baseline = compute_baseline(make_predictions_df(spark, [1, 2, 3, 4, 5]), n_bins=2)
    result = drift(make_predictions_df(spark, validation), baseline, n_bins=2).first()
    assert (result.psi_score, result.psi_flag) == (pytest.approx(psi, abs=1e-6), flag)


def test_psi_at_threshold_gets_higher_severity_flag(spark):
    df = create_small_dataframe(spark, [(0.0999,), (0.10,), (0.25,)], "psi double")
    flags = [flag for _, flag in collect_sorted_rows(df.select("psi", psi_flag("psi")))]
    assert flags == ["OK", "WARN", "ALERT"]


def test_auc_counts_tied_pair_as_half(spark):
    result = accuracy(
        make_predictions_df(spark, [0.1, 0.4, 0.4, 0.8, math.nan], [0, 0, 1, 1, 1])
    ).first()
    assert tuple(result) == (4, 2, 0.875, 0.5)


def test_auc_is_null_for_single_class(spark):
    assert tuple(accuracy(make_predictions_df(spark, [0.1, 0.9], [0, 0])).first()) == (
        2,
        0,
        None,
        0.0,
    )


@pytest.mark.usefixtures("many_partitions")
def test_auc_matches_brute_force_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    scores = rng.random(500).round(2)
    labels = (rng.random(500) < scores).astype(int)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    auc = accuracy(make_predictions_df(spark, scores, labels.tolist())).first().auc
    assert auc == pytest.approx((np.sign(margins).mean() + 1) / 2, abs=1e-14)


def test_pair_counts_do_not_overflow_on_trillions_of_rows(spark):
    n = 10**12
    ranges_df = create_small_dataframe(
        spark,
        [(0, n, 3 * n, 3 * n * n), (1, 3 * n, n, 3 * n * n)],
        "range_no int, positives bigint, negatives bigint, half_wins decimal(38, 0)",
    )
    assert accuracy_of_ranges(ranges_df, []).first().auc == pytest.approx(0.75)


def test_cumulative_recall_is_computed_in_both_directions(spark):
    ranks = range(1, 21)
    labels = [int(i in (1, 17, 19, 20)) for i in ranks]
    rows = collect_sorted_rows(
        recall_by_decile(make_predictions_df(spark, [i / 20 for i in ranks], labels))
    )
    assert rows[:2] == [(1, 2, 1.0, 0.5), (2, 1, 0.5, 0.75)]
    assert rows[2:] == [*((d, 0, 0.25, 0.75) for d in range(3, 10)), (10, 1, 0.25, 1.0)]


def test_recall_is_zero_for_all_deciles_without_positives(spark):
    recall_df = recall_by_decile(make_predictions_df(spark, [0.1, 0.2], [0, 0]))
    assert collect_sorted_rows(recall_df) == [
        (decile, 0, 0.0, 0.0) for decile in range(1, 11)
    ]


def test_champion_is_best_eligible_candidate_with_ties_broken_by_family(spark):
    candidates_df = create_small_dataframe(
        spark,
        [
            ("xgb", 0.78, False),
            ("catb", 0.77, True),
            ("lgbm", 0.77, True),
            ("ada", 0.77, True),
        ],
        "ml_name string, auc_test double, eligible boolean",
    )
    assert collect_sorted_rows(
        with_champion(candidates_df).filter("is_champion"), "ml_name"
    ) == [("lgbm",)]


def test_alert_report_is_written_and_overwritten_on_rerun(spark, tmp_path):
    output_dir = str(tmp_path)
    train_df = make_predictions_df(spark, [0.1, 0.9], [0, 1])
    write_monitoring(
        spark, monitor(train_df, make_predictions_df(spark, [0.95], [1])), output_dir
    )
    assert collect_sorted_rows(
        read_monitoring(spark, output_dir), "psi_flag", "auc"
    ) == [("ALERT", None)]

    write_monitoring(spark, monitor(train_df, train_df), output_dir)
    assert json.loads((tmp_path / "monitoring.json").read_text()) == {
        "psi_score": 0.0,
        "psi_flag": "OK",
        "model_metrics_val": {"auc": 1.0, "recall_at_0.5": 1.0},
    }
    recall_csv = (tmp_path / "recall_by_decile.csv").read_text()
    assert recall_csv == "decil,recall_acumulado\n10,0.0\n1,1.0\n"
    assert collect_sorted_rows(read_recall_report(spark, output_dir)) == [
        (1, 1.0),
        (10, 0.0),
    ]
    full_csv = (tmp_path / "recall_by_decile_full.csv").read_text()
    assert (
        full_csv
        == "decil,n_positive,recall_acumulado,recall_top_down\n10,0,0.0,1.0\n1,1,1.0,1.0\n"
    )


@pytest.mark.parametrize("low", [0.3, -0.5, 0.0])
def test_psi_is_zero_for_identical_data_with_adjacent_doubles(spark, low):
    scores_df = make_predictions_df(spark, [low] * 90 + [math.nextafter(low, 1)] * 10)
    assert drift(scores_df, compute_baseline(scores_df)).first().psi_score == 0


def test_missing_and_corrupt_reports_read_as_empty(spark, tmp_path):
    assert read_monitoring(spark, str(tmp_path)).collect() == []
    assert read_recall_report(spark, str(tmp_path)).collect() == []
    # The JSON is intentionally truncated.
    (tmp_path / "monitoring.json").write_text('{\n  "psi_score": 0.1,\n  "psi_fl')
    assert read_monitoring(spark, str(tmp_path)).collect() == []


def test_auc_is_exact_for_scores_of_any_magnitude(spark):
    edges = [-1e308, -3.0, -1e-300, 0.0, 1e-300, 0.5, 1.0, 7.0, 1e308]
    neighbours = [
        math.nextafter(x, direction)
        for x in edges
        for direction in (-math.inf, math.inf)
    ]
    scores = [-0.0, *edges, *neighbours]
    labels = [i % 3 % 2 for i in range(2 * len(scores))]
    class_scores = [
        [x for x, label in zip(scores * 2, labels) if label == target]
        for target in (0, 1)
    ]
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for neg in class_scores[0]
        for pos in class_scores[1]
    ]
    auc = accuracy(make_predictions_df(spark, scores * 2, labels)).first().auc
    assert auc == pytest.approx(sum(concordance) / len(concordance), abs=1e-15)


@pytest.mark.parametrize("center", [-20, 0, 20])
def test_score_ranges_avoid_skew_for_scores_near_0_or_1(spark, center):
    scores_df = spark.range(50_000).selectExpr(
        f"1 / (1 + exp(randn(1) - ({center}))) AS prob"
    )
    counts_df = scores_df.groupBy(score_range(scores_df.prob)).count()
    assert counts_df.agg({"count": "max"}).first()[0] < 50
