"""Tests that approximate queries stay within their error bounds."""

import numpy as np
import pytest

from propensa.operators.accuracy import accuracy, auc_bounds
from propensa.operators.ranking import GROUP_QUANTILES
from propensa.queries import (
    monitoring,
    ranking,
    ranking_sql,
    saved_models,
    saved_models_sql,
)
from propensa.queries.shared_sql import FEATURES
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql

RANK_ERROR = 0.001


def assert_near_quantile(values, edge, p):
    assert np.sum(values < edge) <= (p + RANK_ERROR) * len(values) + 1
    assert np.sum(values <= edge) >= (p - RANK_ERROR) * len(values) - 1


def assert_auc_within_bounds(row, exact_auc):
    if exact_auc is None:
        assert (row.auc, row.auc_low, row.auc_high) == (None, None, None)
    else:
        assert (
            0 <= row.auc_low <= exact_auc <= row.auc_high <= min(1, row.auc_low + 0.004)
        )
        assert row.auc_low <= row.auc <= row.auc_high
        assert row.auc == pytest.approx(exact_auc, abs=0.002)


def test_approx_deciles(spark, medium_dir):
    valid_rows_sql = "FROM scored_rows WHERE isfinite(prob) AND p_codmes IS NOT NULL"
    scores_pdf = run_sql(
        medium_dir, f"SELECT p_codmes, prob {valid_rows_sql}"
    ).to_pandas()
    scores_by_period = {
        str(month): month_pdf.prob
        for month, month_pdf in scores_pdf.groupby("p_codmes")
    }
    scores_by_period["all"] = scores_pdf.prob
    edges = monitoring.approx_quantile_edges(spark, medium_dir).collect()
    assert len(edges) == 9 * len(scores_by_period)
    for period, edge_no, n_rows, edge in edges:
        assert n_rows == len(scores_by_period[period])
        assert_near_quantile(scores_by_period[period], edge, edge_no / 10)


def test_approx_execution_groups(spark, medium_dir):
    approx_df = ranking.approx_execution_groups(spark, medium_dir)
    exact_table = run_sql(medium_dir, ranking_sql.EXECUTION_GROUPS)
    assert_same_table(
        approx_df.drop("grupo_ejec_tlv"), exact_table.drop_columns("grupo_ejec_tlv")
    )
    approx_pdf = approx_df.toArrow().to_pandas()
    assert (approx_pdf.grupo_ejec_tlv.isna() == approx_pdf.puntuacion_tlv.isna()).all()
    for _, month_pdf in (
        approx_pdf.dropna().sort_values("puntuacion_tlv").groupby("p_codmes")
    ):
        assert month_pdf.grupo_ejec_tlv.is_monotonic_decreasing
        for group, p in zip(range(10, 1, -1), GROUP_QUANTILES[1:]):
            edge = month_pdf.puntuacion_tlv[month_pdf.grupo_ejec_tlv >= group].max()
            assert_near_quantile(month_pdf.puntuacion_tlv, edge, p)


def test_auc_bounds_hold_for_past_candidate_models(spark, rough_dir):
    exact_rows = run_sql(rough_dir, saved_models_sql.CANDIDATE_AUCS).to_pylist()
    exact_aucs = {tuple(row.values())[:5]: row["auc"] for row in exact_rows}
    estimates = saved_models.approx_auc(spark, rough_dir).collect()
    assert {row[:5] for row in estimates} == exact_aucs.keys()
    for row in estimates:
        assert_auc_within_bounds(row, exact_aucs[row[:5]])


def test_auc_bounds_hold_across_score_distributions(spark):
    random_df = spark.range(30_000).selectExpr("rand(1) AS u", "rand(2) AS v")
    scores_df = random_df.selectExpr(
        """stack(4, 'narrow', 0.5 + u * 1e-9, 'tied', round(u), 'tail', exp(60 * u),
                 'spike', if(u < 0.7, 0.3, u)) AS (shape, prob)""",
        "int(v < u * u) AS target",
    )
    exact_aucs = dict(
        collect_sorted_rows(accuracy(scores_df, ["shape"]), "shape", "auc")
    )
    for row in auc_bounds(scores_df, ["shape"]).collect():
        assert_auc_within_bounds(row, exact_aucs.pop(row["shape"]))
    assert not exact_aucs


def test_approx_feature_drift_is_exact_for_its_bin_edges(spark, rough_dir):
    customers_pdf = run_sql(rough_dir, "FROM customer_months").to_pandas()
    features_pdf = customers_pdf[list(FEATURES)].astype(float)
    features_pdf = features_pdf.where(np.isfinite(features_pdf), -9999999.0)
    drift_rows = monitoring.approx_feature_drift(spark, rough_dir).collect()
    assert len(drift_rows) == len(FEATURES) * customers_pdf.p_codmes.nunique()
    for row in drift_rows:
        baseline = features_pdf[row.feature][customers_pdf.p_codmes != 201912]
        current = features_pdf[row.feature][customers_pdf.p_codmes == row.p_codmes]
        for edge_no, edge in enumerate(row.edges, start=1):
            assert_near_quantile(baseline, edge, edge_no / 10)
        bins = (
            np.searchsorted(row.edges, sample, "right")
            for sample in (baseline, current)
        )
        p, q = (np.maximum(np.bincount(b, minlength=10) / len(b), 1e-6) for b in bins)
        assert (row.n_rows, row.psi_score) == (
            len(current),
            pytest.approx((q - p) @ np.log(q / p)),
        )


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_approx_customer_reach(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = (
        run_sql(data_dir, ranking_sql.EXACT_REACH).sort_by("up_to_group").to_pylist()
    )
    assert collect_sorted_rows(ranking.approx_customer_reach(spark, data_dir)) == [
        (
            row["up_to_group"],
            row["n_contacts"],
            pytest.approx(row["n_customers"], rel=0.05),
        )
        for row in exact_rows
    ]


@pytest.mark.parametrize(
    "query",
    [
        monitoring.approx_quantile_edges,
        monitoring.approx_feature_drift,
        ranking.approx_execution_groups,
        saved_models.approx_auc,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
