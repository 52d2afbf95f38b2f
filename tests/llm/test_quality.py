"""Test text statistics against a pure-Python reference and robust estimates against NumPy."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.llm import quality, queries, robust
from propensa.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def run_quality_checks(spark, rows):
    documents_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("point", "row", "kept", "verdict")}
    )
    return quality.evaluate_quality(quality.with_statistics(documents_df)).collect()


def test_statistics_match_reference_on_edge_cases(spark):
    ngram = "a b c d e f g h"
    texts = ["x " * 8, "x " * 9, f"{ngram} 1 {ngram} 2 3 {ngram}"]
    texts += ["a\n\n\na\r\na\n \n ", "<b>#$</b>"]
    rows = EDGE_CASE_ROWS + list(enumerate(texts)) + [(50, generate_text(900) * 3)]
    stats_df = quality.with_statistics(table(spark, rows, "n_words", "result")).select(
        "text", *COUNT_COLUMNS
    )
    assert Counter(map(tuple, stats_df.collect())) == Counter(
        (t, *compute_expected_statistics(t)) for _, t in rows
    )


def test_quality_query_matches_reference_counts_and_labels(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    documents_df = queries.read_corpus_table(spark, medium_dir).join(
        labels_df, "doc_id", "left"
    )
    result = (
        queries.quality_filter_results(spark, medium_dir)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert len(result) == documents_df.count()
    for row in result:
        assert tuple(
            row[name] for name in COUNT_COLUMNS
        ) == compute_expected_statistics(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 10 * row.n_repeat_words > 3 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean(
            [row.kept for row in result if row.quality == 1 and not row.base_failed]
        )
        > 0.99
    )
    assert np.mean([row.kept for row in result if row.quality == 0]) < 0.1


def test_mcd_reaches_c_step_fixed_point_and_excludes_outliers(spark):
    rng = np.random.default_rng(0)
    points = rng.multivariate_normal(
        [5, -9, 0], [[90, 50, 0], [50, 60, 0], [0, 0, 0]], 2000
    )
    points[:600] = rng.normal([60, -60, 0], [3, 3, 0], (600, 3))
    df = create_small_dataframe(
        spark, [(7, p) for p in points.tolist()], "group long, point array<double>"
    )
    (fit,) = robust.fit_mcd(df, 3, support=0.6).collect()

    centered = points - fit.center
    inliers = np.argsort(np.einsum("ij,jk,ik->i", centered, fit.precision, centered))[
        :1200
    ]
    consistency_factor = 0.6 / robust.chi_square_cdf(
        robust.chi_square_quantile(0.6, 3), 5
    )
    covariance = consistency_factor * np.cov(points[inliers].T, bias=True) + np.eye(3)
    assert fit.n_points == 2000 and inliers.min() >= 600
    assert fit.center == pytest.approx(points[inliers].mean(axis=0), abs=0.2)
    assert np.linalg.inv(fit.precision) == pytest.approx(covariance, rel=0.03, abs=1e-6)
    assert fit.log_det == pytest.approx(np.linalg.slogdet(covariance)[1], abs=0.02)


def test_mcd_preserves_small_covariance_and_regularizes_only_degenerate_directions(
    spark,
):
    samples = np.random.default_rng(0).multivariate_normal(
        [0, 0], [[0.2, 0.18], [0.18, 0.2]], 2000
    )
    rows = [(7, [x, y, 0.0, x + y]) for x, y in samples.tolist()]
    df = create_small_dataframe(spark, rows, "group long, point array<double>")
    (fit,) = robust.fit_mcd(df, 4, support=0.6).collect()

    on_major_axis = [0.7, 0.7, 0, 1.4]
    on_minor_axis = [0.7, -0.7, 0, 0]
    outlier = [3, 0, 0, 3]
    centered = (
        np.array([on_major_axis, on_minor_axis, outlier, [0, 0, 2, 0], [0, 0, 0, 2]])
        - fit.center
    )
    squared_distances = np.einsum("ij,jk,ik->i", centered, fit.precision, centered)
    is_inlier = squared_distances <= robust.chi_square_quantile(0.9999, 4)
    assert is_inlier.tolist() == [True, False, False, True, True]


def test_chi_square_quantiles_match_published_values():
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert robust.chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_quality_is_evaluated_per_group(spark):
    def make_price_list(seed):
        return generate_text(150, seed).replace(" ", " | ")

    rows = [(i, generate_text(100 + i, i), "en", None) for i in range(100)]
    rows += [(100 + i, make_price_list(i), "en", "shop") for i in range(45)]
    rows += [(200, make_price_list(99), "en", None)] * 150 + [
        (201, generate_text(200).upper(), "en", None)
    ]
    rows += [
        (202, make_price_list(98), None, "new"),
        (203, None, None, None),
        (204, "", "en", "shop"),
    ]
    rows += [
        (None, generate_text(80), None, "new"),
        (300, generate_text(20_000), "en", "tiny"),
    ]
    result = run_quality_checks(spark, rows)
    assert len(result) == len(rows)
    assert {(r.point, r.row, r.verdict) for r in result} == {("mine",) * 3}
    assert {row.doc_id for row in result if not row.kept} == {200, 201, 202, 203, 204}


def test_small_and_empty_tables_use_only_fixed_rules(spark):
    result = run_quality_checks(
        spark, [(1, generate_text(50).upper(), "en", "a"), (2, "too short", "en", "a")]
    )
    assert [(row.kept, row.distance) for row in sorted(result)] == [
        (True, None),
        (False, None),
    ]
    assert run_quality_checks(spark, []) == []
