"""Tests comparing ranks, running totals, quantiles and buckets with brute-force results."""

from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from propensa.functions.binning import quantile_probabilities
from propensa.operators import quantiles
from propensa.operators.deciles import with_decile
from propensa.operators.lookup import Lookup, salted_left_join
from propensa.operators.ordering import get_top_n_rows, with_rank, with_running_totals
from propensa.operators.quantiles import DuplicateEdgesError, exact_quantiles
from propensa.operators.ranking import GROUP_QUANTILES
from propensa.session import create_small_dataframe
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(n=600):
    """Return (id, group, value) rows where about half share a group and a third share a value."""
    rng = np.random.default_rng(1)
    groups = rng.choice(np.array(["big", "big", "small", None]), n)
    values = [
        0.5 if i % 3 == 0 else None if i % 17 == 0 else rng.random() for i in range(n)
    ]
    return list(zip(range(n), groups, values))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_ranks_follow_sort_order_without_gaps(spark, by):
    rows = make_skewed_rows()
    df = create_small_dataframe(spark, rows, "id int, g string, x double")
    ranked_df = with_rank(df, [F.desc_nulls_last("x"), "id"], "rank", by)

    expected, group_counts = {}, {}
    for row_id, group, _ in sorted(
        rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0])
    ):
        key = group if by else ""
        expected[row_id] = group_counts[key] = group_counts.get(key, 0) + 1
    assert dict(collect_sorted_rows(ranked_df, "id", "rank")) == expected


def test_ranking_constant_values_avoids_partition_skew(spark):
    df = spark.range(8000).withColumns({"g": F.lit("all"), "x": F.lit(1.0)})
    partition_sizes_df = (
        with_rank(df, ["x", "id"], "rank", ["g"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 2000


def test_ranks_and_lookups_are_not_recomputed_from_source(spark, tmp_path):
    path = str(tmp_path / "input")
    spark.range(50).write.parquet(path)
    df = spark.read.parquet(path)
    ranked_df = with_rank(df, ["id"], "rank")
    max_id_lookup = Lookup(df.agg(F.max("id").alias("top")))
    spark.range(3).write.parquet(path, mode="overwrite")
    assert collect_sorted_rows(max_id_lookup.attach(ranked_df, "top")) == [
        (i, i + 1, 49) for i in range(50)
    ]


def test_running_totals_span_partitions(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS g", "id * 3 AS amount")
    totals_df = with_running_totals(df, ["id"], {"so_far": "amount"}, ["g"])
    for group in (0, 1):
        sums = list(accumulate(3 * i for i in range(group, 200, 2)))
        group_df = totals_df.where(F.col("g") == group)
        assert collect_sorted_rows(group_df, "so_far", "so_far_overall") == [
            (total, sums[-1]) for total in sums
        ]


def test_top_n_rows_per_group(spark):
    df = spark.range(10).selectExpr("id", "id < 9 AS g")
    top_df = get_top_n_rows(df, [F.desc("id")], 2, "place", ["g"])
    assert collect_sorted_rows(top_df, "id", "place") == [(7, 2), (8, 1), (9, 1)]


def assert_quantiles_match_numpy(spark, groups, probabilities):
    rows = [
        (group_id, float(x)) for group_id, values in enumerate(groups) for x in values
    ]
    df = create_small_dataframe(spark, rows, "g int, x double")
    actual = collect_sorted_rows(exact_quantiles(df, "x", probabilities, ["g"]))
    assert [(g, n_rows) for g, n_rows, *_ in actual] == list(
        enumerate(map(len, groups))
    )
    for values, (_, _, edges, n_below) in zip(groups, actual):
        assert edges == pytest.approx(
            np.quantile(values, np.float64(probabilities)), abs=1e-9
        )
        assert n_below == [sum(x < edge for x in values) for edge in edges]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-9, 9), min_size=1, max_size=40), min_size=20, max_size=30
    )
)
def test_quantiles_of_small_groups_with_ties(spark, groups):
    assert_quantiles_match_numpy(spark, groups, GROUP_QUANTILES)


@pytest.mark.parametrize("bracket_error", [quantiles.BRACKET_ERROR, 0.02])
def test_quantiles_are_exact_regardless_of_sketch_error(
    spark, monkeypatch, bracket_error
):
    monkeypatch.setattr(quantiles, "BRACKET_ERROR", bracket_error)
    rng = np.random.default_rng(2)
    groups = [
        rng.lognormal(0, 3, 30_000),
        np.arange(20_001),
        np.arange(7000)[::-1],
        np.where(rng.random(9000) < 0.6, -9999999, rng.random(9000)),
        *(rng.random(n) for n in range(1, 1200, 37)),
    ]
    assert_quantiles_match_numpy(spark, groups, quantile_probabilities(10))


def test_quantiles_tolerate_floating_point_error_in_probabilities(spark):
    assert_quantiles_match_numpy(spark, [np.arange(1000)], np.linspace(0, 1, 11))


def test_deciles_match_pandas_qcut(spark):
    scores = np.random.default_rng(3).random(997).round(2)
    deciles_df = with_decile(
        create_small_dataframe(spark, enumerate(scores), "id int, prob double")
    )
    assert [d for _, d in collect_sorted_rows(deciles_df, "id", "decil")] == list(
        10 - pd.qcut(scores, 10).codes
    )


def test_score_on_edge_is_assigned_to_lower_bucket(spark):
    df = create_small_dataframe(
        spark, [(x,) for x in (1.0, 2.0, 3.0, 4.0, 5.0, np.nan)], "prob double"
    )
    assert [d for _, d in collect_sorted_rows(with_decile(df, n_buckets=2))] == [
        None,
        2,
        2,
        2,
        1,
        1,
    ]


def test_duplicate_edges_raise_only_in_strict_mode(spark):
    df = create_small_dataframe(spark, [(0.5,)] * 10, "prob double")
    assert set(collect_sorted_rows(with_decile(df), "decil")) == {(10,)}
    with pytest.raises(DuplicateEdgesError):
        with_decile(df, strict=True)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 6400, numPartitions=32).select(F.lit(7).alias("k"))
    lookup_df = spark.range(50).selectExpr("id AS k", "-id AS v").hint("merge")
    joined_df = salted_left_join(skewed_df, lookup_df, ["k"])
    partition_sizes = joined_df.groupBy(F.spark_partition_id(), "v").count().collect()
    assert {v for _, v, _ in partition_sizes} == {-7}
    assert sum(n for *_, n in partition_sizes) == 6400
    assert max(n for *_, n in partition_sizes) < 3200


def test_lookup_over_broadcast_limit_is_not_collected(spark, monkeypatch, capsys):
    lookup_df = spark.range(3).selectExpr("id", "repeat('x', 1000) AS header")
    monkeypatch.setattr("propensa.operators.lookup.MAX_BROADCAST_BYTES", 2000)
    monkeypatch.setattr(
        type(lookup_df), "toArrow", lambda _: pytest.fail("The table was collected")
    )
    joined_df = Lookup(lookup_df, ["id"]).attach(spark.range(4), "header")
    joined_df.explain(extended=True)
    assert "strategy=broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == [
        (0, "x" * 1000),
        (1, "x" * 1000),
        (2, "x" * 1000),
        (3, None),
    ]


def test_small_lookup_is_broadcast_without_collecting_to_python(
    spark, monkeypatch, capsys
):
    lookup_df = spark.range(3).selectExpr("id", "-id AS code")
    monkeypatch.setattr(
        type(lookup_df), "toArrow", lambda _: pytest.fail("The table was collected")
    )
    joined_df = Lookup(lookup_df, ["id"]).attach(spark.range(2, 4), "code")
    joined_df.explain(extended=True)
    assert "strategy=broadcast" in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == [(2, -2), (3, None)]
