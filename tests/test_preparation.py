"""Tests for data cleaning, column roles and dataset splits."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from propensa.operators import splits
from propensa.operators.preparation import align_columns, clean
from propensa.operators.profiling import find_sparse_columns
from propensa.operators.validation import InputError, find_invalid_rows
from propensa.plans.intake import validate_input
from propensa.queries import preparation, preparation_sql
from propensa.queries.inputs import customers
from propensa.session import create_small_dataframe
from propensa.settings import Preparation
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql


@pytest.mark.parametrize("folder", ["rough_dir", "empty_dir"])
def test_prepared_dataset_matches_sql_and_split_ratio(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prepared_df = preparation.prepare_dataset(spark, data_dir)
    expected = run_sql(data_dir, preparation_sql.PREPARED_VALUES)
    assert_same_table(prepared_df.drop("split_name"), expected)
    split_sizes = Counter(
        name for (name,) in collect_sorted_rows(prepared_df, "split_name")
    )
    assert split_sizes["test"] == math.ceil(
        3 * (split_sizes["test"] + split_sizes["train"]) / 10
    )


def test_column_with_exactly_eighty_percent_missing_is_not_sparse(spark):
    rows = [
        (math.nan if i < 8 else 1.0, "None" if i < 9 else "none") for i in range(10)
    ]
    assert find_sparse_columns(
        create_small_dataframe(spark, rows, "`a.b` double, text string")
    ) == ["text"]


def test_clean_downcasts_features_and_only_rounds_business_columns(spark):
    df = create_small_dataframe(
        spark,
        [(16777217, 499978.59, True, None, 0.00004, None, True)],
        "a bigint, b double, c boolean, d int, prob_value double, monto double, bought boolean",
    )
    cleaned_df = clean(df, Preparation(label="bought"))
    assert collect_sorted_rows(cleaned_df) == [
        (16777216.0, 499978.5938, 1.0, -9999999.0, 0.0, None, 1)
    ]


def test_align_columns_preserves_nulls_and_train_column_order(spark):
    train_df = create_small_dataframe(spark, [(None, 2.0)], "a int, b double")
    test_df = create_small_dataframe(spark, [(4.0, None)], "c double, b double")
    train_df, test_df = align_columns(train_df, test_df)
    assert (
        train_df.dtypes
        == test_df.dtypes
        == [("a", "int"), ("b", "double"), ("c", "double")]
    )
    assert (collect_sorted_rows(train_df), collect_sorted_rows(test_df)) == (
        [(None, 2.0, 0.0)],
        [(0, None, 4.0)],
    )


def test_invalid_rows_are_quarantined_with_all_columns_and_counted(
    spark, rough_dir, tmp_path
):
    input_df = customers(spark, rough_dir)
    quarantine_df = validate_input(input_df, str(tmp_path))
    assert quarantine_df.columns == [*input_df.columns, "problem"]
    counts = json.loads((tmp_path / "problem_counts.json").read_text())
    assert counts == Counter(
        problem for (problem,) in collect_sorted_rows(quarantine_df, "problem")
    )
    assert counts.keys() == {"month", "key", "target", "monto", "repeated_key"}
    with pytest.raises(InputError, match="key_value is int"):
        find_invalid_rows(input_df.withColumn("key_value", F.lit(7)))


def test_temporal_split_puts_later_and_null_months_in_modelling_set(spark):
    df = create_small_dataframe(
        spark, [(201911,), (201912,), (202001,), (None,)], "p_codmes int"
    )
    modelling_df, validation_df = splits.split_temporal(df, 201912)
    assert collect_sorted_rows(modelling_df) == [(None,), (201911,), (202001,)]
    assert collect_sorted_rows(validation_df) == [(201912,)]
    assert [splits.previous_month(m) for m in (202001, 201912)] == [201912, 201911]


def make_labelled_df(spark, n_negatives, n_positives):
    labels = [0] * n_negatives + [1] * n_positives + [None, 2]
    return create_small_dataframe(spark, enumerate(labels), "row_id bigint, target int")


@pytest.mark.parametrize(
    ("n", "drawn"), [(0, 0), (1, 1), (10, 3), (11, 4), (30_000, 9000)]
)
def test_random_sample_has_exact_size(spark, n, drawn):
    df = spark.range(n).toDF("row_id")
    assert df.where(splits.exact_sample_condition(df, 0.3, seed=42)).count() == drawn


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ((10, 10), {0: 2, 1: 1}),
        ((17, 3), {0: 3}),
        ((0, 7), {1: 2}),
        ((8600, 1401), {0: 1291, 1: 210}),
    ],
)
def test_holdout_is_stratified_by_label(spark, sizes, held_out):
    split_df = splits.with_holdout(make_labelled_df(spark, *sizes), 0.15, seed=42)
    assert split_df.count() == sum(sizes)
    assert (
        dict(split_df.where("is_holdout").groupBy("target").count().collect())
        == held_out
    )


@pytest.mark.parametrize("sizes", [(1, 2), (9001, 1502)])
def test_folds_are_balanced_within_each_label(spark, sizes):
    fold_counts = Counter(
        collect_sorted_rows(
            splits.with_folds(make_labelled_df(spark, *sizes), 3, 42),
            "target",
            "fold_no",
        )
    )
    for label, size in enumerate(sizes):
        label_counts = [fold_counts[label, fold] for fold in range(3)]
        assert sum(label_counts) == size and max(label_counts) - min(label_counts) <= 1


def test_folds_depend_on_seed_but_not_partitioning_or_bits_per_scan(spark, monkeypatch):
    df = make_labelled_df(spark, 900, 300)
    folds = collect_sorted_rows(splits.with_folds(df, 3, seed=42))
    assert collect_sorted_rows(splits.with_folds(df, 3, seed=43)) != folds
    monkeypatch.setattr(splits, "BITS_PER_SCAN", 2)
    assert (
        collect_sorted_rows(
            splits.with_folds(df.orderBy(F.rand(1)).repartition(5), 3, seed=42)
        )
        == folds
    )


def test_splits_are_uncorrelated_with_row_order_and_each_other(spark, medium_dir):
    random_split_df, holdout_df, folds_df = (
        query(spark, medium_dir).drop("target")
        for query in (
            preparation.split_random,
            preparation.split_stratified,
            preparation.stratified_folds,
        )
    )
    joined_pdf = (
        random_split_df.join(holdout_df, "row_id")
        .join(folds_df, "row_id")
        .toArrow()
        .to_pandas()
    )
    correlations = joined_pdf.astype(float).corr().stack()
    assert all(abs(r) < 0.04 for (a, b), r in correlations.items() if a != b)
