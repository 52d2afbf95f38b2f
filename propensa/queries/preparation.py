"""Queries that profile, clean and split the customer table, as individual steps and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column
from propensa.operators import preparation, profiling, splits
from propensa.plans.prepare import load_prepared, prepare, store_prepared
from propensa.plans.train import model_input
from propensa.queries.inputs import VALIDATION_MONTH, customers
from propensa.session import new_workspace_path
from propensa.settings import Preparation, Sampling


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, test and validation tables and return them as a single DataFrame.

    Dropped columns are returned as all-null columns so the schema does not depend on the data.
    """
    customers_df = customers(spark, data_dir)
    output_dir = new_workspace_path(spark, "prepared")
    store_prepared(prepare(customers_df), output_dir)
    prepared = load_prepared(spark, output_dir)
    dtypes = dict(customers_df.dtypes) | dict.fromkeys(
        profiling.get_feature_columns(customers_df), "double"
    )
    columns = [
        (
            F.lit(None).cast(dtypes[name]).alias(name)
            if name in prepared.dropped
            else as_column(name)
        )
        for name in customers_df.columns
        if name not in Preparation.bookkeeping_columns
    ]
    is_validation = (F.col("split_name") == "val").alias("is_validation")
    return prepared.rows.select("row_id", is_validation, "split_name", *columns)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's missing rate, whether it is dropped as sparse, and its model role."""
    return profiling.null_profile(customers(spark, data_dir))


def null_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing rates per month to detect one-off feed failures."""
    return profiling.null_profile_by(customers(spark, data_dir), "p_codmes")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns with more than 80% missing values from the customer table."""
    pruned_df, _ = preparation.drop_sparse_columns(customers(spark, data_dir))
    return pruned_df


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and missing-value placeholder strings with null in the customer table."""
    return preparation.normalize_nulls(customers(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``row_id``, the label and the raw feature columns."""
    customers_df = customers(spark, data_dir)
    feature_columns = map(as_column, profiling.get_feature_columns(customers_df))
    return customers_df.select("row_id", Preparation.label, *feature_columns)


def impute_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast features to 32-bit floats and impute missing values with a large negative sentinel."""
    return preparation.impute_features(select_features(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the customer table's numeric columns to bigint, or to double rounded to four decimals."""
    return preparation.coerce_types(customers(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label and feature vector. Column metadata lists the features in order."""
    return feature_vectors(spark, data_dir).drop("p_codmes")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``row_id``, label, month and a vector of cleaned features, excluding sparse columns."""
    customers_df = customers(spark, data_dir)
    features_df = customers_df.select(
        *map(as_column, profiling.get_feature_columns(customers_df))
    )
    pruned_df = customers_df.drop(*profiling.find_sparse_columns(features_df))
    return model_input(preparation.clean(pruned_df), Preparation(), "p_codmes")


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows in the validation month. The remaining rows form the modelling set."""
    is_validation = splits.in_month(VALIDATION_MONTH).alias("is_validation")
    return customers(spark, data_dir).select("row_id", "p_codmes", is_validation)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 30% of the modelling rows as the test set."""
    df = _read_modelling_rows(spark, data_dir)
    is_test = splits.exact_sample_condition(df, Sampling.test_share, Sampling.seed)
    return df.select("row_id", is_test.alias("is_test"))


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 15% of the labelled modelling rows, stratified by label."""
    df = _read_modelling_rows(spark, data_dir)
    return splits.with_holdout(df, Sampling.holdout_share, Sampling.seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled modelling rows to three folds, stratified by label."""
    return splits.with_folds(
        _read_modelling_rows(spark, data_dir), Sampling.folds, Sampling.seed
    )


def _read_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    modelling_df, _ = splits.split_temporal(
        customers(spark, data_dir), VALIDATION_MONTH
    )
    return modelling_df.select("row_id", Preparation.label)
