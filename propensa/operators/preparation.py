"""Preprocess the raw customer table into model input. Every transformation is a projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, IntegralType

from propensa.functions.cleaning import (
    as_column,
    impute,
    null_if_missing,
    round_half_even,
)
from propensa.operators.profiling import get_feature_columns, find_sparse_columns
from propensa.operators.splits import in_month, exact_sample_condition
from propensa.operators.validation import InputError, require_columns
from propensa.settings import Preparation, Sampling


def drop_sparse_columns(
    df: DataFrame, settings: Preparation = Preparation()
) -> tuple[DataFrame, list[str]]:
    """Drop sparse columns and return the resulting DataFrame and the dropped column names.

    Raises ``InputError`` if the label or a business column is absent or would be dropped.
    """
    require_columns(df, settings.required_columns)
    sparse_columns = find_sparse_columns(df, settings)
    sparse_required = [
        name for name in settings.required_columns if name in sparse_columns
    ]
    if sparse_required:
        raise InputError(
            f"Required columns are missing in over {settings.max_missing_pct}% of the rows: "
            + ", ".join(sparse_required)
        )
    return df.drop(*sparse_columns), sparse_columns


def normalize_nulls(df: DataFrame, settings: Preparation = Preparation()) -> DataFrame:
    """Replace NaN and missing-value tokens with null in every column."""
    return _replace_columns(
        df, {f.name: null_if_missing(f, settings.missing_tokens) for f in df.schema}
    )


def impute_features(df: DataFrame, settings: Preparation = Preparation()) -> DataFrame:
    """Impute missing features with a sentinel below all real values and downcast to 32 bits."""
    return _replace_columns(
        df,
        {f: impute(f, settings.fill_value) for f in get_feature_columns(df, settings)},
    )


def round_fractional_columns(
    df: DataFrame, settings: Preparation = Preparation()
) -> DataFrame:
    """Convert every fractional column to a rounded double."""
    names = [f.name for f in df.schema if isinstance(f.dataType, FractionalType)]
    return _replace_columns(
        df, {name: round_half_even(name, settings.decimals) for name in names}
    )


def coerce_types(df: DataFrame, settings: Preparation = Preparation()) -> DataFrame:
    """Cast integral and boolean columns to bigint, and fractional columns to rounded doubles."""
    names = [
        f.name for f in df.schema if isinstance(f.dataType, (IntegralType, BooleanType))
    ]
    widened_df = _replace_columns(
        df, {name: as_column(name).cast("bigint") for name in names}
    )
    return round_fractional_columns(widened_df, settings)


def clean(df: DataFrame, settings: Preparation = Preparation()) -> DataFrame:
    """Normalize nulls, impute features and round. Business columns are never imputed."""
    if (settings.label, "boolean") in df.dtypes:
        df = df.withColumn(settings.label, as_column(settings.label).cast("int"))
    return round_fractional_columns(
        impute_features(normalize_nulls(df, settings), settings), settings
    )


def with_split(df: DataFrame, sampling: Sampling = Sampling()) -> DataFrame:
    """Add ``split_name``: ``val`` for the validation month, else randomly ``test`` or ``train``."""
    is_validation = in_month(sampling.validation_month)
    is_test = exact_sample_condition(
        df.filter(~is_validation), sampling.test_share, sampling.seed
    )
    split_name = F.when(is_validation, "val").when(is_test, "test").otherwise("train")
    return df.withColumn("split_name", split_name)


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a ``features`` array whose metadata lists their names."""
    vector = F.array(*map(as_column, features)).cast("array<double>")
    passthrough = [as_column(name) for name in df.columns if name not in features]
    return df.select(
        *passthrough, vector.alias("features", metadata={"names": list(features)})
    )


def align_columns(
    train_df: DataFrame, test_df: DataFrame, expected: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Align both DataFrames to the union of the train, test and ``expected`` columns, in order.

    Missing columns are added and filled with 0. Nulls in existing columns are preserved.
    """
    types = (
        dict.fromkeys(expected, "double") | dict(test_df.dtypes) | dict(train_df.dtypes)
    )
    names = list(dict.fromkeys([*train_df.columns, *test_df.columns, *expected]))

    def align(df: DataFrame) -> DataFrame:
        existing = set(df.columns)
        return df.select(
            *(
                as_column(n) if n in existing else F.lit(0).cast(types[n]).alias(n)
                for n in names
            )
        )

    return align(train_df), align(test_df)


def _replace_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(columns)) if columns else df
