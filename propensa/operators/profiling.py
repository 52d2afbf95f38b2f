"""Profile column roles and missing-value rates in the customer table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from propensa.functions.cleaning import as_column, null_if_missing
from propensa.settings import Preparation


def get_feature_columns(
    df: DataFrame, settings: Preparation = Preparation()
) -> list[str]:
    """Return the numeric and boolean columns not reserved for another role, in schema order."""
    reserved = {*settings.required_columns, *settings.bookkeeping_columns}
    candidates = (
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, BooleanType))
    )
    return [name for name in candidates if name not in reserved]


def find_sparse_columns(
    df: DataFrame, settings: Preparation = Preparation()
) -> list[str]:
    """Return the columns above the missing-rate threshold, in schema order. Scans ``df`` once."""
    sparse_df = _count_missing(df, settings).filter(
        _is_too_sparse("n_missing", "n_rows", settings)
    )
    return [
        name
        for _, name in sorted(sparse_df.select("position", "column_name").collect())
    ]


def null_profile(df: DataFrame, settings: Preparation = Preparation()) -> DataFrame:
    """Return each column's missing rate, ``dropped`` flag, role and feature number."""
    column_name = F.col("column_name")
    role = (
        F.when(column_name == settings.label, "label")
        .when(column_name.isin(*settings.business_columns), "business")
        .when(column_name.isin(get_feature_columns(df, settings)), "feature")
        .otherwise("ignored")
    )
    is_dropped = _is_too_sparse("n_missing", "n_rows", settings)
    is_retained_feature = (role == "feature") & ~is_dropped
    feature_window = Window.partitionBy(is_retained_feature).orderBy("position")
    return _count_missing(df, settings).select(
        column_name,
        "n_missing",
        "null_pct",
        is_dropped.alias("dropped"),
        role.alias("column_role"),
        F.when(is_retained_feature, F.row_number().over(feature_window)).alias(
            "feature_no"
        ),
    )


def null_profile_by(
    df: DataFrame, period_col: str, settings: Preparation = Preparation()
) -> DataFrame:
    """Compute missing rates per period and column.

    ``hidden_gap`` flags a column that exceeds the missing-rate threshold in this period but not
    over the whole table, indicating a broken upstream feed that imputation would mask.
    """
    column_window = Window.partitionBy("column_name")
    is_sparse_overall = _is_too_sparse(
        F.sum("n_missing").over(column_window),
        F.sum("n_rows").over(column_window),
        settings,
    )
    hidden_gap = _is_too_sparse("n_missing", "n_rows", settings) & ~is_sparse_overall
    return _count_missing(df, settings, [period_col]).select(
        period_col,
        "column_name",
        "n_rows",
        "n_missing",
        "null_pct",
        hidden_gap.alias("hidden_gap"),
    )


def _count_missing(
    df: DataFrame, settings: Preparation, by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values for all columns in a single aggregation, then unpivot the counts."""
    fields = [
        f for f in df.schema if f.name not in (*settings.bookkeeping_columns, *by)
    ]
    non_null_counts = F.array(
        *(F.count(null_if_missing(f, settings.missing_tokens)) for f in fields)
    )
    n_missing = F.col("n_rows") - F.col("n_present")
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), non_null_counts.alias("present"))
        .select(*by, "n_rows", F.posexplode("present").alias("position", "n_present"))
        .withColumns(
            {
                "column_name": F.lit([f.name for f in fields])[F.col("position")],
                "n_missing": n_missing,
                "null_pct": F.try_divide(100 * n_missing, "n_rows"),
            }
        )
    )


def _is_too_sparse(
    n_missing: Column | str, n_rows: Column | str, settings: Preparation
) -> Column:
    # Cross-multiply so that rounding cannot push a rate exactly at the threshold above it.
    return as_column(n_missing) * 100 > as_column(n_rows) * settings.max_missing_pct
