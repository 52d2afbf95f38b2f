"""Validate the customer table's schema and data quality before it is used in a campaign."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from propensa.functions.cleaning import finite, is_calendar_month, is_labelled
from propensa.settings import Preparation


class InputError(ValueError):
    """Raised when the input table fails validation."""


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``InputError`` listing any required columns that are missing from ``df``."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise InputError(f"Required columns are absent: {', '.join(missing_columns)}")


def check_schema(df: DataFrame, settings: Preparation = Preparation()) -> None:
    """Raise ``InputError`` if a required column is missing or has an incompatible type."""
    expected_types = {
        "row_id": IntegralType,
        "p_codmes": NumericType,
        "key_value": StringType,
        "grp_campecs06m": StringType,
        "prob_value": NumericType,
        "monto": NumericType,
        settings.label: NumericType,
    }
    require_columns(
        df, list(dict.fromkeys([*expected_types, *settings.required_columns]))
    )
    type_mismatches = [
        f"{field.name} is {field.dataType.simpleString()}"
        for field in df.schema
        if field.name in expected_types
        and not isinstance(field.dataType, expected_types[field.name])
    ]
    if type_mismatches:
        raise InputError(f"Columns have unusable types: {', '.join(type_mismatches)}")


def find_invalid_rows(
    df: DataFrame, settings: Preparation = Preparation()
) -> DataFrame:
    """Return each invalid row once per failed check, with the check's name in ``problem``.

    ``month``, ``key``, ``target`` and ``monto`` indicate a missing or out-of-range value.
    ``repeated_key`` flags duplicates per customer and month, except the lowest ``row_id``.
    """
    check_schema(df, settings)
    checks = {
        "month": is_calendar_month(),
        "key": ~F.col("key_value").isin(*settings.missing_tokens),
        "target": is_labelled(settings.label),
        "monto": finite("monto") > -1,
    }
    failures = F.array(
        *(F.when(_fails_check(check), problem) for problem, check in checks.items())
    )
    invalid_df = df.withColumn("problem", F.explode(failures)).filter(
        F.col("problem").isNotNull()
    )

    # Join on the unique row ID to avoid skew. The customer key is dominated by one placeholder
    # value, so it is only used for aggregation.
    valid_keys_df = df.filter(checks["month"] & checks["key"])
    first_rows_df = valid_keys_df.groupBy("p_codmes", "key_value").agg(
        F.min("row_id").alias("row_id")
    )
    duplicates_df = valid_keys_df.join(
        first_rows_df.select("row_id"), "row_id", "left_anti"
    )
    return invalid_df.unionByName(
        duplicates_df.withColumn("problem", F.lit("repeated_key"))
    )


def _fails_check(check: Column) -> Column:
    return ~check.eqNullSafe(True)
