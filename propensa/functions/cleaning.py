"""Missing-value handling, validity checks and numeric feature preprocessing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from propensa.settings import Preparation

# Sentinel document number that the source data uses for all unidentified customers.
PLACEHOLDER_KEY = "0000000000"


def as_column(column: Column | str) -> Column:
    """Convert a name to a Column, escaping dots and backticks. Columns pass through unchanged."""
    return (
        F.col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(expression))


def is_finite(column: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return (as_column(column) > -math.inf) & (as_column(column) < math.inf)


def finite(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(as_column(column)) < math.inf, as_column(column))


def null_if_missing(field: StructField, missing_tokens: Sequence[str]) -> Column:
    """Replace NaN and exact, case-sensitive matches of ``missing_tokens`` with null."""
    value = as_column(field.name)
    if isinstance(field.dataType, StringType):
        return F.when(~value.isin(*missing_tokens), value)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(value), value)
    return value


def round_half_even(column: Column | str, decimals: int) -> Column:
    """Round half to even in binary floating point, matching NumPy.

    ``round`` and ``bround`` convert through decimal strings and can round ties differently, which
    is enough to send a row down a different branch of a saved tree model.
    """
    scale = float(10**decimals)
    return F.rint(as_column(column).cast("double") * scale) / scale


def impute(feature: Column | str, fill_value: float) -> Column:
    """Cast a numeric or boolean feature to float32, replacing null and NaN with ``fill_value``."""
    fill = F.lit(float(fill_value))
    return F.coalesce(F.nanvl(as_column(feature).cast("double"), fill), fill).cast(
        "float"
    )


def prepare_feature(
    feature: Column | str, settings: Preparation = Preparation()
) -> Column:
    """Prepare a feature for model input: impute, cast to float32 and round."""
    return round_half_even(impute(feature, settings.fill_value), settings.decimals)


def is_labelled(label: Column | str = "target") -> Column:
    """Check whether the label is a known outcome (0 or 1)."""
    return as_column(label).isin(0, 1)


def is_calendar_month(month: Column | str = "p_codmes") -> Column:
    """Check whether the value is a six-digit YYYYMM code with a month from 01 to 12."""
    year_month = as_column(month)
    return year_month.between(100001, 999912) & (year_month % 100).between(1, 12)


def month_index(month: Column | str = "p_codmes") -> Column:
    """Convert a YYYYMM code to a sequential month index."""
    year_month = as_column(month)
    return F.floor(year_month / 100) * 12 + year_month % 100


def is_valid_customer_key(key: Column | str = "key_value") -> Column:
    """Check that the key is not null, a missing-value token or the placeholder; never null."""
    value = as_column(key).cast("string")
    return value.isNotNull() & ~value.isin(*Preparation.missing_tokens, PLACEHOLDER_KEY)
