"""Deduplicate redelivered and corrected rows, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column, is_valid_customer_key


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Return the latest row per key by ``order_columns``, with ``count_column`` summed per key.

    The result can be deduplicated again with additional rows, in any order. Partial aggregation
    reduces keys with many versions before the shuffle.
    """
    value_columns = [
        as_column(name) for name in df.columns if name not in (*keys, count_column)
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*order_columns)).alias(
                "_latest"
            ),
            F.sum(count_column).alias(count_column),
        )
        .select(*keys, "_latest.*", count_column)
        .select(*map(as_column, df.columns))
    )


def current_customer_rows(versions: DataFrame) -> DataFrame:
    """Return the last loaded row per month and customer. Rows with invalid keys are all kept."""
    has_valid_key = F.col("p_codmes").isNotNull() & is_valid_customer_key()
    keyed_df = versions.withColumn("_apart", F.when(~has_valid_key, F.col("row_id")))
    keys = ["p_codmes", "key_value", "_apart"]
    return keep_latest(keyed_df, keys, ["loaded_at", "row_id"], "n_versions").drop(
        "_apart"
    )
