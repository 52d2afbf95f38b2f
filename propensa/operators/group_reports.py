"""Reports on ranked rows: the composition and sales performance of each execution group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.cleaning import (
    is_valid_customer_key,
    is_calendar_month,
    is_labelled,
    month_index,
    round_half_even,
)
from propensa.operators.ordering import get_top_n_rows
from propensa.operators.quantiles import exact_quantiles
from propensa.operators.ranking import (
    GROUP,
    GROUP_QUANTILES,
    N_GROUPS,
    TLV,
    contact_order,
)
from propensa.session import create_small_dataframe

# Default and allowed sizes of a top-N list.
TOP_N = 20
TOP_N_RANGE = range(10, 201)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def group_counts(ranked: DataFrame) -> DataFrame:
    """Count rows per execution group, for contact capacity planning."""
    return (
        _filter_grouped_rows(ranked).groupBy(GROUP).agg(F.count("*").alias("clientes"))
    )


def group_summary(ranked: DataFrame, decimals: int = 4) -> DataFrame:
    """Count rows with a customer key and compute mean score, amount and TLV per execution group."""
    mean_cols = {
        "score_promedio": "prob",
        "monto_promedio": "monto",
        "puntuacion_promedio": TLV,
    }
    return (
        _filter_grouped_rows(ranked)
        .groupBy(GROUP)
        .agg(
            F.count("key_value").alias("clientes"),
            *(
                round_half_even(F.avg(c), decimals).alias(name)
                for name, c in mean_cols.items()
            ),
        )
    )


def top_customers(
    tlv_df: DataFrame, tie_break: str, n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group by TLV, with their rank in ``orden``."""
    if n not in TOP_N_RANGE:
        raise ValueError(
            f"A top list has {TOP_N_RANGE[0]} to {TOP_N_RANGE[-1]} rows, not {n}"
        )
    return get_top_n_rows(tlv_df, contact_order(tie_break), n, "orden", by)


def group_ranges(tlv_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the TLV bounds of all ten execution groups, including empty ones."""
    group = F.col(GROUP)
    return (
        exact_quantiles(tlv_df, TLV, GROUP_QUANTILES, by)
        .withColumn(GROUP, F.explode(F.sequence(F.lit(1), F.lit(N_GROUPS))))
        .select(
            *by,
            group,
            F.get("edges", N_GROUPS - group).alias("lower_edge"),
            F.get("edges", N_GROUPS - group + 1).alias("upper_edge"),
        )
    )


def group_response(
    ranked: DataFrame, by: Sequence[str] = (), label: str = "target"
) -> DataFrame:
    """Compare expected and actual sales per execution group, using labelled rows only."""
    is_sale = F.col(label) == 1
    return (
        _filter_grouped_rows(ranked)
        .filter(is_labelled(label))
        .groupBy(*by, GROUP)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("prob").alias("expected_sales"),
            F.count_if(is_sale).alias("n_sales"),
            F.sum(F.when(is_sale, F.col("monto")).otherwise(0.0)).alias("monto_sold"),
        )
    )


def group_migration(ranked: DataFrame) -> DataFrame:
    """Count customer transitions between groups across consecutive calendar months.

    A customer with multiple rows in a month is assigned their best (lowest-numbered) group.
    """
    monthly_groups = (
        _filter_grouped_rows(ranked)
        .filter(is_calendar_month() & is_valid_customer_key())
        .groupBy("key_value", "p_codmes")
        .agg(F.min(GROUP).alias("to_group"))
    )
    customer_window = Window.partitionBy("key_value").orderBy("p_codmes")
    is_consecutive_month = (
        month_index() - F.lag(month_index()).over(customer_window) == 1
    )
    previous_group = F.when(
        is_consecutive_month, F.lag("to_group").over(customer_window)
    )
    return (
        monthly_groups.withColumn("from_group", previous_group)
        .filter(F.col("from_group").isNotNull())
        .groupBy("p_codmes", "from_group", "to_group")
        .agg(F.count("*").alias("n_customers"))
    )


def customer_reach(ranked: DataFrame) -> DataFrame:
    """Compute cumulative contacts and approximate distinct customers from group 1 through each group.

    Uses one mergeable HyperLogLog sketch per group, so customer keys are never shuffled.
    """
    group_sketches = (
        _filter_grouped_rows(ranked)
        .filter(is_valid_customer_key())
        .groupBy(GROUP)
        .agg(
            F.count("*").alias("n_contacts"),
            F.hll_sketch_agg("key_value", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    # An empty placeholder for group 1 guarantees all ten output rows, even if groups are missing.
    placeholder = create_small_dataframe(
        ranked.sparkSession, [(1, 0)], f"{GROUP} int, n_contacts bigint"
    )
    return (
        group_sketches.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("up_to_group", F.explode(F.sequence(GROUP, F.lit(N_GROUPS))))
        .groupBy("up_to_group")
        .agg(
            F.sum("n_contacts").alias("n_contacts"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers"),
        )
    )


def _filter_grouped_rows(ranked: DataFrame) -> DataFrame:
    """Keep rows assigned to an execution group, i.e. those with a non-null TLV."""
    return ranked.filter(F.col(TLV).isNotNull())
