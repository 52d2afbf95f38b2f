"""Derive lifetime value (TLV), execution groups and contact order from model scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import finite, is_valid_customer_key
from propensa.functions.value import freshness_weight, lifetime_value, value_factor
from propensa.operators.lookup import Lookup
from propensa.operators.ordering import with_rank
from propensa.operators.quantiles import bucket_edges, with_bucket

TLV = "puntuacion_tlv"
GROUP = "grupo_ejec_tlv"

# The TLV quantiles that bound the execution groups, from group 10 (worst) up to group 1 (best).
GROUP_QUANTILES = (0, 0.035, 0.087, 0.237, 0.393, 0.529, 0.664, 0.787, 0.862, 0.95, 1)
N_GROUPS = len(GROUP_QUANTILES) - 1

# The document type written to the replica for every customer.
DOCUMENT_TYPE = "DNI"


def with_lifetime_value(scored_df: DataFrame) -> DataFrame:
    """Add ``prob_frescura`` and the TLV, computed from ``prob`` and the business columns.

    Non-finite numbers become null, and a null ``prob_value`` falls back to its default.
    """
    cleaned_df = scored_df.withColumns(
        {
            "prob_value": value_factor("prob_value"),
            "monto": finite("monto"),
            "prob": finite("prob"),
            "prob_frescura": freshness_weight("grp_campecs06m"),
        }
    )
    return cleaned_df.withColumn(
        TLV, lifetime_value("prob", "prob_value", "monto", "prob_frescura")
    )


def compute_group_edges(
    tlv_df: DataFrame,
    by: Sequence[str] = (),
    *,
    strict: bool = False,
    rank_error: float | None = None,
) -> Lookup:
    """Compute the TLV boundaries between execution groups."""
    return bucket_edges(
        tlv_df, TLV, GROUP_QUANTILES, by, strict=strict, rank_error=rank_error
    )


def with_execution_group(tlv_df: DataFrame, edges: Lookup) -> DataFrame:
    """Add the execution group for the given edges, or null for a null TLV. Supports streaming."""
    return with_bucket(tlv_df, TLV, edges, N_GROUPS, GROUP)


def rank_customers(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    *,
    strict: bool = False,
    rank_error: float | None = None,
) -> DataFrame:
    """Add the TLV to each scored row and assign execution groups within each ``by`` group.

    Setting ``rank_error`` approximates the edges to save one scan. With ``strict``, duplicate
    edges raise ``DuplicateEdgesError``.
    """
    tlv_df = with_lifetime_value(scored_df)
    edges = compute_group_edges(tlv_df, by, strict=strict, rank_error=rank_error)
    return with_execution_group(tlv_df, edges)


def contact_order(tiebreaker: str) -> list[Column]:
    """Return the sort keys: TLV descending (nulls last), then the unique column ``tiebreaker``."""
    return [F.desc_nulls_last(TLV), F.asc(tiebreaker)]


def with_contact_order(
    tlv_df: DataFrame, tiebreaker: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``orden``, which numbers each group's rows 1..N in contact order."""
    return with_rank(tlv_df, contact_order(tiebreaker), "orden", by)


def build_contact_list(tlv_df: DataFrame, tiebreaker: str) -> DataFrame:
    """Build a deduplicated contact list, keeping the highest-TLV row per valid customer key."""
    best_row = F.min(F.struct((-F.col(TLV)).alias("descending"), tiebreaker))
    customers_df = (
        tlv_df.filter(F.col(TLV).isNotNull() & is_valid_customer_key())
        .groupBy("key_value")
        .agg(
            best_row[tiebreaker].alias(tiebreaker),
            F.max(TLV).alias(TLV),
            F.count("*").alias("n_rows"),
        )
    )
    return with_contact_order(customers_df, tiebreaker)


def to_replica(
    ranked_df: DataFrame, model_label: str, run_time: datetime, tiebreaker: str
) -> DataFrame:
    """Convert one ranked month to the replica schema loaded by sales channels, in contact order.

    The output has the unique column ``tiebreaker`` followed by the twelve replica columns. A
    variable is null if its source column is missing.
    """
    optional_types = {
        "grp_campecs06m": "string",
        "prob_value": "double",
        "monto": "double",
    }
    variables = [
        (F.col(name) if name in ranked_df.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in optional_types.items()
    ]
    projected_df = ranked_df.select(
        tiebreaker, "p_codmes", "key_value", "prob", TLV, GROUP, *variables
    )
    return with_contact_order(projected_df, tiebreaker).select(
        tiebreaker,
        F.col("p_codmes").cast("int").cast("string").alias("codmes"),
        F.lit(DOCUMENT_TYPE).alias("tipdoc"),
        F.col("key_value").alias("coddoc"),
        F.col(TLV).alias("puntuacion"),
        F.lit(model_label).alias("modelo"),
        F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}").alias("fec_replica"),
        F.col(GROUP).alias("grupo_ejec"),
        F.col("prob").alias("score"),
        "orden",
        *(
            F.col(name).alias(f"variable{i}")
            for i, name in enumerate(optional_types, start=1)
        ),
    )


def diff_replicas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customers added or removed between two replicas, or whose group or order changed.

    Each replica is deduplicated to the first row per customer in contact order. Rows without a
    valid customer key are excluded.
    """
    row = F.struct("orden", "grupo_ejec", "puntuacion")
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(~before["grupo_ejec"].eqNullSafe(after["grupo_ejec"]), "group")
        .when(before["orden"] != after["orden"], "order")
    )
    diff_columns = [
        F.col(version)[name].alias(f"{version}_{name}")
        for name in ("grupo_ejec", "orden", "puntuacion")
        for version in ("old", "new")
    ]
    return (
        old_df.select("coddoc", row.alias("old"))
        .unionByName(
            new_df.select("coddoc", row.alias("new")), allowMissingColumns=True
        )
        .filter(is_valid_customer_key("coddoc"))
        .groupBy("coddoc")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
        .select("coddoc", change_type.alias("change_type"), *diff_columns)
        .filter(F.col("change_type").isNotNull())
    )
