"""Score deciles and the distribution of positives across them. Decile 1 holds the highest scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.binning import quantile_probabilities
from propensa.functions.cleaning import finite, is_finite, is_labelled
from propensa.functions.metrics import array_sum, divide_or_zero
from propensa.operators.quantiles import bucket_edges, with_bucket


def with_decile(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    score: str = "prob",
    output_col: str = "decil",
    n_buckets: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Add each row's decile within its group. Non-finite scores are set to null."""
    cleaned = df.withColumn(score, finite(score))
    edges = bucket_edges(
        cleaned, score, quantile_probabilities(n_buckets), by, strict=strict
    )
    return with_bucket(cleaned, score, edges, n_buckets, output_col)


def recall_by_decile(
    df: DataFrame,
    *,
    score: str = "prob",
    label: str = "target",
    n_buckets: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Compute cumulative recall for each non-empty decile.

    ``recall_acumulado`` accumulates from the lowest scores, for consistency with the published
    report. ``recall_top_down`` accumulates from the highest and is the standard gains curve. If
    there are no positives, every decile is returned with zeros.
    """
    bucketed = with_decile(
        df.filter(is_finite(score)), score=score, n_buckets=n_buckets, strict=strict
    )
    decile = F.col("decil")
    is_positive = F.col(label) == 1
    decile_numbers = range(1, n_buckets + 1)
    decile_counts = bucketed.agg(
        F.array(*(F.count_if(decile == n) for n in decile_numbers)).alias("sizes"),
        F.array(
            *(F.count_if((decile == n) & is_positive) for n in decile_numbers)
        ).alias("buyers"),
    ).withColumn("decil", F.explode(F.sequence(F.lit(n_buckets), F.lit(1))))

    total_positives = array_sum("buyers")
    positives_bottom_up = array_sum(F.slice("buyers", decile, n_buckets))
    positives_top_down = array_sum(F.slice("buyers", 1, decile))
    return decile_counts.filter(
        (F.element_at("sizes", decile) > 0) | (total_positives == 0)
    ).select(
        decile,
        F.element_at("buyers", decile).alias("n_positive"),
        divide_or_zero(positives_bottom_up, total_positives).alias("recall_acumulado"),
        divide_or_zero(positives_top_down, total_positives).alias("recall_top_down"),
    )


def decile_lift(
    df: DataFrame, by: Sequence[str] = (), *, score: str = "prob", label: str = "target"
) -> DataFrame:
    """Compute each decile's predicted and actual response rate, and its lift over the group rate."""
    valid_df = df.filter(is_finite(score) & is_labelled(label))
    decile_stats = (
        with_decile(valid_df, by, score=score)
        .groupBy(*by, "decil")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label) == 1).alias("n_positive"),
            F.avg(score).alias("mean_prob"),
        )
    )
    group_window = Window.partitionBy(*by)
    rate = F.col("n_positive") / F.col("n_rows")
    overall_rate = F.sum("n_positive").over(group_window) / F.sum("n_rows").over(
        group_window
    )
    return decile_stats.withColumns(
        {"response_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def decile_shift(
    df: DataFrame, old_score: str, new_score: str, label: str = "target"
) -> DataFrame:
    """Count rows and positives for each combination of old-score and new-score decile."""
    unpivoted = df.unpivot([], [old_score, new_score], "model", "score").filter(
        is_finite("score")
    )
    edges = bucket_edges(unpivoted, "score", quantile_probabilities(10), ["model"])
    for score, output_col in ((old_score, "old_decil"), (new_score, "new_decil")):
        model_scores = df.withColumns({"model": F.lit(score), score: finite(score)})
        df = with_bucket(model_scores, score, edges, 10, output_col)
    return df.groupBy("old_decil", "new_decil").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_positive")
    )
