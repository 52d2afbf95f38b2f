"""Binary classification metrics: AUC, recall and the ROC curve.

Tied scores are aggregated before the shuffle, and distinct scores are bucketed into narrow ranges.
Pairs are counted locally within each range, so a single month or candidate is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.binning import quantile_probabilities
from propensa.functions.cleaning import is_finite, is_labelled
from propensa.functions.metrics import DECISION_THRESHOLD, divide_or_zero
from propensa.operators.lookup import Lookup
from propensa.operators.ordering import sum_preceding, with_running_totals
from propensa.operators.quantiles import estimated_quantiles

# For normal log-odds with a standard deviation of 1, the largest range holds 0.01% of the scores.
RANGES_PER_LOG_ODDS = 4096

# Upper bound on the absolute log-odds of any double strictly between 0 and 1.
_MAX_LOG_ODDS = 745


def accuracy(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    score: str = "prob",
    label: str = "target",
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive``, exact ``auc`` and ``recall`` at ``threshold`` per group.

    Only rows with a finite score and a label of 0 or 1 are included. Tied pairs get half credit.
    AUC is null unless both classes are present, and recall is 0 if there are no positives.
    """
    range_keys = [*by, "range_no"]
    range_stats = (
        _aggregate_by_score(_select_labelled_scores(df, by, score, label), by)
        .withColumn("range_no", score_range(F.col("score")))
        .withColumn("_lower", sum_preceding("negatives", range_keys, "score"))
        .groupBy(*range_keys)
        .agg(
            _count_weighted_pairs(2 * F.col("_lower") + F.col("negatives")).alias(
                "half_wins"
            ),
            _true_positives(threshold).alias("_found"),
            *_label_sums(),
        )
    )
    recall = divide_or_zero(F.sum("_found"), F.sum("positives")).alias("recall")
    return accuracy_of_ranges(range_stats, by, recall)


def score_range(score: Column) -> Column:
    """Map a finite score to a monotonically non-decreasing range number, without a data scan.

    Ranges have equal width in log-odds, so they narrow towards 0 and 1, where probabilities cluster.
    Outside that interval they widen with magnitude. They affect load balancing only, not results.
    """
    value = score.cast("double")
    extended_logit = (
        F.when(value <= 0, -_MAX_LOG_ODDS - F.log1p(-value))
        .when(value >= 1, _MAX_LOG_ODDS + F.ln(value))
        .otherwise(F.ln(value / (1 - value)))
    )
    return F.floor(RANGES_PER_LOG_ODDS * extended_logit)


def accuracy_of_ranges(
    range_stats: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive``, ``auc`` and ``extra_aggs`` from one row per score range.

    Each row has a ``range_no`` that increases with score, ``positives`` and ``negatives`` counts,
    and ``half_wins``: twice the number of concordant pairs within the range. Pairs across ranges
    are derived from the counts.
    """
    half_wins = (F.sum("half_wins") + _count_weighted_pairs(2 * F.col("_lower"))).cast(
        "double"
    )
    return (
        range_stats.withColumn("_lower", sum_preceding("negatives", by, "range_no"))
        .groupBy(*by)
        .agg(
            *_row_counts(),
            F.try_divide(half_wins / 2, _count_all_pairs()).alias("auc"),
            *extra_aggs,
        )
    )


def recall_at(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    score: str = "prob",
    label: str = "target",
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute only ``n_positive`` and ``recall``, which unlike AUC do not require sorting scores."""
    return (
        _select_labelled_scores(df, by, score, label)
        .groupBy(*by)
        .agg(
            *_row_counts(),
            divide_or_zero(_true_positives(threshold), F.sum("positives")).alias(
                "recall"
            ),
        )
        .drop("n_rows")
    )


def auc_bounds(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    score: str = "prob",
    label: str = "target",
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate ``auc`` to within ``max_error``. The exact value lies in ``[auc_low, auc_high]``.

    Requires two scans and shuffles only histograms. Scores are binned at quantiles of the negatives,
    and each edge gets its own bin, so frequent ties are counted exactly. The order of a pair is
    unknown only between adjacent edges, which enclose less than ``2 * max_error`` of the negatives.
    """
    depth = math.ceil(math.log2(1 / max_error))
    labelled = _select_labelled_scores(df, by, score, label)
    negatives = labelled.filter(F.col("negatives") > 0)
    edges = estimated_quantiles(
        negatives, "score", quantile_probabilities(2**depth)[1:-1], max_error / 4, by
    )

    indexed = Lookup(edges, by).attach(labelled, "edges").withColumn("_cut", F.lit(0))
    for step in (2**level for level in reversed(range(depth))):
        next_index = F.expr(f"_cut + if(edges[_cut + {step - 1}] < score, {step}, 0)")
        indexed = indexed.withColumn("_cut", next_index)
    # Even bins hold scores between two edges; odd bins hold scores equal to an edge.
    bins = (
        indexed.withColumn("_bin", F.expr("2 * _cut + int(get(edges, _cut) <=> score)"))
        .groupBy(*by, "_bin")
        .agg(*_label_sums())
        .withColumn("_lower", sum_preceding("negatives", by, "_bin"))
    )

    def estimate_auc(unknown_pair_weight: int) -> Column:
        same_bin_weight = F.col("negatives") * F.when(
            F.col("_bin") % 2 == 1, 1
        ).otherwise(unknown_pair_weight)
        half_wins = _count_weighted_pairs(2 * F.col("_lower") + same_bin_weight).cast(
            "double"
        )
        return F.try_divide(half_wins / 2, _count_all_pairs())

    return bins.groupBy(*by).agg(
        *_row_counts(),
        estimate_auc(1).alias("auc"),
        estimate_auc(0).alias("auc_low"),
        estimate_auc(2).alias("auc_high"),
    )


def roc_curve(
    df: DataFrame, *, score: str = "prob", label: str = "target"
) -> DataFrame:
    """Compute counts, recall, false-positive rate and precision at each distinct score threshold."""
    curve = with_running_totals(
        _aggregate_by_score(_select_labelled_scores(df, (), score, label), ()),
        [F.desc("score")],
        {"true_positives": "positives", "false_positives": "negatives"},
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return curve.select(
        F.col("score").alias("threshold"),
        true_positives,
        false_positives,
        divide_or_zero(true_positives, "true_positives_overall").alias("recall"),
        divide_or_zero(false_positives, "false_positives_overall").alias(
            "false_positive_rate"
        ),
        (true_positives / (true_positives + false_positives)).alias("precision_rate"),
    )


def _select_labelled_scores(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    return df.filter(is_finite(score) & is_labelled(label)).select(
        *by,
        F.col(score).alias("score"),
        F.col(label).cast("bigint").alias("positives"),
        (1 - F.col(label)).cast("bigint").alias("negatives"),
    )


def _aggregate_by_score(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    return labelled.groupBy(*by, "score").agg(*_label_sums())


def _label_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _true_positives(threshold: float) -> Column:
    return F.sum(F.when(F.col("score") >= threshold, F.col("positives")))


def _row_counts() -> list[Column]:
    return [
        F.coalesce(F.sum("positives") + F.sum("negatives"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("positives"), F.lit(0)).alias("n_positive"),
    ]


def _count_weighted_pairs(weight: Column) -> Column:
    """Sum ``positives * weight`` as decimals: pair counts overflow 64 bits at a few billion rows."""
    return F.sum(_to_decimal(F.col("positives")) * _to_decimal(weight))


def _count_all_pairs() -> Column:
    return (_to_decimal(F.sum("positives")) * _to_decimal(F.sum("negatives"))).cast(
        "double"
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18, 0)")
