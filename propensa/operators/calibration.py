"""Probability calibration metrics and isotonic recalibration.

AUC depends only on the ranking of the scores, but lifetime value multiplies by their actual values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column, is_labelled

# Likelihoods are clipped to this minimum so log loss stays finite for a wrong prediction of 0 or 1.
MIN_LIKELIHOOD = 1e-15


def calibration(
    df: DataFrame, by: Sequence[str] = (), *, score: str = "prob", label: str = "target"
) -> DataFrame:
    """Compute mean score, response rate, Brier score and log loss over valid, labelled probabilities."""
    prob, outcome = as_column(score), as_column(label)
    likelihood = F.when(outcome == 1, prob).otherwise(1 - prob)
    return (
        _filter_labelled_probabilities(df, score, label)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(outcome == 1).alias("n_positive"),
            F.avg(prob).alias("mean_prob"),
            F.avg(outcome).alias("response_rate"),
            F.avg((prob - outcome) * (prob - outcome)).alias("brier_score"),
            F.avg(-F.ln(F.greatest(likelihood, F.lit(MIN_LIKELIHOOD)))).alias(
                "log_loss"
            ),
        )
    )


def recalibrate(
    df: DataFrame, history: DataFrame, *, score: str = "prob", label: str = "target"
) -> DataFrame:
    """Add ``prob_calibrated``, the response rate predicted by isotonic regression on ``history``.

    The fit interpolates linearly between historical scores and is constant outside their range.
    Scores outside [0, 1] are set to null. The result is null for those rows, or if there is no
    usable history. Tied scores are aggregated first; each range of distinct scores is then pooled
    in its own task, and only the pool boundaries are collected.
    """
    cleaned = df.withColumn(score, F.when(_is_probability(score), as_column(score)))
    labelled = _filter_labelled_probabilities(history, score, label)
    if labelled.isEmpty():
        return cleaned.withColumn("prob_calibrated", F.lit(None).cast("double"))
    # Adding zero normalizes -0.0 to 0.0, since MLlib sorts -0.0 below 0.0.
    feature = as_column(score).cast("double") + 0.0
    response_rates = labelled.groupBy(feature.alias("_point")).agg(
        F.avg(as_column(label)).alias("_rate"), F.count("*").alias("_rows")
    )
    regression = IsotonicRegression(
        featuresCol="_point",
        labelCol="_rate",
        weightCol="_rows",
        predictionCol="_fitted",
    )
    predictions = regression.fit(response_rates).transform(
        cleaned.withColumn("_point", feature)
    )
    rate = F.col("_fitted")
    clipped_rate = F.when(rate < 0, 0.0).when(rate > 1, 1.0).otherwise(rate)
    return predictions.withColumn("prob_calibrated", clipped_rate).drop(
        "_point", "_fitted"
    )


def _filter_labelled_probabilities(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.filter(_is_probability(score) & is_labelled(label))


def _is_probability(score: str) -> Column:
    return as_column(score).between(0, 1)
