"""Score and feature drift, measured by the population stability index (PSI).

A *baseline* stores, for each group, the inner quantile ``edges`` of a model's training values and
the ``baseline_counts`` of the resulting bins. New values are counted in the same bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.binning import drift_bin, quantile_probabilities
from propensa.functions.cleaning import as_column, finite, is_finite
from propensa.functions.metrics import psi, psi_flag, psi_term, normalize_counts
from propensa.operators.lookup import Lookup
from propensa.operators.quantiles import (
    QuantileEstimator,
    estimated_column_quantiles,
    exact_quantiles,
)
from propensa.session import create_small_dataframe
from propensa.settings import Preparation

BINS = 10


def compute_baseline(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    value: str = "prob",
    n_bins: int = BINS,
    estimate: QuantileEstimator | None = None,
) -> Lookup:
    """Compute the exact baseline from each group's finite values."""
    valid_df = df.filter(is_finite(value))
    probabilities = quantile_probabilities(n_bins)[1:-1]
    quantiles = exact_quantiles(
        valid_df, value, probabilities, by, round_up=True, estimate=estimate
    )
    counts = F.zip_with(
        F.array_append("n_below", F.col("n_rows")),
        F.array_prepend("n_below", F.lit(0).cast("bigint")),
        lambda n_below_upper, n_below_lower: n_below_upper - n_below_lower,
    )
    return Lookup(quantiles.select(*by, "edges", counts.alias("baseline_counts")), by)


def drift(
    df: DataFrame,
    baseline: Lookup,
    by: Sequence[str] = (),
    *,
    value: str = "prob",
    n_bins: int = BINS,
) -> DataFrame:
    """Compute ``n_rows``, bin ``counts``, ``psi_score`` and ``psi_flag`` for each group.

    ``by`` must include the baseline's keys, and ``df`` may be a streaming DataFrame. The PSI is
    null if either the baseline or the new data has no values.
    """
    histograms = (
        baseline.attach(df.filter(is_finite(value)), "edges")
        .withColumn("_bin", drift_bin(value, "edges", n_bins))
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), _bin_counts(n_bins))
    )
    return _with_psi(baseline.attach(histograms, "edges", "baseline_counts"))


def explode_drift_bins(drift_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode the result of ``drift`` into one row per bin to show where the distribution shifted."""
    bins = drift_df.filter(F.col("psi_score").isNotNull()).select(
        "*", F.posexplode("counts").alias("bin_no", "n_val")
    )
    bin_no = F.col("bin_no")
    train_share = normalize_counts("baseline_counts")[bin_no]
    val_share = normalize_counts("counts")[bin_no]
    return bins.select(
        *by,
        bin_no,
        F.get("edges", bin_no - 1).alias("lower_edge"),
        F.get("edges", bin_no).alias("upper_edge"),
        F.col("baseline_counts")[bin_no].alias("n_train"),
        "n_val",
        train_share.alias("train_share"),
        val_share.alias("val_share"),
        psi_term(train_share, val_share).alias("psi_term"),
    )


def compute_feature_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    fill_value: float = Preparation.fill_value,
) -> DataFrame:
    """Compute the exact PSI of each feature between two DataFrames.

    Missing values are imputed with ``fill_value``, so an upstream feed outage shows up as drift.
    """
    reference, current = (
        _unpivot_features(df, features, fill_value) for df in (reference_df, current_df)
    )
    estimate = _build_quantile_estimator(reference_df, features, fill_value)
    baseline = compute_baseline(
        reference, ["feature_no"], value="value", estimate=estimate
    )
    drift_df = drift(current, baseline, ["feature_no"], value="value")
    names = create_small_dataframe(
        reference_df.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    return names.join(drift_df, "feature_no", "left").select(
        "feature", "psi_score", "psi_flag"
    )


def screen_feature_drift(
    df: DataFrame,
    features: Sequence[str],
    validation_month: int,
    fill_value: float = Preparation.fill_value,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute the PSI per feature and month against all rows outside ``validation_month``.

    Only the ``edges`` are approximate. One more scan computes both monthly and baseline counts.
    """
    unpivoted = _unpivot_features(df, features, fill_value, keep=["p_codmes"])
    in_baseline = ~F.col("p_codmes").eqNullSafe(validation_month)
    estimate = _build_quantile_estimator(df.filter(in_baseline), features, fill_value)
    edges = Lookup(
        estimate(quantile_probabilities(BINS)[1:-1], rank_error), ["feature_no"]
    )
    feature_window = Window.partitionBy("feature_no")
    baseline_counts = F.array(
        *(
            F.sum(F.when(in_baseline, F.col("counts")[i])).over(feature_window)
            for i in range(BINS)
        )
    )
    histograms = (
        edges.attach(unpivoted, "edges")
        .withColumn("_bin", drift_bin("value", "edges", BINS))
        .groupBy("feature_no", "p_codmes")
        .agg(F.count("*").alias("n_rows"), _bin_counts(BINS))
        .withColumn("baseline_counts", baseline_counts)
    )
    return (
        _with_psi(edges.attach(histograms, "edges"))
        .filter(F.col("p_codmes").isNotNull() & F.col("edges").isNotNull())
        .withColumn("feature", F.lit(list(features))[F.col("feature_no")])
        .select("feature", "p_codmes", "n_rows", "edges", "psi_score", "psi_flag")
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], fill_value: float, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, keyed by feature index, which is far cheaper to group by than a name."""
    feature_array = F.array(*(as_column(name).cast("double") for name in features))
    unpivoted = df.select(
        *keep, F.posexplode(feature_array).alias("feature_no", "value")
    )
    return unpivoted.withColumn("value", _fill_missing("value", fill_value))


def _build_quantile_estimator(
    df: DataFrame, features: Sequence[str], fill_value: float
) -> QuantileEstimator:
    columns = [_fill_missing(name, fill_value) for name in features]
    return partial(estimated_column_quantiles, df, columns, "feature_no")


def _fill_missing(column: str, fill_value: float) -> Column:
    return F.coalesce(
        finite(as_column(column).cast("double")), F.lit(float(fill_value))
    )


def _bin_counts(n_bins: int) -> Column:
    counts_sql = ", ".join(f"count_if(_bin = {bin_no})" for bin_no in range(n_bins))
    return F.expr(f"array({counts_sql})").alias("counts")


def _with_psi(histograms: DataFrame) -> DataFrame:
    psi_df = histograms.withColumn("psi_score", psi("baseline_counts", "counts"))
    return psi_df.withColumn("psi_flag", psi_flag("psi_score"))
