"""Drift and model performance queries for the score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.binning import quantile_probabilities
from propensa.functions.cleaning import is_finite
from propensa.operators import accuracy, calibration, deciles, drift, quantiles
from propensa.operators.profiling import get_feature_columns
from propensa.operators.ranking import TLV, with_lifetime_value
from propensa.operators.splits import split_temporal
from propensa.plans.monitor import monitor, monitor_segments
from propensa.queries.inputs import (
    VALIDATION_MONTH,
    customers,
    read_dated_scores,
    scores,
    training_scores,
    read_unseen_scores,
    read_validation_scores,
)
from propensa.session import new_workspace_path
from propensa.sources.monitoring_files import read_monitoring, write_monitoring


def monitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation month's monitoring reports and return PSI, drift flag, AUC and recall."""
    output_dir = new_workspace_path(spark, "monitoring")
    report = monitor(
        training_scores(spark, data_dir), read_validation_scores(spark, data_dir)
    )
    write_monitoring(spark, report, output_dir)
    return read_monitoring(spark, output_dir)


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI and drift flag of the validation scores against the training scores."""
    return _validation_drift(spark, data_dir).select("psi_score", "psi_flag")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation proportions and the PSI contribution per training decile."""
    return drift.explode_drift_bins(_validation_drift(spark, data_dir))


def psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's PSI against the training scores."""
    baseline = drift.compute_baseline(training_scores(spark, data_dir))
    monthly_drift_df = drift.drift(scores(spark, data_dir), baseline, ["p_codmes"])
    return monthly_drift_df.select("p_codmes", "n_rows", "psi_score", "psi_flag")


def monitor_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation month's PSI and AUC per customer segment."""
    return monitor_segments(
        scores(spark, data_dir),
        customers(spark, data_dir),
        "segmento",
        VALIDATION_MONTH,
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PSI between the modelling rows and the validation month."""
    customers_df = customers(spark, data_dir)
    modelling_df, validation_df = split_temporal(customers_df, VALIDATION_MONTH)
    return drift.compute_feature_drift(
        modelling_df, validation_df, get_feature_columns(customers_df)
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per feature and month, binned by approximate deciles of the modelling rows."""
    customers_df = customers(spark, data_dir)
    return drift.screen_feature_drift(
        customers_df, get_feature_columns(customers_df), VALIDATION_MONTH
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC over all out-of-sample rows."""
    return accuracy.accuracy(read_unseen_scores(spark, data_dir)).drop("recall")


def recall_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample recall, treating scores of at least 0.5 as positive predictions."""
    return accuracy.recall_at(read_unseen_scores(spark, data_dir))


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's exact AUC and recall on out-of-sample rows."""
    return accuracy.accuracy(read_unseen_scores(spark, data_dir), ["p_codmes"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, precision and false-positive rate at every distinct score threshold."""
    return accuracy.roc_curve(read_unseen_scores(spark, data_dir))


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact score decile edges per month, from minimum (edge 0) to maximum (edge 10)."""
    finite_scores_df = scores(spark, data_dir).filter(is_finite("prob"))
    return (
        quantiles.exact_quantiles(
            finite_scores_df, "prob", quantile_probabilities(10), ["p_codmes"]
        )
        .select("*", F.posexplode("edges").alias("edge_no", "edge"))
        .select("p_codmes", "edge_no", "n_rows", "edge")
    )


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inner score decile edges per month and overall (``all``), within 0.05% rank error."""
    periods = F.explode(F.array(F.col("p_codmes").cast("string"), F.lit("all")))
    df = (
        read_dated_scores(spark, data_dir)
        .filter(is_finite("prob"))
        .withColumn("period_name", periods)
    )
    return (
        quantiles.estimated_quantiles(
            df, "prob", quantile_probabilities(10)[1:-1], 0.0005, ["period_name"]
        )
        .select("*", F.posexplode("edges").alias("position", "edge"))
        .select(
            "period_name", (F.col("position") + 1).alias("edge_no"), "n_rows", "edge"
        )
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a score decile to each validation row, where decile 1 has the highest propensity."""
    return deciles.with_decile(
        read_validation_scores(spark, data_dir).select("score_id", "prob")
    )


def recall_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation positives per score decile, with cumulative recall in both directions."""
    return deciles.recall_by_decile(read_validation_scores(spark, data_dir))


def decile_lift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample predicted and actual response rates and lift per month and decile."""
    unseen_df = read_dated_scores(spark, data_dir).filter(~F.col("in_train"))
    return deciles.decile_lift(unseen_df, ["p_codmes"])


def _validation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = drift.compute_baseline(training_scores(spark, data_dir))
    return drift.drift(read_validation_scores(spark, data_dir), baseline)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's Brier score and log loss on out-of-sample rows."""
    return calibration.calibration(read_unseen_scores(spark, data_dir), ["p_codmes"])


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the validation scores on earlier months' outcomes and recompute their TLVs."""
    history_df = read_unseen_scores(spark, data_dir).filter(
        F.col("p_codmes") < VALIDATION_MONTH
    )
    calibrated_df = calibration.recalibrate(
        read_validation_scores(spark, data_dir), history_df
    )
    tlv_input_df = calibrated_df.withColumns(
        {"delivered": F.col("prob"), "prob": F.col("prob_calibrated")}
    )
    original_prob = F.col("delivered").alias("prob")
    return with_lifetime_value(tlv_input_df).select(
        "score_id", original_prob, "prob_calibrated", TLV
    )
