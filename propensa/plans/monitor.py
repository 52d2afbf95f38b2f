"""The monitoring stage: measure score drift and the model's ranking performance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import is_finite, null_if_missing
from propensa.operators.accuracy import accuracy
from propensa.operators.deciles import recall_by_decile
from propensa.operators.drift import compute_baseline, drift
from propensa.operators.lookup import salted_left_join
from propensa.operators.splits import in_month
from propensa.session import materialize, run_parallel_jobs
from propensa.settings import Preparation
from propensa.sources.monitoring_files import MonitoringReport

logger = logging.getLogger(__name__)


def monitor(
    train_scores: DataFrame,
    val_scores: DataFrame,
    label: str = "target",
    *,
    strict: bool = False,
) -> MonitoringReport:
    """Evaluate the validation month's ``prob`` against the training baseline and the labels.

    Drift alerts are reported rather than raised, because pausing a campaign is a manual decision.
    """
    drift_row, accuracy_row, deciles = run_parallel_jobs(
        val_scores.sparkSession,
        lambda: drift(val_scores, compute_baseline(train_scores)).first(),
        lambda: accuracy(val_scores, label=label).first(),
        lambda: recall_by_decile(val_scores, label=label, strict=strict).collect(),
    )
    report = MonitoringReport(
        drift_row["psi_score"],
        drift_row["psi_flag"],
        accuracy_row["auc"],
        accuracy_row["recall"],
        deciles,
    )
    level = logging.INFO if report.psi_flag == "OK" else logging.WARNING
    logger.log(level, "Score drift is %s: %s", report.psi_flag, report.metrics)
    return report


def monitor_segments(
    scored: DataFrame,
    customers: DataFrame,
    segment: str,
    validation_month: int,
    rules: Preparation = Preparation(),
) -> DataFrame:
    """Compute PSI and AUC per customer segment, using its ``in_train`` scores as the baseline.

    Scores with no matching customer or a missing segment value are grouped in the null segment.
    """
    filtered = scored.filter(
        is_finite("prob") & (F.col("in_train") | in_month(validation_month))
    )
    segments = customers.select(
        "row_id",
        null_if_missing(customers.schema[segment], rules.missing_tokens).alias(segment),
    )
    scores = filtered.select("row_id", "p_codmes", "in_train", "prob", rules.label)
    joined = materialize(salted_left_join(scores, segments, ["row_id"]).drop("row_id"))

    val_scores = joined.filter(in_month(validation_month))
    drift_df = drift(
        val_scores, compute_baseline(joined.filter("in_train"), [segment]), [segment]
    )
    accuracy_df = accuracy(val_scores, [segment], label=rules.label)
    return drift_df.join(
        accuracy_df.select(F.col(segment).alias("_segment"), "auc"),
        F.col(segment).eqNullSafe(F.col("_segment")),
        "left",
    ).select(segment, "n_rows", "psi_score", "auc")
