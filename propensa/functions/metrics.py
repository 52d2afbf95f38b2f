"""Formulas for drift, recall and overfitting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column

# Population stability index (PSI): the smoothing value for empty bins and the two alert thresholds.
EMPTY_BIN_SHARE = 1e-6
PSI_WARN = 0.10
PSI_ALERT = 0.25

# Minimum score for classifying a customer as a predicted buyer.
DECISION_THRESHOLD = 0.5


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def array_sum(counts: Column | str) -> Column:
    """Sum an array of counts."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def normalize_counts(counts: Column | str) -> Column:
    """Convert an array of counts to proportions; elements are null if the sum is 0."""
    return F.transform(counts, lambda count: F.try_divide(count, array_sum(counts)))


def psi_term(baseline_share: Column, current_share: Column) -> Column:
    """Compute one bin's contribution to the PSI."""
    baseline, current = (
        F.when(share == 0, EMPTY_BIN_SHARE).otherwise(share)
        for share in (baseline_share, current_share)
    )
    return (current - baseline) * F.ln(current / baseline)


def psi(baseline_counts: Column | str, current_counts: Column | str) -> Column:
    """Compute the PSI between two histograms with the same bins; null if either is empty."""
    terms = F.zip_with(
        normalize_counts(baseline_counts), normalize_counts(current_counts), psi_term
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def psi_flag(score: Column | str) -> Column:
    """Classify a PSI as ``OK``, ``WARN`` or ``ALERT``. Thresholds are inclusive lower bounds."""
    value = as_column(score)
    return (
        F.when(value >= PSI_ALERT, "ALERT")
        .when(value >= PSI_WARN, "WARN")
        .when(value.isNotNull(), "OK")
    )


def auc_decay(auc_train: Column | str, auc_test: Column | str) -> Column:
    """Compute the percentage drop from training AUC to test AUC."""
    train_col = as_column(auc_train)
    test_col = as_column(auc_test)
    decay = F.when(train_col > 0, (train_col - test_col) / train_col * 100).otherwise(
        math.inf
    )
    return F.when(train_col.isNotNull() & test_col.isNotNull(), decay)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
