"""Backtest monthly retraining to measure out-of-time accuracy and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions.metrics import auc_decay
from propensa.models.boosting import Fit, TrainingTable
from propensa.models.families import Recipe
from propensa.models.scoring import probabilities
from propensa.models.trees import TreeModel
from propensa.operators.accuracy import accuracy
from propensa.operators.drift import compute_baseline, drift
from propensa.session import materialize, run_parallel_jobs, create_small_dataframe


def walk_forward(
    df: DataFrame,
    months: Sequence[int],
    recipe: Recipe,
    n_trees: int,
    label: str = "target",
    seed: int = 42,
) -> DataFrame:
    """For each month, train on all earlier months and evaluate the model on that month.

    ``df`` is model input with ``p_codmes``. A month's metrics are null unless both label classes
    appear in that month and in its training data.
    """
    month = F.col("p_codmes")
    table = TrainingTable(df.filter(month <= max(months)), label, seed)
    counts = table.count_labels(
        [split for m in months for split in (month < m, month == m)]
    )
    split_counts = dict(zip(months, zip(counts[::2], counts[1::2])))
    valid_months = [
        m for m, (train, val) in split_counts.items() if train.has_both and val.has_both
    ]
    metrics = dict.fromkeys(months, (None,) * 4)
    if valid_months:
        fitted = table.fit([Fit(recipe, month < m) for m in valid_months], n_trees)
        metrics |= _evaluate_models(
            table, {m: fit.model for m, fit in zip(valid_months, fitted)}
        )

    summary = create_small_dataframe(
        df.sparkSession,
        [
            (m, train.n_rows, val.n_rows, *metrics[m])
            for m, (train, val) in split_counts.items()
        ],
        """p_codmes int, n_train bigint, n_val bigint, auc_train double, auc_val double,
        psi_score double, psi_flag string""",
    )
    decay = auc_decay("auc_train", "auc_val").alias("decay_percent")
    return summary.select(
        "p_codmes",
        "n_train",
        "n_val",
        "auc_train",
        "auc_val",
        decay,
        "psi_score",
        "psi_flag",
    )


def _evaluate_models(
    table: TrainingTable, models: Mapping[int, TreeModel]
) -> dict[int, tuple]:
    """Return each month's train AUC, validation AUC, PSI and PSI flag, scoring in a single scan."""
    scores = probabilities(table.rows, list(models.values()))
    by_month = F.explode(F.map_from_arrays(F.lit(list(models)), scores)).alias(
        "month", "prob"
    )
    scored = materialize(
        table.rows.select("p_codmes", table.label, by_month)
        .filter(F.col("p_codmes") <= F.col("month"))
        .select(
            "month",
            table.label,
            "prob",
            (F.col("p_codmes") == F.col("month")).alias("own"),
        )
    )
    train_df = scored.filter(~F.col("own"))
    val_df = scored.filter("own")
    accuracy_rows, drift_rows = run_parallel_jobs(
        scored.sparkSession,
        lambda: accuracy(scored, ["month", "own"], label=table.label).collect(),
        lambda: drift(
            val_df, compute_baseline(train_df, ["month"]), ["month"]
        ).collect(),
    )
    auc = {(row.month, row.own): row.auc for row in accuracy_rows}
    return {
        row.month: (
            auc[row.month, False],
            auc[row.month, True],
            row.psi_score,
            row.psi_flag,
        )
        for row in drift_rows
    }
