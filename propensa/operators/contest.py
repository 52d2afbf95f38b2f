"""Model selection: compare candidates and select a champion from those that do not overfit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.metrics import auc_decay
from propensa.operators.accuracy import accuracy
from propensa.settings import MODEL_FAMILIES, Training

NO_CHAMPION = "none"


def leaderboard(
    predictions: DataFrame,
    by: Sequence[str] = (),
    max_decay_pct: float = Training.max_decay_pct,
    label: str = "target",
) -> DataFrame:
    """Compute train and test AUC for each ``ml_name`` from ``prob``, splitting on ``is_test``.

    A candidate is ``eligible`` if its train-to-test AUC decay is strictly below ``max_decay_pct``.
    """

    def get_split_metric(in_split: Column, column: str) -> Column:
        return F.max(F.when(in_split, F.col(column)))

    is_test = F.col("is_test")
    is_train = ~F.col("is_test")
    decay = auc_decay("auc_train", "auc_test")
    return (
        accuracy(predictions, [*by, "ml_name", "is_test"], label=label)
        .groupBy(*by, "ml_name")
        .agg(
            F.coalesce(get_split_metric(is_train, "n_rows"), F.lit(0)).alias("n_train"),
            F.coalesce(get_split_metric(is_test, "n_rows"), F.lit(0)).alias("n_test"),
            get_split_metric(is_train, "auc").alias("auc_train"),
            get_split_metric(is_test, "auc").alias("auc_test"),
        )
        .withColumns(
            {
                "decay_percent": decay,
                "eligible": (decay < max_decay_pct).eqNullSafe(True),
            }
        )
    )


def with_champion(leaderboard_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``is_champion``, flagging the eligible candidate with the highest test AUC, if any.

    Ties are broken by position in ``MODEL_FAMILIES``, with unlisted names last in alphabetical order.
    """
    family_priority = F.nullif(
        F.array_position(F.lit(list(MODEL_FAMILIES)), F.col("ml_name")), F.lit(0)
    )
    rank_window = Window.partitionBy(*by, "eligible").orderBy(
        F.desc("auc_test"), family_priority.asc_nulls_last(), "ml_name"
    )
    return leaderboard_df.withColumn(
        "is_champion", F.col("eligible") & (F.row_number().over(rank_window) == 1)
    )


def select_champions(
    predictions: DataFrame,
    group_col: str,
    max_decay_pct: float = Training.max_decay_pct,
) -> DataFrame:
    """Return one row per ``group_col`` value with its champion's name and metrics, or ``none``."""

    def get_champion_value(column: str) -> Column:
        return F.max(F.when(F.col("is_champion"), F.col(column)))

    leaderboard_df = with_champion(
        leaderboard(predictions, [group_col], max_decay_pct), [group_col]
    )
    all_groups = predictions.select(group_col).distinct()
    return (
        leaderboard_df.unionByName(all_groups, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            F.coalesce(get_champion_value("ml_name"), F.lit(NO_CHAMPION)).alias(
                "champion"
            ),
            F.count_if("eligible").cast("int").alias("n_eligible"),
            get_champion_value("auc_test").alias("auc_test"),
            get_champion_value("decay_percent").alias("decay_percent"),
        )
    )
