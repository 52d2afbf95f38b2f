"""Evaluation and comparison of saved models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.cleaning import is_labelled
from propensa.models.scoring import probabilities, with_features
from propensa.models.stopping import staged_auc, stop_early
from propensa.models.trees import TreeModel, iter_model_batches
from propensa.operators.accuracy import accuracy
from propensa.operators.deciles import decile_shift
from propensa.session import materialize, create_small_dataframe
from propensa.settings import Preparation, Training


def early_stopping_curves(
    holdout: DataFrame,
    trees: DataFrame,
    patience: int = Training.patience,
    settings: Preparation = Preparation(),
) -> DataFrame:
    """Replay early stopping for every saved model to find its best round by holdout AUC."""

    def compute_curves(models: Sequence[TreeModel]) -> DataFrame:
        features_df = with_features(holdout, models, settings)
        curves = staged_auc(
            features_df, models, [F.lit(True)] * len(models), settings.label
        )
        return stop_early(curves, patience).withColumn(
            "model_dir", _lookup_model_name(models)
        )

    schema = "model_dir string, round_no int, holdout_auc double, is_best boolean"
    return _evaluate_all_models(trees, compute_curves, schema)


def monthly_accuracy(
    customers: DataFrame, trees: DataFrame, settings: Preparation = Preparation()
) -> DataFrame:
    """Compute AUC and recall per saved model and month. The newer model wins ``is_best`` ties."""
    labelled_df = customers.filter(
        F.col("p_codmes").isNotNull() & is_labelled(settings.label)
    )

    def compute_metrics(models: Sequence[TreeModel]) -> DataFrame:
        features_df = with_features(labelled_df, models, settings)
        exploded_probs = F.posexplode(probabilities(features_df, models)).alias(
            "model_no", "prob"
        )
        scored_df = features_df.select("p_codmes", settings.label, exploded_probs)
        metrics_df = accuracy(scored_df, ["model_no", "p_codmes"], label=settings.label)
        return metrics_df.withColumn("model_dir", _lookup_model_name(models))

    schema = "model_dir string, p_codmes int, n_rows bigint, auc double, recall double"
    rank_window = Window.partitionBy("p_codmes").orderBy(
        F.desc("auc"), F.desc("model_dir")
    )
    is_best = F.col("auc").isNotNull() & (F.row_number().over(rank_window) == 1)
    return _evaluate_all_models(trees, compute_metrics, schema).withColumn(
        "is_best", is_best
    )


def replacement_shift(
    customers: DataFrame,
    old: TreeModel,
    new: TreeModel,
    settings: Preparation = Preparation(),
) -> DataFrame:
    """Count the rows and buyers in each decile transition when ``new`` replaces ``old``."""
    features_df = with_features(customers, [old, new], settings)
    probs = probabilities(features_df, [old, new])
    scored_df = materialize(
        features_df.select(settings.label, probs[0].alias("old"), probs[1].alias("new"))
    )
    return decile_shift(scored_df, "old", "new", settings.label)


def _lookup_model_name(models: Sequence[TreeModel]) -> Column:
    return F.lit([model.name for model in models])[F.col("model_no")]


def _evaluate_all_models(
    trees: DataFrame, evaluate: Callable[[Sequence[TreeModel]], DataFrame], schema: str
) -> DataFrame:
    """Evaluate the models in broadcast-sized batches, one scan per batch, and union the results."""
    empty_df = create_small_dataframe(trees.sparkSession, [], schema)
    results: list[DataFrame] = []
    for models in iter_model_batches(trees):
        if results:
            # Materialize the previous batch to release its models before broadcasting the next.
            results[-1] = materialize(results[-1])
        results.append(evaluate(models).select(*empty_df.columns))
    return reduce(lambda acc, df: acc.union(df), results, empty_df)
