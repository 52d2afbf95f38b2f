"""Apply and compare saved models, and evaluate past contests from their stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.models import comparison
from propensa.models.explaining import explain, feature_importance
from propensa.models.scoring import score
from propensa.models.trees import load_latest_models
from propensa.operators import accuracy, contest
from propensa.operators.splits import in_month, split_temporal
from propensa.queries.inputs import VALIDATION_MONTH, customers
from propensa.session import new_workspace_path, create_small_dataframe
from propensa.sources.tables import read_table


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer row's purchase probability with the latest saved model."""
    schema = (
        "row_id bigint, p_codmes int, key_value string, model_dir string, prob double"
    )
    models = load_latest_models(_read_model_trees(spark, data_dir))
    if not models:
        return create_small_dataframe(spark, [], schema)
    return score(customers(spark, data_dir), models[0]).select(
        "row_id",
        "p_codmes",
        "key_value",
        F.lit(models[0].name).alias("model_dir"),
        "prob",
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's odds multiplier per validation row, using the latest model.

    Also writes the Shapley values and global feature importance to Parquet.
    """
    models = load_latest_models(_read_model_trees(spark, data_dir))
    if not models:
        schema = "row_id bigint, feature string, odds_factor double, base_odds double"
        return create_small_dataframe(spark, [], schema)
    baseline_df, validation_df = split_temporal(
        customers(spark, data_dir), VALIDATION_MONTH
    )
    explanations_df = explain(validation_df, baseline_df, models[0])
    shapley_df = explanations_df.select(
        "row_id", "feature", "shapley_value", "base_log_odds"
    )
    output_dir = new_workspace_path(spark, "explanations")
    shapley_df.write.parquet(f"{output_dir}/values")
    stored_df = spark.read.schema(shapley_df.schema).parquet(f"{output_dir}/values")
    feature_importance(stored_df).write.parquet(f"{output_dir}/importance")
    odds_factor = F.exp("shapley_value")
    base_odds = F.exp("base_log_odds")
    return stored_df.select(
        "row_id",
        "feature",
        odds_factor.alias("odds_factor"),
        base_odds.alias("base_odds"),
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's validation AUC per boosting round, up to early stopping."""
    holdout_df = customers(spark, data_dir).filter(in_month(VALIDATION_MONTH))
    return comparison.early_stopping_curves(
        holdout_df, _read_model_trees(spark, data_dir)
    )


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all saved models on each month's outcomes to identify rollback candidates."""
    return comparison.monthly_accuracy(
        customers(spark, data_dir), _read_model_trees(spark, data_dir)
    )


def model_decile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation month's decile migration from the previous model to the latest."""
    models = load_latest_models(_read_model_trees(spark, data_dir), 2)
    if len(models) < 2:
        schema = "old_decil int, new_decil int, n_rows bigint, n_positive bigint"
        return create_small_dataframe(spark, [], schema)
    validation_df = customers(spark, data_dir).filter(in_month(VALIDATION_MONTH))
    return comparison.replacement_shift(validation_df, old=models[1], new=models[0])


def auc_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each past contest's leaderboard with train AUC, test AUC and the decay between them."""
    return contest.leaderboard(_read_candidate_scores(spark, data_dir), ["contest"])


def pick_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each contest's champion: the highest test AUC without overfitting, or ``none``."""
    return contest.select_champions(_read_candidate_scores(spark, data_dir), "contest")


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's train and test AUC to within 0.002, with guaranteed bounds."""
    return accuracy.auc_bounds(
        _read_candidate_scores(spark, data_dir), ["contest", "ml_name", "is_test"]
    )


def _read_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_trees")


def _read_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_scores")
