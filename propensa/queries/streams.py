"""Run each streaming job until it has processed its entire source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.models.trees import load_latest_models
from propensa.operators.splits import in_month, previous_month
from propensa.queries.inputs import VALIDATION_MONTH, scores, training_scores
from propensa.session import new_workspace_path, create_small_dataframe
from propensa.sources.tables import read_table, stream_table
from propensa.streaming.ingest import ExtractIngestJob
from propensa.streaming.monitoring import DailyRecallJob, ScoreDriftJob
from propensa.streaming.ranking import (
    CustomerScoringJob,
    ProvisionalGroupsJob,
    TopCustomersJob,
)
from propensa.streaming.upserts import LatestScoresJob, RunProgressJob


def stream_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV lines and return load statistics per file."""
    job = ExtractIngestJob(spark, new_workspace_path(spark, "deliveries"))
    return job.catch_up(stream_table(spark, data_dir, "extract_lines"))


def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming customer rows with the latest saved model and add their TLV."""
    models = load_latest_models(read_table(spark, data_dir, "model_trees"))
    if not models:
        return create_small_dataframe(spark, [], CustomerScoringJob.COLUMNS)
    job = CustomerScoringJob(spark, new_workspace_path(spark, "scoring"), models[0])
    return job.catch_up(stream_table(spark, data_dir, "customer_months"))


def stream_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly score drift (PSI) against a fixed training baseline."""
    job = ScoreDriftJob(
        spark, new_workspace_path(spark, "drift"), training_scores(spark, data_dir)
    )
    return job.catch_up(_read_score_stream(spark, data_dir))


def stream_daily_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score stream's daily row count, invalid score count, mean score and recall."""
    return DailyRecallJob(spark, new_workspace_path(spark, "daily")).catch_up(
        _read_score_stream(spark, data_dir)
    )


def stream_execution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the validation month's provisional execution groups using the prior month's edges."""
    previous_month_df = scores(spark, data_dir).filter(
        in_month(previous_month(VALIDATION_MONTH))
    )
    job = ProvisionalGroupsJob(
        spark, new_workspace_path(spark, "groups"), VALIDATION_MONTH, previous_month_df
    )
    return job.catch_up(_read_score_stream(spark, data_dir)).drop(
        "p_codmes", "key_value"
    )


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each month's top 20 rows by TLV as scores arrive."""
    return TopCustomersJob(spark, new_workspace_path(spark, "top")).catch_up(
        _read_score_stream(spark, data_dir)
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest score per customer row from a stream with duplicates and updates."""
    return LatestScoresJob(spark, new_workspace_path(spark, "latest")).catch_up(
        _read_score_stream(spark, data_dir)
    )


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's champion and validation metrics as tracking entries arrive."""
    runs_df = read_table(spark, data_dir, "tracking_runs")
    job = RunProgressJob(spark, new_workspace_path(spark, "runs"), runs_df)
    return job.catch_up(stream_table(spark, data_dir, "tracking_entries"))


def _read_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "scored_rows")
