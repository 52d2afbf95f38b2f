"""End-to-end campaign jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from propensa.models.trees import load_latest_models
from propensa.operators.ranking import rank_customers
from propensa.operators.splits import in_month
from propensa.plans import campaign, report
from propensa.queries.inputs import VALIDATION_MONTH
from propensa.queries.training import SHORT_BUDGET, SHORT_FOLDS, quick_settings
from propensa.session import new_workspace_path
from propensa.settings import Tracking, Training
from propensa.sources.delimited import read_scored, write_scored
from propensa.sources.run_log import RunLog
from propensa.sources.tables import SCHEMAS, read_or_empty, read_table, table_path


def campaign_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2020, 1, 15, 6),
    budget: Training = SHORT_BUDGET,
    folds: int = SHORT_FOLDS,
) -> DataFrame:
    """Run the monthly pipeline, on a small budget by default. Returns the replica with ``row_id``."""
    return campaign.run_campaign(
        spark, quick_settings(spark, data_dir, budget, folds), run_time
    )


def campaign_run_saved_model(
    spark: SparkSession,
    data_dir: str,
    month: int = 202001,
    run_time: datetime = datetime(2020, 2, 15, 6),
) -> DataFrame:
    """Score, rank and export a new month with the latest saved model, without retraining."""
    models = load_latest_models(read_table(spark, data_dir, "model_trees"))
    if not models:
        return campaign.empty_replica(spark)
    settings = quick_settings(spark, data_dir)
    return campaign.run_with_saved_model(spark, settings, models[0], month, run_time)


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard tables and return row counts. Tables with missing input are empty."""
    folder = new_workspace_path(spark, "report")
    feed = read_or_empty(
        spark, table_path(data_dir, "scored_rows"), SCHEMAS["scored_rows"]
    )
    ranked = rank_customers(feed.filter(in_month(VALIDATION_MONTH)))
    write_scored(ranked, f"{folder}/scored.csv", "score_id")
    scored = read_scored(spark, f"{folder}/scored.csv", "score_id")
    sections = report.scored_sections(scored, "score_id")
    sections |= report.run_log_sections(RunLog(spark, data_dir), Tracking.experiment)
    return report.publish_sections(spark, sections, f"{folder}/reports")
