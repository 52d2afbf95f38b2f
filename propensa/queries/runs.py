"""Queries for run history and run artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.operators import run_files, runs
from propensa.plans.report import publish_sections
from propensa.session import new_workspace_path
from propensa.settings import Tracking
from propensa.sources.tables import read_table

EXPERIMENT = Tracking.experiment


def scan_runs(
    spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT
) -> DataFrame:
    """Return an experiment's runs as a wide table of settings, metrics and champion model."""
    return runs.scan_runs(*_read_run_log(spark, data_dir), experiment)


def run_history(
    spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT
) -> DataFrame:
    """Publish each run's key metrics in chronological order, noting which series are empty."""
    output_dir = new_workspace_path(spark, "history")
    history_df = runs.run_history(*_read_run_log(spark, data_dir), experiment)
    publish_sections(spark, {"run_history": lambda: history_df}, output_dir)
    return spark.read.schema(history_df.schema).parquet(f"{output_dir}/run_history")


def latest_run_kpis(
    spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT
) -> DataFrame:
    """Return the latest run's champion and the latest monitoring PSI, drift flag, AUC and recall."""
    return runs.latest_run_kpis(
        *_read_run_log(spark, data_dir), _read_run_files(spark, data_dir), experiment
    )


def run_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize champion models, performance and severe drift frequency per experiment and month."""
    return runs.metric_trend(*_read_run_log(spark, data_dir))


def best_run_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the best model for each experiment and validation month."""
    return runs.best_run_per_month(*_read_run_log(spark, data_dir))


def run_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings that changed between consecutive runs, with the validation AUC delta."""
    return runs.setting_changes(*_read_run_log(spark, data_dir))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata of all saved champion models into one table."""
    return run_files.parse_model_catalog(_read_run_files(spark, data_dir))


def load_monitoring_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monitoring reports of all runs into one table, flagging corrupt files."""
    return run_files.parse_monitoring_reports(_read_run_files(spark, data_dir))


def load_recall_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recall-by-decile files of all runs into one table."""
    return run_files.parse_recall_tables(_read_run_files(spark, data_dir))


def _read_run_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "tracking_runs"),
        read_table(spark, data_dir, "tracking_entries"),
    )


def _read_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_files")
