"""The monthly campaign pipeline, from the customer table to the replica.

A run is identified by its settings and run time. Restarting with the same values skips completed
stages; a new run time starts a new run, which overwrites the month's outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from propensa.functions.cleaning import as_column
from propensa.models.scoring import probabilities, score, with_features
from propensa.models.trees import TreeModel
from propensa.operators.contest import NO_CHAMPION
from propensa.operators.preparation import normalize_nulls, round_fractional_columns
from propensa.operators.ranking import rank_customers, to_replica, with_lifetime_value
from propensa.operators.run_files import METADATA_SUFFIX, MONITORING_FILE, RECALL_FILE
from propensa.operators.runs import TUNED_PARAM_PREFIX
from propensa.operators.validation import require_columns
from propensa.plans.monitor import monitor
from propensa.plans.past_runs import (
    MODEL,
    SCORED_TABLE,
    archive_scored_table,
    get_run_log,
)
from propensa.plans.prepare import Prepared, load_prepared, prepare, store_prepared
from propensa.plans.stages import StageRunner
from propensa.plans.train import hold_contest, save_champion
from propensa.session import computed_once, run_parallel_jobs, create_small_dataframe
from propensa.settings import Settings, fingerprint
from propensa.sources import files
from propensa.sources.customers import read_customers
from propensa.sources.delimited import REPLICA_SCHEMA, write_replica, write_scored
from propensa.sources.model_store import ModelStore, load_model, read_metadata
from propensa.sources.monitoring_files import write_monitoring
from propensa.sources.run_log import Run

logger = logging.getLogger(__name__)


def run_campaign(
    spark: SparkSession,
    settings: Settings,
    run_time: datetime,
    run_id: str | None = None,
    on_stage: Callable[[str], None] | None = None,
    adapt_input: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Prepare, train, monitor, rank and export the validation month, logging the run's progress.

    Returns the replica with each row's ``row_id``. If every candidate overfits, the run is logged
    with the champion ``none``, nothing is saved or exported, and the result is empty. ``run_id``
    identifies the run in the log, and ``on_stage`` is called with each stage's name as it starts.

    ``adapt_input`` transforms the customer table on read, so variants do not require a copy. These
    runs are distinguished only by ``run_id``, so it must be unique for each variant.
    """
    if adapt_input and not run_id:
        raise ValueError("A run on adapted input needs a run_id of its own")
    run_hash = fingerprint(settings, run_time, run_id)
    campaign = _CampaignRun(spark, settings, run_time, run_hash, on_stage)
    run = Run(
        run_id or run_hash,
        settings.tracking.experiment,
        run_time,
        params=_settings_to_params(settings),
    )
    with get_run_log(spark, settings).following(run) as save_progress:
        prepared = campaign.prepare(adapt_input)
        run.metrics["cols_dropped_nan"] = len(prepared.dropped)
        save_progress()

        model_folder = campaign.train(prepared)
        if model_folder is None:
            logger.warning(
                "No candidate is within the overfitting limit; nothing is exported"
            )
            run.tags["champion"] = NO_CHAMPION
            return empty_replica(spark)
        _log_champion(spark, run, model_folder)
        save_progress()

        train_scores, val_scores = campaign.score(prepared, model_folder)
        month = settings.sampling.validation_month
        # Ranking builds on the same logical plan, so it shares this cache with monitoring.
        with computed_once(with_lifetime_value(val_scores)) as tlv_df:
            if _is_month_empty(tlv_df, month):
                return empty_replica(spark)
            labeled_scores = tlv_df.select(
                as_column(settings.preparation.label), "prob"
            )
            monitoring_result = campaign.monitor(train_scores, labeled_scores)
            run.metrics.update(monitoring_result["metrics"])
            run.files.update(monitoring_result["files"])
            save_progress()
            campaign.rank(val_scores)

        replica = campaign.export(val_scores, month)
        if settings.tracking.enabled:
            run.artifacts[SCORED_TABLE] = campaign.keep(val_scores)
        return replica


def run_with_saved_model(
    spark: SparkSession,
    settings: Settings,
    model: TreeModel,
    month: int,
    run_time: datetime,
) -> DataFrame:
    """Score, rank and export a month with a previously saved model. Labels are not required.

    Returns the replica with each row's ``row_id``.
    """
    rules = settings.preparation
    run_id = fingerprint(settings, run_time, model.trees, month)
    campaign = _CampaignRun(spark, settings, run_time, run_id)

    def score_month() -> DataFrame:
        customers = read_customers(
            spark, settings.input_path, settings.multi_line_csv, month
        )
        require_columns(customers, rules.business_columns)
        features_df = with_features(customers, [model], rules)
        selected = features_df.select(
            "row_id", *map(as_column, rules.business_columns), "features"
        )
        cleaned = round_fractional_columns(normalize_nulls(selected, rules), rules)
        return cleaned.withColumn("prob", probabilities(features_df, [model])[0]).drop(
            "features"
        )

    scores = campaign.stages.table("scores", score_month)
    return (
        empty_replica(spark)
        if _is_month_empty(scores, month)
        else campaign.export(scores, month)
    )


def empty_replica(spark: SparkSession) -> DataFrame:
    """Return an empty replica, for runs with no model or no rows to score."""
    return create_small_dataframe(spark, [], f"row_id bigint, {REPLICA_SCHEMA}")


class _CampaignRun:
    """The stages of a single campaign run. Completed stages are not rerun."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        run_time: datetime,
        run_id: str,
        on_stage: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.run_time = run_time
        self.run_id = run_id
        self.stages = StageRunner(
            spark, f"{settings.locate(settings.paths.work)}/{run_id}", on_stage
        )

    def prepare(self, adapt_input: Callable[[DataFrame], DataFrame] | None) -> Prepared:
        settings = self.settings
        folder = f"{self.stages.folder}/prepared"

        def run_stage() -> None:
            customers = read_customers(
                self.spark, settings.input_path, settings.multi_line_csv
            )
            if adapt_input:
                customers = adapt_input(customers)
            store_prepared(
                prepare(customers, settings.preparation, settings.sampling), folder
            )

        self.stages.once("prepared", run_stage)
        return load_prepared(self.spark, folder)

    def train(self, prepared: Prepared) -> str | None:
        settings = self.settings

        def run_stage() -> dict[str, Any]:
            trials_path = f"{settings.locate(settings.paths.work)}/trials"
            train = prepared.split("train")
            test = prepared.split("test")
            selection = hold_contest(train, test, settings, trials_path)
            store = ModelStore(self.spark, settings.locate(settings.paths.models))
            return {
                "folder": save_champion(
                    store, selection, settings, self.run_time, self.run_id
                )
            }

        return self.stages.once("champion", run_stage)["folder"]

    def score(
        self, prepared: Prepared, model_folder: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``prob`` for all training rows, and the scored rows of the validation month.

        They are stored separately so that repeated scans of that month spread across all tasks,
        and the much larger training set, used only as the drift baseline, needs no other columns.
        """
        rules = self.settings.preparation
        get_model = cache(lambda: load_model(self.spark, model_folder))

        def score_split(split: str, *extra_columns: str) -> DataFrame:
            def build_scores() -> DataFrame:
                scored = score(prepared.split(split), get_model(), rules)
                return scored.select(*map(as_column, extra_columns), "prob")

            return self.stages.table(f"{split}_scores", build_scores)

        return score_split("train"), score_split(
            "val", "row_id", *rules.required_columns
        )

    def monitor(self, train_scores: DataFrame, val_scores: DataFrame) -> dict[str, Any]:
        settings = self.settings

        def run_stage() -> dict[str, Any]:
            label = settings.preparation.label
            strict = settings.export.strict_edges
            report = monitor(train_scores, val_scores, label, strict=strict)
            folder = settings.locate(settings.paths.monitoring)
            write_monitoring(self.spark, report, folder)
            names = (MONITORING_FILE, RECALL_FILE)
            contents = {
                name: files.read_text(self.spark, f"{folder}/{name}") for name in names
            }
            return {"metrics": report.metrics, "files": contents}

        return self.stages.once("monitoring", run_stage)

    def rank(self, scores: DataFrame) -> DataFrame:
        strict = self.settings.export.strict_edges
        return self.stages.table(
            "ranked", lambda: rank_customers(scores, strict=strict)
        )

    def export(self, scores: DataFrame, month: int) -> DataFrame:
        settings = self.settings
        model_label = self.settings.export.model_label
        ranked = self.rank(scores)
        get_replica = cache(
            lambda: to_replica(ranked, model_label, self.run_time, "row_id")
        )

        def write_scored_table() -> None:
            path = settings.locate(settings.paths.scored)
            write_scored(ranked, path, "row_id", settings.preparation.business_columns)

        def write_replicas() -> None:
            write_replica(get_replica(), settings.destinations, model_label, month)

        run_parallel_jobs(
            self.spark,
            lambda: self.stages.once("scored_table", write_scored_table),
            lambda: self.stages.once("replicas", write_replicas),
        )
        return self.stages.table("replica", get_replica)

    def keep(self, scores: DataFrame) -> str:
        def run_stage() -> dict[str, Any]:
            ranked = self.rank(scores)
            return {
                "path": archive_scored_table(
                    ranked, self.settings, self.run_id, "row_id"
                )
            }

        return self.stages.once("kept", run_stage)["path"]


def _is_month_empty(scores: DataFrame, month: int) -> bool:
    is_empty = scores.isEmpty()
    if is_empty:
        logger.warning(
            "The month %d has no rows; earlier outputs stay as they are", month
        )
    return is_empty


def _settings_to_params(settings: Settings) -> dict[str, object]:
    """Map the settings to their parameter names in the run log."""
    sampling = settings.sampling
    training = settings.training
    return {
        "input_path": settings.input_path,
        "validation_codmes": sampling.validation_month,
        "test_size": sampling.test_share,
        "internal_val_size": sampling.holdout_share,
        "cv_folds": sampling.folds,
        "search_trials": training.trials,
        "max_rounds": training.max_rounds,
        "early_stopping_rounds": training.patience,
        "decay_max_pct": training.max_decay_pct,
        "random_state": sampling.seed,
    }


def _log_champion(spark: SparkSession, run: Run, model_folder: str) -> None:
    metadata = read_metadata(spark, model_folder)
    family = metadata["ml_name"]
    metrics = metadata["performance"]
    run.tags["champion"] = family
    run.artifacts[MODEL] = model_folder
    for name, value in metadata["tuned_hyperparameters"].items():
        run.params[TUNED_PARAM_PREFIX + name] = value
    for name in ("auc_train", "auc_test", "cv_auc", "best_iteration"):
        run.metrics[f"champion_{name}"] = metrics[name]
    run.metrics["champion_decay_pct"] = metrics["decay_percent"]
    file_name = family + METADATA_SUFFIX
    run.files[file_name] = files.read_text(spark, f"{model_folder}/{file_name}")
