"""Archive run artifacts (models and scored tables) and load them by run ID."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.models import trees
from propensa.models.scoring import selected_model_probability, with_features
from propensa.models.trees import TreeModel
from propensa.operators.runs import best_run_per_month
from propensa.plans.publish import ranked_months
from propensa.session import materialize, map_concurrently
from propensa.settings import Preparation, Settings, fingerprint
from propensa.sources.delimited import to_scored_table, write_scored
from propensa.sources.model_store import load_model
from propensa.sources.run_log import Run, RunLog
from propensa.sources.tables import collect_partition_summary

# Artifact names in the run log.
MODEL, SCORED_TABLE = "model", "scored"


def get_run_log(spark: SparkSession, settings: Settings) -> RunLog:
    """Return the campaign's run log."""
    return RunLog(
        spark, settings.locate(settings.paths.run_log), settings.tracking.enabled
    )


def load_run_model(log: RunLog, run_id: str) -> TreeModel | None:
    """Load a run's logged model, or return ``None`` if the run is unknown or had no champion."""
    folder = log.artifacts(MODEL, [run_id]).get(run_id)
    return load_model(log.spark, folder) if folder else None


def archive_scored_table(
    ranked: DataFrame, settings: Settings, name: str, id_column: str
) -> str:
    """Write a run's scored table as Parquet and return the path. Later runs do not overwrite it."""
    path = f"{settings.locate(settings.paths.artifacts)}/{name}/{SCORED_TABLE}"
    table = to_scored_table(ranked, id_column, settings.preparation.business_columns)
    table.write.parquet(path, mode="overwrite")
    return path


def read_archived_scored_tables(log: RunLog, run_ids: Sequence[str]) -> DataFrame:
    """Union the scored tables of one or more runs, adding a ``run_id`` column."""
    paths = log.artifacts(SCORED_TABLE, run_ids)
    missing_ids = sorted(set(run_ids) - paths.keys())
    if missing_ids or not paths:
        raise LookupError(f"The log has no scored table for the runs {missing_ids}")
    tables = (
        log.spark.read.parquet(path).select(F.lit(run_id).alias("run_id"), "*")
        for run_id, path in sorted(paths.items())
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def rank_months_as_runs(
    scored: DataFrame,
    settings: Settings,
    run_time: datetime,
    id_column: str = "score_id",
) -> list[str]:
    """Rank each month of a score feed as the run ``rank-<month>``, and return the run IDs.

    Each run archives its scored table, and runs already in the log are skipped. The shared scored
    table is overwritten with the latest month.
    """
    spark = scored.sparkSession
    log = get_run_log(scored.sparkSession, settings)
    with ranked_months(scored) as months:
        run_ids = {month: f"rank-{month}" for month in months}
        archived = log.artifacts(SCORED_TABLE, list(run_ids.values()))

        def archive_month(month: int) -> Run:
            run = Run(run_ids[month], settings.tracking.experiment, run_time, run_time)
            run.params["validation_codmes"] = month
            name = fingerprint(run.run_id, run_time)
            ranked = months[month]
            run.artifacts[SCORED_TABLE] = archive_scored_table(
                ranked, settings, name, id_column
            )
            return run

        log.record(
            *map_concurrently(
                spark,
                archive_month,
                [m for m in months if run_ids[m] not in archived],
                8,
            )
        )
        if months:
            path = settings.locate(settings.paths.scored)
            latest = months[max(months)]
            write_scored(latest, path, id_column, settings.preparation.business_columns)
    return list(run_ids.values())


def score_with_best_runs(
    customers: DataFrame,
    log: RunLog,
    experiment: str,
    rules: Preparation = Preparation(),
) -> DataFrame:
    """Score each row with its month's best run, adding ``run_id``, ``model_dir`` and ``prob``.

    All three are null if the month has no run, and the last two if the run has no model. Each scan
    covers as many models as fit in one broadcast, and each row is scored only by its month's model.
    """
    runs = log.runs().filter(F.col("experiment") == experiment)
    best_runs = dict(
        collect_partition_summary(
            best_run_per_month(runs, log.entries()).select("p_codmes", "run_id")
        )
    )
    folders = log.artifacts(MODEL, list(best_runs.values()))
    folders_by_month = {
        month: folders[run_id]
        for month, run_id in best_runs.items()
        if run_id in folders
    }

    input_df = customers.withColumn("run_id", _lookup_by_month(best_runs, "string"))
    scored_dfs = []
    for models in _load_model_batches(
        log.spark, sorted(set(folders_by_month.values()))
    ):
        batch_folders = {
            month: folder
            for month, folder in folders_by_month.items()
            if folder in models
        }
        model_index = _lookup_by_month(
            {m: list(models).index(folder) for m, folder in batch_folders.items()},
            "int",
        )
        model_name = _lookup_by_month(
            {m: models[folder].name for m, folder in batch_folders.items()}, "string"
        )
        # Include rows without a model in the first batch.
        include_unmatched = (
            F.lit(not scored_dfs)
            & _lookup_by_month(folders_by_month, "string").isNull()
        )
        batch_df = with_features(
            input_df.filter(model_index.isNotNull() | include_unmatched),
            [*models.values()],
            rules,
        )
        prob = selected_model_probability(batch_df, [*models.values()], model_index)
        if scored_dfs:
            scored_dfs[-1] = materialize(scored_dfs[-1])
        scored_dfs.append(
            batch_df.withColumns({"model_dir": model_name, "prob": prob}).drop(
                "features"
            )
        )
    return reduce(lambda acc, df: acc.union(df), scored_dfs)


def _load_model_batches(
    spark: SparkSession, folders: Sequence[str]
) -> Iterator[dict[str, TreeModel]]:
    """Yield one or more batches of models, keyed by folder and small enough to broadcast."""
    batch, n_nodes = {}, 0
    for folder in folders:
        model = load_model(spark, folder)
        size = sum(map(len, model.trees))
        if batch and n_nodes + size > trees.MAX_NODES:
            yield batch
            batch, n_nodes = {}, 0
        batch[folder], n_nodes = model, n_nodes + size
    yield batch


def _lookup_by_month(mapping: Mapping[int, object], data_type: str) -> Column:
    months = F.lit(list(mapping)).cast("array<int>")
    values = F.lit(list(mapping.values())).cast(f"array<{data_type}>")
    return F.map_from_arrays(months, values)[F.col("p_codmes").cast("int")]
