"""Query the run log for the parameters and results of past runs.

The log has one row per run in ``runs`` and one row per logged value in ``entries``. Values logged
more than once are deduplicated by the latest ``logged_at``, then the highest ``entry_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import finite
from propensa.functions.metrics import PSI_ALERT
from propensa.operators.contest import NO_CHAMPION
from propensa.operators.ordering import with_rank
from propensa.operators.run_files import parse_monitoring_reports, parse_recall_tables
from propensa.settings import MODEL_FAMILIES, Training

# A logged value is identified by (kind, entry_name).
EntryKey = tuple[str, str]

CHAMPION: EntryKey = ("tag", "champion")
VALIDATION_MONTH: EntryKey = ("param", "validation_codmes")
AUC_TEST: EntryKey = ("metric", "champion_auc_test")
DECAY: EntryKey = ("metric", "champion_decay_pct")
AUC_VAL: EntryKey = ("metric", "val_auc")
PSI: EntryKey = ("metric", "val_psi")
RECALL: EntryKey = ("metric", "val_recall_0.5")

# Params with this prefix are tuning results, not settings.
TUNED_PARAM_PREFIX = "champion_"

# Settings and metrics logged by every complete run.
LOGGED_SETTINGS = (
    "input_path",
    "validation_codmes",
    "test_size",
    "internal_val_size",
    "cv_folds",
    "search_trials",
    "max_rounds",
    "early_stopping_rounds",
    "decay_max_pct",
    "random_state",
)
LOGGED_METRICS = (
    "cols_dropped_nan",
    "champion_auc_train",
    "champion_auc_test",
    "champion_cv_auc",
    "champion_decay_pct",
    "champion_best_iteration",
    "val_psi",
    "val_auc",
)

_RUN_ORDER_COLUMNS = ("start_time", "run_id")


def latest_entry(key: EntryKey) -> Column:
    """Aggregate to the latest entry for ``key``, as a struct that ``max`` can re-aggregate."""
    kind, name = key
    value = finite("num_value") if kind == "metric" else F.col("text_value")
    entry = F.struct("logged_at", "entry_id", value.alias("value"))
    return F.max(F.when((F.col("kind") == kind) & (F.col("entry_name") == name), entry))


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry per run and key, nulling the value column its kind does not use."""
    is_metric = F.col("kind") == "metric"
    entry = F.struct(
        "logged_at",
        "entry_id",
        F.when(~is_metric, F.col("text_value")).alias("text_value"),
        F.when(is_metric, finite("num_value")).alias("num_value"),
    )
    keys = ["run_id", "kind", "entry_name"]
    return (
        entries_df.groupBy(*keys)
        .agg(F.max(entry).alias("latest"))
        .select(*keys, "latest.*")
    )


def with_entry_values(
    runs_df: DataFrame, entries_df: DataFrame, columns: Mapping[str, EntryKey]
) -> DataFrame:
    """Pivot the requested entries into columns on the runs; null where a run did not log one."""
    values_df = (
        entries_df.filter(
            F.col("entry_name").isin([name for _, name in columns.values()])
        )
        .groupBy("run_id")
        .agg(
            *(
                latest_entry(key)["value"].alias(column)
                for column, key in columns.items()
            )
        )
    )
    return runs_df.join(values_df, "run_id", "left")


def scan_runs(runs_df: DataFrame, entries_df: DataFrame, experiment: str) -> DataFrame:
    """Return an experiment's runs, numbered chronologically, with standard settings and metrics."""
    columns = {
        "champion": CHAMPION,
        **{name: ("param", name) for name in LOGGED_SETTINGS},
        **{name: ("metric", name) for name in LOGGED_METRICS},
        "val_recall": RECALL,
    }
    return with_entry_values(
        _number_runs(runs_df, experiment), entries_df, columns
    ).select("run_id", "run_no", "start_time", "end_time", "run_status", *columns)


def run_history(
    runs_df: DataFrame, entries_df: DataFrame, experiment: str
) -> DataFrame:
    """Return key metrics for an experiment's runs, numbered chronologically, with short run IDs."""
    columns = {
        "validation_codmes": VALIDATION_MONTH,
        "champion": CHAMPION,
        "auc_test": AUC_TEST,
        "auc_val": AUC_VAL,
        "psi": PSI,
        "decay_pct": DECAY,
    }
    return with_entry_values(
        _number_runs(runs_df, experiment), entries_df, columns
    ).select(
        "run_no", F.substring("run_id", 1, 8).alias("run_id"), "start_time", *columns
    )


def run_states(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Summarize each run's progress: its status and the values it has logged so far."""
    settings = {name: ("param", name) for name in LOGGED_SETTINGS}
    columns = {
        **settings,
        "cols_dropped_nan": ("metric", "cols_dropped_nan"),
        "champion": CHAMPION,
    }
    return with_entry_values(runs_df, entries_df, columns).select(
        "run_id",
        "experiment",
        "run_status",
        F.col("end_time").isNotNull().alias("has_ended"),
        F.size(F.array_compact(F.array(*settings))).alias("n_settings"),
        "cols_dropped_nan",
        F.col("champion").isNotNull().alias("has_champion_tag"),
    )


def series_availability(history_df: DataFrame) -> DataFrame:
    """Report whether each AUC and PSI series in ``run_history`` has any data points to plot."""
    counts_df = history_df.agg(
        *(F.count(name).alias(name) for name in ("auc_test", "auc_val", "psi"))
    )
    series_df = counts_df.unpivot([], None, "series", "n_points")
    return series_df.withColumn("available", F.col("n_points") > 0)


def latest_run_kpis(
    runs_df: DataFrame, entries_df: DataFrame, files_df: DataFrame, experiment: str
) -> DataFrame:
    """Return the latest run's champion and the metrics of the latest readable monitoring report.

    After an aborted run these come from different runs, so both run IDs are included. The result
    is empty if the experiment has no runs.
    """
    kpis = ("psi_score", "psi_flag", "auc", "recall")
    tagged_df = with_entry_values(
        _filter_by_experiment(runs_df, experiment), entries_df, {"champion": CHAMPION}
    )
    return (
        tagged_df.join(parse_monitoring_reports(files_df), "run_id", "left")
        .agg(
            F.max(F.struct(*_RUN_ORDER_COLUMNS, "champion")).alias("run"),
            F.max(
                F.when(F.col("readable"), F.struct(*_RUN_ORDER_COLUMNS, *kpis))
            ).alias("report"),
        )
        .filter(F.col("run").isNotNull())
        .select(
            "run.run_id",
            F.coalesce("run.champion", F.lit("n/a")).alias("champion"),
            F.col("report.run_id").alias("report_run_id"),
            *(f"report.{name}" for name in kpis),
        )
    )


def latest_recall_table(
    runs_df: DataFrame, files_df: DataFrame, experiment: str
) -> DataFrame:
    """Return the recall-by-decile rows from the experiment's latest run that has any."""
    recall_df = parse_recall_tables(files_df)
    recall_runs_df = _filter_by_experiment(runs_df, experiment).join(
        recall_df, "run_id", "left_semi"
    )
    latest_run_df = recall_runs_df.orderBy(*map(F.desc, _RUN_ORDER_COLUMNS)).limit(1)
    return recall_df.join(latest_run_df, "run_id", "left_semi")


def metric_trend(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Aggregate champion counts, mean AUC/PSI and drift alerts by experiment and start month."""
    metrics = {"auc_test": AUC_TEST, "auc_val": AUC_VAL, "psi": PSI}
    champion_names = (*MODEL_FAMILIES, NO_CHAMPION)
    start_month = F.year("start_time") * 100 + F.month("start_time")
    return (
        with_entry_values(runs_df, entries_df, {"champion": CHAMPION, **metrics})
        .groupBy("experiment", start_month.alias("start_month"))
        .agg(
            F.count("*").alias("n_runs"),
            *(
                F.count_if(F.col("champion") == name).alias(f"n_{name}")
                for name in champion_names
            ),
            *(F.avg(name).alias(f"mean_{name}") for name in metrics),
            F.count_if(F.col("psi") >= PSI_ALERT).alias("n_alerts"),
        )
    )


def best_run_per_month(
    runs_df: DataFrame,
    entries_df: DataFrame,
    max_decay_pct: float = Training.max_decay_pct,
) -> DataFrame:
    """Return the finished run with the highest test AUC per experiment and validation month.

    Only runs whose champion's decay is below ``max_decay_pct`` qualify. Ties go to the later run.
    """
    columns = {
        "month": VALIDATION_MONTH,
        "champion": CHAMPION,
        "auc_test": AUC_TEST,
        "decay_pct": DECAY,
    }
    best_run = F.max(F.struct("auc_test", *_RUN_ORDER_COLUMNS, "champion", "decay_pct"))
    return (
        with_entry_values(_filter_finished_runs(runs_df), entries_df, columns)
        .filter(F.col("month").rlike(r"\A[0-9]{6}(\.0)?\z"))
        .filter(F.col("auc_test").isNotNull() & (F.col("decay_pct") < max_decay_pct))
        .groupBy("experiment", F.substring("month", 1, 6).cast("int").alias("p_codmes"))
        .agg(F.count("*").alias("n_runs"), best_run.alias("best"))
        .select(
            "experiment",
            "p_codmes",
            "n_runs",
            *(
                f"best.{name}"
                for name in ("run_id", "champion", "auc_test", "decay_pct")
            ),
        )
    )


def setting_changes(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the settings that changed between consecutive finished runs of each experiment."""
    # Self-join on the run number, since a single experiment is too large for a lag() window.
    finished_df = with_entry_values(
        _filter_finished_runs(runs_df), entries_df, {"auc": AUC_VAL}
    )
    numbered_df = with_rank(finished_df, _RUN_ORDER_COLUMNS, "run_no", ["experiment"])
    previous_df = numbered_df.select(
        "experiment",
        (F.col("run_no") + 1).alias("run_no"),
        F.col("run_id").alias("previous_run_id"),
        F.col("auc").alias("previous_auc"),
    )
    run_pairs_df = numbered_df.join(previous_df, ["experiment", "run_no"]).select(
        "run_id",
        "experiment",
        "previous_run_id",
        (F.col("auc") - F.col("previous_auc")).alias("auc_change"),
        F.explode(F.array("previous_run_id", "run_id")).alias("logged_by"),
    )

    is_setting = (F.col("kind") == "param") & ~F.col("entry_name").startswith(
        TUNED_PARAM_PREFIX
    )
    settings_df = get_latest_entries(entries_df.filter(is_setting)).select(
        F.col("run_id").alias("logged_by"),
        F.col("entry_name").alias("setting"),
        "text_value",
    )

    def get_setting_value(run_id_col: str) -> Column:
        return F.max(
            F.when(F.col("logged_by") == F.col(run_id_col), F.col("text_value"))
        )

    return (
        run_pairs_df.join(settings_df, "logged_by")
        .groupBy("run_id", "setting", "experiment", "previous_run_id")
        .agg(
            get_setting_value("previous_run_id").alias("old_value"),
            get_setting_value("run_id").alias("new_value"),
            F.max("auc_change").alias("auc_change"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _filter_by_experiment(runs_df: DataFrame, experiment: str) -> DataFrame:
    return runs_df.filter(F.col("experiment") == experiment)


def _filter_finished_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(F.col("run_status") == "FINISHED").select(
        "experiment", *_RUN_ORDER_COLUMNS
    )


def _number_runs(runs_df: DataFrame, experiment: str) -> DataFrame:
    return with_rank(
        _filter_by_experiment(runs_df, experiment), _RUN_ORDER_COLUMNS, "run_no"
    )
