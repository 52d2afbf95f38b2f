"""Tests for recording and importing runs with RunLog."""

from datetime import datetime

import pytest

from propensa.operators import runs
from propensa.queries import runs_sql
from propensa.sources.run_log import Run, RunLog
from tests.comparing import (
    assert_same_table,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)

RUN = Run(
    "0123456789",
    "trial",
    datetime(2020, 1, 1),
    params={"cv_folds": 3},
    metrics={"val_auc": 0.8, "val_psi": None},
    tags={"champion": "xgb"},
    files={"note.txt": "text"},
)
EXPECTED_VALUES = [
    ("metric", "val_auc", None, 0.8),
    ("metric", "val_psi", None, None),
    ("param", "cv_folds", "3", None),
    ("tag", "champion", "xgb", None),
]


def collect_logged_values(log):
    return collect_sorted_rows(
        log.values(), "kind", "entry_name", "text_value", "num_value"
    )


def test_record_is_idempotent(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.record(RUN)
    mtimes_before = get_file_mtimes(tmp_path)
    log.record(RUN)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_logged_values(log) == EXPECTED_VALUES

    availability_df = runs.series_availability(
        runs.run_history(log.runs(), log.entries(), "trial")
    )
    assert collect_sorted_rows(availability_df) == [
        ("auc_test", 0, False),
        ("auc_val", 1, True),
        ("psi", 0, False),
    ]


def test_partially_recorded_run_is_not_visible_until_retried(
    spark, tmp_path, monkeypatch
):
    log = RunLog(spark, str(tmp_path))
    original_append = log._append

    def fail_on_runs_table(table, rows):
        if table == "tracking_runs":
            raise OSError("stopped")
        original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(log, "_append", fail_on_runs_table)
        log.record(RUN)
    assert collect_logged_values(log) == []
    log.record(RUN)
    assert collect_logged_values(log) == EXPECTED_VALUES
    assert collect_sorted_rows(log.files()) == [(RUN.run_id, "note.txt", "text")]


def test_disabled_tracking_writes_nothing(spark, small_dir, tmp_path):
    log = RunLog(spark, str(tmp_path), enabled=False)
    source_log = RunLog(spark, small_dir)
    log.record(RUN)
    log.import_runs(source_log.runs(), source_log.entries())
    assert list(tmp_path.iterdir()) == [] and collect_logged_values(log) == []


def test_query_results_match_source_after_repeated_import(spark, rough_dir, tmp_path):
    log = RunLog(spark, str(tmp_path))
    source_log = RunLog(spark, rough_dir)
    for _ in range(2):
        log.import_runs(source_log.runs(), source_log.entries(), source_log.files())
    runs_df = runs.scan_runs(log.runs(), log.entries(), "cross_sell")
    assert_same_table(runs_df, run_sql(rough_dir, runs_sql.EXPERIMENT_RUNS))
    kpis_df = runs.latest_run_kpis(log.runs(), log.entries(), log.files(), "cross_sell")
    assert_same_table(kpis_df, run_sql(rough_dir, runs_sql.LATEST_KPIS))
