"""Tests for reports on small synthetic datasets with hand-calculated expected values."""

import math
from datetime import datetime

import pytest

from propensa.operators import deciles, extracts, group_reports, run_files, runs
from propensa.operators.drift import compute_feature_drift
from propensa.operators.profiling import null_profile_by
from propensa.operators.ranking import GROUP, TLV, build_contact_list, diff_replicas
from propensa.plans.monitor import monitor_segments
from propensa.session import create_small_dataframe
from propensa.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_rows

# The PSI when a two-bin distribution shifts from 50/50 to 100/0.
SKEWED_PSI = 0.5 * math.log(2) + (0.5 - 1e-6) * math.log(0.5 / 1e-6)


@pytest.fixture(scope="module")
def ranked(spark):
    rows = [
        (1, 201912, "A", 0.5, 100.0, 4.0, 1, 1),
        (2, 201912, "A", 0.25, 50.0, 1.0, 2, 0),
        (3, 201912, None, 0.25, 300.0, 8.0, 1, 0),
        (4, 202001, "A", 0.75, 10.0, 2.0, 2, None),
        (5, 201911, "B", 0.5, 30.0, 6.0, 2, 1),
        (6, 202001, "B", 0.75, 200.0, 6.0, 1, 1),
        (7, 201912, "B", None, 5.0, None, None, 1),
    ]
    schema = f"""score_id bigint, p_codmes int, key_value string, prob double, monto double,
        {TLV} double, {GROUP} int, target int"""
    return create_small_dataframe(spark, rows, schema)


def test_group_summary(ranked):
    expected = [(1, 2, 0.5, 200.0, 6.0), (2, 3, 0.5, 30.0, 3.0)]
    assert collect_sorted_rows(group_reports.group_summary(ranked)) == expected


def test_group_response(ranked):
    expected = [(1, 3, 1.5, 2, 300.0), (2, 2, 0.75, 1, 30.0)]
    assert collect_sorted_rows(group_reports.group_response(ranked)) == expected


def test_group_migration_spans_year_boundary_but_not_month_gaps(ranked):
    assert collect_sorted_rows(group_reports.group_migration(ranked)) == [
        (202001, 1, 2, 1)
    ]


def test_build_contact_list(ranked):
    assert collect_sorted_rows(build_contact_list(ranked, "score_id")) == [
        ("A", 1, 4.0, 3, 2),
        ("B", 5, 6.0, 2, 1),
    ]


def test_diff_replicas_classifies_changes(spark):
    def make_replica_df(keys, groups):
        rows = [
            (key, group, n, 0.0)
            for n, (key, group) in enumerate(zip(keys, groups), start=1)
        ]
        schema = "coddoc string, grupo_ejec int, orden bigint, puntuacion double"
        return create_small_dataframe(spark, rows, schema)

    old_df = make_replica_df(["same", "down", "lost", "gone", "same"], [1, 1, 2, 2, 3])
    new_df = make_replica_df(
        ["same", "new", "down", "lost", "null"], [1, 1, 1, None, None]
    )
    actual = dict(
        collect_sorted_rows(diff_replicas(old_df, new_df), "coddoc", "change_type")
    )
    assert actual == {
        "down": "order",
        "lost": "group",
        "gone": "removed",
        "new": "added",
    }


def test_extract_schema_inference(spark):
    lines_by_file = {"a": ["key_value,n,x", "01,1,NA", "02,2,yes"], "b": ["n", "2.5"]}
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(
        extracts.infer_schema(
            create_small_dataframe(spark, rows, SCHEMAS["extract_lines"])
        )
    ) == [
        ("key_value", "string", 1, 2, 0),
        ("n", "double", 2, 3, 0),
        ("x", "string", 1, 2, 1),
    ]


def test_null_profile_flags_column_that_is_sparse_in_only_one_month(spark):
    rows = [(1, None), (1, math.nan), (2, 1.0), (2, None)]
    df = create_small_dataframe(spark, rows, "month int, x double")
    expected = [(1, "x", 2, 2, 100.0, True), (2, "x", 2, 1, 50.0, False)]
    assert collect_sorted_rows(null_profile_by(df, "month")) == expected


def test_each_segment_uses_its_own_training_scores_as_baseline(spark):
    rows = [(1, 1, True, 0.1, 0), (1, 1, True, 0.9, 1), (1, 2, False, 0.95, 1)]
    rows += [(1, 2, False, 0.99, 0), (2, 2, False, 0.5, 1), (3, 2, False, 0.4, 0)]
    schema = "row_id bigint, p_codmes int, in_train boolean, prob double, target int"
    customers_df = create_small_dataframe(
        spark, [(1, "gold"), (2, "None")], "row_id bigint, segment string"
    )
    actual = collect_sorted_rows(
        monitor_segments(
            create_small_dataframe(spark, rows, schema), customers_df, "segment", 2
        )
    )
    assert actual == [(None, 2, None, 1.0), ("gold", 2, pytest.approx(SKEWED_PSI), 0.0)]


def test_feature_with_all_values_missing_triggers_drift_alert(spark):
    baseline_df = create_small_dataframe(
        spark, [(1, 1.0), (2, 2.0)], "steady int, lost double"
    )
    current_df = create_small_dataframe(
        spark, [(1, None), (2, math.nan)], "steady int, lost double"
    )
    actual = collect_sorted_rows(
        compute_feature_drift(baseline_df, current_df, ["steady", "lost"])
    )
    assert actual == [
        ("lost", pytest.approx(SKEWED_PSI), "ALERT"),
        ("steady", 0.0, "OK"),
    ]


def test_decile_lift_and_shift(spark):
    select_exprs = ("id / 20 AS prob", "1 - prob AS new", "int(id > 16) AS target")
    df = spark.range(20).selectExpr(*select_exprs)
    lifts = collect_sorted_rows(
        deciles.decile_lift(df), "decil", "n_rows", "mean_prob", "lift"
    )
    expected = [(1, 2, 0.925, 20 / 3), (2, 2, 0.825, 10 / 3), (3, 2, 0.725, 0)]
    assert lifts[:3] == list(map(pytest.approx, expected))
    shifts = collect_sorted_rows(deciles.decile_shift(df, "prob", "new"))
    assert shifts == [(n, 11 - n, 2, max(0, 3 - n)) for n in range(1, 11)]


@pytest.fixture(scope="module")
def log(spark):
    """Return tracking tables for four runs a day apart: two valid, one overfitted, one killed."""
    values_by_run = {
        "r1": ("xgb", "3", 0.75, 1.0, 0.5, 0.25),
        "r2": ("catb", "5", 0.5, 2.0, 0.75, 0.0),
        "r3": ("xgb", "5", 1.0, 10.0, math.nan, 0.5),
    }
    cv_folds_key = ("param", "cv_folds")
    entry_keys = [
        runs.CHAMPION,
        cv_folds_key,
        runs.AUC_TEST,
        runs.DECAY,
        runs.AUC_VAL,
        runs.PSI,
    ]
    logged_values = [("r1", *runs.AUC_TEST, 0.1)]
    logged_values += [
        (run_id, *runs.VALIDATION_MONTH, "201912.0") for run_id in values_by_run
    ]
    logged_values += [
        (run_id, *key, v)
        for run_id, values in values_by_run.items()
        for key, v in zip(entry_keys, values)
    ]
    entries = [
        (
            i,
            run_id,
            kind,
            name,
            *((None, v) if kind == "metric" else (v, None)),
            datetime(2020, 1, 9),
        )
        for i, (run_id, kind, name, v) in enumerate(logged_values)
    ]
    statuses = enumerate(["FINISHED"] * 3 + ["KILLED"], start=1)
    rows = [
        (f"r{day}", "e", datetime(2020, 1, day), None, status)
        for day, status in statuses
    ]
    tables = {"tracking_runs": rows, "tracking_entries": entries}
    return [
        create_small_dataframe(spark, rows, SCHEMAS[name])
        for name, rows in tables.items()
    ]


def make_run_files_df(spark, file_name, *contents):
    rows = [
        (f"r{run_number}", file_name, content)
        for run_number, content in enumerate(contents, start=1)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["run_files"])


def test_metric_trend(log):
    assert collect_sorted_rows(runs.metric_trend(*log)) == [
        ("e", 202001, 4, 2, 0, 1, 0, 0.75, 0.625, 0.25, 2)
    ]


def test_best_run(log):
    assert collect_sorted_rows(runs.best_run_per_month(*log)) == [
        ("e", 201912, 2, "r1", "xgb", 0.75, 1.0)
    ]


def test_setting_changes(log):
    assert collect_sorted_rows(runs.setting_changes(*log)) == [
        ("r2", "cv_folds", "e", "r1", "3", "5", 0.25)
    ]


def test_latest_run_kpis_use_latest_parseable_report(spark, log):
    contents = [
        '{"psi_score": 0.3}',
        '{"psi_score": 0.0, "psi_flag": "OK"}',
        '{"psi_sc',
    ]
    kpis_df = runs.latest_run_kpis(
        *log, make_run_files_df(spark, "monitoring.json", *contents), "e"
    )
    assert collect_sorted_rows(kpis_df) == [("r4", "n/a", "r2", 0.0, "OK", None, None)]


def test_report_parser_accepts_duplicate_keys_and_infinity_but_rejects_trailing_data(
    spark,
):
    contents = [
        '{"psi_score":0.9,"psi_score":0.1,"psi_flag":"OK","x":1,"x":2}',
        '{"psi_score": Infinity, "model_metrics_val": {"auc": 0, "auc": 1, "recall_at_0.5": "1"}}',
        '{"psi_score": 0.1} {}',
    ]
    assert collect_sorted_rows(
        run_files.parse_monitoring_reports(
            make_run_files_df(spark, "monitoring.json", *contents)
        )
    ) == [
        ("r1", True, 0.1, "OK", None, None),
        ("r2", True, None, None, 1.0, None),
        ("r3", False, None, None, None, None),
    ]


def test_model_catalog_parses_only_integral_floats_as_integers(spark):
    contents = [f'{{"performance": {{"best_iteration": {n}}}}}' for n in (467.0, 467.5)]
    catalog_df = run_files.parse_model_catalog(
        make_run_files_df(spark, "xgb_metadata.json", *contents)
    )
    assert collect_sorted_rows(catalog_df, "run_id", "best_iteration") == [
        ("r1", 467),
        ("r2", None),
    ]


def test_recall_parser_skips_invalid_lines_and_files_with_wrong_header(spark):
    contents = [
        "decil,recall_acumulado\r\n10,0.5\r\n11,0.6\r\n9,\r\n8,x\r\n7",
        "decil,recall\n1,1.0",
    ]
    recall_df = run_files.parse_recall_tables(
        make_run_files_df(spark, "recall_by_decile.csv", *contents)
    )
    assert collect_sorted_rows(recall_df) == [("r1", 2, 10, 0.5), ("r1", 4, 9, None)]
