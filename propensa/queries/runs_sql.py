"""DuckDB SQL reference queries for ``runs``."""

from propensa.queries.shared_sql import LATEST_ENTRIES_CTE, logged_value, parse_number

_SETTINGS = (
    """input_path validation_codmes test_size internal_val_size cv_folds search_trials
    max_rounds early_stopping_rounds decay_max_pct random_state""".split()
)
_METRICS = """cols_dropped_nan champion_auc_train champion_auc_test champion_cv_auc
    champion_decay_pct champion_best_iteration val_psi val_auc""".split()

_RUNS_CTE = f"""
{LATEST_ENTRIES_CTE},
runs AS (
    SELECT *, {logged_value("tag", "champion")} AS champion,
           {", ".join(f"{logged_value('param', name)} AS {name}" for name in _SETTINGS)},
           {", ".join(f"{logged_value('metric', name)} AS {name}" for name in _METRICS)},
           {logged_value("metric", "val_recall_0.5")} AS val_recall
    FROM tracking_runs r)"""

_JSON_DOCUMENTS = """(
    SELECT *, doc IS NOT NULL AS readable
    FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc
          FROM run_files))"""


def _json_number(path: str) -> str:
    value = f"try_cast(json_extract_string(doc, '$.{path}') AS DOUBLE)"
    is_number = f"json_type(doc, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


def _json_integer(path: str) -> str:
    return f"CASE WHEN {_json_number(path)} % 1 = 0 THEN try_cast({_json_number(path)} AS INTEGER) END"


def _json_string(path: str) -> str:
    is_string = f"json_type(doc, '$.{path}') = 'VARCHAR'"
    return f"CASE WHEN {is_string} THEN json_extract_string(doc, '$.{path}') END"


EXPERIMENT_RUNS = f"""
WITH {_RUNS_CTE}
SELECT run_id, row_number() OVER (ORDER BY start_time, run_id) AS run_no,
       * EXCLUDE (run_id, experiment)
FROM runs WHERE experiment = 'cross_sell'
"""

RUN_HISTORY = f"""
SELECT run_no, left(run_id, 8) AS run_id, start_time, validation_codmes, champion,
       champion_auc_test AS auc_test, val_auc AS auc_val, val_psi AS psi,
       champion_decay_pct AS decay_pct
FROM ({EXPERIMENT_RUNS})
"""

MONITORING_REPORTS = f"""
SELECT run_id, readable, {_json_number("psi_score")} AS psi_score, {_json_string("psi_flag")} AS psi_flag,
       {_json_number("model_metrics_val.auc")} AS auc,
       {_json_number('model_metrics_val."recall_at_0.5"')} AS recall
FROM {_JSON_DOCUMENTS} WHERE file_name = 'monitoring.json'
"""

LATEST_KPIS = f"""
WITH numbered AS ({EXPERIMENT_RUNS})
SELECT newest.run_id, coalesce(champion, 'n/a') AS champion, report.run_id AS report_run_id,
       psi_score, psi_flag, auc, recall
FROM (FROM numbered ORDER BY run_no DESC LIMIT 1) newest
LEFT JOIN (SELECT m.* FROM ({MONITORING_REPORTS}) m JOIN numbered USING (run_id)
           WHERE readable ORDER BY run_no DESC LIMIT 1) report ON true
"""

MODEL_CATALOG = f"""
SELECT run_id, file_name, readable, {_json_string("ml_name")} AS ml_name,
       {_json_string("timestamp")} AS saved_at,
       {_json_number("performance.auc_train")} AS auc_train,
       {_json_number("performance.auc_test")} AS auc_test,
       {_json_number("performance.cv_auc")} AS cv_auc,
       {_json_number("performance.decay_percent")} AS decay_percent,
       {_json_integer("performance.best_iteration")} AS best_iteration,
       coalesce({_json_integer("tuned_hyperparameters.max_depth")},
                {_json_integer("tuned_hyperparameters.depth")}) AS max_depth,
       {_json_number("tuned_hyperparameters.learning_rate")} AS learning_rate
FROM {_JSON_DOCUMENTS} WHERE ends_with(file_name, '_metadata.json')
"""

RECALL_TABLES = rf"""
WITH files AS (
    SELECT run_id, [regexp_replace(l, '\r$', '') FOR l IN string_split(body, chr(10))] AS lines
    FROM run_files WHERE file_name = 'recall_by_decile.csv'),
cells AS (
    SELECT run_id, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS c
    FROM files WHERE lines[1] = 'decil,recall_acumulado')
SELECT run_id, line_no::INTEGER AS line_no, try_cast(c[1] AS INTEGER) AS decil,
       {parse_number("c[2]")} AS recall_acumulado
FROM cells
WHERE len(c) = 2 AND regexp_full_match(c[1], '[0-9]+') AND decil BETWEEN 1 AND 10
  AND (c[2] = '' OR recall_acumulado IS NOT NULL)
"""

METRIC_TREND = f"""
WITH {_RUNS_CTE}
SELECT experiment, strftime(start_time, '%Y%m')::INTEGER AS start_month, count(*) AS n_runs,
       count(*) FILTER (champion = 'xgb') AS n_xgb, count(*) FILTER (champion = 'lgbm') AS n_lgbm,
       count(*) FILTER (champion = 'catb') AS n_catb, count(*) FILTER (champion = 'none') AS n_none,
       avg(champion_auc_test) AS mean_auc_test, avg(val_auc) AS mean_auc_val,
       avg(val_psi) AS mean_psi, count(*) FILTER (val_psi >= 0.25) AS n_alerts
FROM runs GROUP BY ALL
"""

BEST_RUNS = rf"""
WITH {_RUNS_CTE}
SELECT experiment, left(validation_codmes, 6)::INTEGER AS p_codmes, count(*) OVER rivals AS n_runs,
       run_id, champion, champion_auc_test AS auc_test, champion_decay_pct AS decay_pct
FROM runs
WHERE run_status = 'FINISHED' AND regexp_full_match(validation_codmes, '[0-9]{{6}}(\.0)?')
  AND champion_auc_test IS NOT NULL AND champion_decay_pct < 10
WINDOW rivals AS (PARTITION BY experiment, left(validation_codmes, 6))
QUALIFY row_number() OVER (rivals ORDER BY champion_auc_test DESC, start_time DESC, run_id DESC) = 1
"""

SETTING_CHANGES = f"""
WITH {_RUNS_CTE},
params AS (FROM current_entries WHERE kind = 'param' AND NOT starts_with(entry_name, 'champion_')),
pairs AS (
    SELECT run_id, experiment, lag(run_id) OVER in_order AS previous_run_id,
           val_auc - lag(val_auc) OVER in_order AS auc_change
    FROM runs WHERE run_status = 'FINISHED'
    WINDOW in_order AS (PARTITION BY experiment ORDER BY start_time, run_id))
SELECT p.run_id, setting, experiment, previous_run_id, o.text_value AS old_value,
       n.text_value AS new_value, auc_change
FROM (SELECT *, unnest((SELECT list(DISTINCT entry_name) FROM params)) AS setting FROM pairs) p
LEFT JOIN params o ON o.run_id = previous_run_id AND o.entry_name = setting
LEFT JOIN params n ON n.run_id = p.run_id AND n.entry_name = setting
WHERE previous_run_id IS NOT NULL AND o.text_value IS DISTINCT FROM n.text_value
"""
