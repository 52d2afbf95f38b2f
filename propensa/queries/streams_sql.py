"""DuckDB SQL reference queries for the expected final state of the jobs in ``streams``."""

from propensa.queries.intake_sql import TYPED_LINES
from propensa.queries.monitoring_sql import TRAINING_SCORES
from propensa.queries.shared_sql import (
    LATEST_ENTRIES_CTE,
    GROUP_CUTS,
    IS_NEWEST_MODEL,
    bucket,
    logged_value,
    model_scores,
    psi,
    quantiles,
    ranked,
    rounded,
    with_tlv,
)

FILE_LOAD_STATS = f"""
SELECT file_name, count(*) FILTER (NOT rejected) AS n_accepted,
       count(*) FILTER (rejected) AS n_rejected, min(p_codmes) AS first_month,
       max(p_codmes) AS last_month
FROM (SELECT DISTINCT file_name FROM extract_lines) LEFT JOIN ({TYPED_LINES}) USING (file_name)
GROUP BY file_name
"""

CUSTOMERS_WITH_TLV = f"""
WITH scored AS (
    SELECT * REPLACE ({rounded("prob_value")} AS prob_value, {rounded("monto")} AS monto)
    FROM ({model_scores(trees=IS_NEWEST_MODEL)}))
SELECT row_id, p_codmes, key_value, prob, puntuacion_tlv FROM ({with_tlv("scored")})
"""

_INCOMING_SCORES = (
    "SELECT 0 AS g, p_codmes AS part, prob AS x FROM scored_rows WHERE NOT in_train"
)

UNSEEN_MONTHLY_PSI = f"""
SELECT part AS p_codmes, n_rows, psi_score, psi_flag FROM ({psi(TRAINING_SCORES, _INCOMING_SCORES)})
"""

DAILY_METRICS = """
SELECT scored_at::DATE AS scored_day, count(*) AS n_rows, count(*) - count(x) AS n_unscored,
       avg(x) AS mean_prob, count(x) FILTER (target = 1) AS n_positive,
       coalesce(avg((x >= 0.5)::INTEGER) FILTER (target = 1), 0) AS recall
FROM (SELECT *, CASE WHEN isfinite(prob) THEN prob END AS x FROM scored_rows) GROUP BY 1
"""

_PREVIOUS_MONTH_TLV = (
    "SELECT 201912 AS g, puntuacion_tlv AS x FROM valued WHERE p_codmes = 201911"
)

PROVISIONAL_GROUPS = f"""
WITH valued AS ({with_tlv("scored_rows")})
SELECT score_id, puntuacion_tlv, {bucket("puntuacion_tlv")} AS grupo_ejec_tlv
FROM valued LEFT JOIN ({quantiles(_PREVIOUS_MONTH_TLV, GROUP_CUTS)}) ON g = p_codmes
WHERE p_codmes = 201912
"""

MONTHLY_TOP_CUSTOMERS = f"""
SELECT p_codmes, orden::INTEGER AS orden, score_id, key_value, puntuacion_tlv
FROM ({ranked()}) WHERE orden <= 20 AND puntuacion_tlv IS NOT NULL
"""

LATEST_SCORES = """
SELECT row_id, score_id, p_codmes, key_value, prob, scored_at,
       count(*) OVER (PARTITION BY row_id) AS n_scores
FROM scored_rows WHERE isfinite(prob)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

RUN_PROGRESS = f"""
WITH {LATEST_ENTRIES_CTE}
SELECT run_id, experiment, n_entries, last_logged_at, {logged_value("tag", "champion")} AS champion,
       {logged_value("metric", "val_auc")} AS auc_val, {logged_value("metric", "val_psi")} AS psi
FROM (SELECT run_id, count(DISTINCT entry_id) AS n_entries, max(logged_at) AS last_logged_at
      FROM tracking_entries GROUP BY run_id) r
LEFT JOIN tracking_runs USING (run_id)
"""
