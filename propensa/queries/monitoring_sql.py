"""DuckDB SQL reference queries for ``monitoring``. Approximations are tested against error bounds."""

from propensa.queries.shared_sql import (
    DECILES,
    FEATURES,
    classification_metrics,
    bucket,
    histogram,
    psi,
    quantiles,
)

TRAINING_SCORES = "SELECT 0 AS g, prob AS x FROM scored_rows WHERE in_train"
_VALIDATION_SCORES = "SELECT 0 AS g, 0 AS part, prob AS x, target FROM scored_rows WHERE p_codmes = 201912"
_UNSEEN_SCORES = "SELECT 0 AS g, prob AS x, target FROM scored_rows WHERE NOT in_train"

VALIDATION_PSI = f"""
SELECT max(psi_score) AS psi_score, max(psi_flag) AS psi_flag FROM ({psi(TRAINING_SCORES, _VALIDATION_SCORES)})
"""

MONITORING_METRICS = f"""
WITH quality AS ({classification_metrics(_VALIDATION_SCORES)})
SELECT *, (SELECT auc FROM quality) AS auc, coalesce((SELECT recall FROM quality), 0) AS recall
FROM ({VALIDATION_PSI})
"""

SCORE_HISTOGRAM = f"""
SELECT bin_no, edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge, n_train, n_val,
       train_share, val_share, psi_term
FROM ({histogram(TRAINING_SCORES, _VALIDATION_SCORES)}) WHERE edges IS NOT NULL
"""

MONTHLY_PSI = f"""
SELECT part AS p_codmes, n_rows, psi_score, psi_flag
FROM ({psi(TRAINING_SCORES, "SELECT 0 AS g, p_codmes AS part, prob AS x FROM scored_rows")})
"""

_SEGMENT_VALIDATION_ROWS = "SELECT * FROM segmented WHERE p_codmes = 201912"

SEGMENT_METRICS = f"""
WITH segmented AS (
    SELECT CASE WHEN segmento NOT IN ('', 'null', 'None') THEN segmento END AS g, 0 AS part,
           prob AS x, s.target, s.p_codmes, in_train
    FROM scored_rows s LEFT JOIN customer_months USING (row_id))
SELECT d.g AS segmento, d.n_rows, psi_score, auc
FROM ({psi("SELECT * FROM segmented WHERE in_train", _SEGMENT_VALIDATION_ROWS)}) d
LEFT JOIN ({classification_metrics(_SEGMENT_VALIDATION_ROWS)}) a ON a.g IS NOT DISTINCT FROM d.g
"""

FEATURE_PSI = f"""
WITH cells AS (
    SELECT g, 0 AS part, if(isfinite(x), x, -9999999) AS x, is_validation
    FROM (SELECT p_codmes IS NOT DISTINCT FROM 201912 AS is_validation,
                 unnest({list(FEATURES)}) AS g,
                 unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS x
          FROM customer_months))
SELECT feature, psi_score, psi_flag
FROM unnest({list(FEATURES)}) AS features(feature)
LEFT JOIN ({psi("FROM cells WHERE NOT is_validation", "FROM cells WHERE is_validation")})
    ON g = feature
"""

UNSEEN_AUC = f"""
SELECT coalesce(max(n_rows), 0) AS n_rows, coalesce(max(n_positive), 0) AS n_positive,
       max(auc) AS auc
FROM ({classification_metrics(_UNSEEN_SCORES)})
"""

UNSEEN_RECALL = """
SELECT count(*) AS n_positive, coalesce(avg((prob >= 0.5)::INTEGER), 0) AS recall
FROM scored_rows WHERE NOT in_train AND isfinite(prob) AND target = 1
"""

MONTHLY_AUC = f"""
SELECT g AS p_codmes, n_rows, n_positive, auc, recall
FROM ({classification_metrics("SELECT p_codmes AS g, prob AS x, target FROM scored_rows WHERE NOT in_train")})
"""

ROC_CURVE = """
SELECT DISTINCT prob AS threshold,
       (sum(target) OVER from_top)::BIGINT AS true_positives,
       (sum(1 - target) OVER from_top)::BIGINT AS false_positives,
       coalesce(true_positives / nullif(sum(target) OVER (), 0), 0) AS recall,
       coalesce(false_positives / nullif(sum(1 - target) OVER (), 0), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_rate
FROM scored_rows WHERE NOT in_train AND isfinite(prob) AND target IN (0, 1)
WINDOW from_top AS (ORDER BY prob DESC)
"""

MONTHLY_DECILE_EDGES = f"""
SELECT g AS p_codmes, unnest(range(11))::INTEGER AS edge_no, n_rows, unnest(edges) AS edge
FROM ({quantiles("SELECT p_codmes AS g, prob AS x FROM scored_rows", [0, *DECILES, 1000])})
"""

_WITH_DECILES = f"""
SELECT score_id, CASE WHEN isfinite(prob) THEN prob END AS prob, {bucket("prob")} AS decil, target
FROM scored_rows LEFT JOIN ({quantiles(_VALIDATION_SCORES, DECILES)}) ON g = 0
WHERE p_codmes = 201912"""

SCORE_DECILES = f"SELECT score_id, prob, decil FROM ({_WITH_DECILES})"

DECILE_RECALL = f"""
WITH deciles AS (
    SELECT decil, count(*) FILTER (target = 1) AS n_positive
    FROM ({_WITH_DECILES}) WHERE decil IS NOT NULL GROUP BY decil)
SELECT decil, n_positive,
       sum(n_positive) OVER (ORDER BY decil DESC) / sum(n_positive) OVER () AS recall_acumulado,
       sum(n_positive) OVER (ORDER BY decil) / sum(n_positive) OVER () AS recall_top_down
FROM deciles WHERE EXISTS (FROM deciles WHERE n_positive > 0)
UNION ALL
SELECT unnest(range(1, 11))::INTEGER, 0, 0, 0 WHERE NOT EXISTS (FROM deciles WHERE n_positive > 0)
"""

MONTHLY_DECILE_LIFT = f"""
WITH usable AS (
    SELECT p_codmes AS g, prob AS x, target, avg(target) OVER (PARTITION BY p_codmes) AS month_rate
    FROM scored_rows
    WHERE NOT in_train AND p_codmes IS NOT NULL AND isfinite(prob) AND target IN (0, 1))
SELECT g AS p_codmes, decil, count(*) AS n_rows, sum(target)::BIGINT AS n_positive,
       avg(x) AS mean_prob, avg(target) AS response_rate,
       avg(target) / nullif(max(month_rate), 0) AS lift
FROM (SELECT usable.*, {bucket("x")} AS decil
      FROM usable JOIN ({quantiles("FROM usable", DECILES)}) USING (g))
GROUP BY g, decil
"""

MONTHLY_CALIBRATION = """
SELECT p_codmes, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
       avg(prob) AS mean_prob, n_positive / n_rows AS response_rate,
       avg((prob - target) ** 2) AS brier_score,
       avg(-ln(greatest(if(target = 1, prob, 1 - prob), 1e-15))) AS log_loss
FROM scored_rows WHERE NOT in_train AND target IN (0, 1) AND prob BETWEEN 0 AND 1 GROUP BY p_codmes
"""
