"""DuckDB SQL reference queries for ``saved_models``."""

from propensa.queries.shared_sql import (
    DECILES,
    IS_NEWEST_MODEL,
    classification_metrics,
    bucket,
    model_scores,
    quantiles,
    reached_leaves,
)

NEWEST_MODEL_SCORES = f"""
SELECT row_id, p_codmes, key_value, model_dir, prob FROM ({model_scores(trees=IS_NEWEST_MODEL)})
"""

EARLY_STOPPING_CURVES = f"""
WITH staged AS (
    SELECT {{'model_dir': model_dir, 'round_no': (row_number() OVER so_far)::INTEGER}} AS g,
           sum(leaf_value) OVER so_far AS x, target
    FROM ({reached_leaves("p_codmes = 201912")}) JOIN customer_months USING (row_id)
    WINDOW so_far AS (PARTITION BY model_dir, row_id ORDER BY tree_id)),
curves AS (SELECT g.*, auc FROM ({classification_metrics("FROM staged")}) WHERE auc IS NOT NULL),
led AS (
    SELECT *, (SELECT round_no FROM curves e
               WHERE e.model_dir = c.model_dir AND e.round_no <= c.round_no
               ORDER BY auc DESC, round_no LIMIT 1) AS best
    FROM curves c),
stops AS (
    SELECT model_dir, coalesce(min(round_no) FILTER (round_no - best >= 50), max(round_no)) AS stop
    FROM led GROUP BY model_dir)
SELECT model_dir, round_no, auc AS holdout_auc,
       round_no = max(best) OVER (PARTITION BY model_dir) AS is_best
FROM led JOIN stops USING (model_dir) WHERE round_no <= stop
"""

MONTHLY_MODEL_ACCURACY = f"""
WITH scored AS (
    SELECT {{'model_dir': model_dir, 'p_codmes': p_codmes}} AS g, prob AS x, target
    FROM ({model_scores("p_codmes IS NOT NULL")}))
SELECT g.*, n_rows, auc, recall,
       auc IS NOT NULL AND row_number() OVER (
           PARTITION BY g.p_codmes ORDER BY auc DESC NULLS LAST, g.model_dir DESC) = 1 AS is_best
FROM ({classification_metrics("FROM scored")})
"""

DECILE_SHIFT = f"""
WITH scored AS (
    SELECT dense_rank() OVER (ORDER BY model_dir DESC) AS g, prob AS x, row_id, target
    FROM ({model_scores("p_codmes = 201912")})),
deciles AS (
    SELECT g, row_id, target, {bucket("x")} AS decil
    FROM scored JOIN ({quantiles("FROM scored", DECILES)}) USING (g))
SELECT o.decil AS old_decil, n.decil AS new_decil, count(*) AS n_rows,
       count(*) FILTER (n.target = 1) AS n_positive
FROM deciles n JOIN deciles o USING (row_id) WHERE n.g = 1 AND o.g = 2 GROUP BY ALL
"""

_CANDIDATE_SCORES_BY_SPLIT = """
SELECT {'contest': contest, 'ml_name': ml_name, 'is_test': is_test} AS g, prob AS x, target
FROM candidate_scores"""

CANDIDATE_AUCS = f"SELECT g.*, n_rows, n_positive, auc FROM ({classification_metrics(_CANDIDATE_SCORES_BY_SPLIT)})"

LEADERBOARDS = f"""
SELECT *, CASE WHEN auc_test IS NULL THEN NULL WHEN auc_train = 0 THEN 'infinity'::DOUBLE
               ELSE (auc_train - auc_test) / auc_train * 100 END AS decay_percent,
       coalesce(decay_percent < 10, false) AS eligible
FROM (SELECT contest, ml_name,
             coalesce(max(n_rows) FILTER (NOT is_test), 0) AS n_train,
             coalesce(max(n_rows) FILTER (is_test), 0) AS n_test,
             max(auc) FILTER (NOT is_test) AS auc_train, max(auc) FILTER (is_test) AS auc_test
      FROM ({CANDIDATE_AUCS}) GROUP BY ALL)
"""

CHAMPIONS = f"""
SELECT contest, coalesce(ml_name, 'none') AS champion,
       coalesce(n_eligible, 0)::INTEGER AS n_eligible, auc_test, decay_percent
FROM (SELECT DISTINCT contest FROM candidate_scores)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY contest) AS n_eligible
    FROM ({LEADERBOARDS}) WHERE eligible
    QUALIFY 1 = row_number() OVER (
        PARTITION BY contest
        ORDER BY auc_test DESC, list_position(['xgb', 'lgbm', 'catb'], ml_name) NULLS LAST, ml_name)
) USING (contest)
"""
