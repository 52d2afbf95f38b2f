"""DuckDB reference SQL for the ``campaign`` queries that do not require model training."""

from propensa.queries.ranking_sql import GROUP_COUNTS, GROUP_SUMMARY, TOP_CUSTOMERS
from propensa.queries.runs_sql import LATEST_KPIS, RECALL_TABLES, RUN_HISTORY
from propensa.queries.shared_sql import (
    IS_NEWEST_MODEL,
    model_scores,
    ranked,
    replica_columns,
    rounded,
)

SAVED_MODEL_REPLICA = f"""
WITH cleaned AS (
    SELECT row_id, p_codmes, prob, {rounded("prob_value")} AS prob_value,
           {rounded("monto")} AS monto,
           if(key_value IN ('null', 'None'), NULL, key_value) AS key_value,
           if(grp_campecs06m IN ('null', 'None'), NULL, grp_campecs06m) AS grp_campecs06m
    FROM ({model_scores("p_codmes = 202001", IS_NEWEST_MODEL)}))
SELECT row_id, {replica_columns("EC_OMNICANAL", "2020-02-15 06:00:00")}
FROM ({ranked("cleaned", "row_id")})
"""

_LATEST_RECALL_RUN = f"""
SELECT run_id FROM ({RECALL_TABLES}) JOIN tracking_runs USING (run_id)
WHERE experiment = 'cross_sell' QUALIFY rank() OVER (ORDER BY start_time DESC, run_id DESC) = 1"""

REPORT_SECTIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS section, count(*) > 0 AS available, count(*) AS n_rows FROM ({query})"
    for name, query in {
        "group_counts": GROUP_COUNTS,
        "group_summary": GROUP_SUMMARY,
        "top_customers": TOP_CUSTOMERS,
        "run_history": RUN_HISTORY,
        "latest_run_kpis": LATEST_KPIS,
        "recall": _LATEST_RECALL_RUN,
    }.items()
)
