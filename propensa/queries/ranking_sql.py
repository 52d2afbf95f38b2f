"""DuckDB SQL reference queries for ``ranking``. Approximations are tested against error bounds."""

from propensa.queries.shared_sql import (
    GROUP_CUTS,
    HAS_CUSTOMER_KEY,
    quantiles,
    ranked,
    replica_columns,
    rounded,
    with_tlv,
)

_SCORES_WITH_TLV = f"({with_tlv('scored_rows')})"
_RANKED_HISTORY = f"({ranked()})"
_RANKED_VALIDATION_MONTH = f"(FROM {_RANKED_HISTORY} WHERE p_codmes = 201912)"

SCORED_TABLE = f"""
SELECT score_id, p_codmes, key_value, grp_campecs06m, prob_value, monto, prob, prob_frescura,
       puntuacion_tlv, grupo_ejec_tlv
FROM {_RANKED_VALIDATION_MONTH}
"""

LIFETIME_VALUES = f"SELECT score_id, prob_value, prob_frescura, puntuacion_tlv FROM {_SCORES_WITH_TLV}"

EXECUTION_GROUPS = (
    f"SELECT score_id, p_codmes, puntuacion_tlv, grupo_ejec_tlv FROM {_RANKED_HISTORY}"
)

OVERALL_ORDER = f"""
SELECT score_id, puntuacion_tlv,
       row_number() OVER (ORDER BY puntuacion_tlv DESC NULLS LAST, score_id) AS orden
FROM {_SCORES_WITH_TLV}
"""

MONTHLY_RANKS = f"SELECT score_id, p_codmes, puntuacion_tlv, grupo_ejec_tlv, orden FROM {_RANKED_HISTORY}"

CONTACT_LIST = f"""
SELECT *, row_number() OVER (ORDER BY puntuacion_tlv DESC, score_id) AS orden
FROM (SELECT key_value, score_id, puntuacion_tlv, count(*) OVER (PARTITION BY key_value) AS n_rows
      FROM {_RANKED_VALIDATION_MONTH} WHERE puntuacion_tlv IS NOT NULL AND {HAS_CUSTOMER_KEY}
      QUALIFY orden = min(orden) OVER (PARTITION BY key_value))
"""

REPLICA_COPIES = f"""
SELECT unnest(['s3', 'athena', 'onpremise']) AS destination,
       {replica_columns("EC_OMNICANAL", "2020-01-15 06:00:00")}
FROM {_RANKED_VALIDATION_MONTH}
"""

REPLICAS_AFTER_RERUN = f"""
WITH early AS ({ranked("(FROM scored_rows WHERE scored_at < TIMESTAMP '2020-01-05')")})
SELECT {replica_columns("EC_OMNICANAL", "2020-01-05 00:00:00")} FROM early WHERE p_codmes <> 201912
UNION ALL
SELECT {replica_columns("PILOTO", "2020-01-05 00:00:00")} FROM early WHERE p_codmes = 201912
UNION ALL
SELECT {replica_columns("EC_OMNICANAL", "2020-06-01 06:00:00")} FROM {_RANKED_VALIDATION_MONTH}
"""

REPLICA_CHANGES = f"""
WITH early AS ({ranked("(FROM scored_rows WHERE scored_at < TIMESTAMP '2020-01-05')")}),
o AS (SELECT DISTINCT ON (key_value) * FROM early WHERE p_codmes = 201912 ORDER BY orden),
n AS (SELECT DISTINCT ON (key_value) * FROM {_RANKED_VALIDATION_MONTH} ORDER BY orden)
SELECT key_value AS coddoc,
       CASE WHEN o.orden IS NULL THEN 'added' WHEN n.orden IS NULL THEN 'removed'
            WHEN o.grupo_ejec_tlv IS DISTINCT FROM n.grupo_ejec_tlv THEN 'group'
            WHEN o.orden <> n.orden THEN 'order' END AS change_type,
       o.grupo_ejec_tlv AS old_grupo_ejec, n.grupo_ejec_tlv AS new_grupo_ejec,
       o.orden AS old_orden, n.orden AS new_orden,
       o.puntuacion_tlv AS old_puntuacion, n.puntuacion_tlv AS new_puntuacion
FROM o FULL JOIN n USING (key_value) WHERE {HAS_CUSTOMER_KEY} AND change_type IS NOT NULL
"""

ARCHIVED_SCORED_TABLES = f"""
SELECT 'rank-' || p_codmes AS run_id, score_id, p_codmes, nullif(key_value, '') AS key_value,
       nullif(grp_campecs06m, '') AS grp_campecs06m, prob_value, monto, edad,
       nullif(segmento, '') AS segmento, nullif(observacion, '') AS observacion,
       prob, prob_frescura, puntuacion_tlv, grupo_ejec_tlv
FROM {_RANKED_HISTORY}
LEFT JOIN (SELECT row_id, edad, segmento, observacion FROM customer_months) USING (row_id)
"""

GROUP_COUNTS = f"""
SELECT grupo_ejec_tlv, count(*) AS clientes FROM {_RANKED_VALIDATION_MONTH}
WHERE grupo_ejec_tlv IS NOT NULL GROUP BY ALL
"""

GROUP_SUMMARY = f"""
SELECT grupo_ejec_tlv, count(key_value) AS clientes, {rounded("avg(prob)")} AS score_promedio,
       {rounded("avg(monto)")} AS monto_promedio,
       {rounded("avg(puntuacion_tlv)")} AS puntuacion_promedio
FROM {_RANKED_VALIDATION_MONTH} WHERE grupo_ejec_tlv IS NOT NULL GROUP BY grupo_ejec_tlv
"""

TOP_CUSTOMERS = f"""
SELECT orden::INTEGER AS orden, score_id, key_value, prob, monto, puntuacion_tlv, grupo_ejec_tlv
FROM {_RANKED_VALIDATION_MONTH} WHERE orden <= 20
"""

_MONTHLY_TLV = f"SELECT p_codmes AS g, puntuacion_tlv AS x FROM {_SCORES_WITH_TLV}"

GROUP_RANGES = f"""
SELECT g AS p_codmes, unnest(range(10, 0, -1))::INTEGER AS grupo_ejec_tlv,
       unnest(edges[1:10]) AS lower_edge, unnest(edges[2:11]) AS upper_edge
FROM ({quantiles(_MONTHLY_TLV, [0, *GROUP_CUTS, 1000])}) WHERE g IS NOT NULL
"""

GROUP_RESPONSE = f"""
SELECT p_codmes, grupo_ejec_tlv, count(*) AS n_rows, sum(prob) AS expected_sales,
       sum(target)::BIGINT AS n_sales, sum(monto * target) AS monto_sold
FROM {_RANKED_HISTORY} WHERE grupo_ejec_tlv IS NOT NULL AND target IN (0, 1) GROUP BY ALL
"""

GROUP_MIGRATION = f"""
WITH monthly AS (
    SELECT key_value, p_codmes, min(grupo_ejec_tlv) AS best FROM {_RANKED_HISTORY}
    WHERE grupo_ejec_tlv IS NOT NULL AND {HAS_CUSTOMER_KEY}
      AND regexp_full_match(p_codmes::VARCHAR, '[0-9]{{4}}(0[1-9]|1[0-2])')
    GROUP BY ALL)
SELECT later.p_codmes, earlier.best AS from_group, later.best AS to_group, count(*) AS n_customers
FROM monthly earlier JOIN monthly later
  ON later.key_value = earlier.key_value
 AND later.p_codmes = earlier.p_codmes + if(earlier.p_codmes % 100 = 12, 89, 1)
GROUP BY ALL
"""

EXACT_REACH = f"""
SELECT up_to_group::INTEGER AS up_to_group, count(key_value) AS n_contacts,
       count(DISTINCT key_value) AS n_customers
FROM range(1, 11) AS steps(up_to_group)
LEFT JOIN (FROM {_RANKED_HISTORY} WHERE {HAS_CUSTOMER_KEY}) ON grupo_ejec_tlv <= up_to_group
GROUP BY ALL
"""
