"""DuckDB SQL reference queries for ``preparation``. Random splits are tested against invariants."""

from propensa.queries.shared_sql import FEATURES, imputed, prepared, rounded

_BUSINESS_COLUMNS = ("p_codmes", "key_value", "grp_campecs06m", "prob_value", "monto")
_PROFILED_COLUMNS = (*_BUSINESS_COLUMNS, "target", *FEATURES, "segmento", "observacion")
_STRING_COLUMNS = ("key_value", "grp_campecs06m", "segmento", "observacion")
_DOUBLE_COLUMNS = (
    "prob_value",
    "monto",
    "ingreso",
    "deuda_total",
    "uso_linea",
) + tuple(name for name in FEATURES if name.startswith("saldo_"))


def _is_missing(name: str) -> str:
    is_null_like = (
        f"{name} IN ('', 'null', 'None')"
        if name in _STRING_COLUMNS
        else f"isnan({name}::DOUBLE)"
    )
    return f"({name} IS NULL OR {is_null_like})"


def _coerced_column(name: str) -> str:
    if name in _STRING_COLUMNS:
        return name
    return (
        f"{rounded(name) if name in _DOUBLE_COLUMNS else name + '::BIGINT'} AS {name}"
    )


_UNPIVOTED_MISSING_FLAGS = f"""
SELECT p_codmes, unnest({list(_PROFILED_COLUMNS)}) AS column_name,
       unnest([{", ".join(map(_is_missing, _PROFILED_COLUMNS))}]) AS missing
FROM customer_months"""

NULL_PROFILE = f"""
WITH counts AS (
    SELECT column_name, count(*) FILTER (missing) AS n_missing, count(missing) AS n_rows
    FROM unnest({list(_PROFILED_COLUMNS)}) AS listed(column_name) LEFT JOIN ({_UNPIVOTED_MISSING_FLAGS}) USING (column_name)
    GROUP BY ALL)
SELECT column_name, n_missing, 100 * n_missing / nullif(n_rows, 0) AS null_pct,
       5 * n_missing > 4 * n_rows AS dropped,
       CASE WHEN column_name = 'target' THEN 'label' WHEN column_name IN {_BUSINESS_COLUMNS} THEN 'business'
            WHEN column_name IN {FEATURES} THEN 'feature' ELSE 'ignored' END AS column_role,
       CASE WHEN column_role = 'feature' AND NOT dropped THEN row_number() OVER (
           PARTITION BY column_role, dropped ORDER BY list_position({list(_PROFILED_COLUMNS)}, column_name))
       END::INTEGER AS feature_no
FROM counts
"""

MONTHLY_NULL_PROFILE = f"""
SELECT p_codmes, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       100 * n_missing / n_rows AS null_pct,
       5 * n_missing > 4 * n_rows AND NOT dropped AS hidden_gap
FROM ({_UNPIVOTED_MISSING_FLAGS}) JOIN (SELECT column_name, dropped FROM ({NULL_PROFILE})) USING (column_name)
WHERE column_name <> 'p_codmes'
GROUP BY p_codmes, column_name, dropped
"""

NORMALIZED_NULLS = f"""
SELECT row_id, {", ".join(f"if({_is_missing(n)}, NULL, {n}) AS {n}" for n in _PROFILED_COLUMNS)}, loaded_at
FROM customer_months
"""

SELECTED_FEATURES = f"SELECT row_id, target, {', '.join(FEATURES)} FROM customer_months"

IMPUTED_FEATURES = f"""
SELECT row_id, target, {", ".join(f"{imputed(name)} AS {name}" for name in FEATURES)}
FROM customer_months
"""

COERCED_TYPES = f"""
SELECT row_id, {", ".join(map(_coerced_column, _PROFILED_COLUMNS))}, loaded_at FROM customer_months
"""

FEATURE_VECTORS = f"""
SELECT row_id, target,
       list_where(
           [{", ".join(map(prepared, FEATURES))}],
           (SELECT list(NOT dropped ORDER BY list_position({list(FEATURES)}, column_name))
            FROM ({NULL_PROFILE}) WHERE column_role = 'feature')) AS features
FROM customer_months
"""

TEMPORAL_SPLIT = """
SELECT row_id, p_codmes, p_codmes IS NOT DISTINCT FROM 201912 AS is_validation FROM customer_months
"""


def _cleaned_column(name: str) -> str:
    value = (
        prepared(name)
        if name in FEATURES
        else rounded(name) if name in _DOUBLE_COLUMNS else name
    )
    return f"if('{name}' IN (FROM sparse), NULL, {value}) AS {name}"


PREPARED_VALUES = f"""
WITH sparse AS MATERIALIZED (SELECT column_name FROM ({NULL_PROFILE}) WHERE dropped)
SELECT row_id, p_codmes IS NOT DISTINCT FROM 201912 AS is_validation,
       {", ".join(map(_cleaned_column, _PROFILED_COLUMNS))}
FROM ({NORMALIZED_NULLS})
"""
