"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They favour simplicity, using global sorts and windows, and import nothing from the Spark code so
that they remain an independent reference implementation.
"""

FEATURES = (
    "edad",
    "antiguedad_meses",
    "ingreso",
    "saldo_ahorro",
    "deuda_total",
    "linea_credito",
    "uso_linea",
    "n_productos",
    "n_trx_3m",
    "dias_ult_contacto",
    "n_visitas_app",
    "puntaje_buro",
    "flg_sueldo",
    "flg_digital",
    "saldo_plazo",
    "saldo_fondos",
    "saldo_hipoteca",
)

# Interior quantile levels, in thousandths, for the deciles and the execution groups.
DECILES = [100, 200, 300, 400, 500, 600, 700, 800, 900]
GROUP_CUTS = [35, 87, 237, 393, 529, 664, 787, 862, 950]

HAS_CUSTOMER_KEY = "key_value NOT IN ('', 'null', 'None', '0000000000')"
IS_NEWEST_MODEL = "model_dir = (SELECT max(model_dir) FROM model_trees)"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

LATEST_ENTRIES_CTE = """
current_entries AS (
    SELECT run_id, kind, entry_name,
           CASE WHEN kind <> 'metric' THEN text_value END AS text_value,
           CASE WHEN kind = 'metric' AND isfinite(num_value) THEN num_value END AS num_value
    FROM tracking_entries
    QUALIFY row_number() OVER (
        PARTITION BY run_id, kind, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1)"""


def rounded(value: str) -> str:
    """Round half to even to four decimal places, in double precision."""
    return f"round_even({value} * 1e4, 0) / 1e4"


def imputed(feature: str) -> str:
    """Impute a feature's nulls and NaNs with the sentinel value and cast to a 32-bit float."""
    value = f"{feature}::DOUBLE"
    return f"coalesce(CASE WHEN NOT isnan({value}) THEN {value} END, -9999999)::FLOAT"


def prepared(feature: str) -> str:
    """Impute and round a feature for model input."""
    return rounded(f"{imputed(feature)}::DOUBLE")


def quantiles(query: str, thousandths: list[int]) -> str:
    """Compute ``n_rows`` and the quantile list ``edges`` of ``x`` per group ``g`` in ``query``."""
    low = "xs[(len(xs) - 1) * k // 1000 + 1]"
    high = "xs[((len(xs) - 1) * k + 999) // 1000 + 1]"
    edge = f"{low} + ({high} - {low}) * ((len(xs) - 1) * k % 1000) / 1000"
    return f"""
    SELECT g, len(xs) AS n_rows, [{edge} FOR k IN {thousandths}] AS edges
    FROM (SELECT g, list(x ORDER BY x) AS xs FROM ({query}) WHERE isfinite(x) GROUP BY g)"""


def bucket(value: str) -> str:
    """Assign a bucket using the ``edges`` list column. Bucket 1 holds the highest values."""
    n_edges_below = f"len([e FOR e IN edges IF e < {value}])"
    return f"CASE WHEN isfinite({value}) THEN 10 - {n_edges_below} END::INTEGER"


def histogram(baseline: str, current: str) -> str:
    """Build a histogram per ``g`` and ``part`` of ``current``, binned by ``baseline`` deciles."""

    def assign_bins(query: str, group_keys: str) -> str:
        return f"""
        SELECT {group_keys}, list(len([e FOR e IN edges IF e <= x])) AS bins, any_value(edges) AS edges
        FROM ({query}) v LEFT JOIN cuts ON v.g IS NOT DISTINCT FROM cuts.g
        WHERE isfinite(x) GROUP BY ALL"""

    return f"""
    WITH cuts AS ({quantiles(baseline, DECILES)}),
    sides AS (
        SELECT c.g, c.part, c.edges, len(b.bins) AS n_base, len(c.bins) AS n_rows,
               unnest(range(10))::INTEGER AS bin_no,
               unnest([len([i FOR i IN b.bins IF i = k]) FOR k IN range(10)]) AS n_train,
               unnest([len([i FOR i IN c.bins IF i = k]) FOR k IN range(10)]) AS n_val
        FROM ({assign_bins(current, "v.g, part")}) c
        LEFT JOIN ({assign_bins(baseline, "v.g")}) b ON b.g IS NOT DISTINCT FROM c.g)
    SELECT *, n_train / n_base AS train_share, n_val / n_rows AS val_share,
           if(n_train = 0, 1e-6, train_share) AS t, if(n_val = 0, 1e-6, val_share) AS v,
           (v - t) * ln(v / t) AS psi_term
    FROM sides"""


def psi(baseline: str, current: str) -> str:
    """Compute PSI per ``g`` and ``part``, returning ``n_rows``, ``psi_score`` and ``psi_flag``."""
    return f"""
    SELECT g, part, n_rows, sum(psi_term) AS psi_score,
           CASE WHEN psi_score < 0.10 THEN 'OK' WHEN psi_score < 0.25 THEN 'WARN'
                WHEN psi_score >= 0.25 THEN 'ALERT' END AS psi_flag
    FROM ({histogram(baseline, current)}) GROUP BY g, part, n_rows"""


def classification_metrics(query: str) -> str:
    """Compute counts, mid-rank AUC and recall per group ``g`` from scores ``x`` and ``target``."""
    return f"""
    SELECT g, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
           (sum(mid_rank * target) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * (n_rows - n_positive), 0) AS auc,
           coalesce(count(*) FILTER (target = 1 AND x >= 0.5) / nullif(n_positive, 0), 0) AS recall
    FROM (SELECT *, rank() OVER (PARTITION BY g ORDER BY x)
                    + (count(*) OVER (PARTITION BY g, x) - 1) / 2 AS mid_rank
          FROM ({query}) WHERE isfinite(x) AND target IN (0, 1))
    GROUP BY g"""


def with_tlv(scores: str) -> str:
    """Clean the numeric inputs of a table or subquery and add ``prob_frescura`` and the TLV."""
    return f"""
    SELECT *, CASE WHEN monto > -1 THEN prob * prob_value * ln(monto + 1) * prob_frescura END
              AS puntuacion_tlv
    FROM (SELECT * REPLACE (
                     CASE WHEN isfinite(prob) THEN prob END AS prob,
                     CASE WHEN isfinite(monto) THEN monto END AS monto,
                     CASE WHEN isfinite(prob_value) THEN prob_value ELSE 1e-6 END AS prob_value),
                 CASE grp_campecs06m WHEN 'G1' THEN 0.066 WHEN 'G2' THEN 0.028 WHEN 'G3' THEN 0.022
                      WHEN 'G4' THEN 0.008 ELSE 0.004 END::DOUBLE AS prob_frescura
          FROM {scores})"""


def ranked(scores: str = "scored_rows", tie_break: str = "score_id") -> str:
    """Add the execution group and TLV rank ``orden`` per month, dropping rows with a null month."""
    tlv_query = "SELECT p_codmes AS g, puntuacion_tlv AS x FROM valued"
    return f"""
    WITH valued AS ({with_tlv(scores)})
    SELECT valued.*, {bucket("puntuacion_tlv")} AS grupo_ejec_tlv,
           row_number() OVER (
               PARTITION BY p_codmes ORDER BY puntuacion_tlv DESC NULLS LAST, {tie_break}) AS orden
    FROM valued LEFT JOIN ({quantiles(tlv_query, GROUP_CUTS)}) ON g = p_codmes
    WHERE p_codmes IS NOT NULL"""


def replica_columns(model_label: str, run_time: str) -> str:
    """Build the select list that maps ranked rows to the twelve replica columns."""
    return f"""
    p_codmes::VARCHAR AS codmes, 'DNI' AS tipdoc, nullif(key_value, '') AS coddoc,
    puntuacion_tlv AS puntuacion, '{model_label}' AS modelo, '{run_time}' AS fec_replica,
    grupo_ejec_tlv AS grupo_ejec, prob AS score, orden, nullif(grp_campecs06m, '') AS variable1,
    prob_value AS variable2, monto AS variable3"""


def reached_leaves(rows: str = "true", trees: str = "true") -> str:
    """Select ``leaf_value`` per ``row_id`` and tree. ``rows`` and ``trees`` are SQL predicates."""
    return f"""
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT row_id, unnest({list(FEATURES)}) AS feature,
               unnest([{", ".join(map(prepared, FEATURES))}]) AS x
        FROM customer_months WHERE {rows}),
    flat AS MATERIALIZED (
        SELECT tree_id, model_dir, unnest(range(len(nodes))) AS place,
               unnest(nodes, recursive := true)
        FROM model_trees WHERE {trees}),
    walk(row_id, tree_id, place) AS (
        SELECT row_id, unnest((SELECT list(tree_id) FROM flat WHERE place = 0)), 0
        FROM customer_months WHERE {rows}
        UNION ALL
        SELECT row_id, tree_id, if(x < threshold, if_below, if_not_below)
        FROM walk JOIN flat USING (tree_id, place) JOIN vectors USING (row_id, feature))
    SELECT row_id, model_dir, tree_id, leaf_value
    FROM walk JOIN flat USING (tree_id, place) WHERE feature IS NULL"""


def model_scores(rows: str = "true", trees: str = "true") -> str:
    """Compute ``prob`` for each customer row and ``model_dir`` matching the given predicates."""
    return f"""
    SELECT * FROM customer_months JOIN (
        SELECT row_id, model_dir, 1 / (1 + exp(-sum(leaf_value))) AS prob
        FROM ({reached_leaves(rows, trees)}) GROUP BY ALL) USING (row_id)"""


def logged_value(kind: str, name: str) -> str:
    """Look up a logged value for the run aliased as ``r``. Requires ``LATEST_ENTRIES_CTE``."""
    return f"""(
        SELECT {"num_value" if kind == "metric" else "text_value"} FROM current_entries e
        WHERE e.run_id = r.run_id AND kind = '{kind}' AND entry_name = '{name}')"""


def parse_number(text: str) -> str:
    """Parse a string as a finite decimal number, or null if it is invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{DECIMAL_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"
