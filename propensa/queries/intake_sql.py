"""DuckDB SQL reference queries for ``intake``."""

from propensa.queries.shared_sql import DECIMAL_PATTERN, parse_number

_CELL_PATTERN = '"(?:[^"]|"")*"|[^",]*'

# Parse each data line, attach its file's header and flag whether the line is well-formed.
_CELLS_CTE = f"""
split AS (
    SELECT DISTINCT file_name, line_no,
           CASE WHEN regexp_full_match(line_text, '(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*') THEN [
               if(c[1] = '"', replace(c[2:-2], '""', '"'), c)
               FOR c IN regexp_extract_all(line_text || ',', '({_CELL_PATTERN}),', 1)] END AS cells
    FROM extract_lines WHERE line_text <> ''),
headers AS (SELECT file_name, cells AS header FROM split WHERE line_no = 1 AND cells IS NOT NULL),
names AS (SELECT file_name, unnest(list_distinct(header)) AS column_name FROM headers),
records AS (
    SELECT file_name, line_no, header, coalesce(len(cells) <= len(header), false) AS sound,
           [CASE WHEN c NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN c END FOR c IN cells] AS cells
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1)"""


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _integer_cell(name: str) -> str:
    value = parse_number(_cell(name))
    return f"CASE WHEN {value} % 1 = 0 THEN try_cast({value} AS INTEGER) END"


_TYPED_COLUMNS = {
    "p_codmes": _integer_cell("p_codmes"),
    "key_value": _cell("key_value"),
    "grp_campecs06m": _cell("grp_campecs06m"),
    "prob_value": parse_number(_cell("prob_value")),
    "monto": parse_number(_cell("monto")),
    "target": _integer_cell("target"),
}
_IS_REJECTED = " OR ".join(
    [
        "NOT sound",
        *(
            f"({_cell(n)} IS NOT NULL AND {v} IS NULL)"
            for n, v in _TYPED_COLUMNS.items()
        ),
    ]
)

TYPED_LINES = f"""
WITH {_CELLS_CTE}
SELECT file_name, line_no, {_IS_REJECTED} AS rejected,
       {", ".join(f"CASE WHEN NOT rejected THEN {v} END AS {n}" for n, v in _TYPED_COLUMNS.items())}
FROM records
"""

COLUMN_TYPES = f"""
WITH {_CELLS_CTE},
named AS (
    SELECT column_name, names.file_name, line_no, cells[list_position(header, column_name)] AS c
    FROM names LEFT JOIN records ON names.file_name = records.file_name AND sound)
SELECT column_name,
       CASE WHEN column_name = 'key_value' THEN 'string'
            WHEN count(c) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(c, '[+-]?[0-9]+'))
                 AND count(try_cast(c AS BIGINT)) = count(c) THEN 'bigint'
            WHEN bool_and(regexp_full_match(c, '{DECIMAL_PATTERN}')) THEN 'double'
            WHEN bool_and(lower(c) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(DISTINCT file_name) AS n_files, count(line_no) AS n_cells,
       count(line_no) - count(c) AS n_null
FROM named GROUP BY column_name
"""


def _aligned_column(name: str) -> str:
    folders_sql = (
        f"SELECT split_part(file_name, '/', 1) FROM names WHERE column_name = '{name}'"
    )
    return f"if(split_part(file_name, '/', 1) IN ({folders_sql}), {parse_number(_cell(name))}, 0) AS {name}"


ALIGNED_COLUMNS = f"""
WITH {_CELLS_CTE}
SELECT file_name, line_no, if(file_name LIKE 'history/%', 'train', 'test') AS side,
       {", ".join(map(_aligned_column, ("edad", "n_productos", "saldo_hipoteca", "n_visitas_app")))}
FROM records
WHERE NOT ({_IS_REJECTED}) AND (file_name LIKE 'history/%' OR file_name LIKE 'current/%')
"""

INPUT_PROBLEMS = """
WITH checked AS (
    SELECT *,
           NOT coalesce(regexp_full_match(p_codmes::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])'), false)
               AS bad_month,
           coalesce(key_value, '') IN ('', 'null', 'None') AS bad_key,
           row_id > min(row_id) OVER (PARTITION BY p_codmes, key_value) AS repeated
    FROM customer_months)
SELECT * FROM (
    SELECT row_id,
           unnest([
               CASE WHEN bad_month THEN 'month' END,
               CASE WHEN bad_key THEN 'key' END,
               CASE WHEN coalesce(target, -1) NOT IN (0, 1) THEN 'target' END,
               CASE WHEN monto IS NULL OR NOT isfinite(monto) OR monto <= -1 THEN 'monto' END,
               CASE WHEN repeated AND NOT bad_month AND NOT bad_key THEN 'repeated_key' END
           ]) AS problem,
           p_codmes, key_value
    FROM checked)
WHERE problem IS NOT NULL
"""
