"""Dirty and empty variants of the test tables. All malformed lines and files are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from propensa.sources.tables import SCHEMAS

_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0]
_BUSINESS_COLUMN_EDGE_CASES = {
    "p_codmes": [None, 201900, 201913, 2019, 201912, 202001],
    "key_value": [
        None,
        "",
        "null",
        "None",
        "0000000000",
        " 7 ",
        'a|"b"',
        "x\r\ny\n",
        "#1",
        "\\",
    ],
    "grp_campecs06m": [None, "", "null", "g1", "G2 ", '""', "ñ,📞"],
    "prob_value": [*_EDGE_CASE_NUMBERS, 0.00004],
    "monto": [*_EDGE_CASE_NUMBERS, -1.0, -0.4, -7.0],
    "target": [None, 2, -1],
}
_EDGE_CASES_BY_TABLE = {
    "customer_months": {
        **_BUSINESS_COLUMN_EDGE_CASES,
        "ingreso": [*_EDGE_CASE_NUMBERS, 499978.59],
        "linea_credito": [None, 16777217, 2**40 + 1],
        "segmento": [None, "", "None", "NULL", "rare"],
    },
    "scored_rows": {
        **_BUSINESS_COLUMN_EDGE_CASES,
        "prob": [*_EDGE_CASE_NUMBERS, 0.5, 1.0],
        "row_id": [-5, 7],
    },
    "tracking_runs": {"run_status": ["KILLED"], "experiment": ["Cross_Sell", "solo"]},
}

_CSV_FILES = {
    "history/odd.csv": [
        'target,monto,"p_codmes",key_value,monto,edad,NA,never_filled',
        '1,1e3,201912.0,"00,""7""",x,+5',
        "0,.5,2.01912e5, 007 ,,5.",
        "0,1,201912",
        "",
        '1,"NA",201911,""',
        "1,1,2019.12,k",
        "1,1,99999999999,k",
        "1,1d,201912,k",
        "1, 1,201912,k",
        "1,1e999,201912,k",
        "1,Infinity,201912,k",
        "True,1,201912,k",
        '1,1,201912,"open',
        '1,1,201912,in"side',
        '1,1,201912,"closed"late',
        "1,1,201912,k,,,,,",
        "1,1,201912,k,,99999999999999999999,TRUE",
        '1,1,201912,"' + 'long "" cell, ' * 20_000 + '"',
    ],
    "current/broken header.csv": ['p_codmes,"key', "201912,1"],
    "current/blank_header.csv": ["", "201912,1"],
    "elsewhere/header_only.csv": ["p_codmes,only_here"],
}

_REPORTS = [
    '{"psi_score": "0.1", "psi_flag": 3, "model_metrics_val": {"auc": 1, "recall_at_0.5": true}}',
    '{"psi_score": NaN, "psi_flag": "NaN \\" NaN", "model_metrics_val": [0.5]}',
    '{"psi_score": -1e-3, "x": [NaN, -Infinity], "model_metrics_val": {"auc": Infinity}}',
    '\n {"psi_flag": "OK", "model_metrics_val": null} \n',
    '{"psi_score": 0.1} and more',
    '{"psi_score": 0.1}{"psi_score": 0.2}',
    '{"psi_score": 0.1}}',
    '{"psi_score": 0.1}]',
    '{"psi_score": 0.1},{}',
    '[{"psi_score": 0.1}]',
    "{'psi_score': 0.1}",
    "{}",
    "null",
    None,
]
_METADATA = [
    '{"ml_name": 5, "performance": {"best_iteration": 2.5, "auc_test": 1}}',
    '{"tuned_hyperparameters": {"max_depth": "x", "depth": 6}, "timestamp": "at noon"}',
    '{"performance": {"best_iteration": 99999999999, "decay_percent": NaN}}',
]
_RECALL_TABLES = [
    "decil,recall_acumulado\r\n10,0.1\r\n\r\n01,\r\n11,1\n0,1\n+2,1\n3,nan\n4,1,2\n5, 1\n6,1.\r",
    'decil,recall_acumulado\n"7",1\n8,1e999\n9,-.5e-1\n9,0\n99999999999999999999,1',
    "decil,recall_acumulado,more\n1,1\n",
    "decil,recall_acumulado",
]


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting edge-case values and extra rows."""
    rng = random.Random(7)
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}

    for name, columns in _EDGE_CASES_BY_TABLE.items():
        for row in rows[name]:
            for column, edge_case_values in columns.items():
                if rng.random() < 0.1:
                    row[column] = rng.choice(edge_case_values)
    for row in rows["scored_rows"][::3]:
        row.update(
            p_codmes=201912, prob=0.25, prob_value=0.5, monto=100.0, grp_campecs06m="G3"
        )
    rows["candidate_scores"] += [
        dict(
            contest=contest, ml_name=name, row_id=i, is_test=i > 1, target=i % 2, prob=p
        )
        for contest, name, scores in [
            ("tied", "catb", [0.1, 0.9, 0.1, 0.9]),
            ("tied", "lgbm", [0.2, 0.8, 0.2, 0.8]),
            ("tied", "another", [0.2, 0.8, 0.2, 0.8]),
            ("inverted", "xgb", [0.9, 0.1, 0.1, 0.9]),
            ("unusable", "xgb", [math.inf, math.nan, None, -math.inf]),
        ]
        for i, p in enumerate(scores)
    ]
    rows["extract_lines"] += 2 * [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in _CSV_FILES.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows["extract_lines"].append(
        {"file_name": "history/tail.csv", "line_no": 9, "line_text": "1"}
    )
    rows["run_files"] += [
        {"run_id": f"odd-{i}", "file_name": name, "body": body}
        for name, bodies in [
            ("monitoring.json", _REPORTS),
            ("odd_metadata.json", _METADATA),
            ("recall_by_decile.csv", _RECALL_TABLES),
        ]
        for i, body in enumerate(bodies)
    ]
    rows["tracking_entries"] += [
        entry
        | {
            "entry_id": 10**6 + i,
            "text_value": None,
            "num_value": rng.choice(_EDGE_CASE_NUMBERS),
        }
        for i, entry in enumerate(rng.sample(rows["tracking_entries"], 40))
    ]

    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)
