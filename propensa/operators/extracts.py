"""Parsing of CSV extracts whose headers vary between files.

The input is a DataFrame of text lines: ``file_name``, ``line_no`` (1 is the header) and ``line_text``.
Headers are joined onto the data lines, so a large file can be parsed in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import prevent_inlining
from propensa.functions.csv_text import (
    infer_column_type,
    null_if_token,
    split_record,
    to_number,
    to_whole_number,
)
from propensa.operators.lookup import Lookup
from propensa.operators.validation import InputError

BUSINESS_COLUMNS = (
    "p_codmes",
    "key_value",
    "grp_campecs06m",
    "prob_value",
    "monto",
    "target",
)

NO_HEADER_REASON = "no readable header"

# Document numbers look like integers, but their leading zeros must be preserved.
FORCED_STRING_COLUMNS = ("key_value",)

# Exceeding this many distinct header names indicates that data lines are being parsed as headers.
MAX_COLUMNS = 10_000


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and a ``header`` array for each file whose first line can be parsed."""
    return (
        lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
        .dropDuplicates(["file_name"])
        .select("file_name", split_record(F.col("line_text")).alias("header"))
        .filter(F.col("header").isNotNull())
    )


def get_data_lines(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Return the non-empty lines after the header, optionally deduplicating redelivered lines."""
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    return (
        data_lines.dropDuplicates(["file_name", "line_no"])
        if deduplicate
        else data_lines
    )


def with_cells(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``cells``, a map from header name to text, and a ``reason`` for lines that fail to parse.

    A duplicate header name resolves to its first column. Cells missing from a short line are null.
    """
    header, values = F.col("header"), F.col("_values")
    header_layouts = headers.select(
        "file_name",
        F.size(header).alias("_width"),
        F.array_distinct(header).alias("_names"),
        F.transform(
            F.array_distinct(header),
            lambda name: F.array_position(header, name).cast("int") - 1,
        ).alias("_places"),
    )
    reject_reason = (
        F.when(F.col("_names").isNull(), NO_HEADER_REASON)
        .when(values.isNull(), "broken quoting")
        .when(F.size(values) > F.col("_width"), "more cells than the header")
    )
    # Fast path: most lines have exactly one cell per name and can skip the slower lambda.
    is_aligned = (F.size(values) == F.col("_width")) & (
        F.size("_names") == F.col("_width")
    )
    values_by_index = F.transform("_places", lambda index: F.get(values, index))
    aligned_values = F.when(is_aligned, values).otherwise(values_by_index)
    return (
        Lookup(header_layouts, ["file_name"])
        .attach(records, "_width", "_names", "_places")
        .withColumn("_values", prevent_inlining(split_record(F.col("line_text"))))
        .withColumn("reason", reject_reason)
        .withColumn(
            "cells",
            F.when(
                F.col("reason").isNull(), F.map_from_arrays("_names", aligned_values)
            ),
        )
        .drop("_width", "_names", "_places", "_values")
    )


def get_cell(name: str) -> Column:
    """Return a value from ``cells``, or null if it is missing or is a null token."""
    return null_if_token(F.col("cells")[name])


def with_business_columns(parsed: DataFrame) -> DataFrame:
    """Add the six typed business columns and a ``rejected`` flag to the output of ``with_cells``.

    A line is also rejected if a numeric column holds anything other than a finite decimal number,
    or if its month or label is not an integer. All parsed values are null on rejected lines.
    """
    numeric_cols = ("p_codmes", "prob_value", "monto", "target")
    cast_errors = [
        F.when(F.col(c).isNull() & get_cell(c).isNotNull(), f"unusable {c}")
        for c in numeric_cols
    ]
    is_valid = F.col("reason").isNull()
    return (
        parsed.withColumns({name: get_cell(name) for name in BUSINESS_COLUMNS})
        .withColumns({name: to_number(F.col(name)) for name in numeric_cols})
        .withColumns(
            {name: to_whole_number(F.col(name)) for name in ("p_codmes", "target")}
        )
        .withColumn("reason", prevent_inlining(F.coalesce("reason", *cast_errors)))
        .withColumns(
            {
                name: F.when(is_valid, F.col(name))
                for name in (*BUSINESS_COLUMNS, "cells")
            }
        )
        .withColumn("rejected", ~is_valid)
    )


def parse_extracts(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed business columns and ``cells``, or a rejection reason."""
    return with_business_columns(with_cells(get_data_lines(lines), read_headers(lines)))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the type that fits all values of each column, along with file, cell and null counts."""
    headers = read_headers(lines)
    header_names = headers.select(
        F.explode(F.array_distinct("header")).alias("column_name")
    )
    file_counts = header_names.groupBy("column_name").agg(F.count("*").alias("n_files"))
    column_types = infer_cell_types(with_cells(get_data_lines(lines), headers))
    return file_counts.join(column_types, "column_name", "left").select(
        "column_name",
        _apply_string_override(F.coalesce("inferred_type", F.lit("double"))).alias(
            "inferred_type"
        ),
        "n_files",
        F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        F.coalesce("n_null", F.lit(0)).alias("n_null"),
    )


def infer_cell_types(records: DataFrame) -> DataFrame:
    """Compute ``inferred_type``, ``n_cells`` and ``n_null`` for each ``column_name`` in ``cells``."""
    text = F.col("text")
    return (
        records.select(F.explode("cells").alias("column_name", "text"))
        .withColumn("text", null_if_token(text))
        .groupBy("column_name")
        .agg(
            _apply_string_override(infer_column_type(text)).alias("inferred_type"),
            F.count("*").alias("n_cells"),
            F.count_if(text.isNull()).alias("n_null"),
        )
    )


def collect_column_names(headers: DataFrame) -> list[str]:
    """Collect the distinct column names, ordered by their earliest position in any header."""
    name_rows = (
        headers.select(F.posexplode("header").alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        raise InputError(f"The headers name more than {MAX_COLUMNS} different columns")
    return [row["name"] for row in name_rows]


def numeric_table(lines: DataFrame) -> DataFrame:
    """Return valid lines with one numeric column per header name; non-numeric cells become null.

    Columns are named with ``case_safe_name`` so that they can be matched across such tables.
    """
    keys = ["file_name", "line_no"]
    column_names = [
        name for name in collect_column_names(read_headers(lines)) if name not in keys
    ]
    valid_df = parse_extracts(lines).filter(~F.col("rejected"))
    numeric_cols = (
        to_number(get_cell(name)).alias(case_safe_name(name)) for name in column_names
    )
    return valid_df.select(*keys, *numeric_cols)


def cast_cells(
    column_types: Mapping[str, str], beside: Sequence[str] = ()
) -> list[Column]:
    """Cast ``cells`` to typed columns, to be selected together with the columns in ``beside``.

    Only names that collide case-insensitively with another are renamed, using ``case_safe_name``.
    """
    name_counts = Counter(name.lower() for name in (*column_types, *beside))
    return [
        get_cell(name)
        .cast(data_type)
        .alias(case_safe_name(name) if name_counts[name.lower()] > 1 else name)
        for name, data_type in column_types.items()
    ]


def case_safe_name(name: str) -> str:
    """Append a hash to names with uppercase letters so they stay distinct when Spark ignores case."""
    return name if name == name.lower() else f"{name}_{zlib.crc32(name.encode()):08x}"


def _apply_string_override(inferred_type: Column) -> Column:
    return F.when(
        F.col("column_name").isin(*FORCED_STRING_COLUMNS), "string"
    ).otherwise(inferred_type)
