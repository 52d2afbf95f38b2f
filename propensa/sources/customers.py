"""Read the customer table from Parquet or CSV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column
from propensa.functions.csv_text import null_if_token
from propensa.operators.extracts import infer_cell_types
from propensa.operators.lookup import Lookup
from propensa.operators.ordering import with_global_row_number, with_running_totals
from propensa.operators.validation import require_columns
from propensa.session import materialize
from propensa.sources import files

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


def read_customers(
    spark: SparkSession, path: str, multi_line: bool = False, month: int | None = None
) -> DataFrame:
    """Read the campaign input, or one ``month``: CSV if the extension matches, otherwise Parquet.

    If ``row_id`` is missing, a unique one is generated from the row order in the files. Parquet is
    numbered without materializing it, which preserves predicate pushdown; for CSV, the selected
    rows are checkpointed first.
    """
    is_csv = path.rstrip("/").lower().endswith(_CSV_EXTENSIONS)
    df = (
        read_csv(spark, path, multi_line=multi_line)
        if is_csv
        else spark.read.parquet(path)
    )
    if not is_csv and "row_id" not in df.columns:
        df = _with_row_index(df)
    if month is not None:
        require_columns(df, ["p_codmes"])
        df = df.filter(F.col("p_codmes") == month)
    return df if "row_id" in df.columns else _with_row_id(df)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a common header, inferring unspecified column types from all rows.

    A single ``NA`` makes Spark's ``inferSchema`` read a numeric column as a string, losing a
    feature, so null tokens are converted to null first. ``multi_line`` allows newlines in quoted
    fields but makes files non-splittable. Malformed lines are parsed permissively; use a
    ``DeliveryTable`` for deliveries that need validation.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )
    cleaned_cols = {name: null_if_token(as_column(name)) for name in raw_df.columns}
    column_types = dict(types or {})
    untyped_cols = [name for name in raw_df.columns if name not in column_types]
    if untyped_cols:
        cell_map = F.map_from_arrays(
            F.lit(untyped_cols), F.array(*map(as_column, untyped_cols))
        )
        inferred_df = infer_cell_types(raw_df.select(cell_map.alias("cells")))
        column_types |= dict(
            inferred_df.select("column_name", "inferred_type").collect()
        )
    return raw_df.select(
        *(
            c.cast(column_types.get(name, "string")).alias(name)
            for name, c in cleaned_cols.items()
        )
    )


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read a directory's CSV files as ``file_name``, ``line_no`` and ``line_text``.

    Line numbers stay correct when large files are split across tasks.
    """
    pattern = "*{" + ",".join(_CSV_EXTENSIONS) + "}"
    text_df = spark.read.text(
        input_dir, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    lines_df = with_global_row_number(
        _with_file_position(text_df), "_block", "_position", "line_no", ["_file"]
    )
    encoded_path = F.regexp_replace("_file", r"\A[^/]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root = files.absolute_path(spark, input_dir).rstrip("/") + "/"
    return lines_df.select(
        F.substr(path, F.lit(len(root) + 1)).alias("file_name"),
        "line_no",
        F.col("value").alias("line_text"),
    )


def _with_row_index(df: DataFrame) -> DataFrame:
    """Add ``row_id`` from the Parquet row index, offset by the row counts of preceding files."""
    metadata_cols = {
        "_file": F.col("_metadata.file_path"),
        "_index": F.col("_metadata.row_index"),
    }
    indexed_df = df.withColumns(metadata_cols)
    file_counts_df = with_running_totals(
        indexed_df.groupBy("_file").count(), ["_file"], {"_end": "count"}
    )
    offsets_df = file_counts_df.select(
        "_file", (F.col("_end") - F.col("count") + 1).alias("_first")
    )
    row_id = (F.col("_first") + F.col("_index")).alias("row_id")
    numbered_df = Lookup(offsets_df, ["_file"]).attach(indexed_df, "_first")
    return numbered_df.select(row_id, *map(as_column, df.columns))


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add ``row_id`` ordered by file name and position, independent of input splits."""
    indexed_df = _with_file_position(df).withColumns(
        {"_table": F.lit(0), "_block": F.struct("_file", "_block")}
    )
    numbered_df = with_global_row_number(
        indexed_df, "_block", "_position", "row_id", ["_table"]
    )
    return numbered_df.select("row_id", *map(as_column, df.columns))


def _with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add file position columns and checkpoint, since a rescan may use different input splits."""
    return materialize(
        scan_df.withColumns(
            {
                "_file": F.col("_metadata.file_path"),
                "_block": F.col("_metadata.file_block_start"),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
