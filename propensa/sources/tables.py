"""Schemas and batch and streaming I/O for a campaign's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from propensa.functions.cleaning import as_column
from propensa.session import create_small_dataframe
from propensa.sources import files

SCHEMAS = {
    "customer_months": """
        row_id bigint, p_codmes int, key_value string, grp_campecs06m string, prob_value double,
        monto double, target int, edad int, antiguedad_meses int, ingreso double,
        saldo_ahorro double, deuda_total double, linea_credito bigint, uso_linea double,
        n_productos int, n_trx_3m int, dias_ult_contacto int, n_visitas_app int, puntaje_buro int,
        flg_sueldo boolean, flg_digital boolean, saldo_plazo double, saldo_fondos double,
        saldo_hipoteca double, segmento string, observacion string, loaded_at timestamp_ntz""",
    "extract_lines": "file_name string, line_no bigint, line_text string",
    "scored_rows": """
        score_id bigint, row_id bigint, p_codmes int, key_value string, grp_campecs06m string,
        prob_value double, monto double, target int, in_train boolean, prob double,
        scored_at timestamp_ntz""",
    "candidate_scores": """
        contest string, ml_name string, row_id bigint, is_test boolean, target int, prob double""",
    "model_trees": """
        tree_id bigint, model_dir string, ml_name string,
        nodes array<struct<
            feature: string, threshold: double, if_below: int, if_not_below: int, leaf_value: double
        >>""",
    "tracking_runs": """
        run_id string, experiment string, start_time timestamp_ntz, end_time timestamp_ntz,
        run_status string""",
    "tracking_entries": """
        entry_id bigint, run_id string, kind string, entry_name string, text_value string,
        num_value double, logged_at timestamp_ntz""",
    "run_files": "run_id string, file_name string, body string",
}

# Caps the micro-batch size when a stream has a backlog.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# A column with higher cardinality is not a month or bucket and must not be a partition column.
MAX_PARTITIONS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``SCHEMAS``. The customer table's schema is inferred, as features vary."""
    reader = (
        spark.read if name == "customer_months" else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(table_path(data_dir, name))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if missing."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], struct)
    df = spark.read.schema(struct).parquet(path)
    return (
        df if df.columns == struct.names else df.select(*map(as_column, struct.names))
    )


def collect_partition_summary(summary_df: DataFrame) -> list[Row]:
    """Collect per-partition rows sorted by the first column; raise if over ``MAX_PARTITIONS``."""
    rows = summary_df.orderBy(summary_df.columns[0]).take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(
            f"{summary_df.columns[0]} has more than {MAX_PARTITIONS:,} different values"
        )
    return rows


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the entire table, regardless of the session's partition overwrite mode."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or read a single file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The file source accepts only directories and globs, so match a single file with a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``SCHEMAS`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
