"""Queries that ingest and validate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import extracts, preparation
from propensa.plans.intake import validate_input
from propensa.queries.inputs import customers
from propensa.session import new_workspace_path, map_concurrently
from propensa.sources.deliveries import DeliveryTable
from propensa.sources.tables import read_table


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV lines into a typed table, and list each as accepted or rejected."""
    table = DeliveryTable(spark, new_workspace_path(spark, "deliveries"))
    table.load(read_table(spark, data_dir, "extract_lines"))
    return table.records().select(
        "file_name", "line_no", "rejected", *extracts.BUSINESS_COLUMNS
    )


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each extract column's type from all of its values, ignoring null tokens."""
    return extracts.infer_schema(read_table(spark, data_dir, "extract_lines"))


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the schemas of historical and current deliveries, and select four columns that differ."""
    columns = ["edad", "n_productos", "saldo_hipoteca", "n_visitas_app"]
    lines = read_table(spark, data_dir, "extract_lines")
    splits = [
        lines.filter(F.col("file_name").startswith(prefix))
        for prefix in ("history/", "current/")
    ]
    train, test = preparation.align_columns(
        *map_concurrently(spark, extracts.numeric_table, splits), expected=columns
    )
    return train.select(
        "file_name", "line_no", F.lit("train").alias("side"), *columns
    ).union(test.select("file_name", "line_no", F.lit("test"), *columns))


def validate_campaign_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rows that would break training, be left unranked or be exported twice."""
    folder = new_workspace_path(spark, "validation")
    quarantine = validate_input(customers(spark, data_dir), folder, whole_rows=False)
    return quarantine.select("row_id", "problem", "p_codmes", "key_value")
