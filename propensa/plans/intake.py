"""Customer data ingestion: load, validate and deduplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators.validation import find_invalid_rows, require_columns
from propensa.operators.versions import current_customer_rows
from propensa.settings import Preparation
from propensa.sources import files
from propensa.sources.customers import read_csv_lines
from propensa.sources.deliveries import DeliveryTable
from propensa.sources.merged_table import MergedTable


def ingest_folder(
    spark: SparkSession, csv_folder: str, table_folder: str
) -> DeliveryTable:
    """Load all CSV files under a folder, skipping lines that were already loaded."""
    table = DeliveryTable(spark, table_folder)
    table.load(read_csv_lines(spark, csv_folder), may_repeat=False)
    return table


def validate_input(
    customers: DataFrame,
    folder: str,
    rules: Preparation = Preparation(),
    *,
    whole_rows: bool = True,
) -> DataFrame:
    """Quarantine invalid rows with their ``problem``, and count the rows per problem.

    Writes ``quarantine`` and ``problem_counts.json`` to ``folder``, and returns the quarantine.
    If ``whole_rows`` is false, only ``row_id``, the label and the business columns are retained,
    which avoids reading and shuffling the features.
    """
    spark = customers.sparkSession
    invalid_df = find_invalid_rows(customers, rules)
    if not whole_rows:
        invalid_df = invalid_df.select("row_id", *rules.required_columns, "problem")
    invalid_df.write.parquet(f"{folder}/quarantine", mode="overwrite")
    quarantine = spark.read.schema(invalid_df.schema).parquet(f"{folder}/quarantine")
    counts = dict(sorted(quarantine.groupBy("problem").count().collect()))
    files.write_json(spark, f"{folder}/problem_counts.json", counts)
    return quarantine


def merge_load(updates_df: DataFrame, load_id: str, folder: str) -> DataFrame:
    """Upsert one load into the customer table in ``folder``, and return the table.

    Loads may arrive out of order. Months without new rows are not rewritten, and merging the same
    ``load_id`` again is a no-op. ``n_versions`` counts the source rows merged into each stored row.
    """
    require_columns(updates_df, ["row_id", "p_codmes", "key_value", "loaded_at"])
    versions = updates_df.withColumn("n_versions", F.lit(1).cast("bigint"))
    table = MergedTable(updates_df.sparkSession, folder, "p_codmes")
    table.merge(load_id, versions, current_customer_rows, "row_id")
    return table.read(versions.schema)
