"""Ingestion table for CSV deliveries, with a quarantine and per-file load statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import extracts
from propensa.operators.extracts import BUSINESS_COLUMNS
from propensa.operators.ordering import with_rank
from propensa.sources import files
from propensa.sources.tables import read_or_empty, overwrite_table

_LINE_KEY = ["file_name", "line_no"]
_RECORDS_SCHEMA = """
    file_name string, line_no bigint, rejected boolean, p_codmes int, key_value string,
    grp_campecs06m string, prob_value double, monto double, target int, cells map<string, string>,
    reason string, line_text string, retried boolean"""
_LOAD_STATS_SCHEMA = """
    file_name string, header array<string>, n_accepted bigint, n_rejected bigint,
    first_month int, last_month int"""


class DeliveryTable:
    """Parsed lines under ``records/load_no=N/rejected=B/p_codmes=M``, with per-load statistics.

    Lines are deduplicated by file name and line number. Lines that arrive before their file's
    header are quarantined and reparsed when it arrives. A load becomes visible only once fully
    written, and an interrupted load is overwritten by the next. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def load(self, lines_df: DataFrame, may_repeat: bool = True) -> None:
        """Ingest the lines (``file_name``, ``line_no``, ``line_text``) that are not stored yet.

        If ``lines_df`` has no duplicate lines, set ``may_repeat=False`` to avoid a shuffle.
        """
        load_no = self._loads()
        headers_df = extracts.read_headers(lines_df)
        pending_df = extracts.get_data_lines(lines_df, may_repeat).withColumn(
            "retried", F.lit(False)
        )
        file_names_df = lines_df.select("file_name").distinct()
        if load_no > 0:
            pending_df, headers_df = self._continue_files(
                file_names_df, pending_df, headers_df
            )

        parsed_df = extracts.with_business_columns(
            extracts.with_cells(pending_df, headers_df)
        )
        records_df = parsed_df.withColumn(
            "line_text", F.when(F.col("rejected"), F.col("line_text"))
        )
        # Repartition to avoid small files: otherwise every task writes to every month partition.
        partitioned_df = records_df.repartitionByRange(
            "rejected", "p_codmes", *_LINE_KEY
        )
        overwrite_table(
            partitioned_df,
            f"{self.folder}/records/load_no={load_no}",
            "rejected",
            "p_codmes",
        )

        counts_df = (
            self._records_of([load_no])
            .groupBy("file_name")
            .agg(
                F.count_if(~F.col("rejected")).alias("n_accepted"),
                (F.count_if("rejected") - F.count_if("retried")).alias("n_rejected"),
                F.min("p_codmes").alias("first_month"),
                F.max("p_codmes").alias("last_month"),
            )
        )
        stats_df = file_names_df.join(headers_df, "file_name", "left").join(
            counts_df, "file_name", "left"
        )
        stats_df.fillna(0, ["n_accepted", "n_rejected"]).write.parquet(
            f"{self.folder}/account/load_no={load_no}", mode="overwrite"
        )
        files.write_text(self.spark, f"{self.folder}/loads/{load_no}")

    def records(self) -> DataFrame:
        """Return every line in its current state, accepted or rejected."""
        stored_df = self._read("records", _RECORDS_SCHEMA)
        is_missing_header = F.col("reason").eqNullSafe(extracts.NO_HEADER_REASON)
        no_header_df = stored_df.filter(F.col("rejected") & is_missing_header)
        pending_df = no_header_df.join(
            stored_df.filter("retried").select(*_LINE_KEY), _LINE_KEY, "left_anti"
        )
        return (
            stored_df.filter(~is_missing_header).unionByName(pending_df).drop("retried")
        )

    def accepted(self) -> DataFrame:
        """Return accepted lines with typed business columns and all raw values in ``cells``."""
        stored_df = self._read("records", _RECORDS_SCHEMA)
        return stored_df.filter(~F.col("rejected")).select(
            *_LINE_KEY, *BUSINESS_COLUMNS, "cells"
        )

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their raw text and rejection reason."""
        return (
            self.records().filter("rejected").select(*_LINE_KEY, "reason", "line_text")
        )

    def account(self) -> DataFrame:
        """Return each file's accepted and rejected counts and month range across all loads."""
        return (
            self._read("account", _LOAD_STATS_SCHEMA)
            .groupBy("file_name")
            .agg(
                F.sum("n_accepted").alias("n_accepted"),
                F.sum("n_rejected").alias("n_rejected"),
                F.min("first_month").alias("first_month"),
                F.max("last_month").alias("last_month"),
            )
        )

    def customer_table(self) -> DataFrame:
        """Return accepted lines as campaign input: a ``row_id`` and one typed column per field."""
        accepted_df = self.accepted()
        column_names = extracts.collect_column_names(
            self._read("account", _LOAD_STATS_SCHEMA)
        )
        inferred_types = dict(
            extracts.infer_cell_types(accepted_df)
            .select("column_name", "inferred_type")
            .collect()
        )
        reserved = ("row_id", *BUSINESS_COLUMNS)
        extra_types = {
            name: inferred_types.get(name, "double")
            for name in column_names
            if name not in reserved
        }
        extra_columns = extracts.cast_cells(extra_types, beside=reserved)
        typed_df = accepted_df.select(
            F.struct(*_LINE_KEY).alias("_line"), *BUSINESS_COLUMNS, *extra_columns
        )
        return with_rank(typed_df, ["_line"], "row_id").drop("_line")

    def _continue_files(
        self, file_names_df: DataFrame, pending_df: DataFrame, headers_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return new and retryable lines and their headers, given prior loads of the same files."""
        stats_df = self._read("account", _LOAD_STATS_SCHEMA).join(
            file_names_df, "file_name", "left_semi"
        )
        prior_loads = [
            load_no for (load_no,) in stats_df.select("load_no").distinct().collect()
        ]
        if not prior_loads:
            return pending_df, headers_df
        stored_df = self._records_of(prior_loads)
        stored_headers_df = (
            stats_df.select("file_name", "header")
            .dropna()
            .dropDuplicates(["file_name"])
        )
        new_headers_df = headers_df.join(stored_headers_df, "file_name", "left_anti")
        retry_df = (
            stored_df.filter(
                F.col("rejected") & (F.col("reason") == extracts.NO_HEADER_REASON)
            )
            .join(new_headers_df, "file_name", "left_semi")
            .select(*_LINE_KEY, "line_text", F.lit(True).alias("retried"))
        )
        new_lines_df = pending_df.join(
            stored_df.select(*_LINE_KEY), _LINE_KEY, "left_anti"
        )
        return new_lines_df.unionByName(retry_df), stored_headers_df.unionByName(
            new_headers_df
        )

    def _records_of(self, load_numbers: list[int]) -> DataFrame:
        root = f"{self.folder}/records"
        reader = self.spark.read.schema(f"{_RECORDS_SCHEMA}, load_no int").option(
            "basePath", root
        )
        return reader.parquet(
            *(f"{root}/load_no={load_no}" for load_no in load_numbers)
        )

    def _loads(self) -> int:
        return files.count_entries(self.spark, f"{self.folder}/loads")

    def _read(self, table: str, schema: str) -> DataFrame:
        stored_df = read_or_empty(
            self.spark, f"{self.folder}/{table}", f"{schema}, load_no int"
        )
        return stored_df.filter(F.col("load_no") < self._loads())
