"""Streaming jobs that score customers, assign execution groups and maintain top-N rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from propensa.functions.cleaning import round_half_even
from propensa.models.scoring import score
from propensa.models.trees import TreeModel
from propensa.operators.group_reports import TOP_N, top_customers
from propensa.operators.ranking import (
    GROUP,
    TLV,
    compute_group_edges,
    with_execution_group,
    with_lifetime_value,
)
from propensa.settings import Preparation
from propensa.sources.merged_table import MergedTable
from propensa.sources.tables import read_or_empty
from propensa.streaming.job import StreamJob


class CustomerScoringJob(StreamJob):
    """Appends each incoming customer row with its predicted probability and lifetime value."""

    COLUMNS = (
        f"row_id bigint, p_codmes int, key_value string, prob double, {TLV} double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TreeModel,
        rules: Preparation = Preparation(),
    ):
        super().__init__(spark, folder)
        self.model = model
        self.rules = rules

    def result(self) -> DataFrame:
        """Return one scored row per customer row processed so far."""
        return read_or_empty(self.spark, self.table_path, self.COLUMNS)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        rounded_cols = {
            c: round_half_even(c, self.rules.decimals) for c in ("prob_value", "monto")
        }
        scored_df = with_lifetime_value(
            score(stream, self.model, self.rules).withColumns(rounded_cols)
        )
        return self._appending(
            scored_df.select("row_id", "p_codmes", "key_value", "prob", TLV)
        )


class ProvisionalGroupsJob(StreamJob):
    """Assigns execution groups to a month's incoming scores using an earlier month's bin edges."""

    def __init__(
        self, spark: SparkSession, folder: str, month: int, earlier_scores: DataFrame
    ):
        super().__init__(spark, folder)
        self.month = month
        self.earlier_scores = earlier_scores

    def result(self) -> DataFrame:
        """Return one row per score processed so far for the month."""
        schema = f"score_id bigint, p_codmes int, key_value string, {TLV} double, {GROUP} int"
        return read_or_empty(self.spark, self.table_path, schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        edges = self._fixed(
            "edges",
            lambda: compute_group_edges(with_lifetime_value(self.earlier_scores)),
        )
        month_scores_df = with_lifetime_value(
            stream.filter(F.col("p_codmes") == self.month)
        )
        grouped_df = with_execution_group(month_scores_df, edges)
        return self._appending(
            grouped_df.select("score_id", "p_codmes", "key_value", TLV, GROUP)
        )


class TopCustomersJob(StreamJob):
    """Merges each micro-batch into a table of the top ``n`` rows per month by lifetime value."""

    def __init__(self, spark: SparkSession, folder: str, n: int = TOP_N):
        super().__init__(spark, folder)
        self.n = n

    def result(self) -> DataFrame:
        """Return the current top rows for each month, with their rank in ``orden``."""
        schema = (
            f"p_codmes int, orden int, score_id bigint, key_value string, {TLV} double"
        )
        return MergedTable(self.spark, self.folder, "p_codmes").read(schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def select_top_n(df: DataFrame) -> DataFrame:
            return top_customers(df, "score_id", self.n, ["p_codmes"])

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = MergedTable(batch_df.sparkSession, self.folder, "p_codmes")
            table.merge(batch_id, batch_df, select_top_n, "score_id")

        return (
            with_lifetime_value(stream)
            .filter(F.col("p_codmes").isNotNull() & F.col(TLV).isNotNull())
            .select("p_codmes", "score_id", "key_value", TLV)
            .writeStream.foreachBatch(merge_batch)
        )
