"""Score stream monitoring. State in both jobs is limited to a few counters per day or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from propensa.functions.cleaning import finite
from propensa.functions.metrics import DECISION_THRESHOLD, divide_or_zero
from propensa.operators.drift import compute_baseline, drift
from propensa.sources.tables import read_or_empty
from propensa.streaming.job import StreamJob


class ScoreDriftJob(StreamJob):
    """Updates monthly PSI against a baseline that is computed once, on first start."""

    def __init__(self, spark: SparkSession, folder: str, training_scores: DataFrame):
        super().__init__(spark, folder)
        self.training_scores = training_scores

    def result(self) -> DataFrame:
        """Return one row per month with scored rows outside the training set."""
        schema = "p_codmes int, n_rows bigint, psi_score double, psi_flag string"
        return read_or_empty(self.spark, self.table_path, schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        baseline = self._fixed(
            "baseline", lambda: compute_baseline(self.training_scores)
        )
        drift_df = drift(stream_df.filter(~F.col("in_train")), baseline, ["p_codmes"])
        return self._replacing(
            drift_df.select("p_codmes", "n_rows", "psi_score", "psi_flag")
        )


class DailyRecallJob(StreamJob):
    """Tracks daily volume, invalid scores, mean score and recall, including late-arriving rows."""

    def result(self) -> DataFrame:
        """Return one row of metrics per scoring date."""
        schema = """scored_day date, n_rows bigint, n_unscored bigint, mean_prob double,
            n_positive bigint, recall double"""
        return read_or_empty(self.spark, self.table_path, schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        prob = finite("prob")
        is_positive = prob.isNotNull() & (F.col("target") == 1)
        true_positives = F.count_if(is_positive & (prob >= DECISION_THRESHOLD))
        daily_df = stream_df.groupBy(
            F.col("scored_at").cast("date").alias("scored_day")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(prob.isNull()).alias("n_unscored"),
            F.avg(prob).alias("mean_prob"),
            F.count_if(is_positive).alias("n_positive"),
            divide_or_zero(true_positives, F.count_if(is_positive)).alias("recall"),
        )
        return self._replacing(daily_df)
