"""Input readers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.settings import Sampling
from propensa.sources.tables import read_table

VALIDATION_MONTH = Sampling.validation_month


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered customer rows."""
    return read_table(spark, data_dir, "customer_months")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full score feed."""
    return read_table(spark, data_dir, "scored_rows")


def training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores for the training set."""
    return scores(spark, data_dir).filter(F.col("in_train"))


def read_unseen_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores for rows outside the training set."""
    return scores(spark, data_dir).filter(~F.col("in_train"))


def read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores for the validation month."""
    return scores(spark, data_dir).filter(F.col("p_codmes") == VALIDATION_MONTH)


def read_dated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores with a non-null month."""
    return scores(spark, data_dir).filter(F.col("p_codmes").isNotNull())
