"""Parse the text artifacts of runs, given as rows of ``run_id``, ``file_name`` and ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import prevent_inlining
from propensa.functions.csv_text import to_number, to_whole_number
from propensa.functions.json_text import (
    allow_duplicate_keys,
    get_number_field,
    parse_object,
    get_string_field,
)

MONITORING_FILE = "monitoring.json"
RECALL_FILE = "recall_by_decile.csv"
RECALL_HEADER = "decil,recall_acumulado"
METADATA_SUFFIX = "_metadata.json"


def parse_monitoring_reports(files_df: DataFrame) -> DataFrame:
    """Extract each monitoring report's metrics as stored; ``readable`` is false if malformed."""
    report = F.col("document")
    return _parse_json_files(files_df, F.col("file_name") == MONITORING_FILE).select(
        "run_id",
        "readable",
        get_number_field(report, "psi_score").alias("psi_score"),
        get_string_field(report, "psi_flag").alias("psi_flag"),
        get_number_field(report, "model_metrics_val", "auc").alias("auc"),
        get_number_field(report, "model_metrics_val", "recall_at_0.5").alias("recall"),
    )


def parse_model_catalog(files_df: DataFrame) -> DataFrame:
    """Parse each saved model's metadata file into a row; ``readable`` is false if malformed."""
    metadata = F.col("document")

    def get_hyperparam(name: str) -> Column:
        return get_number_field(metadata, "tuned_hyperparameters", name)

    metric_names = ("auc_train", "auc_test", "cv_auc", "decay_percent")
    best_iteration = get_number_field(metadata, "performance", "best_iteration")
    return _parse_json_files(
        files_df, F.col("file_name").endswith(METADATA_SUFFIX)
    ).select(
        "run_id",
        "file_name",
        "readable",
        get_string_field(metadata, "ml_name").alias("ml_name"),
        get_string_field(metadata, "timestamp").alias("saved_at"),
        *(
            get_number_field(metadata, "performance", name).alias(name)
            for name in metric_names
        ),
        to_whole_number(best_iteration).alias("best_iteration"),
        F.coalesce(
            *(to_whole_number(get_hyperparam(n)) for n in ("max_depth", "depth"))
        ).alias("max_depth"),
        get_hyperparam("learning_rate").alias("learning_rate"),
    )


def parse_recall_tables(files_df: DataFrame) -> DataFrame:
    """Parse recall files, keeping rows with a decile from 1 to 10 and a numeric or empty recall."""
    body, cells = F.col("body"), F.col("cells")
    decile, recall = F.get(cells, 0), F.get(cells, 1)
    return (
        files_df.filter(F.col("file_name") == RECALL_FILE)
        .filter(body.rlike(rf"\A{RECALL_HEADER}\r?\n"))
        .select(
            "run_id",
            F.posexplode(F.split(body, r"\r?\n|\r\z")).alias("position", "line"),
        )
        .withColumn("cells", prevent_inlining(F.split("line", ",", -1)))
        .filter((F.size(cells) == 2) & decile.rlike(r"\A0*+(?:10|[1-9])\z"))
        .filter((recall == "") | to_number(recall).isNotNull())
        .select(
            "run_id",
            (F.col("position") + 1).alias("line_no"),
            decile.try_cast("int").alias("decil"),
            to_number(recall).alias("recall_acumulado"),
        )
    )


def _parse_json_files(files_df: DataFrame, condition: Column) -> DataFrame:
    allow_duplicate_keys(files_df.sparkSession)
    parsed_df = files_df.filter(condition).withColumn(
        "document", prevent_inlining(parse_object(F.col("body")))
    )
    return parsed_df.withColumn("readable", F.col("document").isNotNull())
