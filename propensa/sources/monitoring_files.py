"""I/O for the monitoring stage's three small, single-file reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from propensa.operators.run_files import MONITORING_FILE, RECALL_FILE, RECALL_HEADER
from propensa.session import create_small_dataframe
from propensa.sources import files

_MONITORING_SCHEMA = """
    psi_score double, psi_flag string,
    model_metrics_val struct<auc: double, `recall_at_0.5`: double>"""
_RECALL_SCHEMA = "decil int, recall_acumulado double"

# The recall report has a fixed schema, so the full per-decile metrics go in a separate file.
DECILE_FILE = "recall_by_decile_full.csv"
DECILE_HEADER = "decil,n_positive,recall_acumulado,recall_top_down"


@dataclass(frozen=True)
class MonitoringReport:
    """A model's drift and performance metrics for the validation month."""

    psi_score: float | None
    psi_flag: str | None
    auc: float | None
    recall: float
    recall_by_decile: list[Row]

    @property
    def metrics(self) -> dict[str, float | None]:
        """Metrics keyed by their run log names."""
        return {
            "val_psi": self.psi_score,
            "val_auc": self.auc,
            "val_recall_0.5": self.recall,
        }


def write_monitoring(
    spark: SparkSession, report: MonitoringReport, folder: str
) -> None:
    """Overwrite all reports. Deciles are ordered from the lowest scores to the highest."""
    deciles = sorted(report.recall_by_decile, key=lambda row: -row["decil"])
    for name, header in ((RECALL_FILE, RECALL_HEADER), (DECILE_FILE, DECILE_HEADER)):
        lines = (
            ",".join(repr(row[column]) for column in header.split(","))
            for row in deciles
        )
        files.write_text(spark, f"{folder}/{name}", "\n".join([header, *lines]) + "\n")
    # Downstream consumers of the monitoring report depend on this schema.
    content = {
        "psi_score": report.psi_score,
        "psi_flag": report.psi_flag,
        "model_metrics_val": {"auc": report.auc, "recall_at_0.5": report.recall},
    }
    files.write_json(spark, f"{folder}/{MONITORING_FILE}", content)


def read_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report's four metrics as one flat row; empty if it is missing or malformed."""
    path = f"{folder}/{MONITORING_FILE}"
    if files.exists(spark, path):
        report_df = spark.read.json(
            path, _MONITORING_SCHEMA, multiLine=True, mode="DROPMALFORMED"
        )
    else:
        report_df = create_small_dataframe(spark, [], _MONITORING_SCHEMA)
    metrics = F.col("model_metrics_val")
    return report_df.select(
        "psi_score",
        "psi_flag",
        metrics["auc"].alias("auc"),
        metrics["recall_at_0.5"].alias("recall"),
    )


def read_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the recall-by-decile report, or return an empty DataFrame if it is missing."""
    path = f"{folder}/{RECALL_FILE}"
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], _RECALL_SCHEMA)
    return spark.read.csv(path, _RECALL_SCHEMA, header=True)
