"""The reporting job: publish the tables used by the campaign dashboard."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import group_reports, runs
from propensa.operators.group_reports import TOP_N
from propensa.operators.ranking import GROUP, TLV
from propensa.plans.past_runs import get_run_log
from propensa.session import map_concurrently, create_small_dataframe
from propensa.settings import Settings
from propensa.sources.delimited import read_scored
from propensa.sources.monitoring_files import read_monitoring, read_recall_report
from propensa.sources.run_log import RunLog

# Maps each report table's name to the function that builds it.
Sections = dict[str, Callable[[], DataFrame]]


def report_campaign(
    spark: SparkSession, settings: Settings, top_n: int = TOP_N
) -> DataFrame:
    """Publish a report from the available campaign outputs, and list the sections written.

    Falls back to the monitoring files if no runs are logged, such as when tracking is disabled.
    """
    path = settings.locate(settings.paths.scored)
    log = get_run_log(spark, settings)
    scored = read_scored(spark, path, "row_id", settings.preparation.business_columns)
    sections = scored_sections(scored, "row_id", top_n)
    sections |= run_log_sections(log, settings.tracking.experiment)
    if log.runs().isEmpty():
        sections |= _monitoring_sections(
            spark, settings.locate(settings.paths.monitoring)
        )
    return publish_sections(spark, sections, settings.locate(settings.paths.reports))


def scored_sections(scored: DataFrame, id_column: str, top_n: int = TOP_N) -> Sections:
    """Return the report sections for the last ranked month."""
    selected = scored.select(id_column, "key_value", "prob", "monto", TLV, GROUP)
    top_df = group_reports.top_customers(selected, id_column, top_n).select(
        "orden", *selected.columns
    )
    return {
        "group_counts": lambda: group_reports.group_counts(scored),
        "group_summary": lambda: group_reports.group_summary(scored),
        "top_customers": lambda: top_df,
    }


def run_log_sections(log: RunLog, experiment: str) -> Sections:
    """Return the report sections for an experiment's runs."""
    all_runs = log.runs()
    entries = log.entries()
    files = log.files()
    return {
        "run_history": lambda: runs.run_history(all_runs, entries, experiment),
        "latest_run_kpis": lambda: runs.latest_run_kpis(
            all_runs, entries, files, experiment
        ),
        "recall": lambda: runs.latest_recall_table(all_runs, files, experiment),
    }


def publish_sections(spark: SparkSession, sections: Sections, folder: str) -> DataFrame:
    """Overwrite one Parquet table per section, and return the row counts.

    The run history also writes ``history_series``, which lists the series available for charting.
    """

    def publish_section(name: str) -> tuple[str, bool, int]:
        table = sections[name]()
        table.write.parquet(f"{folder}/{name}", mode="overwrite")
        written_df = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
        if name == "run_history":
            series = runs.series_availability(written_df)
            series.write.parquet(f"{folder}/history_series", mode="overwrite")
        n_rows = written_df.count()
        return name, n_rows > 0, n_rows

    counts = map_concurrently(spark, publish_section, sections, len(sections))
    return create_small_dataframe(
        spark, counts, "section string, available boolean, n_rows bigint"
    )


def _monitoring_sections(spark: SparkSession, folder: str) -> Sections:
    null_id = F.lit(None).cast("string")
    kpis = read_monitoring(spark, folder).select(
        null_id.alias("run_id"),
        F.lit("n/a").alias("champion"),
        null_id.alias("report_run_id"),
        "*",
    )
    recall = read_recall_report(spark, folder).select(
        null_id.alias("run_id"), F.lit(None).cast("int").alias("line_no"), "*"
    )
    return {"latest_run_kpis": lambda: kpis, "recall": lambda: recall}
