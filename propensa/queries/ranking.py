"""Queries for lifetime value, execution groups, contact order and related reports."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import group_reports, ranking
from propensa.operators.lookup import salted_left_join
from propensa.operators.ranking import GROUP, TLV, with_lifetime_value
from propensa.plans.past_runs import (
    rank_months_as_runs,
    get_run_log,
    read_archived_scored_tables,
)
from propensa.plans.publish import backfill_ranks, publish_all_months, publish_month
from propensa.queries.inputs import (
    VALIDATION_MONTH,
    customers,
    read_dated_scores,
    scores,
    read_validation_scores,
)
from propensa.session import materialize, new_workspace_path, run_parallel_jobs
from propensa.settings import Export, Preparation, Settings
from propensa.sources import delimited


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a TLV and execution group to each validation row and write the scored table."""
    path = f"{new_workspace_path(spark, 'ranking')}/scored.csv"
    delimited.write_scored(_rank_validation_month(spark, data_dir), path, "score_id")
    return delimited.read_scored(spark, path, "score_id")


def tlv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's lifetime value with its value factor and freshness weight."""
    tlv_df = with_lifetime_value(scores(spark, data_dir))
    return tlv_df.select("score_id", "prob_value", "prob_frescura", TLV)


def execution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score an execution group using exact monthly quantiles."""
    return _rank_all_months(spark, data_dir).select("score_id", "p_codmes", TLV, GROUP)


def approx_execution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign execution groups using approximate quantiles (0.05% rank error) to save one scan."""
    ranked_df = ranking.rank_customers(
        read_dated_scores(spark, data_dir), ["p_codmes"], rank_error=0.0005
    )
    return ranked_df.select("score_id", "p_codmes", TLV, GROUP)


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scores by TLV into a single contact order across all months."""
    tlv_df = with_lifetime_value(scores(spark, data_dir)).select("score_id", TLV)
    return ranking.with_contact_order(tlv_df, "score_id")


def rank_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill TLV, execution group and contact order for every historical month."""
    output_dir = new_workspace_path(spark, "backfill")
    return backfill_ranks(scores(spark, data_dir), output_dir).drop("key_value")


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validation month's contact list, with one row per valid customer key."""
    return ranking.build_contact_list(
        with_lifetime_value(read_validation_scores(spark, data_dir)), "score_id"
    )


def export_replica(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2020, 1, 15, 6)
) -> DataFrame:
    """Publish the validation month's replica to three destinations, and read all three back."""
    base_dir = new_workspace_path(spark, "replica")
    model_label = Export.model_label
    output_dirs = {name: f"{base_dir}/{name}" for name in ("s3", "athena", "onpremise")}
    destinations = list(output_dirs.values())
    publish_month(
        scores(spark, data_dir), VALIDATION_MONTH, destinations, model_label, run_time
    )
    replica_dfs = (
        delimited.read_replica(spark, output_dir, model_label, VALIDATION_MONTH).select(
            F.lit(name).alias("destination"), "*"
        )
        for name, output_dir in output_dirs.items()
    )
    return reduce(lambda acc, df: acc.union(df), replica_dfs)


def replica_rerun_month(
    spark: SparkSession,
    data_dir: str,
    first_run_time: datetime = datetime(2020, 1, 5),
    rerun_time: datetime = datetime(2020, 6, 1, 6),
) -> DataFrame:
    """Publish all months as of ``first_run_time``, then rerun one with its late-arriving scores.

    Returns all replicas at the destination. Other months and the pilot model label are unchanged.
    """
    destination = new_workspace_path(spark, "replica")
    model_label = Export.model_label
    scores_df = scores(spark, data_dir)
    on_time_df = _filter_scored_before(scores_df, first_run_time)
    run_parallel_jobs(
        spark,
        lambda: publish_all_months(
            on_time_df, [destination], model_label, first_run_time
        ),
        lambda: publish_month(
            on_time_df, VALIDATION_MONTH, [destination], "PILOTO", first_run_time
        ),
    )
    publish_month(scores_df, VALIDATION_MONTH, [destination], model_label, rerun_time)
    return delimited.read_all_replicas(spark, destination)


def replica_diff(
    spark: SparkSession,
    data_dir: str,
    month: int = VALIDATION_MONTH,
    first_run_time: datetime = datetime(2020, 1, 5),
    rerun_time: datetime = datetime(2020, 6, 1, 6),
) -> DataFrame:
    """Return customers added, removed, regrouped or reranked by a month's late-arriving scores."""
    base_dir = new_workspace_path(spark, "replica")
    model_label = Export.model_label
    scores_df = scores(spark, data_dir)

    def publish_version(name: str, df: DataFrame, run_time: datetime) -> DataFrame:
        publish_month(df, month, [f"{base_dir}/{name}"], model_label, run_time)
        return delimited.read_replica(spark, f"{base_dir}/{name}", model_label, month)

    old_df, new_df = run_parallel_jobs(
        spark,
        lambda: publish_version(
            "old", _filter_scored_before(scores_df, first_run_time), first_run_time
        ),
        lambda: publish_version("new", scores_df, rerun_time),
    )
    return ranking.diff_replicas(old_df, new_df)


def archive_scored_runs(
    spark: SparkSession,
    data_dir: str,
    extra_columns: tuple[str, ...] = ("edad", "segmento", "observacion"),
    run_time: datetime = datetime(2020, 6, 1, 6),
) -> DataFrame:
    """Rank each month in a separate run, then read the archived scored tables via the run log.

    The tables include ``extra_columns`` from the customer table. Empty strings are returned as null.
    """
    business_columns = (*Preparation.business_columns, *extra_columns)
    prep_settings = Preparation(business_columns=business_columns)
    settings = Settings(
        data_dir, new_workspace_path(spark, "runs"), preparation=prep_settings
    )
    customers_df = customers(spark, data_dir).select("row_id", *extra_columns)
    scores_df = salted_left_join(
        read_dated_scores(spark, data_dir), customers_df, ["row_id"]
    )
    scores_df = materialize(scores_df.select("score_id", *business_columns, "prob"))
    run_ids = rank_months_as_runs(scores_df, settings, run_time)
    if not run_ids:
        empty_df = delimited.to_scored_table(
            ranking.rank_customers(scores_df), "score_id", business_columns
        )
        return empty_df.select(F.lit("").alias("run_id"), "*")
    return read_archived_scored_tables(get_run_log(spark, settings), run_ids).replace(
        "", None
    )


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation month's rows per execution group."""
    return group_reports.group_counts(_rank_validation_month(spark, data_dir))


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation month's customer count and mean score, amount and TLV per group."""
    return group_reports.group_summary(_rank_validation_month(spark, data_dir))


def top_customers(
    spark: SparkSession, data_dir: str, n: int = group_reports.TOP_N
) -> DataFrame:
    """Return the validation month's top ``n`` rows by TLV, with their execution groups."""
    output_columns = ("score_id", "key_value", "prob", "monto", TLV, GROUP)
    ranked_df = _rank_validation_month(spark, data_dir).select(*output_columns)
    return group_reports.top_customers(ranked_df, "score_id", n).select(
        "orden", *output_columns
    )


def execution_group_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TLV range per month and execution group."""
    tlv_df = with_lifetime_value(read_dated_scores(spark, data_dir))
    return group_reports.group_ranges(tlv_df, ["p_codmes"])


def group_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected sales, actual sales and amount sold by month and execution group."""
    return group_reports.group_response(_rank_all_months(spark, data_dir), ["p_codmes"])


def group_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between execution groups."""
    return group_reports.group_migration(_rank_all_months(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct customer count by execution group across all campaigns."""
    return group_reports.customer_reach(_rank_all_months(spark, data_dir))


def _rank_validation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_customers(read_validation_scores(spark, data_dir))


def _rank_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_customers(read_dated_scores(spark, data_dir), ["p_codmes"])


def _filter_scored_before(scores_df: DataFrame, cutoff: datetime) -> DataFrame:
    return scores_df.filter(
        F.col("scored_at") < F.lit(str(cutoff)).cast("timestamp_ntz")
    )
