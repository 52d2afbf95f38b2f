"""Tests that streaming results do not depend on batch boundaries, arrival order or restarts."""

import pyarrow.parquet as pq
import pytest

from propensa.models.trees import load_latest_models
from propensa.operators.extracts import BUSINESS_COLUMNS
from propensa.queries import intake_sql, streams_sql
from propensa.queries.inputs import scores
from propensa.sources.deliveries import DeliveryTable
from propensa.sources.tables import SCHEMAS, read_table, stream_parquet
from propensa.streaming.ingest import ExtractIngestJob
from propensa.streaming.monitoring import DailyRecallJob, ScoreDriftJob
from propensa.streaming.ranking import (
    CustomerScoringJob,
    ProvisionalGroupsJob,
    TopCustomersJob,
)
from propensa.streaming.upserts import LatestScoresJob, RunProgressJob
from tests.comparing import assert_same_table, get_file_mtimes, run_sql


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, rough_dir, tmp_path):
    """Stream an unordered table to a job in two batches, simulating a crash after the first."""

    def run_with_restart(table_name, job, restarted_job=None):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        table = pq.read_table(f"{rough_dir}/{table_name}.parquet")
        midpoint = table.num_rows // 2
        stream_df = stream_parquet(
            spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
        )

        pq.write_table(table.slice(0, midpoint), input_dir / "first.parquet")
        job.catch_up(stream_df)
        # Delete the checkpoint's commit files so Spark replays a batch that was already written.
        for commit_file in (tmp_path / "job/progress/commits").iterdir():
            commit_file.unlink()
        pq.write_table(table.slice(midpoint), input_dir / "second.parquet")
        return (restarted_job or job).catch_up(stream_df)

    return run_with_restart


def test_extract_ingest(spark, rough_dir, folder, deliver):
    load_stats_df = deliver("extract_lines", ExtractIngestJob(spark, folder))
    assert_same_table(load_stats_df, run_sql(rough_dir, streams_sql.FILE_LOAD_STATS))
    records_df = DeliveryTable(spark, folder).records()
    lines_df = records_df.select("file_name", "line_no", "rejected", *BUSINESS_COLUMNS)
    assert_same_table(lines_df, run_sql(rough_dir, intake_sql.TYPED_LINES))
    assert not spark.read.parquet(f"{folder}/records").filter("retried").isEmpty()


def test_customer_scoring(spark, rough_dir, folder, deliver):
    (model,) = load_latest_models(read_table(spark, rough_dir, "model_trees"))
    scores_df = deliver("customer_months", CustomerScoringJob(spark, folder, model))
    assert_same_table(scores_df, run_sql(rough_dir, streams_sql.CUSTOMERS_WITH_TLV))


def test_score_drift_keeps_initial_baseline_after_restart(
    spark, rough_dir, folder, deliver
):
    scores_df = scores(spark, rough_dir)
    jobs = [
        ScoreDriftJob(spark, folder, baseline_df)
        for baseline_df in (scores_df.filter("in_train"), scores_df)
    ]
    monthly_psi_df = deliver("scored_rows", *jobs)
    assert_same_table(
        monthly_psi_df, run_sql(rough_dir, streams_sql.UNSEEN_MONTHLY_PSI)
    )


def test_provisional_groups_keep_initial_edges_after_restart(
    spark, rough_dir, folder, deliver
):
    scores_df = scores(spark, rough_dir)
    reference_dfs = (scores_df.filter("p_codmes = 201911"), scores_df)
    jobs = [
        ProvisionalGroupsJob(spark, folder, 201912, reference_df)
        for reference_df in reference_dfs
    ]
    groups_df = deliver("scored_rows", *jobs).drop("p_codmes", "key_value")
    assert_same_table(groups_df, run_sql(rough_dir, streams_sql.PROVISIONAL_GROUPS))


def test_daily_recall(spark, rough_dir, folder, deliver):
    daily_metrics_df = deliver("scored_rows", DailyRecallJob(spark, folder))
    assert_same_table(daily_metrics_df, run_sql(rough_dir, streams_sql.DAILY_METRICS))


def test_top_customers(spark, rough_dir, folder, deliver):
    top_customers_df = deliver("scored_rows", TopCustomersJob(spark, folder))
    assert_same_table(
        top_customers_df, run_sql(rough_dir, streams_sql.MONTHLY_TOP_CUSTOMERS)
    )


def test_latest_scores(spark, rough_dir, folder, deliver, monkeypatch):
    monkeypatch.setattr(LatestScoresJob, "ROW_IDS_PER_STRETCH", 400)
    job = LatestScoresJob(spark, folder)
    assert_same_table(
        deliver("scored_rows", job), run_sql(rough_dir, streams_sql.LATEST_SCORES)
    )
    invalid_scores = run_sql(
        rough_dir, "FROM scored_rows WHERE prob IS NULL OR NOT isfinite(prob)"
    )
    assert_same_table(job.quarantine().drop("batch_id"), invalid_scores)


def test_run_progress(spark, rough_dir, folder, deliver):
    job = RunProgressJob(spark, folder, read_table(spark, rough_dir, "tracking_runs"))
    progress_df = deliver("tracking_entries", job)
    assert_same_table(progress_df, run_sql(rough_dir, streams_sql.RUN_PROGRESS))


def test_run_progress_is_append_only_and_stateless(
    spark, rough_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(RunProgressJob, "BATCHES_PER_COMPACTION", 2)
    job = RunProgressJob(
        spark, f"{tmp_path}/job", read_table(spark, rough_dir, "tracking_runs")
    )
    entries = pq.read_table(f"{rough_dir}/tracking_entries.parquet")
    (tmp_path / "inbox").mkdir()
    stream_df = stream_parquet(spark, f"{tmp_path}/inbox", SCHEMAS["tracking_entries"])
    for batch_index, batch in enumerate(
        [entries[:-20], entries[-30:-5], entries[-9:], entries[:9]]
    ):
        mtimes_before = get_file_mtimes(tmp_path)
        pq.write_table(batch, tmp_path / f"inbox/{batch_index}.parquet")
        progress_df = job.catch_up(stream_df)
        assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert not (tmp_path / "job/progress/state").exists()
    assert_same_table(progress_df, run_sql(rough_dir, streams_sql.RUN_PROGRESS))
