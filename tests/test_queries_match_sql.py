"""Tests that every query expressible in SQL matches its reference SQL."""

import pytest

from propensa.queries import (
    campaign,
    campaign_sql,
    intake,
    intake_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    ranking,
    ranking_sql,
    runs,
    runs_sql,
    saved_models,
    saved_models_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_same_table, run_sql

SQL = {
    campaign.campaign_run_saved_model: campaign_sql.SAVED_MODEL_REPLICA,
    campaign.campaign_report: campaign_sql.REPORT_SECTIONS,
    intake.ingest_extracts: intake_sql.TYPED_LINES,
    intake.infer_extract_schema: intake_sql.COLUMN_TYPES,
    intake.align_columns: intake_sql.ALIGNED_COLUMNS,
    intake.validate_campaign_input: intake_sql.INPUT_PROBLEMS,
    preparation.null_profile: preparation_sql.NULL_PROFILE,
    preparation.null_profile_by_month: preparation_sql.MONTHLY_NULL_PROFILE,
    preparation.normalize_nulls: preparation_sql.NORMALIZED_NULLS,
    preparation.select_features: preparation_sql.SELECTED_FEATURES,
    preparation.impute_sentinel: preparation_sql.IMPUTED_FEATURES,
    preparation.coerce_types: preparation_sql.COERCED_TYPES,
    preparation.assemble_features: preparation_sql.FEATURE_VECTORS,
    preparation.split_temporal: preparation_sql.TEMPORAL_SPLIT,
    saved_models.score_batch: saved_models_sql.NEWEST_MODEL_SCORES,
    saved_models.early_stopping_curve: saved_models_sql.EARLY_STOPPING_CURVES,
    saved_models.saved_model_backtest: saved_models_sql.MONTHLY_MODEL_ACCURACY,
    saved_models.model_decile_shift: saved_models_sql.DECILE_SHIFT,
    saved_models.auc_decay: saved_models_sql.LEADERBOARDS,
    saved_models.pick_champion: saved_models_sql.CHAMPIONS,
    monitoring.monitor_scores: monitoring_sql.MONITORING_METRICS,
    monitoring.score_psi: monitoring_sql.VALIDATION_PSI,
    monitoring.score_histogram: monitoring_sql.SCORE_HISTOGRAM,
    monitoring.psi_by_month: monitoring_sql.MONTHLY_PSI,
    monitoring.monitor_by_segment: monitoring_sql.SEGMENT_METRICS,
    monitoring.feature_drift: monitoring_sql.FEATURE_PSI,
    monitoring.roc_auc: monitoring_sql.UNSEEN_AUC,
    monitoring.recall_at_threshold: monitoring_sql.UNSEEN_RECALL,
    monitoring.auc_by_month: monitoring_sql.MONTHLY_AUC,
    monitoring.roc_curve: monitoring_sql.ROC_CURVE,
    monitoring.quantile_edges: monitoring_sql.MONTHLY_DECILE_EDGES,
    monitoring.score_deciles: monitoring_sql.SCORE_DECILES,
    monitoring.recall_by_decile: monitoring_sql.DECILE_RECALL,
    monitoring.decile_lift_by_month: monitoring_sql.MONTHLY_DECILE_LIFT,
    monitoring.score_calibration: monitoring_sql.MONTHLY_CALIBRATION,
    ranking.rank_customers: ranking_sql.SCORED_TABLE,
    ranking.tlv_score: ranking_sql.LIFETIME_VALUES,
    ranking.execution_groups: ranking_sql.EXECUTION_GROUPS,
    ranking.global_rank: ranking_sql.OVERALL_ORDER,
    ranking.rank_backfill: ranking_sql.MONTHLY_RANKS,
    ranking.contact_list: ranking_sql.CONTACT_LIST,
    ranking.export_replica: ranking_sql.REPLICA_COPIES,
    ranking.replica_rerun_month: ranking_sql.REPLICAS_AFTER_RERUN,
    ranking.replica_diff: ranking_sql.REPLICA_CHANGES,
    ranking.archive_scored_runs: ranking_sql.ARCHIVED_SCORED_TABLES,
    ranking.group_counts: ranking_sql.GROUP_COUNTS,
    ranking.group_summary: ranking_sql.GROUP_SUMMARY,
    ranking.top_customers: ranking_sql.TOP_CUSTOMERS,
    ranking.execution_group_edges: ranking_sql.GROUP_RANGES,
    ranking.group_response: ranking_sql.GROUP_RESPONSE,
    ranking.group_migration: ranking_sql.GROUP_MIGRATION,
    runs.scan_runs: runs_sql.EXPERIMENT_RUNS,
    runs.run_history: runs_sql.RUN_HISTORY,
    runs.latest_run_kpis: runs_sql.LATEST_KPIS,
    runs.run_metric_trend: runs_sql.METRIC_TREND,
    runs.best_run_per_month: runs_sql.BEST_RUNS,
    runs.run_setting_changes: runs_sql.SETTING_CHANGES,
    runs.model_catalog: runs_sql.MODEL_CATALOG,
    runs.load_monitoring_reports: runs_sql.MONITORING_REPORTS,
    runs.load_recall_tables: runs_sql.RECALL_TABLES,
    streams.stream_ingest_extracts: streams_sql.FILE_LOAD_STATS,
    streams.stream_score_customers: streams_sql.CUSTOMERS_WITH_TLV,
    streams.stream_psi: streams_sql.UNSEEN_MONTHLY_PSI,
    streams.stream_daily_recall: streams_sql.DAILY_METRICS,
    streams.stream_execution_groups: streams_sql.PROVISIONAL_GROUPS,
    streams.stream_top_customers: streams_sql.MONTHLY_TOP_CUSTOMERS,
    streams.stream_latest_scores: streams_sql.LATEST_SCORES,
    streams.stream_run_log: streams_sql.RUN_PROGRESS,
}

# One query for each operator that selects its algorithm based on input size.
SIZE_DEPENDENT = [
    intake.ingest_extracts,
    monitoring.monitor_by_segment,
    monitoring.quantile_edges,
    monitoring.roc_curve,
    ranking.export_replica,
    ranking.rank_backfill,
    runs.run_setting_changes,
    saved_models.auc_decay,
    saved_models.early_stopping_curve,
]


@pytest.mark.parametrize("query", SQL)
def test_query_matches_sql_on_dirty_tables(spark, rough_dir, query):
    assert_same_table(query(spark, rough_dir), run_sql(rough_dir, SQL[query]))


@pytest.mark.parametrize("query", SQL)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_table(query(spark, empty_dir), run_sql(empty_dir, SQL[query]))
