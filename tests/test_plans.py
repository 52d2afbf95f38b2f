"""Tests for the physical plan properties needed to scale to large datasets."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from propensa.operators.quantiles import MAX_BUNDLES, estimated_column_quantiles
from propensa.queries import (
    intake,
    monitoring,
    preparation,
    ranking,
    runs,
    saved_models,
)
from propensa.session import get_shared_folder
from tests.comparing import collect_sorted_rows


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        preparation.assemble_features,
        preparation.split_stratified,
        monitoring.score_deciles,
        ranking.execution_groups,
        saved_models.score_batch,
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, query):
    assert not re.search(r"\bExchange\b", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        intake.infer_extract_schema,
        monitoring.auc_by_month,
        monitoring.roc_curve,
        ranking.global_rank,
        ranking.group_migration,
        runs.model_catalog,
        runs.run_setting_changes,
    ],
)
def test_plans_avoid_python_udfs_single_partitions_and_cross_joins(plan_of, query):
    assert not re.search(
        "Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan_of(query)
    )


def test_scan_pushes_down_month_filter_and_prunes_columns(plan_of):
    plan = plan_of(monitoring.score_deciles)
    assert re.search(r"PushedFilters: .*EqualTo\(p_codmes,201912\)", plan)
    assert "ReadSchema: struct<score_id:bigint,p_codmes:int,prob:double>" in plan


def test_auc_shuffles_scores_twice_without_range_partitioning(plan_of):
    plan = plan_of(monitoring.auc_by_month)
    exchanges = re.findall(r"Arguments: (\w+)partitioning\((.*), \d+\)", plan)
    assert [(kind, re.sub(r"#\w+", "", keys)) for kind, keys in exchanges] == [
        ("hash", "p_codmes, score"),
        ("hash", "p_codmes, range_no"),
        ("hash", "p_codmes"),
    ]


def test_multiple_models_are_scored_in_one_udf_call(plan_of):
    plan = plan_of(saved_models.saved_model_backtest)
    assert plan.count("log_odds(") == 1
    assert "observacion" not in plan


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_quantile_sketches_of_300_features_avoid_sort_based_aggregation(spark, capsys):
    columns = [(F.col("id") * n).cast("double") for n in range(300)]
    quantiles_df = estimated_column_quantiles(
        spark.range(101), columns, "n", [0.5], 0.001
    )
    quantiles_df.explain("formatted")
    assert "Sort" not in capsys.readouterr().out
    fallback_threshold = spark.conf.get(
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    )
    assert MAX_BUNDLES < int(fallback_threshold)
    assert collect_sorted_rows(quantiles_df) == [
        (n, 101, [50.0 * n]) for n in range(300)
    ]
