"""Test corpus queries against their SQL equivalents on regular, edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F

from propensa.llm import queries, queries_sql
from propensa.session import create_small_dataframe
from tests.comparing import assert_same_table, run_sql
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def corpus_dir(request, spark, small_dir, tmp_path_factory) -> str:
    if request.param == "ordinary":
        return small_dir
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        f"{generate_text(12, seed=5)} #1\n" * 3
    ]
    documents_df = table(
        spark, enumerate(texts) if request.param == "odd" else [], "source", "kept"
    )
    items = [
        (10, generate_text(60, seed=2)),
        (9, generate_text(11, seed=2)),
        (None, "IT'S 3×4"),
        (3, None),
    ]
    data_dir = tmp_path_factory.mktemp(request.param)
    documents_df.withColumn("lang", F.lit("xx")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_repeated_passages(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.REPEATED_PASSAGES)
    assert_same_table(queries.repeated_passages(spark, corpus_dir), expected)


def test_benchmark_overlap(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.BENCHMARK_OVERLAP)
    assert_same_table(queries.benchmark_overlap(spark, corpus_dir), expected)


def test_fixed_quality_rules(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.FIXED_QUALITY_RULES)
    result_df = queries.quality_filter_results(spark, corpus_dir)
    assert_same_table(result_df.drop("kept", "distance"), expected)
