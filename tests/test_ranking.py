"""Tests for lifetime value, execution groups and their published output files."""

import math
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from propensa.operators.group_reports import group_counts, top_customers
from propensa.operators.quantiles import DuplicateEdgesError
from propensa.operators.ranking import (
    TLV,
    rank_customers,
    to_replica,
    with_lifetime_value,
)
from propensa.plans import publish
from propensa.queries import ranking_sql
from propensa.queries.inputs import scores
from propensa.session import create_small_dataframe
from propensa.sources import delimited
from tests.comparing import (
    assert_same_table,
    with_read_counter,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)

RUN_TIME = datetime(2020, 1, 15, 6)


def make_ascending_scores_df(spark, n):
    return spark.range(1, n + 1).selectExpr(
        "id AS score_id",
        "201912 AS p_codmes",
        "lpad(id, 8, '0') AS key_value",
        "'G1' AS grp_campecs06m",
        "1D AS prob_value",
        "10D AS monto",
        f"id / {n} AS prob",
    )


@pytest.mark.parametrize(
    ("factor", "amount", "group", "value"),
    [
        (0.2, 999.0, "G1", 0.04559118),
        (0.2, 999.0, None, 0.00276310),
        (0.2, 999.0, "g1", 0.00276310),
        (None, 999.0, "G2", 9.670857e-8),
        (math.nan, 999.0, "G2", 9.670857e-8),
        (0.2, 0.0, "G1", 0.0),
        (0.2, -1.0, "G1", None),
        (0.2, math.inf, "G1", None),
    ],
)
def test_lifetime_value(spark, factor, amount, group, value):
    schema = "prob double, prob_value double, monto double, grp_campecs06m string"
    df = create_small_dataframe(spark, [(0.5, factor, amount, group)], schema)
    assert with_lifetime_value(df).first()[TLV] == (
        value and pytest.approx(value, rel=1e-6)
    )


def test_execution_groups_have_expected_sizes(spark):
    counts = collect_sorted_rows(
        group_counts(rank_customers(make_ascending_scores_df(spark, 1000), strict=True))
    )
    assert [n for _, n in reversed(counts)] == [
        35,
        52,
        150,
        156,
        136,
        135,
        123,
        75,
        88,
        50,
    ]


def test_strict_ranking_raises_on_duplicate_edges(spark):
    with pytest.raises(DuplicateEdgesError):
        rank_customers(
            make_ascending_scores_df(spark, 100).withColumn("monto", F.lit(0.0)),
            strict=True,
        )


@pytest.mark.parametrize("n", [9, 201])
def test_top_customers_rejects_out_of_range_limit(spark, n):
    with pytest.raises(ValueError, match="10 to 200"):
        top_customers(make_ascending_scores_df(spark, 1), "score_id", n)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("all_months", [False, True])
def test_replica_files_are_sorted_and_pipe_delimited_with_headers(
    spark, tmp_path, all_months
):
    scores_df = make_ascending_scores_df(spark, 500)
    destinations = [f"{tmp_path}/a", f"{tmp_path}/b"]
    if all_months:
        publish.publish_all_months(scores_df, destinations, "LABEL", RUN_TIME)
    else:
        publish.publish_month(scores_df, 201912, destinations, "LABEL", RUN_TIME)

    header = (
        "codmes|tipdoc|coddoc|puntuacion|modelo|fec_replica|grupo_ejec|score|orden"
        "|variable1|variable2|variable3"
    )
    for destination in destinations:
        files = sorted(Path(destination, "replica_LABEL_201912.txt").glob("part-*"))
        parts = [file.read_text().splitlines() for file in files]
        assert len(parts) > 1 and {lines[0] for lines in parts} == {header}
        rows = [line.split("|") for lines in parts for line in lines[1:]]
        assert [int(row[8]) for row in rows] == list(range(1, 501))
        assert rows[0][:3] == ["201912", "DNI", "00000500"]
        assert rows[0][4:7] == ["LABEL", "2020-01-15 06:00:00", "1"]


def test_special_characters_round_trip_through_scored_and_replica_files(
    spark, tmp_path
):
    special_chars = '|,"\\\r\n\t\0 #0ñ\ufeff'
    texts = [
        "".join(chars) for n in range(4) for chars in product(special_chars, repeat=n)
    ]
    keys_df = create_small_dataframe(
        spark, enumerate([None, *texts], 1), "score_id bigint, key_value string"
    )
    scores_df = (
        make_ascending_scores_df(spark, len(texts) + 1)
        .drop("key_value")
        .join(keys_df, "score_id")
    )
    ranked_df = rank_customers(scores_df)
    output_dir = str(tmp_path)
    delimited.write_scored(ranked_df, f"{output_dir}/scored", "score_id")
    reloaded_df = delimited.read_scored(spark, f"{output_dir}/scored", "score_id")
    assert collect_sorted_rows(
        reloaded_df, "score_id", "key_value"
    ) == collect_sorted_rows(keys_df)

    delimited.write_replica(
        to_replica(ranked_df, "L", RUN_TIME, "score_id"), [output_dir], "L", 201912
    )
    exported_rows = collect_sorted_rows(
        delimited.read_replica(spark, output_dir, "L", 201912), "score", "coddoc"
    )
    assert [key for _, key in exported_rows] == [
        text or None for text in (None, *texts)
    ]


def test_variable_without_source_column_is_written_empty(spark, tmp_path):
    ranked_df = rank_customers(make_ascending_scores_df(spark, 1)).drop(
        "grp_campecs06m", "monto"
    )
    replica_df = to_replica(ranked_df, "LABEL", RUN_TIME, "score_id")
    delimited.write_replica(replica_df, [str(tmp_path)], "LABEL", 201912)
    (line,) = [
        x
        for part in tmp_path.glob("*/part-*")
        for x in part.read_text().splitlines()[1:]
    ]
    assert line.endswith("|1||1.0|")


def test_partial_output_is_not_read_as_complete(spark, tmp_path):
    incomplete_dir = tmp_path / "replica_LABEL_201912.txt"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-00000.csv").write_text("codmes\n201912\n")
    with pytest.raises(delimited.IncompleteOutputError):
        delimited.read_replica(spark, str(tmp_path), "LABEL", 201912)
    assert delimited.read_scored(spark, str(incomplete_dir), "row_id").collect() == []


def test_replica_path_rejects_path_traversal_in_label():
    with pytest.raises(ValueError, match="file name"):
        delimited.replica_path("/exports", "x/../../y", 201912)


def test_restarted_backfill_ranks_only_unfinished_months(
    spark, small_dir, tmp_path, monkeypatch
):
    scores_df, calls = scores(spark, small_dir), []

    def fail_on_second_job(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return rank_customers(*args)

    monkeypatch.setattr(publish, "rank_customers", fail_on_second_job)
    with pytest.raises(RuntimeError, match="stopped"):
        publish.backfill_ranks(scores_df, str(tmp_path), months_per_job=8)
    mtimes_before = get_file_mtimes(tmp_path / "ranks")
    assert len({path.parent for path in mtimes_before}) == 8

    ranks_df = publish.backfill_ranks(scores_df, str(tmp_path), months_per_job=8)
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "ranks").items()
    assert_same_table(
        ranks_df.drop("key_value"), run_sql(small_dir, ranking_sql.MONTHLY_RANKS)
    )


def test_backfill_rerun_rewrites_only_partitions_with_late_or_updated_scores(
    spark, small_dir, tmp_path
):
    scores_df = scores(spark, small_dir)
    stale_prob = F.when(F.col("p_codmes") == 201905, F.col("prob") / 2).otherwise(
        F.col("prob")
    )
    initial_df = scores_df.filter("p_codmes != 201903 OR score_id % 2 = 0").withColumn(
        "prob", stale_prob
    )
    publish.backfill_ranks(initial_df, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    ranks_df = publish.backfill_ranks(scores_df, str(tmp_path))
    changed_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    }
    assert changed_partitions == {"p_codmes=201903", "p_codmes=201905"}
    assert_same_table(
        ranks_df.drop("key_value"), run_sql(small_dir, ranking_sql.MONTHLY_RANKS)
    )


def test_empty_or_failed_rerun_preserves_previous_replica(spark, tmp_path):
    scores_df = make_ascending_scores_df(spark, 20)
    destinations = [f"{tmp_path}/a", f"{tmp_path}/b"]

    def count_replica_rows():
        return [
            delimited.read_replica(spark, destination, "L", 201912).count()
            for destination in destinations
        ]

    publish.publish_month(scores_df, 201912, destinations, "L", RUN_TIME)
    publish.publish_month(scores_df.limit(0), 201912, destinations, "L", RUN_TIME)
    failing_df = to_replica(rank_customers(scores_df), "L", RUN_TIME, "score_id")
    failing_df = failing_df.withColumn(
        "score", F.coalesce(F.raise_error("stopped"), "score")
    )
    with pytest.raises(Exception, match="stopped"):
        delimited.write_replica(failing_df, destinations, "L", 201912)
    assert count_replica_rows() == [20, 20]

    publish.publish_month(
        make_ascending_scores_df(spark, 5), 201912, destinations, "L", RUN_TIME
    )
    (backup_dir,) = (tmp_path / "a/_earlier").iterdir()
    assert (
        count_replica_rows() == [5, 5]
        and delimited.read_replicas(spark, [str(backup_dir)]).count() == 20
    )


def test_publishing_reads_input_once_and_unpersists_it(spark, tmp_path):
    (scores_df, read_counter), destinations = with_read_counter(
        make_ascending_scores_df(spark, 50)
    ), [str(tmp_path)]
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    publish.publish_all_months(scores_df, destinations, "L", RUN_TIME)
    assert read_counter.value == 50
    publish.publish_month(scores_df, 201912, destinations, "L", RUN_TIME)
    assert read_counter.value == 100
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_publishing_preserves_duplicates_and_rows_with_missing_values(spark, tmp_path):
    # Synthetic customer data.
    rows = [
        *[(1, 201912, "007", "G1", 1.0, 10.0, 0.5)] * 2,
        (2, 201912, None, None, None, 20.0, 0.9),
        (3, 201912, "", "G2", math.nan, math.inf, 0.1),
        (4, 201911, "007", "G1", 1.0, None, None),
        (5, None, "008", "G1", 1.0, 10.0, 0.5),
    ]
    scores_df = create_small_dataframe(
        spark, rows, make_ascending_scores_df(spark, 1).schema.toNullable()
    )
    publish.publish_all_months(scores_df, [f"{tmp_path}/all"], "L", RUN_TIME)
    publish.publish_month(scores_df, 201912, [f"{tmp_path}/one"], "L", RUN_TIME)
    published_df = delimited.read_all_replicas(spark, f"{tmp_path}/all")
    assert collect_sorted_rows(
        published_df, "codmes", "orden", "coddoc", "variable3"
    ) == [
        ("201911", 1, "007", None),
        ("201912", 1, "007", 10.0),
        ("201912", 2, "007", 10.0),
        ("201912", 3, None, 20.0),
        ("201912", 4, None, None),
    ]
    expected_df = to_replica(
        rank_customers(scores_df.filter("p_codmes = 201912")), "L", RUN_TIME, "score_id"
    )
    for name in ("all", "one"):
        replica_df = delimited.read_replica(spark, f"{tmp_path}/{name}", "L", 201912)
        assert_same_table(replica_df, expected_df.drop("score_id").replace("", None))
