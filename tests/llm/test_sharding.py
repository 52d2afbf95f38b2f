"""Test that extendible hashing respects the shard size limit and splits only oversized buckets."""

from collections import Counter, defaultdict

import pytest

from propensa.llm import queries, sharding
from tests.comparing import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table

ROWS = [(i, generate_text(5 + i % 40, i)) for i in range(300)]


def get_sizes_by_shard(rows):
    sizes = defaultdict(list)
    for row in rows:
        assert row.n_bytes == len((row.text or "").encode()) + 8
        sizes[row.shard].append(row.n_bytes)
    return sizes


def test_only_oversized_buckets_split_and_new_rows_preserve_shard_prefixes(spark):
    before = sharding.assign_shards(table(spark, ROWS[:200]), 3000).collect()
    after = sharding.assign_shards(table(spark, ROWS), 3000).collect()
    totals = {shard: sum(sizes) for shard, sizes in get_sizes_by_shard(after).items()}
    assert len(after) == len(ROWS) and len({row.depth for row in after}) > 1
    for shard, total in totals.items():
        assert (
            total
            <= 3000
            < sum(n for other, n in totals.items() if other.startswith(shard[:-1]))
        )
        assert [other for other in totals if other.startswith(shard)] == [shard]
    new_shard_by_id = {row.doc_id: row.shard for row in after}
    assert all(new_shard_by_id[row.doc_id].startswith(row.shard) for row in before)


def test_shard_round_trip_preserves_edge_cases_and_duplicates(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(77, "same " * 20)] * 60
    sharded_df = sharding.assign_shards(
        table(spark, rows, "hash", "shard", "row", "place"), 1000
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    result = sharding.read_shards(spark, str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert {(row.hash, row.row, row.place) for row in result} == {("mine",) * 3}
    sizes_by_shard = get_sizes_by_shard(result)
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.rglob("part-*"))) == len(sizes_by_shard)


def test_empty_table_produces_no_shards(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(table(spark, [])), str(tmp_path / "none")
    )
    assert (
        sharding.read_shards(spark, str(tmp_path / "none")).select("shard").collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        sharding.read_shards(spark, str(tmp_path))


def test_document_shards_query_returns_each_document_once(spark, small_dir, corpus):
    expected = [(doc_id, len(text.encode()) + 8) for doc_id, text in corpus.items()]
    assert (
        collect_sorted_rows(
            queries.document_shards(spark, small_dir), "doc_id", "n_bytes"
        )
        == expected
    )
