"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
import xxhash

from propensa.llm import queries, simhash
from propensa.llm.components import connected_components
from propensa.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_groups(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        component, size = {fingerprint}, 0
        while size < (size := len(component)):
            component = {
                a for a in fingerprints for b in component if (a ^ b).bit_count() <= 3
            }
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in component and i is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def test_simhash_groups_query_matches_brute_force(spark, small_dir, corpus):
    expected = [
        (i, f"{bits:016x}", min_id)
        for i, bits, min_id in find_near_duplicate_groups(list(corpus.items()))
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, small_dir).collect()))
        == expected
    )
    assert any(doc_id != min_id for doc_id, _, min_id in expected)


def test_edge_cases_and_large_near_duplicate_group(spark):
    near_duplicates = [
        (100 + i, generate_text(2000) + f" tail{i % 7}") for i in range(30)
    ]
    rows = EDGE_CASE_ROWS + near_duplicates + [(None, "only nameless")]
    result = simhash.near_duplicate_groups(
        table(spark, rows, "fingerprint", "key")
    ).collect()
    assert Counter(
        (i, bits % 2**64, min_id) for i, bits, min_id in result
    ) == Counter(find_near_duplicate_groups(rows))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (None, "a b c"),
        (3, "a b c"),
        (3, "a b c"),
        (4, "A  b C"),
        (None, "d"),
        (6, None),
    ]
    deduped_df = simhash.drop_near_duplicates(
        table(spark, [*rows, (7, "")], "key", "place")
    )
    assert deduped_df.columns == ["doc_id", "text", "key", "place"]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [rows[1], rows[4], rows[5]]
    )


def test_empty_table_has_no_groups(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    "distance, max_bucket", [(1, 1024), (3, 1024), (3, 12), (5, 1024)]
)
def test_finds_all_similar_pairs_in_skewed_buckets(
    spark, monkeypatch, distance, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (
        rng.sample([*range(0, 64, 5), 31, 32, 63], rng.randint(0, 4)) for _ in range(70)
    )
    fingerprints = {
        (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs_df = simhash.find_similar_fingerprints(df, distance).selectExpr(
        "node", "explode(neighbours)"
    )
    assert set(map(tuple, pairs_df.distinct().collect())) == {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if b < a and ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_connected_components_merges_long_chains_across_partitions(spark):
    chain = random.Random(1).sample(range(-50, 50), 40)
    rows = [(a, [b]) for a, b in zip(chain, chain[1:])] + [
        (70, [71, 72]),
        (80, []),
        (81, [81]),
    ]
    adjacency_df = create_small_dataframe(
        spark, rows, "node long, neighbours array<long>"
    ).repartition(5, "node")
    expected = {node: min(chain) for node in chain if node != min(chain)} | {
        71: 70,
        72: 70,
    }
    assert sorted(connected_components(adjacency_df).collect()) == sorted(
        expected.items()
    )
