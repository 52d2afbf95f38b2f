"""Test suffix arrays and substring deduplication against sorting and a brute-force reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.llm import queries, repeats
from propensa.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table


def remove_repeated_spans(rows, length=50):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for i in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[i : i + length], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if doc_id is not None and min_id_by_window[data[i : i + length]] < doc_id:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_reference(result, rows, length=50):
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes) for r in result
    ]
    assert Counter(actual) == Counter(remove_repeated_spans(rows, length))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=90).map(bytes),
    st.integers(1, 100),
)
def test_suffix_array_order_and_common_prefix_lengths(data, depth):
    order = suffix_array(np.frombuffer(data, np.uint8), depth)
    assert sorted(order) == list(range(len(data)))
    prefixes = [data[i : i + depth] for i in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        common_prefix_lengths(np.frombuffer(data, np.uint8), order, depth).tolist()
        == expected
    )


def test_repeated_passages_query_matches_brute_force(spark, small_dir, corpus):
    expected = []
    for doc_id, spans, kept_bytes in remove_repeated_spans(corpus.items()):
        size = len(corpus[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, small_dir).collect()))
        == expected
    )


def test_edge_cases_and_minimum_length_boundary(spark):
    passage = (
        "0123456789" + generate_text(30, seed=9).encode("ascii", "ignore").decode()[:40]
    )
    rows = EDGE_CASE_ROWS + [
        (20, passage),
        (21, f"<{passage}>"),
        (22, f"[{passage[:49]}]"),
    ]
    rows += [
        (23, passage[:25]),
        (24, passage[25:]),
        (25, passage + "é"),
        (26, passage + "è"),
    ]
    result = repeats.remove_repeats(
        table(spark, rows, "key", "spans", "kept_bytes")
    ).collect()
    assert_matches_reference(result, rows)
    text_by_id = {row.doc_id: row.kept_text for row in result}
    assert (text_by_id[1], text_by_id[21], text_by_id[22], text_by_id[26]) == (
        "",
        "<>",
        rows[-5][1],
        "�",
    )
    assert {(row.key, row.spans) for row in result} == {("mine", "mine")}


@pytest.mark.parametrize("length", [11, 50])
def test_skewed_buckets_split_across_arrow_batches(spark, many_partitions, length):
    rng = random.Random(length)
    passage = "".join(rng.choices("ab", k=160))
    noise = ["".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(90)]
    texts = [
        affix + passage[rng.randint(0, 40) :] * rng.randint(1, 2) + affix[::-1]
        for affix in noise
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        result = repeats.remove_repeats(table(spark, rows), length).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_matches_reference(result, rows, length)


@pytest.mark.parametrize("rows", [[], [(None, "x" * 99)], [(1, "short"), (2, "short")]])
def test_tables_without_candidate_windows(spark, rows):
    assert_matches_reference(repeats.remove_repeats(table(spark, rows)).collect(), rows)
