"""Tests for the FM-index and benchmark contamination search against a brute-force scan."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.llm import decontamination, queries
from propensa.llm.fm_index import FmIndex
from propensa.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def extract_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def overlap(text, items):
    """Return the word count, the matched word count and the ids of the matching benchmark items."""
    item_ids_by_ngram = {}
    for item_id, item_words in (
        (item_id, extract_words(item_text)) for item_id, item_text in items
    ):
        for i in range(max(len(item_words) - 9, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[i : i + 10], set()).add(item_id)
    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for i in range(len(words) - size + 1):
            if words[i : i + size] in item_ids_by_ngram:
                matched_positions.update(range(i, i + size))
                matched_ids |= item_ids_by_ngram[words[i : i + size]]
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=3),
)
def test_fm_index_locates_every_occurrence(text, phrase):
    index = FmIndex(np.array(text, np.int32), sample_rate=4)
    symbols = np.array([s * (s in text) for s in phrase])
    size = np.array([len(phrase)])
    (start,), (end,) = index.search(symbols, size, size)
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, end))) == expected


def test_query_matches_brute_force_scan(spark, small_dir, corpus):
    items = list(
        zip(*pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict().values())
    )
    actual = queries.benchmark_overlap(spark, small_dir).collect()
    assert len(actual) == len(corpus) and any(row.contaminated for row in actual)
    for row in actual:
        n_words, n_matched, item_ids = overlap(corpus[row.doc_id], items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:] == (n_words, n_matched, len(item_ids), digest, n_matched > 0)


@pytest.mark.parametrize("block_bytes, per_pass", [(1 << 20, 16), (300, 16), (300, 1)])
def test_handles_edge_case_rows_and_items_with_single_or_multiple_blocks(
    spark, monkeypatch, block_bytes, per_pass
):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", per_pass)
    items = [
        (10, NUMBER_WORDS_TEXT),
        (10, NUMBER_WORDS_TEXT),
        (9, "Ten, eleven; twelve: end"),
        (None, "😀😀 漢字"),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, generate_text(60, seed=2)),
        (3, "la " * 12),
        (4, "de"),
    ]
    rows = EDGE_CASE_ROWS + [
        (20, f"Né: {NUMBER_WORDS_TEXT.upper()} end; après"),
        (21, "la " * 300),
    ]
    rows += [(22, "one two three four five"), (23, "six seven eight nine ten")]
    documents_df = table(spark, rows, "hits", "n_hit")
    benchmark_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    actual = decontamination.find_contamination(documents_df, benchmark_df).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == overlap(row.text, items)
        assert (
            sum(len(extract_words(row.text[start:end])) for start, end in row.hit_spans)
            == row.n_hit
        )
    clean_texts = {row.doc_id: row.clean_text for row in actual if row.hits == "mine"}
    assert (clean_texts[1], clean_texts[20], clean_texts[22]) == (
        None,
        "Né: ; après",
        rows[-2][1],
    )
    assert clean_texts[-7] == dict(rows)[-7].replace("😀😀 漢字", "")


def test_multiple_blocks_share_one_corpus_scan(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 300)
    items = [(n, generate_text(40, seed=n)) for n in range(4)]
    documents_df = table(spark, items)
    benchmark_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    materialized_columns = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or df,
    )
    actual = decontamination.find_contamination(documents_df, benchmark_df).collect()
    assert {row.doc_id: row.item_ids for row in actual} == {
        n: [str(n)] for n in range(4)
    }
    assert materialized_columns == [["item_id", "text"]]


def test_handles_empty_tables(spark):
    find_contamination = decontamination.find_contamination
    empty_benchmark_df = create_small_dataframe(spark, [], ITEMS_SCHEMA)
    assert find_contamination(
        table(spark, [(1, NUMBER_WORDS_TEXT)]), empty_benchmark_df
    ).first()[2:5] == (12, 0, [])
    assert (
        find_contamination(
            table(spark, []),
            create_small_dataframe(spark, [(1, NUMBER_WORDS_TEXT)], ITEMS_SCHEMA),
        ).collect()
        == []
    )
