"""Test Re-Pair grammar and token file round trips, using the tokenizer as the reference."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propensa.llm import queries, token_files, tokenizing
from propensa.llm.grammar import Grammar
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 70_000]), max_size=5), st.integers(1, 40)
        )
    ),
    st.integers(0, 300),
    st.integers(0, 50),
)
def test_grammar_decodes_full_sequence_and_arbitrary_slices(runs, start, length):
    ids = [token for run, n_repeats in runs for token in run * n_repeats]
    grammar = Grammar.of(np.array(ids, np.int32))
    assert grammar.ids().tolist() == ids
    assert (
        grammar.ids_between(start, start + length).tolist()
        == ids[start : start + length]
    )


def test_repeats_compress_to_nested_rules_for_small_and_large_alphabets():
    for n_distinct in (7, 60_000):
        ids = np.append(np.arange(n_distinct), np.tile([3, 1, 4, 1, 5], 4000))
        grammar = Grammar.of(ids)
        assert len(grammar.sequence) < n_distinct + 100 and grammar.lengths.max() > 100
        assert np.array_equal(grammar.ids(), ids)


def test_symbol_dtype_widens_when_rule_ids_exceed_16_bits():
    ids = np.tile(np.random.default_rng(0).integers(40_000, size=100_000), 8)
    grammar = Grammar.of(ids)
    assert (
        len(grammar.alphabet) + len(grammar.rules) > 1 << 16
        and len(grammar.sequence) < 1000
    )
    arrays = (grammar.alphabet, grammar.rules, grammar.lengths, grammar.sequence)
    deserialized = Grammar.from_bytes(*(array.tobytes() for array in arrays))
    assert np.array_equal(deserialized.ids(), ids)
    assert np.array_equal(
        deserialized.ids_between(99_990, 100_010), ids[99_990:100_010]
    )


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 50_000)
    path = queries.tokenizer_file(name)
    encoder = tokenizing.BlockEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(0)
    parts = [
        *"  \n\n\t\r\x00\x1c\x7f\x85\xa0 　aZé×÷ß漢😀7.,'@[`{",
        "'s",
        "'ll",
        " the",
    ]
    for _ in range(8):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)]
        texts.append("an <|endoftext|> inside")
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_token_stream_query_matches_tokenizer(spark, small_dir, corpus, ids_of):
    expected, start = [], 0
    for doc_id, ids in sorted(
        (doc_id, ids_of(text)) for doc_id, text in corpus.items()
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_stream(spark, small_dir).collect())) == expected
    )


def test_multi_shard_round_trip_and_random_access_with_edge_cases(
    spark, many_partitions, monkeypatch, tmp_path, tokenizer_path, ids_of
):
    monkeypatch.setattr(token_files, "SHARD_TEXT_BYTES", 2000)
    rows = EDGE_CASE_ROWS + [(200 - i, generate_text(80, i % 5)) for i in range(100)]
    token_files.write_token_files(
        table(spark, rows, "checksum"), str(tmp_path), tokenizer_path, 2
    )
    result = token_files.read_token_files(spark, str(tmp_path)).sort("start").collect()
    expected = Counter((doc_id, *ids_of(text)) for doc_id, text in rows)
    assert Counter((row.doc_id, *row.ids) for row in result) == expected
    assert [row.doc_id for row in result][2:] == sorted(
        i for i, _ in rows if i is not None
    )
    assert [row.start + row.n_tokens for row in result[:-1]] == [
        row.start for row in result[1:]
    ]

    stream = [token for row in result for token in row.ids]
    for start, end in [
        (0, 1),
        (11_000, 19_000),
        (len(stream) - 3, len(stream) + 9),
        (40, 40),
    ]:
        chunks = sorted(
            token_files.read_token_range(spark, str(tmp_path), start, end).collect()
        )
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:end]


def test_empty_table_produces_empty_stream(spark, tmp_path, tokenizer_path):
    with pytest.raises(FileNotFoundError):
        token_files.read_token_files(spark, str(tmp_path))
    token_files.write_token_files(table(spark, []), str(tmp_path), tokenizer_path, 2)
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
    assert token_files.read_token_range(spark, str(tmp_path), 0, 5).collect() == []
