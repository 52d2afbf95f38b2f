"""Tests for n-best encodings against exhaustive search and the SentencePiece library."""

import heapq
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from propensa.llm import pieces, queries
from propensa.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, table


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def with_all_encodings(encoded_df):
    """Collect rows with ``all_ids`` and ``all_scores`` for the best and alternative encodings."""
    alternative_ids = F.transform(
        "alternatives", lambda alt: pieces.apply_edits(F.col("ids"), alt["edits"])
    )
    all_scores = F.concat(F.array("score"), "alternatives.score").alias("all_scores")
    all_ids = F.concat(F.array("ids"), alternative_ids).alias("all_ids")
    return encoded_df.select("*", all_ids, all_scores).collect()


def test_n_best_matches_reference_viterbi(spark, model_path, library):
    piece_scores = {
        library.id_to_piece(i): library.get_score(i) for i in range(259, len(library))
    }
    texts = ["a", "the the the the", "internationalization", "two  spaces   and more "]
    texts += [generate_text(40, seed).replace("\n", " ") for seed in range(6)]
    encoded_df = pieces.encode_pieces(
        table(spark, list(enumerate(texts))), model_path, n_best=7
    )
    for row in with_all_encodings(encoded_df):
        text, best_scores = library.normalize(row.text), [[0.0]]
        for end in range(1, len(text) + 1):
            edges = [
                (start, piece_scores[text[start:end]])
                for start in range(end)
                if text[start:end] in piece_scores
            ]
            best_scores.append(
                heapq.nlargest(
                    7,
                    (
                        score + weight
                        for start, weight in edges
                        for score in best_scores[start]
                    ),
                )
            )
        assert row.all_scores == best_scores[-1]
        assert row.all_scores == [
            sum(map(library.get_score, ids)) for ids in row.all_ids
        ]
        assert len(set(map(tuple, row.all_ids))) == len(row.all_ids)
        assert set(library.decode(row.all_ids)) == {row.text}


def test_n_best_matches_sentencepiece_in_unigram_mode(spark, model_path):
    # Appending these bytes to a model file sets its type to unigram.
    unigram_processor = SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    )
    texts = ["Hello world", "unbelievable results", "la canción del año"]
    encoded_df = pieces.encode_pieces(
        table(spark, list(enumerate(texts))), model_path, n_best=3
    )
    for row in with_all_encodings(encoded_df):
        assert row.all_ids == unigram_processor.nbest_encode(row.text, nbest_size=3)


@pytest.mark.parametrize("n_best", [1, 4])
def test_edge_case_rows_round_trip(spark, model_path, library, n_best):
    rows = EDGE_CASE_ROWS + [(10, " <s>\U000e0001\n"), (11, "a▁b")]
    encoded_df = pieces.encode_pieces(
        table(spark, rows, "ids", "result"), model_path, n_best
    )
    actual = with_all_encodings(pieces.decode_pieces(encoded_df, model_path))
    assert len(actual) == len(rows)
    for row in actual:
        text = (row.text or "").replace("▁", " ")
        assert {row.decoded, *(library.decode(ids) for ids in row.all_ids if ids)} == {
            text
        }
        assert row.round_trip == (row.doc_id != 11) and row.result == "mine"
        assert len(row.all_ids) <= n_best and (
            text or (row.all_ids, row.score) == ([[]], 0)
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model_path, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 99_999],
        [library.piece_to_id("<0xFF>")],
    ]
    df = create_small_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded = [
        row.decoded for row in pieces.decode_pieces(df, model_path).sort("n").collect()
    ]
    assert decoded == ["", "", "word", "word ⁇  ⁇ ", "�"]


def test_query_round_trips_corpus_and_encoder_handles_empty_table(
    spark, small_dir, corpus, model_path, library
):
    actual = queries.piece_segmentations(spark, small_dir).collect()
    assert {
        row.doc_id: library.decode(row.ids) for row in actual if row.round_trip
    } == corpus
    assert pieces.encode_pieces(table(spark, []), model_path).collect() == []
