"""Detect and remove evaluation benchmark passages from training documents.

The corpus is never shuffled. Each task builds an FM-index per shard of its documents and runs a
batched backward search for each block of benchmark n-grams. Both the block size and the number of
blocks per task are bounded. Extra passes are only needed when a benchmark has more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column
from propensa.llm import arrays
from propensa.llm.expressions import (
    SPANS_SCHEMA,
    total_span_length,
    merge_overlapping_spans,
    text_or_empty,
    replace_text_spans,
)
from propensa.llm.fm_index import FmIndex
from propensa.llm.frames import apply_block_udf, unique_column_name
from propensa.session import materialize

SHARD_BYTES = 2 * 1024**2
SUFFIX_SAMPLE_RATE = 16

# Maximum size of a block of benchmark items, and the number of blocks searched per corpus pass.
# A worker needs about three times their combined size in memory.
MAX_BENCHMARK_BYTES = 4 * 1024**2
BLOCKS_PER_PASS = 16

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MATCHES_SCHEMA = f"n_words long, word_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, item_ids array<string>"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Flag the words in every n-gram of length ``window_words`` shared with a benchmark item.

    Case (A-Z) and ASCII punctuation are ignored. Shorter items must match in full, and items with
    no words match nothing. Adds ``n_words``, ``n_hit`` (the number of flagged words), ``item_ids``
    (distinct, sorted as strings), ``hit_spans`` (merged, in code points) and ``clean_text``, the
    text with those spans removed.

    A null text has no words and stays null. Rows are checked independently, regardless of id. An
    item with a null id flags words but is omitted from ``item_ids``. An empty benchmark flags
    nothing, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    item_id = as_column(item_id_col).cast("string").alias("item_id")
    items = benchmark.select(
        item_id, text_or_empty(item_text_col).alias("text")
    ).distinct()
    matches_col = unique_column_name(documents, "hits")
    new_matches_col = unique_column_name(documents, "more_hits")
    df = documents
    sc = documents.sparkSession.sparkContext
    passes = batched(_iter_benchmark_blocks(materialize(items)), BLOCKS_PER_PASS)
    for pass_index, blocks in enumerate(passes):
        phrase_blocks = [
            sc.broadcast(_PhraseBlock.of(block, window_words)) for block in blocks
        ]
        pass_matches = apply_block_udf(
            partial(_search_shard, phrase_blocks),
            text_or_empty(text_col),
            _MATCHES_SCHEMA,
            SHARD_BYTES,
        )
        if pass_index == 0:
            df = df.withColumn(matches_col, pass_matches)
        else:
            df = materialize(df).withColumn(new_matches_col, pass_matches)
            df = df.withColumn(
                matches_col, _merge_matches(F.col(matches_col), F.col(new_matches_col))
            ).drop(new_matches_col)
    matches = F.col(matches_col)
    output_columns = {
        "n_words": matches["n_words"],
        "n_hit": total_span_length(matches["word_spans"]),
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(matches["item_ids"]))
        ),
        "hit_spans": matches["spans"],
        "clean_text": replace_text_spans(as_column(text_col), matches["spans"]),
    }
    return df.withColumns(output_columns).drop(matches_col)


def _iter_benchmark_blocks(items: DataFrame, depth: int = 0) -> Iterator[pa.Table]:
    """Yield all items in one or more blocks. Only a single-item block can exceed the size limit."""
    item_bytes = (
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 8
    )
    n_items, n_bytes = items.agg(F.count("*"), F.sum(item_bytes)).first()
    if n_items <= 1 or n_bytes <= MAX_BENCHMARK_BYTES:
        if n_items or depth == 0:
            yield items.toArrow()
        return
    n_buckets = min(n_items, 5 * n_bytes // (4 * MAX_BENCHMARK_BYTES) + 1)
    bucket = F.pmod(
        F.xxhash64(F.lit(depth), F.isnull("item_id"), "item_id", "text"),
        F.lit(n_buckets),
    )
    for bucket_id in range(n_buckets):
        yield from _iter_benchmark_blocks(items.filter(bucket == bucket_id), depth + 1)


def _merge_matches(matches: Column, new_matches: Column) -> Column:
    return F.struct(
        matches["n_words"].alias("n_words"),
        merge_overlapping_spans(
            F.concat(matches["word_spans"], new_matches["word_spans"])
        ).alias("word_spans"),
        merge_overlapping_spans(F.concat(matches["spans"], new_matches["spans"])).alias(
            "spans"
        ),
        F.concat(matches["item_ids"], new_matches["item_ids"]).alias("item_ids"),
    )


@dataclass(frozen=True)
class _PhraseBlock:
    """The n-grams of a block of benchmark items, stored as slices of the items' word ids."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    items: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> _PhraseBlock:
        words = arrays.lowercase_words(block["text"].combine_chunks(), SEPARATORS)
        item_lengths = np.diff(words.offsets)
        window_lengths = np.minimum(item_lengths, window_words)
        window_counts = (item_lengths - window_lengths + 1) * (item_lengths > 0)
        item_indices = np.repeat(np.arange(len(item_lengths)), window_counts)
        ends = arrays.concat_ranges(words.offsets[:-1] + window_lengths, window_counts)
        windows = np.stack(
            [item_indices, ends, window_lengths[item_indices]], dtype=np.int32
        )
        return cls(
            block["item_id"].combine_chunks(), words.vocabulary, words.ids, *windows
        )


def _search_shard(blocks: Sequence[Broadcast[_PhraseBlock]], texts: pa.Array) -> list:
    """Index one shard, search it for every phrase block, and merge the matches."""
    words = arrays.lowercase_words(texts, SEPARATORS)
    symbols = np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
    index = FmIndex(symbols, SUFFIX_SAMPLE_RATE)
    starts, ends, item_matches = zip(
        *(_find_occurrences(block.value, words, index) for block in blocks)
    )
    row_items = pa.concat_batches(item_matches).sort_by("row")
    item_ids_by_row = arrays.lists_by_row(
        row_items["item_id"], row_items["row"].to_numpy(), len(texts)
    )
    starts, ends = arrays.merge_spans(np.concatenate(starts), np.concatenate(ends))
    return [
        np.diff(words.offsets),
        *_spans_by_text(texts, words, starts, ends),
        item_ids_by_row,
    ]


def _find_occurrences(
    phrases: _PhraseBlock, words: arrays.TokenizedBlock, index: FmIndex
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Return each match's start and end word offsets, and the (``row``, ``item_id``) pairs."""
    shard_word_ids = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
    )
    range_starts, range_ends = index.search(
        shard_word_ids[phrases.words] + _FIRST_WORD, phrases.ends, phrases.lengths
    )

    # Deduplicate identical windows so that each phrase is located only once.
    matched_windows = np.flatnonzero(range_starts < range_ends)
    matches = np.stack([range_starts, range_ends - range_starts, phrases.lengths])[
        :, matched_windows
    ]
    (range_starts, counts, lengths), window_to_phrase = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(arrays.concat_ranges(range_starts, counts))
    phrase_ids = np.repeat(np.arange(len(counts)), counts)
    rows = arrays.positions_to_rows(
        words.offsets + np.arange(len(words.offsets)), positions
    )

    phrase_rows = _deduplicate(phrase=phrase_ids, row=rows)
    phrase_items = _deduplicate(
        phrase=window_to_phrase.ravel(), item=phrases.items[matched_windows]
    )
    row_items = phrase_rows.join(phrase_items, "phrase", use_threads=False)
    row_items = _deduplicate(row=row_items["row"], item=row_items["item"])
    item_ids = phrases.item_ids.take(row_items["item"].to_numpy())
    item_matches = pa.record_batch(
        {"row": row_items["row"].to_numpy(), "item_id": item_ids}
    )
    return positions - rows, positions - rows + lengths[phrase_ids], item_matches


def _spans_by_text(
    texts: pa.Array, words: arrays.TokenizedBlock, starts: np.ndarray, ends: np.ndarray
) -> Iterator[pa.ListArray]:
    """Convert shard-level word spans to per-text spans, first in words and then in code points."""
    rows = arrays.positions_to_rows(words.offsets, starts)
    data, offsets = arrays.flatten_bytes(texts)
    positions = np.stack(
        [offsets[rows], words.bounds[starts, 0], words.bounds[ends - 1, 1]]
    )
    positions[1:] -= rows
    positions -= np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), positions)
    for bounds in (
        np.stack([starts, ends]) - words.offsets[rows],
        positions[1:] - positions[0],
    ):
        start, end = bounds.astype(np.int32)
        yield arrays.lists_by_row(
            arrays.to_struct_array(start=start, end=end), rows, len(texts)
        )


def _deduplicate(**columns) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
