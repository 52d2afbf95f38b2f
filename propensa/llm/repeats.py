"""Exact substring deduplication across documents using suffix arrays.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the minimum
hash of its substrings of about half that length. Equal windows have equal anchors, so the corpus's
suffix array can be built in independent buckets partitioned by anchor. Adjacent windows usually
share an anchor and are shuffled together as one *fragment*.

A first pass shuffles only the anchors to find candidate spans, so that only those spans are
shuffled as text. Each bucket then sorts the suffixes of its fragments and finds equal windows from
the common prefixes of adjacent suffixes. Nothing is removed based on a hash match alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm import arrays
from propensa.llm.expressions import SPANS_SCHEMA, text_or_empty, replace_byte_spans
from propensa.llm.frames import (
    Batches,
    document_key,
    unique_column_name,
    map_buckets,
    bucket_batch_schema,
    stored,
    to_bucket_batches,
    with_bucket,
)
from propensa.llm.suffix_array import common_prefix_lengths, suffix_array

# Target bytes of text per bucket, and the block size that a task splits into fragments at a time.
BUCKET_BYTES = 2 * 1024**2

_POSITION_SCHEMA = "doc_id long, variant int, start int"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_IN_CACHE = 1 << 15


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove substrings of ``min_bytes`` or more that also occur in a document with a lower id.

    Adds ``removed_spans`` (the maximal removed ranges, as byte offsets), ``kept_bytes`` and
    ``kept_text``, in which a partially removed character becomes U+FFFD. Matches are computed on
    the original input, never cross document boundaries, and are ignored within one document or
    between rows with the same id. Null text is treated as empty, and text shorter than
    ``min_bytes`` is unchanged. Rows with a null id never match. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    key = document_key(id_col, text_col)
    data = text_or_empty(text_col).cast("binary")
    n_bytes = documents.agg(F.sum(F.length(data))).first()[0] or 0
    n_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioner = _WindowPartitioner(
        min_bytes, max(n_bytes // BUCKET_BYTES, min(n_bytes >> 16, 4 * n_tasks), 1)
    )
    spans_col = unique_column_name(documents, "spans")

    texts_df = _sort_deterministically(documents, key, data)
    anchors_df = _build_bucket_batches(
        texts_df, partitioner.anchors, f"{_POSITION_SCHEMA}, size int, content int"
    )
    candidate_spans_df = stored(
        partitioner.spans_by_document(anchors_df, _find_shared_anchors), "suspects"
    )

    candidates_df = _join_spans(documents, key, candidate_spans_df, spans_col).filter(
        F.col(spans_col).isNotNull()
    )
    candidate_texts_df = _sort_deterministically(
        candidates_df, key, data, F.col(spans_col).alias("spans")
    )
    fragments_df = _build_bucket_batches(
        candidate_texts_df, partitioner.fragments, f"{_POSITION_SCHEMA}, content binary"
    )
    duplicate_spans_df = partitioner.spans_by_document(
        fragments_df, partial(_find_repeated_windows, length=min_bytes)
    )

    removed_spans = F.coalesce(F.col(spans_col), F.array().cast(SPANS_SCHEMA))
    kept_bytes = replace_byte_spans(data, removed_spans)
    output_columns = {
        "removed_spans": removed_spans,
        "kept_bytes": kept_bytes,
        "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
    }
    return (
        _join_spans(documents, key, duplicate_spans_df, spans_col)
        .withColumns(output_columns)
        .drop(spans_col)
    )


def _sort_deterministically(
    documents: DataFrame, key: Column, data: Column, *extra_cols: Column
) -> DataFrame:
    """Sort by key within partitions so that a retried task emits the same batches."""
    keyed_df = documents.select(key.alias("key"), data.alias("data"), *extra_cols)
    return keyed_df.sortWithinPartitions("key")


def _build_bucket_batches(
    df: DataFrame, assign_buckets: Callable[[Batches], Batches], record_schema: str
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: to_bucket_batches(assign_buckets(batches)),
        bucket_batch_schema(record_schema),
    )


def _join_spans(
    documents: DataFrame, key: Column, spans_df: DataFrame, spans_col: str
) -> DataFrame:
    join_key_col = unique_column_name(documents, "key")
    return documents.join(
        spans_df.toDF(join_key_col, spans_col), key == F.col(join_key_col), "left"
    ).drop(join_key_col)


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions windows of ``length`` bytes into ``count`` buckets and merges matched spans."""

    length: int
    count: int

    def anchors(self, batches: Batches) -> Batches:
        """Yield the position, size and truncated anchor of each fragment of each text."""
        for block in _iter_blocks_with_doc_id(batches):
            data, offsets = arrays.flatten_bytes(block["data"])
            rows, starts, sizes, anchors = _split_into_fragments(
                data, offsets, self.length
            )
            fields = {
                "start": starts - offsets[rows],
                "size": sizes,
                "content": anchors,
            }
            yield self._addressed(
                _build_records(block["key"].take(rows), **fields), anchors
            )

    def fragments(self, batches: Batches) -> Batches:
        """Yield the position and bytes of each fragment within the texts' ``spans``."""
        for block in _iter_blocks_with_doc_id(batches):
            texts, text_offsets = arrays.flatten_bytes(block["data"])
            span_rows = np.repeat(
                np.arange(len(block)), block["spans"].value_lengths().to_numpy()
            )
            span_starts, span_ends = (
                field.to_numpy() for field in block["spans"].flatten().flatten()
            )
            data = texts[
                arrays.concat_ranges(
                    text_offsets[span_rows] + span_starts, span_ends - span_starts
                )
            ]
            offsets = arrays.lengths_to_offsets(span_ends - span_starts)
            rows, starts, sizes, anchors = _split_into_fragments(
                data, offsets, self.length
            )
            content = arrays.unflatten_bytes(
                data[arrays.concat_ranges(starts, sizes)],
                arrays.lengths_to_offsets(sizes),
            )
            positions = span_starts[rows] + starts - offsets[rows]
            records = _build_records(
                block["key"].take(span_rows[rows]), start=positions
            )
            yield self._addressed(
                records.append_column("content", content.cast("binary")), anchors
            )

    def spans_by_document(
        self, bucket_batches_df: DataFrame, find_spans: Callable
    ) -> DataFrame:
        """Apply ``find_spans`` to each bucket and merge the resulting spans per document."""

        def search_bucket(batches: Batches) -> Batches:
            # Between batches of a bucket, retain only the lowest-id document for each content.
            carryover = []
            for batch in batches:
                records = pa.concat_batches([*carryover, batch])
                content = _ContentIndex.of(records)
                spans = find_spans(records, content)
                yield with_bucket(
                    spans, _hash_ids(spans["doc_id"].to_numpy()) % self.count
                )
                carryover = [records.filter(content.in_first)]

        def search_buckets(buckets: Iterator[Batches]) -> Batches:
            return to_bucket_batches(chain.from_iterable(map(search_bucket, buckets)))

        matches_df = map_buckets(
            bucket_batches_df,
            search_buckets,
            bucket_batch_schema(f"{_POSITION_SCHEMA}, size int"),
        )
        output_schema = f"key struct<doc_id: long, variant: int>, spans {SPANS_SCHEMA}"
        return map_buckets(matches_df, partial(map, _merge_spans_by_key), output_schema)

    def _addressed(
        self, records: pa.RecordBatch, anchors: np.ndarray
    ) -> pa.RecordBatch:
        """Assign records to buckets by anchor, salting content that is frequent in this block.

        Frequent content goes to a bucket salted per block. Only the records of its lowest-id
        document also go to the unsalted bucket, to be compared with those of other blocks.
        """
        content = _ContentIndex.of(records)
        is_frequent = (
            np.bincount(content.numbers, ~content.in_first)[content.numbers] > 1
        )
        unsalted_rows = np.flatnonzero(content.in_first | ~is_frequent)
        salted_rows = np.flatnonzero(is_frequent)
        salt = _hash_ids(records["doc_id"].to_numpy()[:1])
        buckets = (
            np.append(anchors[unsalted_rows] >> 32, (anchors[salted_rows] >> 32) + salt)
            % self.count
        )
        return with_bucket(records.take(np.append(unsalted_rows, salted_rows)), buckets)


@dataclass(frozen=True)
class _ContentIndex:
    """The distinct content values of a record batch, with the minimum document id of each."""

    distinct: pa.Array
    first_ids: np.ndarray
    numbers: np.ndarray
    in_first: np.ndarray

    @classmethod
    def of(cls, records: pa.RecordBatch) -> _ContentIndex:
        codes, distinct = arrays.dictionary_encode(records["content"])
        ids = records["doc_id"].to_numpy()
        first_ids = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first_ids, codes, ids)
        return cls(distinct, first_ids, codes, ids == first_ids[codes])


def _find_shared_anchors(
    records: pa.RecordBatch, content: _ContentIndex
) -> pa.RecordBatch:
    """Return the fragments whose anchor occurs in more than one document."""
    is_shared = np.zeros(len(content.distinct), bool)
    is_shared[content.numbers[~content.in_first]] = True
    return records.drop_columns("content").filter(is_shared[content.numbers])


def _find_repeated_windows(
    records: pa.RecordBatch, content: _ContentIndex, length: int
) -> pa.RecordBatch:
    """Return the spans of the windows that also occur in a document with a lower id."""
    data, offsets = arrays.flatten_bytes(content.distinct)
    n_windows = np.diff(offsets) - length + 1
    is_window = np.zeros(len(data), bool)
    is_window[arrays.concat_ranges(offsets[:-1], n_windows)] = True

    suffixes = suffix_array(data, length)
    suffixes = suffixes[is_window[suffixes]]
    is_group_start = common_prefix_lengths(data, suffixes, length) < length
    first_ids = np.repeat(content.first_ids, np.diff(offsets))
    group_min_ids = np.minimum.reduceat(
        first_ids[suffixes], np.flatnonzero(is_group_start)
    )
    first_ids[suffixes] = group_min_ids[np.cumsum(is_group_start) - 1]

    content_offsets = offsets[content.numbers]
    counts = n_windows[content.numbers]
    rows = np.repeat(np.arange(len(records)), counts)
    windows = arrays.concat_ranges(content_offsets, counts)
    is_duplicate = first_ids[windows] < records["doc_id"].to_numpy()[rows]
    rows = rows[is_duplicate]
    windows = windows[is_duplicate]
    starts = windows + (records["start"].to_numpy() - content_offsets)[rows]
    rows, starts, ends = _merge_spans_by_row(rows, starts, starts + length)
    keys = records.select(["doc_id", "variant"]).take(rows).to_struct_array()
    return _build_records(keys, start=starts, size=ends - starts)


def _merge_spans_by_key(batches: Batches) -> pa.RecordBatch:
    spans = pa.concat_batches(list(batches))
    ids, variants, starts, sizes = (column.to_numpy() for column in spans.columns)
    keys = arrays.dictionary_encode(spans["doc_id"])[0].astype(
        np.int64
    ) << 32 | variants.view(np.uint32)
    _, first_indices, rows = np.unique(keys, return_index=True, return_inverse=True)
    rows, starts, ends = _merge_spans_by_row(rows, starts, starts + sizes)
    merged = arrays.to_struct_array(
        start=starts.astype(np.int32), end=ends.astype(np.int32)
    )
    key = arrays.to_struct_array(
        doc_id=ids[first_indices], variant=variants[first_indices]
    )
    return pa.record_batch(
        {"key": key, "spans": arrays.lists_by_row(merged, rows, len(first_indices))}
    )


def _merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge overlapping or adjacent spans within each row."""
    starts, ends = arrays.merge_spans((rows << 32) + starts, (rows << 32) + ends + 1)
    return starts >> 32, starts & 0xFFFFFFFF, (ends - 1) & 0xFFFFFFFF


def _split_into_fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple:
    """Return each fragment's row, start offset, size and anchor. ``offsets`` delimits the rows."""
    anchors = _window_anchors(np.append(data, np.zeros(length, np.uint8)), length)
    is_boundary = arrays.run_start_mask(anchors)
    is_boundary[offsets] = True
    is_boundary[np.maximum(offsets[1:] - length + 1, offsets[:-1])] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(boundaries, offsets))
    )
    valid_indices = np.flatnonzero(boundaries[:-1] + length <= offsets[rows + 1])
    starts = boundaries[valid_indices]
    return (
        rows[valid_indices],
        starts,
        boundaries[valid_indices + 1] - starts + length - 1,
        anchors[starts],
    )


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    anchor_bytes = max(8, length // 16 * 8)
    hashes_per_window = length - anchor_bytes + 1
    anchors = np.empty(len(data) - length + 1, np.uint64)
    for start in range(0, len(anchors), _WINDOWS_IN_CACHE):
        chunk = data[start : start + _WINDOWS_IN_CACHE + length - 1]
        uint64_words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
        hashes = np.full(len(chunk) - anchor_bytes + 1, _HASH_MULTIPLIER, np.uint64)
        for shift in range(0, anchor_bytes, 8):
            hashes ^= uint64_words[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 29
        width = 1
        while step := min(width, hashes_per_window - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        anchors[start : start + _WINDOWS_IN_CACHE] = hashes
    return anchors


def _iter_blocks_with_doc_id(batches: Batches) -> Batches:
    for batch in batches:
        for rows in arrays.iter_block_slices(batch["data"], BUCKET_BYTES):
            yield batch[rows].filter(batch["key"][rows].field("doc_id").is_valid())


def _build_records(keys: pa.StructArray, **int_columns: np.ndarray) -> pa.RecordBatch:
    columns = {name: values.astype(np.int32) for name, values in int_columns.items()}
    return pa.record_batch(
        {"doc_id": keys.field(0), "variant": keys.field(1), **columns}
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return ids.view(np.uint64) * _HASH_MULTIPLIER >> 32
