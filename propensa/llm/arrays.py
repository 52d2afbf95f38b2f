"""Vectorized helpers for batches of texts or lists, stored as a flat array plus offsets."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, including the end offset."""
    binary = as_bytes(texts)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_from_offsets(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build one list for each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    return lists_from_offsets(
        values, np.searchsorted(row_indices, np.arange(n_rows + 1))
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of counts or ids to bytes, each in the smallest dtype that fits."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array.astype(np.min_scalar_type(array.max(initial=0))))
    return buffer.getvalue()


def unpack_arrays(data: bytes) -> Iterator[np.ndarray]:
    """Yield the arrays serialized by ``pack_arrays``."""
    buffer = io.BytesIO(data)
    while buffer.tell() < len(data):
        yield np.load(buffer)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning the indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in a flat array to their row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans, returning their starts and ends in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def iter_block_slices(values: pa.Array, block_size: int) -> Iterator[slice]:
    """Return balanced slices of about ``block_size`` bytes or elements, never splitting a row."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)
    bounds = np.linspace(0, offsets[-1], -(-offsets[-1] // block_size) + 1)
    split_points = np.unique(np.searchsorted(offsets, bounds)).tolist()
    return map(slice, split_points, split_points[1:])


class TokenizedBlock(NamedTuple):
    """Dictionary-encoded words for a block of texts."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    """Each word's start and end byte offsets in the joined texts, with a space after every text."""


def lowercase_words(texts: pa.Array, separators: bytes) -> TokenizedBlock:
    """Lowercase A-Z and tokenize on runs of ASCII ``separators``, which must include a space."""
    translation_table = bytes(
        32 if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    data, offsets = flatten_bytes(texts)
    normalized = np.insert(data, offsets[1:], 32).tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != 32
    bounds = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    words = unflatten_bytes(
        normalized.translate(None, b" "),
        lengths_to_offsets(bounds[:, 1] - bounds[:, 0]),
    )
    ids, vocabulary = dictionary_encode(words)
    text_starts = offsets + np.arange(len(offsets))
    return TokenizedBlock(
        vocabulary, ids, np.searchsorted(bounds.ravel(), text_starts) // 2, bounds
    )
