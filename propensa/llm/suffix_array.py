"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one bucket's bytes."""

from __future__ import annotations

import numpy as np

from propensa.llm.arrays import run_start_mask, concat_ranges


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` bytes, with zero padding.

    Only S-type suffixes (smaller than their successor) are sorted directly. L-type suffixes come
    before them within each first-byte bucket, and their order is induced from their successors.
    """
    if not len(data):
        return np.empty(0, np.int64)
    run_starts = np.flatnonzero(run_start_mask(data))
    run_lengths = np.diff(run_starts, append=len(data))
    run_bytes = data[run_starts]
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    sorted_s_type = _sort_directly(
        _uint64_sort_keys(data, depth), np.flatnonzero(is_s_type), depth
    )
    s_type_bounds = np.searchsorted(data[sorted_s_type], np.arange(257))
    run_length_by_end = np.empty(len(data), np.int32)
    run_length_by_end[run_starts + run_lengths - 1] = run_lengths

    induced = [[np.empty(0, np.int64)] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(run_bytes)).tolist():
        # Lower buckets induced the end of each L-type run. Order the rest by distance to that end.
        run_ends = np.concatenate(induced[byte])
        distances = concat_ranges(0, run_length_by_end[run_ends])
        l_suffixes = np.repeat(run_ends, run_length_by_end[run_ends]) - distances
        s_suffixes = sorted_s_type[s_type_bounds[byte] : s_type_bounds[byte + 1]]
        bucket = np.concatenate(
            [l_suffixes[np.argsort(distances, kind="stable")], s_suffixes]
        )
        buckets.append(bucket)

        predecessors = bucket[(data[bucket - 1] > byte) & (bucket > 0)] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for group in np.split(
            predecessors, np.flatnonzero(run_start_mask(data[predecessors]))
        )[1:]:
            induced[data[group[0]]].append(group)
    return np.concatenate(buckets)


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    sort_keys = _uint64_sort_keys(data, depth)
    byte_weights = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    lcp = np.zeros(len(suffixes), np.int64)
    active = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            sort_keys[suffixes[active] + offset]
            ^ sort_keys[suffixes[active - 1] + offset]
        )
        lcp[active] += 8 - np.searchsorted(byte_weights, diff_bits, side="right")
        active = active[diff_bits == 0]
    shorter_lengths = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(shorter_lengths, depth))


def _uint64_sort_keys(data: np.ndarray, depth: int) -> np.ndarray:
    """View the 8 bytes at each position as a big-endian uint64, preserving lexicographic order."""
    padded = np.append(data, np.zeros(depth + 8, np.uint8))
    return np.ndarray(len(data) + depth, ">u8", padded, strides=1)


def _sort_directly(
    sort_keys: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes in place a few bytes at a time, refining only those that are still tied."""
    tied_indices = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied_indices) and offset < depth:
        data_bits = (64 - int(group_ids[-1]).bit_length()) // 8 * 8
        tied_suffixes = suffixes[tied_indices]
        keys = group_ids << data_bits | sort_keys[tied_suffixes + offset] >> (
            64 - data_bits
        )
        order = np.argsort(keys)
        suffixes[tied_indices] = tied_suffixes[order]
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        offset += data_bits // 8
    return suffixes
