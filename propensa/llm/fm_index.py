"""An FM-index (Ferragina and Manzini, 2000) over one shard's word ids, with vectorized queries."""

from __future__ import annotations

import numpy as np

from propensa.llm.arrays import run_start_mask, lengths_to_offsets


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: -(-len(bits) // 8)] = np.packbits(
            bits, bitorder="little"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector per level (a wavelet matrix).

    Levels branch on the least significant bit first, so the leaves are sorted by symbol. A
    traversal therefore returns the count of all smaller symbols plus the rank of the symbol itself.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each position's leaf rank for the given symbol (default: the one stored there)."""
        for level, bits in enumerate(self._levels):
            is_one = bits[positions] if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(is_one, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """An index for phrase search over a sequence of positive integer symbols.

    The position of every ``sample_rate``-th suffix is stored; the rest are recovered by LF-mapping.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._size = len(text)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range for each phrase ``symbols[end - length : end]``.

        Pass 0 for symbols absent from the indexed sequence. With no match, both bounds are equal.
        """
        ranges = np.zeros((2, len(ends)), np.int64)
        ranges[1] = self._size
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (ranges[0, active] < ranges[1, active])
            ]
            symbol = symbols[ends[active] - step]
            ranges[:, active] = self._preceding.leaf_rank(ranges[:, active], symbol) * (
                symbol > 0
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position in the sequence for each suffix array row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.leaf_rank(rows[~is_sampled])
            steps += 1
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``text`` must end in a unique 0."""
    suffix_array = np.arange(len(text))
    tied_rows = np.arange(len(text))
    rank, prefix_length = text.astype(np.int64), 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        sort_keys = rank[tied_suffixes] << 32 | rank.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(sort_keys)
        suffix_array[tied_rows] = tied_suffixes = tied_suffixes[order]
        is_run_start = run_start_mask(sort_keys[order])
        rank[tied_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows.compress(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        prefix_length = 2 * prefix_length
    return suffix_array
