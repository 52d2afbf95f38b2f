"""Re-Pair compression (Larsson and Moffat, 1999) of one shard's token ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from propensa.llm import arrays

# Storing a rule costs four symbols, and each replacement saves one.
MIN_PAIR_COUNT = 5

# Each round selects all pairs whose count is at least this fraction of the highest count.
ROUND_SHARE = 1 / 16

# Stop once a round that includes the rarest eligible pairs saves at most this fraction of symbols.
MIN_SAVING = 0.02

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PAIRS_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols that expands to token ids.

    Terminal symbol i maps to the id ``alphabet[i]``, and higher symbols map to the pairs in
    ``rules``. ``lengths`` holds the number of ids that each rule expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Compress ``ids`` by replacing frequent pairs with new symbols until savings level off."""
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present).astype("<u4")
        symbol_type = _symbol_type(len(alphabet), 0)
        sequence = (np.cumsum(is_present) - 1).astype(symbol_type)[ids]
        rules = np.empty((0, 2), symbol_type)
        lengths = np.ones(len(alphabet), "<u4")
        while len(sequence) > MIN_PAIR_COUNT:
            positions, rule_ids, min_count = _choose_pairs(sequence)
            rule_positions = np.empty(rule_ids.max(initial=-1) + 1, np.int64)
            rule_positions[rule_ids] = positions
            symbol_type = _symbol_type(len(alphabet), len(rules) + len(rule_positions))
            sequence = sequence.astype(symbol_type, copy=False)
            pairs = np.stack(
                [sequence[rule_positions], sequence[rule_positions + 1]], axis=1
            )
            sequence[positions] = len(lengths) + rule_ids
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions + 1] = False
            sequence = sequence.compress(keep_mask)
            rules = np.concatenate([rules, pairs])
            lengths = np.append(lengths, lengths[pairs].sum(axis=1, dtype="<u4"))
            if len(positions) <= (
                MIN_SAVING * len(keep_mask) if min_count == MIN_PAIR_COUNT else 0
            ):
                break
        return cls(alphabet, rules, lengths[len(alphabet) :], sequence)

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Grammar:
        """Deserialize a grammar from the little-endian bytes of its arrays."""
        ids = np.frombuffer(alphabet, "<u4")
        rule_lengths = np.frombuffer(lengths, "<u4")
        symbol_type = _symbol_type(len(ids), len(rule_lengths))
        pairs = np.frombuffer(rules, symbol_type).reshape(-1, 2)
        return cls(ids, pairs, rule_lengths, np.frombuffer(sequence, symbol_type))

    def ids(self) -> np.ndarray:
        """Decompress all ids, expanding each symbol once and copying it to every occurrence."""
        offsets = arrays.lengths_to_offsets(self._all_lengths())
        expansions = self._expand(np.arange(len(offsets) - 1), 0, offsets[-1])
        return (
            arrays.lists_from_offsets(expansions, offsets)
            .take(self.sequence)
            .values.to_numpy()
        )

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Decompress only the ids at positions ``[start, end)``."""
        return self._expand(self.sequence, start, end)

    def _expand(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        lengths = self._all_lengths()
        while True:
            offsets = arrays.lengths_to_offsets(lengths[symbols])
            first = np.searchsorted(offsets[1:], start, side="right")
            symbols = symbols[first : np.searchsorted(offsets, end)]
            start = start - offsets[first]
            end = end - offsets[first]
            is_rule = symbols >= len(self.alphabet)
            if not is_rule.any():
                return self.alphabet[symbols]
            pairs = self.rules[symbols[is_rule] - len(self.alphabet)]
            symbols = np.repeat(symbols, is_rule + 1)
            symbols[symbols >= len(self.alphabet)] = pairs.ravel()

    def _all_lengths(self) -> np.ndarray:
        return np.append(np.ones(len(self.alphabet), "<u4"), self.lengths)


def _symbol_type(n_ids: int, n_rules: int) -> np.dtype:
    """Return uint16 if all symbols fit and the alphabet leaves headroom for rules, else uint32."""
    return np.dtype("<u2" if n_ids <= 3 << 14 and n_ids + n_rules < 1 << 16 else "<u4")


def _choose_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the positions of pairs to replace, their new rule ids, and the count threshold used.

    When two occurrences overlap, the more frequent pair is replaced.
    """
    width = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=width
    ).copy()
    unique_pairs, counts = _count_frequent_pairs(pairs)
    min_count = max(MIN_PAIR_COUNT, int(counts.max(initial=0) * ROUND_SHARE))
    frequent = np.flatnonzero(counts >= min_count)
    ranked_pairs = unique_pairs[frequent[np.argsort(-counts[frequent], kind="stable")]]

    ranks = np.pad(
        _lookup_pair_ranks(pairs, ranked_pairs), 1, constant_values=len(ranked_pairs)
    )
    # Skip every other pair in a run of one symbol, so that replacements do not overlap.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    run_starts = np.maximum.accumulate(
        repeats * arrays.run_start_mask(repeats - np.arange(len(repeats)))
    )
    ranks[1 + repeats[(repeats - run_starts) % 2 == 0]] = len(ranked_pairs)

    positions = np.flatnonzero((ranks[1:-1] < ranks[:-2]) & (ranks[1:-1] < ranks[2:]))
    best_ranks = ranks[1:-1][positions]
    is_frequent = np.bincount(best_ranks) >= MIN_PAIR_COUNT
    keep_mask = is_frequent[best_ranks]
    return (
        positions.compress(keep_mask),
        (np.cumsum(is_frequent) - 1)[best_ranks.compress(keep_mask)],
        min_count,
    )


def _count_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, and their counts."""
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_COUNT - 1
    repeats = sorted_pairs[lag:][sorted_pairs[lag:] == sorted_pairs[:-lag]]
    run_starts = np.flatnonzero(arrays.run_start_mask(repeats))
    return repeats[run_starts], np.diff(run_starts, append=len(repeats)) + lag


def _lookup_pair_ranks(pairs: np.ndarray, ranked_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``ranked_pairs``, or ``len(ranked_pairs)`` if not found.

    Uses a sparse hash table. On a rare collision, the less frequent pair is deferred to the next
    round.
    """
    width = 8 * pairs.itemsize
    bits = min(len(ranked_pairs).bit_length() + 5, 32)
    multiplier = pairs.dtype.type(_HASH_MULTIPLIER >> (64 - width))
    sentinel = len(ranked_pairs)
    table = np.full(1 << bits, sentinel, np.min_scalar_type(sentinel))
    slots = ranked_pairs * multiplier >> (width - bits)
    np.minimum.at(table, slots, np.arange(sentinel, dtype=table.dtype))
    keys = np.pad(ranked_pairs, (0, 1))
    ranks = np.empty(len(pairs), table.dtype)
    for start in range(0, len(pairs), _PAIRS_IN_CACHE):
        chunk = pairs[start : start + _PAIRS_IN_CACHE]
        candidates = table.take(chunk * multiplier >> (width - bits))
        misses = (keys.take(candidates) != chunk) * table.dtype.type(sentinel)
        np.maximum(candidates, misses, out=ranks[start : start + _PAIRS_IN_CACHE])
    return ranks
