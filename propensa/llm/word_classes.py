"""Distributed exchange clustering (Kneser and Ney, 1993) of a bigram table.

Each round lets up to half of the words move to the class that maximizes the corpus likelihood under
the class bigram model. Simultaneous moves can lower the likelihood; such a round is rolled back and
retried with half as many words, so the likelihood never decreases. A sweep is complete once every
word has been scheduled in an accepted round.

Word ids are assigned by descending frequency. Words are partitioned, along with all their
neighbours, into evenly sized buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm import arrays, frames
from propensa.llm.frames import Batches, merge_join, stored

# Clustering has converged once a sweep improves the log likelihood by at most this much per token,
# which corresponds to a drop of about 1% in training perplexity.
TOLERANCE = 0.01

BUCKET_TOKENS = 1 << 19

# The most frequent words have too many neighbours for one bucket. To avoid skew, their neighbours
# are spread across all buckets and aggregated by class before these words are reassigned.
HOT_WORDS = 256

# Minimum gain per corpus token needed to move a word, so that rounding error cannot cause a move.
_MIN_GAIN = 1e-13

_BUCKET_SCHEMA = "tail_ids array<long>, after binary, before binary"
_BUCKETS_PER_TASK = 8
_BUCKETS_PER_SCAN = 16
_WORDS_PER_SLICE = 1 << 19
_WORDS_IN_CACHE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordClasses:
    """Broadcast classes for the lowest ids, and an ``id``/``word_class`` table for any others."""

    head: Broadcast[np.ndarray]
    tail: DataFrame | None

    def attach(self, words: DataFrame) -> DataFrame:
        """Add the ``word_class`` of each ``id``."""
        head = self.head

        def lookup_class(ids: pa.Array) -> pa.Array:
            return pa.array(head.value.take(ids.to_numpy(), mode="clip"), pa.int32())

        head_class = F.arrow_udf(lookup_class, "int")("id")
        if self.tail is None:
            return words.withColumn("word_class", head_class)
        joined = merge_join(words, self.tail, "id", "left")
        return joined.withColumn("word_class", F.coalesce("word_class", head_class))

    def supply(self, buckets: DataFrame, scratch_dir: str) -> DataFrame:
        """Add ``tail_classes``, the classes of each bucket's ``tail_ids``."""
        if self.tail is None:
            return buckets.withColumn("tail_classes", F.lit(None).cast("array<int>"))
        tail_ids = buckets.select("bucket", F.explode("tail_ids").alias("id"))
        joined = merge_join(tail_ids, self.tail, "id")
        ordered_classes = F.sort_array(F.collect_list(F.struct("id", "word_class")))[
            "word_class"
        ]
        tail_classes = joined.groupBy("bucket").agg(
            ordered_classes.alias("tail_classes")
        )
        tail_classes = stored(tail_classes, "neighbour-classes", scratch_dir)
        return buckets.join(tail_classes.hint("shuffle_hash"), "bucket", "left")


def exchange_clustering(
    blocks: DataFrame,
    n_words: int,
    n_tokens: int,
    n_classes: int,
    n_broadcast: int,
    scratch_dir: str,
    rounds: int | None = None,
) -> tuple[WordClasses, np.ndarray]:
    """Cluster the words and return their class assignments and the class bigram counts.

    Each row of ``blocks`` holds packed arrays. ``ids`` has word ids, in one or more chunks, and
    ``pairs`` has each word's number of successors, their indices in ``ids``, and the bigram counts.
    Class 0 is reserved for word 0, the text boundary. Other words are initialized round-robin. The
    classes of ``n_broadcast`` words are broadcast and the rest are joined, which does not affect
    the result.

    Stops when a sweep gains at most ``TOLERANCE`` per token or, if given, after ``rounds`` accepted
    rounds. Intermediate tables are written to ``scratch_dir``, which must outlive the result.
    """
    spark = blocks.sparkSession
    n_head = max(min(n_words, n_broadcast), 1)
    n_hot = min(n_head, HOT_WORDS)
    buckets = _build_bigram_buckets(
        blocks, n_words, n_head, n_hot, n_tokens // BUCKET_TOKENS + 1, scratch_dir
    )

    head = np.append(0, _round_robin_classes(np.arange(1, n_head), n_classes))
    tail = spark.range(n_head, n_words).withColumn(
        "word_class", _round_robin_classes(F.col("id"), n_classes)
    )
    classes = WordClasses(
        spark.sparkContext.broadcast(head.astype(np.min_scalar_type(n_classes))),
        (
            tail.withColumn("word_class", tail.word_class.cast("int"))
            if n_words > n_head
            else None
        ),
    )
    state = _counted(buckets, classes, n_classes, n_hot, scratch_dir)
    start = 0.0
    fraction = 0.5
    n_accepted = 0
    last_sweep_likelihood = log_likelihood(state.counts)
    while rounds is None or n_accepted < rounds:
        end = min(start + fraction, 1.0)
        candidate = _counted(
            buckets, _moved(state, start, end), n_classes, n_hot, scratch_dir
        )
        likelihood = log_likelihood(candidate.counts)
        if likelihood < log_likelihood(state.counts):
            candidate.classes.head.destroy()
            fraction = (end - start) / 2
            continue
        state.classes.head.destroy()
        state = candidate
        start = end % 1
        fraction = min(2 * fraction, 0.5)
        n_accepted = n_accepted + 1
        if end == 1:
            if likelihood - last_sweep_likelihood <= TOLERANCE * n_tokens:
                break
            last_sweep_likelihood = likelihood
    return state.classes, state.counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()


def move_gains(
    counts: np.ndarray,
    current: np.ndarray,
    context_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the ``log_likelihood`` gain of adding a word to each class, once removed from its own.

    ``context_counts`` counts the word's successors and predecessors by class, and ``self_loops``
    how often it follows itself. For a batch of words, these and ``current`` have an extra leading
    axis.
    """
    n_classes, shape = len(counts), np.shape(current)
    current = np.ravel(current).astype(np.int64)
    self_loops = np.ravel(self_loops)
    words, context_counts = (
        np.arange(len(current)),
        context_counts.reshape(-1, 2, n_classes).copy(),
    )
    word_freqs = context_counts[:, 0].sum(axis=1)
    class_freqs = counts.sum(axis=1)
    context_counts[words, :, current] -= self_loops[:, None]
    same_class_after, same_class_before = context_counts[words, :, current].T
    nonzero = context_counts > 0

    # Most words are rare and share a few small counts, so each term is computed only once.
    unique_freqs, freq_idx = np.unique(word_freqs, return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_freqs, unique_freqs[:, None])).take(
        freq_idx, axis=0
    )
    cells, idx = np.vstack([counts.T, counts]), np.flatnonzero(nonzero)
    word = idx // len(cells)
    context = idx - word * len(cells)
    codes, code_idx = _deduplicate_small_codes(
        context_counts.take(idx).astype(np.int64) * len(cells) + context
    )
    deltas, rows = np.divmod(codes, len(cells))
    terms = _x_log_x(cells[rows] + deltas[:, None]) - _x_log_x(cells)[rows]
    degrees = np.bincount(word, minlength=len(words))
    offsets = arrays.lengths_to_offsets(degrees)
    for degree in np.unique(degrees):
        group = np.flatnonzero(degrees == degree)
        gains[group] += terms.take(
            code_idx[offsets[group] + np.arange(degree)[:, None]], 0
        ).sum(axis=0)

    # Correct for the three cells that are updated twice: (new, new), (new, old) and (old, new).
    affected = nonzero[:, 0] | nonzero[:, 1]
    affected[self_loops > 0] = True
    affected[words, current] = False
    idx = np.flatnonzero(affected)
    word = idx // n_classes
    old, new = current[word], idx - word * n_classes
    n_after, n_before = (
        context_counts.take(idx + (word + side) * n_classes) for side in (0, 1)
    )
    to_old = new * n_classes + old
    from_old = old * n_classes + new
    table = _ClassBigramCells(counts.ravel(), _x_log_x(counts).ravel())
    correction = table.overlap(
        new * (n_classes + 1), n_after, n_before, self_loops[word]
    )
    correction += table.overlap(to_old, -n_before, same_class_after[word])
    correction += table.overlap(from_old, -n_after, same_class_before[word])
    gains.reshape(-1)[idx] += correction

    # The gain of rejoining the current class equals the loss from leaving it.
    removal_delta = _x_log_x_delta(
        counts[current, current], -same_class_after - same_class_before - self_loops
    )
    removal_delta += np.bincount(
        word,
        table.growth(from_old, -n_after) + table.growth(to_old, -n_before),
        len(words),
    )
    gains[words, current] = (
        2 * _x_log_x_delta(class_freqs[current], -word_freqs) - removal_delta
    )
    return gains.reshape(*shape, n_classes)


@dataclass(frozen=True)
class _ClassBigramCells:
    """Flattened class bigram counts and their log likelihood terms."""

    counts: np.ndarray
    terms: np.ndarray

    def growth(self, cells: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        """Return the change in each cell's term when its count changes by ``deltas``."""
        return _x_log_x(self.counts[cells] + deltas) - self.terms[cells]

    def overlap(
        self,
        cells: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
        extra: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return the joint gain of all deltas minus the separate gains of the first two."""
        correction = np.zeros(len(cells))
        remaining = second + extra
        idx = np.flatnonzero((first != 0) & (second != 0) | (extra != 0))
        cells = cells[idx]
        gain_after_first = _x_log_x_delta(
            self.counts[cells] + first[idx], remaining[idx]
        )
        correction[idx] = gain_after_first - self.growth(cells, second[idx])
        return correction


@dataclass(frozen=True)
class _ClusteringState:
    """Class assignments, buckets joined with them, class bigram counts and hot word contexts."""

    classes: WordClasses
    buckets: DataFrame
    counts: np.ndarray
    around: np.ndarray
    loops: np.ndarray
    scratch: str
    searches: dict[float, tuple[float, np.ndarray, DataFrame]] = field(
        default_factory=dict
    )


def _round_robin_classes(
    ids: np.ndarray | Column, n_classes: int
) -> np.ndarray | Column:
    return (ids - 1) % (n_classes - 1) + 1


def _build_bigram_buckets(
    blocks: DataFrame,
    n_words: int,
    n_head: int,
    n_hot: int,
    n_buckets: int,
    scratch_dir: str,
) -> DataFrame:
    """Build one row per bucket with the adjacency lists ``after`` and ``before``, and ``tail_ids``.

    Each bigram is in exactly one bucket's ``after``. Predecessors of hot words are read from there
    too.
    """
    id_type = np.int32 if n_words < 1 << 31 else np.int64
    fields = {"side": np.int8, "word": id_type, "other": id_type, "n": np.int32}

    def assign_buckets(parity: int, batches: Batches) -> Batches:
        for batch in batches:
            for ids, pairs in zip(batch["ids"], batch["pairs"]):
                degrees, second, n = arrays.unpack_arrays(pairs.as_py())
                ids = np.concatenate(list(arrays.unpack_arrays(ids.as_py())))
                ids, n = ids.astype(id_type), n.astype(np.int32)
                first = np.repeat(ids, degrees)
                second = ids.take(second)
                for side, (word, neighbour) in enumerate(
                    [(first, second), (second, first)]
                ):
                    bucket_ids = (
                        np.where(word < n_hot, neighbour, word) if side == 0 else word
                    )
                    bucket_ids = bucket_ids % n_buckets
                    idx = np.flatnonzero(
                        (bucket_ids & 1 == parity) & ((word >= n_hot) | (side == 0))
                    )
                    records = {
                        "side": np.full(len(idx), side, np.int8),
                        "word": word[idx],
                    }
                    records |= {"other": neighbour[idx], "n": n[idx]}
                    yield frames.with_bucket(pa.record_batch(records), bucket_ids[idx])

    def aggregate_bigrams(
        word: np.ndarray, neighbour: np.ndarray, n: np.ndarray
    ) -> bytes:
        local_idx = np.where(
            word < n_hot, word, n_hot + word.astype(np.int64) // n_buckets
        )
        keys = local_idx * n_words + neighbour
        order = _fast_argsort(keys)
        run_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
        words, degrees = np.unique(word[order[run_starts]], return_counts=True)
        sums = np.add.reduceat(n[order], run_starts, dtype=np.int64)
        return arrays.pack_arrays(words, degrees, neighbour[order[run_starts]], sums)

    def pack_buckets(buckets: Iterator[Batches]) -> Batches:
        for bucket in buckets:
            side, word, neighbour, n = frames.deserialize_bucket(bucket, fields)
            tail_ids = np.union1d(
                word[word >= n_head], neighbour[neighbour >= n_head]
            ).astype(np.int64)
            after, before = (
                aggregate_bigrams(word[mask], neighbour[mask], n[mask])
                for mask in (side == 0, side == 1)
            )
            yield pa.record_batch(
                {"tail_ids": [tail_ids], "after": [after], "before": [before]}
            )

    def build_half(parity: int) -> DataFrame:
        def serialize_batches(batches: Batches) -> Batches:
            return map(
                frames.sealed,
                frames.to_bucket_batches(filter(len, assign_buckets(parity, batches))),
            )

        serialized = blocks.select("ids", "pairs").mapInArrow(
            serialize_batches, frames.serialized_batch_schema(fields)
        )
        buckets_df = frames.map_buckets(serialized, pack_buckets, _BUCKET_SCHEMA)
        return buckets_df.withColumn(
            "bucket", 2 * F.monotonically_increasing_id() + parity
        )

    # Build the buckets in two halves so that only half of the shuffle data is on disk at a time.
    halves = [build_half(parity) for parity in range(min(n_buckets, 2))]
    if n_words > n_head:
        return frames.write_bucketed_table(
            halves, "bucket", n_buckets // _BUCKETS_PER_TASK + 1, scratch_dir
        )
    # The buckets are scanned dozens of times, so store them uncompressed and read many per task.
    first, *others = (
        stored(half, "contexts", scratch_dir, compression="none") for half in halves
    )
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * max(round(n_buckets / _BUCKETS_PER_SCAN / n_cores), 1)
    return (first.union(*others) if others else first).coalesce(n_tasks)


def _counted(
    buckets: DataFrame,
    classes: WordClasses,
    n_classes: int,
    n_hot: int,
    scratch_dir: str,
) -> _ClusteringState:
    head = classes.head
    offsets = np.cumsum([n_classes**2, 2 * n_hot * n_classes, n_hot])

    def sum_by_class(group_counts: np.ndarray) -> np.ndarray:
        class_counts = group_counts[:n_classes].copy()
        np.add.at(class_counts, head.value[:n_hot], group_counts[n_classes:])
        return class_counts

    def count_bigrams(batches: Batches) -> Batches:
        # Treat each hot word as a singleton class, so that one matrix holds all the counts.
        n_groups = n_classes + n_hot
        table = np.zeros((n_groups, n_groups))
        groups = head.value.astype(np.min_scalar_type(n_groups))
        groups[:n_hot] = np.arange(n_classes, n_groups)
        for bucket, lookup_group in _iter_buckets_with_lookup(batches, groups):
            words, degrees, successors, n = arrays.unpack_arrays(
                bucket["after"].as_py()
            )
            cells = np.repeat(lookup_group(words).astype(np.int64) * n_groups, degrees)
            cells += lookup_group(successors)
            table += np.bincount(cells, n, table.size).reshape(table.shape)
        after = sum_by_class(table.T).T
        before = sum_by_class(table).T
        context_counts = np.hstack([after, before])[n_classes:]
        self_loops = table.diagonal()[n_classes:]
        sums = np.concatenate(
            [sum_by_class(after), context_counts, self_loops], axis=None
        )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "n": sums[cells]})

    buckets_with_classes = classes.supply(buckets, scratch_dir)
    partial_sums = buckets_with_classes.drop("before").mapInArrow(
        count_bigrams, "cell long, n double"
    )
    cell_sums = partial_sums.groupBy("cell").sum("n").toArrow()
    totals = np.zeros(offsets[-1])
    totals[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    counts, context_counts, self_loops = np.split(totals, offsets[:-1])
    counts, context_counts = counts.reshape(n_classes, -1), context_counts.reshape(
        n_hot, 2, -1
    )
    return _ClusteringState(
        classes, buckets_with_classes, counts, context_counts, self_loops, scratch_dir
    )


def _moved(state: _ClusteringState, start: float, end: float) -> WordClasses:
    """Return the classes after moving each word scheduled in ``[start, end)`` to its best class."""
    # A word's best class does not depend on the other moves, so a retry reuses the cached search.
    if start not in state.searches or state.searches[start][0] < end:
        state.searches[start] = end, *_searched(state, start, end)
    cached_end, targets, move_batches = state.searches[start]
    head = state.classes.head.value.copy()
    tail = state.classes.tail
    changed_ids = np.flatnonzero(targets != head)
    changed_ids = changed_ids[_is_scheduled(changed_ids, start, end)]
    head[changed_ids] = targets[changed_ids]

    def is_in_round(ids: pa.Array) -> pa.Array:
        return pa.array(_is_scheduled(ids.to_numpy(), start, end))

    if tail is not None:
        moves = move_batches.select(F.inline(F.arrays_zip("id", "target")))
        if end < cached_end:
            moves = moves.filter(F.arrow_udf(is_in_round, "boolean")("id"))
        new_class = F.coalesce("target", "word_class").alias("word_class")
        updated = merge_join(tail, moves, "id", "left").select("id", new_class)
        tail = stored(updated, "classes", state.scratch)
    return WordClasses(move_batches.sparkSession.sparkContext.broadcast(head), tail)


def _searched(
    state: _ClusteringState, start: float, end: float
) -> tuple[np.ndarray, DataFrame]:
    """Find each scheduled word's best class and return the updated head and the batched moves."""
    head = state.classes.head.value.copy()
    hot_ids = np.flatnonzero(_is_scheduled(np.arange(len(state.loops)), start, end))
    if len(hot_ids):
        head[hot_ids] = _best_classes(
            state.counts, head[hot_ids], state.around[hot_ids], state.loops[hot_ids]
        )
    propose = partial(
        _propose_moves, state.classes.head, state.counts, len(state.loops), start, end
    )

    def emit_move_batches(batches: Batches) -> Batches:
        return frames.to_bucket_batches(
            frames.with_bucket(moves, moves["id"].to_numpy() // _WORDS_PER_SLICE)
            for moves in filter(len, propose(batches))
        )

    move_batches = state.buckets.mapInArrow(
        emit_move_batches, frames.bucket_batch_schema("id long, target int")
    )
    if state.classes.tail is not None:
        move_batches = stored(move_batches, "moves", state.scratch)
    for offset, packed in _target_slices(move_batches, len(head)).collect():
        (targets,) = arrays.unpack_arrays(packed)
        np.copyto(head[offset : offset + len(targets)], targets, where=targets > 0)
    return head, move_batches


def _target_slices(move_batches: DataFrame, n_head: int) -> DataFrame:
    """Pack the moves of the first ``n_head`` words into slices no larger than their class array.

    Each row holds the ``targets`` of consecutive ids starting at ``first``; 0 means unchanged.
    """

    def pack_targets(slices: Iterator[Batches]) -> Batches:
        for moves in slices:
            ids, classes = (
                c.to_numpy() for c in pa.concat_batches(list(moves)).columns
            )
            offset = ids[0] - ids[0] % _WORDS_PER_SLICE
            targets = np.zeros(_WORDS_PER_SLICE, int)
            targets[ids - offset] = classes
            packed = arrays.pack_arrays(targets[: n_head - offset])
            yield pa.record_batch({"first": [offset], "targets": [packed]})

    head_moves = move_batches.filter(F.col("bucket") * _WORDS_PER_SLICE < n_head)
    return frames.map_buckets(head_moves, pack_targets, "first long, targets binary")


def _propose_moves(
    head: Broadcast[np.ndarray],
    counts: np.ndarray,
    n_hot: int,
    start: float,
    end: float,
    batches: Batches,
) -> Batches:
    n_classes = len(counts)
    for bucket, lookup_class in _iter_buckets_with_lookup(batches, head.value):
        sides = []
        for name in ("after", "before"):
            words, degrees, neighbours, n = arrays.unpack_arrays(bucket[name].as_py())
            is_candidate = (words >= n_hot) & _is_scheduled(words, start, end)
            # Every word has a predecessor and a successor, so both sides have the same candidates.
            candidates = words[is_candidate].astype(np.int64)
            selection = np.repeat(is_candidate, degrees)
            sides.append(
                (
                    np.repeat(np.arange(len(candidates)), degrees[is_candidate]),
                    neighbours[selection],
                    n[selection],
                )
            )
        current = lookup_class(candidates)
        targets = np.empty(len(candidates), np.int32)
        rows, neighbours, n = sides[0]
        is_self_loop = candidates[rows] == neighbours
        self_loops = np.bincount(rows[is_self_loop], n[is_self_loop], len(candidates))
        for offset in range(0, len(candidates), _WORDS_IN_CACHE):
            chunk = slice(offset, offset + _WORDS_IN_CACHE)
            context_counts = np.zeros((len(candidates[chunk]), 2, n_classes))
            for side, (rows, neighbours, n) in enumerate(sides):
                selection = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
                cells = (
                    2 * (rows[selection] - offset) + side
                ) * n_classes + lookup_class(neighbours[selection])
                np.add.at(context_counts.reshape(-1), cells, n[selection].astype(float))
            targets[chunk] = _best_classes(
                counts, current[chunk], context_counts, self_loops[chunk]
            )
        yield pa.record_batch({"id": candidates, "target": targets}).filter(
            targets != current
        )


def _best_classes(
    counts: np.ndarray,
    current: np.ndarray,
    context_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    gains = move_gains(counts, current, context_counts, self_loops)
    gains[np.arange(len(current)), current] += _MIN_GAIN * counts.sum()
    return gains[:, 1:].argmax(axis=1) + 1


def _is_scheduled(ids: np.ndarray, start: float, end: float) -> np.ndarray:
    """Hash each id to [0, 1) and test if it is in ``[start, end)``. Excludes the boundary word."""
    hashes = (ids.astype(np.uint64) * _HASH_MULTIPLIER >> 11) / 2**53
    return (ids > 0) & (start <= hashes) & (hashes < end)


def _iter_buckets_with_lookup(
    batches: Batches, head: np.ndarray
) -> Iterator[tuple[pa.StructScalar, Callable]]:
    """Yield each bucket with a function that maps its word ids to classes."""

    def lookup_class(bucket: pa.StructScalar, ids: np.ndarray) -> np.ndarray:
        classes = head.take(ids.astype(np.int64, copy=False), mode="clip")
        if len(bucket["tail_ids"]):
            is_tail = ids >= len(head)
            tail_idx = np.searchsorted(
                bucket["tail_ids"].values.to_numpy(), ids[is_tail]
            )
            classes[is_tail] = bucket["tail_classes"].values.to_numpy()[tail_idx]
        return classes

    for batch in batches:
        for bucket in batch.to_struct_array():
            yield bucket, partial(lookup_class, bucket)


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys, with a fast path when key and index pack into one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _deduplicate_small_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate codes below ``len(codes)`` without sorting; return codes and inverse indices."""
    slots = codes.copy()
    large_idx = np.flatnonzero(codes >= len(codes))
    slots[large_idx] = len(codes) + np.arange(len(large_idx))
    used = np.zeros(len(codes) + len(large_idx), bool)
    used[slots] = True
    return (
        np.append(np.flatnonzero(used[: len(codes)]), codes[large_idx]),
        np.cumsum(used)[slots] - 1,
    )


def _x_log_x_delta(counts: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + deltas) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
