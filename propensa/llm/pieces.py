"""N-best SentencePiece encoding and decoding.

A sequence's score is the sum of the model's piece scores. For a unigram model that is its log
probability. A BPE model scores a piece by its negated merge rank, so the best sequence uses the
most common pieces and may differ from the result of greedy merging.

Pieces do not cross word boundaries, so a text's lattice is a chain of word lattices. The forward
pass runs once per distinct word in each block of texts. The N best sequences can differ from the
best only in the N - 1 words with the smallest second-best loss, so only those words are searched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from propensa.functions.cleaning import as_column
from propensa.llm import arrays
from propensa.llm.expressions import text_or_empty
from propensa.llm.frames import apply_block_udf, with_struct_fields
from propensa.llm.lattice import Lattice, PieceTrie

BLOCK_BYTES = 2 * 1024**2

# SentencePiece conventions: the space marker, and the unknown piece's penalty and surface form.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "

_EDITS_SCHEMA = "array<struct<start: int, end: int, ids: array<int>>>"
_ENCODED_SCHEMA = f"""ids array<int>, score double,
    alternatives array<struct<score: double, edits: {_EDITS_SCHEMA}>>, round_trip boolean"""


def encode_pieces(
    documents: DataFrame, model_path: str, n_best: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add the best ``ids`` and their ``score``, the next best ``alternatives`` and ``round_trip``.

    There are ``n_best - 1`` alternatives, best first, unless the text has fewer. Each has a
    ``score`` and ``edits`` that replace ``ids[start:end]``; ``apply_edits`` reconstructs its ids.
    Ties favor the longer last piece and the earlier word. ``round_trip`` is true if decoding
    restores the text, which fails if the model's normalizer changed it or it contains U+2581.

    A null or empty text has no ids and score 0. An out-of-vocabulary character falls back to byte
    pieces, or to the unknown piece if the model has none. Each row is encoded independently and in
    full, without a shuffle. Empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode_block = partial(_encode, _broadcast_model(documents, model_path), n_best)
    text = F.make_valid_utf8(text_or_empty(text_col))
    return with_struct_fields(
        documents, apply_block_udf(encode_block, text, _ENCODED_SCHEMA, BLOCK_BYTES)
    )


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode id arrays into a ``decoded`` column. Null or empty arrays give an empty string.

    Control pieces produce no text. Null and out-of-vocabulary ids decode as the unknown piece,
    and byte pieces that are not valid UTF-8 as U+FFFD.
    """
    model = _broadcast_model(df, model_path)
    ids = as_column(ids_col).cast("array<long>")
    data = apply_block_udf(
        lambda id_lists: [model.value.decode(id_lists)], ids, "data binary", BLOCK_BYTES
    )
    return df.withColumn("decoded", F.make_valid_utf8(data["data"].cast("string")))


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's ids by applying its edits to the best ids."""

    def splice(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["end"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, splice)


@dataclass(frozen=True)
class _PieceModel:
    """An array-backed SentencePiece model. Its size depends on the vocabulary, not the data."""

    processor: SentencePieceProcessor
    trie: PieceTrie
    scores: np.ndarray
    unknown_score: float
    surfaces: pa.LargeBinaryArray
    byte_ids: np.ndarray
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str) -> _PieceModel:
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        vocab, byte_ids, surfaces = {}, {}, []
        for i in range(len(processor)):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = i
            elif processor.is_unknown(i) or processor.is_control(i):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(i) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not processor.is_unused(i):
                    vocab[piece] = i
        scores = np.array([processor.get_score(i) for i in range(len(processor))])
        return cls(
            processor,
            PieceTrie.of(vocab),
            scores,
            scores.min() - UNKNOWN_PENALTY,
            pa.array(surfaces, pa.large_binary()),
            np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
            not any(SPACE in piece.lstrip(SPACE) for piece in vocab),
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize texts and split before each run of spaces. Return words and text offsets."""
        normalized = pa.array(
            map(self.processor.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = arrays.flatten_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            first, second, third = SPACE.encode()
            is_space = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[: len(is_space)] = is_space
            is_boundary[3 : len(is_space)] &= ~is_space[:-3]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.unflatten_bytes(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def fall_back(self, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace unknown characters with fallback ids. Return the ids and each step's offset."""
        widths = np.ones(len(path), np.int64)
        code_points = ~path[path < 0]
        fallback_ids = self.processor.unk_id()
        if len(self.byte_ids):
            widths[path < 0] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            data = code_points.astype("<i4").tobytes().decode("utf-32-le").encode()
            fallback_ids = self.byte_ids[np.frombuffer(data, np.uint8)]
        ids = np.repeat(path, widths)
        ids[ids < 0] = fallback_ids
        return ids, arrays.lengths_to_offsets(widths)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        )
        data, offsets = arrays.flatten_bytes(self.surfaces.take(ids))
        list_offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = arrays.unflatten_bytes(data, offsets[list_offsets])
        if not self.processor.normalize("a").startswith(SPACE):
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, len(data)), texts
        )


def _broadcast_model(df: DataFrame, path: str) -> Broadcast[_PieceModel]:
    return df.sparkSession.sparkContext.broadcast(_PieceModel.load(path))


def _encode(
    broadcast_model: Broadcast[_PieceModel], n_best: int, texts: pa.Array
) -> list:
    model = broadcast_model.value
    all_words, text_offsets = model.words(texts)
    word_ids, unique_words = arrays.dictionary_encode(all_words)
    lattice = Lattice(unique_words, model.trie, model.scores, model.unknown_score)
    path, word_offsets = lattice.best_paths()
    piece_ids, step_offsets = model.fall_back(path)
    ids_by_word = arrays.lists_from_offsets(piece_ids, step_offsets[word_offsets]).take(
        word_ids
    )
    id_offsets = ids_by_word.offsets.to_numpy()
    ids = arrays.lists_from_offsets(ids_by_word.values, id_offsets[text_offsets])
    row_ids = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    scores = np.bincount(row_ids, lattice.best_scores[word_ids], len(texts)).astype(
        np.float64
    )

    losses = lattice.second_best_losses()[word_ids]
    candidates = [
        a + _n_smallest_indices(losses[a:b], n_best - 1)
        for a, b in pairwise(text_offsets.tolist())
    ]
    search = lattice.search(word_ids[np.concatenate(candidates)])

    def build_edit(position: int, steps: list[int]) -> tuple:
        new_ids = (
            steps if min(steps) >= 0 else model.fall_back(np.array(steps))[0].tolist()
        )
        base = id_offsets.item(text_offsets.item(row_ids.item(position)))
        return (
            id_offsets.item(position) - base,
            id_offsets.item(position + 1) - base,
            new_ids,
        )

    def find_alternatives(score: float, positions: np.ndarray) -> list[tuple]:
        if not len(positions):
            return []
        (_, best_path), *other_paths = islice(search.paths(word_ids[positions]), n_best)
        indices = positions.tolist()
        return [
            (
                score - loss,
                [
                    build_edit(i, new)
                    for i, old, new in zip(indices, best_path, path)
                    if new != old
                ],
            )
            for loss, path in other_paths
        ]

    alternatives = list(map(find_alternatives, scores.tolist(), candidates))
    return [
        ids,
        scores,
        alternatives,
        pc.equal(model.decode(ids), arrays.as_bytes(texts)),
    ]


def _n_smallest_indices(losses: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` smallest finite losses."""
    threshold = np.partition(losses, n)[n] if n < len(losses) else np.inf
    candidates = np.flatnonzero(losses <= min(threshold, np.finfo(float).max))
    return np.sort(candidates[losses[candidates].argsort(kind="stable")[:n]])
