"""Subword segmentation lattices with Viterbi decoding and N-best path search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensa.llm import arrays

_CHAR_BITS = 21
_WORD_END = (1 << _CHAR_BITS) - 1


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary trie. Each level holds its (parent, character) edges and piece ids (or -1)."""

    levels: list[tuple[pa.Array, np.ndarray]]

    @classmethod
    def of(cls, vocab: Mapping[str, int]) -> PieceTrie:
        levels, parents = [], {"": 0}
        for depth in range(1, max(map(len, vocab), default=1) + 1):
            prefixes = sorted({piece[:depth] for piece in vocab if len(piece) >= depth})
            edges = [
                parents[prefix[:-1]] << _CHAR_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
            piece_ids = np.array(
                [vocab.get(prefix, -1) for prefix in prefixes], np.int32
            )
            levels.append((pa.array(edges, pa.int64()), piece_ids))
            parents = {prefix: node for node, prefix in enumerate(prefixes)}
        return cls(levels)

    def matches(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of all pieces in the concatenated words, shortest first.

        An out-of-vocabulary character also matches, with its code point's bitwise complement as id.
        """
        starts = np.flatnonzero(chars != _WORD_END).astype(np.int32)
        nodes = np.zeros(len(starts), np.int64)
        for depth, (edges, piece_ids) in enumerate(self.levels):
            edge_keys = nodes << _CHAR_BITS | chars[starts + depth]
            nodes = pc.index_in(edge_keys, edges).fill_null(-1).to_numpy()
            ids = np.append(piece_ids, np.int32(-1))[nodes]
            if depth == 0:
                yield starts, starts + 1, np.where(ids < 0, ~chars[starts], ids)
            else:
                match_starts = starts.compress(ids >= 0)
                yield match_starts, match_starts + depth + 1, ids.compress(ids >= 0)
            starts = starts.compress(nodes >= 0)
            nodes = nodes.compress(nodes >= 0).astype(np.int64)


class Lattice:
    """The concatenated lattices of a batch of words, scored by a forward Viterbi pass.

    A node is a position in a word. An edge's *slack* is the score lost by forcing the best path to
    its end node through that edge, so the slacks along any path sum to that path's loss.
    """

    def __init__(
        self, words: pa.Array, trie: PieceTrie, scores: np.ndarray, unknown_score: float
    ):
        text = arrays.flatten_bytes(words)[0].tobytes().decode()
        lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        chars = np.insert(code_points, np.cumsum(lengths), _WORD_END)
        self._offsets = arrays.lengths_to_offsets(lengths + 1)
        self._starts, self._ends, self._ids = map(
            np.concatenate, zip(*trie.matches(chars))
        )
        weights = np.append(scores, unknown_score)[np.maximum(self._ids, -1)]

        positions = arrays.concat_ranges(0, lengths + 1).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        forward = np.where(positions == 0, 0.0, -np.inf)
        order = np.argsort(positions[self._ends], kind="stable")
        for start, end in pairwise(
            np.cumsum(np.bincount(positions[self._ends])).tolist()
        ):
            edges = order[start:end]
            np.maximum.at(
                forward,
                self._ends[edges],
                forward[self._starts[edges]] + weights[edges],
            )
        self._slack = forward[self._ends] - (forward[self._starts] + weights)
        self.best_scores = forward[self._offsets[1:] - 1]

        # Break ties between a node's incoming edges in favor of the longest piece.
        tight_edges = np.flatnonzero(self._slack == 0)
        self._best_edge = np.full(len(chars), -1)
        np.maximum.at(self._best_edge, self._ends[tight_edges], tight_edges)
        self._on_best_path = np.zeros(len(chars), bool)
        nodes = self._offsets[1:] - 1
        while len(nodes := nodes[positions[nodes] > 0]):
            self._on_best_path[nodes] = True
            nodes = self._starts[self._best_edge[nodes]]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all best paths, and each word's offset into them."""
        nodes = np.flatnonzero(self._on_best_path)
        return self._ids[self._best_edge[nodes]], np.searchsorted(nodes, self._offsets)

    def second_best_losses(self) -> np.ndarray:
        """Return the loss of each word's second-best path, or infinity if it has only one path."""
        edge_losses = np.where(self._on_best_path[self._ends], self._slack, np.inf)
        edge_losses[self._best_edge[self._on_best_path]] = np.inf
        node_losses = np.full(len(self._best_edge), np.inf)
        np.minimum.at(node_losses, self._ends, edge_losses)
        return np.minimum.reduceat(node_losses, self._offsets[:-1])

    def search(self, words: np.ndarray) -> PathSearch:
        """Build a ``PathSearch`` for sequences of the words at the given indices."""
        word_mask = np.zeros(len(self.best_scores), bool)
        word_mask[words] = True
        edges = np.flatnonzero(np.repeat(word_mask, np.diff(self._offsets))[self._ends])
        incoming = {}
        fields = (self._ends, self._starts, self._ids, self._slack)
        for end, *edge in zip(*(field[edges].tolist() for field in fields)):
            incoming.setdefault(end, []).append(edge)
        return PathSearch(incoming, self._offsets[1:] - 1)


@dataclass(frozen=True)
class PathSearch:
    """Backward A* search (Soong and Huang, 1991), with forward scores as the exact heuristic."""

    incoming: dict[int, list]
    last_nodes: np.ndarray

    def paths(self, words: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the loss and per-word piece ids of each path through one or more words, best first.

        A partial path's priority is its total slack: the best total score minus its own score and
        the forward score of its first node. Ties are popped in LIFO order, so equally good paths
        are explored depth-first.
        """
        last_nodes = self.last_nodes[words].tolist()
        tiebreaker = count(-1, -1)
        heap = [(0.0, 0, len(words) - 1, last_nodes[-1], None)]
        while heap:
            loss, _, word_idx, node, suffix = heapq.heappop(heap)
            if node not in self.incoming and word_idx > 0:
                word_idx, node = word_idx - 1, last_nodes[word_idx - 1]
            if node in self.incoming:
                for start, piece_id, slack in self.incoming[node]:
                    path = (word_idx, piece_id, suffix)
                    heapq.heappush(
                        heap, (loss + slack, next(tiebreaker), word_idx, start, path)
                    )
                continue
            ids_by_word = [[] for _ in words]
            while suffix:
                word_idx, piece_id, suffix = suffix
                ids_by_word[word_idx].append(piece_id)
            yield loss, ids_by_word
