"""Executor-side scoring routines that run on Arrow batches.

This module is pickled by value with the tasks and must not import from the rest of the package, so
that executors need only NumPy and PyArrow.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# A leaf index (left to right), or a split: feature index, threshold and both children.
Branch = int | tuple[int, float, "Branch", "Branch"]

# A large tree as per-node arrays of feature indices, thresholds and child pairs, followed by its
# depth. The root comes last, and the leaves come first and point to themselves.
Levels = list

# A tree in either layout, and its leaf values by leaf index.
CompiledTree = tuple[Branch | Levels, np.ndarray]

# A leaf's value, the indices of the split features on its path, and a three-row matrix with their
# inclusive lower bounds, exclusive upper bounds (NaN if unbounded) and baseline fractions.
LeafBox = tuple[float, list[int], np.ndarray]

# Advancing all rows by one level costs as much as evaluating this many splits on them.
SPLITS_PER_LEVEL = 10


def optimize_tree_layout(root: Branch, n_leaves: int) -> Branch | Levels:
    """Convert a large tree to ``Levels``; return a small tree unchanged."""
    nodes = [(0, 0.0, leaf, leaf) for leaf in range(n_leaves)]

    def flatten(branch: Branch) -> tuple[int, int]:
        if isinstance(branch, int):
            return branch, 0
        (left, left_depth), (right, right_depth) = map(flatten, branch[2:])
        nodes.append((*branch[:2], left, right))
        return len(nodes) - 1, max(left_depth, right_depth) + 1

    _, depth = flatten(root)
    if n_leaves - 1 <= SPLITS_PER_LEVEL * depth:
        return root
    feature_indices, thresholds, *children = map(np.array, zip(*nodes))
    return [feature_indices, thresholds, np.column_stack(children).ravel(), depth]


def to_columns(lists: pa.Array, width: int) -> np.ndarray:
    """Transpose equal-length lists into a matrix with one contiguous row per list position."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(lists), width).T)


def staged_log_odds(
    trees: Sequence[CompiledTree], features: np.ndarray, start: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``start`` plus the cumulative leaf values after each tree, reusing the same array."""
    margins = start.copy()
    for tree in trees:
        margins += _leaf_values(tree, features)
        yield margins


def log_odds(
    trees: Sequence[CompiledTree], features: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return ``start`` plus each row's leaf values summed over all trees."""
    return sum((_leaf_values(tree, features) for tree in trees), start)


def leaf_indices(tree: CompiledTree, features: np.ndarray) -> np.ndarray | int:
    """Return each row's leaf index, or a scalar if the tree has no splits."""
    root, values = tree
    if not isinstance(root, Levels):
        return _traverse_branch(root, features, np.min_scalar_type(len(values) - 1))
    feature_indices, thresholds, children, depth = root
    rows = np.arange(features.shape[1])
    flat_features = features.ravel()
    offsets = feature_indices * len(rows)
    nodes = np.full(len(rows), len(feature_indices) - 1)
    for _ in range(depth):
        is_right = flat_features.take(offsets.take(nodes) + rows) >= thresholds.take(
            nodes
        )
        nodes = children.take(2 * nodes + is_right)
    return nodes


def shapley_values(boxes: Iterable[LeafBox], features: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution to each row's log-odds, summed over all leaves."""
    values = np.zeros(features.shape)
    for leaf_value, feature_indices, (lows, highs, fractions) in boxes:
        path_features = features[feature_indices]
        in_bounds = (path_features >= lows[:, None]) & ~(
            path_features >= highs[:, None]
        )
        if 2 ** len(feature_indices) < features.shape[1]:
            # The result depends only on which bounds a row satisfies, so compute it per bit pattern.
            bits = np.arange(len(feature_indices))[:, None]
            patterns = np.arange(2 ** len(feature_indices)) >> bits & 1
            contributions = _shapley_of_product(patterns, fractions).take(
                (in_bounds << bits).sum(axis=0), axis=1
            )
        else:
            contributions = _shapley_of_product(in_bounds, fractions)
        values[feature_indices] += leaf_value * contributions
    return values


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of about ``n_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def count_scores_by_range(
    scores: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield the index, distinct scores and score counts of each non-empty range."""
    distinct, counts = np.unique(scores, return_counts=True)
    offsets = np.concatenate([[0], np.searchsorted(distinct, bounds), [len(distinct)]])
    for range_idx in np.flatnonzero(np.diff(offsets)):
        span = slice(offsets[range_idx], offsets[range_idx + 1])
        yield int(range_idx), distinct[span].tobytes(), counts[span].astype(
            np.int32
        ).tobytes()


def count_pairs(score_counts: pa.Table) -> dict[str, int]:
    """Return one score range's row counts by label and twice the Mann-Whitney U of its positives."""
    (pos_scores, pos_counts), (neg_scores, neg_counts) = (
        _merge_score_counts(score_counts, label) for label in (True, False)
    )
    neg_cumsum = np.concatenate([[0], neg_counts.cumsum()])
    row_half_wins = (
        neg_cumsum[neg_scores.searchsorted(pos_scores, "left")]
        + neg_cumsum[neg_scores.searchsorted(pos_scores, "right")]
    )
    n_positive = int(pos_counts.sum())
    n_negative = int(neg_cumsum[-1])
    safe_dtype = np.int64 if n_positive * n_negative < 2**62 else object
    half_wins = int(
        np.dot(pos_counts.astype(safe_dtype), row_half_wins.astype(safe_dtype))
    )
    return {"positives": n_positive, "negatives": n_negative, "half_wins": half_wins}


def _shapley_of_product(present: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Compute Shapley values of a product of each player's ``present`` or ``absent`` factor.

    The values are integrals of polynomials over the probability that another player is in the
    coalition (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    deltas = present - absent[:, None]
    integral = np.zeros(present.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss(len(absent) // 2 + 1)):
        factors = absent[:, None] + deltas * (point + 1) / 2
        prefix = np.ones_like(factors)
        suffix = np.ones_like(factors)
        prefix[1:], suffix[:-1] = (
            factors[:-1].cumprod(0),
            factors[:0:-1].cumprod(0)[::-1],
        )
        integral += weight / 2 * prefix * suffix
    return deltas * integral


def _merge_score_counts(
    score_counts: pa.Table, is_positive: bool
) -> tuple[np.ndarray, np.ndarray]:
    label_rows = [
        row for row in score_counts.to_pylist() if row["is_positive"] == is_positive
    ]
    scores = np.frombuffer(b"".join(row["scores"] for row in label_rows), np.float64)
    counts = np.frombuffer(b"".join(row["counts"] for row in label_rows), np.int32)
    order = scores.argsort(kind="stable")
    return scores[order], counts[order].astype(np.int64)


def _leaf_values(tree: CompiledTree, features: np.ndarray) -> np.ndarray:
    return tree[1].take(leaf_indices(tree, features))


def _traverse_branch(
    branch: Branch, features: np.ndarray, index_dtype: np.dtype
) -> np.ndarray | int:
    # Evaluate every split on all rows: branchless passes over bytes are faster than pointer chasing.
    if isinstance(branch, int):
        return branch
    feature_idx, threshold, if_below, if_not_below = branch
    left = _traverse_branch(if_below, features, index_dtype)
    right = _traverse_branch(if_not_below, features, index_dtype)
    return left + (features[feature_idx] >= threshold).astype(index_dtype) * (
        right - left
    )
