"""Assign values to bins defined by sorted edges.

Two conventions are used. Deciles and execution groups are right-closed: a value on an edge is
binned with the lower values. Drift bins are left-closed: it is binned with the higher values.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantile_probabilities(n_buckets: int) -> list[Fraction]:
    """Return the probabilities 0, 1/n, ..., 1 that bound ``n_buckets`` equal-frequency buckets."""
    if n_buckets < 2:
        raise ValueError("At least two buckets are needed")
    return [Fraction(step, n_buckets) for step in range(n_buckets + 1)]


def descending_bucket(value_col: str, inner_edges_col: str, n_buckets: int) -> Column:
    """Return the bucket, 1 (highest) to ``n_buckets``; null if the value or edges are null."""
    return n_buckets - _count_edges(inner_edges_col, "<", value_col, n_buckets - 1)


def drift_bin(value_col: str, inner_edges_col: str, n_bins: int) -> Column:
    """Return the bin, 0 (lowest) to ``n_bins - 1``; null if the value or edges are null."""
    return _count_edges(inner_edges_col, "<=", value_col, n_bins - 1)


def _count_edges(edges_col: str, operator: str, value_col: str, n_edges: int) -> Column:
    # Unrolled because a higher-order array function would disable whole-stage code generation.
    return F.expr(
        " + ".join(
            f"int(`{edges_col}`[{i}] {operator} `{value_col}`)" for i in range(n_edges)
        )
    )
