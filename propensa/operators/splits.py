"""Temporal, random and stratified splits with exact sizes.

A seeded hash of the row ID defines a random order, and each split is a boundary in that order.
Boundaries are found with column-pruned scans and applied as filters, so the wide table is never
sorted or shuffled, and split assignment does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import is_labelled

# Each scan resolves this many hash bits of a boundary; a trillion rows need four scans.
BITS_PER_SCAN = 12

# Maps stratum sizes to the cumulative row count at each of a stratum's split boundaries.
Quotas = Callable[[Mapping[int, int]], Mapping[int, list[int]]]


def in_month(month: int) -> Column:
    """Return a null-safe condition matching the given month; false when the month is null."""
    return F.col("p_codmes").eqNullSafe(month)


def previous_month(month: int) -> int:
    """Return the YYYYMM month before the given one."""
    year, month_of_year = divmod(month, 100)
    return month - 1 if month_of_year > 1 else (year - 1) * 100 + 12


def split_temporal(df: DataFrame, validation_month: int) -> tuple[DataFrame, DataFrame]:
    """Split into modelling rows (all other months, even later ones) and validation-month rows."""
    return df.filter(~in_month(validation_month)), df.filter(in_month(validation_month))


def exact_sample_condition(
    df: DataFrame, fraction: float, seed: int, row_id: str = "row_id"
) -> Column:
    """Return a condition that matches exactly ``ceil(fraction * n)`` of the ``n`` input rows."""

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {stratum: [_sample_size(fraction, n)] for stratum, n in sizes.items()}

    return (
        _assign_split_index(
            df, F.lit(0), _random_sort_key(row_id, seed, "test"), compute_quotas
        )
        == 0
    )


def with_holdout(
    df: DataFrame,
    fraction: float,
    seed: int,
    label: str = "target",
    row_id: str = "row_id",
) -> DataFrame:
    """Return the labelled rows with ``is_holdout`` true for exactly ``ceil(fraction * n)`` rows.

    Stratifies by label using the largest remainder method, with ties going to the lower label.
    """

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(sizes.values())
        n_holdout = _sample_size(fraction, total)
        base_quotas = {stratum: n_holdout * n // total for stratum, n in sizes.items()}
        ranked_strata = sorted(
            sizes, key=lambda stratum: (-(n_holdout * sizes[stratum] % total), stratum)
        )
        rounded_up_strata = ranked_strata[: n_holdout - sum(base_quotas.values())]
        return {
            stratum: [n + (stratum in rounded_up_strata)]
            for stratum, n in base_quotas.items()
        }

    labelled_df = df.filter(is_labelled(label))
    split_index = _assign_split_index(
        labelled_df,
        F.col(label),
        _random_sort_key(row_id, seed, "holdout"),
        compute_quotas,
    )
    return labelled_df.withColumn("is_holdout", split_index == 0)


def with_folds(
    df: DataFrame, folds: int, seed: int, label: str = "target", row_id: str = "row_id"
) -> DataFrame:
    """Return the labelled rows with ``fold_no``. Per label, fold sizes differ by at most one."""

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            stratum: [n * k // folds for k in range(1, folds)]
            for stratum, n in sizes.items()
        }

    labelled_df = df.filter(is_labelled(label))
    split_index = _assign_split_index(
        labelled_df,
        F.col(label),
        _random_sort_key(row_id, seed, "folds"),
        compute_quotas,
    )
    return labelled_df.withColumn("fold_no", split_index)


def _sample_size(fraction: float, n_rows: int) -> int:
    return math.ceil(Fraction(str(fraction)) * n_rows)


def _random_sort_key(row_id: str, seed: int, salt: str) -> Column:
    """Hash the row ID into a random sort key. The hash is collision-free on one 64-bit input."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(row_id).cast("bigint"))


@dataclass(frozen=True)
class _SplitBoundary:
    """A boundary after the first ``wanted`` of the ``size`` hashes that start with ``prefix``."""

    stratum: int
    prefix: int
    wanted: int
    size: int


def _assign_split_index(
    df: DataFrame, stratum: Column, place: Column, quota_fn: Quotas
) -> Column:
    """Return each row's split index: the number of boundaries below it in its stratum.

    Each scan counts the rows per prefix of the hash ``place`` and finds the bucket containing a
    boundary. The next scan searches only that bucket, until the boundary falls at a bucket's end.
    """
    hashes_df = df.select(stratum.cast("int").alias("stratum"), place.alias("place"))
    shift = 64 - BITS_PER_SCAN
    histograms = _count_by_hash_prefix(hashes_df, shift)
    sizes = {key: sum(buckets.values()) for key, buckets in histograms.items()}
    target_ranks = [(key, n) for key, counts in quota_fn(sizes).items() for n in counts]
    conditions = [stratum == key for key, n in target_ranks if n == 0]
    boundaries = [
        _locate_boundary(key, n, histograms[key]) for key, n in target_ranks if n > 0
    ]

    while True:
        prefix = F.shiftright(place, shift)
        conditions += [
            (stratum == b.stratum) & (prefix > b.prefix)
            for b in boundaries
            if b.wanted == b.size
        ]
        boundaries = [b for b in boundaries if b.wanted < b.size]
        if not boundaries:
            return reduce(
                add, (condition.cast("int") for condition in conditions), F.lit(0)
            )
        boundaries, shift = _refine_boundaries(hashes_df, boundaries, shift)


def _refine_boundaries(
    hashes_df: DataFrame, boundaries: list[_SplitBoundary], shift: int
) -> tuple[list[_SplitBoundary], int]:
    """Return the boundaries narrowed to smaller buckets, and the number of unresolved hash bits."""
    if shift == 0:
        raise ValueError("Rows cannot be split exactly because their ids repeat")
    # Small buckets cannot produce a large histogram, so resolve all remaining bits in one scan.
    all_buckets_small = all(b.size <= 2**BITS_PER_SCAN for b in boundaries)
    step = shift if all_buckets_small else min(shift, BITS_PER_SCAN)
    prefix = F.shiftright("place", shift)
    in_boundary_bucket = reduce(
        or_,
        ((F.col("stratum") == b.stratum) & (prefix == b.prefix) for b in boundaries),
    )
    histograms = _count_by_hash_prefix(
        hashes_df.filter(in_boundary_bucket), shift - step
    )

    def get_sub_buckets(boundary: _SplitBoundary) -> dict[int, int]:
        return {
            p: n
            for p, n in histograms[boundary.stratum].items()
            if p >> step == boundary.prefix
        }

    return [
        _locate_boundary(b.stratum, b.wanted, get_sub_buckets(b)) for b in boundaries
    ], shift - step


def _locate_boundary(
    stratum: int, target_rank: int, buckets: Mapping[int, int]
) -> _SplitBoundary:
    for prefix, size in sorted(buckets.items()):
        if target_rank <= size:
            return _SplitBoundary(stratum, prefix, target_rank, size)
        target_rank -= size
    raise ValueError(
        "Rows cannot be split exactly because the input changed between two scans"
    )


def _count_by_hash_prefix(
    hashes_df: DataFrame, shift: int
) -> dict[int, dict[int, int]]:
    """Count rows by stratum and hash prefix: at most ``2**BITS_PER_SCAN`` buckets per boundary."""
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    counts_df = hashes_df.groupBy("stratum", F.shiftright("place", shift)).count()
    for stratum, prefix, n_rows in counts_df.collect():
        histograms[stratum][prefix] = n_rows
    return histograms
