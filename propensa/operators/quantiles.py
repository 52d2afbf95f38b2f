"""Exact and approximate quantiles, and quantile-based bucketing.

Spark's ``percentile`` collects every distinct value of a group in one buffer, and sorting the
table would require a full shuffle. ``exact_quantiles`` avoids both. A sketch first brackets each
target rank; a second scan keeps the few values inside the brackets and only counts the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.binning import descending_bucket
from propensa.operators.lookup import MAX_PARTIAL_SKETCHES, Lookup
from propensa.operators.ordering import sum_preceding, with_running_totals

Probabilities = Sequence[Fraction | float]

# Takes probabilities and a rank error, and returns ``n_rows`` and ``edges`` for each group.
QuantileEstimator = Callable[[Probabilities, float], DataFrame]

# Rank error of the bracketing sketch. Each bracket extends twice this error on either side.
BRACKET_ERROR = 0.001

# Maximum number of rows per group to process with a regular window function.
MAX_WINDOW_ROWS = 2_000_000

# Columns are sketched in bundles, each merged by a separate task. With 128 or more bundles, Spark
# would fall back to sort-based aggregation.
MIN_BUNDLE_COLUMNS, MAX_BUNDLES = 8, 64


class DuplicateEdgesError(ValueError):
    """Raised when tied values produce duplicate edges, and therefore a zero-width bucket."""


def estimated_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Probabilities,
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and approximate ``edges`` per group in one scan, ignoring nulls.

    Each edge is a value from the group whose rank is off by at most ``rank_error * n_rows``.
    """
    return (
        df.filter(F.col(value).isNotNull())
        .select(*by, value)
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            _approx_quantiles(value, probabilities, rank_error),
        )
        .filter(F.col("n_rows") > 0)
    )


def estimated_column_quantiles(
    df: DataFrame,
    columns: Sequence[Column],
    key: str,
    probabilities: Probabilities,
    rank_error: float,
) -> DataFrame:
    """Compute ``estimated_quantiles`` for many double columns in one scan, indexed by ``key``."""
    n_bundles = max(1, min(MAX_BUNDLES, len(columns) // MIN_BUNDLE_COLUMNS))
    slots = range(max(1, math.ceil(len(columns) / n_bundles)))
    padded_columns = [*columns, *[F.lit(None).cast("double")] * n_bundles]

    def build_bundle(bundle_index: int) -> Column:
        fields = (
            padded_columns[i * n_bundles + bundle_index].alias(f"v{i}") for i in slots
        )
        return F.struct(F.lit(bundle_index).alias("bundle"), *fields)

    sketches = [
        F.struct(
            F.count(f"v{i}").alias("n_rows"),
            _approx_quantiles(f"v{i}", probabilities, rank_error),
        )
        for i in slots
    ]
    return (
        df.select(F.inline(F.array(*map(build_bundle, range(n_bundles)))))
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("bundle")
        .agg(F.array(*sketches).alias("sketches"))
        .select("bundle", F.posexplode("sketches").alias("place", "sketch"))
        .select((F.col("place") * n_bundles + F.col("bundle")).alias(key), "sketch.*")
        .filter(F.col("n_rows") > 0)
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Probabilities,
    by: Sequence[str] = (),
    *,
    round_up: bool = False,
    estimate: QuantileEstimator | None = None,
) -> DataFrame:
    """Compute exact quantiles of finite values, interpolated at zero-based position ``(n - 1) p``.

    Returns one row per group with non-null values: ``n_rows``, an ``edges`` array and an
    ``n_below`` array counting the values strictly below each edge. ``probabilities`` must be in
    ascending order. ``df`` is scanned twice, so materialize it first if it is expensive to compute,
    or pass a cheaper estimator of the same quantiles as ``estimate``. With ``round_up``, an edge
    between two values never rounds down to the lower one, so comparisons against the edge stay
    consistent with ``n_below``.
    """
    rational_probs = [Fraction(p).limit_denominator(10**6) for p in probabilities]
    values_df = df.select(*by, F.col(value).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    margin = 2 * BRACKET_ERROR
    bounds = [
        min(max(p + offset, 0), 1)
        for p in rational_probs
        for offset in (-margin, margin)
    ]
    estimate = estimate or partial(estimated_quantiles, values_df, "_value", by=by)
    brackets = Lookup(estimate(bounds, BRACKET_ERROR), by)

    # Each bin is either one distinct value inside a bracket or the whole gap between two brackets.
    bins_df = (
        brackets.attach(values_df, "n_rows", "edges")
        .withColumn("_gap", _gap_number(len(rational_probs)))
        .withColumn("_kept", F.when(F.col("_gap").isNull(), F.col("_value")))
        .groupBy(*by, "n_rows", "_gap", "_kept")
        .agg(
            F.count("*").alias("_n"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
    )
    bracketed_fraction = len(rational_probs) * 2 * (margin + BRACKET_ERROR)
    if brackets.largest("n_rows") * bracketed_fraction <= MAX_WINDOW_ROWS:
        bins_df = bins_df.withColumn(
            "_end", sum_preceding("_n", by, "_min") + F.col("_n")
        )
    else:
        bins_df = with_running_totals(bins_df, ["_min"], {"_end": "_n"}, by)
    bin_ranges_df = bins_df.withColumn("_start", F.col("_end") - F.col("_n"))
    return _interpolate(bin_ranges_df, rational_probs, by, round_up)


def bucket_edges(
    df: DataFrame,
    value: str,
    probabilities: Probabilities,
    by: Sequence[str] = (),
    *,
    strict: bool = False,
    rank_error: float | None = None,
) -> Lookup:
    """Compute each group's ``inner_edges`` for buckets bounded by ``probabilities`` from 0 to 1.

    Edges are exact unless ``rank_error`` is set. Duplicate edges leave buckets empty, or raise
    ``DuplicateEdgesError`` if ``strict`` is true.
    """
    if rank_error is None:
        quantiles_df = exact_quantiles(df, value, probabilities, by)
    else:
        quantiles_df = estimated_quantiles(df, value, probabilities, rank_error, by)
    inner_edges = F.slice("edges", 2, len(probabilities) - 2).alias("inner_edges")
    edges = Lookup(quantiles_df.select(*by, "edges", inner_edges), by)
    if strict:
        tied_row = edges.table.filter(
            F.size(F.array_distinct("edges")) < len(probabilities)
        ).first()
        if tied_row:
            raise DuplicateEdgesError(
                f"Bucket edges of {value} coincide: {tied_row['edges']}"
            )
    return edges


def with_bucket(
    df: DataFrame, value: str, edges: Lookup, n_buckets: int, name: str
) -> DataFrame:
    """Add the bucket number of ``value`` (1 = highest). Equal values always share a bucket."""
    return (
        edges.attach(df, "inner_edges")
        .withColumn(name, descending_bucket(value, "inner_edges", n_buckets))
        .drop("inner_edges")
    )


def _approx_quantiles(
    value: str, probabilities: Probabilities, rank_error: float
) -> Column:
    probs_array = F.expr(f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})")
    return F.percentile_approx(value, probs_array, math.ceil(1 / rank_error)).alias(
        "edges"
    )


def _next_double(value: Column) -> Column:
    """Return the next representable double by adding just over half an ULP, which rounds up."""
    return value + F.greatest(
        F.abs(value) * (2.0**-53 + 2.0**-105), F.lit(math.ulp(0.0))
    )


def _gap_number(n_brackets: int) -> Column:
    """Return the gap index of ``_value``, or null inside a bracket (a pair of ``edges``)."""
    branches = " ".join(
        f"WHEN _value < edges[{2 * i}] THEN {i} WHEN _value <= edges[{2 * i + 1}] THEN NULL"
        for i in range(n_brackets)
    )
    return F.expr(f"CASE {branches} ELSE {n_brackets} END")


def _interpolate(
    bins_df: DataFrame,
    probabilities: Sequence[Fraction],
    by: Sequence[str],
    round_up: bool,
) -> DataFrame:
    """Interpolate quantiles from bins that span the positions ``_start`` to ``_end - 1``."""
    # Compute positions as integer multiples of 1 / scale to avoid rounding errors.
    scale = math.lcm(*(p.denominator for p in probabilities))
    numerators = F.lit([int(p * scale) for p in probabilities])
    lower = F.col("_lower")
    upper = F.col("_upper")
    start = F.col("_start")
    last = F.col("_end") - 1

    def get_value_at(position: Column) -> Column:
        # A value adjacent to a bracketed one is either in the bracket or the min or max of a gap.
        return F.max(
            F.when(~position.between(start, last), None)
            .when(position == start, F.col("_min"))
            .when((position == last) | (F.col("_min") == F.col("_max")), F.col("_max"))
            .otherwise(
                F.raise_error(
                    "A quantile lies outside its bracket: the input has changed"
                )
            )
        )

    neighbors_df = (
        bins_df.select("*", F.posexplode(numerators).alias("_edge_no", "_numerator"))
        .withColumns(
            {
                "_lower": F.expr(f"(n_rows - 1) * _numerator div {scale}"),
                "_part": F.expr(f"(n_rows - 1) * _numerator % {scale}"),
            }
        )
        .withColumn("_upper", lower + (F.col("_part") > 0).cast("int"))
        .filter((upper >= start) & (lower <= last))
        .groupBy(*by, "n_rows", "_edge_no", "_part", "_upper")
        .agg(
            get_value_at(lower).alias("_low"),
            get_value_at(upper).alias("_high"),
            F.min(start).alias("_start"),
        )
    )
    low, high = F.col("_low"), F.col("_high")
    interpolated = low + (high - low) * F.col("_part") / scale
    if round_up:
        interpolated = F.least(F.greatest(interpolated, _next_double(low)), high)
    quantile = F.struct(
        "_edge_no",
        F.when(low == high, low).otherwise(interpolated).alias("at"),
        F.when(low == high, start).otherwise(upper).alias("n_below"),
    )
    return (
        neighbors_df.groupBy(*by, "n_rows")
        .agg(F.sort_array(F.collect_list(quantile)).alias("_quantiles"))
        .select(
            *by, "n_rows", F.col("_quantiles.at").alias("edges"), "_quantiles.n_below"
        )
    )
