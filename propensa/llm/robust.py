"""Minimum-covariance-determinant (MCD) estimates for many groups at once, in built-in functions.

The MCD of a group is the mean and covariance of the share of its points whose covariance has the
least determinant. It is approached by concentration steps (Rousseeuw and Van Driessen, 1999): keep
the points nearest to the estimate, and estimate again. One step is one aggregation over all groups,
summed up within each task first, so the size of a group does not matter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.frames import with_struct_fields
from propensa.operators.lookup import Lookup

MAX_STEPS = 30
MIN_LOG_DET_GAIN = 1e-3

# A direction with a spread under a tenth of a unit counts as constant.
DEGENERATE_VARIANCE = 0.01

# Points are ranked in thin shells of distance; the one on the boundary is counted in part.
_SHELLS_PER_LOG_UNIT = 64


def fit_mcd(points: DataFrame, n_dims: int, support: float) -> DataFrame:
    """Per ``group`` of ``point`` arrays: ``n_points``, ``center``, ``precision`` and ``log_det``.

    ``support`` is the share of points that an estimate rests on. Steps start both from the median
    and from the mean, and the result of lesser ``log_det`` wins. They choose their points with the
    identity added to the covariance, since any constant coordinate would make its determinant 0.

    ``precision`` inverts the chosen points' own covariance. Only a coordinate that is constant, or
    follows from those before it, gets a variance of 1 added, so the points should be in units of
    the spread to allow in that case. The others get the weight of one further point at that spread,
    because few points understate a variance.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    keys = ["group", "start"]
    trials = points.withColumn("start", F.explode(F.lit([0, 1])))
    fits = Lookup(_starts(points, n_dims), keys)
    concentrate = _concentration_step(keys, n_dims, support)
    for _ in range(MAX_STEPS):
        placed = fits.attach(trials, "center", "precision", "log_det")
        fits = Lookup(concentrate(placed), keys)
        if fits.largest("gain") < MIN_LOG_DET_GAIN:
            break
    fit = F.struct("n_points", "center", "covariance", "log_det")
    best = F.min_by(fit, F.struct(F.round("log_det", 9), "start"))
    winners = (
        fits.table.groupBy("group").agg(best.alias("fit")).select("group", "fit.*")
    )
    one_point = 1 / (support * F.col("n_points"))
    precision = _invert_covariance(F.col("covariance"), n_dims, one_point)[
        "precision"
    ].alias("precision")
    return winners.select("group", "n_points", "center", precision, "log_det")


def squared_distance(
    point: Column, center: Column, precision: Column, n_dims: int
) -> Column:
    """The squared Mahalanobis distance of an array from an estimate."""
    gap = [point[i] - center[i] for i in range(n_dims)]
    pairs = combinations_with_replacement(range(n_dims), 2)
    return sum(
        (1 if i == j else 2) * precision[i][j] * gap[i] * gap[j] for i, j in pairs
    )


def chi_square_cdf(x: float, degrees: int) -> float:
    """The chi-square distribution function, from the series of the incomplete gamma function."""
    shape, half = degrees / 2, x / 2
    logs = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(1000)
    )
    return math.fsum(map(math.exp, logs))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The inverse of ``chi_square_cdf``, by bisection."""
    low, high = 0.0, 100.0 + 3 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        below = chi_square_cdf(middle, degrees) < probability
        low, high = (middle, high) if below else (low, middle)
    return high


def _starts(points: DataFrame, n_dims: int) -> DataFrame:
    coordinates = [F.col("point")[i] for i in range(n_dims)]
    # Rounding bounds the distinct values that an exact median has to hold.
    median = F.array(*(F.median(F.rint(4 * x) / 4) for x in coordinates))
    mean = F.array(*map(F.avg, coordinates))
    identity = [[float(i == j) for j in range(n_dims)] for i in range(n_dims)]
    centers = points.groupBy("group").agg(F.array(median, mean).alias("centers"))
    return centers.select(
        "group",
        F.posexplode("centers").alias("start", "center"),
        F.lit(identity).alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )


def _concentration_step(
    keys: Sequence[str], n_dims: int, support: float
) -> Callable[[DataFrame], DataFrame]:
    """A function giving new estimates from the nearest points, and the ``gain`` in log determinant.

    Its many expressions are the same in every step, so they are built only once.
    """
    dims, point = range(n_dims), F.col("point")
    terms = {f"m{i}": point[i] for i in dims}
    terms |= {
        f"m{i}_{j}": point[i] * point[j]
        for i, j in combinations_with_replacement(dims, 2)
    }
    distance = squared_distance(point, F.col("center"), F.col("precision"), n_dims)
    shell = F.floor(_SHELLS_PER_LOG_UNIT * F.log1p(distance)).alias("shell")
    sums = [F.count("*").alias("n"), F.max("log_det").alias("before")]
    sums += [F.sum(term).alias(name) for name, term in terms.items()]

    group = Window.partitionBy(*keys)
    inside = F.sum("n").over(group.orderBy("shell")) - F.col("n")
    wanted = F.ceil(support * F.sum("n").over(group))
    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (wanted - inside) / F.col("n")))
    kept = F.sum(F.col("weight") * F.col("n"))
    means = [F.sum("n").alias("n_points"), F.max("before").alias("before")]
    means += [
        (F.sum(F.col("weight") * F.col(name)) / kept).alias(name) for name in terms
    ]

    # The inner part of a normal distribution is narrower than the whole by this factor.
    widening = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )

    def covariance(i: int, j: int) -> Column:
        raw = F.col(f"m{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}")
        return widening * raw

    matrix = F.array(*(F.array(*(covariance(i, j) for j in dims)) for i in dims))
    inverse = _invert_covariance(F.col("covariance"), n_dims, ridge=1.0)
    center = F.array(*(f"m{i}" for i in dims)).alias("center")
    gain = (F.col("before") - F.col("log_det")).alias("gain")

    def concentrate(placed: DataFrame) -> DataFrame:
        shells = placed.groupBy(*keys, shell).agg(*sums)
        moments = shells.withColumn("weight", weight).groupBy(*keys).agg(*means)
        fits = with_struct_fields(moments.withColumn("covariance", matrix), inverse)
        return fits.select(
            *keys, "n_points", center, "covariance", "precision", "log_det", gain
        )

    return concentrate


def _invert_covariance(matrix: Column, n_dims: int, ridge: Column | float) -> Column:
    """``precision`` and ``log_det`` of a covariance matrix, by Gauss-Jordan elimination.

    A pivot is the variance that the earlier coordinates leave unexplained. It is raised by 1 if it
    is degenerate, and otherwise by ``ridge``.
    """

    def eliminate(state: Column, k: Column) -> Column:
        rows = state["precision"]
        pivot = rows[k][k] + F.when(rows[k][k] < DEGENERATE_VARIANCE, 1.0).otherwise(
            ridge
        )

        def new_row(row: Column, i: Column) -> Column:
            def cell(value: Column, j: Column) -> Column:
                scaled = F.when(j == k, 1.0).otherwise(rows[k][j]) / pivot
                others = F.when(j == k, 0.0).otherwise(value) - row[k] * scaled
                return F.when(i == k, scaled).otherwise(others)

            return F.transform(row, cell)

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(rows, new_row).alias("precision"), log_det.alias("log_det")
        )

    start = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.lit(list(range(n_dims))), start, eliminate)
