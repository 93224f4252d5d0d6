"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest
covariance determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen,
Technometrics 1999): each step refits on the points closest to the previous estimate, which never
increases the determinant. Two deterministic initializations, the median and the empirical mean and
covariance, run in parallel, and the one with the lower final determinant is selected.

Instead of sorting a group, each step sums moments over narrow distance buckets (shells), which Spark
pre-aggregates, and then combines the closest buckets. This handles skewed groups without sampling.

Every covariance is regularized by adding the identity matrix, since a coordinate may be constant for
most of a group. Scale the coordinates so that a difference of 1 is negligible.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    min_by,
    rint,
    struct,
    transform,
    when,
)

from ledgerline.llm.rows import checkpoint_with_cleanup
from ledgerline.operators.skew import join_lookup

# Quantize points to a power-of-two grid so sums are exact in any order and medians need little memory.
_GRID = 64
_SHELLS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.01


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support: float = 0.75, max_steps: int = 20
) -> DataFrame:
    """Estimate ``(group, size, centre, precision)`` from ``(group, point)`` rows.

    ``support`` is the fraction of points used in the estimate. ``precision`` is the inverse
    covariance matrix in row-major order, scaled to be consistent for normally distributed data.
    """
    quantized = transform("point", lambda value: rint(value * _GRID) / _GRID)
    points = checkpoint_with_cleanup(points.select("group", quantized.alias("point")))
    estimates = checkpoint_with_cleanup(_initial_estimates(points, dimensions))
    for _ in range(max_steps):
        estimates = checkpoint_with_cleanup(
            _run_concentration_step(points, estimates, dimensions, support)
        )
        if estimates.filter(
            col("last_log_det") - col("log_det") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    best = min_by(struct("size", "centre", "precision"), struct("log_det", "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def squared_distance(
    point: Column, centre: Column, precision: Column, dimensions: int
) -> Column:
    """Return the squared Mahalanobis distance from ``point`` to ``centre``."""
    deviations = [point[i] - centre[i] for i in range(dimensions)]
    terms = (
        deviations[i]
        * deviations[j]
        * precision[i * dimensions + j]
        * (1 if i == j else 2)
        for i, j in _upper_triangle_indices(dimensions)
    )
    return reduce(add, terms)


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile: the squared distance covering the given fraction of normal data."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    x, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(500)
    )


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _moment_terms(dimensions: int) -> dict[str, Column]:
    """Return the per-point terms that are summed to compute the mean and covariance."""
    point = col("point")
    first_moments = {f"sum_{i}": point[i] for i in range(dimensions)}
    second_moments = {
        f"sum_{i}_{j}": point[i] * point[j]
        for i, j in _upper_triangle_indices(dimensions)
    }
    return {"weight": lit(1)} | first_moments | second_moments


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    median = array(*(F.median(col("point")[i]) for i in range(dimensions))).alias(
        "median"
    )
    moment_sums = (
        F.sum(term).alias(name) for name, term in _moment_terms(dimensions).items()
    )
    empirical = _with_estimate(
        points.groupBy("group").agg(median, *moment_sums), dimensions, inflation=1.0
    )
    identity = lit(
        [float(i == j) for i in range(dimensions) for j in range(dimensions)]
    )
    initializations = array(
        struct(
            lit("median").alias("start"),
            col("median").alias("centre"),
            identity.alias("precision"),
        ),
        struct(lit("mean").alias("start"), "centre", "precision"),
    )
    size = col("weight").alias("size")
    log_det = lit(math.inf).alias("log_det")
    return empirical.select("group", size, log_det, inline(initializations))


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Run one concentration step, giving fractional weight to the bucket at the support cutoff."""
    moments = _moment_terms(dimensions)
    current_estimates = estimates.select(
        "group",
        "start",
        "size",
        "centre",
        "precision",
        col("log_det").alias("last_log_det"),
    )
    group_cols = ["group", "start", "size", "last_log_det"]
    distance = squared_distance(
        col("point"), col("centre"), col("precision"), dimensions
    )
    buckets = (
        join_lookup(points, current_estimates, ["group"], "inner")
        .groupBy(
            *group_cols, floor(log2(1 + distance) * _SHELLS_PER_DOUBLING).alias("shell")
        )
        .agg(*(F.sum(term).alias(name) for name, term in moments.items()))
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*group_cols).orderBy("shell")
    ) - col("weight")
    required_fraction = (ceil(col("size") * support) - preceding_weight) / col("weight")
    support_buckets = buckets.withColumn(
        "share", least(required_fraction, lit(1.0))
    ).filter(col("share") > 0)
    moment_sums = support_buckets.groupBy(*group_cols).agg(
        *(F.sum(col("share") * col(name)).alias(name) for name in moments)
    )
    inflation = support / _chi_squared_cdf(
        chi_squared_quantile(support, dimensions), dimensions + 2
    )
    return _with_estimate(moment_sums, dimensions, inflation).drop(*moments)


def _with_estimate(
    moment_sums: DataFrame, dimensions: int, inflation: float
) -> DataFrame:
    """Add ``centre``, ``precision`` and ``log_det`` columns computed from the summed moments."""
    means = [col(f"sum_{i}") / col("weight") for i in range(dimensions)]
    entries = {
        (i, j): (col(f"sum_{i}_{j}") / col("weight") - means[i] * means[j]) * inflation
        + float(i == j)
        for i, j in _upper_triangle_indices(dimensions)
    }
    covariance = array(
        *(
            entries[min(i, j), max(i, j)]
            for i in range(dimensions)
            for j in range(dimensions)
        )
    )
    return moment_sums.select(
        "*",
        array(*means).alias("centre"),
        inline(array(_invert_matrix(covariance, dimensions))),
    )


def _invert_matrix(matrix: Column, dimensions: int) -> Column:
    """Return ``(precision, log_det)`` for a positive definite matrix using in-place Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * dimensions + k]

        def update_entry(value: Column, index: Column) -> Column:
            i = floor(index / dimensions).cast("int")
            j = index % dimensions
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value
                    - entries[i * dimensions + k] * entries[k * dimensions + j] / pivot
                )
            )

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = struct(matrix, lit(0.0)).cast(
        "struct<precision: array<double>, log_det: double>"
    )
    return aggregate(lit(list(range(dimensions))), initial_state, eliminate)
