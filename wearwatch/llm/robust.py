"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), fits a mean and covariance to the points nearest
to the previous estimate. Here each step is one pass over all points, which are stored in blocks of bounded size.
Each block sums its moments by *shell* (a narrow distance bin), Spark aggregates the partial sums, and each group's
next estimate is computed from its innermost shells.
The identity matrix is added to every covariance, as in the regularised estimator of Boudt et al. (2020),
so scale each coordinate such that a variance of 1 is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.hot_keys import HotKeys
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import arrow_schema

# Estimates are broadcast for up to this many groups. Above that, a skew-aware shuffle join splits large groups.
MAX_BROADCAST_GROUPS = 20_000
BLOCK_POINTS = 4_096
# Coordinates are quantised to this many steps per unit. This keeps memory use low for exact quantiles
# and makes sums independent of summation order.
GRID = 64
# Number of shells per unit of natural-log squared distance.
N_SHELLS = 16
_ESTIMATE_COLUMNS = ("group", "start", "log_det", "center", "whitening")
_MOMENTS_SCHEMA = (
    "group bigint, start int, before double, shell int, moments array<double>"
)
_ESTIMATE_SCHEMA = "group bigint, start int, before double, center array<double>, whitening array<double>, log_det double"


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return a chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    return degrees * _wilson_hilferty_distribution(degrees).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(degrees: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * degrees), math.sqrt(2 / (9 * degrees)))


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor by which the central ``fraction`` of normal data underestimates the covariance."""
    cutoff = chi_square_quantile(fraction, dimensions) / (dimensions + 2)
    return fraction / _wilson_hilferty_distribution(dimensions + 2).cdf(
        cutoff ** (1 / 3)
    )


def squared_distance(point: Column, estimate: Column) -> Column:
    """Return a point's squared Mahalanobis distance, given a struct of ``center`` and flattened ``whitening`` matrix."""

    def sum_terms(last_index: Column, term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), last_index),
            F.lit(0.0),
            lambda acc, index: acc + term(index),
        )

    def whiten_coordinate(i: Column) -> Column:
        return sum_terms(
            i,
            lambda j: estimate.whitening[i * F.size(point) + j]
            * (point[j] - estimate.center[j]),
        )

    return sum_terms(F.array_size(point) - 1, lambda i: whiten_coordinate(i) ** 2)


def make_group_joiner(members: DataFrame, n_groups: int) -> Callable[..., DataFrame]:
    """Return a broadcast or skew-aware function, called like ``HotKeys.join``, for joining ``members`` on ``group``."""
    if n_groups > MAX_BROADCAST_GROUPS:
        return HotKeys.of(members, ["group"]).join
    return lambda df, lookup, on, how="inner": df.join(F.broadcast(lookup), on, how)


def _map_rows(df: DataFrame, func: Callable[..., list[tuple]], ddl: str) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each column as an argument and array columns as NumPy arrays."""
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield pa.record_batch(
                list(zip(*(result for row in zip(*columns) for result in func(*row)))),
                schema=schema,
            )

    return df.mapInArrow(map_batches, ddl)


def _sum_moments_by_shell(
    group, start, log_det, center: np.ndarray, whitening: np.ndarray, points: np.ndarray
) -> list[tuple]:
    """Return the lower triangle of the sum of ``outer([1, *point], [1, *point])`` for each shell."""
    points = points.reshape(-1, len(center))
    distances = np.square((points - center) @ whitening.reshape(len(center), -1).T).sum(
        axis=1
    )
    order = np.argsort(distances)
    shells, offsets = np.unique(
        np.ceil(N_SHELLS * np.log(distances[order] + 1e-3)).astype(int),
        return_index=True,
    )
    augmented, (rows, columns) = np.insert(
        points[order], 0, 1, axis=1
    ), np.tril_indices(len(center) + 1)
    sums = np.add.reduceat(augmented[:, rows] * augmented[:, columns], offsets)
    return [
        (group, start, log_det, shell, moments) for shell, moments in zip(shells, sums)
    ]


def _refit(
    joined_blocks: DataFrame, dimensions: int, fraction: float, weight_func: Callable
) -> DataFrame:
    """Refit each estimate to about ``fraction`` of its points, given blocks joined with their group's estimates.

    ``weight_func(shells, counts)`` returns the weight of each shell.
    """
    rows, columns = np.tril_indices(dimensions + 1)
    correction = _consistency_factor(fraction, dimensions)

    def fit_from_moments(
        group, start, prev_log_det, shells: np.ndarray, moments: np.ndarray
    ) -> list[tuple]:
        moments = moments.reshape(len(shells), -1)
        means = np.empty((dimensions + 1, dimensions + 1))
        weighted_sums = weight_func(shells, moments[:, 0]) @ moments
        means[rows, columns] = means[columns, rows] = weighted_sums / weighted_sums[0]
        center = means[0, 1:]
        factor = np.linalg.cholesky(
            correction * (means[1:, 1:] - np.outer(center, center)) + np.eye(dimensions)
        )
        return [
            (
                group,
                start,
                prev_log_det,
                center,
                np.linalg.inv(factor).ravel(),
                2 * np.log(factor.diagonal()).sum(),
            )
        ]

    flat_blocks = joined_blocks.selectExpr(
        *_ESTIMATE_COLUMNS, "flatten(points) AS points"
    )
    sums = F.expr(
        f"array({', '.join(f'sum(moments[{index}])' for index in range(len(rows)))})"
    ).alias("moments")
    shells = (
        _map_rows(flat_blocks, _sum_moments_by_shell, _MOMENTS_SCHEMA)
        .groupBy("group", "start", "before", "shell")
        .agg(sums)
    )
    sorted_shells = F.sort_array(F.collect_list(F.struct("shell", "moments"))).alias(
        "shells"
    )
    grouped = shells.groupBy("group", "start", "before").agg(sorted_shells)
    flat_moments = grouped.selectExpr(
        "* EXCEPT (shells)", "shells.shell", "flatten(shells.moments) AS moments"
    )
    return _map_rows(flat_moments, fit_from_moments, _ESTIMATE_SCHEMA)


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Return two median-centred initial estimates per group: one spherical, one scaled by the interquartile ranges."""
    quartiles_sql = ", ".join(
        f"percentile(point[{i}], array(0.25, 0.5, 0.75))" for i in range(dimensions)
    )
    inv_scale_sql = "1 / hypot(1, start * (q[2] - q[0]) / 1.349)"
    return (
        points.groupBy("group")
        .agg(
            F.count("*").alias("n_points"),
            F.expr(f"array({quartiles_sql})").alias("quartiles"),
        )
        .withColumn("start", F.explode(F.lit([0, 1])))
        .selectExpr(
            "group",
            "start",
            "n_points",
            "transform(quartiles, q -> q[1]) AS center",
            f"flatten(transform(quartiles, (q, i) -> transform(quartiles, (r, j) -> if(i = j, {inv_scale_sql}, 0)))) whitening",
            "double('infinity') AS log_det",
        )
    )


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support: float = 0.75,
    min_points: int = 50,
    max_steps: int = 12,
    tolerance: float = 0.02,
    reweighting: float = 0.975,
) -> DataFrame:
    """Fit an MCD ``estimate`` for each ``group`` with at least ``min_points`` distinct values of ``point``.

    The estimate describes the ``support`` fraction of a group whose covariance has the smallest determinant. C-steps
    run from two initial estimates until no log determinant decreases by more than ``tolerance``. The better result is
    then refitted to all points within its ``reweighting`` quantile. Points are deduplicated, so that a heavily
    repeated point cannot dominate the estimate. Points in the shell at the cut-off are weighted equally to make up
    the remaining support.
    """
    group_sizes = materialize(
        points.groupBy("group").count().filter(F.col("count") >= min_points)
    )
    join = make_group_joiner(points, group_sizes.count())
    quantized = points.withColumn(
        "point", F.transform("point", lambda value: F.rint(value * GRID) / GRID)
    )
    block_id = F.pmod(F.xxhash64("point"), F.ceil(F.col("count") / BLOCK_POINTS))
    by_block = join(quantized, group_sizes, ["group"]).groupBy("group", block_id)
    blocks = materialize(
        by_block.agg(F.collect_set("point").alias("points")).select("group", "points")
    )
    initial_estimates = _initial_estimates(
        blocks.selectExpr("group", "explode(points) AS point"), dimensions
    )
    estimates = initial_estimates.filter(F.col("n_points") >= min_points)

    def compute_support_weights(_: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.clip((support * counts.sum() - counts.cumsum()) / counts + 1, 0, 1)

    for _ in range(max_steps):
        estimates = materialize(
            _refit(
                join(blocks, estimates, ["group"]),
                dimensions,
                support,
                compute_support_weights,
            )
        )
        if estimates.filter(F.col("before") - F.col("log_det") > tolerance).isEmpty():
            break

    best = estimates.groupBy("group").agg(
        F.min(F.struct("log_det", "start", "center", "whitening")).alias("best")
    )
    max_shell = N_SHELLS * math.log(chi_square_quantile(reweighting, dimensions))
    joined_blocks = join(blocks, best.select("group", "best.*"), ["group"])
    reweighted = _refit(
        joined_blocks, dimensions, reweighting, lambda shells, _: shells <= max_shell
    )
    return materialize(
        reweighted.select("group", F.struct("center", "whitening").alias("estimate"))
    )
