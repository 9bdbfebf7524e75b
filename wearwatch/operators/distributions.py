"""Exact and approximate quantiles, summary statistics and histograms.

Spark's ``percentile`` collects a group's distinct values in one task. Here rows are first aggregated
by value and then ranked block by block, so exact quantiles scale like a sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.values import zero_if_negligible, comma_separated, literal
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import columns_ddl

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000
# Number of consecutive tasks whose sketches share a merge bucket (the ``lot`` column), and the maximum bucket count.
LOT_TASKS, MAX_LOTS = 64, 256
# A task buffers and sorts about this many values at a time.
SKETCH_VALUES = 1 << 22
# Up to this many distinct values are collected and ranked on the driver; more are ranked on the cluster.
MAX_LOCAL_VALUES = 100_000


def describe(rows: DataFrame, value_expr: str, by: Sequence[str]) -> DataFrame:
    """Compute summary statistics of ``value_expr`` per group.

    Returns ``n_values``, ``n_missing`` (nulls), ``mean``, the sample standard deviation ``std``, ``min``, the
    exact, linearly interpolated ``q1``, ``median`` and ``q3``, and ``max``.
    """
    ranked = _rank_values(rows, value_expr, by)
    sum_squares_expr = "sum(weight * pow(value - total / nullif(n_values, 0), 2))"
    std_expr = f"sqrt(try_divide(IF(min(value) = max(value), 0D, {sum_squares_expr}), max(n_values) - 1))"
    return aggregate(
        ranked,
        by,
        n_values="max(n_values)",
        n_missing="sum(n_rows - weight)",
        mean="try_divide(max(total), max(n_values))",
        std=zero_if_negligible(std_expr),
        min="min(value)",
        **_interpolated_quantile_exprs(QUARTILES),
        max="max(value)",
    )


def summary_columns(prefix: str) -> list[str]:
    """Return select expressions that alias the statistics from ``describe`` with ``prefix``."""
    return [
        f"`{name}` AS {prefix}_{name}"
        for name in ("mean", "std", "min", *QUARTILES, "max")
    ]


def estimate_quantiles(
    rows: DataFrame,
    value_expr: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantile ``estimates`` and exact ``n_values``, ``min_value`` and ``max_value`` in one pass.

    Each task builds mergeable sketches of its rows. To avoid merging them all in one task, they are merged in a
    bounded number of buckets, each summarised by evenly spaced quantiles. Each step uses half of the error budget.
    ``value_expr`` may also be an array, in which case each element counts as a value.
    """
    keys = [*by, "lot"]
    values = rows.selectExpr(
        *by,
        f"int(spark_partition_id() DIV {LOT_TASKS} % {MAX_LOTS}) AS lot",
        f"{value_expr} AS value",
    )
    dtype = dict(values.dtypes)["value"].removeprefix("array<").removesuffix(">")
    ddl = comma_separated(
        [
            *columns_ddl(values, keys),
            f"n bigint, low {dtype}, high {dtype}, points array<{dtype}>",
        ]
    )
    sketches = values.mapInArrow(
        partial(_sketch_batches, keys=keys, most=SKETCH_VALUES), ddl
    )
    merged_sketches = sketches.groupBy(*keys).applyInArrow(_merge_sketches, ddl)
    return aggregate(
        merged_sketches.selectExpr(*by, "n", "low", "high", "explode(points) AS point"),
        by,
        n_values=f"coalesce(sum(n), 0) DIV {SKETCH_ACCURACY}",
        min_value="min(low)",
        max_value="max(high)",
        estimates=f"percentile(point, {literal([float(p) for p in probabilities])}, n)",
    )


def group_quantiles(
    rows: DataFrame,
    value_expr: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, given as ``{name: probability}``. Ignores nulls."""
    return aggregate(
        _rank_values(rows, value_expr, by),
        by,
        **_interpolated_quantile_exprs(probabilities),
    )


def exact_quantiles(
    rows: DataFrame, value_expr: str, probabilities: Sequence[float]
) -> tuple[int, list[float | None]]:
    """Return the non-null count and the exact, linearly interpolated quantiles. Scans ``rows`` multiple times.

    A sketch gives an interval around each target rank. Only the count of values outside the intervals matters,
    so they are clamped to an interval bound, where partial aggregation collapses them before the shuffle.
    """
    margin = 4 / SKETCH_ACCURACY
    probability_bounds = [
        min(1.0, max(0.0, p + sign * margin))
        for p in sorted(probabilities)
        for sign in (-1, 1)
    ]
    sketch = estimate_quantiles(rows, value_expr, probability_bounds).first()
    if not sketch.n_values:
        return 0, [None] * len(probabilities)
    # With few values, the two ranks around a quantile can lie further apart than the margin.
    if sketch.n_values > SKETCH_ACCURACY:
        intervals = zip(sketch.estimates[::2], sketch.estimates[1::2])
        cases = " ".join(
            f"WHEN {value_expr} <= {literal(hi)} THEN greatest({value_expr}, {literal(lo)})"
            for lo, hi in intervals
        )
        value_expr = f"CASE {cases} WHEN {value_expr} IS NOT NULL THEN {literal(sketch.estimates[-1])} END"
    counts = aggregate(
        rows.selectExpr(f"{value_expr} AS value").dropna(), ["value"], n_rows="count(*)"
    )
    local_counts = counts.orderBy("value").limit(MAX_LOCAL_VALUES + 1).toArrow()
    if local_counts.num_rows > MAX_LOCAL_VALUES:
        quantiles = {f"quantile_{index}": p for index, p in enumerate(probabilities)}
        (result,) = group_quantiles(
            rows.selectExpr("*", "0 AS everything"),
            value_expr,
            ["everything"],
            quantiles,
        ).collect()
        return sketch.n_values, [result[name] for name in quantiles]
    positions = np.array(probabilities) * (sketch.n_values - 1)
    indices = np.searchsorted(
        np.cumsum(local_counts["n_rows"]),
        [np.floor(positions), np.ceil(positions)],
        side="right",
    )
    lower, upper = local_counts["value"].to_numpy()[indices]
    return sketch.n_values, (lower + (upper - lower) * (positions % 1)).tolist()


def histogram(
    rows: DataFrame, value_expr: str, by: Sequence[str], bins: int = 20
) -> DataFrame:
    """Count non-null values in equal-width bins from each group's minimum to its maximum, including empty bins.

    A value falls in the highest bin that starts at or below it, so the maximum is in the last bin. The range of a
    constant group is padded by 0.5 on each side. Intended for a small number of groups, such as detectors.
    """
    counts = _value_counts(rows.filter(f"{value_expr} IS NOT NULL"), value_expr, by)
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = aggregate(
        counts, by, lo=f"min(value) - {padding}", hi=f"max(value) + {padding}"
    )
    bin_edges = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *by,
        "bin",
        f"lo + bin * ((hi - lo) / {bins}) AS bin_low",
        f"IF(bin = {bins - 1}, hi, lo + (bin + 1) * ((hi - lo) / {bins})) AS bin_high",
    )
    candidate_bins = f"filter(sequence(0, {bins - 1}), bin -> lo + bin * ((hi - lo) / {bins}) <= value)"
    binned = counts.join(ranges, list(by)).selectExpr(
        *by, f"array_max({candidate_bins}) AS bin", "n_rows"
    )
    bin_counts = aggregate(binned, [*by, "bin"], n_values="sum(n_rows)")
    return bin_edges.join(bin_counts, [*by, "bin"], "left").fillna({"n_values": 0})


def _evenly_spaced_ranks(n_values: int, n_points: int) -> np.ndarray:
    """Return the 1-based ranks at the midpoints of ``n_points`` equal-sized slices of the sorted values."""
    return np.ceil((np.arange(n_points) + 0.5) / n_points * n_values).astype(np.int64)


def _flatten_if_list(cells: pa.Array) -> pa.Array:
    return pc.list_flatten(cells) if pa.types.is_list(cells.type) else cells


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], most: int
) -> Iterator[pa.RecordBatch]:
    """Buffer about ``most`` values at a time and sketch each group. Runs on executors.

    Sorting a buffer is faster than inserting values one by one.
    """
    buffer, n_values = [], 0
    for batch in batches:
        buffer.append(batch)
        n_values += len(_flatten_if_list(batch["value"]))
        if n_values >= most:
            yield from _sketch_groups(pa.Table.from_batches(buffer), keys)
            buffer, n_values = [], 0
    if buffer:
        yield from _sketch_groups(pa.Table.from_batches(buffer), keys)


def _sketch_groups(rows: pa.Table, keys: list[str]) -> Iterator[pa.RecordBatch]:
    numbered = rows.select(keys).append_column(
        "row", pa.array(np.arange(rows.num_rows))
    )
    groups = numbered.group_by(keys, use_threads=False).aggregate([("row", "list")])
    value_array = rows["value"].combine_chunks()
    for index, row_indices in enumerate(groups["row_list"]):
        values = np.sort(
            _flatten_if_list(value_array.take(row_indices.values))
            .drop_null()
            .to_numpy(zero_copy_only=False)
        )
        if n := len(values):
            points = values[_evenly_spaced_ranks(n, min(n, 2 * SKETCH_ACCURACY)) - 1]
            yield from _build_sketch_row(
                groups.select(keys).take([index]), n, values, points
            ).to_batches()


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge a group's sketches, weighting each point by the number of values it represents. Runs on executors."""
    point_arrays = [
        points.values.to_numpy(zero_copy_only=False) for points in sketches["points"]
    ]
    counts = sketches["n"]
    points = np.concatenate(point_arrays)
    lengths = list(map(len, point_arrays))
    n = sum(counts.to_pylist())
    order = np.argsort(points)
    ranks = np.cumsum(np.repeat(counts.to_numpy() / lengths, lengths)[order])
    merged_points = points[
        order[np.searchsorted(ranks[:-1], _evenly_spaced_ranks(n, SKETCH_ACCURACY))]
    ]
    bounds = np.sort(np.concatenate([sketches["low"], sketches["high"]]))
    # Quantiles 0 and 1 must be the exact minimum and maximum, which ``exact_quantiles`` relies on.
    merged_points[[0, -1]] = bounds[[0, -1]]
    return _build_sketch_row(
        sketches.drop_columns(["n", "low", "high", "points"]).take([0]),
        n,
        bounds,
        merged_points,
    )


def _build_sketch_row(
    key: pa.Table, n: int, sorted_values: np.ndarray, points: np.ndarray
) -> pa.Table:
    sketch = {
        "n": [n],
        "low": sorted_values[:1],
        "high": sorted_values[-1:],
        "points": [points],
    }
    return pa.table(dict(zip(key.column_names, key.columns)) | sketch)


def _value_counts(rows: DataFrame, value_expr: str, by: Sequence[str]) -> DataFrame:
    return materialize(
        aggregate(
            rows.selectExpr(*by, f"{value_expr} AS value"),
            [*by, "value"],
            n_rows="count(*)",
        )
    )


def _rank_values(rows: DataFrame, value_expr: str, by: Sequence[str]) -> DataFrame:
    """Return each distinct value with its cumulative count, plus the group's count and sum."""
    counts = _value_counts(rows, value_expr, by).selectExpr(
        "*", "IF(value IS NULL, 0, n_rows) AS weight"
    )
    blocks = BlockPartitioner.plan(counts, by, "value")
    totals = {"n_values": "weight", "total": "weight * double(value)"}
    return blocks.with_running_sums(blocks.assign(counts), totals, n_through="weight")


def _interpolated_quantile_exprs(probabilities: Mapping[str, float]) -> dict[str, str]:
    """Build aggregates over ``_rank_values`` that interpolate the value at 0-based position ``p * (n - 1)``."""
    agg_exprs = {}
    for name, p in probabilities.items():
        position = f"({literal(float(p))} * (n_values - 1))"
        lower, upper = (
            f"double(min(IF(n_through > {func}({position}), value, NULL)))"
            for func in ("floor", "ceil")
        )
        agg_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )
    return agg_exprs
