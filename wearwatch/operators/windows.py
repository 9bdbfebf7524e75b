"""Trailing windows over each unit's readings. Windows are row-based, so gaps between cycles are ignored.

All window operators expect the output of ``UnitSeries.in_blocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.rules import is_healthy
from wearwatch.functions.values import all_finite, finite_or_null, alias_expressions
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.operators.features import Scaler


def compute_rolling_means(
    df: DataFrame, partitioner: BlockPartitioner, specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add trailing means, specified as ``{name: (column, window)}``. Incomplete windows yield null."""
    return (
        with_rolling_means(df, partitioner, specs)
        .filter("NOT is_context")
        .drop("is_context")
    )


def with_rolling_means(
    df: DataFrame, partitioner: BlockPartitioner, specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Like ``compute_rolling_means``, but keep the context rows for subsequent window operations."""
    # Replace missing values with NaN, which propagates through the sum and avoids a count over each window frame.
    nan_fill_exprs = {
        f"{column}_or_nan": f"coalesce({finite_or_null(column)}, double('nan'))"
        for column, _ in specs.values()
    }
    mean_exprs = {
        name: f"IF(position >= {window}, nanvl(sum({column}_or_nan) {partitioner.over_last(window)} / {window}, NULL), NULL)"
        for name, (column, window) in specs.items()
    }
    return df.selectExpr("*", *alias_expressions(nan_fill_exprs)).selectExpr(
        *df.columns, *alias_expressions(mean_exprs)
    )


def build_sliding_windows(
    df: DataFrame, partitioner: BlockPartitioner, scaler: Scaler, size: int
) -> DataFrame:
    """Build a ``sequence`` of feature vectors for each window of ``size`` readings, keyed by its last cycle.

    Windows are built after the shuffle, so each reading is shuffled once rather than ``size`` times.
    """
    frame = partitioner.over_last(size)
    features_df = df.selectExpr(
        "*",
        f"{scaler.features()} AS features",
        f"{all_finite(scaler.sensors)} AS is_whole",
    )
    windows_df = features_df.selectExpr(
        *partitioner.keys,
        "cycles",
        f"lag(cycles, {size - 1}) {partitioner.over()} AS first_cycle",
        "rul",
        f"collect_list(features) {frame} AS sequence",
        f"min(is_whole) {frame} AS is_complete",
        f"position >= {size} AND NOT is_context AS ends_window",
    )
    return windows_df.filter("ends_window").drop("ends_window")


def build_healthy_windows(
    df: DataFrame,
    partitioner: BlockPartitioner,
    scaler: Scaler,
    size: int,
    healthy_fraction: float,
) -> DataFrame:
    """Build the windows that fall entirely within a unit's healthy period and have no missing features."""
    windows_df = build_sliding_windows(
        df.filter(is_healthy(healthy_fraction)), partitioner, scaler, size
    )
    return windows_df.filter("is_complete").select(
        *partitioner.keys, "cycles", "sequence"
    )


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert double columns to a ``[row, column]`` matrix, with nulls as NaN."""
    values = np.empty((len(columns), rows.num_rows))
    for target, name in zip(values, columns):
        target[:] = rows[name].to_numpy(zero_copy_only=False)
    return values.T


def complete_window_mask(
    values: np.ndarray, rows: pa.Table, end_indices: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the ``end_indices`` that end a full window of ``size`` readings with no missing values."""
    missing_cumsum = np.concatenate([[0], np.cumsum(~np.isfinite(values).all(axis=1))])
    is_full = rows["position"].to_numpy()[end_indices] >= size
    return is_full & (
        missing_cumsum[end_indices + 1]
        == missing_cumsum[np.maximum(end_indices + 1 - size, 0)]
    )


def map_windows(
    df: DataFrame,
    partitioner: BlockPartitioner,
    size: int,
    columns: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    condition: str = "true",
) -> DataFrame:
    """Apply a NumPy function to sliding windows without materialising them as rows.

    Spark partitions and sorts the readings, then streams them in batches. ``func`` receives a batch
    (``position`` and ``columns``) with the previous ``size - 1`` rows prepended, and the indices of
    the new rows that match ``condition``. Memory use stays at one batch regardless of block size.
    """
    partitioner.require_context(size)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_batches: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*lookback_batches, batch])
            selected_indices = np.flatnonzero(
                batch["is_wanted"].to_numpy(zero_copy_only=False)
            )
            if selected_indices.size:
                yield from func(
                    rows, selected_indices + rows.num_rows - batch.num_rows
                ).to_batches()
            lookback_batches = rows.slice(max(0, rows.num_rows - size + 1)).to_batches()

    sorted_df = partitioner.distribute(df).sortWithinPartitions(
        *partitioner.partition, partitioner.order
    )
    input_df = sorted_df.selectExpr(
        "position", f"({condition}) AND NOT is_context AS is_wanted", *columns
    )
    return input_df.mapInArrow(process_batches, schema)
