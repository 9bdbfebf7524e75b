"""The autoencoder's training windows, packed and split into shards of bounded size.

Consecutive windows overlap in all but one reading, so they are stored as *runs*: contiguous readings
from which the windows can be rebuilt. This takes about a tenth of the space of storing each window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from wearwatch.functions.rules import is_healthy
from wearwatch.functions.values import comma_separated
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.operators.features import Scaler
from wearwatch.operators.series import UnitSeries
from wearwatch.operators.windows import complete_window_mask, map_windows, to_matrix
from wearwatch.parameters import AutoencoderParams
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import columns_ddl

RUN_SCHEMA = "run_key bigint, first_end bigint, n_windows bigint, cells binary"
# A run holds the windows of one unit that end in the same bucket of this many cycles.
CYCLES_PER_RUN = 32
# Maximum number of vectors summed at one node of the tree reduction.
FAN_IN = 64
# Maximum number of shards a task trains at once. With more, the buffers would not fit in the CPU cache.
CREW_SHARDS = 11
# The number of shard groups grows in multiples of this value, which is divisible by many common core counts.
LOT_STEP = 48


def run_key(keys: Sequence[str], seed: int) -> str:
    """Return SQL for the hash that groups windows into runs and assigns the runs to shards."""
    return f"xxhash64({seed}L, {comma_separated(keys)}, cycles DIV {CYCLES_PER_RUN})"


def shard_count_sql(n_windows: str, params: AutoencoderParams) -> str:
    """Return SQL for the shard count. It is derived from the data size, so results do not depend on the cluster."""
    return f"int(greatest(1, ceil({n_windows} / {params.shard_windows})))"


def shard_group_count(n_shards: int) -> int:
    """Return the number of shard groups, whose vectors are pre-aggregated in-task. Independent of the cluster."""
    return min(n_shards, LOT_STEP * math.ceil(n_shards / (LOT_STEP * CREW_SHARDS)))


def partition_count(n_shards: int, n_cores: int) -> int:
    """Return the smallest partition count that is a multiple of ``n_cores`` and respects ``CREW_SHARDS``.

    Shard groups are never split, so their number caps the count. Results do not depend on the partition count.
    """
    n_groups = shard_group_count(n_shards)
    shards_per_group, n_larger_groups = divmod(n_shards, n_groups)
    for n_partitions in range(n_cores, n_groups, n_cores):
        # Groups are assigned round-robin, those with an extra shard first, so the first partition is the largest.
        if (
            shards_per_group * math.ceil(n_groups / n_partitions)
            + math.ceil(n_larger_groups / n_partitions)
            <= CREW_SHARDS
        ):
            return n_partitions
    return n_groups


def pack_runs(
    rows: pa.Table, end_indices: np.ndarray, scaler: Scaler, size: int, precision: type
) -> pa.Table:
    """Pack the complete windows that end at ``end_indices`` into rows of ``RUN_SCHEMA``. Runs on executors."""
    values = scaler.apply(to_matrix(rows, scaler.sensors))
    end_indices = end_indices[complete_window_mask(values, rows, end_indices, size)]
    run_keys = rows["run_key"].to_numpy()[end_indices]
    run_starts = np.flatnonzero(
        (np.diff(end_indices, prepend=-2) != 1) | (run_keys != np.roll(run_keys, 1))
    )
    first_ends = end_indices[run_starts]
    lengths = np.diff(run_starts, append=len(end_indices))
    values = values.astype(precision, "C")
    buffers = [
        values[end - size + 1 : end + length].tobytes()
        for end, length in zip(first_ends, lengths)
    ]
    columns = [
        run_keys[run_starts],
        rows["cycles"].take(first_ends),
        lengths,
        pa.array(buffers, pa.binary()),
    ]
    return pa.table(columns, ["run_key", "first_end", "n_windows", "cells"])


class Shard:
    """Executor-side view of the windows in a set of runs, ordered deterministically regardless of input order."""

    def __init__(self, runs: pa.Table, n_features: int, size: int, precision: type):
        runs = runs.sort_by([("run_key", "ascending"), ("first_end", "ascending")])
        lengths = runs["n_windows"].to_numpy()
        self.values = np.frombuffer(
            b"".join(runs["cells"].to_pylist()), precision
        ).reshape(-1, n_features)
        self.starts = np.arange(lengths.sum()) + np.repeat(
            np.arange(len(lengths)) * (size - 1), lengths
        )
        self.offsets = np.arange(size)[:, None]

    def __len__(self) -> int:
        return len(self.starts)

    def batches(
        self, batch_size: int, rng: np.random.Generator | None = None
    ) -> Iterator[np.ndarray]:
        """Yield all windows as ``[step, feature, window]`` batches, shuffled if ``rng`` is given."""
        starts = rng.permutation(self.starts) if rng else self.starts
        for batch_start in range(0, len(starts), batch_size):
            windows = self.values.take(
                starts[batch_start : batch_start + batch_size] + self.offsets, axis=0
            )
            yield np.ascontiguousarray(windows.swapaxes(1, 2))


@dataclass(frozen=True)
class TrainingSet:
    """Cached, sharded runs, partitioned by the ``crew`` column. ``fingerprint`` identifies the set of windows."""

    runs: DataFrame
    scaler: Scaler
    window_size: int
    precision: type
    n_windows: int
    n_shards: int
    fingerprint: int

    def sum_over_shards(
        self, compute_vectors: Callable[[list[int], list[Shard]], Iterable[np.ndarray]]
    ) -> np.ndarray:
        """Call ``compute_vectors(shard_ids, shards)`` on each partition and sum the resulting per-shard vectors."""
        shard_args = (len(self.scaler.sensors), self.window_size, self.precision)
        n_groups = shard_group_count(self.n_shards)

        def aggregate_partition(runs: pa.Table) -> pa.Table:
            run_shard_ids = runs["shard"].to_numpy()
            shard_ids = np.unique(run_shard_ids)
            shards = [
                Shard(runs.filter(run_shard_ids == shard_id), *shard_args)
                for shard_id in shard_ids
            ]
            totals = {}
            for group_id, vector in zip(
                shard_ids % n_groups, compute_vectors(shard_ids.tolist(), shards)
            ):
                totals[group_id] = totals.get(group_id, 0) + vector
            return pa.table(
                {
                    "shard": list(totals),
                    "vector": [total.tobytes() for total in totals.values()],
                }
            )

        partial_sums = self.runs.groupBy("crew").applyInArrow(
            aggregate_partition, "shard int, vector binary"
        )
        return sum_vectors(reduce_vectors(partial_sums, n_groups).toArrow())


def cache_healthy_training_set(
    series: UnitSeries,
    scaler: Scaler,
    params: AutoencoderParams,
    precision: type = np.float32,
    n_trainings: int = 1,
) -> AbstractContextManager[TrainingSet]:
    """Apply ``cache_training_set`` to every complete window in each unit's healthy period.

    When the healthy filter can be pushed down to the scan, only the healthy readings are shuffled.
    """
    inputs = series.select(*scaler.sensors)
    healthy = inputs.healthy_start(params.healthy_fraction)
    ordered = (
        healthy.in_blocks()
        if healthy
        else inputs.in_blocks().filter(is_healthy(params.healthy_fraction))
    )
    return cache_training_set(
        ordered, series.blocks, scaler, params, precision, n_trainings=n_trainings
    )


@contextmanager
def cache_training_set(
    ordered: DataFrame,
    blocks: BlockPartitioner,
    scaler: Scaler,
    params: AutoencoderParams,
    precision: type = np.float32,
    where: str = "true",
    n_trainings: int = 1,
) -> Iterator[TrainingSet]:
    """Cache the complete windows that end at rows matching ``where`` for the duration of the ``with`` block.

    If an executor is lost, its shards are recomputed from a materialized table. When ``n_trainings`` jobs use the
    set concurrently, they share the cores, so each gets fewer, larger partitions, which take less time per window.

    Spark's locality wait leaves a free core idle for seconds rather than run a task away from its cached data. So
    when partitions outnumber cores, each is replicated to disk on three executors and runs on the first one free.
    """
    size = params.window_size
    columns = [
        "cycles",
        f"{run_key(blocks.keys, params.seed)} AS run_key",
        *scaler.sensors,
    ]

    def pack_windows(rows: pa.Table, end_indices: np.ndarray) -> pa.Table:
        return pack_runs(rows, end_indices, scaler, size, precision)

    predicate = where if scaler.sensors else "false"
    runs = materialize(
        map_windows(ordered, blocks, size, columns, pack_windows, RUN_SCHEMA, predicate)
    )
    agg_exprs = [
        "sum(n_windows)",
        "sum(n_windows * pmod(run_key, 1000003))",
        shard_count_sql("sum(n_windows)", params),
    ]
    n_windows, fingerprint, n_shards = (
        total or 0 for total in runs.selectExpr(*agg_exprs).first()
    )
    n_cores = runs.sparkSession.sparkContext.defaultParallelism
    n_partitions = partition_count(n_shards, math.ceil(n_cores / n_trainings))
    sharded = runs.selectExpr("*", f"int(pmod(run_key, {n_shards})) AS shard")
    with_partition_id = sharded.selectExpr(
        "*", f"shard % {shard_group_count(n_shards)} % {n_partitions} AS crew"
    )
    storage_level = (
        StorageLevel.DISK_ONLY_3
        if n_partitions > n_cores
        else StorageLevel.MEMORY_AND_DISK_DESER
    )
    cached = with_partition_id.repartitionById(n_partitions, "crew").persist(
        storage_level
    )
    try:
        yield TrainingSet(
            cached, scaler, size, precision, n_windows, n_shards, fingerprint
        )
    finally:
        cached.unpersist()


def sum_vectors(parts: pa.Table) -> np.ndarray:
    """Sum a small number of float64 vectors, in shard order so that the result is deterministic."""
    return sum(
        np.frombuffer(vector.as_buffer()) for vector in parts.sort_by("shard")["vector"]
    )


def reduce_vectors(
    parts: DataFrame, n_shards: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sum each group's per-shard vectors by tree reduction until at most ``FAN_IN`` remain."""
    keys = [*by, "shard"]

    def sum_group(group: pa.Table) -> pa.Table:
        key_row = group.select([*by, "parent"]).slice(0, 1).rename_columns(keys)
        return key_row.append_column("vector", pa.array([sum_vectors(group).tobytes()]))

    while n_shards > FAN_IN:
        grouped = parts.selectExpr("*", f"int(shard DIV {FAN_IN}) AS parent").groupBy(
            *by, "parent"
        )
        parts = grouped.applyInArrow(
            sum_group, comma_separated(columns_ddl(parts, [*keys, "vector"]))
        )
        n_shards = math.ceil(n_shards / FAN_IN)
    return parts
