"""Train and apply a separate autoencoder for each group of ``GroupedReadings``.

Uses the same algorithm as ``training``, but stores the state in a DataFrame with one row per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.rules import is_healthy
from wearwatch.functions.values import comma_separated
from wearwatch.models.autoencoder import Autoencoder
from wearwatch.models.training import (
    ShardEpochTask,
    TrainingState,
    compute_epoch_updates,
)
from wearwatch.models.training_set import (
    CREW_SHARDS,
    FAN_IN,
    RUN_SCHEMA,
    Shard,
    sum_vectors,
    pack_runs,
    reduce_vectors,
    run_key,
    shard_count_sql,
)
from wearwatch.operators.features import Scaler
from wearwatch.operators.groups import GroupedReadings
from wearwatch.parameters import AutoencoderParams
from wearwatch.schema import READING_KEYS, TENSOR_SCHEMA, UNIT_KEYS
from wearwatch.session import task_count
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import arrow_schema, columns_ddl

STATE_SCHEMA = (
    "n_features int, n_shards int, epochs_run int, is_finished boolean, state binary"
)
# Approximate number of groups that one task sorts when bucketing groups by size.
MAX_COLLECTED_GROUPS = 10_000


def fit_group_autoencoders(
    groups: GroupedReadings, scalers: DataFrame, params: AutoencoderParams
) -> DataFrame:
    """Fit each trainable group and return a row with its scaler, ``n_train_windows``, ``epochs_run`` and final ``state``.

    The readings must have the ``position`` and ``max_cycle`` columns from ``UnitSeries.with_remaining_life``.
    """
    group_cols = groups.by

    def pack_block(rows: pa.Table, scaler_rows: pa.Table) -> pa.Table:
        scaler = Scaler.from_record(scaler_rows.to_pylist()[0]).repeatable()
        train_mask = ~rows["is_context"].to_numpy() & bool(scaler.sensors)
        return pack_runs(
            rows, np.flatnonzero(train_mask), scaler, params.window_size, np.float32
        )

    healthy = groups.rows.filter(is_healthy(params.healthy_fraction))
    keyed = healthy.selectExpr("*", f"{run_key(UNIT_KEYS, params.seed)} AS run_key")
    runs = materialize(
        GroupedReadings(keyed, groups.blocks).apply(scalers, pack_block, RUN_SCHEMA)
    )
    group_sizes = aggregate(runs, group_cols, n_train_windows="sum(n_windows)").join(
        scalers, group_cols
    )
    n_shards = shard_count_sql("n_train_windows", params)
    layout = group_sizes.selectExpr(
        *group_cols, "size(sensor_nos) AS n_features", f"{n_shards} AS n_shards"
    )
    shards = groups.blocks.join(runs, layout).selectExpr(
        "*", "int(pmod(run_key, n_shards)) AS shard"
    )
    # Use several tasks per core so that two long-running fits rarely land in the same task.
    n_tasks = 4 * task_count(runs.sparkSession, groups.blocks.n_rows)
    finished_states = [
        _train_within_tasks(shards.filter("n_shards = 1"), group_cols, params),
        *_train_across_tasks(
            shards.filter("n_shards > 1"),
            layout.filter("n_shards > 1"),
            group_cols,
            n_tasks,
            params,
        ),
    ]
    states = reduce(
        DataFrame.unionByName,
        (df.select(*group_cols, "epochs_run", "state") for df in finished_states),
    )
    return materialize(group_sizes.join(states, group_cols))


def score_group_autoencoders(
    groups: GroupedReadings, models: DataFrame, params: AutoencoderParams
) -> DataFrame:
    """Return each window's ``rul`` and ``reconstruction_error``. The error is null if its group has no model."""

    def score_windows(rows: pa.Table, model: pa.Table) -> pa.Table:
        window_ends = np.flatnonzero(
            (rows["position"].to_numpy() >= params.window_size)
            & ~rows["is_context"].to_numpy()
        )
        errors = pa.nulls(len(window_ends), pa.float64())
        if model.num_rows:
            errors = _autoencoder(model.to_pylist()[0], params).errors(
                rows, window_ends
            )
        return (
            rows.select([*READING_KEYS, "rul"])
            .take(window_ends)
            .append_column("reconstruction_error", errors)
        )

    return groups.apply(
        models,
        score_windows,
        "unit_id bigint, cycles bigint, rul bigint, reconstruction_error double",
    )


def export_group_tensors(
    models: DataFrame, group_cols: Sequence[str], params: AutoencoderParams
) -> DataFrame:
    """Convert the models from ``fit_group_autoencoders`` to one tensor table per group."""
    ddl = comma_separated([*columns_ddl(models, group_cols), TENSOR_SCHEMA])
    schema = arrow_schema(ddl)

    def unpack_tensors(batches):
        for record in (record for batch in batches for record in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [record | row for row in _autoencoder(record, params).records()], schema
            )

    return models.mapInArrow(unpack_tensors, ddl)


def _autoencoder(record: dict, params: AutoencoderParams) -> Autoencoder:
    weights = TrainingState.from_bytes(record["state"]).weights
    return Autoencoder(
        Scaler.from_record(record).repeatable(),
        params.hidden_size,
        weights,
        params.window_size,
    )


def _state_ddl(rows: DataFrame, group_cols: Sequence[str]) -> str:
    return comma_separated([*columns_ddl(rows, group_cols), STATE_SCHEMA])


def _load_state(record: dict, params: AutoencoderParams) -> TrainingState:
    state_bytes = record.get("state")
    return (
        TrainingState.from_bytes(state_bytes)
        if state_bytes
        else TrainingState.initial(record["n_features"], params)
    )


def _serialize_state(
    record: dict, state: TrainingState, params: AutoencoderParams, schema: pa.Schema
) -> pa.Table:
    progress = {
        "epochs_run": len(state.losses),
        "is_finished": state.is_finished(params),
        "state": state.to_bytes(),
    }
    return pa.Table.from_pylist([record | progress], schema)


def _repartition_round_robin(
    rows: DataFrame, group_cols: Sequence[str], n_tasks: int
) -> DataFrame:
    """Assign a group's shards to consecutive partitions, avoiding the collisions of hash partitioning."""
    partition_expr = f"int(pmod(pmod(hash({comma_separated(group_cols)}), {n_tasks}) + shard, {n_tasks})) AS task"
    return rows.selectExpr("*", partition_expr).repartitionById(n_tasks, "task")


def bucket_groups_by_size(
    group_sizes: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Bucket groups with similar ``n_features`` and ``n_windows``, largest first.

    Returns each group's bucket ID (``crew``) and the bucket count. Similar groups can train in lockstep
    to the end of an epoch. The bucket size increases only while there are still two buckets per core.
    """
    n_groups = group_sizes.count()
    n_cores = group_sizes.sparkSession.sparkContext.defaultParallelism
    bucket_size = min(CREW_SHARDS, max(1, n_groups // (2 * n_cores)))
    n_partitions = n_groups // MAX_COLLECTED_GROUPS + 1
    partition_expr = f"pmod(hash({comma_separated(group_cols)}), {n_partitions})"
    rank_expr = f"row_number() OVER (PARTITION BY {partition_expr} ORDER BY n_features, n_windows DESC, {comma_separated(group_cols)}) - 1"
    buckets = group_sizes.selectExpr(
        *group_cols,
        f"int(({rank_expr}) DIV {bucket_size} * {n_partitions} + {partition_expr}) AS crew",
    )
    return buckets, max(1, math.ceil(n_groups / bucket_size))


def _train_within_tasks(
    shards: DataFrame, group_cols: Sequence[str], params: AutoencoderParams
) -> DataFrame:
    """Run all epochs of each single-shard group in one task. No averaging is needed, so the result is the same."""
    ddl = _state_ddl(shards, group_cols)
    schema = arrow_schema(ddl)

    def train_bucket(runs: pa.Table) -> pa.Table:
        indexed = runs.select(list(group_cols)).append_column(
            "run", pa.array(np.arange(runs.num_rows))
        )
        groups = indexed.group_by(list(group_cols), use_threads=False).aggregate(
            [("run", "list")]
        )
        group_tables = [
            runs.take(run_indices.values) for run_indices in groups["run_list"]
        ]
        records = [table.slice(0, 1).to_pylist()[0] for table in group_tables]
        group_shards = [
            Shard(table, table["n_features"][0].as_py(), params.window_size, np.float32)
            for table in group_tables
        ]
        states = [_load_state(record, params) for record in records]
        while active_indices := [
            i for i, state in enumerate(states) if not state.is_finished(params)
        ]:
            updates = compute_epoch_updates(
                [ShardEpochTask(states[i], 0, group_shards[i]) for i in active_indices],
                params,
            )
            for i, update in zip(active_indices, updates):
                states[i] = states[i].advance(update)
        return pa.concat_tables(
            _serialize_state(record, state, params, schema)
            for record, state in zip(records, states)
        )

    group_sizes = materialize(
        aggregate(shards, [*group_cols, "n_features"], n_windows="sum(n_windows)")
    )
    buckets, n_buckets = bucket_groups_by_size(group_sizes, group_cols)
    return (
        shards.join(buckets, list(group_cols))
        .repartitionById(n_buckets, "crew")
        .groupBy("crew")
        .applyInArrow(train_bucket, ddl)
    )


def _train_across_tasks(
    shards: DataFrame,
    layout: DataFrame,
    group_cols: Sequence[str],
    n_tasks: int,
    params: AutoencoderParams,
) -> list[DataFrame]:
    """Train multi-shard groups in lockstep. Each epoch replicates a group's state to its shards and averages their updates."""
    (max_shards,) = layout.selectExpr("max(n_shards)").first()
    if not max_shards:
        return []
    shard_keys = [*group_cols, "shard"]
    ddl = _state_ddl(layout, group_cols)
    schema = arrow_schema(ddl)
    update_ddl = comma_separated([*columns_ddl(shards, shard_keys), "vector binary"])
    empty_update = arrow_schema(update_ddl).empty_table()

    def train_shard(runs: pa.Table, states: pa.Table) -> pa.Table:
        if not (runs.num_rows and states.num_rows):
            return empty_update
        (record,) = states.to_pylist()
        shard = Shard(runs, record["n_features"], params.window_size, np.float32)
        (update,) = _load_state(record, params).train_crew(
            [record["shard"]], [shard], params
        )
        return states.select(shard_keys).append_column(
            "vector", pa.array([update.tobytes()])
        )

    def apply_updates(updates: pa.Table, states: pa.Table) -> pa.Table:
        (record,) = states.to_pylist()
        return _serialize_state(
            record,
            _load_state(record, params).advance(sum_vectors(updates)),
            params,
            schema,
        )

    cached_shards = _repartition_round_robin(shards, group_cols, n_tasks).persist()
    active_states = materialize(layout)
    finished_states = []
    try:
        while not active_states.isEmpty():
            replicas = _repartition_round_robin(
                replicate_state_per_shard(active_states, group_cols, max_shards),
                group_cols,
                n_tasks,
            ).groupBy("task", *shard_keys)
            updates = (
                cached_shards.groupBy("task", *shard_keys)
                .cogroup(replicas)
                .applyInArrow(train_shard, update_ddl)
            )
            totals = reduce_vectors(updates, max_shards, group_cols).groupBy(
                *group_cols
            )
            states = materialize(
                totals.cogroup(
                    active_states.toDF(*active_states.columns).groupBy(*group_cols)
                ).applyInArrow(apply_updates, ddl)
            )
            active_states = states.filter("NOT is_finished")
            finished_states.append(states.filter("is_finished"))
    finally:
        cached_shards.unpersist()
    return finished_states


def replicate_state_per_shard(
    states: DataFrame, group_cols: Sequence[str], max_shards: int
) -> DataFrame:
    """Replicate each state with a tree fan-out, so that no task creates all the replicas for a very large group."""
    replicas = states.selectExpr("*", "0 AS shard")
    stride = 1
    while stride < max_shards:
        partitioned = (
            replicas.repartition(*group_cols, "shard") if stride > 1 else replicas
        )
        shard_ids_expr = (
            f"sequence(shard, least(n_shards, {stride * FAN_IN}) - 1, {stride})"
        )
        replicas = partitioned.selectExpr(
            *states.columns, f"explode({shard_ids_expr}) AS shard"
        )
        stride = stride * FAN_IN
    return replicas
