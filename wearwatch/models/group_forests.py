"""Train and apply a separate isolation forest for each group of ``GroupedReadings``."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.values import all_finite, comma_separated
from wearwatch.models.forest import Forest, Tree
from wearwatch.models.forest_growth import (
    GROWN_TREE_SCHEMA,
    assign_samples_to_trees,
    sampling_key,
    build_tree_record,
    is_in_pool,
    standardise_pool_features,
    pool_size,
)
from wearwatch.operators.features import Scaler
from wearwatch.operators.groups import GroupedReadings
from wearwatch.parameters import ForestParams
from wearwatch.schema import (
    READING_KEYS,
    SENSORS,
    UNIT_KEYS,
    sensor_name,
    sensor_number,
)
from wearwatch.session import FULL_TASK_ROWS, task_count
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import arrow_schema, columns_ddl


def fit_group_forests(
    groups: GroupedReadings, scalers: DataFrame, params: ForestParams
) -> DataFrame:
    """Fit a forest for each group that has a complete reading. The trees are identical to fitting the group alone."""
    sensor_checks = (
        f"({all_finite([name])} OR NOT array_contains(sensor_nos, {sensor_number(name)}))"
        for name in SENSORS
    )
    is_complete = " AND ".join(sensor_checks)

    def select_candidates(group_scalers: DataFrame) -> DataFrame:
        return (
            groups.join(group_scalers)
            .filter(is_complete)
            .selectExpr("*", f"{sampling_key(UNIT_KEYS, params.seed)} AS draw")
        )

    counts = aggregate(select_candidates(scalers), groups.by, n_candidates="count(*)")
    scalers_with_counts = materialize(scalers.join(counts, groups.by))
    pools = select_candidates(scalers_with_counts).filter(
        is_in_pool("n_candidates", params)
    )
    inputs_expr = f"filter(array({comma_separated(SENSORS)}), (value, place) -> array_contains(sensor_nos, place + 1)) AS inputs"
    return grow_forests(
        pools.selectExpr(*groups.by, "draw", inputs_expr),
        scalers_with_counts,
        groups.by,
        params,
    )


def grow_forests(
    pools: DataFrame,
    scalers: DataFrame,
    group_cols: Sequence[str],
    params: ForestParams,
) -> DataFrame:
    """Fit a forest for each group from its bounded pool of ``draw`` and ``inputs`` and its row in ``scalers``.

    A small group's readings are reused by many trees. To bound memory per task, only their sampling keys are
    assigned to trees, and the task count scales with the number of groups rather than the number of readings.
    """
    ddl = comma_separated([*columns_ddl(pools, group_cols), GROWN_TREE_SCHEMA])
    schema = arrow_schema(ddl)

    def fit_trees(pool: pa.Table, assignments: pa.Table) -> pa.Table:
        records = assignments.to_pylist()
        pool = pool.sort_by("draw")
        scaler = Scaler.from_record(records[0])
        sampling_keys = pool["draw"].to_numpy()
        features = standardise_pool_features(pool, scaler)
        trees = [
            record
            | build_tree_record(
                record["tree_id"],
                features[np.searchsorted(sampling_keys, record["draws"])],
                scaler,
                params.seed,
            )
            for record in records
        ]
        return pa.Table.from_pylist(trees, schema)

    n_rows, pools = scalers.count() * pool_size(params), materialize(pools)
    n_tasks = max(
        task_count(pools.sparkSession, n_rows), math.ceil(n_rows / FULL_TASK_ROWS)
    )
    samples = assign_samples_to_trees(
        pools.select(*group_cols, "draw").repartition(n_tasks, *group_cols),
        group_cols,
        params,
    )
    assignments = materialize(
        aggregate(samples, [*group_cols, "tree_id"], draws="collect_list(draw)")
    ).join(scalers, list(group_cols))
    grouped_pools, grouped_assignments = (
        df.toDF(*df.columns).repartition(n_tasks, *group_cols).groupBy(*group_cols)
        for df in (pools, assignments)
    )
    return grouped_pools.cogroup(grouped_assignments).applyInArrow(fit_trees, ddl)


def score_group_forests(
    groups: GroupedReadings, scalers: DataFrame, trees: DataFrame
) -> DataFrame:
    """Return each reading's ``raw_score`` from its group's forest, or null if the group has no forest."""
    models = build_scoring_models(trees, scalers, groups.by)
    return groups.apply(
        models, score_block, "unit_id bigint, cycles bigint, raw_score double"
    ).drop("block")


def build_scoring_models(
    trees: DataFrame, scalers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's trees with the sensors that a reading must have to be scored."""
    return trees.select(*group_cols, *Tree._fields).join(
        scalers.select(*group_cols, "sensor_nos"), list(group_cols)
    )


def score_block(rows: pa.Table, model: pa.Table) -> pa.Table:
    """Return the readings' keys and raw scores, given their group's ``build_scoring_models`` rows. Runs on executors."""
    forest = Forest.from_arrow(
        model, model["sensor_nos"][0].as_py() if model.num_rows else ()
    )
    inputs = [rows[sensor_name(sensor_no)] for sensor_no in forest.sensors]
    (path_lengths,) = forest.mean_paths(inputs, rows.num_rows, [len(forest.trees)])
    return rows.select(READING_KEYS).append_column(
        "raw_score", forest.raw_scores(path_lengths)
    )
