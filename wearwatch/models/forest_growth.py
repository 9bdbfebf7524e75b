"""Isolation forest training: Spark samples the rows for each tree, and tasks build the trees in parallel.

All randomness is derived from a hash of the seed and a key, so a forest does not depend on row
order, partitioning or retries, and a forest is a prefix of any larger one with the same parameters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.values import (
    all_finite,
    double_array,
    comma_separated,
    literal,
)
from wearwatch.operators.features import Scaler
from wearwatch.operators.series import UnitSeries
from wearwatch.parameters import ForestParams
from wearwatch.schema import TREE_SCHEMA, sensor_number
from wearwatch.session import task_count
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import arrow_schema

# Extends the columns used to score raw values with each node's heap index and standardised threshold.
GROWN_TREE_SCHEMA = f"{TREE_SCHEMA}, node_id array<bigint>, threshold array<double>"


def sampling_key(keys: Sequence[str], seed: int) -> str:
    """Return SQL for a reading's pseudo-random sort key. Duplicate readings get the same key."""
    return f"shiftrightunsigned(xxhash64({seed}L, {comma_separated(keys)}, cycles), 1)"


def pool_size(params: ForestParams) -> int:
    """Return the row count needed to give each tree a disjoint sample, with a wide margin for sampling variance."""
    return round(1.25 * params.n_estimators * params.max_samples) + 1000


def is_in_pool(n_candidates: str, params: ForestParams) -> str:
    """Return a SQL predicate that keeps roughly the first ``pool_size`` of ``n_candidates`` rows by sampling key.

    The count may be approximate, since the trees use the same leading rows of any sufficiently large pool.
    """
    return f"draw / {literal(2.0**63)} * {n_candidates} <= {pool_size(params)}"


def select_pool_candidates(
    rows: DataFrame, keys: Sequence[str], scaler: Scaler, seed: int, where: str = "true"
) -> DataFrame:
    """Select the sampling key (``draw``) and raw ``inputs`` of rows that have every feature and satisfy ``where``."""
    candidates = rows.selectExpr("*", f"{sampling_key(keys, seed)} AS draw").filter(
        f"{where} AND {all_finite(scaler.sensors)}"
    )
    return candidates.selectExpr("draw", f"{double_array(scaler.sensors)} AS inputs")


def sample_pool(series: UnitSeries, scaler: Scaler, params: ForestParams) -> DataFrame:
    """Sample uniformly from ``select_pool_candidates``, normally in one scan and without shuffling the readings.

    If duplicates and incomplete readings leave the sample too small, resample at a higher rate.
    """
    select_candidates = partial(
        select_pool_candidates, series.rows, series.keys, scaler, params.seed
    )
    n_candidates = (
        series.rows.count() if series.blocks.n_rows is None else series.blocks.n_rows
    )
    while n_candidates > pool_size(params):
        pool = materialize(select_candidates(is_in_pool(f"{n_candidates}L", params)))
        if (
            pool.select("draw").distinct().count()
            >= params.n_estimators * params.max_samples
        ):
            return pool
        n_candidates //= 4
    return select_candidates()


def grow_forest(pool: DataFrame, scaler: Scaler, params: ForestParams) -> DataFrame:
    """Fit a forest on the standardised readings from ``sample_pool`` and return one row per tree."""
    samples = assign_samples_to_trees(
        pool.selectExpr("draw", "inputs", "draw >= 0 AS everything"),
        ["everything"],
        params,
    )
    schema = arrow_schema(GROWN_TREE_SCHEMA)

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree = build_tree_record(
            sample["tree_id"][0].as_py(),
            standardise_pool_features(sample, scaler),
            scaler,
            params.seed,
        )
        return pa.Table.from_pylist([tree], schema)

    partitioned = samples.repartition(
        task_count(pool.sparkSession, pool_size(params), 1), "tree_id"
    )
    return partitioned.groupBy("tree_id").applyInArrow(fit_tree, GROWN_TREE_SCHEMA)


def standardise_pool_features(pool: pa.Table, scaler: Scaler) -> np.ndarray:
    """Convert the pool's ``inputs`` to a standardised ``[reading, sensor]`` matrix. Runs on executors."""
    inputs = pool["inputs"].combine_chunks().flatten().to_numpy()
    return scaler.apply(inputs.reshape(pool.num_rows, len(scaler.sensors)))


def build_tree_record(
    tree_id: int, features: np.ndarray, scaler: Scaler, seed: int
) -> dict:
    """Fit one tree and return its ``GROWN_TREE_SCHEMA`` record, independent of row order. Runs on executors."""
    nodes = _grow_tree(features, scaler, np.random.default_rng([seed, tree_id]))
    return {"tree_id": tree_id} | {
        name: [node[name] for node in nodes] for name in nodes[0]
    }


def explode_tree_nodes(trees: DataFrame) -> DataFrame:
    """Explode fitted trees into one row per node. The root is node 1, and node k has children 2k and 2k + 1."""
    nodes = trees.selectExpr(
        "tree_id", "inline(arrays_zip(node_id, split_sensor, threshold, n_samples))"
    )
    return nodes.selectExpr(
        "tree_id",
        "node_id",
        "length(bin(node_id)) - 1 AS depth",
        "IF(threshold IS NULL, NULL, concat('sensor_', split_sensor)) AS sensor",
        "threshold",
        "bigint(n_samples) AS n_samples",
    )


def assign_samples_to_trees(
    pools: DataFrame, group_cols: Sequence[str], params: ForestParams
) -> DataFrame:
    """Deduplicate each pool and split it into per-tree samples, reusing it in a new random order when exhausted."""
    deduplicated = pools.dropDuplicates([*group_cols, "draw"]).selectExpr(
        "*", f"count(*) OVER (PARTITION BY {comma_separated(group_cols)}) AS n_cards"
    )
    with_sizes = deduplicated.selectExpr(
        "*",
        f"least({params.max_samples}, n_cards) AS hand",
        "n_cards DIV hand AS n_hands",
    )
    replicated = with_sizes.selectExpr(
        "*", f"explode(sequence(0L, {params.n_estimators - 1} DIV n_hands)) AS deal"
    )
    window_spec = f"PARTITION BY {comma_separated(group_cols)}, deal ORDER BY IF(deal = 0, draw, xxhash64(draw, deal))"
    assigned = replicated.selectExpr(
        "*", f"(row_number() OVER ({window_spec}) - 1) DIV hand AS hand_no"
    )
    samples = assigned.filter("hand_no < n_hands").selectExpr(
        *pools.columns, "deal * n_hands + hand_no AS tree_id"
    )
    return samples.filter(f"tree_id < {params.n_estimators}")


def _grow_tree(
    features: np.ndarray, scaler: Scaler, rng: np.random.Generator
) -> list[dict]:
    """Split a sample randomly, breadth-first, until rows are isolated or the depth of a balanced tree is reached."""
    max_internal_id = 2 ** math.ceil(math.log2(max(len(features), 2))) - 1
    leaf_defaults = {
        "split_sensor": 0,
        "split_value": 0.0,
        "threshold": None,
        "left_node": -1,
        "right_node": -1,
    }
    queue, nodes = [(1, features)], []
    for node_id, rows in queue:
        node = leaf_defaults | {"node_id": node_id, "n_samples": len(rows)}
        nodes.append(node)
        if node_id > max_internal_id or len(rows) == 1:
            continue
        lows, highs = rows.min(axis=0), rows.max(axis=0)
        (splittable_features,) = (lows < highs).nonzero()
        if splittable_features.size:
            feature_fraction, split_fraction = rng.random(2)
            feature = splittable_features[
                int(feature_fraction * splittable_features.size)
            ]
            low, high = lows[feature], highs[feature]
            threshold = min(
                low + split_fraction * (high - low), math.nextafter(high, low)
            )
            node.update(
                split_sensor=sensor_number(scaler.sensors[feature]),
                split_value=threshold * scaler.scales[feature] + scaler.means[feature],
                threshold=threshold,
                left_node=len(queue),
                right_node=len(queue) + 1,
            )
            left_mask = rows[:, feature] <= threshold
            queue += [
                (2 * node_id, rows[left_mask]),
                (2 * node_id + 1, rows[~left_mask]),
            ]
    return nodes
