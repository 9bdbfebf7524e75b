"""Score readings with an isolation forest (Liu, Ting and Zhou, 2008).

Random splits isolate an anomalous reading in few steps. A reading's raw score is
``-2 ^ (-mean path length / expected path length)``: it lies between -1 and 0, and lower is more anomalous.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.series import UnitSeries, deduplicate
from wearwatch.schema import READING_KEYS, TREE_SCHEMA, sensor_name
from wearwatch.sources.tables import fan_out, read_table

EULER_GAMMA = 0.5772156649015329
# The forest is serialized with every scoring task, so its size is capped; the default has under 26,000 nodes.
MAX_TREES = 4_096
MAX_TREE_NODES = 4_096


def average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` rows."""
    if n_samples <= 2:
        return max(n_samples - 1.0, 0.0)
    return 2 * (math.log(n_samples - 1) + EULER_GAMMA) - 2 * (n_samples - 1) / n_samples


class Tree(NamedTuple):
    """One row of a tree table. Nodes are list indices, the root is 0, and a leaf's child indices are -1."""

    tree_id: int
    split_sensor: list[int]
    split_value: list[float]
    left_node: list[int]
    right_node: list[int]
    n_samples: list[int]

    def path_lengths(self, columns: Mapping[int, np.ndarray]) -> np.ndarray:
        """Return the path length of every row, given ``columns`` keyed by sensor number.

        Vectorized comparisons at every node, with leaf indices selected by byte arithmetic, are several
        times faster than traversing the tree row by row, because they avoid random memory access.
        """
        _, sensors, thresholds, left_children, right_children, sample_counts = self
        index_dtype = np.uint8 if len(left_children) < 512 else np.uint16
        leaf_path_lengths = []

        def assign_leaves(node: int, depth: int):
            if left_children[node] < 0:
                leaf_path_lengths.append(
                    depth + average_path_length(sample_counts[node])
                )
                return index_dtype(len(leaf_path_lengths) - 1)
            left = assign_leaves(left_children[node], depth + 1)
            right = assign_leaves(right_children[node], depth + 1)
            indices = (
                (columns[sensors[node]] > thresholds[node])
                .view(np.uint8)
                .astype(index_dtype, copy=False)
            )
            indices *= right - left
            indices += left
            return indices

        leaf_indices = assign_leaves(0, 0)
        return np.array(leaf_path_lengths).take(leaf_indices, mode="clip")


@dataclass(frozen=True)
class Forest:
    """An isolation forest that splits on raw sensor values. A reading missing any of ``sensors`` gets no score."""

    trees: tuple[Tree, ...]
    sensors: tuple[int, ...]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Forest:
        return cls.from_table(read_table(spark, path, TREE_SCHEMA))

    @classmethod
    def from_table(
        cls, table: DataFrame, sensors: Sequence[int] | None = None
    ) -> Forest:
        """Load a forest from a tree table, raising if it is too large to send to every task."""
        slice_exprs = [
            f"slice({name}, 1, {MAX_TREE_NODES + 1}) AS {name}"
            for name in Tree._fields[1:]
        ]
        forest = cls.from_arrow(
            table.selectExpr("tree_id", *slice_exprs).limit(MAX_TREES + 1).toArrow(),
            sensors,
        )
        if len(forest.trees) > MAX_TREES or any(
            len(tree.n_samples) > MAX_TREE_NODES for tree in forest.trees
        ):
            raise ValueError(
                f"A forest may have at most {MAX_TREES} trees of {MAX_TREE_NODES} nodes each."
            )
        return forest

    @classmethod
    def from_arrow(
        cls, table: pa.Table, sensors: Sequence[int] | None = None
    ) -> Forest:
        """Build a forest from an Arrow table. ``sensors`` defaults to those that any tree splits on."""
        trees = tuple(
            sorted(Tree(**row) for row in table.select(Tree._fields).to_pylist())
        )
        if sensors is None:
            splits = (
                split
                for tree in trees
                for split in zip(tree.split_sensor, tree.left_node)
            )
            sensors = sorted({sensor for sensor, left in splits if left >= 0})
        return cls(trees, tuple(sensors))

    def mean_paths(
        self, inputs: Sequence[pa.Array], n_rows: int, sizes: Sequence[int]
    ) -> list[np.ndarray]:
        """Return mean path lengths over the first ``size`` trees for each size; NaN for rows that cannot be scored."""
        columns = {
            sensor: values.to_numpy(zero_copy_only=False)
            for sensor, values in zip(self.sensors, inputs)
        }
        total = np.zeros(n_rows)
        for values in columns.values():
            total[~np.isfinite(values)] = np.nan
        means = dict.fromkeys(sizes, np.full(n_rows, np.nan))
        for n_trees, tree in enumerate(self.trees[: max(sizes)], 1):
            total += tree.path_lengths(columns)
            if n_trees in means:
                means[n_trees] = total / n_trees
        return [means[size] for size in sizes]

    def raw_scores(self, mean_paths: np.ndarray) -> pa.Array:
        """Convert mean path lengths to raw scores. Single-sample trees cannot split and give the neutral score -0.5."""
        expected_length = (
            average_path_length(self.trees[0].n_samples[0]) if self.trees else 0.0
        )
        normalized_lengths = (
            mean_paths / expected_length if expected_length else mean_paths + 1
        )
        return pa.array(-np.exp2(-normalized_lengths), from_pandas=True)

    def score(self, df: DataFrame, sizes: Mapping[str, int] | None = None) -> DataFrame:
        """Add ``mean_path`` and ``raw_score`` to a batch or streaming DataFrame, without a shuffle.

        If ``sizes`` maps column names to tree counts, instead add one raw score per entry, using the first N trees.
        """
        score_cols, tree_counts = (
            (list(sizes), list(sizes.values()))
            if sizes
            else (["raw_score"], [len(self.trees)])
        )
        fields = score_cols if sizes else [*score_cols, "mean_path"]

        def forest_scores(*inputs: pa.Array) -> pa.Array:
            path_lengths = self.mean_paths(inputs, len(inputs[0]), tree_counts)
            arrays = [
                *map(self.raw_scores, path_lengths),
                pa.array(path_lengths[0], from_pandas=True),
            ]
            return pa.StructArray.from_arrays(arrays[: len(fields)], fields)

        score_udf = F.arrow_udf(
            forest_scores, ", ".join(f"{name} double" for name in fields)
        )
        # If the forest uses no sensors, the UDF still needs a placeholder column to get the row count.
        input_cols = [*map(sensor_name, self.sensors)] or [F.lit(0.0)]
        return df.withColumn("scores", score_udf(*input_cols)).selectExpr(
            "* EXCEPT (scores)", "scores.*"
        )

    def score_readings(self, df: DataFrame) -> DataFrame:
        """Return ``mean_path`` and ``raw_score`` per reading, deduplicating after the sensor columns are dropped."""
        inputs = fan_out(df.select(*READING_KEYS, *map(sensor_name, self.sensors)))
        return deduplicate(
            self.score(inputs).select(*READING_KEYS, "mean_path", "raw_score")
        )

    def score_series(
        self, series: UnitSeries, sizes: Mapping[str, int] | None = None
    ) -> UnitSeries:
        """Replace the sensor columns with raw scores before any shuffle, to minimize the data shuffled."""
        inputs = series.select(*map(sensor_name, self.sensors)).rows
        return series.with_rows(self.score(fan_out(inputs), sizes)).select(
            *(sizes or ["raw_score"])
        )
