"""Score windows with an LSTM autoencoder.

The network is trained to reconstruct healthy windows, so a high reconstruction error indicates wear.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.rules import alarm_above
from wearwatch.functions.values import comma_separated
from wearwatch.models.lstm import Network, tensor_shapes, unflatten_weights
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.operators.features import Scaler
from wearwatch.operators.series import UnitSeries
from wearwatch.operators.windows import complete_window_mask, map_windows, to_matrix
from wearwatch.parameters import AutoencoderParams
from wearwatch.schema import TENSOR_SCHEMA, sensor_name, sensor_number
from wearwatch.sources.tables import columns_ddl, read_table

INPUT_TENSORS = ("input_sensor", "input_shift", "input_scale")
N_TENSORS = 13
# The network is serialized with every task, so its size is capped; the default has about 15,000 weights in total.
MAX_TENSOR_SIZE = 1 << 20
# Windows per forward pass. The shape is fixed, so a window's error does not depend on the rest of its batch.
SCORING_BATCH_SIZE = 128
# Number of batches stacked together to amortize numpy call overhead.
SCORING_STACK_SIZE = 3
# Clipping bound that keeps inputs within float32 range. Every LSTM gate saturates well below it.
SINGLE_PRECISION_LIMIT = 1e30


@dataclass(frozen=True, eq=False)
class Autoencoder:
    """An LSTM network and its input scaler. Inference uses the dtype of the flattened ``weights``."""

    scaler: Scaler
    hidden_size: int
    weights: np.ndarray
    window_size: int = AutoencoderParams.window_size

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        window_size: int = AutoencoderParams.window_size,
    ) -> Autoencoder:
        return cls.from_table(read_table(spark, path, TENSOR_SCHEMA), window_size)

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        window_size: int = AutoencoderParams.window_size,
        dtype: type = np.float64,
    ) -> Autoencoder:
        """Load a model from a tensor table, raising if it is incomplete or too large to send to every task."""
        rows = (
            table.where(f"size(weights) <= {MAX_TENSOR_SIZE}")
            .limit(N_TENSORS + 1)
            .collect()
        )
        return cls.from_records(rows, window_size, dtype)

    @classmethod
    def from_records(
        cls, rows: Sequence[Mapping], window_size: int, dtype: type
    ) -> Autoencoder:
        tensors = {row["tensor_name"]: row["weights"] for row in rows}
        n_features = len(tensors.get("input_sensor", ()))
        hidden_size = len(tensors.get("enc_b_ih", ())) // 4
        shapes = tensor_shapes(n_features, hidden_size)
        expected = dict.fromkeys(INPUT_TENSORS, n_features) | {
            name: math.prod(shape) for name, shape in shapes.items()
        }
        if (
            len(rows) != N_TENSORS
            or {name: len(values) for name, values in tensors.items()} != expected
        ):
            raise ValueError(
                f"An autoencoder needs the tensors {comma_separated(expected)}, once each, "
                f"of matching sizes and with at most {MAX_TENSOR_SIZE} elements."
            )
        sensors = tuple(sensor_name(int(number)) for number in tensors["input_sensor"])
        scaler = Scaler(
            sensors, tuple(tensors["input_shift"]), tuple(tensors["input_scale"])
        )
        return cls(
            scaler,
            hidden_size,
            np.concatenate([tensors[name] for name in shapes]).astype(dtype),
            window_size,
        )

    def records(self) -> list[dict]:
        """Serialize the model as tensor table rows that ``from_table`` can load."""
        inputs = (
            [sensor_number(name) for name in self.sensors],
            self.scaler.means,
            self.scaler.scales,
        )
        tensors = dict(zip(INPUT_TENSORS, map(np.array, inputs)))
        tensors |= unflatten_weights(self.weights, len(self.sensors), self.hidden_size)
        return [
            {
                "tensor_name": name,
                "shape": list(values.shape),
                "weights": values.astype(float).ravel().tolist(),
            }
            for name, values in tensors.items()
        ]

    @property
    def sensors(self) -> tuple[str, ...]:
        return self.scaler.sensors

    def flag(
        self,
        series: UnitSeries,
        threshold: float = AutoencoderParams.threshold,
        where: str = "true",
        every_reading: bool = False,
    ) -> DataFrame:
        """Return one row per window that satisfies ``where``, with ``reconstruction_error`` and ``anomaly_flag``.

        With ``every_reading``, readings too early to end a full window are also returned, with a null error.
        """
        passthrough_cols = [*series.keys, "block", "cycles", "max_cycle", "rul"]
        ordered = series.select(*self.sensors).in_blocks()
        predicate = (
            where if every_reading else f"position >= {self.window_size} AND ({where})"
        )
        errors = compute_window_errors(
            ordered,
            series.blocks,
            {"reconstruction_error": self},
            passthrough_cols,
            predicate,
        )
        return errors.selectExpr(
            "*", f"{alarm_above('reconstruction_error', threshold)} AS anomaly_flag"
        )

    def reconstruct(self, series: UnitSeries) -> DataFrame:
        """Return each window's reconstruction in scaled values, or null if the window has a missing input."""

        def compute_reconstructions(
            rows: pa.Table, window_ends: np.ndarray
        ) -> pa.Array:
            is_complete, batches = self.run(rows, window_ends)
            flat_values = np.concatenate(
                [[], *(output.transpose(2, 0, 1).ravel() for _, output in batches)]
            )
            all_valid = np.ones(is_complete.sum() * self.window_size, bool)
            readings = _to_equal_length_lists(
                pa.array(flat_values), all_valid, len(self.sensors)
            )
            return _to_equal_length_lists(readings, is_complete, self.window_size)

        return self._per_window(
            series, "reconstruction", "array<array<double>>", compute_reconstructions
        )

    def explain_first_alarms(
        self, series: UnitSeries, threshold: float = AutoencoderParams.threshold
    ) -> DataFrame:
        """Break down the error of each unit's first flagged window by sensor, and rank the sensors by error."""
        sensor_ids = [sensor_number(name) for name in self.sensors]

        def compute_alarm_errors(rows: pa.Table, window_ends: np.ndarray) -> pa.Array:
            errors = self.sensor_errors(rows, window_ends)
            flagged = errors.mean(axis=1) > threshold
            return _to_equal_length_lists(
                pa.array(errors[flagged].ravel()), flagged, len(sensor_ids)
            )

        alarms = self._per_window(
            series, "errors", "array<double>", compute_alarm_errors
        ).where("errors IS NOT NULL")
        first_alarms = aggregate(
            alarms, series.keys, errors="min_by(errors, cycles)", cycles="min(cycles)"
        )
        exploded = first_alarms.selectExpr(
            *series.keys,
            "cycles",
            f"inline(arrays_zip(array({comma_separated(map(str, sensor_ids))}), errors)) AS (number, error)",
        )
        partition_clause = f"PARTITION BY {comma_separated(series.keys)}"
        return exploded.selectExpr(
            *series.keys,
            "concat('sensor_', number) AS sensor",
            "cycles",
            "error AS sensor_error",
            f"try_divide(error, sum(error) OVER ({partition_clause})) AS error_share",
            f"row_number() OVER ({partition_clause} ORDER BY error DESC, number) AS rank",
        )

    def run(
        self, rows: pa.Table, window_ends: np.ndarray
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return a mask of the complete windows and batches of their inputs and outputs. Runs on executors."""
        values = self.scaler.apply(to_matrix(rows, self.sensors))
        is_complete = complete_window_mask(values, rows, window_ends, self.window_size)
        layer_sizes = (len(self.sensors), self.hidden_size)
        # Matrix products with a single row or column round differently when stacked.
        stack_shape = (
            (SCORING_STACK_SIZE,)
            if min(layer_sizes) > 1
            and is_complete.sum() >= SCORING_STACK_SIZE * SCORING_BATCH_SIZE
            else ()
        )
        network = Network(np.tile(self.weights, (*stack_shape, 1)), *layer_sizes)
        offsets = np.arange(1 - self.window_size, 1)[:, None]
        chunk_size = math.prod(stack_shape) * SCORING_BATCH_SIZE
        limit = SINGLE_PRECISION_LIMIT if self.weights.dtype == np.float32 else np.inf
        needs_clip = (np.abs(values) > limit).any()

        def iter_batches(
            end_indices: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start in range(0, len(end_indices), chunk_size):
                chunk_ends = end_indices[start : start + chunk_size]
                row_indices = (
                    np.resize(chunk_ends, (*stack_shape, 1, SCORING_BATCH_SIZE))
                    + offsets
                )
                inputs = np.moveaxis(
                    values.T.take(row_indices, axis=1, mode="clip"), 0, -2
                )
                clipped = inputs.clip(-limit, limit) if needs_clip else inputs
                outputs = network.reconstruct(
                    clipped.astype(self.weights.dtype, copy=False)
                )
                pairs = zip(inputs, outputs) if stack_shape else [(inputs, outputs)]
                for n_remaining, pair in zip(
                    range(len(chunk_ends), 0, -SCORING_BATCH_SIZE), pairs
                ):
                    yield tuple(batch[..., :n_remaining] for batch in pair)

        return is_complete, iter_batches(window_ends[is_complete])

    def sensor_errors(self, rows: pa.Table, window_ends: np.ndarray) -> np.ndarray:
        """Return mean squared errors by ``[window, sensor]``, NaN for incomplete windows. Runs on executors."""
        is_complete, batches = self.run(rows, window_ends)
        errors = np.full((len(window_ends), len(self.sensors)), np.nan)
        if is_complete.any():
            batch_errors = [
                np.square(outputs - inputs).mean(axis=0) for inputs, outputs in batches
            ]
            errors[is_complete] = np.concatenate(batch_errors, axis=1).T
        return errors

    def errors(self, rows: pa.Table, window_ends: np.ndarray) -> pa.Array:
        """Return each window's reconstruction error, null for incomplete windows. Runs on executors."""
        return pa.array(
            self.sensor_errors(rows, window_ends).mean(axis=1), from_pandas=True
        )

    def _per_window(
        self, series: UnitSeries, name: str, data_type: str, compute_column
    ) -> DataFrame:
        keys = [*series.keys, "cycles"]
        ordered = series.select(*self.sensors).in_blocks()

        def compute(rows: pa.Table, window_ends: np.ndarray) -> pa.Table:
            return (
                rows.select(keys)
                .take(window_ends)
                .append_column(name, compute_column(rows, window_ends))
            )

        schema = comma_separated([*columns_ddl(ordered, keys), f"{name} {data_type}"])
        is_full = f"position >= {self.window_size}"
        return map_windows(
            ordered,
            series.blocks,
            self.window_size,
            [*keys, *self.sensors],
            compute,
            schema,
            is_full,
        )


def compute_window_errors(
    ordered: DataFrame,
    blocks: BlockPartitioner,
    models: Mapping[str, Autoencoder],
    passthrough_cols: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Score with any number of models in one pass over the rows of ``UnitSeries.in_blocks``.

    Each reading that satisfies ``where`` keeps its ``passthrough_cols`` and gets a column named after each
    model with the error of the window ending at that reading, or null if it is too short or has a missing input.
    """
    sensors = dict.fromkeys(
        sensor for model in models.values() for sensor in model.sensors
    )
    columns = [
        name
        for name in dict.fromkeys([*passthrough_cols, *sensors])
        if name != "position"
    ]

    def compute(rows: pa.Table, window_ends: np.ndarray) -> pa.Table:
        scored = rows.select(list(passthrough_cols)).take(window_ends)
        for name, model in models.items():
            scored = scored.append_column(name, model.errors(rows, window_ends))
        return scored

    schema = comma_separated(
        [
            *columns_ddl(ordered, passthrough_cols),
            *(f"{name} double" for name in models),
        ]
    )
    max_window_size = max((model.window_size for model in models.values()), default=1)
    return map_windows(
        ordered, blocks, max_window_size, columns, compute, schema, where
    )


def _to_equal_length_lists(
    elements: pa.Array, is_valid: np.ndarray, length: int
) -> pa.ListArray:
    """Split ``elements`` into fixed-length lists, with a null wherever ``is_valid`` is false."""
    offsets = np.concatenate([[0], np.cumsum(is_valid) * length]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements, mask=pa.array(~is_valid))
