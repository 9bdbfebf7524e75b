"""Sensor selection and standardisation, based on moments that can be merged across deliveries."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.values import (
    NEGLIGIBLE_STD,
    zero_if_negligible,
    double_array,
    finite_or_null,
    comma_separated,
    literal,
)
from wearwatch.parameters import StudyParams
from wearwatch.schema import SENSORS, sensor_name
from wearwatch.sources.tables import columns_ddl

SENSOR_NAME_EXPR = "concat('sensor_', sensor_no)"


def unpivot_sensors(
    readings: DataFrame, by: Sequence[str] = (), packed: bool = False
) -> DataFrame:
    """Unpivot to one row per reading and sensor, with ``sensor_no`` and ``value`` (null if missing).

    If ``packed``, ``value`` is an array of a sensor's values in one batch, which avoids creating a row per value.
    """
    if packed:
        return _pack_sensor_values(readings, by)
    exploded_df = readings.selectExpr(
        *by, f"posexplode(array({comma_separated(SENSORS)})) AS (place, cell)"
    )
    return exploded_df.selectExpr(
        *by, "place + 1 AS sensor_no", f"{finite_or_null('cell')} AS value"
    )


def _pack_sensor_values(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by([*by, "everything"], use_threads=False)
            value_lists = groups.aggregate([(sensor, "list") for sensor in SENSORS])
            for sensor_no, sensor in enumerate(SENSORS, 1):
                keys = value_lists.select(list(by)).append_column(
                    "sensor_no", pa.repeat(np.int32(sensor_no), value_lists.num_rows)
                )
                yield from keys.append_column(
                    "value", value_lists[f"{sensor}_list"]
                ).to_batches()

    cleaned_df = readings.selectExpr(
        *by,
        "true AS everything",
        *(f"{finite_or_null(sensor)} AS {sensor}" for sensor in SENSORS),
    )
    return cleaned_df.mapInArrow(
        pack_batches,
        comma_separated(
            [*columns_ddl(readings, by), "sensor_no int", "value array<double>"]
        ),
    )


def compute_sensor_moments(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each sensor's count, mean and population variance from deduplicated readings, ignoring missing values."""
    values_df = unpivot_sensors(readings, by)
    return aggregate(
        values_df,
        [*by, "sensor_no"],
        n_values="count(value)",
        mean="avg(value)",
        variance="var_pop(value)",
    )


def merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge the moments of disjoint subsets. Total variance is within-subset plus between-subset variance."""
    global_means_df = aggregate(
        partial_moments,
        ["sensor_no"],
        centre="try_divide(sum(n_values * mean), sum(n_values))",
    )
    return aggregate(
        partial_moments.join(global_means_df.hint("broadcast"), "sensor_no"),
        ["sensor_no"],
        n_values="sum(n_values)",
        mean="max(centre)",
        variance="try_divide(sum(n_values * (variance + pow(mean - centre, 2))), sum(n_values))",
    )


def fill_missing_sensors(moments: DataFrame) -> DataFrame:
    """Ensure ungrouped moments have a row for every sensor, even if there were no readings."""
    sensors_df = moments.sparkSession.range(1, len(SENSORS) + 1, 1, 1).selectExpr(
        "int(id) AS sensor_no"
    )
    return sensors_df.join(moments, "sensor_no", "left").fillna({"n_values": 0})


def assess_sensors(
    moments: DataFrame, min_std: float = StudyParams.min_std, by: Sequence[str] = ()
) -> DataFrame:
    """Add each sensor's selection flag (``kept``), feature index (``position``) and ``scale``.

    Selection uses the sample standard deviation; scaling uses the population one. Constant sensors get scale 1.
    """
    stats_df = moments.selectExpr(
        "*",
        f"{SENSOR_NAME_EXPR} AS sensor",
        f"{zero_if_negligible('sqrt(try_divide(variance * n_values, n_values - 1))')} AS sample_std",
        f"IF(sqrt(variance) < {literal(NEGLIGIBLE_STD)}, 1D, sqrt(variance)) AS scale",
    )
    flagged_df = stats_df.selectExpr(
        "*",
        f"coalesce({finite_or_null('sample_std')} > {literal(min_std)}, false) AS kept",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {comma_separated([*by, 'kept'])} ORDER BY sensor_no)"
    return flagged_df.selectExpr("*", f"IF(kept, {rank_expr} - 1, NULL) AS position")


def fit_scaler_table(
    readings: DataFrame, min_std: float = StudyParams.min_std
) -> DataFrame:
    """Select sensors from deduplicated training readings and return the mean and scale of each."""
    selected_df = assess_sensors(compute_sensor_moments(readings), min_std).filter(
        "kept"
    )
    return selected_df.select("sensor", "position", "n_values", "mean", "scale")


def fit_group_scalers(
    readings: DataFrame, by: Sequence[str], min_std: float = StudyParams.min_std
) -> DataFrame:
    """Fit one scaler per group, stored in the array columns ``sensor_nos``, ``means`` and ``scales``."""
    sensors_df = assess_sensors(compute_sensor_moments(readings, by), min_std, by)
    packed = aggregate(
        sensors_df,
        by,
        kept="sort_array(collect_list(struct(sensor_no, mean, scale)) FILTER (WHERE kept))",
    )
    return packed.selectExpr(
        *by,
        "kept.sensor_no AS sensor_nos",
        "kept.mean AS means",
        "kept.scale AS scales",
    )


@dataclass(frozen=True)
class Scaler:
    """The selected sensors, in feature order, and the statistics used to standardise them."""

    sensors: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    SCHEMA = "sensor string, position int, mean double, scale double"

    @classmethod
    def fit(cls, readings: DataFrame, min_std: float = StudyParams.min_std) -> Scaler:
        return cls.from_table(fit_scaler_table(readings, min_std))

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Load a saved scaler, which has at most one row per sensor."""
        rows = sorted(
            table.select("sensor", "mean", "scale").collect(),
            key=lambda row: SENSORS.index(row.sensor),
        )
        return cls(
            *(tuple(row[name] for row in rows) for name in ("sensor", "mean", "scale"))
        )

    @classmethod
    def from_record(cls, record: Mapping) -> Scaler:
        """Build a scaler from one row returned by ``fit_group_scalers``."""
        return cls(
            tuple(map(sensor_name, record["sensor_nos"])),
            tuple(record["means"]),
            tuple(record["scales"]),
        )

    def records(self) -> list[dict]:
        """Return the scaler as rows in the format expected by ``from_table``."""
        return [
            {"sensor": sensor, "position": position, "mean": mean, "scale": scale}
            for position, (sensor, mean, scale) in enumerate(
                zip(self.sensors, self.means, self.scales)
            )
        ]

    def features(self) -> str:
        """Return a SQL expression for the standardised feature vector. Missing values become null elements."""
        return double_array(
            f"({finite_or_null(sensor)} - {literal(mean)}) / {literal(scale)}"
            for sensor, mean, scale in zip(self.sensors, self.means, self.scales)
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise a ``[reading, sensor]`` matrix inside a task."""
        return (values - np.array(self.means)) / np.array(self.scales)

    def repeatable(self) -> Scaler:
        """Round the statistics to within a millionth of the scale so that training is reproducible.

        Their least significant bits depend on the order in which Spark sums partitions, and thousands
        of training steps would amplify that floating-point noise into different weights.
        """
        steps = [math.ldexp(1, math.frexp(scale)[1] - 21) for scale in self.scales]
        means, scales = (
            [round(x / step) * step for x, step in zip(values, steps)]
            for values in (self.means, self.scales)
        )
        return Scaler(self.sensors, tuple(means), tuple(scales))
