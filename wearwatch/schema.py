"""Column names and schemas of the input tables.

A *unit* is one machine, a *reading* is one unit at one cycle, and a value is *missing* when it is
null, NaN or infinite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# The fields of a telemetry record after its unit and cycle, in file order.
SETTINGS = ("op_setting_1", "op_setting_2", "op_setting_3")
SENSORS = tuple(f"sensor_{number}" for number in range(1, 22))
CHANNELS = SETTINGS + SENSORS

UNIT_KEYS = ("unit_id",)
READING_KEYS = ("unit_id", "cycles")
FLEET_KEYS = ("fleet_id",)
FLEET_UNIT_KEYS = ("fleet_id", "unit_id")
FILE_KEYS = ("fleet_id", "is_test")

TELEMETRY_TYPES = dict.fromkeys(READING_KEYS, "bigint") | dict.fromkeys(
    CHANNELS, "double"
)

TELEMETRY_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TELEMETRY_TYPES.items()
)
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, measured_at timestamp_ntz, {TELEMETRY_SCHEMA}"
LABEL_SCHEMA = "unit_id bigint, rul bigint"
BASELINE_SCHEMA = "unit_id bigint, score_mean double, score_std double"
TELEMETRY_LINE_SCHEMA = (
    "fleet_id bigint, is_test boolean, line_no bigint, line_text string"
)
LABEL_LINE_SCHEMA = "fleet_id bigint, line_no bigint, line_text string"
TREE_SCHEMA = (
    "tree_id bigint, split_sensor array<int>, split_value array<double>, "
    "left_node array<int>, right_node array<int>, n_samples array<int>"
)
TENSOR_SCHEMA = "tensor_name string, shape array<int>, weights array<double>"


class SchemaError(ValueError):
    """Raised when a table does not match the schema that a job expects."""


def sensor_name(number: int) -> str:
    return f"sensor_{number}"


def sensor_number(name: str) -> int:
    return SENSORS.index(name) + 1


def require_telemetry_schema(df: DataFrame, source: str = "the table") -> DataFrame:
    """Return ``df`` if it matches the 26-column telemetry schema; otherwise raise ``SchemaError`` with the mismatches."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is missing" for name in TELEMETRY_TYPES if name not in actual_types
    ]
    for name, dtype in actual_types.items():
        if name not in TELEMETRY_TYPES:
            errors.append(f"{name} is unexpected")
        elif dtype != TELEMETRY_TYPES[name]:
            errors.append(f"{name} is {dtype}, not {TELEMETRY_TYPES[name]}")
    if errors:
        raise SchemaError(
            f"{source} does not have the 26 telemetry columns: {'; '.join(errors)}"
        )
    return df


def require_unit_keys(df: DataFrame, keys: Sequence[str], source: str) -> DataFrame:
    """Return the per-unit ``df`` after checking that ``fleet_id`` is in both its columns and ``keys``, or in neither."""
    if ("fleet_id" in df.columns) != ("fleet_id" in keys):
        raise SchemaError(
            f"{source} and the readings must both have a fleet_id, or neither; units would be mixed up"
        )
    return df
