"""Assertion helpers and slow but simple reference implementations of the two models."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearwatch import cli
from wearwatch.schema import SENSORS


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_row_sort_key)


def run_command(spark, command):
    cli.run(spark, cli.build_parser().parse_args(command.split()))


def read_latest_output(output_dir, table_name):
    """Read the latest run of a job's output table as a pandas DataFrame."""
    return pq.read_table(max((output_dir / table_name).glob("run-*"))).to_pandas()


def run_sql(sql: str, data_dir: str, **tables) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` and any extra ``tables`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9):
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual.column_names}\n   got {actual_row}\nwanted {expected_row}"


def _row_sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot reorder keyed rows."""
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, (float, list, type(None)))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def clean_readings(telemetry: pa.Table):
    """Deduplicate and sort telemetry in pandas, replace non-finite values with NaN, and add each unit's last cycle."""
    pdf = (
        telemetry.to_pandas()
        .drop_duplicates(["unit_id", "cycles"])
        .sort_values(["unit_id", "cycles"])
    )
    pdf[list(SENSORS)] = pdf[list(SENSORS)].where(np.isfinite(pdf[list(SENSORS)]))
    return pdf.assign(
        end=pdf.groupby("unit_id")["cycles"].transform("max")
    ).reset_index(drop=True)


def build_windows(readings, tensors, window_size):
    """Return the last row of each sliding window and the scaled inputs, shaped ``[window, step, feature]``."""
    columns = [f"sensor_{int(sensor_id)}" for sensor_id in tensors["input_sensor"]]
    scaled = (readings[columns].to_numpy() - tensors["input_shift"]) / tensors[
        "input_scale"
    ]
    end_indices = np.flatnonzero(
        readings.groupby("unit_id").cumcount() >= window_size - 1
    )
    return readings.iloc[end_indices], np.array(
        [scaled[end - window_size + 1 : end + 1] for end in end_indices]
    )


def reconstruction_errors(tensors, windows):
    """Compute per-window reconstruction MSE with the standard LSTM equations. Input is ``[window, step, feature]``."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def run_lstm(name, inputs):
        w_ih, w_hh, b_ih, b_hh = (
            tensors[f"{name}_{suffix}"] for suffix in ("w_ih", "w_hh", "b_ih", "b_hh")
        )
        h = c = np.zeros((len(windows), w_hh.shape[1]))
        for x in inputs:
            i, f, g, o = np.split(x @ w_ih.T + b_ih + h @ w_hh.T + b_hh, 4, axis=1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            yield h

    *_, latent = run_lstm("enc", windows.swapaxes(0, 1))
    outputs = [
        h @ tensors["out_w"].T + tensors["out_b"]
        for h in run_lstm("dec", [latent] * windows.shape[1])
    ]
    return ((np.stack(outputs, axis=1) - windows) ** 2).mean(axis=(1, 2))


def raw_score(trees, reading):
    """Compute the raw isolation forest score of one reading, given as a mapping of sensor names to values."""

    def average_path_length(n):
        return (
            n - 1
            if n <= 2
            else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
        )

    def path_length(tree, node=0):
        if tree["left_node"][node] < 0:
            return average_path_length(tree["n_samples"][node])
        goes_left = (
            reading[f"sensor_{tree['split_sensor'][node]}"] <= tree["split_value"][node]
        )
        return 1 + path_length(
            tree, tree["left_node" if goes_left else "right_node"][node]
        )

    return -(
        2
        ** (
            -np.mean([path_length(tree) for tree in trees])
            / average_path_length(trees[0]["n_samples"][0])
        )
    )


def compute_f1(predictions):
    """Compute the F1 score of the anomaly flags in a pandas DataFrame, treating RUL <= 30 cycles as positive."""
    is_positive = predictions["rul"] <= 30
    return (
        2
        * (predictions["anomaly_flag"] & is_positive).sum()
        / (predictions["anomaly_flag"].sum() + is_positive.sum())
    )
