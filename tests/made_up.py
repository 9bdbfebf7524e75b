"""Synthetic test data: builders for small DataFrames and an edge-case dataset."""

import datetime
import gzip
import itertools
import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearwatch.schema import CHANNELS, TELEMETRY_SCHEMA
from wearwatch.sources.tables import create_local_df

LARGE_INT = 2**40
MODEL_TABLES = ("stored_forest", "stored_autoencoder")
DATA_TABLES = (
    "train_telemetry",
    "test_telemetry",
    "final_rul",
    "telemetry_feed",
    "telemetry_lines",
    "rul_lines",
)


def make_df(spark, ddl, *rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    names = [column.split()[0] for column in ddl.split(", ")]
    return create_local_df(spark, [dict(zip(names, row)) for row in rows], ddl)


def make_telemetry_df(spark, **sensors):
    """Create telemetry for one unit from the given sensor columns, starting at cycle 1; other channels are null."""
    rows = [dict(zip(sensors, values)) for values in zip(*sensors.values())]
    return create_local_df(
        spark,
        [{"unit_id": 1, "cycles": n, **row} for n, row in enumerate(rows, 1)],
        TELEMETRY_SCHEMA,
    )


def write_files(output_dir: Path, contents: dict[str, str]) -> str:
    """Write text files keyed by relative path, gzipping those whose name ends in ``.gz``."""
    for name, text in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(output_dir)


def read_tensors(path):
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"])
        for row in pq.read_table(path).to_pylist()
    }


class TelemetryGenerator:
    """Generate readings that match the stored autoencoder's input scaling and drift as a unit nears end of life."""

    def __init__(self, data_dir):
        tensors = read_tensors(f"{data_dir}/stored_autoencoder.parquet")
        self.levels = list(
            zip(
                tensors["input_sensor"].astype(int),
                tensors["input_shift"],
                tensors["input_scale"],
            )
        )
        self.random = np.random.default_rng(7)

    def reading(self, unit_id, cycle, wear=0.0):
        row = {"unit_id": unit_id, "cycles": cycle} | dict.fromkeys(CHANNELS, 1.5)
        for sensor_id, baseline, scale in self.levels:
            drift = 4 * wear * (-1) ** sensor_id
            row[f"sensor_{sensor_id}"] = round(
                float(baseline + scale * (0.45 * self.random.normal() + drift)), 4
            )
        return row

    def run(self, unit_id, cycles, wears=True):
        cycles = [int(cycle) for cycle in cycles]
        wear_levels = [
            wears * math.exp((index + 1 - len(cycles)) / 25)
            for index in range(len(cycles))
        ]
        return [
            self.reading(unit_id, cycle, wear)
            for cycle, wear in zip(cycles, wear_levels)
        ]

    def spoil(self, rows, every):
        """Inject null, NaN and infinite values into some rows, and set all channels of one row to null."""
        faults = zip(
            itertools.cycle([None, math.nan, math.inf, -math.inf]),
            itertools.cycle(CHANNELS[1::2]),
        )
        for row, (value, channel) in zip(rows[every::every], faults):
            row[channel] = value
        rows[every // 2].update(dict.fromkeys(CHANNELS))
        return rows

    def shuffled(self, rows):
        return [rows[index] for index in self.random.permutation(len(rows))]


def write_edge_case_dataset(output_dir: Path, template_dir: str) -> str:
    generator = TelemetryGenerator(template_dir)
    generate_run = generator.run
    sparse_cycles = np.cumsum(generator.random.choice([1, 1, 1, 2, 50, 10**7], 130))
    constant_reading = generator.reading(6, 0)
    train = generator.spoil(
        generate_run(1, range(1, 331))
        + generate_run(-LARGE_INT, range(1, 121))
        + generate_run(LARGE_INT, sparse_cycles)
        + generate_run(3, [1, 2, 3])
        + generate_run(4, range(1, 31))
        + generate_run(5, range(LARGE_INT, LARGE_INT + 45))
        + [constant_reading | {"cycles": cycle} for cycle in range(1, 51)]
        + generate_run(7, range(-5, 60), wears=False),
        every=97,
    )
    test = generator.spoil(
        generate_run(1, range(1, 151))
        + generate_run(LARGE_INT, sparse_cycles[:70])
        + generate_run(-LARGE_INT, range(1, 41), wears=False)
        + generate_run(3, range(1, 26))
        + generate_run(4, range(1, 13))
        + generate_run(6, range(1, 6))
        + generate_run(9, range(1, 41)),
        every=83,
    )
    labels = [
        (1, 5),
        (-LARGE_INT, 140),
        (3, None),
        (4, 60),
        (6, 60),
        (9, 12),
        (77, 30),
        (78, LARGE_INT),
    ]
    rows_by_table = {
        # Simulate skew: duplicates of one reading make up a third of the training table.
        "train_telemetry": generator.shuffled(train + train[::11] + [train[200]] * 400),
        "test_telemetry": generator.shuffled(test + test[::13]),
        "final_rul": [{"unit_id": unit_id, "rul": rul} for unit_id, rul in labels],
        "telemetry_feed": generator.shuffled(
            _make_feed_messages(generator, int(sparse_cycles[69]))
        ),
        "telemetry_lines": generator.shuffled(_make_telemetry_lines(generator)),
        "rul_lines": generator.shuffled(_make_label_lines()),
    }
    return _write_dataset(output_dir, template_dir, rows_by_table)


def write_empty_dataset(output_dir: Path, template_dir: str) -> str:
    return _write_dataset(output_dir, template_dir, dict.fromkeys(DATA_TABLES, []))


def format_valid_line(row):
    return " ".join(str(row[name]) for name in ("unit_id", "cycles", *CHANNELS)) + "  "


def _make_feed_messages(generator, last_sparse_cycle):
    runs = [
        generator.run(1, range(140, 281)),
        generator.run(LARGE_INT, range(last_sparse_cycle + 1, last_sparse_cycle + 41)),
        generator.run(-LARGE_INT, range(41, 71), wears=False),
        generator.run(55, range(1, 36)),
        generator.run(6, range(6, 9)),
    ]
    timed_rows = [
        (6 * index / len(rows), row) for rows in runs for index, row in enumerate(rows)
    ]
    generator.spoil([row for _, row in timed_rows], every=71)
    arrivals = [
        (day + 4 * (index % 17 == 0), day, row)
        for index, (day, row) in enumerate(timed_rows)
    ]
    corrections = [
        (day + delay, day, generator.reading(row["unit_id"], row["cycles"], 0.5))
        for day, row in timed_rows[5::29]
        for delay in (0, 0, 3)
    ]
    incomplete_events = [
        (1, 1, generator.reading(None, 4)),
        (2, 2, generator.reading(1, None)),
        (3, None, generator.reading(8, 1)),
    ]
    start = datetime.datetime(2025, 3, 1, 12)
    events = arrivals + corrections + incomplete_events
    messages = [
        row
        | {
            "message_id": int(index) * LARGE_INT - 7,
            "received_at": start + datetime.timedelta(days=received_day),
            "measured_at": (
                None
                if measured_day is None
                else start + datetime.timedelta(days=measured_day)
            ),
        }
        for index, (received_day, measured_day, row) in zip(
            generator.random.permutation(len(events)), events
        )
    ]
    return messages + messages[::9]


def _make_telemetry_lines(generator):
    # These lines are intentionally malformed.
    malformed_lines = [
        "",
        " \t ",
        "\r",
        "unit cycle op_setting_1",
        "# restarted – Δt unknown",
        " 1 3 0.5",
        "1\t4\t0.5",
        "1;5;0.5",
        "1 6 0.5",
        "-1 7 0.5",
        "1 7.0 0.5",
        "١ 8 0.5",
        "1234567890123456789 1 0.5",
        "1",
        "001 0002 .5 5. +1e2 -1E-2 NaN inf 1e999 3,5 3.5d 0x10 1_0 ١ 1\t e . - 1e  7",
        "1 9\r",
        "1 10 1 ",
        "1 11\u0085",
        "999999999999999999 999999999999999999 1",
        "1 12" + " 1.5" * 3000,
    ]
    files = {}
    for fleet_id, lifetimes in ((1, (140, 90)), (LARGE_INT, (100,)), (-2, (8,))):
        for is_test in (False, True):
            runs = [
                generator.run(unit_id, range(1, lifetime - 4 * is_test))
                for unit_id, lifetime in enumerate(lifetimes, 1)
            ]
            files[fleet_id, is_test] = [
                format_valid_line(row) + "\r" * is_test for rows in runs for row in rows
            ]
    files[1, False] += (
        malformed_lines[:14] + [format_valid_line(generator.reading(2, 5))] * 2
    )
    files[1, True] += malformed_lines
    # Fleet 7 has no varying sensor, and fleet 8 has two but never both in one reading.
    files[7, False] = [f"1 {cycle} 0 0 0 5" for cycle in range(1, 41)]
    files[8, False] = [
        f"1 {cycle} 0 0 0 {' ' * (cycle % 2)}{cycle % 5}" for cycle in range(1, 41)
    ]
    files[9, False] = ["\ufeff1 1 0.5", "only a header", ""]
    return [
        {
            "fleet_id": fleet_id,
            "is_test": is_test,
            "line_no": line_no,
            "line_text": line,
        }
        for (fleet_id, is_test), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_label_lines():
    # Some of these labels are intentionally malformed.
    files = {
        1: ["", "12 ", " \r", "\t007\t\r", "12", "n/a", "-1", "3.0", "1" * 19, " "]
        + ["8 ", ""] * 40,
        LARGE_INT: ["\ufeff5", "+4"],
        5: [" "],
    }
    return [
        {"fleet_id": fleet_id, "line_no": line_no, "line_text": line}
        for fleet_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _write_dataset(output_dir, template_dir, rows_by_table):
    for name in MODEL_TABLES:
        shutil.copyfile(
            f"{template_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    for name, records in rows_by_table.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
