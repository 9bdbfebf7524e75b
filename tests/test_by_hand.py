"""Tests for reports on small inputs with hand-computed results. All readings and models are synthetic."""

import datetime

from pytest import approx

from tests.checks import collect_sorted_rows
from tests.made_up import make_df, make_telemetry_df
from wearwatch.models.autoencoder import Autoencoder
from wearwatch.models.lstm import initial_weights
from wearwatch.operators import alarms, evaluation
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.operators.features import Scaler
from wearwatch.operators.series import UnitSeries
from wearwatch.queries import comparison
from wearwatch.schema import FEED_SCHEMA, TELEMETRY_SCHEMA, TENSOR_SCHEMA, TREE_SCHEMA
from wearwatch.sources.tables import create_local_df

# A single split gives two possible scores; a reading gets the lower one if sensor 3 is 1.
STUMP = {
    "tree_id": 0,
    "split_sensor": [3, 0, 0],
    "split_value": [0.5, 0, 0],
    "left_node": [1, -1, -1],
    "right_node": [2, -1, -1],
    "n_samples": [256, 255, 1],
}


def make_zero_autoencoder(window_size):
    """Create an autoencoder that outputs zeros, so its reconstruction error is the mean square of sensors 1 and 2."""
    identity_scaler = Scaler(("sensor_1", "sensor_2"), (0.0, 0.0), (1.0, 1.0))
    return Autoencoder(identity_scaler, 3, 0 * initial_weights(2, 3, 0), window_size)


def make_unit_readings(unit_id, cycles, loud=(), odd=(), level=4.0):
    """Create readings with sensor 1 at ``level`` in ``loud`` cycles, sensor 3 at 1 in ``odd`` cycles, and 0 elsewhere."""
    return [
        {
            "unit_id": unit_id,
            "cycles": n,
            "sensor_1": level * (n in loud),
            "sensor_2": 0.0,
            "sensor_3": float(n in odd),
        }
        for n in cycles
    ]


def write_dataset(spark, output_dir, train, test=(), feed=()):
    tables = {
        "train_telemetry": (train, TELEMETRY_SCHEMA),
        "test_telemetry": (test, TELEMETRY_SCHEMA),
        "telemetry_feed": (feed, FEED_SCHEMA),
        "stored_forest": ([STUMP], TREE_SCHEMA),
        "stored_autoencoder": (make_zero_autoencoder(20).records(), TENSOR_SCHEMA),
    }
    for name, (records, ddl) in tables.items():
        create_local_df(spark, records, ddl).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_episode_ends_on_unflagged_row_but_not_on_cycle_gap(spark):
    flags = [
        (1, True),
        (2, True),
        (3, False),
        (4, True),
        (50, True),
        (51, False),
        (60, True),
    ]
    rows = [(1, cycle, 60 - cycle, flag) for cycle, flag in flags] + [(2, 1, 0, False)]
    flagged_df = make_df(
        spark, "unit_id bigint, cycles bigint, rul bigint, anomaly_flag boolean", *rows
    )
    expected = [
        (1, 1, 2, 2, 59, False),
        (1, 4, 50, 2, 56, False),
        (1, 60, 60, 1, 0, True),
    ]
    partitioner = BlockPartitioner.plan(flagged_df, ["unit_id"])
    assert (
        collect_sorted_rows(
            alarms.find_alarm_episodes(partitioner.assign(flagged_df), partitioner)
        )
        == expected
    )


def test_episode_spans_multiple_blocks(cutting_spark):
    flag_expr = "id BETWEEN 5 AND 90 OR id BETWEEN 150 AND 250 AND id % 2 = 0 OR id > 280 AS anomaly_flag"
    flagged_df = cutting_spark.range(1, 321).selectExpr(
        "1L AS unit_id", "id AS cycles", "320 - id AS rul", flag_expr
    )
    partitioner = BlockPartitioner.plan(flagged_df, ["unit_id"])
    episodes = collect_sorted_rows(
        alarms.find_alarm_episodes(partitioner.assign(flagged_df), partitioner),
        "start_cycle",
        "end_cycle",
        "n_alarms",
    )
    assert episodes == [
        (5, 90, 86),
        *((cycle, cycle, 1) for cycle in range(150, 251, 2)),
        (281, 320, 40),
    ]


def test_best_threshold_groups_equal_values_and_breaks_ties_by_recall(spark):
    # Thresholds 1 and 2 tie at F1 = 1/2: (tp=1, fp=0, fn=2) vs. (tp=2, fp=3, fn=1).
    rows = [
        ("a", 1.0, 0),
        ("a", 2.0, 5),
        *[("a", 2.0, 99)] * 3,
        ("a", 3.0, 99),
        ("a", None, 0),
        ("b", None, 0),
    ]
    thresholds_df = evaluation.find_best_thresholds(
        make_df(spark, "detector string, value double, rul bigint", *rows), "value"
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("a", 2.0, 7, 2, 3, 1, approx(2 / 5), approx(2 / 3), approx(1 / 2))
    ]


def test_first_alarm_error_is_attributed_to_sensors(spark):
    series = UnitSeries.of(
        make_telemetry_df(spark, sensor_1=[0, 1, 1, 9], sensor_2=[0, 0, 2, 0]), window=2
    )
    attribution_df = make_zero_autoencoder(2).explain_first_alarms(series)
    assert collect_sorted_rows(attribution_df) == [
        (1, "sensor_1", 3, 1, approx(1 / 3), 2),
        (1, "sensor_2", 3, 2, approx(2 / 3), 1),
    ]


def test_agreement_counts_rows_scored_by_both_detectors(spark, tmp_path):
    # Only the first of unit 1's 21 healthy rolling means includes an `odd` cycle, so any window with one alarms: 65-74.
    # One `loud` cycle gives a reconstruction error of 16 / 40 for 20 windows: 70-89. Unit 2 has no healthy readings.
    train = make_unit_readings(
        1, range(1, 101), loud={70}, odd={1, 65}
    ) + make_unit_readings(2, range(200, 240), loud={230})
    agreement_df = comparison.detector_agreement(
        spark, write_dataset(spark, tmp_path, train)
    )
    assert collect_sorted_rows(
        agreement_df, "alarm_rule", "n_rows", "tp", "fp", "fn"
    ) == [
        ("autoencoder", 81, 20, 0, 11),
        ("both", 81, 5, 0, 26),
        ("either", 81, 20, 5, 11),
        ("forest", 81, 5, 5, 26),
    ]


def test_watchlist_ranks_latest_readings_after_corrections(spark, tmp_path):
    train = [
        row
        for unit_id in (1, 2, 3, 4)
        for row in make_unit_readings(unit_id, range(1, 101), odd={1})
    ]
    test = [
        *make_unit_readings(1, range(1, 31), loud={30}, odd={30}),
        *make_unit_readings(2, range(1, 16), odd={15}),
        *make_unit_readings(3, range(1, 31), loud={10}, odd={20}),
        *make_unit_readings(4, range(1, 31), loud={30}, odd={30}),
        *make_unit_readings(5, range(1, 20)),
    ]
    messages = make_unit_readings(4, [30]) + make_unit_readings(
        5, [20], loud={20}, odd={20}, level=10.0
    )
    feed = [
        row | {"message_id": n, "received_at": datetime.datetime(2025, 1, 1)}
        for n, row in enumerate(messages)
    ]
    # If 1 in 21 healthy rolling means is lowered by d, a mean lowered by d has a z-score of -20 / sqrt(21).
    z_score = approx(-20 / 21**0.5)
    assert collect_sorted_rows(
        comparison.fleet_watchlist(
            spark, write_dataset(spark, tmp_path, train, test, feed)
        )
    ) == [
        (1, 30, z_score, approx(0.4), True, True, 1),
        (2, 15, z_score, None, True, False, 3),
        (5, 20, None, approx(2.5), False, True, 2),
    ]
