"""Edge case tests for the operators, with hand-computed expected values."""

import math

import numpy as np
import pytest
from pytest import approx

from tests.checks import collect_sorted_rows
from tests.made_up import make_df, make_telemetry_df
from wearwatch.functions.rules import alarm_above, alarm_below
from wearwatch.functions.values import literal
from wearwatch.operators import (
    alarms,
    distributions,
    evaluation,
    features,
    lifecycle,
    windows,
)
from wearwatch.operators.features import Scaler
from wearwatch.operators.series import UnitSeries
from wearwatch.parameters import AutoencoderParams, ForestParams

SCORES_SCHEMA = "unit_id bigint, cycles bigint, score double"
FLAGS_SCHEMA = (
    "detector string, unit_id bigint, cycles bigint, rul bigint, anomaly_flag boolean"
)


def make_score_series(spark, *unit_scores, window):
    rows = [
        (unit_id, cycle, score)
        for unit_id, scores in enumerate(unit_scores, 1)
        for cycle, score in enumerate(scores, 1)
    ]
    return UnitSeries.of(make_df(spark, SCORES_SCHEMA, *rows), window=window)


def test_literals_round_trip_through_sql(spark):
    values = ["it's a \\ \t", 0.1, -1e-300, math.inf, -7, 2**62, True, None, [1.5, 2.5]]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_alarms_use_strict_thresholds_and_ignore_missing_values(spark):
    df = make_df(
        spark, "n int, x double", *enumerate([0.29, 0.3, 0.31, math.nan, None])
    )
    flags = collect_sorted_rows(
        df.selectExpr("n", alarm_below("x", 0.3), alarm_above("x", 0.3))
    )
    assert [row[1:] for row in flags] == [
        (True, False),
        (False, False),
        (False, True),
        (False, False),
        (False, False),
    ]


def test_feature_selection_uses_sample_stddev(spark):
    low_variance_sensors = {
        "sensor_1": [5, 5],
        "sensor_3": [0, 0.01],
        "sensor_4": [1, None],
    }
    df = make_telemetry_df(
        spark, sensor_2=[0, 0.016], sensor_10=[0, 1], **low_variance_sensors
    )
    assert Scaler.fit(df).sensors == ("sensor_2", "sensor_10")


def test_scaling_uses_population_stddev_of_training_data(spark):
    scaler = Scaler.fit(
        make_telemetry_df(spark, sensor_2=[1, 2, 3, math.nan, math.inf])
    )
    scaled = make_telemetry_df(spark, sensor_2=[4, -math.inf]).selectExpr(
        "cycles", scaler.features()
    )
    assert scaler.scales == approx([0.816497])
    assert collect_sorted_rows(scaled) == [(1, approx([2.449490])), (2, [None])]


def test_merged_moments_match_global_moments_with_large_mean(spark):
    values = 1e9 + np.random.default_rng(0).normal(size=60)
    df = make_telemetry_df(spark, sensor_1=values.tolist()).selectExpr(
        "*", "cycles DIV 25 AS part"
    )
    merged = features.merge_moments(
        features.compute_sensor_moments(df, ["part"])
    ).where("sensor_no <= 2")
    mean = approx(values.mean(), rel=1e-14)
    variance = approx(values.var(), rel=1e-5)
    assert collect_sorted_rows(merged) == [(1, 60, mean, variance), (2, 0, None, None)]


def test_repeatable_scaler_ignores_floating_point_noise():
    exact, noisy = (
        Scaler(("sensor_8",), (3110.272717 + eps,), (0.1091661 + eps,))
        for eps in (0, 1e-12)
    )
    assert exact.repeatable() == noisy.repeatable()
    assert exact.repeatable().apply(np.array([[3111.0]])) == approx(
        exact.apply(np.array([[3111.0]])), rel=2e-6
    )


def test_lifetime_is_measured_in_cycles_not_rows(spark):
    series = UnitSeries.of(
        make_df(
            spark,
            SCORES_SCHEMA,
            *[(1, cycle, 0.0) for cycle in (9, 10, 12, 13, 40, 40)],
        )
    )
    assert collect_sorted_rows(
        lifecycle.label_readings(series), "cycles", "rul", "is_healthy", "failure_label"
    ) == [
        (9, 31, True, 0),
        (10, 30, True, 1),
        (12, 28, True, 1),
        (13, 27, False, 1),
        (40, 0, False, 1),
    ]


def test_rolling_mean_requires_complete_window(spark):
    smoothed = alarms.smooth_scores(
        make_score_series(spark, [1, 2, 3, None, 5, 6, 7, math.inf], window=3),
        "score",
        3,
    )
    means = [
        mean for _, mean in collect_sorted_rows(smoothed, "cycles", "score_rolling")
    ]
    assert means == [None, None, 2, None, None, None, 6, None]


def test_zscore_alarm_uses_per_unit_baseline(spark):
    series = make_score_series(
        spark,
        [1, 3, 5, 3, 1, -1, -3, -5, -7, -9],
        [4] * 5 + [-90] * 5,
        [1, 2, 3],
        window=2,
    )
    flags = (
        alarms.flag_against_own_baseline(series, "score", ForestParams(window=2))
        .toPandas()
        .sort_values("cycles")
    )
    decreasing = flags.query("unit_id == 1")
    constant_baseline = flags.query("unit_id == 2")
    assert (
        decreasing["score_mean"].iloc[0],
        decreasing["score_std"].iloc[0],
    ) == approx((3, 1.414214))
    assert decreasing["score_normalized"].iloc[5:7].tolist() == approx(
        [-2.121320, -3.535534]
    )
    assert decreasing.query("anomaly_flag")["cycles"].tolist() == [7, 8, 9, 10]
    assert (
        len(constant_baseline) == 10
        and constant_baseline["score_normalized"].isna().all()
        and not constant_baseline["anomaly_flag"].any()
    )
    assert set(flags["unit_id"]) == {1, 2}


def test_windows_follow_cycle_order_and_stay_within_a_unit(spark):
    rows = [
        (1, 5, 5.0),
        (1, 1, 1.0),
        (1, 2, None),
        (1, 3, 3.0),
        (2, 1, 9.0),
        (2, 2, 9.0),
    ]
    series = UnitSeries.of(
        make_df(spark, "unit_id bigint, cycles bigint, sensor_1 double", *rows),
        window=3,
    )
    result = windows.build_sliding_windows(
        series.in_blocks(), series.blocks, Scaler(("sensor_1",), (0.0,), (1.0,)), 3
    )
    expected = [(3, 1, [[1], [None], [3]]), (5, 2, [[None], [3], [5]])]
    assert collect_sorted_rows(result, "cycles", "first_cycle", "sequence") == expected


def test_quartiles_are_interpolated(spark):
    df = make_df(
        spark,
        "g int, x bigint",
        (1, 10),
        (1, 20),
        (1, 30),
        (1, 100),
        (1, None),
        (2, 7),
        (3, None),
    )
    assert collect_sorted_rows(distributions.describe(df, "x", ["g"])) == [
        (1, 4, 1, 40, approx(40.824829), 10, 17.5, 25, 47.5, 100),
        (2, 1, 0, 7, None, 7, 7, 7, 7, 7),
        (3, 0, 1, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "value",
    [
        "sin(id) * id",
        "double(id % 7)",
        "IF(id % 3 = 0, 0.5D, IF(id % 50 = 1, NULL, sin(id)))",
    ],
)
def test_exact_quantiles_match_numpy_on_large_input(cutting_spark, monkeypatch, value):
    df = cutting_spark.range(40_001).selectExpr(f"{value} AS x")
    quantiles = [0.5, 0.0, 0.03, 0.0301, 0.99987, 1.0]
    values = df.toPandas()["x"].dropna()
    expected = (len(values), approx(np.quantile(values, quantiles), abs=1e-9))
    assert distributions.exact_quantiles(df, "x", quantiles) == expected
    monkeypatch.setattr(distributions, "MAX_LOCAL_VALUES", 1)
    assert distributions.exact_quantiles(df, "x", quantiles) == expected


def test_histogram_bins_match_numpy(spark):
    groups = {1: [0, 50, 100], 2: [5, 5], 3: list(range(3, 400, 7))}
    df = make_df(
        spark,
        "g int, x bigint",
        *[(group, x) for group, values in groups.items() for x in values],
    )
    bins = distributions.histogram(df, "x", ["g"]).toPandas().sort_values("bin")
    for group, actual in bins.groupby("g"):
        counts, edges = np.histogram(groups[group], 20)
        assert actual["n_values"].tolist() == counts.tolist()
        assert [*actual["bin_low"], actual["bin_high"].iloc[-1]] == approx(edges)


def test_undefined_detection_metrics_default_to_zero(spark):
    predictions = [(0, True), (15, False), (30, False), (31, True), (99, False)]
    flags = make_df(
        spark,
        FLAGS_SCHEMA,
        *[("a", 1, 99 - rul, rul, flag) for rul, flag in predictions],
        ("b", 1, 1, 0, False),
    )
    assert collect_sorted_rows(
        evaluation.compute_detection_metrics(
            evaluation.compute_unit_outcomes(flags), ["a", "b", "c"]
        )
    ) == [
        ("a", 5, 1, 1, 2, 0.5, approx(1 / 3), 0.4),
        ("b", 1, 0, 0, 1, 0, 0, 0),
        ("c", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_labelled_unit_without_scores_counts_as_not_alarmed(spark):
    flags = make_df(
        spark,
        FLAGS_SCHEMA,
        ("a", 1, 4, 0, True),
        ("a", 2, 4, 0, False),
        ("a", 9, 4, 0, True),
    )
    labels = make_df(spark, "unit_id bigint, rul bigint", (1, 10), (2, 80), (3, None))
    status = evaluation.alarm_status(
        evaluation.compute_unit_outcomes(flags), labels, ["a", "b"]
    )
    cohorts = evaluation.summarise_cohorts(status, ["a", "b"])
    assert collect_sorted_rows(
        cohorts, "detector", "alarmed", "n_units", "n_rul", "rul_median"
    ) == [
        ("a", False, 2, 1, 80),
        ("a", True, 1, 1, 10),
        ("b", False, 3, 2, 45),
        ("b", True, 0, 0, None),
    ]
    assert collect_sorted_rows(evaluation.alarm_coverage(status, ["a", "b"])) == [
        ("a", 1, 3),
        ("b", 0, 3),
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: ForestParams(window=0),
        lambda: ForestParams(contamination=0.7),
        lambda: AutoencoderParams(lr=0),
    ],
)
def test_rejects_invalid_parameters(make):
    with pytest.raises(ValueError):
        make()
