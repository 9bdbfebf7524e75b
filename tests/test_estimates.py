"""Tests that approximate queries stay within their error bounds."""

import numpy as np
import pytest

from tests.checks import run_sql, collect_sorted_rows
from tests.made_up import make_telemetry_df
from wearwatch.operators import distributions, features
from wearwatch.queries import forest, forest_sql, sensors
from wearwatch.queries import shared_sql as shared


def assert_near_rank(values, quantile, estimate, rank_error):
    values, tolerance = np.asarray(values), 1e-12
    assert (values < estimate - tolerance).sum() <= (quantile + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + tolerance).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_forest_offsets(spark, medium_data):
    scores = run_sql(forest_sql.FOREST_SCORES, medium_data)["raw_score"].drop_null()
    rows = forest.forest_offsets_approx(spark, medium_data).collect()
    assert [(row.contamination, row.n_scores) for row in rows] == [
        (rate, len(scores)) for rate in (0.03, 0.05, 0.08)
    ]
    for row in rows:
        assert_near_rank(scores, row.contamination, row.score_offset, 0.001)


def test_sensor_quartiles(spark, medium_data):
    phase_expr = f"CASE WHEN rul <= 30 THEN 'near_failure' WHEN {shared.HEALTHY_PREDICATE} THEN 'healthy' ELSE 'mid_life' END"
    grouped_sql = f"SELECT 'sensor_' || k, {phase_expr}, list(v) FROM {shared.unpivot_sensors_sql('train')} WHERE v IS NOT NULL GROUP BY ALL"
    columns = (
        run_sql(shared.build_query(shared.TRAIN_CTE, grouped_sql), medium_data)
        .to_pydict()
        .values()
    )
    expected = {(sensor, phase): values for sensor, phase, values in zip(*columns)}
    rows = sensors.sensor_quartiles_approx(spark, medium_data).collect()
    assert len(rows) == len(expected)
    for row in rows:
        values = expected[row.sensor, row.phase]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert_near_rank(values, quantile, estimate, 0.005)


def test_bounded_sketches_merged_in_batches_stay_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(distributions, "SKETCH_VALUES", 30_000)
    monkeypatch.setattr(distributions, "LOT_TASKS", 2)
    group_expr = "CASE WHEN id % 50000 = 1 THEN 'rare' WHEN id % 77 = 0 THEN 'void' WHEN id % 5 > 0 THEN 'common' END AS g"
    df = spark.range(0, 400_000, 1, 3).selectExpr(
        group_expr, "IF(id % 11 = 0, NULL, exp(id / 5e4) + id % 7) AS x"
    )
    quantiles = [0.001, 0.25, 0.5, 0.9]
    expected = df.toPandas().fillna({"g": "unnamed"}).dropna().groupby("g")["x"]
    actual = (
        distributions.estimate_quantiles(df, "x", quantiles, ["g"])
        .fillna("unnamed")
        .collect()
    )
    assert sorted(row.g for row in actual) == ["common", "rare", "unnamed"]
    for row in actual:
        values = expected.get_group(row.g)
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip(quantiles, row.estimates):
            assert_near_rank(
                values, quantile, estimate, 1 / distributions.SKETCH_ACCURACY
            )


@pytest.mark.parametrize("by", [[], ["unit_id"]])
def test_packed_sensor_values_use_fewer_rows_and_give_same_estimates(spark, by):
    readings = make_telemetry_df(
        spark, sensor_1=[3, None, 1, float("inf"), float("nan"), 2, 8]
    ).coalesce(1)
    unpacked_df, packed_df = (
        features.unpivot_sensors(readings, by, packed) for packed in (False, True)
    )
    assert packed_df.count() == 21
    for df in (unpacked_df, packed_df):
        estimates = distributions.estimate_quantiles(
            df, "value", [0.1, 0.6], ["sensor_no"]
        ).where("sensor_no = 1")
        assert collect_sorted_rows(estimates) == [(1, 4, 1.0, 8.0, [1.0, 3.0])]


def test_daily_unit_counts(spark, medium_data):
    sql = shared.build_query(
        shared.TRAIN_FOREST_CTES,
        shared.MESSAGES_CTE,
        shared.forest_score_ctes("messages"),
        f"""judged AS (SELECT received_at::DATE AS day, unit_id, raw_score < {shared.TRAIN_OFFSET} AS is_outlier
            FROM messages_scores WHERE unit_id IS NOT NULL)""",
        """SELECT day, count(*), count(DISTINCT unit_id), count(DISTINCT unit_id) FILTER (is_outlier),
            (SELECT count(DISTINCT unit_id) FROM judged WHERE is_outlier AND day <= today.day)
        FROM judged today GROUP BY day ORDER BY day""",
    )
    rows = (
        forest.outlier_coverage_approx(spark, medium_data)
        .orderBy("received_date")
        .collect()
    )
    for row, expected in zip(
        rows, zip(*run_sql(sql, medium_data).to_pydict().values()), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)
