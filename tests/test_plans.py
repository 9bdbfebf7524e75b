"""Tests that physical plans have the structure needed to scale to large inputs."""

import re

import pytest

from tests.checks import assert_same_rows, run_sql
from wearwatch.operators import series
from wearwatch.operators.blocks import BLOCK_ROWS_SETTING
from wearwatch.queries import comparison, forest, forest_sql, sensors


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that splits the longest series of both telemetry tables and disables automatic broadcasts."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(session, medium_data, capsys, monkeypatch):
    """Return a function that captures a query's final plan, treating its input as a table with many files."""
    monkeypatch.setattr("wearwatch.models.forest.fan_out", lambda df: df)

    def get_executed_plan(query):
        result = query(session, medium_data)
        result.collect()
        result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"- Exchange hashpartitioning\((.*?)\)", plan)
    ]


@pytest.mark.parametrize(
    "query", [sensors.sensor_rolling_means, sensors.sliding_sequences]
)
def test_deduplication_lifetimes_and_windows_share_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert get_shuffle_keys(plan) == [["unit_id", "block"]]
    assert plan.count(" Sort [") == 1


@pytest.mark.parametrize(
    "query", [forest.forest_alarms, forest.forest_predict_own_baseline]
)
def test_forest_scores_each_reading_once_and_shuffles_only_scores(plan_of, query):
    plan = plan_of(query)
    post_scoring_plan, _ = plan.split("ArrowEvalPython")
    assert "sensor_" not in post_scoring_plan and "ReusedExchange" in plan
    assert all(
        "block#" in spec
        for spec in re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    )


def test_sensor_alarm_scan_prunes_unused_columns(plan_of):
    schemas = set(
        re.findall(r"ReadSchema: (\S+)", plan_of(sensors.sensor_first_alarms))
    )
    assert schemas == {"struct<unit_id:bigint,cycles:bigint,sensor_3:double>"}


def test_unit_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(unit_id,", plan_of(comparison.unit_traces)
    )


@pytest.mark.parametrize(
    "query",
    [
        comparison.holdout_detection_metrics,
        comparison.lead_time_histogram,
        comparison.best_alarm_thresholds,
    ],
)
def test_reports_use_only_equi_joins(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [forest.forest_offsets_approx, sensors.sensor_quartiles_approx],
)
def test_sketches_are_built_at_full_parallelism_and_merged_in_batches(plan_of, query):
    plan = plan_of(query)
    assert "Coalesce " not in plan and any(
        "lot" in keys for keys in get_shuffle_keys(plan)
    )


def test_detector_agreement_does_not_shuffle_by_cycle(plan_of):
    cycle_shuffles = [
        keys
        for keys in get_shuffle_keys(plan_of(comparison.detector_agreement))
        if "cycles" in keys
    ]
    assert cycle_shuffles == []


def test_baselines_are_unchanged_when_lifetimes_exceed_broadcast_limit(
    session, medium_data, monkeypatch
):
    monkeypatch.setattr(series, "MAX_BROADCAST_UNITS", 10)
    baselines = forest.forest_unit_baselines(session, medium_data)
    assert_same_rows(
        baselines.toArrow(), run_sql(forest_sql.FOREST_UNIT_BASELINES, medium_data)
    )
