"""Lifetimes, ground-truth labels and data-quality checks for each unit's time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.rules import is_healthy, is_near_failure
from wearwatch.functions.values import all_finite
from wearwatch.operators.series import UnitSeries
from wearwatch.parameters import StudyParams
from wearwatch.schema import SENSORS, UNIT_KEYS


def label_readings(
    series: UnitSeries, params: StudyParams = StudyParams()
) -> DataFrame:
    """Label each run-to-failure reading with its remaining useful life, healthy flag and binary failure label."""
    readings = series.select().with_remaining_life()
    return readings.selectExpr(
        *series.keys,
        "cycles",
        "max_cycle",
        "rul",
        f"{is_healthy(params.healthy_fraction)} AS is_healthy",
        f"int({is_near_failure(params.horizon)}) AS failure_label",
    )


def filter_healthy_readings(
    series: UnitSeries, params: StudyParams = StudyParams()
) -> DataFrame:
    """Return the deduplicated readings from each unit's initial healthy period."""
    return (
        series.with_remaining_life()
        .filter(is_healthy(params.healthy_fraction))
        .select(*series.rows.columns)
    )


def compute_lifetimes(
    series: UnitSeries, params: StudyParams = StudyParams()
) -> DataFrame:
    """Compute each unit's last cycle and its total, healthy and near-failure reading counts."""
    return aggregate(
        label_readings(series, params),
        series.keys,
        max_cycle="max(cycles)",
        n_readings="count(*)",
        n_healthy="count_if(is_healthy)",
        n_near_failure="count_if(failure_label = 1)",
    )


def with_phase(series: UnitSeries, params: StudyParams = StudyParams()) -> DataFrame:
    """Add the lifecycle ``phase``. If phases overlap in a short lifetime, ``near_failure`` overrides ``healthy``."""
    phase_expr = f"""CASE WHEN {is_near_failure(params.horizon)} THEN 'near_failure'
                     WHEN {is_healthy(params.healthy_fraction)} THEN 'healthy' ELSE 'mid_life' END"""
    return series.with_remaining_life().selectExpr("*", f"{phase_expr} AS phase")


def check_integrity(
    df: DataFrame, keys: Sequence[str] = UNIT_KEYS, params: StudyParams = StudyParams()
) -> DataFrame:
    """Count each unit's duplicate rows, gaps between cycles and readings with missing sensor values."""
    readings = aggregate(
        df,
        [*keys, "cycles"],
        n_copies="count(*)",
        is_complete=f"min({all_finite(SENSORS)})",
    )
    series = UnitSeries.of(df, keys, window=2).with_rows(readings, has_copies=False)
    gaps_df = series.in_blocks().selectExpr(
        "*", f"cycles - lag(cycles) {series.blocks.over()} - 1 AS n_absent"
    )
    return aggregate(
        gaps_df.filter("NOT is_context"),
        keys,
        n_rows="sum(n_copies)",
        n_readings="count(*)",
        first_cycle="min(cycles)",
        last_cycle="max(cycles)",
        n_gaps="count_if(n_absent > 0)",
        longest_gap="coalesce(max(n_absent), 0)",
        n_incomplete="count_if(NOT is_complete)",
        n_healthy=f"count_if({is_healthy(params.healthy_fraction)})",
    )


def reconcile_holdout(
    train: DataFrame,
    test: DataFrame,
    labels: DataFrame,
    params: StudyParams = StudyParams(),
) -> DataFrame:
    """Report whether each test or labelled unit is eligible for hold-out evaluation, with the reason if not."""
    test_counts_df = aggregate(test, UNIT_KEYS, n_cycles="count(DISTINCT cycles)")
    train_ranges_df = aggregate(
        train, UNIT_KEYS, first_cycle="min(cycles)", max_cycle="max(cycles)"
    )
    units_df = test_counts_df.join(
        labels.selectExpr("*", "true AS is_listed"), "unit_id", "full"
    ).join(train_ranges_df, "unit_id", "left")
    checks_df = units_df.selectExpr(
        "unit_id",
        "coalesce(n_cycles, 0) AS n_readings",
        "is_listed IS NOT NULL AS has_label",
        "rul",
        f"coalesce({is_healthy(params.healthy_fraction, 'first_cycle')}, false) AS has_baseline",
    )
    status_expr = """CASE WHEN n_readings = 0 THEN 'no_telemetry' WHEN NOT has_label THEN 'no_label'
                     WHEN rul IS NULL THEN 'null_label' WHEN NOT has_baseline THEN 'no_baseline' ELSE 'ok' END"""
    return checks_df.selectExpr("*", f"{status_expr} AS status")
