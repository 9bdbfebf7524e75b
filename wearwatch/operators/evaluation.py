"""Alarm evaluation: row-level metrics, lead time, and remaining useful life (RUL) of units with and without alarms.

Input rows have ``rul`` and ``anomaly_flag``. They are first aggregated to one row per detector and
unit by ``compute_unit_outcomes``; the reports are built from that much smaller table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.rules import QUALITY_METRICS, is_near_failure
from wearwatch.functions.values import comma_separated, literal
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.operators.distributions import describe, histogram, summary_columns
from wearwatch.parameters import StudyParams
from wearwatch.schema import UNIT_KEYS
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import create_local_df

DETECTOR_KEYS = ("detector",)
METRICS_SCHEMA = "n_rows bigint, tp bigint, fp bigint, fn bigint, precision double, recall double, f1 double"


def union_by_detector(**detector_dfs: DataFrame) -> DataFrame:
    """Union per-detector DataFrames on their common columns, adding each detector's name as ``detector``."""
    first_cols, *other_cols = (df.columns for df in detector_dfs.values())
    common_cols = [
        name for name in first_cols if all(name in columns for columns in other_cols)
    ]
    tagged_dfs = (
        df.selectExpr(f"{literal(name)} AS detector", *common_cols)
        for name, df in detector_dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def alarm_rows(flags: DataFrame) -> DataFrame:
    """Return the flagged rows. Alarms do not latch, so each row is treated independently."""
    return flags.filter("anomaly_flag")


def alarmed_units(flags: DataFrame, keys: Sequence[str] = UNIT_KEYS) -> DataFrame:
    """Return the units with at least one alarm, per detector."""
    return alarm_rows(flags).select(*DETECTOR_KEYS, *keys).distinct()


def compute_unit_outcomes(
    flags: DataFrame,
    keys: Sequence[str] = UNIT_KEYS,
    horizon: int = StudyParams.horizon,
) -> DataFrame:
    """Aggregate to one row per detector and unit. ``lead_time`` is the RUL at the first alarm, or null if none."""
    is_positive = is_near_failure(horizon)
    return aggregate(
        flags,
        [*DETECTOR_KEYS, *keys],
        n_rows="count(*)",
        n_positive=f"count_if({is_positive})",
        n_alarms="count_if(anomaly_flag)",
        n_true_alarms=f"count_if(anomaly_flag AND {is_positive})",
        first_alarm_cycle="min(IF(anomaly_flag, cycles, NULL))",
        lead_time="max(IF(anomaly_flag, rul, NULL))",
    )


def compute_detection_metrics(
    outcomes: DataFrame, detectors: Sequence[str]
) -> DataFrame:
    """Compute row-level counts, precision, recall and F1 per detector, pooled over ``compute_unit_outcomes`` rows."""
    counts = aggregate(
        outcomes,
        DETECTOR_KEYS,
        n_rows="sum(n_rows)",
        tp="sum(n_true_alarms)",
        fp="sum(n_alarms - n_true_alarms)",
        fn="sum(n_positive - n_true_alarms)",
    )
    return _with_metrics(_detector_names_df(outcomes, detectors), counts, DETECTOR_KEYS)


def compute_group_metrics(
    flags: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    horizon: int = StudyParams.horizon,
) -> DataFrame:
    """Add counts, precision, recall and F1 to every row of ``groups``. Rows with a null flag are ignored."""
    is_positive = is_near_failure(horizon)
    counts = aggregate(
        flags,
        by,
        n_rows="count(anomaly_flag)",
        tp=f"count_if(anomaly_flag AND {is_positive})",
        fp=f"count_if(anomaly_flag AND NOT {is_positive})",
        fn=f"count_if({is_positive} AND NOT anomaly_flag)",
    )
    return _with_metrics(groups, counts, by)


def compare_rules(
    df: DataFrame,
    rules: Sequence[tuple[Mapping, str]],
    horizon: int = StudyParams.horizon,
) -> DataFrame:
    """Evaluate multiple alarm rules in one aggregation. Each rule is a (metadata columns, SQL predicate) pair."""
    rule_ids = {
        expr: rule_id
        for rule_id, expr in enumerate(dict.fromkeys(expr for _, expr in rules))
    }
    flags = df.selectExpr(
        "rul", f"posexplode(array({comma_separated(rule_ids)})) AS (rule, anomaly_flag)"
    )
    rule_records = [{**metadata, "rule": rule_ids[expr]} for metadata, expr in rules]
    rules_df = df.sparkSession.sql(f"SELECT inline({literal(rule_records)})")
    return compute_group_metrics(flags, rules_df, ["rule"], horizon).drop("rule")


def find_best_thresholds(
    df: DataFrame, value_expr: str, horizon: int = StudyParams.horizon
) -> DataFrame:
    """Find each detector's rule ``value_expr <= cut`` with the best F1, trying every distinct value as the threshold.

    Ties are broken by higher recall, higher precision and then fewer alarms. Null values are never flagged.
    """
    candidates = df.selectExpr(*DETECTOR_KEYS, f"{value_expr} AS cut", "rul")
    counts = materialize(
        aggregate(
            candidates,
            [*DETECTOR_KEYS, "cut"],
            n="count(*)",
            n_near=f"count_if({is_near_failure(horizon)})",
        )
    )
    blocks = BlockPartitioner.plan(counts, DETECTOR_KEYS, "cut")
    totals = {"n_rows": "n", "n_positive": "n_near"}
    cumulative_counts = blocks.with_running_sums(
        blocks.assign(counts),
        totals,
        tp="IF(cut IS NULL, 0, n_near)",
        fp="IF(cut IS NULL, 0, n - n_near)",
    )
    metrics = (
        cumulative_counts.filter("cut IS NOT NULL")
        .selectExpr("*", "n_positive - tp AS fn")
        .selectExpr("*", *QUALITY_METRICS)
    )
    best_expr = "max_by(struct(cut, n_rows, tp, fp, fn, precision, recall, f1), struct(f1, recall, precision, -(tp + fp)))"
    return aggregate(metrics, DETECTOR_KEYS, best=best_expr).select(
        *DETECTOR_KEYS, "best.*"
    )


def summarise_lead_times(outcomes: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Return the number of alarmed units and their lead time statistics, per detector."""
    summary = describe(outcomes, "lead_time", DETECTOR_KEYS)
    all_detectors = _detector_names_df(outcomes, detectors).join(
        summary, "detector", "left"
    )
    return all_detectors.selectExpr(
        "detector", "coalesce(n_values, 0) AS alarmed_units", *summary_columns("lead")
    )


def bin_lead_times(outcomes: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of unit lead times for each detector with at least one alarm."""
    return histogram(outcomes, "lead_time", DETECTOR_KEYS, bins).withColumnRenamed(
        "n_values", "n_units"
    )


def aggregate_by_rul(flags: DataFrame, score_col: str) -> DataFrame:
    """Compute the fleet-wide mean score and alarm rate per detector and RUL value."""
    curves = aggregate(
        flags,
        [*DETECTOR_KEYS, "rul"],
        n_units="count(*)",
        n_scored=f"count({score_col})",
        mean_score=f"avg({score_col})",
        n_alarms="count_if(anomaly_flag)",
    )
    return curves.selectExpr("*", "n_alarms / n_units AS alarm_rate")


def lowest_units_predicate(
    df: DataFrame, keys: Sequence[str] = UNIT_KEYS, n_units: int = 5
) -> str:
    """Build a predicate matching the units with the lowest keys, in a form that Spark pushes down to the scan."""
    units = df.select(*keys).distinct().orderBy(*keys).limit(n_units).collect()
    predicates = [
        " AND ".join(f"{key} = {literal(unit[key])}" for key in keys) for unit in units
    ]
    return " OR ".join(predicates) or "false"


def attach_labels(
    flags: DataFrame, blocks: BlockPartitioner, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace ``rul`` with the unit's label on all of its rows. A left join keeps unlabelled units."""
    return blocks.join(flags.drop("rul"), labels.select(*blocks.keys, "rul"), how)


def with_true_rul(
    flags: DataFrame, blocks: BlockPartitioner, labels: DataFrame
) -> DataFrame:
    """Return held-out rows with their true ``rul``: the label plus the cycles until the unit's last reading."""
    labelled = attach_labels(flags, blocks, labels.filter("rul IS NOT NULL"))
    return labelled.selectExpr("* EXCEPT (rul)", "rul + (max_cycle - cycles) AS rul")


def alarm_status(
    outcomes: DataFrame,
    labels: DataFrame,
    detectors: Sequence[str],
    keys: Sequence[str] = UNIT_KEYS,
) -> DataFrame:
    """Return the alarm status per detector and labelled unit. A unit that was never scored counts as not alarmed."""
    expected = labels.selectExpr(
        f"explode({literal(list(detectors))}) AS detector", *keys, "rul"
    )
    return expected.join(outcomes, [*DETECTOR_KEYS, *keys], "left").selectExpr(
        *expected.columns,
        "coalesce(n_rows, 0) AS n_rows",
        "first_alarm_cycle IS NOT NULL AS alarmed",
        "first_alarm_cycle",
    )


def summarise_cohorts(
    status: DataFrame, detectors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarise the true RUL of alarmed and non-alarmed units per detector and group, including empty cohorts."""
    groups = (
        status.select(*by, *DETECTOR_KEYS).distinct()
        if by
        else _detector_names_df(status, detectors)
    )
    cohorts = groups.selectExpr("*", "explode(array(true, false)) AS alarmed")
    summary = cohorts.join(
        describe(status, "rul", cohorts.columns), cohorts.columns, "left"
    )
    n_units_expr = "coalesce(n_values + n_missing, 0)"
    return summary.selectExpr(
        *cohorts.columns,
        f"sum({n_units_expr}) OVER (PARTITION BY {comma_separated(groups.columns)}) AS fleet_units",
        f"{n_units_expr} AS n_units",
        "coalesce(n_values, 0) AS n_rul",
        *summary_columns("rul"),
    )


def alarm_coverage(status: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Count alarmed and total labelled units per detector from the output of ``alarm_status``."""
    counts = aggregate(
        status, DETECTOR_KEYS, alarmed_units="count_if(alarmed)", fleet_units="count(*)"
    )
    return (
        _detector_names_df(status, detectors).join(counts, "detector", "left").fillna(0)
    )


def _with_metrics(groups: DataFrame, counts: DataFrame, by: Sequence[str]) -> DataFrame:
    group_counts = groups.join(counts, list(by), "left").fillna(
        0, ["n_rows", "tp", "fp", "fn"]
    )
    return group_counts.selectExpr("*", *QUALITY_METRICS)


def _detector_names_df(df: DataFrame, detectors: Sequence[str]) -> DataFrame:
    return create_local_df(
        df.sparkSession, [{"detector": name} for name in detectors], "detector string"
    )
