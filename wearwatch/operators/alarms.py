"""Derive alarms from scores: smoothing, per-unit healthy baselines, z-scores and alarm episodes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.rules import alarm_below, is_healthy, zscore
from wearwatch.functions.values import (
    zero_if_negligible,
    comma_separated,
    alias_expressions,
)
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.operators.series import UnitSeries
from wearwatch.operators.windows import compute_rolling_means
from wearwatch.parameters import ForestParams

ALARM_COLUMNS = (
    "score_rolling",
    "score_mean",
    "score_std",
    "score_normalized",
    "anomaly_flag",
)
# Maps each episode column to its (aggregate function, input expression).
_EPISODE_AGGREGATES = {
    "start_cycle": ("min", "cycles"),
    "end_cycle": ("max", "cycles"),
    "n_alarms": ("sum", "1"),
    "start_rul": ("max", "rul"),
    "until_failure": ("max", "rul = 0"),
}


def smooth_scores(series: UnitSeries, score_col: str, window_size: int) -> DataFrame:
    """Return the readings with ``score_rolling``, the trailing mean of ``score_col``."""
    return compute_rolling_means(
        series.in_blocks(), series.blocks, {"score_rolling": (score_col, window_size)}
    )


def compute_unit_baselines(
    series: UnitSeries, score_col: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Compute the smoothed score's mean and sample standard deviation over each unit's healthy readings, if any."""
    healthy = smooth_scores(series, score_col, params.window).filter(
        is_healthy(params.healthy_fraction)
    )
    return aggregate_baselines(healthy, series.keys)


def aggregate_baselines(smoothed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate all of the given smoothed scores into one baseline per unit."""
    return aggregate(
        smoothed,
        keys,
        n_scores="count(score_rolling)",
        score_mean="avg(score_rolling)",
        score_std=zero_if_negligible("stddev_samp(score_rolling)"),
    )


def flag_against_baselines(
    smoothed: DataFrame,
    blocks: BlockPartitioner,
    baselines: DataFrame,
    z_threshold: float,
    how: str = "inner",
) -> DataFrame:
    """Flag smoothed scores against the given baselines. A left join keeps units that have no baseline row."""
    joined = blocks.merge(
        smoothed, baselines.select(*blocks.keys, "score_mean", "score_std"), how
    )
    normalized = joined.selectExpr(
        "*", f"{zscore('score_rolling', 'score_mean', 'score_std')} AS score_normalized"
    )
    return _with_anomaly_flag(normalized, z_threshold)


def with_unit_zscores(
    series: UnitSeries, scores: Mapping[str, tuple[str, int]], healthy_fraction: float
) -> DataFrame:
    """Smooth any number of scores and standardize each against the unit's healthy baseline, in one pass.

    ``scores`` is ``{name: (column, window)}``. Each entry adds ``name_rolling``, ``name_mean``, ``name_std``
    and ``name_normalized``. Units without a healthy reading are dropped.
    """
    healthy_predicate = is_healthy(healthy_fraction)
    rolling_specs = {f"{name}_rolling": spec for name, spec in scores.items()}
    smoothed = compute_rolling_means(series.in_blocks(), series.blocks, rolling_specs)
    agg_exprs = {"first_cycle": "min(cycles)"}
    derived_exprs = {}
    for name in scores:
        agg_exprs[f"{name}_mean"] = (
            f"avg(IF({healthy_predicate}, {name}_rolling, NULL))"
        )
        agg_exprs[f"{name}_spread"] = (
            f"stddev_samp(IF({healthy_predicate}, {name}_rolling, NULL))"
        )
        derived_exprs[f"{name}_mean"] = f"{name}_mean"
        derived_exprs[f"{name}_std"] = zero_if_negligible(f"{name}_spread")
        derived_exprs[f"{name}_normalized"] = zscore(
            f"{name}_rolling", f"{name}_mean", derived_exprs[f"{name}_std"]
        )
    # With this filter the rows and their aggregates need the same columns, so Spark computes the scores once for both.
    with_stats = series.blocks.with_totals(smoothed, **agg_exprs).filter(
        is_healthy(healthy_fraction, "first_cycle")
    )
    return with_stats.selectExpr(*smoothed.columns, *alias_expressions(derived_exprs))


def flag_against_own_baseline(
    series: UnitSeries, score_col: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Flag the readings whose smoothed score falls far below their unit's own healthy baseline."""
    normalized = with_unit_zscores(
        series, {"score": (score_col, params.window)}, params.healthy_fraction
    )
    return _with_anomaly_flag(normalized, params.z_threshold)


def find_alarm_episodes(flags: DataFrame, blocks: BlockPartitioner) -> DataFrame:
    """Group consecutive flagged rows into episodes. An unflagged row ends an episode; a gap in cycles does not.

    Episodes are first found within each ``block``. Only those at a block boundary are then merged across blocks.
    """
    with_counts = flags.selectExpr(
        "*",
        f"count_if(NOT anomaly_flag) {blocks.over('ROWS UNBOUNDED PRECEDING')} AS n_quiet",
        f"count_if(NOT anomaly_flag) {blocks.over_all()} AS block_quiet",
    )
    # Keep each block's first segment even if it has no alarm, so that every block's unflagged rows are counted.
    segments = aggregate(
        with_counts.filter("anomaly_flag OR n_quiet = 1").withColumn(
            "run", F.expr("IF(anomaly_flag, n_quiet, 0)")
        ),
        [*blocks.keys, "block", "block_quiet", "run"],
        **{
            name: f"{func}({expr}) FILTER (WHERE anomaly_flag)"
            for name, (func, expr) in _EPISODE_AGGREGATES.items()
        },
    ).withColumn("inside", F.expr("IF(run IN (0, block_quiet), NULL, block)"))
    over_clause = f"OVER (PARTITION BY {comma_separated(blocks.keys)}, inside ORDER BY block RANGE UNBOUNDED PRECEDING)"
    numbered = segments.withColumn(
        "run",
        F.expr(f"run + sum(IF(run = 0, block_quiet, 0)) {over_clause} - block_quiet"),
    )
    agg_exprs = {
        name: f"{func}({name})" for name, (func, _) in _EPISODE_AGGREGATES.items()
    }
    return aggregate(
        numbered.filter("n_alarms > 0"), [*blocks.keys, "inside", "run"], **agg_exprs
    ).drop("inside", "run")


def _with_anomaly_flag(normalized: DataFrame, z_threshold: float) -> DataFrame:
    return normalized.selectExpr(
        "*", f"{alarm_below('score_normalized', z_threshold)} AS anomaly_flag"
    )
