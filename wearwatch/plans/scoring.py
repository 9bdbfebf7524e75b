"""Generate alarms from pretrained models, loaded from a tree table and a tensor table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.rules import alarm_above, alarm_below, zscore
from wearwatch.models.autoencoder import Autoencoder, compute_window_errors
from wearwatch.models.forest import Forest
from wearwatch.operators import alarms
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.operators.distributions import exact_quantiles
from wearwatch.operators.messages import current_readings
from wearwatch.operators.series import UnitSeries, get_latest_readings
from wearwatch.operators.windows import with_rolling_means
from wearwatch.parameters import AutoencoderParams, ForestParams
from wearwatch.plans.ingest import read_series
from wearwatch.schema import sensor_name
from wearwatch.session import run_concurrently
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import (
    read_baselines,
    read_feed,
    read_telemetry,
    write_table,
)


@dataclass(frozen=True)
class PretrainedDetectors:
    """A forest and an autoencoder, with the alarm rules to apply to their scores."""

    forest: Forest
    autoencoder: Autoencoder
    forest_rule: ForestParams = ForestParams()
    autoencoder_rule: AutoencoderParams = AutoencoderParams()

    NAMES = ("forest", "autoencoder")

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        forest: str,
        autoencoder: str,
        forest_rule: ForestParams = ForestParams(),
        autoencoder_rule: AutoencoderParams = AutoencoderParams(),
    ) -> PretrainedDetectors:
        window_size = autoencoder_rule.window_size
        read_tasks = [
            lambda: Forest.read(spark, forest),
            lambda: Autoencoder.read(spark, autoencoder, window_size),
        ]
        return cls(*run_concurrently(spark, read_tasks), forest_rule, autoencoder_rule)

    @property
    def span(self) -> int:
        return max(self.forest_rule.span, self.autoencoder.window_size)

    @property
    def sensors(self) -> list[str]:
        return list(
            dict.fromkeys(
                [*map(sensor_name, self.forest.sensors), *self.autoencoder.sensors]
            )
        )

    def baselines(self, train: UnitSeries) -> DataFrame:
        return compute_forest_baselines(train, self.forest, self.forest_rule)

    def flag(
        self, series: UnitSeries, baselines: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return each detector's anomaly flags, keyed by detector name."""
        return {
            "forest": compute_forest_flags(
                series, self.forest, baselines, self.forest_rule
            ),
            "autoencoder": self.autoencoder.flag(
                series, self.autoencoder_rule.threshold
            ),
        }

    def flag_side_by_side(
        self,
        series: UnitSeries,
        baselines: DataFrame,
        condition: str = "true",
        how: str = "left",
    ) -> DataFrame:
        """Apply both detectors to the readings that match ``condition``. An inner join drops units without a baseline.

        Adds ``rul``, ``score_normalized``, ``reconstruction_error``, ``forest_flag`` and ``autoencoder_flag``.
        """
        passthrough_cols = [
            name for name in series.rows.columns if name not in self.sensors
        ]
        blocks_df = series.with_rows(self.forest.score(series.rows)).in_blocks()
        smoothed_df = with_rolling_means(
            blocks_df,
            series.blocks,
            {"score_rolling": ("raw_score", self.forest_rule.window)},
        )
        models = {"reconstruction_error": self.autoencoder}
        scored_df = compute_window_errors(
            smoothed_df,
            series.blocks,
            models,
            [*passthrough_cols, "block", "rul", "score_rolling"],
            condition,
        )
        zscore_expr = zscore("score_rolling", "score_mean", "score_std")
        return series.blocks.join(scored_df, baselines, how).selectExpr(
            *passthrough_cols,
            "rul",
            f"{zscore_expr} AS score_normalized",
            "reconstruction_error",
            f"{alarm_below(zscore_expr, self.forest_rule.z_threshold)} AS forest_flag",
            f"{alarm_above('reconstruction_error', self.autoencoder_rule.threshold)} AS autoencoder_flag",
        )


def compute_score_offsets(
    df: DataFrame,
    forest: Forest,
    contaminations: Sequence[float] = (ForestParams.contamination,),
) -> tuple[int, list[float | None]]:
    """Return the number of scored readings and the exact raw-score quantile for each contamination rate."""
    return exact_quantiles(
        materialize(forest.score_readings(df).select("raw_score")),
        "raw_score",
        contaminations,
    )


def compute_forest_baselines(
    train: UnitSeries, forest: Forest, params: ForestParams = ForestParams()
) -> DataFrame:
    """Compute each training unit's baseline mean and standard deviation of smoothed raw scores.

    If healthy readings can be filtered at scan time, only those are scored. For larger fleets, scoring
    every reading is cheaper than shuffling all sensor columns just to compute lifetimes.
    """
    if healthy_series := train.healthy_start(params.healthy_fraction):
        smoothed_df = alarms.smooth_scores(
            forest.score_series(healthy_series), "raw_score", params.window
        )
        return alarms.aggregate_baselines(smoothed_df, train.keys)
    return alarms.compute_unit_baselines(
        forest.score_series(train), "raw_score", params
    )


def compute_forest_flags(
    series: UnitSeries,
    forest: Forest,
    baselines: DataFrame | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Score, smooth and flag readings against ``baselines``, or against each unit's early readings if omitted."""
    scores = forest.score_series(series)
    if baselines is None:
        return alarms.flag_against_own_baseline(scores, "raw_score", params)
    smoothed_df = alarms.smooth_scores(scores, "raw_score", params.window)
    return alarms.flag_against_baselines(
        smoothed_df, series.blocks, baselines, params.z_threshold
    )


def save_baselines(
    spark: SparkSession,
    train: str,
    forest: str,
    output: str,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Compute each training unit's baseline with a pretrained forest, and write it to ``baselines`` for later runs."""
    (series,) = read_series(spark, train, window=params.span)
    return write_table(
        compute_forest_baselines(series, Forest.read(spark, forest), params),
        output,
        "baselines",
    )


def predict_with_forest(
    spark: SparkSession,
    telemetry: str,
    forest: str,
    output: str,
    baselines: str | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Write ``flags`` from a pretrained forest, using saved baselines or, if omitted, each unit's early readings."""
    (series,) = read_series(spark, test=telemetry, window=params.span)
    baselines_df = baselines and read_baselines(spark, baselines, series.keys)
    flags_df = compute_forest_flags(
        series, Forest.read(spark, forest), baselines_df, params
    )
    return write_table(
        flags_df.select(*series.keys, "cycles", "raw_score", *alarms.ALARM_COLUMNS),
        output,
        "flags",
    )


def predict_with_autoencoder(
    spark: SparkSession,
    telemetry: str,
    autoencoder: str,
    output: str,
    params: AutoencoderParams = AutoencoderParams(),
) -> DataFrame:
    """Score every window with a pretrained autoencoder and write the results to ``flags``."""
    (series,) = read_series(spark, test=telemetry, window=params.span)
    flags_df = Autoencoder.read(spark, autoencoder, params.window_size).flag(
        series, params.threshold
    )
    return write_table(
        flags_df.select(*series.keys, "cycles", "reconstruction_error", "anomaly_flag"),
        output,
        "flags",
    )


def save_watchlist(
    spark: SparkSession,
    train: str,
    test: str,
    feed: str,
    forest: str,
    autoencoder: str,
    output: str,
    forest_rule: ForestParams = ForestParams(),
    autoencoder_rule: AutoencoderParams = AutoencoderParams(),
) -> DataFrame:
    """Write the in-service units whose latest reading triggers an alarm to ``watchlist``, ranked by urgency.

    Units flagged by both detectors rank first. Within each group, units are ranked by descending reconstruction error.
    """
    detectors = PretrainedDetectors.read(
        spark, forest, autoencoder, forest_rule, autoencoder_rule
    )
    baselines = detectors.baselines(
        *read_series(spark, train, window=detectors.span, one_fleet=True)
    )
    readings = current_readings(
        read_telemetry(spark, test), read_feed(spark, feed), detectors.sensors
    )
    latest_df = detectors.flag_side_by_side(
        get_latest_readings(readings, detectors.span), baselines, "rul = 0"
    )
    # Negated errors are never positive, so coalescing to 1 sorts units with a null error last.
    urgency_expr = "struct(NOT (forest_flag AND autoencoder_flag), coalesce(-reconstruction_error, 1), unit_id) AS urgency"
    flagged_df = materialize(
        latest_df.filter("forest_flag OR autoencoder_flag").selectExpr(
            "*", urgency_expr, "0 AS everything"
        )
    )
    partitioner = BlockPartitioner.plan(flagged_df, ["everything"], "urgency")
    ranked_df = partitioner.with_running_sums(partitioner.assign(flagged_df), rank="1")
    prediction_cols = [
        "score_normalized",
        "reconstruction_error",
        "forest_flag",
        "autoencoder_flag",
    ]
    return write_table(
        ranked_df.selectExpr(
            "unit_id", "cycles AS last_cycle", *prediction_cols, "rank"
        ),
        output,
        "watchlist",
    )
