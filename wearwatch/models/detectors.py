"""Fitted detectors: a model together with everything needed to raise alarms on new readings."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.values import literal
from wearwatch.models.autoencoder import Autoencoder
from wearwatch.models.forest import Forest
from wearwatch.models.forest_growth import grow_forest, sample_pool
from wearwatch.models.training import HISTORY_SCHEMA, build_loss_history, train
from wearwatch.models.training_set import cache_healthy_training_set
from wearwatch.operators import alarms
from wearwatch.operators.distributions import exact_quantiles
from wearwatch.operators.features import Scaler
from wearwatch.operators.series import UnitSeries
from wearwatch.parameters import AutoencoderParams, DetectorParams, ForestParams
from wearwatch.schema import TENSOR_SCHEMA, require_unit_keys, sensor_number
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import (
    read_table,
    create_local_df,
    write_table,
    write_tables,
)


def fit_trees(series: UnitSeries, scaler: Scaler, params: ForestParams) -> Forest:
    """Fit only the trees, for callers that need alarms but not the score offset."""
    return load_forest(
        grow_forest(sample_pool(series, scaler, params), scaler, params), scaler
    )


def load_forest(trees: DataFrame, scaler: Scaler) -> Forest:
    """Load a forest that requires all of the scaler's features, including those that no tree splits on."""
    return Forest.from_table(trees, [sensor_number(name) for name in scaler.sensors])


@dataclass(frozen=True)
class ForestDetector:
    """An isolation forest whose smoothed scores are compared with each unit's healthy baseline.

    Attributes:
        trees: The table of fitted trees, which ``forest`` holds in memory.
        offset: The raw score that maps to anomaly score 0; None if no training reading had a score.
        baselines: One row per training unit, in raw scores. Kept as a DataFrame because it grows with the fleet.
    """

    params: ForestParams
    scaler: Scaler
    trees: DataFrame
    forest: Forest
    offset: float | None
    baselines: DataFrame

    NAME = "forest"
    SCORE = "anomaly_score"
    RESULT = (SCORE, *alarms.ALARM_COLUMNS)

    @classmethod
    def fit(
        cls,
        series: UnitSeries,
        params: ForestParams = ForestParams(),
        scaler: Scaler | None = None,
    ) -> ForestDetector:
        """Fit on run-to-failure readings. Sensors and scaling are learned from them unless ``scaler`` is given."""
        return cls.fit_and_flag(series, params, scaler)[0]

    @classmethod
    def fit_and_flag(
        cls,
        series: UnitSeries,
        params: ForestParams = ForestParams(),
        scaler: Scaler | None = None,
    ) -> tuple[ForestDetector, DataFrame]:
        """Fit the detector and flag the training readings, reusing the scores computed during fitting."""
        scaler = scaler or Scaler.fit(series.readings(), params.min_std)
        trees = materialize(
            grow_forest(sample_pool(series, scaler, params), scaler, params)
        )
        forest = load_forest(trees, scaler)
        raw_scores = series.with_rows(
            materialize(forest.score_series(series).readings()), has_copies=False
        )
        _, (offset,) = exact_quantiles(
            raw_scores.rows, "raw_score", [params.contamination]
        )
        detector = cls(
            params,
            scaler,
            trees,
            forest,
            offset,
            alarms.compute_unit_baselines(raw_scores, "raw_score", params),
        )
        return detector, alarms.flag_against_own_baseline(
            _centre_scores(raw_scores, offset), "anomaly_score", params
        )

    def score(self, series: UnitSeries) -> UnitSeries:
        """Compute each reading's ``anomaly_score``, which is negative for outliers."""
        return _centre_scores(self.forest.score_series(series), self.offset)

    def flag(self, series: UnitSeries, every_reading: bool = False) -> DataFrame:
        """Flag the readings of units whose key matches a training unit. ``every_reading`` also keeps unmatched ones."""
        smoothed = alarms.smooth_scores(
            self.score(series), "anomaly_score", self.params.window
        )
        baselines = require_unit_keys(
            self.baselines, series.keys, "The forest's baselines"
        )
        centred = baselines.selectExpr(
            *series.keys,
            f"score_mean - {literal(self.offset)} AS score_mean",
            "score_std",
        )
        join_type = "left" if every_reading else "inner"
        return alarms.flag_against_baselines(
            smoothed, series.blocks, centred, self.params.z_threshold, join_type
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector. The ``trees`` and ``baselines`` tables are also valid scoring and streaming job inputs."""
        scaler_df = create_local_df(spark, self.scaler.records(), Scaler.SCHEMA)
        write_tables(
            folder,
            trees=self.trees,
            scaler=scaler_df.coalesce(1),
            baselines=self.baselines,
        )
        save_settings(spark, folder, self.params, offset=self.offset)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForestDetector:
        settings = load_settings(spark, folder)
        trees = read_table(spark, f"{folder}/trees")
        baselines = read_table(spark, f"{folder}/baselines")
        scaler = Scaler.from_table(read_table(spark, f"{folder}/scaler"))
        params = ForestParams(**settings["params"])
        return cls(
            params,
            scaler,
            trees,
            load_forest(trees, scaler),
            settings["offset"],
            baselines,
        )


@dataclass(frozen=True)
class AutoencoderDetector:
    """An autoencoder trained on healthy windows, with one error threshold for all units."""

    params: AutoencoderParams
    model: Autoencoder
    n_windows: int
    losses: Sequence[float]

    NAME = "autoencoder"
    SCORE = "reconstruction_error"
    RESULT = (SCORE, "anomaly_flag")

    @classmethod
    def fit(
        cls,
        series: UnitSeries,
        params: AutoencoderParams = AutoencoderParams(),
        scaler: Scaler | None = None,
        progress: str | None = None,
    ) -> AutoencoderDetector:
        """Train on run-to-failure readings. Set ``progress`` to a checkpoint folder to make training resumable.

        Raises ``NoTrainingWindows`` if no unit has a complete healthy window.
        """
        scaler = (scaler or Scaler.fit(series.readings(), params.min_std)).repeatable()
        with cache_healthy_training_set(series, scaler, params) as windows:
            state = train(windows, params, progress=progress)
        model = Autoencoder(
            scaler, params.hidden_size, state.weights, params.window_size
        )
        return cls(params, model, windows.n_windows, state.losses)

    @classmethod
    def fit_and_flag(
        cls,
        series: UnitSeries,
        params: AutoencoderParams = AutoencoderParams(),
        scaler: Scaler | None = None,
    ) -> tuple[AutoencoderDetector, DataFrame]:
        """Fit the detector and flag every window of the training series, healthy or not."""
        detector = cls.fit(series, params, scaler)
        return detector, detector.flag(series)

    def flag(self, series: UnitSeries, every_reading: bool = False) -> DataFrame:
        """Flag the readings that end a window, or all with ``every_reading``. Requires no labels or baselines."""
        return self.model.flag(
            series, self.params.threshold, every_reading=every_reading
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per completed epoch, including the early stopping state."""
        epochs = [
            epoch | {"n_windows": self.n_windows}
            for epoch in build_loss_history(self.losses, self.params)
        ]
        return create_local_df(spark, epochs, HISTORY_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector. The ``tensors`` table (weights and scaler) is also a valid scoring job input."""
        write_table(
            create_local_df(spark, self.model.records(), TENSOR_SCHEMA).coalesce(1),
            folder,
            "tensors",
        )
        save_settings(
            spark, folder, self.params, n_windows=self.n_windows, losses=self.losses
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> AutoencoderDetector:
        settings = load_settings(spark, folder)
        params = AutoencoderParams(**settings["params"])
        model = Autoencoder.from_table(
            read_table(spark, f"{folder}/tensors"), params.window_size, np.float32
        )
        return cls(params, model, settings["n_windows"], tuple(settings["losses"]))


Detector = ForestDetector | AutoencoderDetector


def get_detector_class(params: DetectorParams) -> type[Detector]:
    return ForestDetector if isinstance(params, ForestParams) else AutoencoderDetector


def load_detector(spark: SparkSession, folder: str) -> Detector:
    """Load the detector saved in ``folder``, using the type recorded in its settings."""
    is_forest = load_settings(spark, folder)["detector"] == ForestDetector.NAME
    return (ForestDetector if is_forest else AutoencoderDetector).load(spark, folder)


def _centre_scores(raw_scores: UnitSeries, offset: float | None) -> UnitSeries:
    return raw_scores.select(f"raw_score - {literal(offset)} AS anomaly_score")


def save_settings(
    spark: SparkSession, folder: str, params: DetectorParams, **metadata
) -> None:
    settings = {
        "detector": get_detector_class(params).NAME,
        "params": asdict(params),
        **metadata,
    }
    write_table(
        create_local_df(spark, [{"json": json.dumps(settings)}], "json string"),
        folder,
        "settings",
    )


def load_settings(spark: SparkSession, folder: str) -> dict:
    return json.loads(
        read_table(spark, f"{folder}/settings", "json string").first().json
    )
