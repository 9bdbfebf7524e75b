"""Queries for sensor statistics, labels, sliding windows and model-free single-sensor detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.rules import alarm_above, alarm_below
from wearwatch.functions.values import FINITE_CHANNELS
from wearwatch.operators import (
    alarms,
    distributions,
    evaluation,
    features,
    lifecycle,
    windows,
)
from wearwatch.operators.features import SENSOR_NAME_EXPR, Scaler
from wearwatch.operators.series import deduplicate
from wearwatch.parameters import AutoencoderParams, ForestParams
from wearwatch.plans import ingest
from wearwatch.queries.dataset import Dataset
from wearwatch.schema import READING_KEYS, SENSORS, UNIT_KEYS
from wearwatch.sources.tables import create_local_df

ALARM_PARAMS = ForestParams()
# Sensor values have few decimal places, so a z-score can equal a threshold exactly. Round to this
# many decimal places so floating-point error does not affect the comparison.
Z_DECIMALS = 6


def select_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensors have enough variance in the training data to be used as features."""
    data = Dataset(spark, data_dir)
    moments = features.fill_missing_sensors(
        features.compute_sensor_moments(deduplicate(data.rows(data.train)))
    )
    return features.assess_sensors(moments).select(
        "sensor", "n_values", "sample_std", "kept", "position"
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean and scale used to standardise each selected sensor, and save them for later runs."""
    data = Dataset(spark, data_dir)
    return ingest.save_scaler(spark, data.train, data.output())


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and holdout feature vectors, fitting sensor selection and scaling on training data only."""
    data = Dataset(spark, data_dir)
    scaler = Scaler.fit(deduplicate(data.rows(data.train)))
    readings = deduplicate(data.train_and_test(), ["is_test", *READING_KEYS])
    return readings.selectExpr(
        "is_test", *READING_KEYS, f"{scaler.features()} AS features"
    )


def unit_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failed unit's lifetime and its counts of healthy and near-failure readings."""
    data = Dataset(spark, data_dir)
    return lifecycle.compute_lifetimes(data.series(data.train, window=1))


def remaining_life_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each training reading with its remaining useful life, healthy flag and near-failure ground truth."""
    data = Dataset(spark, data_dir)
    return lifecycle.label_readings(data.series(data.train, window=1))


def healthy_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training unit's early-life readings, which define normal behaviour. Missing values are null."""
    data = Dataset(spark, data_dir)
    return lifecycle.filter_healthy_readings(
        data.series(data.train, window=1).select(*FINITE_CHANNELS)
    )


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all sliding windows of standardised training readings in the autoencoder's input format."""
    data = Dataset(spark, data_dir)
    series = data.series(data.train)
    scaler = Scaler.fit(series.readings())
    ordered_df = series.select(*scaler.sensors).in_blocks()
    return windows.build_sliding_windows(
        ordered_df, series.blocks, scaler, AutoencoderParams.window_size
    ).drop("is_complete")


def healthy_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autoencoder's training set from complete windows in each unit's initial healthy period."""
    data = Dataset(spark, data_dir)
    return ingest.save_training_windows(spark, data.train, data.output())


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor's distribution in the training and holdout sets, with exact quartiles."""
    readings = deduplicate(
        Dataset(spark, data_dir).train_and_test(), ["is_test", *READING_KEYS]
    )
    groups = spark.sql("SELECT explode(array(false, true)) AS is_test").selectExpr(
        "is_test", f"explode(sequence(1, {len(SENSORS)})) AS sensor_no"
    )
    summary = distributions.describe(
        features.unpivot_sensors(readings, ["is_test"]), "value", groups.columns
    )
    return groups.join(summary, groups.columns, "left").selectExpr(
        "is_test",
        f"{SENSOR_NAME_EXPR} AS sensor",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_missing, 0) AS n_missing",
        "mean",
        "std",
        "min AS min_value",
        *distributions.QUARTILES,
        "max AS max_value",
    )


def sensor_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quartiles in the early-life, mid-life and near-failure phases."""
    data = Dataset(spark, data_dir)
    unpivoted_df = features.unpivot_sensors(
        lifecycle.with_phase(data.series(data.train, window=1)), ["phase"], packed=True
    )
    quartiles = distributions.QUARTILES
    quantiles_df = distributions.estimate_quantiles(
        unpivoted_df, "value", list(quartiles.values()), ["sensor_no", "phase"]
    )
    quartile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(quartiles)
    ]
    non_empty_df = quantiles_df.filter("n_values > 0")
    return non_empty_df.selectExpr(
        f"{SENSOR_NAME_EXPR} AS sensor",
        "phase",
        "n_values",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def sensor_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing rolling mean of every sensor for each training unit."""
    data = Dataset(spark, data_dir)
    series = data.series(data.train, ALARM_PARAMS.window).select(*SENSORS)
    rolling_specs = {
        f"rolling_{sensor_no}": (sensor, ALARM_PARAMS.window)
        for sensor_no, sensor in enumerate(SENSORS, 1)
    }
    return windows.compute_rolling_means(
        series.in_blocks(), series.blocks, rolling_specs
    ).select(*READING_KEYS, *rolling_specs)


def sensor_first_alarms(
    spark: SparkSession, data_dir: str, sensor: str = "sensor_3"
) -> DataFrame:
    """Return the lead time of each unit's first low z-score alarm on a sensor that decreases with wear."""
    data = Dataset(spark, data_dir)
    series = data.series(data.train, ALARM_PARAMS.window).select(sensor)
    zscores = alarms.with_unit_zscores(
        series, {sensor: (sensor, ALARM_PARAMS.window)}, ALARM_PARAMS.healthy_fraction
    )
    flagged_df = zscores.filter(
        alarm_below(_zscore_expr(sensor), ALARM_PARAMS.z_threshold)
    )
    return aggregate(
        flagged_df,
        UNIT_KEYS,
        first_alarm_cycle="min(cycles)",
        lead_time="max(rul)",
        n_alarms="count(*)",
    )


def sensor_detector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate low and high z-score alarms on each selected sensor individually, as a benchmark for the models."""
    data = Dataset(spark, data_dir)
    series = data.series(data.train, ALARM_PARAMS.window)
    selected_sensors = Scaler.fit(series.readings()).sensors
    if not selected_sensors:
        return create_local_df(
            spark, [], f"sensor string, direction string, {evaluation.METRICS_SCHEMA}"
        )
    rolling_specs = {
        sensor: (sensor, ALARM_PARAMS.window) for sensor in selected_sensors
    }
    rules = [
        (
            {"sensor": sensor, "direction": direction},
            alarm_fn(_zscore_expr(sensor), sign * ALARM_PARAMS.z_threshold),
        )
        for sensor in selected_sensors
        for direction, alarm_fn, sign in (
            ("low", alarm_below, 1),
            ("high", alarm_above, -1),
        )
    ]
    return evaluation.compare_rules(
        alarms.with_unit_zscores(
            series.select(*selected_sensors),
            rolling_specs,
            ALARM_PARAMS.healthy_fraction,
        ),
        rules,
    )


def _zscore_expr(sensor: str) -> str:
    return f"rint({sensor}_normalized * 1e{Z_DECIMALS}) / 1e{Z_DECIMALS}"
