"""Queries that train, tune and evaluate detectors on the dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.training import HISTORY_SCHEMA
from wearwatch.operators.search import leaderboard
from wearwatch.parameters import AutoencoderParams, ForestParams
from wearwatch.plans import deployment, detection, fitting, ingest, tuning
from wearwatch.queries.dataset import Dataset
from wearwatch.session import run_concurrently
from wearwatch.sources.tables import read_table


def forest_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the isolation forest on the training units and return an anomaly flag for each of their cycles."""
    data = Dataset(spark, data_dir)
    return detection.train_and_report(spark, data.train, data.output(), ForestParams())


def autoencoder_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder on healthy windows and return an anomaly flag for every window of the training units."""
    data = Dataset(spark, data_dir)
    return detection.train_and_report(
        spark, data.train, data.output(), AutoencoderParams()
    )


def forest_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the isolation forest on the training units and flag anomalies in the labelled holdout units."""
    data = Dataset(spark, data_dir)
    return detection.evaluate_on_holdout(
        spark, data.train, data.test, data.labels, data.output(), ForestParams()
    )


def autoencoder_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder on the training units and flag anomalous windows in the labelled holdout units."""
    data = Dataset(spark, data_dir)
    return detection.evaluate_on_holdout(
        spark, data.train, data.test, data.labels, data.output(), AutoencoderParams()
    )


def forest_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the isolation forest pipeline end to end, from raw text files to a report with one row per unit."""
    data = Dataset(spark, data_dir)
    return detection.study_files(
        spark, data.delivered_files(), data.output(), ForestParams()
    )


def autoencoder_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the autoencoder pipeline without early stopping, from raw text files to a report with one row per unit."""
    data = Dataset(spark, data_dir)
    return detection.study_files(
        spark, data.delivered_files(), data.output(), AutoencoderParams(patience=None)
    )


def detector_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both detectors on the same telemetry and compare their precision, recall, F1 and lead time."""
    data = Dataset(spark, data_dir)
    return detection.compare_on_training(spark, data.train, data.output())


def detector_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both detectors on the training units and compare their alarms on the holdout units."""
    data = Dataset(spark, data_dir)
    return detection.compare_on_holdout(
        spark, data.train, data.test, data.labels, data.output()
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest grid search and rank its 108 candidates by detection metrics."""
    data = Dataset(spark, data_dir)
    return tuning.search_forests(spark, data.train, data.output())


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates from the forest grid search, in rank order."""
    return leaderboard(forest_grid_search(spark, data_dir))


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best forest candidate by F1, recall and precision, breaking ties by grid order."""
    return leaderboard(forest_grid_search(spark, data_dir), 1)


def autoencoder_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the autoencoder grid search and rank its 48 candidates by detection metrics."""
    data = Dataset(spark, data_dir)
    return tuning.search_autoencoders(spark, data.train, data.output())


def forest_tuned_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the best forest from the grid search by the remaining useful life of the holdout units it flags."""
    data = Dataset(spark, data_dir)
    return tuning.tune_forest_and_evaluate(
        spark, data.train, data.test, data.labels, data.output()
    )


def forest_unit_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest detector with five-fold cross-validation, grouped by unit."""
    data = Dataset(spark, data_dir)
    return tuning.cross_validate_forest(spark, data.train, data.output())


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the training fleet, save it and return its nodes."""
    data = Dataset(spark, data_dir)
    return fitting.fit_forest(spark, data.train, data.output())


def autoencoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an autoencoder on all healthy windows, save it and return its tensors."""
    data = Dataset(spark, data_dir)
    return fitting.fit_autoencoder(spark, data.train, data.output())


def autoencoder_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch loss of a resumable training run, up to the stopping epoch."""
    data = Dataset(spark, data_dir)
    output_dir = data.output()
    fitting.fit_autoencoder(spark, data.train, output_dir)
    return read_table(spark, f"{output_dir}/history", HISTORY_SCHEMA)


def forest_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate forest detector on each fleet's training file and return its metrics."""
    data = Dataset(spark, data_dir)
    return fitting.fit_fleet_forests(
        spark, data.ingested_training_fleets(), data.output()
    )


def autoencoder_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate autoencoder on each fleet's training file and return its metrics."""
    data = Dataset(spark, data_dir)
    return fitting.fit_fleet_autoencoders(
        spark, data.ingested_training_fleets(), data.output()
    )


def per_fleet_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading in each fleet's test file with that fleet's saved forest and autoencoder."""
    data = Dataset(spark, data_dir)
    ingest_dir = data.output()
    forest_dir = data.output()
    autoencoder_dir = data.output()
    ingest.ingest_files(spark, data.delivered_files(), ingest_dir)
    readings_path = f"{ingest_dir}/readings"
    fit_jobs = (
        (fitting.fit_fleet_forests, forest_dir),
        (fitting.fit_fleet_autoencoders, autoencoder_dir),
    )
    run_concurrently(
        spark,
        [
            partial(fit, spark, readings_path, output_dir)
            for fit, output_dir in fit_jobs
        ],
    )
    return deployment.predict_per_fleet(
        spark,
        readings_path,
        f"{ingest_dir}/labels",
        forest_dir,
        autoencoder_dir,
        data.output(),
    )


def forest_files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a forest on the fleets' training files, save the best model and score every test reading."""
    data = Dataset(spark, data_dir)
    return deployment.deploy_forest(spark, data.delivered_files(), data.output())


def autoencoder_files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune an autoencoder on the fleets' training files, save the best model and score every test reading."""
    data = Dataset(spark, data_dir)
    return deployment.deploy_autoencoder(spark, data.delivered_files(), data.output())
