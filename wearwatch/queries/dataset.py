"""Table paths and readers for a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch import schema
from wearwatch.models.autoencoder import Autoencoder
from wearwatch.models.forest import Forest
from wearwatch.operators.parsing import parse_readings
from wearwatch.operators.series import UnitSeries
from wearwatch.parameters import AutoencoderParams, ForestParams
from wearwatch.plans.scoring import PretrainedDetectors
from wearwatch.session import run_concurrently
from wearwatch.sources import tables
from wearwatch.sources.storage import new_shared_path
from wearwatch.sources.text_files import restore_files

DEFAULT_SPAN = max(ForestParams().span, AutoencoderParams().span)


class Dataset:
    """Paths to the tables in a data directory, with helpers for loading them.

    Attributes:
        train: Telemetry of units that ran to failure.
        test: Telemetry of holdout units that are still in service.
        labels: Remaining useful life (RUL) of each holdout unit after its last reading.
        feed: Messages with later cycles and corrections for the holdout units.
        telemetry_lines, label_lines: Archived text files from additional fleets, one row per line.
        forest, autoencoder: Pretrained models.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.train = f"{data_dir}/train_telemetry.parquet"
        self.test = f"{data_dir}/test_telemetry.parquet"
        self.labels = f"{data_dir}/final_rul.parquet"
        self.feed = f"{data_dir}/telemetry_feed.parquet"
        self.telemetry_lines = f"{data_dir}/telemetry_lines.parquet"
        self.label_lines = f"{data_dir}/rul_lines.parquet"
        self.forest = f"{data_dir}/stored_forest.parquet"
        self.autoencoder = f"{data_dir}/stored_autoencoder.parquet"

    def output(self) -> str:
        """Return a new output directory path for a single job."""
        return new_shared_path(self.spark, "output")

    def rows(self, path: str) -> DataFrame:
        return tables.read_telemetry(self.spark, path)

    def series(self, path: str, window: int = DEFAULT_SPAN) -> UnitSeries:
        return UnitSeries.of(self.rows(path), window=window)

    def train_and_test(self) -> DataFrame:
        """Union the training and test telemetry, adding an ``is_test`` flag."""
        train = self.rows(self.train).selectExpr("false AS is_test", "*")
        return train.unionByName(
            self.rows(self.test).selectExpr("true AS is_test", "*")
        )

    def final_lives(self) -> DataFrame:
        return tables.read_labels(self.spark, self.labels)

    def messages(self) -> DataFrame:
        return tables.read_feed(self.spark, self.feed)

    def with_forest(self, *paths: str) -> list:
        """Return the pretrained forest, followed by a ``UnitSeries`` for each path."""
        return self._beside(partial(Forest.read, self.spark, self.forest), paths)

    def with_autoencoder(self, *paths: str) -> list:
        """Return the pretrained autoencoder, followed by a ``UnitSeries`` for each path."""
        return self._beside(
            partial(Autoencoder.read, self.spark, self.autoencoder), paths
        )

    def with_detectors(self, *paths: str) -> list:
        """Return both models as ``PretrainedDetectors``, followed by a ``UnitSeries`` for each path."""
        return self._beside(
            partial(
                PretrainedDetectors.read, self.spark, self.forest, self.autoencoder
            ),
            paths,
        )

    def archived_telemetry(self) -> DataFrame:
        return tables.read_table(
            self.spark, self.telemetry_lines, schema.TELEMETRY_LINE_SCHEMA
        )

    def archived_labels(self) -> DataFrame:
        return tables.read_table(self.spark, self.label_lines, schema.LABEL_LINE_SCHEMA)

    def restored_files(self, *archives: DataFrame) -> str:
        """Restore the archived lines to text files in a new directory and return its path."""
        output_dir = new_shared_path(self.spark, "files")
        run_concurrently(
            self.spark,
            [
                partial(restore_files, lines, f"{output_dir}/{i}")
                for i, lines in enumerate(archives)
            ],
        )
        return output_dir

    def delivered_files(self) -> str:
        """Restore all archived telemetry and label files and return their directory."""
        return self.restored_files(self.archived_telemetry(), self.archived_labels())

    def ingested_training_fleets(self) -> str:
        """Parse the archived training files into a new readings table and return its path."""
        output_dir = self.output()
        readings = parse_readings(self.archived_telemetry().filter("NOT is_test"))
        tables.write_table(readings.drop("line_no"), output_dir, "readings")
        return f"{output_dir}/readings"

    def _beside(self, read_model: Callable, paths: Sequence[str]) -> list:
        return run_concurrently(
            self.spark, [read_model, *(partial(self.series, path) for path in paths)]
        )
