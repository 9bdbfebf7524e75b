"""Ingest delivered text files into typed tables and prepare model input."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.grouping import aggregate
from wearwatch.operators.features import Scaler, fit_scaler_table
from wearwatch.operators.parsing import (
    parse_labels,
    parse_readings,
    filter_rejected_lines,
)
from wearwatch.operators.series import UnitSeries, deduplicate
from wearwatch.operators.windows import build_healthy_windows
from wearwatch.parameters import AutoencoderParams, StudyParams
from wearwatch.schema import CHANNELS, FLEET_UNIT_KEYS, UNIT_KEYS
from wearwatch.session import run_concurrently
from wearwatch.sources.tables import (
    read_telemetry,
    read_units,
    write_table,
    write_tables,
)
from wearwatch.sources.text_files import LABEL_KINDS, TELEMETRY_KINDS, Delivery, Listing


def read_series(
    spark: SparkSession,
    train: str | None = None,
    test: str | None = None,
    window: int = 1,
    one_fleet: bool = False,
) -> list[UnitSeries]:
    """Read the given telemetry tables concurrently, validating each schema and planning its partitioning.

    Either path may point to an ingested ``readings`` table, unless ``one_fleet`` is set.
    """

    def load_series(path: str, is_test: bool) -> UnitSeries:
        df, keys = (
            (read_telemetry(spark, path), UNIT_KEYS)
            if one_fleet
            else read_units(spark, path, is_test)
        )
        return UnitSeries.of(df, keys, window, has_copies=keys == UNIT_KEYS)

    sources = [
        (path, is_test) for path, is_test in ((train, False), (test, True)) if path
    ]
    return run_concurrently(
        spark, [partial(load_series, *source) for source in sources]
    )


def ingest_telemetry(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load telemetry files into ``readings``, and write lines without a valid key to ``quarantine``.

    Files whose names do not identify a fleet and kind are recorded in ``unlisted_files``.
    """
    return _run_loaders(Delivery.survey(spark, files), output, _load_readings)[0]


def ingest_labels(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load label files into ``labels``, and report malformed lines in ``unreadable_labels``."""
    return _run_loaders(Delivery.survey(spark, files), output, _load_labels)[0]


def ingest_files(
    spark: SparkSession, files: str, output: str, listing: Listing | None = None
) -> DataFrame:
    """Load the listed telemetry and label files, regardless of name, and record every file in the ``files`` table.

    Row, unit and missing-value counts are reported per loaded file. Without a listing, files are classified by name.
    Nothing is written if a listed file is missing or two files map to the same fleet and kind.
    """
    delivery = Delivery.survey(spark, files, listing)
    readings, labels = _run_loaders(delivery, output, _load_readings, _load_labels)
    null_count_expr = " + ".join(f"int({channel} IS NULL)" for channel in CHANNELS)
    combined_df = readings.selectExpr(
        *FLEET_UNIT_KEYS,
        "IF(is_test, 'test', 'train') AS kind",
        f"{null_count_expr} AS n_missing",
    ).union(labels.selectExpr(*FLEET_UNIT_KEYS, "'labels'", "int(rul IS NULL)"))
    count_exprs = {
        "n_rows": "count(*)",
        "n_units": "count(DISTINCT unit_id)",
        "n_missing": "sum(n_missing)",
    }
    file_stats_df = delivery.files().join(
        aggregate(combined_df, ["fleet_id", "kind"], **count_exprs),
        ["fleet_id", "kind"],
        "left",
    )
    zero_fill_exprs = (
        f"IF(status = 'loaded', coalesce({name}, 0), NULL) AS {name}"
        for name in count_exprs
    )
    return write_table(
        file_stats_df.selectExpr(
            "path", "status", "fleet_id", "kind", *zero_fill_exprs
        ),
        output,
        "files",
    )


def ingest_delivery(
    spark: SparkSession, files: str, output: str, window: int = 1
) -> tuple[UnitSeries, UnitSeries, DataFrame]:
    """Load all files for all fleets and return the training series, test series and labels."""
    _, labels = _run_loaders(
        Delivery.survey(spark, files), output, _load_readings, _load_labels
    )
    return (
        *read_series(spark, f"{output}/readings", f"{output}/readings", window),
        labels,
    )


def _run_loaders(
    delivery: Delivery, output: str, *loaders: Callable[[Delivery, str], DataFrame]
) -> list[DataFrame]:
    unlisted_df = delivery.files().filter("status = 'unlisted'").select("path")
    load_tasks = [partial(loader, delivery, output) for loader in loaders]
    return run_concurrently(
        delivery.spark,
        [*load_tasks, partial(write_table, unlisted_df, output, "unlisted_files")],
    )[:-1]


def _load_readings(delivery: Delivery, output: str) -> DataFrame:
    lines = delivery.lines(TELEMETRY_KINDS)
    tables = write_tables(
        output,
        readings=parse_readings(lines).drop("line_no"),
        quarantine=filter_rejected_lines(lines),
    )
    return tables["readings"]


def _load_labels(delivery: Delivery, output: str) -> DataFrame:
    labels = parse_labels(delivery.lines(LABEL_KINDS))
    malformed_df = labels.filter("rul IS NULL").drop("rul")
    return write_tables(
        output, labels=labels.drop("line_text"), unreadable_labels=malformed_df
    )["labels"]


def prepare_model_input(
    spark: SparkSession, files: str, output: str, params: StudyParams = StudyParams()
) -> DataFrame:
    """Build standardised model input from delivered files, writing ``train``, ``test``, ``labels`` and ``scaler``.

    Sensor selection and scaling are fitted on the training files only. For training readings, ``rul`` is
    the number of cycles until the unit's last cycle; for test readings, it is the unit's label.
    """
    train, test, labels = ingest_delivery(spark, files, output)
    scaler = Scaler.from_table(
        write_table(fit_scaler_table(train.rows, params.min_std), output, "scaler")
    )

    def to_model_input(df: DataFrame, is_test: bool) -> DataFrame:
        features_expr = f"{scaler.features()} AS features"
        return df.selectExpr(
            "fleet_id",
            f"{is_test} AS is_test",
            "unit_id",
            "cycles",
            "rul",
            features_expr,
        )

    tables = write_tables(
        output,
        train=to_model_input(train.with_remaining_life(), is_test=False),
        test=to_model_input(
            test.blocks.join(test.blocks.assign(test.rows), labels, "left"),
            is_test=True,
        ),
    )
    return tables["train"].unionByName(tables["test"])


def save_scaler(
    spark: SparkSession, train: str, output: str, params: StudyParams = StudyParams()
) -> DataFrame:
    """Fit the selected sensors' means and scales, and write them to ``scaler`` for use in later runs."""
    train_df, keys = read_units(spark, train, is_test=False)
    return write_table(
        fit_scaler_table(deduplicate(train_df, [*keys, "cycles"]), params.min_std),
        output,
        "scaler",
    )


def save_training_windows(
    spark: SparkSession,
    train: str,
    output: str,
    params: AutoencoderParams = AutoencoderParams(),
) -> DataFrame:
    """Write the complete, healthy, standardised windows to ``training_windows``."""
    (series,) = read_series(spark, train, window=params.span)
    scaler = Scaler.fit(series.readings(), params.min_std)
    blocks_df = series.select(*scaler.sensors).in_blocks()
    windows_df = build_healthy_windows(
        blocks_df, series.blocks, scaler, params.window_size, params.healthy_fraction
    )
    return write_table(windows_df, output, "training_windows")
