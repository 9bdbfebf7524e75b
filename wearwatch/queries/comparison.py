"""Queries comparing the pretrained isolation forest and autoencoder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.autoencoder import compute_window_errors
from wearwatch.operators import alarms, evaluation
from wearwatch.operators.series import UnitSeries
from wearwatch.plans import scoring
from wearwatch.queries.dataset import Dataset
from wearwatch.schema import READING_KEYS

DETECTORS = scoring.PretrainedDetectors.NAMES


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level precision, recall and F1 per detector, with near-failure cycles as the positive class."""
    return evaluation.compute_detection_metrics(
        _training_outcomes(Dataset(spark, data_dir)), DETECTORS
    )


def alarm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alarm on the training units, with the z-score or reconstruction error that triggered it."""
    flags = _training_flags(
        Dataset(spark, data_dir),
        forest="score_normalized",
        autoencoder="reconstruction_error",
    )
    return evaluation.alarm_rows(flags).selectExpr(
        "detector", *READING_KEYS, "rul", "value AS alarm_value"
    )


def first_alarm_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cycles from first alarm to failure, per detector and training unit."""
    alarmed_df = _training_outcomes(Dataset(spark, data_dir)).filter("n_alarms > 0")
    false_alarms_expr = "n_alarms - n_true_alarms AS n_false_alarms"
    return alarmed_df.selectExpr(
        "detector",
        "unit_id",
        "first_alarm_cycle",
        "lead_time",
        "n_alarms",
        false_alarms_expr,
    )


def lead_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fleet-wide lead times and count missed failures for each detector."""
    data = Dataset(spark, data_dir)
    summary = evaluation.summarise_lead_times(_training_outcomes(data), DETECTORS)
    missed_units_expr = f"{data.rows(data.train).select('unit_id').distinct().count()}L - alarmed_units AS missed_units"
    return summary.selectExpr(
        "detector",
        "alarmed_units",
        missed_units_expr,
        "* EXCEPT (detector, alarmed_units)",
    )


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training units by first-alarm lead time, using 20 equal-width bins per detector."""
    return evaluation.bin_lead_times(_training_outcomes(Dataset(spark, data_dir)))


def degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide scores and alarm rates by remaining useful life (RUL)."""
    flags = _training_flags(
        Dataset(spark, data_dir), forest="raw_score", autoencoder="reconstruction_error"
    )
    return evaluation.aggregate_by_rul(flags, "value")


def best_alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all possible thresholds for the one that maximises each detector's F1."""
    # Alarms trigger on high errors but low z-scores, so negate the errors to search in the same direction.
    flags = _training_flags(
        Dataset(spark, data_dir),
        forest="score_normalized",
        autoencoder="-reconstruction_error",
    )
    threshold_expr = "IF(detector = 'autoencoder', 0 - cut, cut) AS cut"
    return evaluation.find_best_thresholds(flags, "value").selectExpr(
        "detector", threshold_expr, "* EXCEPT (detector, cut)"
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alarms into episodes to distinguish transient alarms from those that persist until failure."""
    data = Dataset(spark, data_dir)
    detectors, train = data.with_detectors(data.train)
    episodes = {
        name: alarms.find_alarm_episodes(flags, train.blocks)
        for name, flags in detectors.flag(train).items()
    }
    return evaluation.union_by_detector(**episodes)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each detector and their AND/OR combinations on the rows evaluated by both."""
    data = Dataset(spark, data_dir)
    detectors, train = data.with_detectors(data.train)
    inputs = train.select(*detectors.sensors)
    full_window_predicate = f"position >= {detectors.autoencoder.window_size}"
    joined_flags = detectors.flag_side_by_side(
        inputs, detectors.baselines(train), full_window_predicate, "inner"
    )
    rules = {name: f"{name}_flag" for name in DETECTORS}
    rules |= {
        "both": "forest_flag AND autoencoder_flag",
        "either": "forest_flag OR autoencoder_flag",
    }
    return evaluation.compare_rules(
        joined_flags, [({"alarm_rule": name}, flag) for name, flag in rules.items()]
    )


def unit_traces(
    spark: SparkSession, data_dir: str, unit_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return RUL and both unsmoothed scores per cycle for the given training units (default: the five lowest IDs)."""
    data = Dataset(spark, data_dir)
    (detectors,) = data.with_detectors()
    df = data.rows(data.train)
    selected_df = df.filter(
        evaluation.lowest_units_predicate(df)
        if unit_ids is None
        else df.unit_id.isin(list(unit_ids))
    )
    series = UnitSeries.of(selected_df, window=detectors.span).with_rows(
        detectors.forest.score(selected_df)
    )
    models = {"reconstruction_error": detectors.autoencoder}
    return compute_window_errors(
        series.in_blocks(), series.blocks, models, [*READING_KEYS, "rul", "raw_score"]
    )


def holdout_alarm_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm status of each labelled holdout unit, per detector."""
    data = Dataset(spark, data_dir)
    flags, _ = _holdout_flags(data)
    return evaluation.alarm_status(
        evaluation.compute_unit_outcomes(flags), data.final_lives(), DETECTORS
    )


def alarmed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout units that alarmed for each detector, including unlabelled units."""
    flags, _ = _holdout_flags(Dataset(spark, data_dir))
    return evaluation.alarmed_units(flags)


def labels_with_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of holdout units that alarmed at least once, per detector."""
    return (
        holdout_alarm_status(spark, data_dir)
        .filter("alarmed")
        .select("detector", "unit_id", "rul")
    )


def labels_without_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of holdout units that never alarmed, per detector, including units it could not score."""
    return (
        holdout_alarm_status(spark, data_dir)
        .filter("NOT alarmed")
        .select("detector", "unit_id", "rul")
    )


def alarm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarmed and total labelled holdout units for each detector."""
    return evaluation.alarm_coverage(holdout_alarm_status(spark, data_dir), DETECTORS)


def alarm_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unit counts and true RUL for the alarmed and non-alarmed holdout cohorts, per detector."""
    return evaluation.summarise_cohorts(
        holdout_alarm_status(spark, data_dir), DETECTORS
    )


def holdout_detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per detector on labelled holdout units, which have not failed yet."""
    data = Dataset(spark, data_dir)
    flags, test = _holdout_flags(data)
    outcomes = evaluation.compute_unit_outcomes(
        evaluation.with_true_rul(flags, test.blocks, data.final_lives())
    )
    return evaluation.compute_detection_metrics(outcomes, DETECTORS)


def fleet_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-service units whose latest reading is in alarm after merging the feed, ranked by urgency."""
    data = Dataset(spark, data_dir)
    return scoring.save_watchlist(
        spark,
        data.train,
        data.test,
        data.feed,
        data.forest,
        data.autoencoder,
        data.output(),
    )


def _training_flags(data: Dataset, **value_exprs: str) -> DataFrame:
    """Union both detectors' training flags. ``value_exprs`` maps each detector to the SQL for its ``value`` column."""
    detectors, train = data.with_detectors(data.train)
    flags = detectors.flag(train)
    flags |= {
        name: flags[name].selectExpr("*", f"{expr} AS value")
        for name, expr in value_exprs.items()
    }
    return evaluation.union_by_detector(**flags)


def _training_outcomes(data: Dataset) -> DataFrame:
    return evaluation.compute_unit_outcomes(_training_flags(data))


def _holdout_flags(data: Dataset) -> tuple[DataFrame, UnitSeries]:
    detectors, train, test = data.with_detectors(data.train, data.test)
    return (
        evaluation.union_by_detector(
            **detectors.flag(test, detectors.baselines(train))
        ),
        test,
    )
