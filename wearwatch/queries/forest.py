"""Scoring and alarm queries for the pretrained isolation forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.values import literal
from wearwatch.models.forest import Forest
from wearwatch.operators import distributions, evaluation
from wearwatch.operators.alarms import ALARM_COLUMNS
from wearwatch.operators.messages import daily_unit_coverage
from wearwatch.operators.search import expand_grid
from wearwatch.parameters import FOREST_GRID, ForestParams
from wearwatch.plans import scoring, tuning
from wearwatch.queries.dataset import Dataset
from wearwatch.schema import READING_KEYS
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import fan_out, create_local_df

CONTAMINATIONS = FOREST_GRID["contamination"]


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training reading's mean path length, raw score and score centred on the contamination quantile."""
    data = Dataset(spark, data_dir)
    scores = materialize(
        Forest.read(spark, data.forest).score_readings(data.rows(data.train))
    )
    _, (offset,) = distributions.exact_quantiles(
        scores, "raw_score", [ForestParams.contamination]
    )
    return scores.selectExpr(
        *READING_KEYS,
        "mean_path",
        "raw_score",
        f"raw_score - {literal(offset)} AS anomaly_score",
    )


def forest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantile of the raw training scores for each candidate contamination rate."""
    data = Dataset(spark, data_dir)
    n_scores, offsets = scoring.compute_score_offsets(
        data.rows(data.train), Forest.read(spark, data.forest), CONTAMINATIONS
    )
    records = [
        {"contamination": contamination, "n_scores": n_scores, "score_offset": offset}
        for contamination, offset in zip(CONTAMINATIONS, offsets)
    ]
    return create_local_df(
        spark, records, "contamination double, n_scores bigint, score_offset double"
    )


def forest_offsets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``forest_offsets`` in a single pass, without materialising the scores."""
    data = Dataset(spark, data_dir)
    scores = Forest.read(spark, data.forest).score_readings(data.rows(data.train))
    sketch = distributions.estimate_quantiles(scores, "raw_score", CONTAMINATIONS)
    exploded_df = sketch.selectExpr(
        "*", f"posexplode({literal(CONTAMINATIONS)}) AS (place, contamination)"
    )
    return exploded_df.selectExpr(
        "contamination", "n_values AS n_scores", "estimates[place] AS score_offset"
    )


def forest_unit_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each training unit's baseline mean and standard deviation of smoothed scores for later scoring runs."""
    data = Dataset(spark, data_dir)
    return scoring.save_baselines(spark, data.train, data.forest, data.output())


def forest_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training readings whose smoothed score falls far below the unit's healthy baseline."""
    data = Dataset(spark, data_dir)
    forest, train = data.with_forest(data.train)
    return scoring.compute_forest_flags(train, forest).select(
        *READING_KEYS, "rul", "raw_score", *ALARM_COLUMNS
    )


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdout readings against the baseline of the training unit with the same ID, and join their labels."""
    data = Dataset(spark, data_dir)
    forest, train, test = data.with_forest(data.train, data.test)
    flags = scoring.compute_forest_flags(
        test, forest, scoring.compute_forest_baselines(train, forest)
    )
    labelled_df = evaluation.attach_labels(
        flags, test.blocks, data.final_lives(), "left"
    )
    return labelled_df.select(*READING_KEYS, "rul", "raw_score", *ALARM_COLUMNS)


def forest_predict_own_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdout readings using each unit's own early readings as the baseline, so no training unit is needed."""
    data = Dataset(spark, data_dir)
    forest, test = data.with_forest(data.test)
    return scoring.compute_forest_flags(test, forest).select(
        *READING_KEYS, "raw_score", *ALARM_COLUMNS
    )


def forest_alarm_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank smoothing window and z-score threshold pairs by detection metrics, scoring the training data only once."""
    data = Dataset(spark, data_dir)
    grid = {name: FOREST_GRID[name] for name in ("window", "z_threshold")}
    scores = Forest.read(spark, data.forest).score_series(
        data.series(data.train, max(grid["window"]))
    )
    candidates = [("raw_score", ForestParams(**params)) for params in expand_grid(grid)]
    return tuning.measure_alarm_rules(scores, candidates, list(grid))


def outlier_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of reporting units and units with outliers, by arrival date."""
    data = Dataset(spark, data_dir)
    forest = Forest.read(spark, data.forest)
    _, (offset,) = scoring.compute_score_offsets(data.rows(data.train), forest)
    return daily_unit_coverage(
        forest.score(fan_out(data.messages())), f"raw_score < {literal(offset)}"
    )
