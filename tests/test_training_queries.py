"""Tests for detection quality and consistency across the training queries, using default parameters."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.checks import (
    clean_readings,
    compute_f1,
    reconstruction_errors,
    run_sql,
    build_windows,
)
from wearwatch.models.detectors import AutoencoderDetector, ForestDetector
from wearwatch.operators.series import UnitSeries
from wearwatch.queries import ingestion_sql, sensors_sql, training
from wearwatch.queries.dataset import Dataset
from wearwatch.sources.tables import read_table

SMALL_DATA_QUERIES = (
    "autoencoder_grid_search",
    "autoencoder_train_job",
    "autoencoder_fit",
    "autoencoder_early_stopping",
    "detector_training_report",
    "forest_train_job",
    "forest_grid_search",
    "search_leaderboard",
    "best_candidate",
    "forest_fit",
    "forest_unit_cross_validation",
)
MEDIUM_DATA_QUERIES = (
    "autoencoder_holdout_job",
    "detector_holdout_report",
    "autoencoder_files_to_report",
    "forest_holdout_job",
    "forest_files_to_report",
    "forest_tuned_holdout",
    "forest_per_fleet",
    "autoencoder_per_fleet",
)
MIN_F1 = {"forest": 0.4, "autoencoder": 0.5}
parametrize_detectors = pytest.mark.parametrize("detector", MIN_F1)


@pytest.fixture(scope="module")
def result(spark, ahead, small_data, medium_data):
    def run_query(name, data_dir):
        return getattr(training, name)(spark, data_dir).toArrow().to_pandas()

    data_dirs = dict.fromkeys(SMALL_DATA_QUERIES, small_data) | dict.fromkeys(
        MEDIUM_DATA_QUERIES, medium_data
    )
    futures = {
        name: ahead.submit(run_query, name, data_dir)
        for name, data_dir in data_dirs.items()
    }
    return lambda name: futures[name].result()


def compute_confusion_counts(flags):
    positive = flags["rul"] <= 30
    flagged = flags["anomaly_flag"]
    return [
        len(flags),
        (flagged & positive).sum(),
        (flagged & ~positive).sum(),
        (~flagged & positive).sum(),
    ]


def compute_micro_f1(counts):
    return 2 * counts["tp"].sum() / counts.eval("2 * tp + fp + fn").sum()


@parametrize_detectors
def test_training_report_matches_flags_and_meets_min_f1(result, detector):
    flags = result(f"{detector}_train_job")
    report = result("detector_training_report").set_index("detector").loc[detector]
    lead_times = flags.query("anomaly_flag").groupby("unit_id")["rul"].max()
    assert (
        report["f1"] == approx(compute_f1(flags)) and report["f1"] >= MIN_F1[detector]
    )
    assert report["n_rows":"fn"].tolist() == compute_confusion_counts(flags)
    assert report["alarmed_units":].tolist() == approx(lead_times.describe().tolist())


def test_fitted_forest_has_100_trees_of_128_samples(result):
    roots = result("forest_fit").query("node_id == 1")
    assert dict(zip(roots["tree_id"], roots["n_samples"])) == dict.fromkeys(
        range(100), 128
    )


def test_fitted_tensors_reproduce_errors_and_separate_degraded_from_healthy_windows(
    result, small_data
):
    scaler = (
        run_sql(sensors_sql.FIT_SCALER, small_data).to_pandas().sort_values("position")
    )
    tensors = {
        row.tensor_name: row.weights.reshape(row.shape)
        for row in result("autoencoder_fit").itertuples()
    }
    assert len(tensors) == 10 and tensors["enc_w_ih"].shape == (128, len(scaler))
    tensors["input_sensor"] = [
        name.removeprefix("sensor_") for name in scaler["sensor"]
    ]
    tensors |= {
        "input_shift": scaler["mean"].to_numpy(),
        "input_scale": scaler["scale"].to_numpy(),
    }
    window_ends, windows = build_windows(
        clean_readings(pq.read_table(f"{small_data}/train_telemetry.parquet")),
        tensors,
        20,
    )
    errors = reconstruction_errors(tensors, windows)
    mean_healthy_error = np.nanmean(errors[window_ends.eval("cycles <= 0.3 * end")])
    assert (
        mean_healthy_error < 0.3
        and np.nanmean(errors[window_ends.eval("end - cycles <= 30")])
        > 1.5 * mean_healthy_error
    )
    flags = result("autoencoder_train_job").sort_values(["unit_id", "cycles"])
    np.testing.assert_allclose(flags["reconstruction_error"], errors, rtol=1e-4)


def test_loss_history_ends_at_early_stopping_or_max_epochs(result, small_data):
    history = result("autoencoder_early_stopping").sort_values("epoch")
    assert history["epoch"].tolist() == list(range(1, len(history) + 1))
    assert (
        history["is_last"].tolist()
        == history.eval("stale_epochs == 5 or epoch == 50").tolist()
    )
    assert history["is_last"].tolist() == [False] * (len(history) - 1) + [True]
    assert set(history["n_windows"]) == {
        run_sql(sensors_sql.HEALTHY_TRAINING_WINDOWS, small_data).num_rows
    }
    assert history["loss"].iloc[-1] < min(0.3, history["loss"].iloc[0])


@pytest.mark.parametrize(
    ("detector", "size", "defaults"),
    [
        (
            "forest",
            108,
            "n_estimators == 100 & max_samples == 128 & window == 10 & z_threshold == -2.5",
        ),
        (
            "autoencoder",
            48,
            "window_size == 20 & hidden_size == 32 & lr == 0.001 & epochs == 50 & threshold == 0.3",
        ),
    ],
)
def test_grid_search_ranks_all_candidates_and_includes_default_detector(
    result, detector, size, defaults
):
    ranked = result(f"{detector}_grid_search")
    best_first = ranked.sort_values(
        ["f1", "recall", "precision", "grid_index"],
        ascending=[False, False, False, True],
    )
    assert best_first["rank"].tolist() == list(range(1, size + 1))
    assert best_first["f1"].iloc[0] >= MIN_F1[detector] + 0.05
    counts = ranked.query(defaults).loc[:, "n_rows":"fn"].drop_duplicates()
    assert counts.to_numpy().tolist() == [
        compute_confusion_counts(result(f"{detector}_train_job"))
    ]


@pytest.mark.parametrize(
    ("name", "size"), [("search_leaderboard", 10), ("best_candidate", 1)]
)
def test_top_candidates_are_sorted_by_rank(result, name, size):
    assert result(name).equals(
        result("forest_grid_search").sort_values("rank", ignore_index=True).head(size)
    )


@parametrize_detectors
def test_alarmed_holdout_units_have_lower_median_rul(result, medium_data, detector):
    labels = pq.read_table(f"{medium_data}/final_rul.parquet").to_pandas()
    has_alarm = labels["unit_id"].isin(
        result(f"{detector}_holdout_job").query("anomaly_flag")["unit_id"]
    )
    cohorts = (
        result("detector_holdout_report")
        .query("detector == @detector")
        .set_index("alarmed")
    )
    for alarmed, cohort in labels.groupby(has_alarm):
        expected = [len(labels), len(cohort), *cohort["rul"].describe()]
        assert cohorts.loc[alarmed, "fleet_units":].tolist() == approx(expected)
    assert cohorts.loc[True, "rul_median"] < cohorts.loc[False, "rul_median"]


def test_tuned_forest_generalizes_to_holdout_units(result):
    cohorts = result("forest_tuned_holdout").set_index("alarmed")
    assert set(cohorts["contamination"]) == {0.03} and cohorts["train_f1"].min() >= 0.45
    assert set(cohorts["fleet_units"]) == {cohorts["n_units"].sum()}
    assert cohorts.loc[True, "rul_median"] < cohorts.loc[False, "rul_median"]


def test_cross_validation_folds_cover_every_reading_once(result):
    folds = result("forest_unit_cross_validation")
    assert sorted(folds["fold"]) == [0, 1, 2, 3, 4]
    assert (
        folds["n_rows"].sum() == len(result("forest_train_job"))
        and compute_micro_f1(folds) >= 0.4
    )


@parametrize_detectors
def test_files_to_report_includes_every_unit(result, medium_data, detector):
    keys = ["fleet_id", "is_test", "unit_id"]
    cycles = (
        run_sql(ingestion_sql.INGEST_TELEMETRY_FILES, medium_data)
        .to_pandas()
        .groupby(keys)["cycles"]
    )
    units = result(f"{detector}_files_to_report").set_index(keys).sort_index()
    has_baseline = (cycles.min() <= 0.3 * cycles.max()).xs(False, level="is_test")
    is_scored = has_baseline.reindex(
        units.index.droplevel("is_test"), fill_value=False
    ).to_numpy()
    n_rows = (
        cycles.size() * is_scored
        if detector == "forest"
        else (cycles.size() - 19).clip(lower=0)
    )
    assert units["last_cycle"].to_dict() == cycles.max().to_dict()
    assert units["n_rows"].to_dict() == n_rows.to_dict()
    assert units["first_alarm_cycle"].isna().equals(units["n_alarms"] == 0)

    train_units, holdout_units = (
        units.xs(is_test, level="is_test") for is_test in (False, True)
    )
    labels = (
        run_sql(ingestion_sql.INGEST_RUL_FILES, medium_data)
        .to_pandas()
        .set_index(["fleet_id", "unit_id"])
    )
    np.testing.assert_array_equal(
        holdout_units["final_rul"], labels["rul"].reindex(holdout_units.index)
    )
    assert set(train_units["final_rul"]) == {0} and holdout_units[
        ["n_positive", "n_true_alarms"]
    ].isna().all(axis=None)
    assert (
        2
        * train_units["n_true_alarms"].sum()
        / train_units.eval("n_alarms + n_positive").sum()
        >= MIN_F1[detector]
    )

    fleet_metrics = result(f"{detector}_per_fleet").set_index("fleet_id")
    assert (
        fleet_metrics["n_rows"].to_dict()
        == train_units.groupby("fleet_id")["n_rows"].sum().to_dict()
    )
    assert compute_micro_f1(fleet_metrics) >= MIN_F1[detector]


@pytest.mark.parametrize("kind", [ForestDetector, AutoencoderDetector], ids=MIN_F1)
def test_large_fleet_detectors_meet_min_f1_and_match_standalone_training(
    spark, large_data, kind
):
    fleet_metrics = (
        getattr(training, f"{kind.NAME}_per_fleet")(spark, large_data)
        .toPandas()
        .set_index("fleet_id")
    )
    readings = read_table(spark, Dataset(spark, large_data).ingested_training_fleets())
    n_units = (
        readings.select("fleet_id", "unit_id")
        .distinct()
        .toPandas()["fleet_id"]
        .value_counts()
    )
    large_fleets = fleet_metrics.loc[n_units[n_units >= 10].index]
    assert len(large_fleets) > 1 and large_fleets["f1"].min() >= MIN_F1[kind.NAME]

    largest_fleet_id = large_fleets["n_rows"].idxmax()
    _, flags = kind.fit_and_flag(
        UnitSeries.of(readings.where(f"fleet_id = {largest_fleet_id}"), window=20)
    )
    assert large_fleets.loc[
        largest_fleet_id, "n_rows":"fn"
    ].tolist() == compute_confusion_counts(flags.toPandas())
