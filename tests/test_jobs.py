"""Tests that jobs write the expected outputs and that sharing work between models does not change results."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from tests.checks import run_command, collect_sorted_rows, read_latest_output
from tests.made_up import make_df
from wearwatch import cli
from wearwatch.functions.values import alias_expressions
from wearwatch.models import group_autoencoders
from wearwatch.models.detectors import fit_trees
from wearwatch.models.training import TrainingState
from wearwatch.operators.features import Scaler, fit_group_scalers
from wearwatch.operators.groups import GroupedReadings
from wearwatch.operators.series import UnitSeries
from wearwatch.parameters import AutoencoderParams, ForestParams
from wearwatch.plans.scoring import compute_forest_flags
from wearwatch.queries.dataset import Dataset
from wearwatch.schema import FLEET_KEYS, FLEET_UNIT_KEYS, SENSORS
from wearwatch.session import run_concurrently
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import read_table

FOREST_PARAMS = ForestParams(n_estimators=8, max_samples=32, window=4)
AUTOENCODER_PARAMS = AutoencoderParams(
    window_size=5, hidden_size=4, epochs=3, lr=0.02, threshold=0.8
)
COUNT_COLUMNS = ("n_rows", "tp", "fp", "fn")


@pytest.fixture(scope="module")
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture(scope="module")
def fleets(data):
    return data.ingested_training_fleets()


def compute_confusion_counts(flags):
    predicates = [
        "anomaly_flag AND rul <= 30",
        "anomaly_flag AND rul > 30",
        "NOT anomaly_flag AND rul <= 30",
    ]
    return tuple(
        flags.selectExpr(
            "count(*)", *(f"count_if({predicate})" for predicate in predicates)
        ).first()
    )


def evaluate_forest_counts(train_df, eval_df, params):
    train_series, eval_series = (
        UnitSeries.of(df, window=params.span) for df in (train_df, eval_df)
    )
    return compute_confusion_counts(
        compute_forest_flags(
            eval_series,
            fit_trees(train_series, Scaler.fit(train_series.readings()), params),
            params=params,
        )
    )


def test_training_job_writes_reports(spark, data, tmp_path):
    options = "--n-estimators 8 --window 4 --horizon 20"
    run_command(
        spark, f"forest-train --train {data.train} --output {tmp_path} {options}"
    )
    flags = read_latest_output(tmp_path, "flags")
    lead_times = flags.query("anomaly_flag").groupby("unit_id")["rul"].max()
    assert read_latest_output(tmp_path, "metrics")["tp"].tolist() == [
        len(flags.query("anomaly_flag and rul <= 20"))
    ]
    assert read_latest_output(tmp_path, "lead_time_summary").iloc[
        0, 1:
    ].tolist() == approx(lead_times.describe().tolist())
    histogram = read_latest_output(tmp_path, "lead_time_histogram").sort_values("bin")
    assert histogram["n_units"].tolist() == np.histogram(lead_times, 20)[0].tolist()
    traces = read_latest_output(tmp_path, "traces")
    assert (
        traces.groupby("unit_id").size().to_dict()
        == flags.groupby("unit_id").size().head(5).to_dict()
    )


def test_scoring_jobs_accept_saved_models(spark, data, tmp_path):
    forest_args = "--n-estimators 8 --window 4"
    autoencoder_args = "--window-size 5 --hidden-size 4 --epochs 2 --patience none"
    input_args = f"--train {data.train} --test {data.test} --labels {data.labels}"
    fit_commands = [
        f"forest-fit --train {data.train} --output {tmp_path}/f {forest_args}",
        f"forest-holdout {input_args} --output {tmp_path}/f/direct {forest_args}",
        f"autoencoder-fit --train {data.train} --output {tmp_path}/a {autoencoder_args}",
        f"autoencoder-holdout {input_args} --output {tmp_path}/a/direct {autoencoder_args}",
    ]
    run_concurrently(
        spark,
        [
            lambda command=command: run_command(spark, command)
            for command in fit_commands
        ],
    )
    saved_forest_args = (
        f"--forest {tmp_path}/f/model/trees --baselines {tmp_path}/f/model/baselines"
    )
    run_command(
        spark,
        f"forest-predict --telemetry {data.test} {saved_forest_args} --output {tmp_path}/f {forest_args}",
    )
    saved_autoencoder_args = f"--autoencoder {tmp_path}/a/model/tensors"
    run_command(
        spark,
        f"autoencoder-predict --telemetry {data.test} {saved_autoencoder_args} --output {tmp_path}/a {autoencoder_args}",
    )

    for output_dir, score_col in (
        (tmp_path / "f", "score_normalized"),
        (tmp_path / "a", "reconstruction_error"),
    ):
        expected = read_latest_output(output_dir, "direct/flags")
        joined = expected.merge(
            read_latest_output(output_dir, "flags"), on=["unit_id", "cycles"]
        )
        assert len(joined) == len(expected) > 0
        np.testing.assert_allclose(
            joined[f"{score_col}_x"], joined[f"{score_col}_y"], rtol=1e-5
        )
        run_command(
            spark,
            f"predict --telemetry {data.test} --model {output_dir}/model --output {output_dir}/reloaded",
        )
        reloaded = expected.merge(
            read_latest_output(output_dir, "reloaded/flags"), on=["unit_id", "cycles"]
        )
        np.testing.assert_allclose(
            reloaded[f"{score_col}_y"], expected[score_col], rtol=1e-12
        )
        n_alarmed_units = expected.query("anomaly_flag")["unit_id"].nunique()
        assert read_latest_output(output_dir, "direct/coverage").iloc[
            0, 1:
        ].tolist() == [n_alarmed_units, 8]


def test_buckets_fleets_by_feature_count_and_size(spark):
    fleet_sizes = [(g, 14 + g % 2, 10 * g) for g in range(8)]
    buckets, n_buckets = group_autoencoders.bucket_groups_by_size(
        make_df(spark, "g int, n_features int, n_windows int", *fleet_sizes), ["g"]
    )
    assert n_buckets == 4 and collect_sorted_rows(buckets, "g", "crew") == list(
        enumerate([1, 3, 1, 3, 0, 2, 0, 2])
    )


def test_bucketing_does_not_change_fleet_autoencoders(spark, monkeypatch):
    sensor_exprs = {name: "0D" for name in SENSORS} | {
        "sensor_1": "sin(id)",
        "sensor_2": "IF(id % 9 < 4, 0D, cos(id * id))",
    }
    readings = (
        spark.range(2700)
        .filter("id < 1100 + id % 9 * 200")
        .selectExpr(
            "id % 9 AS fleet_id",
            "1L AS unit_id",
            "id DIV 9 AS cycles",
            *alias_expressions(sensor_exprs),
        )
    )
    rul_df = (
        UnitSeries.of(readings, FLEET_UNIT_KEYS, 5, has_copies=False)
        .with_remaining_life()
        .drop("block")
    )
    groups = GroupedReadings.of(materialize(rul_df), FLEET_KEYS, 5)
    scalers = materialize(fit_group_scalers(readings, FLEET_KEYS))
    params = replace(
        AUTOENCODER_PARAMS, batch_size=8, epochs=12, patience=1, min_delta=0.03
    )

    def fit_models():
        models = group_autoencoders.fit_group_autoencoders(
            groups, scalers, params
        ).collect()
        return {
            row.fleet_id: (
                row.epochs_run,
                TrainingState.from_bytes(row.state).tensors.tolist(),
            )
            for row in models
        }

    bucketed_models = fit_models()
    monkeypatch.setattr(group_autoencoders, "CREW_SHARDS", 1)
    assert (
        len(bucketed_models) == 9
        and len({epochs for epochs, _ in bucketed_models.values()}) > 1
    )
    assert bucketed_models == fit_models()


def test_state_is_replicated_once_per_shard(spark):
    states = make_df(spark, "g int, n_shards int", (1, 2), (2, 64), (3, 5000))
    replicas = group_autoencoders.replicate_state_per_shard(states, ["g"], 5000)
    assert collect_sorted_rows(replicas, "g", "shard") == [
        (g, shard)
        for g, n_shards in collect_sorted_rows(states)
        for shard in range(n_shards)
    ]


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out
