"""Tests for the autoencoder's numerics, training set construction and distributed training."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pytest import approx

from tests.checks import (
    clean_readings,
    compute_f1,
    reconstruction_errors,
    collect_sorted_rows,
    build_windows,
)
from tests.made_up import read_tensors, make_telemetry_df
from wearwatch.models import lstm, training, training_set
from wearwatch.models.autoencoder import Autoencoder
from wearwatch.models.detectors import AutoencoderDetector
from wearwatch.models.lstm import Network, initial_weights, unflatten_weights
from wearwatch.models.training import NoTrainingWindows, build_loss_history
from wearwatch.models.training_set import (
    Shard,
    TrainingSet,
    cache_healthy_training_set,
    shard_count_sql,
)
from wearwatch.operators.features import Scaler
from wearwatch.operators.series import UnitSeries
from wearwatch.parameters import AutoencoderParams
from wearwatch.queries.dataset import Dataset

PARAMS = AutoencoderParams(
    window_size=6, hidden_size=5, epochs=4, lr=0.01, shard_windows=30
)


@pytest.fixture(scope="module")
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture
def factors(monkeypatch):
    """Record the right operand of every ``np.matmul`` call."""
    matmul, operands = np.matmul, []

    def matmul_spy(left, right, *args):
        operands.append(right.copy())
        return matmul(left, right, *args)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    return operands


def build_healthy_windows(data, window_size):
    readings = clean_readings(data.rows(data.train).toArrow())
    last_rows, windows = build_windows(
        readings, read_tensors(data.autoencoder), window_size
    )
    return windows[
        last_rows.eval("cycles <= 0.3 * end") & np.isfinite(windows).all(axis=(1, 2))
    ]


def test_loss_and_gradient_match_reference():
    weights = initial_weights(3, 4, seed=1).astype(float)
    windows = np.random.default_rng(0).normal(size=(6, 5, 3))

    def loss(flat_weights):
        return reconstruction_errors(
            unflatten_weights(flat_weights, 3, 4), windows
        ).mean()

    actual_loss, gradient = Network(weights, 3, 4).loss_and_gradient(
        windows.transpose(1, 2, 0).copy()
    )
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert actual_loss == approx(loss(weights), rel=1e-12)
    assert gradient == approx(numerical_gradient, abs=1e-8)


def test_stacked_networks_match_individual_networks_regardless_of_prior_calls():
    weights = np.stack([initial_weights(15, 32, seed) for seed in range(3)])
    windows = np.random.default_rng(0).normal(size=(3, 20, 15, 32)).astype(np.float32)
    stack = Network(weights, 15, 32)
    stack.loss_and_gradient(windows + 1)
    losses, gradients = stack.loss_and_gradient(windows)
    expected = [
        Network(flat_weights, 15, 32).loss_and_gradient(batch)
        for flat_weights, batch in zip(weights, windows)
    ]
    assert losses == [loss for loss, _ in expected]
    np.testing.assert_array_equal(gradients, [gradient for _, gradient in expected])


@pytest.mark.parametrize("steps", [1, 2, 6])
def test_skips_matmul_on_zero_initial_state_and_preserves_gradient(factors, steps):
    weights = initial_weights(3, 4, 1).astype(float)
    windows = np.random.default_rng(0).normal(size=(6, steps, 3))
    batch = windows.transpose(1, 2, 0).copy()

    def loss(flat_weights):
        return reconstruction_errors(
            unflatten_weights(flat_weights, 3, 4), windows
        ).mean()

    _, stacked_gradients = Network(np.stack([weights] * 2), 3, 4).loss_and_gradient(
        np.stack([batch] * 2)
    )
    assert factors and all(factor.any() for factor in factors)
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    for gradient in (
        *stacked_gradients,
        Network(weights, 3, 4).loss_and_gradient(batch)[1],
    ):
        assert gradient == approx(numerical_gradient, abs=1e-8)


def test_blas_warm_up_runs_once_before_any_network_matmul(factors):
    lstm._warm_up_blas_workspace.cache_clear()
    for seed in range(2):
        Network(initial_weights(15, 32, seed)[None], 15, 32).reconstruct(
            np.ones((1, 20, 15, 128), np.float32)
        )
    warm_up_size, *later_sizes = (factor.size for factor in factors)
    assert warm_up_size > 2 * max(later_sizes)


@pytest.mark.parametrize(("batch_size", "n_passes"), [(32, 6 + 3), (1, 430)])
def test_stacked_shards_share_passes_and_match_individual_updates(
    monkeypatch, batch_size, n_passes
):
    def make_shard(n_windows):
        cells = (
            np.random.default_rng(n_windows)
            .normal(size=(n_windows + 5, 3))
            .astype(np.float32)
            .tobytes()
        )
        runs = pa.table(
            {
                "run_key": [0],
                "first_end": [0],
                "n_windows": [n_windows],
                "cells": [cells],
            }
        )
        return Shard(runs, 3, 6, np.float32)

    params = replace(PARAMS, batch_size=batch_size)
    shards = [make_shard(size) for size in (97, 5, 200, 128)]
    state = training.TrainingState.initial(3, params)
    expected = [
        state.train_crew([shard_id], [shard], params)[0]
        for shard_id, shard in enumerate(shards)
    ]
    loss_and_gradient = Network.loss_and_gradient
    passes = []

    def loss_and_gradient_spy(network, windows):
        passes.append(windows.shape)
        return loss_and_gradient(network, windows)

    monkeypatch.setattr(Network, "loss_and_gradient", loss_and_gradient_spy)
    np.testing.assert_array_equal(state.train_crew(range(4), shards, params), expected)
    assert len(passes) == n_passes


def test_zero_weights_reconstruct_zeros(spark):
    model = Autoencoder(
        Scaler(("sensor_1", "sensor_2"), (0.0, 0.0), (1.0, 1.0)),
        3,
        0 * initial_weights(2, 3, 0),
        2,
    )
    series = UnitSeries.of(
        make_telemetry_df(spark, sensor_1=[1, 3, 1e60, None], sensor_2=[2, 4, 0, 0]),
        window=2,
    )
    errors = collect_sorted_rows(
        model.flag(series), "cycles", "reconstruction_error", "anomaly_flag"
    )
    assert errors == [(2, 7.5, True), (3, approx(2.5e119), True), (4, None, False)]


def test_windows_span_arrow_batches_and_errors_are_independent_of_batch_size(
    spark, data
):
    def compute_errors(batch_rows):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
        series = UnitSeries.of(session.read.parquet(data.test), window=20)
        flags = Autoencoder.read(session, data.autoencoder).flag(series).toPandas()
        return flags.sort_values(["unit_id", "cycles"])["reconstruction_error"]

    tensors = read_tensors(data.autoencoder)
    errors = compute_errors(7)
    _, windows = build_windows(
        clean_readings(data.rows(data.test).toArrow()), tensors, 20
    )
    np.testing.assert_allclose(
        errors, reconstruction_errors(tensors, windows), rtol=1e-11
    )
    np.testing.assert_array_equal(errors, compute_errors(10_000))


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_stacked_scoring_batches_share_passes_and_match_individual_errors(
    monkeypatch, precision
):
    scaler = Scaler(("sensor_1", "sensor_2", "sensor_3"), (0.0,) * 3, (1.0,) * 3)
    model = Autoencoder(scaler, 4, initial_weights(3, 4, 0).astype(precision), 6)
    window_ends = np.arange(1000)
    values = np.random.default_rng(0).normal(size=(3, 1000))
    values[0, 300], values[1, 600] = np.nan, 1e60
    table = pa.table(dict(zip(scaler.sensors, values)) | {"position": window_ends + 1})
    expected = np.concatenate(
        [
            model.sensor_errors(table, batch_ends)
            for batch_ends in np.split(window_ends, 10)
        ]
    )
    reconstruct, passes = Network.reconstruct, []

    def reconstruct_spy(network, windows):
        passes.append(windows.shape)
        return reconstruct(network, windows)

    monkeypatch.setattr(Network, "reconstruct", reconstruct_spy)
    np.testing.assert_array_equal(model.sensor_errors(table, window_ends), expected)
    assert len(passes) == 3


def test_rejects_incomplete_tensor_table(spark, data):
    with pytest.raises(ValueError, match="needs the tensors"):
        Autoencoder.from_table(
            spark.read.parquet(data.autoencoder).where("tensor_name != 'out_b'")
        )


def test_shards_contain_every_healthy_window_exactly_once(cutting_spark, data):
    series = UnitSeries.of(cutting_spark.read.parquet(data.train), window=6)
    scaler = Autoencoder.read(cutting_spark, data.autoencoder).scaler
    with cache_healthy_training_set(series, scaler, PARAMS, np.float64) as train_set:
        (actual,) = Shard(
            train_set.runs.toArrow(), len(scaler.sensors), 6, np.float64
        ).batches(10**6)
    expected = build_healthy_windows(data, 6)
    assert train_set.n_shards > 1 and train_set.n_windows == len(expected)
    assert sorted(actual.transpose(2, 0, 1).tolist()) == sorted(expected.tolist())


def test_concurrent_training_uses_fewer_partitions_and_produces_same_weights(
    spark, data
):
    series = data.series(data.train)
    scaler = Autoencoder.read(spark, data.autoencoder).scaler
    params = replace(PARAMS, epochs=1, shard_windows=100)
    partition_counts = []
    weights = []
    for n_trainings in (1, 4):
        with cache_healthy_training_set(
            series, scaler, params, n_trainings=n_trainings
        ) as train_set:
            partition_counts.append(train_set.runs.select("crew").distinct().count())
            weights.append(training.train(train_set, params).weights)
    assert partition_counts == [2, 1]
    np.testing.assert_array_equal(*weights)


def test_partition_count_is_minimal_within_shard_limit():
    assert [
        training_set.partition_count(*case) for case in ((81, 8), (147, 3), (810, 12))
    ] == [8, 18, 96]
    for n_shards in range(1, 1200):
        group_ids = np.arange(n_shards) % training_set.shard_group_count(n_shards)
        for cores in (1, 3, 8, 12, 100):
            assert (
                np.bincount(
                    group_ids % training_set.partition_count(n_shards, cores)
                ).max()
                <= training_set.CREW_SHARDS
            )


def test_cache_is_replicated_when_tasks_run_in_multiple_waves(spark):
    series = UnitSeries.of(
        make_telemetry_df(spark, sensor_1=list(range(1000))), window=6
    )
    scaler = Scaler(("sensor_1",), (0.0,), (1.0,))
    for shard_windows, n_replicas in ((5, 3), (200, 1)):
        with cache_healthy_training_set(
            series, scaler, replace(PARAMS, shard_windows=shard_windows)
        ) as train_set:
            assert train_set.runs.storageLevel.replication == n_replicas
            total = train_set.sum_over_shards(
                lambda _, shards: [np.array([len(shard)], float) for shard in shards]
            )
        assert total.tolist() == [295]


def test_shard_count_scales_with_window_count(spark):
    sizes = [0, 1, 30, 31, 3_000, 3 * 10**10]
    counts = (
        spark.range(1)
        .selectExpr(*(shard_count_sql(str(size), PARAMS) for size in sizes))
        .first()
    )
    assert list(counts) == [1, 1, 1, 2, 100, 10**9]


def test_model_trained_on_many_shards_detects_wear(spark, medium_data):
    data = Dataset(spark, medium_data)
    detector, flagged_df = AutoencoderDetector.fit_and_flag(
        data.series(data.train), AutoencoderParams(shard_windows=512)
    )
    assert detector.n_windows > 7 * 512 and compute_f1(flagged_df.toPandas()) >= 0.5
    assert (
        flagged_df.where("cycles <= 0.3 * max_cycle")
        .selectExpr("avg(reconstruction_error)")
        .first()[0]
        < 0.3
    )


def test_partial_aggregation_order_is_independent_of_core_count(
    spark, data, monkeypatch
):
    series = data.series(data.train)
    scaler = Autoencoder.read(spark, data.autoencoder).scaler
    reduce_vectors = training_set.reduce_vectors
    partial_counts = []
    totals = []

    def reduce_vectors_spy(partials_df, n_partials):
        partial_counts.append(partials_df.count())
        return reduce_vectors(partials_df, n_partials)

    def compute_vectors(shard_ids, shards):
        return [
            np.array([len(shard), np.sin(shard_id) * 1.5**shard_id])
            for shard_id, shard in zip(shard_ids, shards)
        ]

    monkeypatch.setattr(training_set, "reduce_vectors", reduce_vectors_spy)
    monkeypatch.setattr(training_set, "LOT_STEP", 4)
    params = replace(PARAMS, shard_windows=15)
    for n_trainings in (1, 2):
        with cache_healthy_training_set(
            series, scaler, params, n_trainings=n_trainings
        ) as train_set:
            totals.append(train_set.sum_over_shards(compute_vectors).tolist())
    assert train_set.n_shards > 8 and partial_counts == [4, 4]
    assert totals[0] == totals[1] and totals[0][0] == train_set.n_windows


def test_many_vectors_are_summed_by_tree_reduction(spark):
    rows = [(shard_id, np.array([shard_id, 1.0]).tobytes()) for shard_id in range(5000)]
    partials = training_set.reduce_vectors(
        spark.createDataFrame(rows, "shard int, vector binary"), 5000
    ).toArrow()
    assert partials.num_rows <= training_set.FAN_IN
    assert training_set.sum_vectors(partials).tolist() == [sum(range(5000)), 5000]


def test_early_stopping_counts_epochs_without_sufficient_improvement():
    losses = [1, 0.5, 0.49995, 0.6, 0.6, 0.6, 0.6, 0.1]
    history = build_loss_history(losses, AutoencoderParams())
    assert [(epoch["best_loss"], epoch["stale_epochs"]) for epoch in history] == [
        (1, 0),
        *[(0.5, n) for n in range(6)],
    ]
    assert [epoch["is_last"] for epoch in history] == [False] * 6 + [True]
    assert build_loss_history(losses, AutoencoderParams(patience=None, epochs=8))[7][
        "is_last"
    ]


def test_training_is_independent_of_partitioning_and_resumes_from_checkpoint(
    cutting_spark, data, tmp_path, monkeypatch
):
    baseline = AutoencoderDetector.fit(data.series(data.train), PARAMS)
    assert baseline.losses[-1] < baseline.losses[0]

    repartitioned = UnitSeries.of(
        cutting_spark.read.parquet(data.train).repartition(5), window=6
    )
    write_bytes = training.write_bytes
    checkpoints = []

    def stop_after_two_epochs(spark, location, content):
        write_bytes(spark, location, content)
        checkpoints.append(location)
        if len(checkpoints) == 2:
            raise InterruptedError

    monkeypatch.setattr(training, "write_bytes", stop_after_two_epochs)
    with pytest.raises(InterruptedError):
        AutoencoderDetector.fit(repartitioned, PARAMS, progress=str(tmp_path))
    resumed = AutoencoderDetector.fit(repartitioned, PARAMS, progress=str(tmp_path))
    assert len(checkpoints) == 4
    assert resumed.losses == baseline.losses
    np.testing.assert_array_equal(resumed.model.weights, baseline.model.weights)

    retrained = AutoencoderDetector.fit(
        repartitioned, replace(PARAMS, lr=0.02), baseline.model.scaler, str(tmp_path)
    )
    assert len(checkpoints) == 8 and retrained.losses != baseline.losses


def test_task_retries_and_cache_loss_do_not_change_weights(data, monkeypatch):
    series = data.series(data.train)
    baseline = AutoencoderDetector.fit(series, PARAMS)
    sum_over_shards = TrainingSet.sum_over_shards

    def sum_with_injected_faults(train_set, compute_vectors):
        def fail_first_attempt(shard_ids, shards):
            vectors = compute_vectors(shard_ids, shards)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this task is lost")
            return vectors

        total = sum_over_shards(train_set, fail_first_attempt)
        train_set.runs.unpersist(blocking=True)
        return total

    monkeypatch.setattr(TrainingSet, "sum_over_shards", sum_with_injected_faults)
    np.testing.assert_array_equal(
        AutoencoderDetector.fit(series, PARAMS).model.weights, baseline.model.weights
    )


def test_reloaded_detector_produces_same_errors(spark, data, tmp_path):
    detector = AutoencoderDetector.fit(
        data.series(data.train), replace(PARAMS, min_delta=10.0, patience=2)
    )
    assert collect_sorted_rows(detector.history(spark), "epoch", "is_last") == [
        (1, False),
        (2, False),
        (3, True),
    ]
    detector.save(spark, str(tmp_path))
    held_out = data.series(data.test)
    assert collect_sorted_rows(
        AutoencoderDetector.load(spark, str(tmp_path)).flag(held_out)
    ) == collect_sorted_rows(detector.flag(held_out))


@pytest.mark.parametrize("values", [list(range(60)), [1] * 100])
def test_training_without_healthy_windows_raises(spark, values):
    with pytest.raises(NoTrainingWindows, match="no healthy window of 20"):
        AutoencoderDetector.fit(
            UnitSeries.of(make_telemetry_df(spark, sensor_1=values), window=20)
        )
