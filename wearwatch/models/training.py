"""Data-parallel training of the autoencoder.

An epoch is one Spark job. Every shard runs mini-batch Adam (Kingma and Ba, 2015) from the shared
state, and the results are averaged, weighted by window count (McMahan et al., 2017). With a single
shard this is ordinary sequential training. Only the fixed-size state is collected from the executors.
"""

from __future__ import annotations

import hashlib
import io
import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from wearwatch.models.autoencoder import Autoencoder
from wearwatch.models.lstm import Network, initial_weights
from wearwatch.models.training_set import Shard, TrainingSet
from wearwatch.parameters import AutoencoderParams
from wearwatch.sources.storage import find_files, read_bytes, write_bytes

log = logging.getLogger(__name__)

# Adam's decay rates and the epsilon that prevents division by zero.
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8
HISTORY_SCHEMA = "epoch int, n_windows bigint, loss double, best_loss double, stale_epochs int, is_last boolean"
GRADIENT_BATCH_SIZE = 256


class NoTrainingWindows(ValueError):
    """Raised when the training set contains no windows."""


def adam_step(tensors: np.ndarray, gradient: np.ndarray, step: int, lr: float) -> None:
    """Update ``[weights, first moment, second moment]`` in place; ``step`` is 1-based."""
    weights, first_moment, second_moment = tensors
    first_moment += (1 - BETA_1) * (gradient - first_moment)
    second_moment += (1 - BETA_2) * (gradient * gradient - second_moment)
    weights -= (
        lr
        / (1 - BETA_1**step)
        * first_moment
        / (np.sqrt(second_moment / (1 - BETA_2**step)) + EPSILON)
    )


def build_loss_history(
    losses: Sequence[float], params: AutoencoderParams
) -> list[dict]:
    """Return one record per epoch, up to the epoch that triggers early stopping or reaches the epoch limit."""
    history, best_loss, stale_epochs = [], math.inf, 0
    for epoch, loss in enumerate(losses, 1):
        best_loss, stale_epochs = (
            (loss, 0)
            if loss < best_loss - params.min_delta
            else (best_loss, stale_epochs + 1)
        )
        is_last = epoch == params.epochs or stale_epochs == params.patience
        history.append(
            {
                "epoch": epoch,
                "loss": loss,
                "best_loss": best_loss,
                "stale_epochs": stale_epochs,
                "is_last": is_last,
            }
        )
        if is_last:
            break
    return history


@dataclass(frozen=True, eq=False)
class TrainingState:
    """Model and optimiser state: ``[weights, first moment, second moment]``, Adam step count, and epoch losses."""

    tensors: np.ndarray
    steps: int = 0
    losses: tuple[float, ...] = ()

    @classmethod
    def starting_from(cls, weights: np.ndarray) -> TrainingState:
        return cls(np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]))

    @classmethod
    def initial(cls, n_features: int, params: AutoencoderParams) -> TrainingState:
        return cls.starting_from(
            initial_weights(n_features, params.hidden_size, params.seed)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> TrainingState:
        arrays = np.load(io.BytesIO(content))
        return cls(
            arrays["tensors"], int(arrays["steps"]), tuple(arrays["losses"].tolist())
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, tensors=self.tensors, steps=self.steps, losses=self.losses)
        return buffer.getvalue()

    @property
    def weights(self) -> np.ndarray:
        return self.tensors[0]

    def is_finished(self, params: AutoencoderParams) -> bool:
        return any(
            epoch["is_last"] for epoch in build_loss_history(self.losses, params)
        )

    def train_crew(
        self,
        shard_ids: Sequence[int],
        shards: Sequence[Shard],
        params: AutoencoderParams,
    ) -> list:
        """Call ``compute_epoch_updates`` with every shard starting from this state. Runs on executors."""
        return compute_epoch_updates(
            [
                ShardEpochTask(self, shard_id, shard)
                for shard_id, shard in zip(shard_ids, shards)
            ],
            params,
        )

    def advance(self, update_sum: np.ndarray) -> TrainingState:
        """Return the state after an epoch, given the sum of all shard updates."""
        n_windows, weighted_steps, n_batches, loss_sum = update_sum[-4:].tolist()
        tensors = (
            (update_sum[:-4] / n_windows)
            .astype(self.tensors.dtype)
            .reshape(self.tensors.shape)
        )
        steps = self.steps + round(weighted_steps / n_windows)
        return TrainingState(tensors, steps, (*self.losses, loss_sum / n_batches))


class ShardEpochTask(NamedTuple):
    """Inputs for training one shard for one epoch: the starting state, the shard ID and the shard."""

    state: TrainingState
    number: int
    shard: Shard


def compute_epoch_updates(
    epochs: Sequence[ShardEpochTask], params: AutoencoderParams
) -> list[np.ndarray]:
    """Train each shard for one epoch and return updates that can be summed across shards of the same model.

    Runs on executors. Networks with the same shape are stacked and trained together, which does not affect results.
    """
    stacks, updates = defaultdict(list), {}
    for task in sorted(epochs, key=lambda task: -len(task.shard)):
        # Matrix products with a single row or column round differently when stacked, so train those separately.
        has_singleton_dim = (
            min(params.batch_size, params.hidden_size, task.shard.values.shape[1]) == 1
        )
        stacks[task if has_singleton_dim else task.state.tensors.shape].append(task)
    for stack in stacks.values():
        updates.update(zip(stack, _train_stacked_shards(stack, params)))
    return [updates[task] for task in epochs]


def _train_stacked_shards(
    epochs: Sequence[ShardEpochTask], params: AutoencoderParams
) -> Iterator[np.ndarray]:
    """Train the shards' full batches together and any remaining batches separately. Shards must be sorted largest first."""
    states, _, shards = zip(*epochs)
    tensors = np.stack([state.tensors for state in states])
    losses = [[] for _ in epochs]
    network_dims = (shards[0].values.shape[1], params.hidden_size)
    batch_iters = [
        shard.batches(
            params.batch_size,
            np.random.default_rng([params.seed, len(state.losses), shard_id]),
        )
        for state, shard_id, shard in epochs
    ]

    def apply_gradient(i: int, loss: float, gradient: np.ndarray) -> None:
        losses[i].append(loss)
        adam_step(tensors[i], gradient, states[i].steps + len(losses[i]), params.lr)

    for stack_size in range(len(epochs), 1, -1):
        network = Network(tensors[:stack_size, 0], *network_dims)
        for _ in range(
            len(losses[0]), len(shards[stack_size - 1]) // params.batch_size
        ):
            results = network.loss_and_gradient(
                np.stack([next(batch_iter) for batch_iter in batch_iters[:stack_size]])
            )
            for i, result in enumerate(zip(*results)):
                apply_gradient(i, *result)
    for i, (shard, shard_losses) in enumerate(zip(shards, losses)):
        network = Network(tensors[i, 0], *network_dims)
        for batch in batch_iters[i]:
            apply_gradient(i, *network.loss_and_gradient(batch))
        shard_stats = [
            len(shard),
            len(shard) * len(shard_losses),
            len(shard_losses),
            sum(shard_losses),
        ]
        yield np.concatenate(
            [len(shard) * tensors[i].astype(float).ravel(), shard_stats]
        )


def train_epochs(
    training_set: TrainingSet, params: AutoencoderParams, state: TrainingState
) -> Iterator[TrainingState]:
    """Train from ``state`` until finished, yielding the new state after each epoch."""
    if not training_set.n_windows:
        raise NoTrainingWindows(
            f"There is no healthy window of {training_set.window_size} complete readings with a varying sensor to train on."
        )
    while not state.is_finished(params):
        state = state.advance(
            training_set.sum_over_shards(partial(state.train_crew, params=params))
        )
        log.info(
            "Epoch %d on %d windows: loss %.5f",
            len(state.losses),
            training_set.n_windows,
            state.losses[-1],
        )
        yield state


def train(
    training_set: TrainingSet,
    params: AutoencoderParams,
    state: TrainingState | None = None,
    progress: str | None = None,
) -> TrainingState:
    """Train until the loss stops improving and return the last state, not the best.

    If a ``progress`` directory is given, the state is checkpointed after every epoch. A later call with
    the same training set and parameters resumes from the last completed epoch and produces the same result.
    """
    spark = training_set.runs.sparkSession
    state = state or TrainingState.initial(len(training_set.scaler.sensors), params)
    if progress:
        checkpoint_key = repr(
            (
                params,
                training_set.scaler,
                training_set.n_windows,
                training_set.fingerprint,
            )
        ).encode()
        progress = f"{progress}/{hashlib.sha256(checkpoint_key + state.tensors.tobytes()).hexdigest()[:16]}"
        if checkpoints := find_files(spark, f"{progress}/epoch-*.npz"):
            state = TrainingState.from_bytes(read_bytes(spark, checkpoints[-1]))
            log.info("Resuming after epoch %d", len(state.losses))
    for state in train_epochs(training_set, params, state):
        if progress:
            write_bytes(
                spark, f"{progress}/epoch-{len(state.losses):06d}.npz", state.to_bytes()
            )
    return state


def fine_tune(
    model: Autoencoder, training_set: TrainingSet, n_steps: int, lr: float
) -> tuple[Autoencoder, list[float]]:
    """Run full-batch Adam steps and return the updated model with the loss before and after each step."""
    if not training_set.n_windows:
        return model, []
    tensors = TrainingState.starting_from(model.weights).tensors
    losses = []

    def sum_loss_and_gradient(shard: Shard) -> np.ndarray:
        network = Network(tensors[0], len(model.sensors), model.hidden_size)
        batches = shard.batches(GRADIENT_BATCH_SIZE)
        return sum(
            batch.shape[2] * np.append(*network.loss_and_gradient(batch))
            for batch in batches
        )

    for step in range(1, n_steps + 2):
        mean = (
            training_set.sum_over_shards(
                lambda _, shards: map(sum_loss_and_gradient, shards)
            )
            / training_set.n_windows
        )
        losses.append(float(mean[0]))
        if step <= n_steps:
            adam_step(tensors, mean[1:], step, lr)
    return replace(model, weights=tensors[0]), losses
