"""Parameters for both detectors, with their tuned defaults and hyperparameter search grids."""

from __future__ import annotations

from dataclasses import dataclass


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class StudyParams:
    """Parameters shared by both detectors.

    Attributes:
        min_std: Sensors with a sample standard deviation at or below this are treated as constant and excluded.
        healthy_fraction: Initial fraction of a unit's lifetime that is assumed to be healthy.
        horizon: Readings within this many cycles of failure are expected to trigger an alarm.
        seed: Seed for all random operations.
    """

    min_std: float = 0.01
    healthy_fraction: float = 0.3
    horizon: int = 30
    seed: int = 42

    def __post_init__(self):
        _require(self.min_std >= 0, "min_std must not be negative")
        _require(0 < self.healthy_fraction <= 1, "healthy_fraction must lie in (0, 1]")
        _require(self.seed >= 0, "seed must not be negative")


@dataclass(frozen=True)
class ForestParams(StudyParams):
    """Parameters for the isolation forest and its alarm rule.

    Attributes:
        n_estimators: Number of trees.
        contamination: Fraction of training readings with an anomaly score below zero.
        max_samples: Number of readings sampled to train each tree.
        window: Number of readings in the trailing mean used to smooth scores.
        z_threshold: Alarm when the smoothed score's z-score against the unit's baseline falls below this.
    """

    n_estimators: int = 100
    contamination: float = 0.03
    max_samples: int = 128
    window: int = 10
    z_threshold: float = -2.5

    def __post_init__(self):
        super().__post_init__()
        _require(0 < self.contamination <= 0.5, "contamination must lie in (0, 0.5]")
        for name in ("n_estimators", "max_samples", "window"):
            _require(getattr(self, name) > 0, f"{name} must be positive")

    @property
    def span(self) -> int:
        """Number of consecutive readings needed to evaluate an alarm."""
        return self.window


@dataclass(frozen=True)
class AutoencoderParams(StudyParams):
    """Parameters for the LSTM autoencoder, its training and its alarm rule.

    Attributes:
        window_size: Number of consecutive readings per window.
        hidden_size: Hidden state size of the encoder and decoder.
        lr: Adam learning rate.
        epochs: Maximum number of training epochs.
        threshold: Alarm when a window's reconstruction error exceeds this.
        batch_size: Windows per Adam step.
        patience: Stop early after this many consecutive epochs without improvement; None disables early stopping.
        min_delta: An epoch counts as an improvement if it lowers the best loss by more than this.
        shard_windows: Windows per shard. Each epoch runs Adam on every shard and averages the results, so epoch
            time depends on shard size rather than dataset size. Data that fits in one shard is trained sequentially.
    """

    window_size: int = 20
    hidden_size: int = 32
    lr: float = 0.001
    epochs: int = 50
    threshold: float = 0.3
    batch_size: int = 32
    patience: int | None = 5
    min_delta: float = 0.0001
    shard_windows: int = 5_120

    def __post_init__(self):
        super().__post_init__()
        _require(
            self.patience is None or self.patience > 0,
            "patience must be positive or None",
        )
        for name in (
            "window_size",
            "hidden_size",
            "lr",
            "epochs",
            "batch_size",
            "shard_windows",
        ):
            _require(getattr(self, name) > 0, f"{name} must be positive")

    @property
    def span(self) -> int:
        """Number of consecutive readings needed to evaluate an alarm."""
        return self.window_size


DetectorParams = ForestParams | AutoencoderParams

# Candidate values for grid search; the last parameter varies fastest.
FOREST_GRID = {
    "n_estimators": (100, 200),
    "contamination": (0.03, 0.05, 0.08),
    "max_samples": (128, 256),
    "window": (10, 15, 20),
    "z_threshold": (-1.5, -2.0, -2.5),
}
AUTOENCODER_GRID = {
    "window_size": (20, 30),
    "hidden_size": (16, 32),
    "lr": (0.001, 0.0005),
    "epochs": (30, 50),
    "threshold": (0.2, 0.3, 0.4),
}
