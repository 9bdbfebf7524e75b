"""SQL expressions for health and failure labels, alarm conditions and detection metrics."""

from __future__ import annotations

from wearwatch.functions.values import literal, alias_expressions, safe_divide

# Precision, recall and F1 from the columns tp, fp and fn.
QUALITY_METRICS = alias_expressions(
    {
        "precision": safe_divide("tp", "tp + fp"),
        "recall": safe_divide("tp", "tp + fn"),
        "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    }
)


def is_healthy(fraction: float, cycle_col: str = "cycles") -> str:
    """Return a predicate for cycles in the first ``fraction`` of a lifetime ending at ``max_cycle``."""
    return f"({cycle_col} <= {literal(float(fraction))} * max_cycle)"


def is_near_failure(horizon: int) -> str:
    """Return the ground-truth predicate: remaining useful life is at most ``horizon`` cycles."""
    return f"(rul <= {horizon})"


def zscore(value: str, mean: str, stddev: str) -> str:
    """Return a z-score expression that is null if any input is null or the standard deviation is 0."""
    return f"try_divide({value} - {mean}, {stddev})"


def alarm_below(value: str, threshold: float) -> str:
    """Return a predicate for ``value < threshold`` that is false for null and NaN."""
    return f"coalesce({value} < {literal(float(threshold))}, false)"


def alarm_above(value: str, threshold: float) -> str:
    """Return a predicate for ``value > threshold`` that is false for null and NaN (which Spark sorts highest)."""
    return f"coalesce(nanvl({value}, NULL) > {literal(float(threshold))}, false)"
