"""SQL helpers for literals, missing values and safe arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from wearwatch.schema import CHANNELS

# A standard deviation below this is treated as floating-point noise around a constant.
NEGLIGIBLE_STD = 1e-9


def literal(value) -> str:
    """Render a Python scalar, sequence or mapping as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, (list, tuple)):
        return f"array({comma_separated(map(literal, value))})"
    if isinstance(value, Mapping):
        return f"struct({comma_separated(alias_expressions({name: literal(field) for name, field in value.items()}))})"
    return str(value)


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a select list of aliased expressions."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def double_array(expressions: Iterable[str]) -> str:
    """Build an array expression typed as ``array<double>``, even when empty."""
    return f"CAST(array({comma_separated(expressions)}) AS array<double>)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def all_finite(values: Iterable[str]) -> str:
    """Return a non-nullable predicate that is true when no value is null, NaN or infinite."""
    conditions = [f"abs({value}) < double('inf')" for value in values]
    return f"coalesce({' AND '.join(conditions) or 'true'}, false)"


def zero_if_negligible(stddev: str) -> str:
    """Replace a standard deviation below ``NEGLIGIBLE_STD`` with exactly 0."""
    return f"IF({stddev} < {literal(NEGLIGIBLE_STD)}, 0D, {stddev})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a division expression that yields 0 if either input is null or the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# Select list of all channels, with NaN and infinite values replaced by null.
FINITE_CHANNELS = alias_expressions(
    {channel: finite_or_null(channel) for channel in CHANNELS}
)
