"""Aggregation using SQL expression strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.values import alias_expressions


def aggregate(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group by ``group_cols`` and compute the named SQL aggregates."""
    return rows.groupBy(*group_cols).agg(*map(F.expr, alias_expressions(aggregates)))
