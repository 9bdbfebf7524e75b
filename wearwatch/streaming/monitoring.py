"""Feed monitoring metrics. These are streaming aggregations, so a batch's cost scales with the rows it updates.

No watermarks are used: arbitrarily late messages are included, and duplicates are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.values import zero_if_negligible, literal
from wearwatch.models.forest import Forest
from wearwatch.operators.features import Scaler
from wearwatch.operators.messages import IS_ADDRESSED
from wearwatch.schema import UNIT_KEYS
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.tables import read_table
from wearwatch.streaming.job import (
    StreamJob,
    feed_stream,
    deduplicate_stream,
    upsert_into,
)

STATUS_SCHEMA = (
    "unit_id bigint, n_messages bigint, n_readings bigint, last_cycle bigint, last_message_id bigint, "
    "raw_score double, last_received_at timestamp_ntz"
)
DRIFT_SCHEMA = "measured_date date, sensor string, n_values bigint, n_missing bigint, scaled_mean double, scaled_std double"
OUTLIER_RATE_SCHEMA = "measured_date date, n_messages bigint, n_scored bigint, n_outliers bigint, outlier_rate double, mean_score double"


def track_units(spark: SparkSession, inbox: str, forest: str, output: str) -> StreamJob:
    """Maintain each unit's latest cycle, that cycle's forest score, and message and reading counts in ``status``."""
    scored = Forest.read(spark, forest).score(
        feed_stream(spark, inbox).filter(IS_ADDRESSED)
    )
    # Streaming aggregations do not support exact distinct counts, so expand each message into two rows,
    # keyed by message ID and by cycle, and deduplicate them before counting.
    stacked = scored.selectExpr(
        "unit_id",
        "struct(cycles, received_at, message_id, raw_score) AS message",
        "stack(2, true, message_id, false, cycles) AS (is_message, identity)",
    )
    unit_stats = aggregate(
        deduplicate_stream(stacked, ["unit_id", "is_message", "identity"]),
        UNIT_KEYS,
        n_messages="count_if(is_message)",
        n_readings="count_if(NOT is_message)",
        latest="max(message)",
        last_received_at="max(message.received_at)",
    )
    status = unit_stats.selectExpr(
        "*",
        "latest.cycles AS last_cycle",
        "latest.message_id AS last_message_id",
        "latest.raw_score",
    )
    return _build_upsert_job(
        status, KeyedTable(spark, f"{output}/status", STATUS_SCHEMA, UNIT_KEYS)
    )


def track_drift(spark: SparkSession, inbox: str, scaler: str, output: str) -> StreamJob:
    """Maintain each standardised sensor's daily mean and standard deviation (0 and 1 in training) in ``drift``."""
    fitted_scaler = Scaler.from_table(read_table(spark, scaler, Scaler.SCHEMA))
    messages = _deduplicate_with_measured_date(
        feed_stream(spark, inbox), f"{fitted_scaler.features()} AS features"
    )
    daily_stats = aggregate(
        messages.selectExpr(
            "measured_date", "posexplode(features) AS (position, value)"
        ),
        ["measured_date", "position"],
        n_values="count(value)",
        n_missing="count_if(value IS NULL)",
        scaled_mean="avg(value)",
        scaled_std=zero_if_negligible("stddev_pop(value)"),
    )
    drift = daily_stats.selectExpr(
        "*", f"get({literal(fitted_scaler.sensors)}, position) AS sensor"
    )
    return _build_upsert_job(
        drift,
        KeyedTable(spark, f"{output}/drift", DRIFT_SCHEMA, ["measured_date", "sensor"]),
    )


def track_outlier_rate(
    spark: SparkSession, inbox: str, forest: str, offset: float | None, output: str
) -> StreamJob:
    """Maintain the daily fraction of scored messages with a raw score below ``offset`` in ``outlier_rate``."""
    scored = Forest.read(spark, forest).score(feed_stream(spark, inbox))
    daily_stats = aggregate(
        _deduplicate_with_measured_date(scored, "raw_score"),
        ["measured_date"],
        n_messages="count(*)",
        n_scored="count(raw_score)",
        n_outliers=f"count_if(raw_score < {literal(offset)})",
        mean_score="avg(raw_score)",
    )
    rates = daily_stats.selectExpr(
        "*", "try_divide(n_outliers, n_scored) AS outlier_rate"
    )
    return _build_upsert_job(
        rates,
        KeyedTable(
            spark, f"{output}/outlier_rate", OUTLIER_RATE_SCHEMA, ["measured_date"]
        ),
    )


def _deduplicate_with_measured_date(messages: DataFrame, value_expr: str) -> DataFrame:
    """Deduplicate messages with a non-null ``measured_at``, deriving the date from event time, not arrival time."""
    timestamped = messages.filter("measured_at IS NOT NULL")
    return deduplicate_stream(
        timestamped.selectExpr(
            "message_id", "date(measured_at) AS measured_date", value_expr
        ),
        ["message_id"],
    )


def _build_upsert_job(updates: DataFrame, table: KeyedTable) -> StreamJob:
    return StreamJob(table.spark, [upsert_into(table, updates)], table.read)
