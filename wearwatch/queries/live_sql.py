"""DuckDB SQL equivalents of the ``live`` query results after the final micro-batch."""

from wearwatch.queries import shared_sql as shared
from wearwatch.queries.shared_sql import (
    LIVE_CTES,
    MESSAGES_CTE,
    TRAIN_FOREST_CTES,
    build_query,
)

STREAM_FEED_UPSERT = build_query(
    shared.LATEST_MESSAGES_CTE,
    "versions AS (SELECT unit_id, cycles, count(DISTINCT message_id) AS n_versions FROM telemetry_feed GROUP BY ALL)",
    f"""SELECT unit_id, cycles, message_id, n_versions, {shared.FINITE_CHANNELS}
    FROM winners JOIN versions USING (unit_id, cycles)""",
)

STREAM_FOREST_ALARMS = build_query(
    TRAIN_FOREST_CTES,
    LIVE_CTES,
    shared.forest_flag_ctes("live"),
    "SELECT unit_id, cycles, raw_score, score_rolling, score_normalized, anomaly_flag FROM live_forest",
)

STREAM_AUTOENCODER_ALARMS = build_query(
    LIVE_CTES,
    shared.autoencoder_flag_ctes("live"),
    "SELECT unit_id, cycles, reconstruction_error, anomaly_flag FROM live_autoencoder",
)

STREAM_FIRST_ALARMS = build_query(
    TRAIN_FOREST_CTES,
    """advancing AS (
        SELECT * FROM telemetry_feed WHERE unit_id IS NOT NULL AND cycles IS NOT NULL
        QUALIFY coalesce(cycles > max(cycles) OVER (PARTITION BY unit_id ORDER BY received_at, message_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))""",
    shared.series("accepted", "advancing"),
    shared.forest_flag_ctes("accepted"),
    shared.autoencoder_flag_ctes("accepted"),
    """SELECT DISTINCT ON (detector, unit_id) * FROM (
        SELECT 'forest' AS detector, unit_id, cycles, message_id, score_normalized AS alarm_value
        FROM accepted_forest WHERE anomaly_flag
        UNION ALL
        SELECT 'autoencoder', unit_id, cycles, message_id, reconstruction_error
        FROM accepted_autoencoder WHERE anomaly_flag)
    ORDER BY detector, unit_id, cycles""",
)

STREAM_UNIT_STATUS = build_query(
    MESSAGES_CTE,
    shared.forest_score_ctes("messages"),
    """SELECT unit_id, count(*) AS n_messages, count(DISTINCT cycles) AS n_readings, max(cycles) AS last_cycle,
        last(message_id ORDER BY cycles, received_at, message_id) AS last_message_id,
        last(raw_score ORDER BY cycles, received_at, message_id) AS raw_score, max(received_at) AS last_received_at
    FROM messages_scores WHERE unit_id IS NOT NULL AND cycles IS NOT NULL GROUP BY unit_id""",
)

STREAM_SENSOR_DRIFT = build_query(
    shared.TRAIN_CTE,
    shared.scaler_ctes(),
    MESSAGES_CTE,
    f"""SELECT measured_at::DATE AS measured_date, sensor, count(v) AS n_values, count(*) - count(v) AS n_missing,
        avg((v - mean) / scale) AS scaled_mean, {shared.zero_if_negligible("stddev_pop((v - mean) / scale)")} AS scaled_std
    FROM {shared.unpivot_sensors_sql("messages")} JOIN scaler USING (k) WHERE measured_at IS NOT NULL GROUP BY 1, 2""",
)

STREAM_DAILY_OUTLIER_RATE = build_query(
    TRAIN_FOREST_CTES,
    MESSAGES_CTE,
    shared.forest_score_ctes("messages"),
    f"judged AS (SELECT *, raw_score < {shared.TRAIN_OFFSET} AS is_outlier FROM messages_scores)",
    """SELECT measured_at::DATE AS measured_date, count(*) AS n_messages, count(raw_score) AS n_scored,
        count(*) FILTER (is_outlier) AS n_outliers, n_outliers / nullif(n_scored, 0) AS outlier_rate,
        avg(raw_score) AS mean_score
    FROM judged WHERE measured_at IS NOT NULL GROUP BY 1""",
)
