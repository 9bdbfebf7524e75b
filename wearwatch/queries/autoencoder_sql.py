"""DuckDB SQL equivalents of the queries in ``autoencoder``."""

from wearwatch.queries import shared_sql as shared
from wearwatch.queries.shared_sql import build_query

_TRAIN_CTES = f"{shared.TRAIN_CTE}, {shared.autoencoder_flag_ctes('train')}"
_TEST_CTES = f"{shared.TEST_CTE}, {shared.autoencoder_flag_ctes('test')}"

AUTOENCODER_RECONSTRUCT = build_query(
    _TEST_CTES,
    """SELECT unit_id, cycles, reconstruction FROM test
    LEFT JOIN (SELECT id, list(y ORDER BY t) AS reconstruction FROM test_outputs GROUP BY id) USING (id)
    WHERE place >= 20""",
)

AUTOENCODER_ALARMS = build_query(
    _TRAIN_CTES,
    "SELECT unit_id, cycles, rul, reconstruction_error, anomaly_flag FROM train_autoencoder",
)

AUTOENCODER_PREDICT = build_query(
    _TEST_CTES,
    """SELECT unit_id, cycles, final_rul.rul, reconstruction_error, anomaly_flag
    FROM test_autoencoder LEFT JOIN final_rul USING (unit_id)""",
)

AUTOENCODER_ALARM_SENSORS = build_query(
    _TEST_CTES,
    """firsts AS (
        SELECT unit_id, min(cycles) AS cycles, min(id) AS id FROM test_autoencoder WHERE anomaly_flag GROUP BY 1)""",
    """shares AS (
        SELECT unit_id, cycles, k, list_avg(list(square ORDER BY t)) AS sensor_error
        FROM (SELECT *, unnest(input_sensor)::INT AS k, unnest(squares) AS square
            FROM firsts JOIN test_outputs USING (id), test_net)
        GROUP BY ALL)""",
    """SELECT unit_id, 'sensor_' || k AS sensor, cycles, sensor_error,
        sensor_error / sum(sensor_error) OVER (PARTITION BY unit_id) AS error_share,
        row_number() OVER (PARTITION BY unit_id ORDER BY sensor_error DESC, k)::INT AS rank
    FROM shares""",
)

AUTOENCODER_THRESHOLD_SWEEP = build_query(
    _TRAIN_CTES,
    """swept AS (
        SELECT threshold, unit_id, rul, coalesce(reconstruction_error > threshold, false) AS flagged
        FROM unnest([0.2e0, 0.3e0, 0.4e0]) AS thresholds(threshold) LEFT JOIN train_autoencoder ON true)""",
    f"measured AS (SELECT threshold, {shared.metric_aggregates('flagged')} FROM swept GROUP BY threshold)",
    """warned AS (
        SELECT threshold, count(lead_time) AS alarmed_units, quantile_cont(lead_time::DOUBLE, 0.5) AS lead_median
        FROM (SELECT threshold, unit_id, max(rul) FILTER (flagged) AS lead_time FROM swept GROUP BY ALL)
        GROUP BY threshold)""",
    """SELECT *, row_number() OVER (ORDER BY f1 DESC, recall DESC, "precision" DESC, threshold)::INT AS rank
    FROM measured JOIN warned USING (threshold)""",
)
