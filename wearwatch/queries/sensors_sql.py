"""DuckDB reference SQL for the queries in ``sensors``."""

from wearwatch.queries import shared_sql as shared
from wearwatch.queries.shared_sql import (
    TRAIN_TEST_UNION_CTE,
    FEATURES_EXPR,
    HEALTHY_PREDICATE,
    TEST_CTE,
    TRAIN_CTE,
    last,
    build_query,
)
from wearwatch.schema import SENSORS

_SCALER_CTES = f"{TRAIN_CTE}, {shared.scaler_ctes()}"
_WINDOW_CTES = f"""{_SCALER_CTES}, windows AS (
    SELECT *, min(cycles) OVER recent AS first_cycle, list(features) OVER recent AS sequence
    FROM (SELECT *, {FEATURES_EXPR} AS features FROM train, scaling) WINDOW recent AS {last(20)} QUALIFY place >= 20)"""
_ZSCORE_CTES = f"""rolled AS (
    SELECT k, unit_id, cycles, rul, {HEALTHY_PREDICATE} AS healthy,
        CASE WHEN count(v) OVER recent = 10 THEN avg(v) OVER recent END AS smoothed
    FROM {shared.unpivot_sensors_sql("train")} WINDOW recent AS (PARTITION BY k, unit_id ORDER BY cycles ROWS 9 PRECEDING)),
zscores AS (
    SELECT *, CASE WHEN spread >= 1e-9 THEN round((smoothed - level) / spread, 6) END AS z FROM rolled JOIN (
        SELECT k, unit_id, avg(smoothed) AS level, stddev_samp(smoothed) AS spread
        FROM rolled WHERE healthy GROUP BY ALL) USING (k, unit_id))"""
_ROLLING_MEAN_COLUMNS = ", ".join(
    f"CASE WHEN count(vals[{k}]) OVER recent = 10 THEN avg(vals[{k}]) OVER recent END AS rolling_{k}"
    for k in range(1, len(SENSORS) + 1)
)

SELECT_SENSORS = build_query(
    _SCALER_CTES,
    'SELECT s.sensor, s.n_values, s.sample_std, s.kept, "position" FROM stats s LEFT JOIN scaler USING (k)',
)

FIT_SCALER = build_query(
    _SCALER_CTES, 'SELECT sensor, "position", n_values, mean, scale FROM scaler'
)

STANDARDIZED_FEATURES = build_query(
    _SCALER_CTES,
    TEST_CTE,
    TRAIN_TEST_UNION_CTE,
    f"SELECT is_test, unit_id, cycles, {FEATURES_EXPR} AS features FROM both_sets, scaling",
)

UNIT_LIFETIMES = build_query(
    TRAIN_CTE,
    f"""SELECT unit_id, max_cycle, count(*) AS n_readings, count(*) FILTER ({HEALTHY_PREDICATE}) AS n_healthy,
        count(*) FILTER (rul <= 30) AS n_near_failure FROM train GROUP BY ALL""",
)

REMAINING_LIFE_LABELS = build_query(
    TRAIN_CTE,
    f"SELECT unit_id, cycles, max_cycle, rul, {HEALTHY_PREDICATE} AS is_healthy, (rul <= 30)::INT AS failure_label FROM train",
)

HEALTHY_SUBSET = build_query(
    TRAIN_CTE,
    f"SELECT unit_id, cycles, {shared.FINITE_CHANNELS} FROM train WHERE {HEALTHY_PREDICATE}",
)

SLIDING_SEQUENCES = build_query(
    _WINDOW_CTES, "SELECT unit_id, cycles, first_cycle, rul, sequence FROM windows"
)

HEALTHY_TRAINING_WINDOWS = build_query(
    _WINDOW_CTES,
    f"""SELECT unit_id, cycles, sequence FROM windows
    WHERE {HEALTHY_PREDICATE} AND list_count(flatten(sequence)) = len(flatten(sequence))""",
)

SENSOR_PROFILE = build_query(
    TRAIN_CTE,
    TEST_CTE,
    TRAIN_TEST_UNION_CTE,
    shared.SENSOR_NUMBERS_CTE,
    f"""SELECT is_test, sensor, count(v) AS n_values, count(id) - count(v) AS n_missing, avg(v) AS mean,
        {shared.zero_if_negligible("stddev_samp(v)")} AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT *, unnest([false, true]) AS is_test FROM sensors)
    LEFT JOIN {shared.unpivot_sensors_sql("both_sets")} USING (is_test, k) GROUP BY is_test, sensor""",
)

SENSOR_ROLLING_MEANS = build_query(
    TRAIN_CTE,
    f"SELECT unit_id, cycles, {_ROLLING_MEAN_COLUMNS} FROM train WINDOW recent AS {last(10)}",
)

SENSOR_FIRST_ALARMS = build_query(
    TRAIN_CTE,
    _ZSCORE_CTES,
    """SELECT unit_id, min(cycles) AS first_alarm_cycle, max(rul) AS lead_time, count(*) AS n_alarms
    FROM zscores WHERE k = 3 AND z < -2.5 GROUP BY unit_id""",
)

SENSOR_DETECTOR_RANKING = build_query(
    _SCALER_CTES,
    _ZSCORE_CTES,
    f"""SELECT sensor, direction, {shared.metric_aggregates("coalesce(if(direction = 'low', z < -2.5, z > 2.5), false)")}
    FROM (SELECT k, sensor, unnest(['low', 'high']) AS direction FROM scaler)
    LEFT JOIN zscores USING (k) GROUP BY sensor, direction""",
)
