"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from wearwatch.queries import shared_sql as shared
from wearwatch.queries.shared_sql import HEALTHY_PREDICATE, build_query
from wearwatch.schema import CHANNELS

_LINES_CTE = """lines AS (
    SELECT fleet_id, is_test, line_no, regexp_replace(line_text, '\\r$', '') AS line, string_split(line, ' ') AS fields,
        regexp_full_match(line, '[ \\t]*') AS blank,
        coalesce(regexp_full_match(fields[1], '[0-9]{1,18}') AND regexp_full_match(fields[2], '[0-9]{1,18}'), false)
            AS accepted,
        CASE WHEN accepted THEN TRY_CAST(fields[1] AS BIGINT) END AS unit_id,
        CASE WHEN accepted THEN TRY_CAST(fields[2] AS BIGINT) END AS cycles
    FROM telemetry_lines)"""
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_PARSED_CHANNELS = ", ".join(
    f"""CASE WHEN regexp_full_match(fields[{index}], '{_DECIMAL_PATTERN}') AND isfinite(TRY_CAST(fields[{index}] AS DOUBLE))
        THEN TRY_CAST(fields[{index}] AS DOUBLE) END AS {name}"""
    for index, name in enumerate(CHANNELS, 3)
)
_READINGS_CTES = f"""{_LINES_CTE}, readings AS (
    SELECT fleet_id, is_test, unit_id, cycles, {_PARSED_CHANNELS} FROM lines WHERE accepted
    QUALIFY line_no = max(line_no) OVER (PARTITION BY fleet_id, is_test, unit_id, cycles)),
    delivered AS (SELECT *, {shared.SENSOR_VALUES_EXPR} FROM readings)"""
_LABELS_CTE = """labels AS (
    SELECT fleet_id, row_number() OVER (PARTITION BY fleet_id ORDER BY line_no) AS unit_id,
        CASE WHEN regexp_full_match(line, '[0-9]{1,18}') THEN TRY_CAST(line AS BIGINT) END AS rul
    FROM (SELECT *, trim(line_text, ' ' || chr(9) || chr(13)) AS line FROM rul_lines) WHERE line <> '')"""

INGEST_TELEMETRY_FILES = build_query(_READINGS_CTES, "SELECT * FROM readings")

INGEST_RUL_FILES = build_query(_LABELS_CTE, "SELECT * FROM labels")

PREPARE_FROM_FILES = build_query(
    _READINGS_CTES,
    _LABELS_CTE,
    shared.scaler_ctes("(FROM delivered WHERE NOT is_test)"),
    f"""SELECT fleet_id, is_test, unit_id, cycles,
        CASE WHEN is_test THEN rul ELSE max(cycles) OVER (PARTITION BY fleet_id, is_test, unit_id) - cycles END AS rul,
        {shared.FEATURES_EXPR} AS features
    FROM delivered LEFT JOIN labels USING (fleet_id, unit_id), scaling""",
)

TELEMETRY_FILE_AUDIT = build_query(
    _LINES_CTE,
    """counts AS (
        SELECT fleet_id, is_test, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank,
            count(*) FILTER (NOT blank AND NOT accepted) AS n_rejected, count(*) FILTER (accepted) AS n_accepted,
            count(DISTINCT (unit_id, cycles)) FILTER (accepted) AS n_readings, count(DISTINCT unit_id) AS n_units,
            count(*) FILTER (accepted AND len(fields) < 26) AS n_short,
            count(*) FILTER (accepted AND len(list_filter(fields[27:], lambda f: f <> '')) > 0) AS n_surplus
        FROM lines GROUP BY ALL)""",
    """SELECT fleet_id, is_test, n_lines, n_blank, n_rejected, n_accepted - n_readings AS n_superseded,
        n_readings, n_units, n_short, n_surplus FROM counts""",
)

UNIT_INTEGRITY_REPORT = build_query(
    shared.TRAIN_CTE,
    shared.TEST_CTE,
    shared.TRAIN_TEST_UNION_CTE,
    """stored AS (
        SELECT false AS is_test, unit_id, count(*) AS n_rows FROM train_telemetry GROUP BY unit_id
        UNION ALL SELECT true, unit_id, count(*) FROM test_telemetry GROUP BY unit_id)""",
    """spaced AS (
        SELECT *, cycles - lag(cycles) OVER (PARTITION BY is_test, unit_id ORDER BY cycles) AS step FROM both_sets)""",
    f"""SELECT is_test, unit_id, n_rows, count(*) AS n_readings, min(cycles) AS first_cycle, max(cycles) AS last_cycle,
        count(*) FILTER (step > 1) AS n_gaps, coalesce(max(step) - 1, 0) AS longest_gap,
        count(*) FILTER (list_count(vals) < 21) AS n_incomplete, count(*) FILTER ({HEALTHY_PREDICATE}) AS n_healthy
    FROM spaced JOIN stored USING (is_test, unit_id) GROUP BY ALL""",
)

HOLDOUT_LABEL_RECONCILIATION = build_query(
    shared.TRAIN_CTE,
    f"""SELECT unit_id, (SELECT count(DISTINCT cycles) FROM test_telemetry t WHERE t.unit_id = u.unit_id) AS n_readings,
        has_label, rul, has_baseline,
        CASE WHEN unit_id NOT IN (SELECT unit_id FROM test_telemetry) THEN 'no_telemetry'
            WHEN NOT has_label THEN 'no_label' WHEN rul IS NULL THEN 'null_label'
            WHEN NOT has_baseline THEN 'no_baseline' ELSE 'ok' END AS status
    FROM (
        SELECT unit_id, unit_id IN (SELECT unit_id FROM final_rul) AS has_label,
            unit_id IN (SELECT unit_id FROM train WHERE {HEALTHY_PREDICATE}) AS has_baseline
        FROM (SELECT unit_id FROM test_telemetry UNION SELECT unit_id FROM final_rul)) u
    LEFT JOIN final_rul USING (unit_id)""",
)

TELEMETRY_UPSERT = build_query(
    shared.MERGED_CTES,
    "stored AS (SELECT DISTINCT unit_id, cycles, true AS was_stored FROM test_telemetry)",
    f"""SELECT unit_id, cycles, {shared.FINITE_CHANNELS}, message_id,
        CASE WHEN message_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
    FROM merged LEFT JOIN stored USING (unit_id, cycles)""",
)

INCREMENTAL_FOREST_RESCORING = build_query(
    shared.TRAIN_FOREST_CTES,
    shared.TEST_CTE,
    shared.forest_flag_ctes("test"),
    shared.MERGED_CTES,
    shared.forest_flag_ctes("merged"),
    """SELECT unit_id, cycles, m.raw_score, m.score_rolling, m.score_normalized, m.anomaly_flag,
        t.anomaly_flag AS previous_flag
    FROM merged_forest m LEFT JOIN test_forest t USING (unit_id, cycles)""",
)

INCREMENTAL_SCALER_UPDATE = build_query(
    shared.TRAIN_CTE,
    _READINGS_CTES,
    shared.SENSOR_NUMBERS_CTE,
    "pooled AS (SELECT vals, true AS is_old FROM train UNION ALL SELECT vals, false FROM delivered WHERE NOT is_test)",
    f"""SELECT sensor, count(v) FILTER (is_old) AS n_before, count(v) AS n_after,
        coalesce(stddev_samp(v) FILTER (is_old) > 0.01, false) AS kept_before,
        coalesce(stddev_samp(v) > 0.01, false) AS kept_after,
        avg(v) AS mean, CASE WHEN stddev_pop(v) < 1e-9 THEN 1 ELSE stddev_pop(v) END AS scale
    FROM sensors LEFT JOIN {shared.unpivot_sensors_sql("pooled")} USING (k) GROUP BY sensor""",
)
