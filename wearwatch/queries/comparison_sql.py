"""DuckDB SQL equivalents of the queries in ``comparison``."""

from wearwatch.queries import shared_sql as shared
from wearwatch.queries.shared_sql import (
    TRAIN_FOREST_CTES,
    metric_aggregates,
    build_query,
    summary_aggregates,
)


def _flag_ctes(source: str) -> str:
    return f"""{shared.autoencoder_flag_ctes(source)},
    detectors AS (SELECT unnest(['forest', 'autoencoder']) AS detector),
    flags AS (
        SELECT 'forest' AS detector, unit_id, cycles, rul, anomaly_flag, raw_score AS score, score_normalized AS cut
        FROM {source}_forest
        UNION ALL
        SELECT 'autoencoder', unit_id, cycles, rul, anomaly_flag, reconstruction_error, reconstruction_error
        FROM {source}_autoencoder)"""


_TRAINING_CTES = f"{TRAIN_FOREST_CTES}, {_flag_ctes('train')}"
_HOLDOUT_CTES = f"{TRAIN_FOREST_CTES}, {shared.TEST_CTE}, {shared.forest_flag_ctes('test')}, {_flag_ctes('test')}"
_LEAD_TIME_CTES = f"""{_TRAINING_CTES}, leads AS (
    SELECT detector, unit_id, min(cycles) AS first_alarm_cycle, max(rul) AS lead_time, count(*) AS n_alarms,
        count(*) FILTER (rul > 30) AS n_false_alarms
    FROM flags WHERE anomaly_flag GROUP BY ALL)"""
_STATUS_CTES = f"""{_HOLDOUT_CTES}, status AS (
    SELECT detector, unit_id, l.rul, count(cycles) AS n_rows, coalesce(bool_or(anomaly_flag), false) AS alarmed,
        min(cycles) FILTER (anomaly_flag) AS first_alarm_cycle
    FROM (FROM detectors, final_rul) l LEFT JOIN flags USING (detector, unit_id) GROUP BY ALL)"""

DETECTION_METRICS = build_query(
    _TRAINING_CTES,
    f"SELECT detector, {metric_aggregates()} FROM detectors LEFT JOIN flags USING (detector) GROUP BY detector",
)

ALARM_ROWS = build_query(
    _TRAINING_CTES,
    "SELECT detector, unit_id, cycles, rul, cut AS alarm_value FROM flags WHERE anomaly_flag",
)

FIRST_ALARM_LEAD_TIMES = build_query(_LEAD_TIME_CTES, "SELECT * FROM leads")

LEAD_TIME_SUMMARY = build_query(
    _LEAD_TIME_CTES,
    f"""SELECT detector, count(unit_id) AS alarmed_units,
        (SELECT count(DISTINCT unit_id) FROM train_telemetry) - count(unit_id) AS missed_units,
        {summary_aggregates("lead_time", "lead")}
    FROM detectors LEFT JOIN leads USING (detector) GROUP BY detector""",
)

LEAD_TIME_HISTOGRAM = build_query(
    _LEAD_TIME_CTES,
    """spans AS (
        SELECT detector, CASE WHEN min(lead_time) = max(lead_time) THEN 0.5e0 ELSE 0e0 END AS margin,
            min(lead_time) - margin AS lo, max(lead_time) + margin AS hi
        FROM leads GROUP BY detector)""",
    """bins AS (
        SELECT detector, bin::INT AS bin, lo + bin * ((hi - lo) / 20) AS bin_low,
            coalesce(lead(bin_low) OVER (PARTITION BY detector ORDER BY bin), hi) AS bin_high
        FROM spans, range(20) AS numbers(bin))""",
    """placed AS (
        SELECT detector, unit_id, max(bin) AS bin FROM leads JOIN bins USING (detector)
        WHERE bin_low <= lead_time GROUP BY ALL)""",
    """SELECT detector, bin, bin_low, bin_high, count(unit_id) AS n_units
    FROM bins LEFT JOIN placed USING (detector, bin) GROUP BY ALL""",
)

DEGRADATION_CURVES = build_query(
    _TRAINING_CTES,
    """SELECT detector, rul, count(*) AS n_units, count(score) AS n_scored, avg(score) AS mean_score,
        count(*) FILTER (anomaly_flag) AS n_alarms, n_alarms / n_units AS alarm_rate
    FROM flags GROUP BY detector, rul""",
)

BEST_ALARM_THRESHOLDS = build_query(
    _TRAINING_CTES,
    """cuts AS (
        SELECT DISTINCT detector, cut, count(*) OVER whole AS n_rows,
            count(*) FILTER (rul <= 30) OVER flagged AS tp, count(*) FILTER (rul > 30) OVER flagged AS fp,
            count(*) FILTER (rul <= 30) OVER whole - tp AS fn
        FROM flags WINDOW whole AS (PARTITION BY detector),
            flagged AS (
                PARTITION BY detector ORDER BY CASE detector WHEN 'forest' THEN cut ELSE -cut END NULLS LAST))""",
    """SELECT *, tp / (tp + fp) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        2 * tp / (2 * tp + fp + fn) AS f1
    FROM cuts WHERE cut IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY detector ORDER BY f1 DESC, recall DESC, "precision" DESC, tp + fp) = 1""",
)

ALARM_EPISODES = build_query(
    _TRAINING_CTES,
    """runs AS (
        SELECT *, row_number() OVER (PARTITION BY detector, unit_id ORDER BY cycles)
            - row_number() OVER (PARTITION BY detector, unit_id, anomaly_flag ORDER BY cycles) AS run
        FROM flags)""",
    """SELECT detector, unit_id, min(cycles) AS start_cycle, max(cycles) AS end_cycle, count(*) AS n_alarms,
        arg_min(rul, cycles) AS start_rul, arg_max(rul, cycles) = 0 AS until_failure
    FROM runs WHERE anomaly_flag GROUP BY detector, unit_id, run""",
)

DETECTOR_AGREEMENT = build_query(
    _TRAINING_CTES,
    """pairs AS (
        SELECT f.rul, f.anomaly_flag AS by_forest, a.anomaly_flag AS by_network
        FROM train_forest f JOIN train_autoencoder a USING (unit_id, cycles))""",
    """judged AS (
        SELECT *, CASE alarm_rule WHEN 'forest' THEN by_forest WHEN 'autoencoder' THEN by_network
            WHEN 'both' THEN by_forest AND by_network ELSE by_forest OR by_network END AS anomaly_flag
        FROM unnest(['forest', 'autoencoder', 'both', 'either']) AS rules(alarm_rule) LEFT JOIN pairs ON true)""",
    f"SELECT alarm_rule, {metric_aggregates()} FROM judged GROUP BY alarm_rule",
)

UNIT_TRACES = build_query(
    """lowest AS (
        SELECT * FROM train_telemetry
        WHERE unit_id IN (SELECT DISTINCT unit_id FROM train_telemetry ORDER BY unit_id LIMIT 5))""",
    shared.series("chosen", "lowest"),
    shared.forest_score_ctes("chosen"),
    shared.autoencoder_flag_ctes("chosen"),
    """SELECT unit_id, cycles, s.rul, raw_score, reconstruction_error
    FROM chosen_scores s LEFT JOIN chosen_autoencoder USING (unit_id, cycles)""",
)

HOLDOUT_ALARM_STATUS = build_query(_STATUS_CTES, "SELECT * FROM status")

ALARMED_UNITS = build_query(
    _HOLDOUT_CTES, "SELECT DISTINCT detector, unit_id FROM flags WHERE anomaly_flag"
)

LABELS_WITH_ALARM = build_query(
    _STATUS_CTES, "SELECT detector, unit_id, rul FROM status WHERE alarmed"
)

LABELS_WITHOUT_ALARM = build_query(
    _STATUS_CTES, "SELECT detector, unit_id, rul FROM status WHERE NOT alarmed"
)

ALARM_COVERAGE = build_query(
    _STATUS_CTES,
    """SELECT detector, count(*) FILTER (alarmed) AS alarmed_units, count(unit_id) AS fleet_units
    FROM detectors LEFT JOIN status USING (detector) GROUP BY detector""",
)

ALARM_COHORT_SUMMARY = build_query(
    _STATUS_CTES,
    f"""SELECT detector, alarmed, (SELECT count(*) FROM final_rul) AS fleet_units, count(unit_id) AS n_units,
        count(rul) AS n_rul, {summary_aggregates("rul", "rul")}
    FROM (SELECT detector, unnest([true, false]) AS alarmed FROM detectors)
    LEFT JOIN status USING (detector, alarmed) GROUP BY detector, alarmed""",
)

HOLDOUT_DETECTION_METRICS = build_query(
    _HOLDOUT_CTES,
    """lives AS (
        SELECT detector, anomaly_flag, flags.rul + final_rul.rul AS rul FROM flags JOIN final_rul USING (unit_id))""",
    f"SELECT detector, {metric_aggregates()} FROM detectors LEFT JOIN lives USING (detector) GROUP BY detector",
)

FLEET_WATCHLIST = build_query(
    TRAIN_FOREST_CTES,
    shared.MERGED_CTES,
    "tails AS (FROM applied QUALIFY dense_rank() OVER (PARTITION BY unit_id ORDER BY cycles DESC) <= 20)",
    shared.series("recent", "tails"),
    shared.forest_flag_ctes("recent"),
    shared.autoencoder_flag_ctes("recent"),
    """latest AS (
        SELECT r.unit_id, r.cycles AS last_cycle, score_normalized, reconstruction_error,
            coalesce(f.anomaly_flag, false) AS forest_flag, coalesce(a.anomaly_flag, false) AS autoencoder_flag
        FROM recent r LEFT JOIN recent_forest f USING (id) LEFT JOIN recent_autoencoder a USING (id)
        WHERE r.rul = 0)""",
    """SELECT *, row_number() OVER (
        ORDER BY forest_flag AND autoencoder_flag DESC, reconstruction_error DESC NULLS LAST, unit_id) AS rank
    FROM latest WHERE forest_flag OR autoencoder_flag""",
)
