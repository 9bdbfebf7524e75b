"""DuckDB SQL equivalents of the queries in ``forest``."""

from wearwatch.queries import shared_sql as shared
from wearwatch.queries.shared_sql import TEST_CTE, TRAIN_FOREST_CTES, build_query

_ALARM_COLUMNS = (
    "raw_score, score_rolling, score_mean, score_std, score_normalized, anomaly_flag"
)
_SMOOTHING_WINDOWS = (10, 15, 20)

FOREST_SCORES = build_query(
    TRAIN_FOREST_CTES,
    f"""SELECT unit_id, cycles, mean_path, raw_score, raw_score - {shared.TRAIN_OFFSET} AS anomaly_score
    FROM train_scores""",
)

FOREST_OFFSETS = build_query(
    TRAIN_FOREST_CTES,
    " UNION ALL ".join(
        f"""SELECT {contamination}::DOUBLE AS contamination, count(raw_score) AS n_scores,
            quantile_cont(raw_score, {contamination}) AS score_offset FROM train_scores"""
        for contamination in (0.03, 0.05, 0.08)
    ),
)

FOREST_UNIT_BASELINES = build_query(TRAIN_FOREST_CTES, "SELECT * FROM train_baselines")

FOREST_ALARMS = build_query(
    TRAIN_FOREST_CTES,
    f"SELECT unit_id, cycles, rul, {_ALARM_COLUMNS} FROM train_forest",
)

FOREST_PREDICT = build_query(
    TRAIN_FOREST_CTES,
    TEST_CTE,
    shared.forest_flag_ctes("test"),
    f"SELECT unit_id, cycles, final_rul.rul, {_ALARM_COLUMNS} FROM test_forest LEFT JOIN final_rul USING (unit_id)",
)

FOREST_PREDICT_OWN_BASELINE = build_query(
    TEST_CTE,
    shared.forest_flag_ctes("test", baselines="test"),
    f"SELECT unit_id, cycles, {_ALARM_COLUMNS} FROM test_forest",
)

FOREST_ALARM_RULE_SWEEP = build_query(
    TRAIN_FOREST_CTES,
    *(
        f"{shared.smoothing_ctes(f'w{n}', 'train_scores', window=n)}, {shared.zscore_cte(f'w{n}', f'w{n}')}"
        for n in _SMOOTHING_WINDOWS
    ),
    f"swept AS ({' UNION ALL '.join(f'SELECT {n} AS size, rul, score_normalized FROM w{n}_forest' for n in _SMOOTHING_WINDOWS)})",
    f"""results AS (
        SELECT (row_number() OVER (ORDER BY size, z_threshold DESC) - 1)::INT AS grid_index, size AS "window",
            z_threshold, {shared.metric_aggregates("coalesce(score_normalized < z_threshold, false)")}
        FROM (SELECT size, unnest([-1.5e0, -2e0, -2.5e0]) AS z_threshold FROM unnest({list(_SMOOTHING_WINDOWS)}) AS sizes(size))
        LEFT JOIN swept USING (size) GROUP BY size, z_threshold)""",
    """SELECT *, row_number() OVER (ORDER BY f1 DESC, recall DESC, "precision" DESC, grid_index)::INT AS rank
    FROM results""",
)
