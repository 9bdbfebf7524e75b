"""Shared CTEs for the ``*_sql`` modules, which define the expected query results in DuckDB SQL.

The SQL is a reference implementation that the Spark queries are tested against, and is not optimised
for scale. Each table in the data folder must be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from wearwatch.schema import CHANNELS, SENSORS

HEALTHY_PREDICATE = "cycles <= 0.3e0 * max_cycle"
FINITE_CHANNELS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in CHANNELS
)
# A row's sensor values as a list indexed by sensor number, with null for missing values.
SENSOR_VALUES_EXPR = f"list_transform([{', '.join(SENSORS)}], lambda v: CASE WHEN isfinite(v) THEN v END) AS vals"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def last(n_rows: int) -> str:
    return f"(PARTITION BY unit_id ORDER BY cycles ROWS {n_rows - 1} PRECEDING)"


def zero_if_negligible(std_expr: str) -> str:
    return f"CASE WHEN {std_expr} < 1e-9 THEN 0e0 ELSE {std_expr} END"


def metric_aggregates(flag_expr: str = "anomaly_flag") -> str:
    """Return aggregate expressions for confusion matrix counts, precision, recall and F1. Requires a ``rul`` column."""
    return f"""count(rul) AS n_rows,
        count(*) FILTER ({flag_expr} AND rul <= 30) AS tp,
        count(*) FILTER ({flag_expr} AND rul > 30) AS fp,
        count(*) FILTER (NOT {flag_expr} AND rul <= 30) AS fn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def summary_aggregates(value: str, prefix: str) -> str:
    return f"""avg({value}) AS {prefix}_mean, stddev_samp({value}) AS {prefix}_std, min({value}) AS {prefix}_min,
        quantile_cont({value}::DOUBLE, 0.25) AS {prefix}_q1, quantile_cont({value}::DOUBLE, 0.5) AS {prefix}_median,
        quantile_cont({value}::DOUBLE, 0.75) AS {prefix}_q3, max({value}) AS {prefix}_max"""


def series(name: str, source: str) -> str:
    """Build a CTE of deduplicated readings from ``source``; ``id`` is the row number ordered by unit and cycle."""
    return f"""{name} AS (
        SELECT *, {SENSOR_VALUES_EXPR}, max(cycles) OVER (PARTITION BY unit_id) AS max_cycle, max_cycle - cycles AS rul,
            row_number() OVER (PARTITION BY unit_id ORDER BY cycles) AS place,
            row_number() OVER (ORDER BY unit_id, cycles) AS id
        FROM (SELECT DISTINCT ON (unit_id, cycles) * FROM {source}))"""


TRAIN_CTE = series("train", "train_telemetry")
TEST_CTE = series("test", "test_telemetry")
TRAIN_TEST_UNION_CTE = "both_sets AS (SELECT false AS is_test, * FROM train UNION ALL SELECT true, * FROM test)"
MESSAGES_CTE = f"messages AS (SELECT DISTINCT ON (message_id) *, {SENSOR_VALUES_EXPR}, message_id AS id FROM telemetry_feed)"
LATEST_MESSAGES_CTE = """winners AS (
    SELECT DISTINCT ON (unit_id, cycles) * FROM telemetry_feed WHERE unit_id IS NOT NULL AND cycles IS NOT NULL
    ORDER BY unit_id, cycles, received_at DESC, message_id DESC)"""
LIVE_CTES = f"{LATEST_MESSAGES_CTE}, {series('live', 'winners')}"
MERGED_CTES = f"""{LATEST_MESSAGES_CTE}, applied AS (
    SELECT * FROM winners UNION ALL BY NAME SELECT * FROM test_telemetry ANTI JOIN winners USING (unit_id, cycles)),
    {series("merged", "applied")}"""
SENSOR_NUMBERS_CTE = f"sensors AS (SELECT k, 'sensor_' || k AS sensor FROM range(1, {len(SENSORS) + 1}) AS numbers(k))"


def unpivot_sensors_sql(source: str) -> str:
    """Build a subquery that unpivots ``source`` to long format, with sensor number ``k`` and value ``v``."""
    return f"(SELECT *, generate_subscripts(vals, 1) AS k, unnest(vals) AS v FROM {source})"


def scaler_ctes(source: str = "train") -> str:
    """Build the CTEs ``stats`` (all sensors), ``scaler`` (selected sensors) and ``scaling`` (the scaler as one list)."""
    return f"""{SENSOR_NUMBERS_CTE}, stats AS (
        SELECT k, sensor, count(v) AS n_values, avg(v) AS mean, stddev_pop(v) AS scale,
            {zero_if_negligible("stddev_samp(v)")} AS sample_std, coalesce(sample_std > 0.01, false) AS kept
        FROM sensors LEFT JOIN {unpivot_sensors_sql(source)} USING (k) GROUP BY k, sensor),
    scaler AS (SELECT *, (row_number() OVER (ORDER BY k) - 1)::INT AS "position" FROM stats WHERE kept),
    scaling AS (SELECT coalesce(list({{'k': k, 'mean': mean, 'scale': scale}} ORDER BY k), []) AS kept FROM scaler)"""


# A row's standardised feature vector. Requires a join with ``scaling``.
FEATURES_EXPR = "list_transform(kept, lambda s: (vals[s.k] - s.mean) / s.scale)"


def forest_score_ctes(source: str) -> str:
    """Build the CTEs for ``<source>_scores``, which score each row by traversing every tree in the stored forest."""
    avg_path_length = "CASE WHEN {0} <= 2 THEN {0} - 1 ELSE 2 * (ln({0} - 1) + 0.5772156649015329e0) - 2 * ({0} - 1) / {0} END"
    return f"""{source}_nodes AS (
        SELECT tree_id, generate_subscripts(left_node, 1) - 1 AS node, unnest(split_sensor) AS k,
            unnest(split_value) AS split, unnest(left_node) AS low, unnest(right_node) AS high, unnest(n_samples) AS n
        FROM stored_forest),
    {source}_cells AS (SELECT id, k, v FROM {unpivot_sensors_sql(source)} WHERE k IN (SELECT k FROM {source}_nodes WHERE low >= 0)),
    {source}_walks AS (
        SELECT id, tree_id, 0 AS node, 0 AS steps FROM {source}, stored_forest
        WHERE id NOT IN (SELECT id FROM {source}_cells WHERE v IS NULL)
        UNION ALL
        SELECT id, tree_id, CASE WHEN v <= split THEN low ELSE high END, steps + 1
        FROM {source}_walks JOIN {source}_nodes USING (tree_id, node) LEFT JOIN {source}_cells USING (id, k)
        WHERE low >= 0),
    {source}_scores AS (
        SELECT *, -pow(2, -mean_path / ({avg_path_length.format(256)})) AS raw_score FROM {source} LEFT JOIN (
            SELECT id, list_avg(list(steps + {avg_path_length.format("n")} ORDER BY tree_id)) AS mean_path
            FROM {source}_walks JOIN {source}_nodes USING (tree_id, node) WHERE low < 0 GROUP BY id) USING (id))"""


def smoothing_ctes(
    name: str, source: str, score_expr: str = "raw_score", window: int = 10
) -> str:
    """Build the CTEs ``<name>_smoothed`` (rolling mean scores) and ``<name>_baselines`` (per-unit healthy statistics)."""
    return f"""{name}_smoothed AS (
        SELECT *, CASE WHEN count({score_expr}) OVER recent = {window} THEN avg({score_expr}) OVER recent END AS score_rolling
        FROM {source} WINDOW recent AS {last(window)}),
    {name}_baselines AS (
        SELECT unit_id, count(score_rolling) AS n_scores, avg(score_rolling) AS score_mean,
            {zero_if_negligible("stddev_samp(score_rolling)")} AS score_std
        FROM {name}_smoothed WHERE {HEALTHY_PREDICATE} GROUP BY unit_id)"""


def zscore_cte(name: str, baselines: str) -> str:
    """Build the CTE ``<name>_forest``, which z-scores and flags ``<name>_smoothed`` using ``<baselines>_baselines``."""
    return f"""{name}_forest AS (
        SELECT *, (score_rolling - score_mean) / nullif(score_std, 0) AS score_normalized,
            coalesce(score_normalized < -2.5, false) AS anomaly_flag
        FROM {name}_smoothed JOIN {baselines}_baselines USING (unit_id))"""


def forest_flag_ctes(source: str, baselines: str = "train") -> str:
    return f"{forest_score_ctes(source)}, {smoothing_ctes(source, f'{source}_scores')}, {zscore_cte(source, baselines)}"


TRAIN_FOREST_CTES = f"{TRAIN_CTE}, {forest_flag_ctes('train')}"
TRAIN_OFFSET = "(SELECT quantile_cont(raw_score, 0.03) FROM train_scores)"


# Input size, hidden size and sequence length of the stored autoencoder.
_FEATURES, _HIDDEN, _STEPS = 15, 12, 20


def _join_terms(count: int, format_term: Callable[[int], str]) -> str:
    return ", ".join(format_term(index) for index in range(count))


def _tensor_row_expr(tensor: str, row: int, width: int) -> str:
    return f"{tensor}[{row * width + 1}:{(row + 1) * width}]"


def _lstm_layer_cte(source: str, layer: str, input_size: int, input_join: str) -> str:
    """Build ``<source>_<layer>``: each window's LSTM states ``h<j>`` and ``c<j>`` after ``t`` steps over inputs ``x``."""

    def weight_row_expr(r: int) -> str:
        bias = f"{layer}_b_ih[{r + 1}] + {layer}_b_hh[{r + 1}]"
        return f"{_tensor_row_expr(f'{layer}_w_ih', r, input_size)} || {_tensor_row_expr(f'{layer}_w_hh', r, _HIDDEN)} || [{bias}] AS w{r}"

    def cell_update_expr(j: int) -> str:
        i, f, g, o = (
            f"list_dot_product(w{gate * _HIDDEN + j}, joined)" for gate in range(4)
        )
        cell_state = f"c{j} / (1 + exp(-{f})) + tanh({g}) / (1 + exp(-{i}))"
        return f"{cell_state} AS cell{j}, 1 / (1 + exp(-{o})) AS out{j}"

    return f"""{source}_{layer}_weights AS MATERIALIZED (SELECT {_join_terms(4 * _HIDDEN, weight_row_expr)} FROM {source}_net),
    {source}_{layer} AS (
        SELECT id, 0 AS t, {_join_terms(_HIDDEN, lambda j: f"0e0 AS c{j}, 0e0 AS h{j}")} FROM {source}_whole
        UNION ALL
        SELECT id, t + 1, {_join_terms(_HIDDEN, lambda j: f"cell{j}, out{j} * tanh(cell{j})")} FROM (
            SELECT id, t, {_join_terms(_HIDDEN, cell_update_expr)} FROM (
                SELECT s.*, x || [{_join_terms(_HIDDEN, "h{}".format)}, 1e0] AS joined
                FROM {source}_{layer} s JOIN {input_join} WHERE t < {_STEPS}), {source}_{layer}_weights))"""


def autoencoder_flag_ctes(source: str) -> str:
    """Build ``<source>_autoencoder``, which scores every window with the stored model, one time step per recursion."""
    lstm_tensor_names = [
        f"{layer}_{param}"
        for layer in ("enc", "dec")
        for param in ("w_ih", "w_hh", "b_ih", "b_hh")
    ]
    tensor_names = [
        "input_sensor",
        "input_shift",
        "input_scale",
        *lstm_tensor_names,
        "out_w",
        "out_b",
    ]
    tensor_columns = ", ".join(
        f"any_value(weights) FILTER (tensor_name = '{name}') AS {name}"
        for name in tensor_names
    )
    hidden_state = f"[{_join_terms(_HIDDEN, 'h{}'.format)}]"
    outputs = _join_terms(
        _FEATURES,
        lambda r: f"list_dot_product({_tensor_row_expr('out_w', r, _HIDDEN)}, h) + out_b[{r + 1}]",
    )
    return f"""{source}_net AS (SELECT {tensor_columns} FROM stored_autoencoder),
    {source}_inputs AS (
        SELECT id, unit_id, cycles,
            list_transform(input_sensor, lambda k, j: (vals[k::INT] - input_shift[j]) / input_scale[j]) AS x
        FROM {source}, {source}_net),
    {source}_whole AS (
        SELECT id FROM {source}_inputs QUALIFY sum(list_count(x)) OVER {last(_STEPS)} = {_STEPS * _FEATURES}),
    {_lstm_layer_cte(source, "enc", _FEATURES, f"{source}_inputs i ON i.id = s.id - {_STEPS - 1} + t")},
    {source}_codes AS MATERIALIZED (SELECT id, {hidden_state} AS x FROM {source}_enc WHERE t = {_STEPS}),
    {_lstm_layer_cte(source, "dec", _HIDDEN, f"{source}_codes i USING (id)")},
    {source}_outputs AS (
        SELECT d.id, t, y, [{_join_terms(_FEATURES, lambda j: f"pow(y[{j + 1}] - x[{j + 1}], 2)")}] AS squares
        FROM (SELECT id, t, [{outputs}] AS y FROM (SELECT id, t, {hidden_state} AS h FROM {source}_dec), {source}_net) d
        JOIN {source}_inputs i ON i.id = d.id - {_STEPS} + t WHERE t > 0),
    {source}_autoencoder AS (
        SELECT *, coalesce(reconstruction_error > 0.3, false) AS anomaly_flag FROM {source} LEFT JOIN (
            SELECT id, list_avg(list(list_avg(squares) ORDER BY t)) AS reconstruction_error
            FROM {source}_outputs GROUP BY id) USING (id)
        WHERE place >= {_STEPS})"""
