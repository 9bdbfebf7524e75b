"""Parse text lines into readings and labels.

Lines come from files or from an archive table. Each row has its file's key, a ``line_no`` giving its
order within the file, and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.values import finite_or_null, literal, alias_expressions
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.schema import CHANNELS, FILE_KEYS, FLEET_KEYS, READING_KEYS
from wearwatch.sources.storage import materialize

N_FIELDS = len(READING_KEYS) + len(CHANNELS)

# Line formats. Fields are delimited by single spaces, and IDs are limited to 18 digits so that they fit in 64 bits.
_BLANK_LINE_PATTERN = literal(r"\A[ \t]*\z")
_KEYED_LINE_PATTERN = literal(r"\A[0-9]{1,18} [0-9]{1,18}(?: |\z)")
_NON_NUMERIC_CHAR_PATTERN = literal(r"[^0123456789eE+. -]")
_LABEL_PATTERN = literal(r"\A[0-9]{1,18}\z")
_LABEL_PADDING = literal(" \t\r")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Strip a trailing carriage return, then add ``is_blank`` and the reading's key columns (null if invalid)."""
    text_expr = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    trimmed_df = lines.selectExpr("* EXCEPT (line_text)", f"{text_expr} AS line_text")
    key_prefix_expr = f"IF(line_text RLIKE {_KEYED_LINE_PATTERN}, substring_index(line_text, ' ', 2), NULL)"
    return trimmed_df.selectExpr("*", f"{key_prefix_expr} AS head").selectExpr(
        *trimmed_df.columns,
        f"line_text RLIKE {_BLANK_LINE_PATTERN} AS is_blank",
        "bigint(substring_index(head, ' ', 1)) AS unit_id",
        "bigint(substring_index(head, ' ', -1)) AS cycles",
    )


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that do not start with a valid unit ID and cycle, with their source ``path``."""
    return (
        classify_lines(lines)
        .filter("unit_id IS NULL AND NOT is_blank")
        .select("path", *FILE_KEYS, "line_text")
    )


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse readings, deduplicating by file, unit and cycle to keep the last line and its ``line_no``.

    Fields that are missing or are not finite decimal numbers become null; fields after the 26th are ignored.
    """
    valid_df = classify_lines(lines).filter("unit_id IS NOT NULL")
    keys = [*FILE_KEYS, *READING_KEYS]
    latest_df = aggregate(
        valid_df, keys, line="max(struct(line_no, line_text))"
    ).select(*keys, "line.*")
    # Mask non-decimal characters, since Spark's cast also accepts padding, type suffixes, hex and words like NaN.
    fields_expr = f"split(regexp_replace(line_text, {_NON_NUMERIC_CHAR_PATTERN}, '?'), ' ', {N_FIELDS + 1})"
    numbers_expr = f"try_cast(slice({fields_expr}, {len(READING_KEYS) + 1}, {len(CHANNELS)}) AS array<double>) AS numbers"
    channel_exprs = {
        name: finite_or_null(f"get(numbers, {index})")
        for index, name in enumerate(CHANNELS)
    }
    return latest_df.selectExpr("*", numbers_expr).selectExpr(
        *keys, *alias_expressions(channel_exprs), "line_no"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome: blank, rejected, superseded by a later line, or loaded."""
    fields_df = classify_lines(lines).selectExpr(
        "*", f"split(line_text, ' ', {N_FIELDS + 1}) AS fields"
    )
    count_exprs = {
        "n_lines": "count(*)",
        "n_blank": "count_if(is_blank)",
        "n_accepted": "count(unit_id)",
        "n_short": f"count_if(unit_id IS NOT NULL AND size(fields) < {N_FIELDS})",
        "n_surplus": f"count_if(unit_id IS NOT NULL AND trim(get(fields, {N_FIELDS})) != '')",
    }
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    per_reading_df = aggregate(fields_df, [*FILE_KEYS, *READING_KEYS], **count_exprs)
    per_unit_df = aggregate(
        per_reading_df, [*FILE_KEYS, "unit_id"], **sum_exprs, n_readings="count(cycles)"
    )
    per_file_df = aggregate(
        per_unit_df,
        FILE_KEYS,
        **sum_exprs,
        n_readings="sum(n_readings)",
        n_units="count(unit_id)",
    )
    return per_file_df.selectExpr(
        *FILE_KEYS,
        "n_lines",
        "n_blank",
        "n_lines - n_blank - n_accepted AS n_rejected",
        "n_accepted - n_readings AS n_superseded",
        "n_readings",
        "n_units",
        "n_short",
        "n_surplus",
    )


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse the n-th non-blank line of a file as unit n's label. Malformed lines are kept with a null ``rul``."""
    trimmed_df = lines.selectExpr(
        *FLEET_KEYS, "line_no", f"btrim(line_text, {_LABEL_PADDING}) AS line_text"
    )
    non_blank_df = materialize(trimmed_df.filter("line_text != ''"))
    partitioner = BlockPartitioner.plan(non_blank_df, FLEET_KEYS, "line_no")
    numbered_df = partitioner.with_running_sums(
        partitioner.assign(non_blank_df), unit_id="1"
    )
    rul_expr = (
        f"IF(line_text RLIKE {_LABEL_PATTERN}, try_cast(line_text AS bigint), NULL)"
    )
    return numbered_df.selectExpr(
        *FLEET_KEYS, "unit_id", f"{rul_expr} AS rul", "line_text"
    )
