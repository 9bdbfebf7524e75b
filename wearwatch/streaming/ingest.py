"""Streaming ingestion of telemetry files and feed messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.values import FINITE_CHANNELS, comma_separated
from wearwatch.operators.messages import IS_ADDRESSED, latest_versions
from wearwatch.operators.parsing import parse_readings, filter_rejected_lines
from wearwatch.operators.series import deduplicate
from wearwatch.plans.updates import quarantine_table
from wearwatch.schema import CHANNELS, FILE_KEYS, READING_KEYS, TELEMETRY_SCHEMA
from wearwatch.session import run_concurrently
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.text_files import (
    FILE_SCHEMA,
    TELEMETRY_KINDS,
    DeliveryError,
    with_line_numbers,
    classify_segments_by_name,
    scan_lines,
)
from wearwatch.streaming.job import (
    StreamJob,
    foreach_batch,
    feed_stream,
    file_stream,
    deduplicate_stream,
    upsert_into,
)


def rejected_line_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/quarantine",
        "path string, fleet_id bigint, is_test boolean, line_text string",
    )


def load_files(spark: SparkSession, inbox: str, output: str) -> StreamJob:
    """Ingest new telemetry files, appending parsed rows to ``readings`` and rejected lines to ``quarantine``.

    ``files`` records every non-empty file, with a null fleet and kind for files skipped due to an unrecognised name.
    A second file for the same fleet and kind fails the stream before any data from its batch is written.
    """
    schema = f"fleet_id bigint, is_test boolean, {TELEMETRY_SCHEMA}, segment bigint"
    readings = KeyedTable(spark, f"{output}/readings", schema)
    quarantine = rejected_line_table(spark, output)
    files = KeyedTable(spark, f"{output}/files", FILE_SCHEMA, ["path"])

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments = classify_segments_by_name(batch_df, inbox)
        batch_files = segments.select("path", "fleet_id", "kind").distinct()
        _require_unique_files(files.read(batch_id).union(batch_files))
        lines = with_line_numbers(
            batch_df, segments.filter(segments.kind.isin(*TELEMETRY_KINDS))
        )
        parsed = parse_readings(lines).selectExpr("*", "line_no.segment")
        rejected = filter_rejected_lines(lines)
        writes = zip((readings, quarantine, files), (parsed, rejected, batch_files))
        run_concurrently(
            spark, [partial(table.upsert, df, batch_id) for table, df in writes]
        )

    def read_latest_readings() -> DataFrame:
        df = readings.read()
        if not df.filter("segment != 0").isEmpty():
            # A very large file's segments can arrive in different batches, so deduplicate and keep the last line.
            row_number_expr = f"row_number() OVER (PARTITION BY {comma_separated([*FILE_KEYS, *READING_KEYS])} ORDER BY segment DESC) AS age"
            df = df.selectExpr("*", row_number_expr).filter("age = 1")
        return df.select(*FILE_KEYS, *READING_KEYS, *CHANNELS)

    stream = scan_lines(file_stream(spark), inbox)
    return StreamJob(
        spark,
        [foreach_batch(stream, f"{output}/checkpoint", load_batch)],
        read_latest_readings,
    )


def _require_unique_files(files: DataFrame) -> None:
    path_bounds = aggregate(
        files.filter("kind IS NOT NULL"),
        ["fleet_id", "kind"],
        one="min(path)",
        other="max(path)",
    )
    if conflict := path_bounds.filter("one != other").first():
        raise DeliveryError.clash(
            conflict.one, conflict.other, conflict.fleet_id, conflict.kind
        )


def load_feed(spark: SparkSession, inbox: str, output: str) -> StreamJob:
    """Upsert the latest version of each reading into ``readings``, along with its distinct message count.

    Messages can arrive arbitrarily late, so there is no watermark and Spark retains state for every reading.
    """
    channel_schema = comma_separated(f"{name} double" for name in CHANNELS)
    schema = f"unit_id bigint, cycles bigint, message_id bigint, n_versions bigint, {channel_schema}"
    readings = KeyedTable(spark, f"{output}/readings", schema, READING_KEYS)
    quarantine = quarantine_table(spark, output)
    feed = feed_stream(spark, inbox)
    latest = latest_versions(
        deduplicate_stream(feed, ["message_id"]), n_versions="count(*)"
    )

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(deduplicate(batch_df, ["message_id"]), batch_id)

    writers = [
        upsert_into(
            readings,
            latest.selectExpr(
                *READING_KEYS, "message_id", "n_versions", *FINITE_CHANNELS
            ),
        ),
        foreach_batch(
            feed.filter(f"NOT {IS_ADDRESSED}"),
            f"{quarantine.path}_checkpoint",
            quarantine_batch,
        ),
    ]
    return StreamJob(spark, writers, readings.read)
