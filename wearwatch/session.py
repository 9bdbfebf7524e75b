"""Spark session configuration and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Scoring has a fixed overhead per tree node per batch, which larger batches amortise.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32768",
    # Epochs and micro-batches rerun the same plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Data can arrive arbitrarily late, so streaming state is never evicted and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Rows per task: the minimum while cores are idle, and the target once all cores are in use.
MIN_TASK_ROWS = 4_096
FULL_TASK_ROWS = 131_072


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override ``SETTINGS``. The default master comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("wearwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(
    spark: SparkSession, n_rows: int, least_rows: int = MIN_TASK_ROWS
) -> int:
    """Return the partition count for expensive work on ``n_rows`` rows, targeting at least ``least_rows`` per task.

    Adaptive query execution sizes partitions by bytes, so it would coalesce narrow but expensive rows into
    too few tasks. This count uses all cores given enough rows, and scales up to the configured shuffle partitions.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(
        max(
            1,
            min(cores, n_rows / least_rows),
            min(max_partitions, n_rows / FULL_TASK_ROWS),
        )
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
