"""Shared sources, sinks and lifecycle management for streaming jobs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from wearwatch.schema import FEED_SCHEMA
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.storage import scratch_scope, write_bytes
from wearwatch.sources.tables import write_folder

FILES_PER_BATCH_SETTING = "spark.wearwatch.filesPerBatch"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A set of configured stream writers and a callable that reads their current output."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(
        self, max_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, passing ``trigger`` to ``DataStreamWriter.trigger``.

        Every micro-batch commits one state store per shuffle partition regardless of data volume, and the partition
        count is fixed on the first run. Use ``max_partitions`` to cap it for a stream that is known to be small.
        """
        with _START_LOCK:
            original_partitions = self.spark.conf.get(PARTITIONS_SETTING)
            self.spark.conf.set(
                PARTITIONS_SETTING,
                min(
                    int(original_partitions), max_partitions or int(original_partitions)
                ),
            )
            try:
                # Each query copies the session config on start, so the setting can be restored afterwards.
                return [writer.trigger(**trigger).start() for writer in self.writers]
            finally:
                self.spark.conf.set(PARTITIONS_SETTING, original_partitions)

    def run(self, max_partitions: int | None = None, **trigger) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise its error."""
        queries = self.start(max_partitions, **trigger)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, max_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.run(max_partitions, availableNow=True)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that reads files oldest first, up to the configured limit per micro-batch."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def feed_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream messages from ``.parquet`` files found recursively under ``inbox``, for order-independent jobs."""
    reader = file_stream(spark).schema(FEED_SCHEMA)
    return reader.parquet(inbox, recursiveFileLookup=True, pathGlobFilter="*.parquet")


def write_delivery(messages: DataFrame, inbox: str) -> None:
    """Write messages as one *delivery*: a Parquet directory, then a ``.ready`` marker file containing its name."""
    delivery_name = f"delivery-{uuid.uuid4().hex}"
    write_folder(messages, f"{inbox}/{delivery_name}")
    write_bytes(
        messages.sparkSession, f"{inbox}/{delivery_name}.ready", delivery_name.encode()
    )


def foreach_delivery_batch(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Apply ``foreach_batch`` to the messages of completed deliveries, oldest first, for order-dependent jobs.

    A delivery's files overlap in time, so it must not be split across batches. The file limit counts deliveries.
    """

    def process_deliveries(markers_df: DataFrame, batch_id: int) -> None:
        handler(
            spark.read.schema(FEED_SCHEMA).parquet(
                *(f"{inbox}/{row.value}" for row in markers_df.collect())
            ),
            batch_id,
        )

    return foreach_batch(
        file_stream(spark).text(f"{inbox}/*.ready"), checkpoint, process_deliveries
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row for each key over the lifetime of the stream.

    Spark shuffles a stream before dropping duplicates, so a heavily repeated message would skew one task.
    To limit skew, rows are first deduplicated locally by an Arrow UDF; only the key columns leave the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        return pa.array(~pa.table(list(columns), list(keys)).to_pandas().duplicated())

    return stream.where(is_first_occurrence.asNondeterministic()(*keys)).dropDuplicates(
        list(keys)
    )


def foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ID. Scratch tables are cleaned up after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def upsert_into(table: KeyedTable, updates: DataFrame) -> DataStreamWriter:
    """Upsert the updated rows from each micro-batch of a stateful stream into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # This batch was written before a restart, but it must still run for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return foreach_batch(updates, f"{table.path}_checkpoint", upsert_batch, "update")
