"""Shared scratch space and small-file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors and survive executor loss."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wearwatch-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder, deleted when the enclosing ``scratch_scope`` exits or, without one, on application exit."""
    folder = new_shared_path(spark, "scratch")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in a scratch folder and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they do not accumulate in long-running applications."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without scheme or host."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath().rstrip("/")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a new small file to a temporary path, then rename it so readers never see a partial write."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not publish {location}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    return bytes(spark.read.format("binaryFile").load(location).first().content)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
