"""Parquet readers and writers for job inputs and outputs.

Tables are versioned: each write creates a new folder ``<table>/run-<n>``, and readers use the latest
successful run. A rerun therefore replaces the table atomically, a failed run leaves it unchanged, and
existing files in the output folder are never deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch import schema
from wearwatch.session import run_concurrently
from wearwatch.sources.storage import find_files

log = logging.getLogger(__name__)

_RUN_PREFIX = "run-"


def resolve_table_location(spark: SparkSession, path: str) -> str:
    """Return the path of a versioned table's latest successful run. Unversioned paths are returned unchanged."""
    if success_markers := find_files(spark, f"{path}/{_RUN_PREFIX}[0-9]*/_SUCCESS"):
        return success_markers[-1].removesuffix("/_SUCCESS")
    if find_files(spark, f"{path}/{_RUN_PREFIX}[0-9]*"):
        raise FileNotFoundError(f"No run of {path} has finished.")
    return path


def read_table(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read plain Parquet, or the latest successful run of a versioned table."""
    return (spark.read.schema(ddl) if ddl else spark.read).parquet(
        resolve_table_location(spark, path)
    )


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Read a telemetry table and validate its 26-column schema. The result may contain duplicate readings."""
    return _validate_telemetry(read_table(spark, path), path)


def read_units(
    spark: SparkSession, path: str, is_test: bool
) -> tuple[DataFrame, tuple[str, ...]]:
    """Read telemetry and return it with the key columns that identify a unit.

    Ingestion output is filtered to the training or holdout split, and its unit keys include ``fleet_id``.
    """
    df = read_table(spark, path)
    if not set(schema.FILE_KEYS) <= set(df.columns):
        return _validate_telemetry(df, path), schema.UNIT_KEYS
    schema.require_telemetry_schema(df.drop(*schema.FILE_KEYS), path)
    return df.where(f"is_test = {is_test}").drop("is_test"), schema.FLEET_UNIT_KEYS


def read_labels(
    spark: SparkSession, path: str, keys: Sequence[str] = schema.UNIT_KEYS
) -> DataFrame:
    """Read the remaining useful life of each holdout unit after its last reading."""
    return _read_unit_table(spark, path, schema.LABEL_SCHEMA, keys)


def read_baselines(
    spark: SparkSession, path: str, keys: Sequence[str] = schema.UNIT_KEYS
) -> DataFrame:
    """Read each unit's healthy baseline: the mean and standard deviation of its smoothed raw forest scores."""
    return _read_unit_table(spark, path, schema.BASELINE_SCHEMA, keys)


def _validate_telemetry(df: DataFrame, path: str) -> DataFrame:
    return schema.require_telemetry_schema(df, path).where(
        "unit_id IS NOT NULL AND cycles IS NOT NULL"
    )


def _read_unit_table(
    spark: SparkSession, path: str, ddl: str, keys: Sequence[str]
) -> DataFrame:
    df = schema.require_unit_keys(read_table(spark, path), keys, path)
    return conform_to_schema(
        df, f"fleet_id bigint, {ddl}" if "fleet_id" in keys else ddl
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read archived feed messages from the units in service."""
    return read_table(spark, path, schema.FEED_SCHEMA)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def columns_ddl(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return a ``name type`` DDL fragment for each of ``columns``, for use in a Python UDF's output schema."""
    dtypes = dict(rows.dtypes)
    return [f"{name} {dtypes[name]}" for name in columns]


def conform_to_schema(rows: DataFrame, ddl: str) -> DataFrame:
    """Select the columns in ``ddl`` and cast them to their declared types."""
    fields = StructType.fromDDL(ddl)
    return rows.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in fields
        )
    )


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side records, such as parameters or weights."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records), arrow_schema(ddl)))


def write_folder(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a new folder, adding a ``_SUCCESS`` marker on completion."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).parquet(folder, mode="errorifexists")
    log.info("Wrote %s", folder)


def write_table(
    rows: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new version of the table ``name`` under ``output`` and read it back."""
    spark = rows.sparkSession
    prefix = f"{output}/{name}/{_RUN_PREFIX}"
    last_run = max(
        (
            int(folder.rpartition(_RUN_PREFIX)[2])
            for folder in find_files(spark, f"{prefix}[0-9]*")
        ),
        default=0,
    )
    folder = f"{prefix}{last_run + 1:06d}"
    write_folder(rows, folder, partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def write_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several independent tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, [partial(write_table, df, output, name) for name, df in tables.items()]
    )
    return dict(zip(tables, written_dfs))


def fan_out(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few input files across all cores for expensive per-row work; leave larger scans unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 0 < 2 * len(rows.inputFiles()) <= cores else rows
