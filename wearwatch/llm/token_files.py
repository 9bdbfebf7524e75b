"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

A folder contains shards, each covering a range of document ids and stored as three headerless little-endian files:

* ``<name>.tokens``: the concatenated token ids, as 16-bit unsigned integers, or 32-bit for a large vocabulary;
* ``<name>.offsets``: each document's start offset followed by the final end offset, as 64-bit unsigned integers;
* ``<name>.documents``: each document's ``doc_id``, as 64-bit signed integers.

The Parquet table ``manifest`` lists the shards. Its ``base`` column, a prefix sum of shard sizes, converts a shard
offset to a corpus offset. Files not listed in the manifest are orphans from failed tasks and are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.llm import documents, tokenizing
from wearwatch.llm.batches import row_ranges, slice_batch
from wearwatch.sources.tables import arrow_schema, write_folder

_MANIFEST_SCHEMA = "shard int, name string, id_bytes int, n_documents bigint, n_without_id bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_TOKENS_PER_READ = 1 << 20


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path. Mounted folders are memory-mapped; object stores and HDFS use range reads."""
    uri = re.sub(r"^s3[an]:", "s3:", folder)
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    ``folder`` must be new and accessible from every executor. Each task attempt writes uniquely named files,
    and only one attempt is recorded in the manifest, so retries after executor loss are safe. Sorting happens
    before tokenization because texts are smaller than their token ids.

    A null or empty text is written as just ``end_id``. Null ids sort first, rows that share an id are ordered by a
    hash of the text, and duplicate rows are all written. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    tokenizer = tokenizing.BroadcastTokenizer(spark, tokenizer_path)
    schema = arrow_schema(_MANIFEST_SCHEMA)
    id_bytes = 2 if max(tokenizer.largest_id, end_id) < 1 << 16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in slice_batch(batch, tokenizing.SLICE_BYTES)
        )
        if (first_part := next(parts, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        file_system, root = _resolve_filesystem(folder)
        file_system.create_dir(root)
        n_documents = n_without_id = n_tokens = 0
        with (
            file_system.open_output_stream(f"{root}/{name}.tokens") as token_file,
            file_system.open_output_stream(f"{root}/{name}.offsets") as offset_file,
            file_system.open_output_stream(f"{root}/{name}.documents") as document_file,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for part in chain([first_part], parts):
                token_ids, offsets = tokenizer.encoder().encode(part["text"], end_id)
                token_file.write(token_ids.astype(f"<u{id_bytes}"))
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                document_file.write(
                    part["doc_id"].fill_null(0).to_numpy().astype("<i8")
                )
                n_documents += len(part)
                n_without_id += part["doc_id"].null_count
                n_tokens += len(token_ids)
        yield pa.record_batch(
            [[shard_id], [name], [id_bytes], [n_documents], [n_without_id], [n_tokens]],
            schema=schema,
        )

    # Sort by a hash instead of the full text to keep the range partition bounds that Spark samples small.
    rows = docs.select(documents.doc_id(), documents.text()).withColumn(
        "content", F.xxhash64("text")
    )
    ordered = rows.orderBy("doc_id", "content").drop("content")
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    write_folder(
        ordered.mapInArrow(write_shard, _MANIFEST_SCHEMA).withColumn(
            "base", base_offset
        ),
        f"{folder}/manifest",
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per shard. A shard's first ``n_without_id`` documents have a null ``doc_id``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )


class ShardReader:
    """Random-access reader for the documents in one shard, given its manifest entry."""

    def __init__(self, folder: str, entry: dict):
        self._file_system, root = _resolve_filesystem(folder)
        self._stem = f"{root}/{entry['name']}"
        self._id_type = np.dtype(f"<u{entry['id_bytes']}")
        n_documents = entry["n_documents"]
        self.offsets = self._view("offsets", np.dtype("<u8"), 0, n_documents + 1).view(
            "<i8"
        )
        null_mask = np.arange(n_documents) < entry["n_without_id"]
        self.doc_ids = pa.array(
            self._view("documents", np.dtype("<i8"), 0, n_documents), mask=null_mask
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of documents ``start`` to ``end - 1`` as a view of the memory-mapped file."""
        return self._view(
            "tokens", self._id_type, self.offsets[start], self.offsets[end]
        )

    def _view(self, suffix: str, dtype: np.dtype, start: int, end: int) -> np.ndarray:
        with self._file_system.open_input_file(f"{self._stem}.{suffix}") as file:
            file.seek(start * dtype.itemsize)
            return np.frombuffer(
                file.read_buffer((end - start) * dtype.itemsize), dtype, end - start
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``token_ids``."""
    manifest = read_manifest(spark, folder)
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = ShardReader(folder, entry)
            for start, end in row_ranges(shard.offsets, _TOKENS_PER_READ):
                offsets = shard.offsets[start : end + 1]
                token_ids = tokenizing.id_bytes(
                    shard.tokens(start, end), offsets - offsets[0]
                )
                columns = [
                    shard.doc_ids[start:end],
                    entry["base"] + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, schema=schema)

    return manifest.repartitionById(max(1, manifest.count()), "shard").mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )
