"""Passage deduplication using content-defined chunking with a gear rolling hash.

Texts are split where the hash of the last few bytes matches a rare pattern, so a passage gets the same chunk
boundaries regardless of its offset or the preceding text. A passage with an interior chunk whose digest is unique
cannot be a duplicate, which prunes most of a corpus. Chunks alone do not show where a passage ends, or whether they
all occurred in a single earlier text. The remaining candidates are therefore compared by hashing every sliding
window of the minimum passage length. Among windows with the same digest, the first in document order is the
original and all others are repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from wearwatch.llm import documents
from wearwatch.llm.batches import flatten_text_bytes, expand_run_indices, slice_batch
from wearwatch.sources.storage import materialize

# Normalise ASCII whitespace so that a passage still matches when its lines are wrapped differently.
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_WHITESPACE_PATTERN = re.compile(rb"\s*")
_GEAR_BITS = 16
_GEAR = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) >> (64 - _GEAR_BITS) for byte in range(256)],
    np.uint16,
)
_CHUNK_SCHEMA = "digest bigint, start int, length int, seen boolean, seen_again boolean"
_EDITED_TEXT_TYPE = (
    "struct<text: string, spans: array<struct<start: bigint, end: bigint>>>"
)


@dataclass(frozen=True)
class ChunkingParams:
    """Settings for removing repeated passages of at least ``min_words`` words.

    A chunk ends where the top ``mask_bits`` of the hash are zero, unless they were also zero within the preceding
    ``min_bytes``. This rule uses only nearby bytes, so no boundary depends on an earlier one. Chunks are also capped
    at ``max_bytes``. The defaults give chunks of about 45 bytes, so a 50-word passage contains several.
    """

    min_words: int = 50
    mask_bits: int = 4
    min_bytes: int = 16
    max_bytes: int = 256


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 1) + GEAR[byte]`` after each byte, doubling the window on each pass."""
    hashes, window_size = _GEAR.take(data), 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, params: ChunkingParams
) -> np.ndarray:
    """Return the chunk boundary offsets for the texts concatenated in ``data`` and delimited by ``text_offsets``."""
    candidates = (
        np.flatnonzero(gear_hashes(data) >> (_GEAR_BITS - params.mask_bits) == 0) + 1
    )
    candidates = candidates[np.diff(candidates, prepend=0) >= params.min_bytes]
    local_offsets = (
        candidates
        - text_offsets[np.searchsorted(text_offsets, candidates, side="right") - 1]
    )
    boundaries = np.sort(
        np.concatenate(
            [candidates[local_offsets >= _GEAR_BITS + params.min_bytes], text_offsets]
        ),
        kind="stable",
    )
    span_index, split_index = expand_run_indices(
        -(-np.diff(boundaries) // params.max_bytes)
    )
    return np.append(boundaries[span_index] + split_index * params.max_bytes, len(data))


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
    ).view(np.int64)


def _chunk_texts(texts: pa.Array, params: ChunkingParams) -> tuple[np.ndarray, ...]:
    """Return the number of chunks in each text, and the digest, start and length of each chunk."""
    data, text_offsets = flatten_text_bytes(texts)
    normalized = data.tobytes().translate(_WHITESPACE_TO_SPACE)
    boundaries = find_chunk_boundaries(
        np.frombuffer(normalized, np.uint8), text_offsets, params
    )
    counts = np.diff(np.searchsorted(boundaries, text_offsets))
    starts = boundaries[:-1] - np.repeat(text_offsets[:-1], counts)
    return (
        counts,
        _hash_spans(normalized, boundaries[:-1], boundaries[1:]),
        starts.astype(np.int32),
        np.diff(boundaries).astype(np.int32),
    )


def _window_texts(
    texts: pa.Array, duplicate_starts: pa.ListArray, params: ChunkingParams
) -> tuple[np.ndarray, ...]:
    """Return the same arrays as ``_chunk_texts`` for the ``min_words``-word windows that may be duplicates.

    ``duplicate_starts`` holds the start offsets of each text's duplicated chunks. Any other chunk is unique and prunes
    the windows whose copies would all contain it: those covering the chunk and the preceding bytes that set its start.
    """
    data, text_offsets = flatten_text_bytes(texts)
    normalized = data.tobytes().translate(_WHITESPACE_TO_SPACE)
    data = np.frombuffer(normalized, np.uint8)
    is_word_byte = data != ord(" ")
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[text_offsets] = False
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:])[params.min_words - 1 :] + 1
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])[: len(ends)]
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1

    boundaries = find_chunk_boundaries(data, text_offsets, params)
    duplicate_offsets = duplicate_starts.flatten().to_numpy() + np.repeat(
        text_offsets[:-1], duplicate_starts.value_lengths().fill_null(0)
    )
    is_unique = np.ones(len(boundaries) - 1, bool)
    is_unique[np.searchsorted(boundaries, duplicate_offsets)] = False
    # A copy may be chunked differently at the end of a text, or after a boundary forced by max_bytes.
    is_unique &= ~np.isin(boundaries[1:], text_offsets)
    is_unique[1:] &= np.diff(boundaries[:-1]) < params.max_bytes
    first_unique = np.searchsorted(
        boundaries[:-1][is_unique], starts + _GEAR_BITS + params.min_bytes
    )
    is_pruned = (
        np.append(boundaries[1:][is_unique], len(data) + 1)[first_unique] <= ends
    )
    is_candidate = ~is_pruned & (ends <= text_offsets[text_indices + 1])

    starts = starts[is_candidate]
    ends = ends[is_candidate]
    text_indices = text_indices[is_candidate]
    local_spans = (starts - text_offsets[text_indices]).astype(np.int32), (
        ends - starts
    ).astype(np.int32)
    return (
        np.bincount(text_indices, minlength=len(texts)),
        _hash_spans(normalized, starts, ends),
        *local_spans,
    )


def _build_digest_batch(
    keys: pa.Array, span_arrays: tuple[np.ndarray, ...], names: list[str]
) -> pa.RecordBatch:
    """Build a record batch with one row per chunk or window. The texts must be in document order."""
    counts, digest, start, length = span_arrays
    seen, seen_again = (pd.Index(digest).duplicated(keep) for keep in ("first", "last"))
    key = keys.take(np.repeat(np.arange(len(keys)), counts))
    return pa.record_batch([key, digest, start, length, seen, seen_again], names=names)


def _deduplicate_sorted_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row for each key of a sorted batch."""
    keys = batch["key"].to_pylist()
    return batch.filter([key != previous for previous, key in pairwise([None, *keys])])


def chunk_documents(
    docs: DataFrame, params: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Return one row per chunk with its document ``key``, ``digest``, and ``start`` and ``length`` in bytes.

    ``seen`` and ``seen_again`` flag digests that also occur earlier or later, respectively, in the same batch.
    Sorting puts the rows in document order and reproduces the same batches if a task is retried.
    """
    rows = documents.select_texts(docs, documents.document_key()).sortWithinPartitions(
        "key"
    )
    schema = StructType([rows.schema["key"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    names = schema.names

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_sorted_batch, batches):
            parts = [_chunk_texts(part["text"], params) for part in slice_batch(batch)]
            yield _build_digest_batch(
                batch["key"], tuple(map(np.concatenate, zip(*parts))), names
            )

    return rows.mapInArrow(generate_chunks, schema)


def _build_candidate_windows(
    texts: DataFrame, duplicate_starts: DataFrame, params: ChunkingParams
) -> DataFrame:
    """Return the word windows that may be duplicates given ``duplicate_starts``, in the schema of ``chunk_documents``."""
    rows = texts.join(duplicate_starts, "key", "left").sortWithinPartitions("key")
    schema = StructType([rows.schema["key"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    names = schema.names

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch):
                yield _build_digest_batch(
                    part["key"],
                    _window_texts(part["text"], part["starts"], params),
                    names,
                )

    return rows.mapInArrow(generate_windows, schema)


def find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks whose digest occurs more than once, flagging the first occurrence as ``original``.

    A chunk already seen in its own batch is a known repeat, so it is salted into a separate window partition.
    This limits skew: a digest's unsalted partition gets at most one row per batch, however common the chunk is.
    """
    salted = chunks.withColumn("salt", F.when(F.col("seen"), F.hash("key", "start")))
    digest_window = Window.partitionBy("digest", "salt").orderBy("key", "start")
    ranked = salted.withColumns(
        {
            "rank": F.rank().over(digest_window),
            "next": F.lead("start").over(digest_window),
        }
    )
    duplicates = ranked.where("seen OR seen_again OR rank > 1 OR next IS NOT NULL")
    return duplicates.selectExpr(
        "key",
        "digest",
        "start",
        "start + length AS end",
        "rank = 1 AND NOT seen AS original",
    )


def merge_repeated_spans(data: bytes, repeats: pa.StructArray) -> list[tuple[int, int]]:
    """Merge the sorted byte spans of repeated windows into passages, each including its trailing whitespace."""
    starts, ends = (field.to_numpy() for field in repeats.flatten())
    gaps = starts[1:] > ends[:-1]
    merged = []
    for start, end in zip(
        starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
    ):
        if merged and start == merged[-1][1]:
            start, _ = merged.pop()
        merged.append((start, _WHITESPACE_PATTERN.match(data, end).end()))
    return merged


def _remove_repeated_spans(data: bytes, repeats: pa.StructArray) -> dict:
    """Return the text without its repeated passages, and the character spans that were removed."""
    retained_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in merge_repeated_spans(data, repeats):
        retained_parts.append(data[byte_offset:start].decode())
        char_start = char_offset + len(retained_parts[-1])
        byte_offset = end
        char_offset = char_start + len(data[start:end].decode())
        spans.append({"start": char_start, "end": char_offset})
    return {
        "text": "".join(retained_parts) + data[byte_offset:].decode(),
        "spans": spans,
    }


def _join_texts_with_repeats(docs: DataFrame, params: ChunkingParams) -> DataFrame:
    """Return each ``key`` with its ``text`` and ``repeats``, the sorted spans of its repeated windows (null if none).

    Both joins with the texts are in one query plan, so they reuse the same shuffle.
    """
    by_text = find_duplicate_chunks(chunk_documents(docs, params)).groupBy("key")
    duplicate_starts = materialize(by_text.agg(F.collect_set("start").alias("starts")))
    texts = docs.select(documents.document_key(), documents.text()).dropDuplicates(
        ["key"]
    )
    repeats = find_duplicate_chunks(
        _build_candidate_windows(texts, duplicate_starts, params)
    ).where("NOT original")
    repeats_by_key = repeats.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats")
    )
    return texts.join(repeats_by_key, "key", "left")


def _remove_repeats_from_rows(docs: DataFrame, params: ChunkingParams) -> DataFrame:
    """Return each document's ``row`` with its deduplicated text, and the removed ``spans``."""
    edited_type = to_arrow_type(DataType.fromDDL(_EDITED_TEXT_TYPE))

    @F.arrow_udf(_EDITED_TEXT_TYPE)
    def remove_repeats(texts: pa.Array, all_repeats: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), all_repeats)
        edits = [
            (
                _remove_repeated_spans(text.as_py(), repeats.values)
                if repeats.is_valid
                else None
            )
            for text, repeats in rows
        ]
        return pa.array(edits, edited_type)

    # Blank the row's text to avoid shuffling it again; only whether it is null needs to be preserved.
    row_without_text = F.col("row").withField(
        "text", F.when(F.isnotnull("row.text"), "")
    )
    joined = (
        documents.to_keyed_rows(docs)
        .withColumn("row", row_without_text)
        .join(_join_texts_with_repeats(docs, params), "key")
    )
    # Mark the UDF nondeterministic, or Spark would evaluate it a second time for a filter on its result.
    edited = joined.withColumn(
        "edited",
        remove_repeats.asNondeterministic()(
            F.expr("if(repeats IS NULL, '', text)"), "repeats"
        ),
    )
    row = F.col("row").withField(
        "text", F.expr("concat(row.text, coalesce(edited.text, text))")
    )
    return edited.select(
        row.alias("row"), F.expr("coalesce(edited.spans, array())").alias("spans")
    )


def deduplicate_passages(
    docs: DataFrame, params: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` without repeated passages, ``removed_spans`` and ``removed_chars``.

    The first occurrence of a passage, by id and then position, is kept. All others are removed, including later ones
    in the same text. A word is removed if and only if it is in a window of ``min_words`` whole words that also starts
    at an earlier position. Words are split on ASCII whitespace. Spans are character offsets in the original text.

    Null and empty texts are unchanged. Null ids sort first, and texts that share an id are ordered by a hash.
    Duplicate rows are treated as one document and get identical results. Other columns are ignored, and
    empty input returns no rows.
    """
    return _remove_repeats_from_rows(
        docs.select(documents.doc_id(), "text"), params
    ).selectExpr(
        "row.*",
        "spans AS removed_spans",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
    )


def drop_repeated_passages(
    docs: DataFrame, params: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Remove repeated passages as ``deduplicate_passages`` does, preserving all input columns.

    An edited document has its ``n_chars`` updated, if that column exists, and is dropped if no words remain.
    """
    retained = _remove_repeats_from_rows(docs, params).where(
        r"size(spans) = 0 OR row.text RLIKE '\\S'"
    )
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(size(spans) = 0, row.n_chars, length(row.text))")
        retained = retained.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return retained.select("row.*")
