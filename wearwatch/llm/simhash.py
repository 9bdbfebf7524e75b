"""Near-duplicate detection with SimHash, a byte-position inverted index and count filtering.

Fingerprints that differ in at most d bits differ in at most d of their 8 bytes, so they co-occur in at least
8 - d posting lists of an index on (position, byte). Within a list, each pair's matching byte positions are
counted, the pairs that reach this minimum become candidates, and their Hamming distance is verified.

An oversized list is intersected with the lists of each later position until it is small enough or covers
8 - d positions. Lists that are still oversized are split into tiles. Neither step loses a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm import documents
from wearwatch.llm.batches import map_texts
from wearwatch.llm.components import connected_components, union_edges
from wearwatch.llm.hot_keys import HotKeys
from wearwatch.session import task_count
from wearwatch.sources.storage import materialize

_FINGERPRINT_BYTES = 8
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_ROWS = 256
_POSTING_LIST_KEYS = ["positions", "bytes"]


@dataclass(frozen=True)
class SimHashParams:
    """SimHash settings. Fingerprints of ``shingle_words``-word shingles match within Hamming distance ``max_distance``.

    ``list_size`` is the longest posting list processed without splitting. It affects performance but never the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    list_size: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_distance < _FINGERPRINT_BYTES:
            raise ValueError(
                "A byte index guarantees a shared byte only for distances from 0 to 7."
            )

    @property
    def min_shared_bytes(self) -> int:
        return _FINGERPRINT_BYTES - self.max_distance


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def compute_fingerprints(
    docs: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint``."""

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, params.shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(
        documents.select_texts(docs, documents.document_key()),
        fingerprint_batch,
        "fingerprint bigint",
    )


def find_spanning_edges(members: np.ndarray, params: SimHashParams) -> np.ndarray:
    """Count-filter and verify the pairs in one posting list, and return a forest of edges spanning each component."""
    by_position = np.ascontiguousarray(
        members.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    )
    roots = np.arange(len(members))
    for start in range(0, len(members) - 1, _COMPARISON_BATCH_ROWS):
        rows = by_position[:, start : start + _COMPARISON_BATCH_ROWS, None]
        columns = by_position[:, None, start:]
        n_shared = (rows == columns).view(np.uint8).sum(axis=0, dtype=np.uint8)
        left, right = np.add(
            np.divmod(
                np.flatnonzero(n_shared >= params.min_shared_bytes), n_shared.shape[1]
            ),
            start,
        )
        is_match = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
            <= params.max_distance
        )
        union_edges(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return np.stack([members[roots[non_roots]], members[non_roots]])


def _expand_postings(
    postings: DataFrame, depth: int, params: SimHashParams
) -> DataFrame:
    """Expand ``postings`` to one row for each position that could hold a pair's ``depth``-th matching byte.

    ``positions`` is a bitmask of the bytes that a posting list is keyed on, and ``bytes`` holds their values.
    """
    position = F.explode(
        F.sequence(F.col("position") + 1, F.lit(params.max_distance + depth - 1))
    )
    exploded = postings.select("fingerprint", "positions", position.alias("position"))
    masked = exploded.withColumn(
        "positions", F.expr("positions | shiftleft(255L, 8 * position)")
    )
    return masked.withColumn("bytes", F.expr("fingerprint & positions"))


def _build_bounded_postings(
    distinct_fingerprints: DataFrame, params: SimHashParams
) -> DataFrame:
    """Build postings so that every matching pair shares a list and ``tile``, with no tile much over ``list_size``."""
    bounded_parts = []
    pending = distinct_fingerprints.selectExpr(
        "fingerprint", "0L AS positions", "-1 AS position"
    )
    for depth in range(1, params.min_shared_bytes + 1):
        postings = _expand_postings(pending, depth, params)
        oversized = materialize(
            postings.groupBy(*_POSTING_LIST_KEYS)
            .count()
            .filter(F.col("count") > params.list_size)
        )
        if oversized.isEmpty():
            bounded_parts.append(postings.withColumn("tile", F.lit(0)))
            break
        with_sizes = HotKeys.of(postings, _POSTING_LIST_KEYS).join(
            postings, oversized, _POSTING_LIST_KEYS, "left"
        )
        bounded_parts.append(
            with_sizes.filter("count IS NULL").withColumn("tile", F.lit(0))
        )
        pending = materialize(with_sizes.filter("count IS NOT NULL"))
    else:
        blocks = pending.withColumn(
            "n_blocks", F.ceil(2 * F.col("count") / params.list_size)
        )
        block_pairs = blocks.selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_blocks) AS own",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        tile = F.expr("least(own, other) * n_blocks + greatest(own, other)")
        bounded_parts.append(
            block_pairs.filter("own != other").withColumn("tile", tile)
        )
    return reduce(
        DataFrame.union,
        (
            part.select(*_POSTING_LIST_KEYS, "tile", "fingerprint")
            for part in bounded_parts
        ),
    )


def build_similarity_edges(
    distinct_fingerprints: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all matching fingerprint pairs."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                find_spanning_edges(members.values.to_numpy(), params)
                for members in batch["members"]
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])

    n_tasks = task_count(
        distinct_fingerprints.sparkSession,
        distinct_fingerprints.count() * _FINGERPRINT_BYTES,
    )
    postings = _build_bounded_postings(distinct_fingerprints, params).repartition(
        n_tasks, *_POSTING_LIST_KEYS, "tile"
    )
    # Sort so that a retried task emits the same edges as an earlier attempt, which downstream tasks may have read.
    posting_lists = postings.groupBy(*_POSTING_LIST_KEYS, "tile").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return (
        posting_lists.filter("size(members) > 1")
        .select("members")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _cluster_fingerprints(
    docs: DataFrame, params: SimHashParams
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints, and each distinct fingerprint with its ``component`` and ``first`` document."""
    fingerprints = materialize(compute_fingerprints(docs, params))
    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("without_id"), "key"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc.alias("first"))
    )
    components = connected_components(
        build_similarity_edges(distinct_fingerprints, params)
    ).withColumnRenamed("node", "fingerprint")
    clustered = distinct_fingerprints.join(components, "fingerprint", "left")
    return fingerprints, clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _select_representatives(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("component").agg(
        F.min("first").getField("key").alias("key")
    )


def find_near_duplicates(
    docs: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Rows with a null id are also
    matched, and a component with only null ids has a null ``component_id``. Rows are matched by text, not by id,
    and duplicate input rows each produce an output row. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints, clustered = _cluster_fingerprints(docs, params)
    clustered = materialize(clustered)
    with_representative = HotKeys.of(clustered, ["component"]).join(
        clustered, _select_representatives(clustered), ["component"]
    )
    component_ids = with_representative.select(
        "fingerprint", F.col("key.doc_id").alias("component_id")
    )
    doc_components = HotKeys.of(fingerprints, ["fingerprint"]).join(
        fingerprints, component_ids, ["fingerprint"]
    )
    return doc_components.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component found by ``find_near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row content.
    """
    representatives = materialize(
        _select_representatives(_cluster_fingerprints(docs, params)[1]).select("key")
    )
    rows = documents.to_keyed_rows(docs).withColumn(
        "rest", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("rest"))
    ).filter("copy = 1")
    return deduplicated.join(representatives, "key", "left_semi").select("row.*")
