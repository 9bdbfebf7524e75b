"""Detect exact and edited copies of benchmark items in training text using seed-and-extend alignment.

The seed at each position of an item is the shortest n-gram that is rare in the corpus. Passages are joined to
items on seeds, then verified with word-level Smith-Waterman alignment. Rarity is the product of the words' corpus
frequencies rather than the n-gram's own count; otherwise a heavily leaked item would look common.
A seed matches every item that contains it, with no cap. Items with identical words share one alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearwatch.llm import documents
from wearwatch.llm.alignment import MATCH, align_near
from wearwatch.llm.batches import Words, map_texts, slice_batch
from wearwatch.llm.hot_keys import HotKeys
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import arrow_schema

# Fixed sizes of the two broadcast tables, independent of benchmark size.
WORD_BUCKETS = 1 << 21
BLOOM_FILTER_BITS = 1 << 26
# Cap the candidate items per row, since a single document may quote an entire benchmark.
_ITEMS_PER_ROW = 256
_BLOOM_HASH_SHIFTS = (0, 19, 38)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEEDS_TYPE = "array<struct<seed: bigint, position: int>>"
_ALIGNMENT_SCHEMA = (
    "item_id array<bigint>, item_words int, score int, start bigint, end bigint"
)


@dataclass(frozen=True)
class DecontaminationParams:
    """Seed selection and alignment thresholds.

    A seed has 2 to ``longest_seed`` words and is rare if its probability at a position is at most ``seed_chance``.
    A matching word scores 2; a substitution, insertion or deletion costs 1. A passage is a leak if it scores at least
    ``min_score`` (8 words) and reaches either ``min_similarity`` of an exact match or ``enough_score`` (13 words).
    """

    longest_seed: int = 6
    seed_chance: float = 1e-8
    min_similarity: float = 0.5
    min_score: int = 16
    enough_score: int = 26


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (WORD_BUCKETS - 1)


def _hash_ngrams(hashes: np.ndarray, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 2 to ``max_n`` with the hashes of the n-grams starting at every position."""
    ngrams = hashes
    for n in range(2, max_n + 1):
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + hashes[n - 1 :]
        yield n, ngrams.view(np.int64)


def _build_seed_lists(
    words: Words, selections: list[tuple[int, np.ndarray, np.ndarray]]
) -> pa.ListArray:
    """Group the selected n-grams by text, dropping any that cross a text boundary.

    Each entry of ``selections`` holds n, the n-gram hashes and the selected start positions.
    """
    starts = np.concatenate([positions for _, _, positions in selections])
    ends = np.concatenate([positions + n for n, _, positions in selections])
    seeds = np.concatenate([ngrams[positions] for _, ngrams, positions in selections])
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    valid_indices = np.flatnonzero(ends <= words.offsets[text_indices + 1])
    order = valid_indices[np.argsort(starts[valid_indices], kind="stable")]
    fields = [
        seeds[order],
        (starts - words.offsets[text_indices])[order].astype(np.int32),
    ]
    offsets = np.searchsorted(starts[order], words.offsets)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["seed", "position"])
    )


def _count_words(texts: DataFrame, bucket_mask: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the word count of each hash bucket selected by ``bucket_mask``, and the total word count."""
    broadcast_mask = texts.sparkSession.sparkContext.broadcast(bucket_mask)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_BUCKETS + 1, np.int64)
        for batch in batches:
            for chunk in slice_batch(batch):
                buckets = _hashes_to_buckets(Words.of(chunk["text"]).hashes())
                np.add.at(
                    counts,
                    np.where(broadcast_mask.value[buckets], buckets, WORD_BUCKETS),
                    1,
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], names=["bucket", "n"]
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(WORD_BUCKETS + 1, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts[:-1], int(counts.sum())


def _extract_item_seeds(
    items: DataFrame, corpus: DataFrame, params: DecontaminationParams
) -> DataFrame:
    """Return one row per distinct word sequence: hashed ``words``, ``seeds``, item ``ids`` and the minimum ``key``."""
    item_counts, _ = _count_words(items, np.ones(WORD_BUCKETS, bool))
    counts, total = _count_words(corpus, item_counts > 0)
    log_probs = items.sparkSession.sparkContext.broadcast(
        np.log((counts + 0.5) / (total + 1)).astype(np.float32)
    )

    def extract_seeds(texts: pa.Array) -> list:
        words = Words.of(texts)
        hashes = words.hashes()
        ngram_log_probs = word_log_probs = log_probs.value[_hashes_to_buckets(hashes)]
        selections = []
        needs_seed = np.ones(len(hashes), bool)
        for n, ngrams in _hash_ngrams(hashes, params.longest_seed):
            ngram_log_probs = ngram_log_probs[:-1] + word_log_probs[n - 1 :]
            is_rare = (ngram_log_probs <= math.log(params.seed_chance)) | (
                n == params.longest_seed
            )
            selections.append((n, ngrams, np.flatnonzero(needs_seed[:-1] & is_rare)))
            needs_seed = needs_seed[:-1] & ~is_rare
        return [
            pa.ListArray.from_arrays(words.offsets, hashes.view(np.int64)),
            _build_seed_lists(words, selections),
        ]

    item_seeds = map_texts(
        items, extract_seeds, f"words array<bigint>, seeds {_SEEDS_TYPE}"
    )
    # Collect the key structs, since collect_list would drop null ids.
    ids = F.array_distinct(F.collect_list("key").getField("doc_id"))
    return item_seeds.groupBy("words", "seeds").agg(
        F.min("key").alias("key"), ids.alias("ids")
    )


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Build an inverted index from each ``seed`` to every ``item`` and ``item_position`` where it occurs."""
    return items.selectExpr("key AS item", "inline(seeds)").withColumnRenamed(
        "position", "item_position"
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the seeds to prune most corpus n-grams before the join.

    A saturated filter produces more false positives, but never false negatives.
    """
    probes = F.array(
        *(
            F.shiftright("seed", shift).bitwiseAND(BLOOM_FILTER_BITS - 1)
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    bits_by_cell = seeds.select(F.explode(probes).alias("bit")).groupBy(
        F.expr("bit DIV 64").alias("cell")
    )
    cells = bits_by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions = np.arange(len(hashes))
    for shift in _BLOOM_HASH_SHIFTS:
        bit = (hashes >> shift) & (BLOOM_FILTER_BITS - 1)
        hit_indices = np.flatnonzero((bitset[bit >> 6] >> (bit & 63)) & 1 != 0)
        positions = positions[hit_indices]
        hashes = hashes[hit_indices]
    return positions


def _find_candidate_docs(
    corpus: DataFrame, seed_filter: Broadcast, params: DecontaminationParams
) -> DataFrame:
    """Return the ``key`` and ``text`` of documents that may contain a seed, with the matching n-grams as ``hits``."""

    def find_hits(texts: pa.Array) -> list:
        words = Words.of(texts)
        ngrams = _hash_ngrams(words.hashes(), params.longest_seed)
        hits = _build_seed_lists(
            words,
            [
                (n, hashes, _probe_bloom_filter(seed_filter.value, hashes))
                for n, hashes in ngrams
            ],
        )
        return [
            hits,
            texts.take(
                pa.array(np.arange(len(texts)), mask=np.diff(hits.offsets) == 0)
            ),
        ]

    return (
        map_texts(corpus, find_hits, f"hits {_SEEDS_TYPE}, text string")
        .filter("text IS NOT NULL")
        .dropDuplicates(["key"])
    )


def _align_candidates(candidates: DataFrame) -> DataFrame:
    """Align each document with its candidate ``items``, returning one row per item id with the character span."""
    schema = arrow_schema(_ALIGNMENT_SCHEMA)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                words = Words.of(chunk["text"])
                hashes = words.hashes().view(np.int64)
                indices = []
                results = []
                for row_index, items in enumerate(chunk["items"]):
                    doc_slice = slice(
                        words.offsets[row_index], words.offsets[row_index + 1]
                    )
                    for item in items.values:
                        query = item["words"].values.to_numpy()
                        score, start, end = align_near(
                            query,
                            hashes[doc_slice],
                            item["diagonals"].values.to_numpy(),
                        )
                        span = (
                            words.starts[doc_slice][start],
                            words.ends[doc_slice][end - 1],
                        )
                        indices.append(row_index)
                        results.append((item["ids"].as_py(), len(query), score, *span))
                yield pa.record_batch(list(zip(*results)), schema=schema).add_column(
                    0, "key", chunk["key"].take(indices)
                )

    aligned = candidates.mapInArrow(
        align_batches,
        StructType([candidates.schema["key"], *StructType.fromDDL(_ALIGNMENT_SCHEMA)]),
    )
    return aligned.withColumn("item_id", F.explode("item_id"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    params: DecontaminationParams = DecontaminationParams(),
) -> DataFrame:
    """Return one row per document ``key`` and leaked item, with the ``score`` and span of the best alignment.

    ``benchmark`` has ``item_id`` and ``text``, and may be of any size. Case, punctuation and whitespace are ignored.
    ``similarity`` is the score divided by that of an exact match. ``start`` and ``end`` are character offsets.
    """
    corpus = documents.select_texts(docs, documents.document_key())
    item_texts = benchmark.selectExpr("item_id AS doc_id", "text").select(
        documents.document_key(), documents.text()
    )
    items = materialize(_extract_item_seeds(item_texts.distinct(), corpus, params))
    candidate_docs = materialize(
        _find_candidate_docs(
            corpus, _build_bloom_filter(items.selectExpr("inline(seeds)")), params
        )
    )

    hits = candidate_docs.selectExpr("key", "inline(hits)")
    seed_matches = HotKeys.of(hits, ["seed"]).join(
        hits, _build_seed_index(items), ["seed"]
    )
    pairs = seed_matches.groupBy("key", "item").agg(
        F.expr("collect_set(position - item_position)").alias("diagonals")
    )
    enriched = pairs.join(items.selectExpr("key AS item", "ids", "words"), "item")
    item_struct = F.struct("ids", "words", "diagonals")
    batched = enriched.withColumn(
        "lot",
        F.expr(
            f"row_number() OVER (PARTITION BY key ORDER BY item) DIV {_ITEMS_PER_ROW}"
        ),
    )
    item_batches = batched.groupBy("key", "lot").agg(
        F.collect_list(item_struct).alias("items")
    )
    candidates = candidate_docs.select("key", "text").join(item_batches, "key")

    scored = _align_candidates(candidates).withColumn(
        "similarity", F.col("score") / (MATCH * F.col("item_words"))
    )
    meets_threshold = (F.col("similarity") >= params.min_similarity) | (
        F.col("score") >= params.enough_score
    )
    return scored.filter(meets_threshold & (F.col("score") >= params.min_score)).drop(
        "item_words"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    params: DecontaminationParams = DecontaminationParams(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, best ``similarity`` and ``leaks`` sorted by position.

    Null and empty texts are never flagged, and items that are null or too short for ``min_score`` match nothing.
    Null and duplicate document or item ids are preserved. Items with the same id and words are deduplicated.
    Other columns are ignored. Empty ``docs`` produces no rows, and an empty ``benchmark`` flags no documents.
    """
    leak = F.struct("start", "end", "item_id", "score", "similarity")
    leaks = (
        find_leaks(docs, benchmark, params)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(leak)).alias("found"))
    )
    return (
        docs.select(documents.document_key())
        .join(leaks, "key", "left")
        .selectExpr(
            "key.doc_id",
            "found IS NOT NULL AS contaminated",
            "coalesce(array_max(found.similarity), 0D) AS similarity",
            "coalesce(found, array()) AS leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    params: DecontaminationParams = DecontaminationParams(),
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag, preserving all columns."""
    return documents.exclude_by_key(
        docs, materialize(find_leaks(docs, benchmark, params).select("key"))
    )
