"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearwatch.llm import documents, tokenizing
from wearwatch.llm.batches import lengths_to_offsets, expand_run_indices, slice_batch
from wearwatch.sources.tables import arrow_schema

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingParams:
    """Parameters for sequence packing.

    Each packer keeps up to ``open_bins`` sequences of ``capacity`` tokens open and processes up to
    ``waves_per_packer`` waves. A wave is a hash bucket of pieces sorted by descending length.
    """

    capacity: int = 2048
    end_id: int = 0
    open_bins: int = 1024
    waves_per_packer: int = 8

    @property
    def wave_documents(self) -> int:
        """Target number of documents per wave, roughly what the open bins can hold at once."""
        return 2 * self.open_bins


class BestFitPacker:
    """Online best-fit bin packer with at most ``limit`` open bins.

    ``_spaces`` is a bitmask in which bit f is set while an open bin has exactly f free capacity.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.n_open = self.n_bins = 0
        self._spaces = 0
        self._bins_with: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or a new bin if none fits. Return the bin id and offset."""
        if self._spaces >> length:
            free_space = self._least_space(length)
            bin_id = self._remove(free_space)
        else:
            free_space, bin_id = self.capacity, self.n_bins
            self.n_bins += 1
        if free_space > length:
            self._add(bin_id, free_space - length)
        if self.n_open > self.limit:
            self._remove(self._least_space(0))
        return bin_id, self.capacity - free_space

    def _least_space(self, min_space: int) -> int:
        mask = self._spaces >> min_space
        return min_space + (mask & -mask).bit_length() - 1

    def _add(self, bin_id: int, free_space: int) -> None:
        self._bins_with.setdefault(free_space, []).append(bin_id)
        self._spaces |= 1 << free_space
        self.n_open += 1

    def _remove(self, free_space: int) -> int:
        bins = self._bins_with[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, params: PackingParams = PackingParams()
) -> DataFrame:
    """Tokenize each document, append the end id, and split the tokens into full-capacity pieces plus any remainder.

    ``piece`` is the zero-based piece index, ``start`` its token offset in the document, and ``length`` its token count.
    ``ids_crc32`` is the checksum of its ``token_ids``.
    """
    tokenizer = tokenizing.BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, tokenizing.SLICE_BYTES):
                ids, offsets = tokenizer.encoder().encode(chunk["text"], params.end_id)
                token_counts = np.diff(offsets)
                row_idx, piece_idx = expand_run_indices(
                    -(-token_counts // params.capacity)
                )
                starts = piece_idx * params.capacity
                lengths = np.minimum(token_counts[row_idx] - starts, params.capacity)
                token_ids = tokenizing.id_bytes(ids, lengths_to_offsets(lengths))
                yield pa.record_batch(
                    [
                        chunk["doc_id"].take(row_idx),
                        piece_idx,
                        starts,
                        lengths,
                        token_ids,
                    ],
                    schema=schema,
                )

    pieces_df = documents.select_texts(docs, documents.doc_id()).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


def place_pieces(
    pieces: DataFrame, n_documents: int, params: PackingParams = PackingParams()
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within that sequence to each piece of ``n_documents`` documents.

    Pieces are hash-bucketed into waves and the waves assigned to packers, so the result does not depend on input
    partitioning. Each wave is sorted by descending length, so short pieces fill the gaps before their bins
    close, wasting about 0.1% of capacity instead of 1.5%. ``token_ids`` is only passed through, so drop it first
    if only the layout is needed.
    """
    n_waves = max(1, math.ceil(n_documents / params.wave_documents))
    n_packers = math.ceil(n_waves / params.waves_per_packer)
    n_partitions = min(
        n_packers, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    key_cols = ("doc_id", "piece", "ids_crc32")
    wave = F.pmod(F.xxhash64(*key_cols), F.lit(n_waves))
    bucketed_df = pieces.withColumns(
        {"wave": wave, "packer": (wave % n_packers).cast("int")}
    )
    sort_cols = ("packer", "wave", F.desc("length"), *key_cols)
    sorted_df = bucketed_df.repartitionById(
        n_partitions, "packer"
    ).sortWithinPartitions(*sort_cols)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_packer_id, packer = None, None
        for batch in batches:
            placements = []
            for packer_id, length in zip(
                batch["packer"].to_pylist(), batch["length"].to_pylist()
            ):
                if packer_id != current_packer_id:
                    current_packer_id = packer_id
                    packer = BestFitPacker(params.capacity, params.open_bins)
                bin_id, offset = packer.place(length)
                placements.append((bin_id * n_packers + packer_id, offset))
            passthrough = batch.drop_columns(["wave", "packer"])
            yield pa.record_batch(
                [*passthrough.columns, *zip(*placements)],
                [*passthrough.column_names, "sequence_id", "offset"],
            )

    return sorted_df.mapInArrow(
        pack_partition,
        StructType(pieces.schema.fields + StructType.fromDDL(_PLACEMENT_SCHEMA).fields),
    )


def pack(
    docs: DataFrame, tokenizer_path: str, params: PackingParams = PackingParams()
) -> DataFrame:
    """Return one row per piece, as in ``split_into_pieces``, with its ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0. A null or empty text yields one piece containing the end id.
    Rows with null or duplicate ids are each packed once, like any other. Pieces of equal length are processed
    in id order. Other columns are ignored, and empty input returns no rows.
    """
    return place_pieces(
        split_into_pieces(docs, tokenizer_path, params), docs.count(), params
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces from ``pack`` into training rows with ``token_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped_df = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )
