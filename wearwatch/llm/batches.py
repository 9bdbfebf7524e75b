"""Vectorised work on Arrow batches of text, inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wearwatch.sources.tables import arrow_schema

# Working arrays take tens of bytes per character, so a task handles this much text at a time.
SLICE_BYTES = 1 << 19

_GAP, _JOINS, _STANDS_ALONE = range(3)
# Kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


def _build_char_classes() -> np.ndarray:
    """What each code point does in a word. The last entry stands for all higher ones."""
    points = range(_UNSPACED_SCRIPTS[-1][1] + 2)
    kinds = np.array(
        [
            _JOINS if unicodedata.category(chr(point))[0] in "LMN" else _GAP
            for point in points
        ],
        np.uint8,
    )
    for first, last in _UNSPACED_SCRIPTS:
        kinds[first : last + 1] *= _STANDS_ALONE
    return kinds


_CHAR_CLASSES = _build_char_classes()
_BYTE_CLASS_TABLE = _CHAR_CLASSES[:0x80].tobytes() + bytes([_JOINS]) * 0x80
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of some consecutive runs: the number of its run, and its position in it."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about ``size`` elements each, or more if a single row does."""
    firsts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def slice_batch(
    batch: pa.RecordBatch, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batch in parts with about ``size`` bytes of ``text``."""
    for first, end in row_ranges(
        lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), size
    ):
        yield batch.slice(first, end - first)


def map_texts(
    rows: DataFrame, function: Callable[[pa.Array], Sequence], ddl: str
) -> DataFrame:
    """Replace the non-null column ``text`` with the columns ``ddl``, which ``function`` makes from a slice of texts."""
    carried = rows.drop("text").schema
    names, added = carried.names, arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch):
                made = [
                    pa.array(values, field.type)
                    for values, field in zip(function(part["text"]), added)
                ]
                yield pa.record_batch(
                    part.select(names).columns + made, names=names + added.names
                )

    return rows.mapInArrow(
        apply, StructType(carried.fields + StructType.fromDDL(ddl).fields)
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end and not copied, and the offsets of the texts in them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The strings or binary values that lie between consecutive byte offsets of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _find_word_spans(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets at which words start and end. Only the characters beyond ASCII are decoded."""
    inside = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), bool)
    beyond_ascii = np.flatnonzero(data >= 0x80)
    encoded = data[beyond_ascii]
    leads = beyond_ascii[encoded >= 0xC0]
    points = np.frombuffer(str(encoded, "utf-8").encode("utf-32-le"), "<u4")
    kinds = _CHAR_CLASSES.take(points, mode="clip")
    widths = 2 + (points >= 0x800) + (points >= 0x10000)
    gaps = kinds == _GAP
    alone = kinds == _STANDS_ALONE
    gap, place = expand_run_indices(widths[gaps])
    inside[leads[gaps][gap] + place] = False
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = joined[leads[alone]] = joined[leads[alone] + widths[alone]] = False
    return np.flatnonzero(inside > joined[:-1]), np.flatnonzero(inside > joined[1:]) + 1


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64 (Steele, Lea and Flood, 2014), applied in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """The lower-cased runs of letters, marks and digits in some texts, which lie in ``data`` between ``bounds``.

    Text ``i`` owns the words ``offsets[i]:offsets[i + 1]``. ``starts`` and ``ends`` count characters of that text.
    """

    data: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, bounds = flatten_text_bytes(pc.utf8_lower(texts))
        starts, ends = _find_word_spans(data, bounds)
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @cached_property
    def values(self) -> pa.Array:
        edges = np.append(
            np.stack([self.byte_starts, self.byte_ends], axis=1), len(self.data)
        )
        return split_bytes(self.data, edges).take(np.arange(0, len(edges) - 1, 2))

    @cached_property
    def starts(self) -> np.ndarray:
        return self._in_characters(self.byte_starts)

    @cached_property
    def ends(self) -> np.ndarray:
        return self._in_characters(self.byte_ends)

    def per_text(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, made from eight bytes at a time without building the words."""
        eights = np.ndarray(
            len(self.data) + 1,
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )

        def of_part(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return _splitmix64_finalize(
                eights[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")
            )

        hashes = of_part(self.byte_starts, self.byte_ends)
        lengths = self.byte_ends - self.byte_starts
        long = np.flatnonzero(lengths > 8)
        run, place = expand_run_indices((lengths[long] - 1) // 8)
        word, skipped = long[run], 8 * (place + 1)
        later = of_part(self.byte_starts[word] + skipped, self.byte_ends[word])
        np.add.at(hashes, word, _splitmix64_finalize(later + skipped.view(np.uint64)))
        return hashes

    def _in_characters(self, places: np.ndarray) -> np.ndarray:
        trailing = np.flatnonzero((self.data & 0xC0) == 0x80)
        origins = self.bounds[:-1] - np.searchsorted(trailing, self.bounds[:-1])
        return (
            places
            - np.searchsorted(trailing, places)
            - np.repeat(origins, np.diff(self.offsets))
        )
