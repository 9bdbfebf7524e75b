"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

In DataFrames, ids are stored in a binary column as little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, "<u4")`` reads without a copy.
"""

from __future__ import annotations

import os
import string
from array import array
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wearwatch.llm.batches import split_bytes, flatten_text_bytes, lengths_to_offsets

# Each slice of text requires a full scan of the word cache, so slices are larger than usual.
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 1_500_000
MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 64

# Byte class bit flags; a right shift by 2 aligns the last two with the first two. _SOLID bytes never start whitespace.
_BLANK, _LETTER, _SOLID, _STOP = 1, 2, 4, 8
_BYTE_FLAGS = bytes(
    _BLANK * (byte in b" \n")
    | _LETTER * (byte in string.ascii_letters.encode())
    | _SOLID * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3")
    | _STOP * (byte in b".,;:!?")
    for byte in range(256)
)
_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it?\n\nYes: naïve  café. A.B. of the \n (x);\tdone!\nOK.\n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as the values of a binary column."""
    return split_bytes(np.ascontiguousarray(ids, "<u4"), 4 * offsets, pa.binary())


def _find_safe_split_points(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets before a word's leading whitespace or between a letter and punctuation."""
    flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)
    pair_flags = np.zeros(len(data) + 1, np.uint8)
    pair_flags[1:-1] = flags[:-1] & (flags[1:] >> 2)
    pair_flags[byte_offsets] = 0
    split_mask = pair_flags == _LETTER
    split_mask[:-1] |= pair_flags[1:] == _BLANK
    return split_mask


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same ids as the tokenizer.

    Most tokenizers never merge across a word's leading whitespace or trailing punctuation, so a text's ids
    are the concatenated ids of its words. If a probe shows otherwise, whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                _PROBE_TEXT,
                " ".join(reversed(_PROBE_TEXT.split(" "))),
                *_PROBE_TEXT.split(),
                *added_tokens,
            ]
        )
        self.by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        encoded = (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )
        # The word cache is copied as it grows, and Arrow would otherwise retain the memory of every old copy.
        pa.default_memory_pool().release_unused()
        offsets = encoded.offsets.to_numpy()
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            self._ids.type,
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_text_bytes(texts)
        split_mask = _find_safe_split_points(data, text_offsets)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, concatenating them where safe to reduce call overhead, and split the ids by offset."""
        data, byte_offsets = flatten_text_bytes(words)
        batch_starts = np.flatnonzero(
            ~_find_safe_split_points(data, byte_offsets)[byte_offsets]
            | (np.arange(len(byte_offsets)) % _WORDS_PER_CALL == 0)
        )
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        ids = array("I")
        token_starts = array("I")
        token_counts = []
        for batch_text in split_bytes(data, byte_offsets[batch_starts]).to_pylist():
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist(list(map(itemgetter(0), encoding.offsets)))
            token_counts.append(len(encoding))
        absolute_starts = np.asarray(token_starts) + np.repeat(
            char_offsets[batch_starts[:-1]], token_counts
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(absolute_starts, char_offsets), np.asarray(ids)
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of distinct words. A full cache evicts its newer half, since common words are cached first."""
        while (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


class BroadcastTokenizer:
    """Reads a vocabulary file on the driver and broadcasts it, so executors do not need the file."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder. It is stored in the broadcast value, so its cache is reused across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"]
