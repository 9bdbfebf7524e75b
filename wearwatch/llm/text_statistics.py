"""Text statistics used as features by the quality rules and the quality classifier."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.llm.batches import map_texts

# Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are not counted.
COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more, the first time included",
    "n_lines": "lines",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_punctuation": "ASCII punctuation marks, the symbols among them",
}
REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_BYTE_CLASSES = np.array(
    [
        ~np.isin(np.arange(256), list(_WHITESPACE_AND_CONTINUATION_BYTES)),
        np.isin(np.arange(256), list(_SYMBOLS)),
        np.isin(np.arange(256), list(string.ascii_uppercase.encode())),
        np.isin(np.arange(256), list(string.digits.encode())),
        np.isin(np.arange(256), list(string.punctuation.encode())),
    ],
    np.int64,
)


def count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    occurrences = np.fromiter(
        map(Counter(ngrams).__getitem__, ngrams), np.int64, len(ngrams)
    )
    return REPEAT_WINDOW + int(
        np.minimum(np.diff(np.flatnonzero(occurrences > 1)), REPEAT_WINDOW).sum()
    )


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Return the statistics for one UTF-8 text, in the order of ``COUNTS``."""
    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars, n_symbols, *char_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    repeat_counts = len(lines) - len(set(lines)), count_repeat_words(words)
    vocab_counts = len(frequencies), max(frequencies.values(), default=0)
    return (
        len(words),
        word_chars,
        n_symbols,
        *repeat_counts,
        len(lines),
        *vocab_counts,
        *char_counts,
    )


def with_counts(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the ``COUNTS`` columns, all of which are 0 for an empty text."""

    def compute_batch_counts(batch: pa.Array) -> np.ndarray:
        return np.array(
            [compute_text_counts(text) for text in batch.cast(pa.binary()).to_pylist()],
            np.int64,
        ).T

    return map_texts(
        texts, compute_batch_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )
