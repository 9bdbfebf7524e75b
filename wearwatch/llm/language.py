"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from passages in that language. A text is
compressed with every dictionary and assigned the language that gives the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm import documents
from wearwatch.llm.batches import Words, map_texts
from wearwatch.sources.storage import materialize

UNDETERMINED = "und"
# Together with the per-language passage limit, this bounds the size of the broadcast dictionaries.
MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageParams:
    """Parameters for language identification.

    Each dictionary samples ``passages`` texts of its language, taking up to ``passage_bytes`` from each.
    Texts are compressed at ``level`` in blocks of ``block_bytes``, so the dictionary has the same effect at the
    end of a long text as at its start. A prediction is rejected unless it beats the runner-up's compressed size
    by both the fraction ``min_margin`` and ``min_margin_bytes``.
    """

    passages: int = 256
    passage_bytes: int = 512
    level: int = 5
    block_bytes: int = 2048
    min_margin: float = 0.02
    min_margin_bytes: int = 3


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Reduce texts to lowercase, space-separated words, since case, markup and layout say little about language."""
    return pc.binary_join(Words.of(texts).per_text(), " ").cast(pa.binary()).to_pylist()


def _make_compressor(
    content: bytes, params: LanguageParams
) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor, using the same settings for every language regardless of dictionary size."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        params.level,
        source_size=params.block_bytes,
        dict_size=params.passages * params.passage_bytes,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with per-language ``dictionaries``, ordered by descending count of distinct training texts."""

    dictionaries: Mapping[str, bytes]
    params: LanguageParams = LanguageParams()

    @classmethod
    def fit(
        cls, docs: DataFrame, params: LanguageParams = LanguageParams()
    ) -> LanguageIdentifier:
        """Build the dictionaries from the ``text`` and ``lang`` columns.

        Rows with a null language or no letters are ignored, and duplicates count once. Texts and passages are
        sampled by text hash, so only hashes are shuffled and the result does not depend on document ids.
        """
        labelled_df = docs.select(
            F.col("lang").cast("string"), documents.text()
        ).filter(F.isnotnull("lang"))
        valid_df = labelled_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
            "hash", F.xxhash64("text")
        )
        hashes_df = materialize(valid_df.select("lang", "hash").distinct())
        lang_counts = (
            hashes_df.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The training rows name more than {MAX_LANGUAGES} languages."
            )
        rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
        sampled_hashes_df = hashes_df.withColumn("rank", rank).filter(
            F.col("rank") <= params.passages
        )
        start_sql = (
            f"pmod(hash, greatest(1, octet_length(text) - {params.passage_bytes} + 1))"
        )
        passage = F.expr(
            f"substr(binary(text), 1 + int({start_sql}), {params.passage_bytes})"
        ).alias("passage")
        sample_df = (
            valid_df.join(F.broadcast(sampled_hashes_df), ["lang", "hash"])
            .select("lang", "rank", passage)
            .distinct()
        )
        passages = {row.lang: [] for row in lang_counts}
        for row in sorted(sample_df.collect()):
            passages[row.lang].append(row.passage.decode(errors="ignore"))
        return cls(
            {
                lang: b" ".join(_normalise_texts(pa.array(texts)))
                for lang, texts in passages.items()
            },
            params,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``nearest`` language, ``margin`` from 0 to 1, and predicted ``lang``.

        The margin is the fraction of the runner-up's compressed size that the nearest language saves; with one
        language, the runner-up is compression without a dictionary. ``lang`` is ``und`` if the margin is too small.

        Ties resolve to the earlier dictionary and are rejected. A text that is null or has no letters is ``und``
        in both columns with margin 0, as is every text if the model has no languages. Ids are passed through,
        including nulls and duplicates, and other columns are ignored. Empty input returns no rows.
        """
        params = self.params
        languages = np.array([*self.dictionaries, UNDETERMINED], object)
        contents = [*self.dictionaries.values(), b"", b""][
            : max(2, len(self.dictionaries))
        ]
        broadcast_contents = docs.sparkSession.sparkContext.broadcast(contents)
        compressors = []

        def classify(texts: pa.Array) -> list:
            if not compressors:
                compressors.extend(
                    _make_compressor(content, params)
                    for content in broadcast_contents.value
                )
            text_blocks = [
                [
                    text[start : start + params.block_bytes]
                    for start in range(0, len(text), params.block_bytes)
                ]
                for text in _normalise_texts(texts)
            ]
            sizes = np.array(
                [
                    [
                        sum(map(len, map(compressor.compress, blocks)))
                        for blocks in text_blocks
                    ]
                    for compressor in compressors
                ]
            )
            smallest, runner_up = np.sort(sizes, axis=0)[:2]
            is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            ) & (len(languages) > 1)
            nearest = np.where(
                is_classifiable, sizes[: max(1, len(languages) - 1)].argmin(axis=0), -1
            )
            bytes_saved = np.where(
                is_classifiable & (sizes.argmin(axis=0) == nearest),
                runner_up - smallest,
                0,
            )
            margin = bytes_saved / np.maximum(runner_up, 1)
            is_confident = (margin >= params.min_margin) & (
                bytes_saved >= params.min_margin_bytes
            )
            return [
                languages[nearest],
                margin,
                languages[np.where(is_confident, nearest, -1)],
            ]

        texts_df = documents.select_texts(docs, documents.doc_id())
        return map_texts(
            texts_df, classify, "nearest string, margin double, lang string"
        )
