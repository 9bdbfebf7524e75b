"""Detect license text with k-gram diagonal voting, using only built-in Spark functions.

Every word k-gram of a document is hashed and joined to the positions of the same k-gram in the templates.
Each hit votes for a diagonal: the document offset at which the template would start. Insertions and
deletions shift later votes to a neighbouring diagonal, so nearby diagonals are merged into bands, and
each band's span is verified by its word-level edit distance from the template.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.llm import documents
from wearwatch.llm.license_templates import TEMPLATES, Template
from wearwatch.sources.storage import materialize
from wearwatch.sources.tables import create_local_df

# Applied after ASCII lowercasing: a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Limit sizes because templates are broadcast and each vote carries a document excerpt of about the template's length.
MAX_TEMPLATES = 4_096
MAX_TEMPLATE_WORDS = 256

_TEMPLATE_SCHEMA = (
    "template int, label string, wording array<string>, max_edits int, min_votes int"
)
_GRAM_SCHEMA = (
    "template int, length int, max_edits int, at int, k int, gram array<string>"
)


def _hash_gram(words: str, start: str, k: int) -> str:
    """Return a SQL expression that hashes ``k`` consecutive words, with each word's hash seeding the next."""
    return f"xxhash64({', '.join(f'get({words}, {start} + {offset})' for offset in range(k))})"


@dataclass(frozen=True)
class _TemplateIndex:
    """Template and k-gram lookup tables, with the distinct gram ``widths`` and largest edit limit, ``most_edits``."""

    templates: DataFrame
    grams: DataFrame
    widths: list[int]
    most_edits: int

    @classmethod
    def of(
        cls, spark: SparkSession, templates: Sequence[Template], k: int
    ) -> _TemplateIndex:
        """Build the index. A template with fewer than ``k`` words is indexed as a single, shorter gram."""
        if not 0 < len(templates) <= MAX_TEMPLATES:
            raise ValueError(f"Give 1 to {MAX_TEMPLATES} templates.")
        template_rows, gram_rows = [], []
        for template_id, template in enumerate(templates):
            words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
            if not 0 < len(words) <= MAX_TEMPLATE_WORDS:
                raise ValueError(
                    f"A template of {template.label} needs 1 to {MAX_TEMPLATE_WORDS} words."
                )
            width = min(k, len(words))
            n_grams = len(words) - width + 1
            max_edits = math.floor(round((1 - template.min_similarity) * len(words), 9))
            # Each edit affects at most ``width`` grams, so a band with fewer votes cannot pass verification.
            min_votes = n_grams - width * max_edits
            common_fields = {
                "template": template_id,
                "length": len(words),
                "max_edits": max_edits,
            }
            template_rows.append(
                common_fields
                | {"label": template.label, "wording": words, "min_votes": min_votes}
            )
            gram_rows += [
                common_fields | {"at": i, "k": width, "gram": words[i : i + width]}
                for i in range(n_grams)
            ]
        return cls(
            create_local_df(spark, template_rows, _TEMPLATE_SCHEMA),
            create_local_df(spark, gram_rows, _GRAM_SCHEMA)
            .withColumn("hash", F.expr(_hash_gram("gram", "0", k)))
            .drop("gram"),
            sorted({gram["k"] for gram in gram_rows}),
            max(row["max_edits"] for row in template_rows),
        )


def _generate_diagonal_votes(docs: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return one row per vote, with the document's ``row`` ID, template, diagonal and surrounding words.

    Each document also gets a sentinel row with a null template, generated at position -1, so a single pass
    over the texts also covers documents without votes. Row IDs can change when a task is retried, so the
    result must be materialized before any shuffle.
    """
    grams_df, widths = index.grams, index.widths
    words = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )
    texts_df = documents.select_texts(docs, documents.doc_id())
    tokenized_df = texts_df.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words")
    )
    positions_df = tokenized_df.selectExpr(
        "*",
        "size(words) AS n_words",
        "explode(sequence(-1, size(words) - 1)) AS position",
    )
    gram_spans_df = positions_df.withColumn("k", F.explode(F.lit(widths)))
    valid_spans_df = gram_spans_df.filter(
        f"if(position < 0, k = {widths[0]}, position + k <= n_words)"
    )
    hash_cases = " ".join(
        f"WHEN k = {k} THEN {_hash_gram('words', 'position', k)}" for k in widths
    )
    hashed_df = valid_spans_df.withColumn(
        "hash", F.expr(f"CASE WHEN position < 0 THEN NULL {hash_cases} END")
    )
    votes_df = hashed_df.join(F.broadcast(grams_df), ["hash", "k"], "left").filter(
        "position < 0 OR template IS NOT NULL"
    )
    return votes_df.selectExpr(
        "row",
        "doc_id",
        "n_words",
        "template",
        "position - at AS diagonal",
        "greatest(0, diagonal - max_edits) AS origin",
        "array_join(slice(words, origin + 1, length + 2 * max_edits), ' ') AS around",
    )


def _merge_votes_into_bands(votes_df: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Count votes per diagonal and merge diagonals within the template's ``max_edits`` into bands.

    Each band is centred on a local maximum of the vote count, with ties going to the lowest diagonal.
    """
    vote_counts_df = votes_df.groupBy(votes_df.drop("doc_id").columns).agg(
        F.count("*").alias("votes")
    )
    diagonals_df = vote_counts_df.join(F.broadcast(index.templates), "template")
    radius = index.most_edits
    band_window = (
        Window.partitionBy("row", "template")
        .orderBy("diagonal")
        .rangeBetween(-radius, radius)
    )
    neighbours_df = diagonals_df.withColumn(
        "band", F.collect_list(F.struct("diagonal", "votes")).over(band_window)
    )
    bands_df = neighbours_df.withColumn(
        "band",
        F.expr("filter(band, other -> abs(other.diagonal - diagonal) <= max_edits)"),
    )
    return bands_df.filter(
        "forall(band, other -> other.votes < votes OR other.votes = votes AND other.diagonal >= diagonal)"
        " AND aggregate(band.votes, 0L, (total, more) -> total + more) >= min_votes"
    )


def _encode_words_as_chars(words: Column | str) -> Column:
    """Encode each word as one character for word-level ``levenshtein``. Words not in the template share a character."""

    def encode_word(word: Column) -> Column:
        return F.decode(
            F.unhex(F.hex(0x4E00 + F.array_position("wording", word))), "UTF-16BE"
        )

    return F.array_join(F.transform(words, encode_word), "")


def _verify_bands(bands_df: DataFrame) -> DataFrame:
    """Return each band's span with the lowest edit distance, provided it is within ``max_edits``.

    Candidate spans start and end on any of the band's diagonals.
    """
    encoded_df = bands_df.withColumns(
        {
            "expected": _encode_words_as_chars("wording"),
            "found": _encode_words_as_chars(F.split("around", " ")),
        }
    )
    starts_df = encoded_df.selectExpr(
        "*",
        "explode(transform(band, other -> greatest(0, other.diagonal))) AS first_word",
    )
    spans_df = starts_df.selectExpr(
        "*",
        "explode(transform(band, other -> least(n_words, other.diagonal + size(wording)))) AS end_word",
    )
    edit_distance = F.expr(
        "levenshtein(substr(found, first_word - origin + 1, end_word - first_word), expected)"
    )
    verified_df = spans_df.withColumn("edits", edit_distance).filter(
        "edits <= max_edits"
    )
    similarity = (1 - F.col("edits") / F.size("wording")).alias("similarity")
    match = F.struct("first_word", "end_word", "template", "label", similarity)
    best_match = F.min_by(match, F.struct("edits", "first_word", "end_word"))
    return verified_df.groupBy("row", "template", "diagonal").agg(
        best_match.alias("match")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``matches``, sorted ``labels`` and best similarity ``score``.

    Each match contains the zero-based span from ``first_word`` to ``end_word`` (exclusive), its ``template`` index
    in ``templates``, the ``label`` and the ``similarity``. Matches are in text order and may overlap.

    Documents without a match, including null or empty texts, get empty arrays and a score of 0. Rows with null
    or duplicate IDs are scanned independently. Other columns are ignored, and empty input returns no rows.
    """
    index = _TemplateIndex.of(docs.sparkSession, templates, k)
    votes_df = materialize(_generate_diagonal_votes(docs, index))
    matches_df = (
        _verify_bands(_merge_votes_into_bands(votes_df, index))
        .groupBy("row")
        .agg(F.collect_list("match").alias("found"))
    )
    return (
        votes_df.filter("template IS NULL")
        .join(matches_df, "row", "left")
        .selectExpr(
            "doc_id",
            "bigint(n_words) AS n_words",
            "array_sort(coalesce(found, array())) AS matches",
            "array_sort(array_distinct(matches.label)) AS labels",
            "coalesce(array_max(matches.similarity), 0D) AS score",
        )
    )
