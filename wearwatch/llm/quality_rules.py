"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules reject texts that are too short or too repetitive. The counts of the remaining texts are transformed
to approximately normal statistics, and a document is rejected if its Mahalanobis distance, under the robust estimate
for its language and source, is too large. No labels are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import documents, robust
from wearwatch.llm.text_statistics import COUNTS, with_counts
from wearwatch.sources.storage import materialize

# Maps each statistic to a spread that is tolerated even in a zero-variance group, e.g. when no other text has a digit.
# Proportions are arcsine-transformed to stabilise their variance.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "ln(n_distinct_words) / ln(n_words + 1)": 0.03,
    "asin(sqrt(n_top_word / n_words))": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.1,
}
_GROUP_COLUMNS = ("lang", "source")
# A document is evaluated against the first of these groups that is large enough.
_GROUPING_LEVELS = {"peers": _GROUP_COLUMNS, "language": ("lang",), "corpus": ()}


@dataclass(frozen=True)
class QualityParams:
    """Parameters for quality filtering.

    The base rules reject a text with fewer than ``min_words`` words or over ``max_repeat_percent`` repeated words.

    Estimates are fitted on the fraction ``support`` of a group, so the remainder may be outliers. The distance
    threshold is set so that the fraction ``false_rejections`` of normally distributed data would exceed it.
    A (language, source) group with fewer than ``min_group`` distinct feature vectors falls back to its language,
    and a language below that size falls back to the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    false_rejections: float = 1e-5
    min_group: int = 50


def _group_id_columns() -> list[Column]:
    """Return a hashed group id column for each grouping level."""
    return [
        F.xxhash64(F.to_json(F.struct(F.lit(level), *cols))).alias(level)
        for level, cols in _GROUPING_LEVELS.items()
    ]


def _compute_quality_flags(docs: DataFrame, params: QualityParams) -> DataFrame:
    counts_df = materialize(
        with_counts(
            documents.select_texts(
                docs, documents.document_key(*_GROUP_COLUMNS), *_group_id_columns()
            )
        )
    )
    features_sql = ", ".join(
        f"{statistic} / {spread}D" for statistic, spread in STATISTICS.items()
    )
    features_df = counts_df.selectExpr(
        "*",
        f"n_words < {max(1, params.min_words)} OR 100 * n_repeat_words > {params.max_repeat_percent} * n_words"
        " AS base_failed",
        f"if(base_failed, NULL, array({features_sql})) AS point",
    )
    members_df = features_df.withColumn("group", F.explode(F.array(*_GROUPING_LEVELS)))
    points_df = members_df.filter("NOT base_failed").select("group", "point")
    estimates_df = robust.fit_mcd(
        points_df, len(STATISTICS), params.support, params.min_group
    )

    scored_df = features_df
    join_groups = robust.make_group_joiner(members_df, estimates_df.count())
    for level in _GROUPING_LEVELS:
        scored_df = join_groups(
            scored_df, estimates_df.toDF(level, f"{level}_estimate"), [level], "left"
        )
    most_specific_estimate = F.coalesce(
        *(f"{level}_estimate" for level in _GROUPING_LEVELS)
    )
    scored_df = scored_df.withColumn(
        "distance",
        F.sqrt(robust.squared_distance(F.col("point"), most_specific_estimate)),
    )
    max_distance = (
        robust.chi_square_quantile(1 - params.false_rejections, len(STATISTICS)) ** 0.5
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed")
        & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
    )


def evaluate_quality(
    docs: DataFrame, params: QualityParams = QualityParams()
) -> DataFrame:
    """Return each document's ``doc_id``, text ``COUNTS``, ``base_failed`` flag, ``distance`` and ``kept`` flag.

    ``docs`` must also have ``lang`` and ``source``, where null is treated as a regular value. Null and empty texts
    have no words and fail the base rules. The distance is null for texts that fail them, and in a corpus with fewer
    than ``min_group`` remaining texts, where only the base rules apply. The distance threshold is inclusive.
    Ids are passed through. Duplicate rows and texts each get an output row, but count once in the estimates.
    Other columns are ignored, and empty input returns no rows.
    """
    return _compute_quality_flags(docs, params).select(
        "key.doc_id", *COUNTS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, params: QualityParams = QualityParams()
) -> DataFrame:
    """Drop the documents that ``evaluate_quality`` rejects, preserving all input columns."""
    rejected_df = materialize(
        _compute_quality_flags(docs, params).filter("NOT kept").select("key")
    )
    return documents.exclude_by_key(docs, rejected_df, *_GROUP_COLUMNS)
