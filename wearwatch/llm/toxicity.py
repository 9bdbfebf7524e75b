"""Detect toxic passages as maximal-scoring segments of word log-odds.

Each word is scored by its log-odds in toxic versus clean text, smoothed with a Dirichlet prior. A linear scan finds
all maximal-scoring segments. An extreme-value distribution fitted to clean texts estimates how many would score as high
by chance in a text of that length. The surprisals of significant segments are summed and calibrated to a probability.
As a result, a toxic paragraph is not diluted by a long text, and a few isolated words do not make a long text toxic.
Every occurrence of a word counts. Clean texts also repeat words, so the fitted distribution accounts for burstiness.

In inflected languages most forms of an insult are too rare to learn individually, so rare words are pooled by stem.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import documents
from wearwatch.llm.batches import Words, map_texts
from wearwatch.llm.segments import ExtremeValueDistribution, find_maximal_segments
from wearwatch.session import run_concurrently
from wearwatch.sources.storage import materialize, scratch_scope

_SCAN_SCHEMA = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"
# Suffix that marks a lexicon entry as a stem. It never occurs in a word.
_STEM_MARK = "*"
# Prior intercept and slope of the calibration, used as is when there is no training data.
_PRIOR_CALIBRATION = (-3.0, 2.0)
_PRIOR_WEIGHT = 0.25
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class ToxicityParams:
    """Training uses a sample of at most ``max_examples`` labelled ids, split into ``folds`` for calibration.

    The Dirichlet prior adds ``prior_count`` pseudocounts per word, split between the classes in proportion to their
    sizes. A word gets its own score if that is at least ``min_log_odds`` and its likelihood-ratio statistic reaches
    ``min_evidence`` (p < 0.001). The remaining words are pooled by prefix for each of ``stem_lengths``, and these
    stems are scored in the same way, with a Bonferroni correction for the number of lengths. The lexicon keeps the
    top ``max_words`` words and stems; all other words share a background score. A segment is significant if the
    expected number of segments scoring at least as high by chance (its E-value) is below ``significance``.
    """

    max_examples: int = 200_000
    folds: int = 4
    prior_count: float = 1.0
    min_log_odds: float = 1.5
    min_evidence: float = 10.83
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    max_words: int = 50_000
    significance: float = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Positive ``log_odds`` for selected ``words`` and stems, and a negative ``background`` score for all others."""

    words: pa.Array
    log_odds: np.ndarray
    background: float

    def scan(self, texts: DataFrame, params: ToxicityParams) -> DataFrame:
        """Replace ``text`` with ``n_words`` and all its maximal ``segments``, with spans as character offsets."""
        broadcast = texts.sparkSession.sparkContext.broadcast(
            (self.words, self.log_odds)
        )
        background = self.background
        return map_texts(
            texts,
            lambda batch: _scan_segments(batch, *broadcast.value, background, params),
            _SCAN_SCHEMA,
        )


def _lookup_lexicon_indices(
    words: pa.Array, terms: pa.Array, stem_lengths: tuple[int, ...]
) -> np.ndarray:
    """Return each word's index in ``terms``, falling back to its longest matching stem, or -1 if nothing matches."""
    stems = (
        pc.utf8_slice_codeunits(words, 0, length)
        for length in sorted(stem_lengths, reverse=True)
    )
    forms = [
        words,
        *(pc.binary_join_element_wise(stem, _STEM_MARK, "") for stem in stems),
    ]
    return (
        pc.coalesce(*(pc.index_in(form, value_set=terms) for form in forms))
        .fill_null(-1)
        .to_numpy()
    )


def _scan_segments(
    texts: pa.Array,
    terms: pa.Array,
    log_odds: np.ndarray,
    background: float,
    params: ToxicityParams,
) -> list:
    words = Words.of(texts)
    encoded = words.values.dictionary_encode()
    term_indices = _lookup_lexicon_indices(
        encoded.dictionary, terms, params.stem_lengths
    )[encoded.indices.to_numpy()]
    hits = np.flatnonzero(term_indices >= 0)
    segments = []
    for start, end in pairwise(np.searchsorted(hits, words.offsets).tolist()):
        positions, scores_before, scores_after, log_odds_sum = (
            hits[start:end].tolist(),
            [],
            [],
            0.0,
        )
        for hit_index, position in enumerate(positions):
            scores_before.append(
                log_odds_sum + (position - positions[0] - hit_index) * background
            )
            scores_after.append(scores_before[-1] + log_odds[term_indices[position]])
            log_odds_sum += log_odds[term_indices[position]]
        maximal_segments = find_maximal_segments(scores_before, scores_after)
        segments.append(
            [
                (
                    words.starts[positions[s.first]],
                    words.ends[positions[s.last]],
                    s.high - s.low,
                )
                for s in maximal_segments
            ]
        )
    return [np.diff(words.offsets), segments]


def _count_document_frequencies(examples: DataFrame, folds: int) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each word, per fold."""
    tokenized = map_texts(
        examples, lambda texts: [Words.of(texts).per_text()], "words array<string>"
    )
    count_exprs = (
        F.array(
            *(
                F.count_if(F.expr(f"label = {label} AND fold = {fold}"))
                for fold in range(folds)
            )
        ).alias(name)
        for name, label in (("toxic", 1), ("clean", 0))
    )
    return (
        tokenized.selectExpr("label", "fold", "explode(array_distinct(words)) AS word")
        .groupBy("word")
        .agg(*count_exprs)
    )


def _drop_redundant_stems(entries: pa.Table) -> pa.Table:
    """Drop stems that have a shorter stem as a prefix, so that no word is counted twice."""
    terms = entries["word"].to_pylist()
    stems = {term[:-1] for term in terms if term.endswith(_STEM_MARK)}
    redundant = {
        stem + _STEM_MARK
        for stem in stems
        if any(stem[:length] in stems for length in range(len(stem)))
    }
    return entries.filter(
        pa.array([term not in redundant for term in terms], pa.bool_())
    )


def _build_lexicon(
    counts: DataFrame, folds: list[int], params: ToxicityParams
) -> Lexicon:
    """Build a lexicon from the document frequencies of the given folds."""
    word_counts = counts.select(
        "word",
        *(
            sum(F.col(name)[f] for f in folds).alias(name)
            for name in ("toxic", "clean")
        ),
    )
    n_toxic, n_clean = (
        1 + (total or 0)
        for total in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    prior_rate = params.prior_count / (n_toxic + n_clean)
    log_likelihood_terms = (
        F.when(
            observed > 0,
            observed * F.log(observed / ((toxic + clean) * expected_fraction)),
        ).otherwise(0)
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    log_odds = F.log((toxic / n_toxic + prior_rate) / (clean / n_clean + prior_rate))
    evidence = 2 * sum(log_likelihood_terms)

    def is_significant(n_tests: int) -> Column:
        return (log_odds >= params.min_log_odds) & (
            evidence >= params.min_evidence + 2 * math.log(max(1, n_tests))
        )

    stems = F.array(
        *(
            F.concat(F.substring("word", 1, length), F.lit(_STEM_MARK))
            for length in params.stem_lengths
        )
    )
    stemmed = word_counts.filter(~is_significant(1)).withColumn(
        "word", F.explode(F.array_distinct(stems.cast("array<string>")))
    )
    stem_counts = stemmed.groupBy("word").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    significant = word_counts.filter(is_significant(1)).union(
        stem_counts.filter(is_significant(len(params.stem_lengths)))
    )
    scored = significant.withColumns({"log_odds": log_odds, "evidence": evidence})
    top_terms = (
        scored.orderBy(F.desc("evidence"), "word").limit(params.max_words).toArrow()
    )
    disjoint_terms = _drop_redundant_stems(top_terms)
    background_toxic = 1 - np.sum(disjoint_terms["toxic"]) / n_toxic
    background_clean = 1 - np.sum(disjoint_terms["clean"]) / n_clean
    return Lexicon(
        top_terms["word"].combine_chunks(),
        top_terms["log_odds"].to_numpy(),
        math.log(background_toxic / background_clean),
    )


def _with_evidence(
    scanned: DataFrame, distribution: ExtremeValueDistribution, significance: float
) -> DataFrame:
    """Add the significant ``passages`` and their ``evidence``, defined as log(1 + total surprisal)."""

    def surprisal(segment):
        return math.log(significance) - distribution.log_expected(
            segment.log_odds, F.col("n_words")
        )

    passages = F.filter("segments", lambda segment: surprisal(segment) > 0)
    total = F.aggregate(
        "passages", F.lit(0.0), lambda acc, segment: acc + surprisal(segment)
    )
    return scanned.withColumn("passages", passages).withColumn(
        "evidence", F.log1p(total)
    )


def _calibrate(evidence_df: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the label on the binned evidence and return its intercept and slope."""
    histogram = evidence_df.groupBy(F.round("evidence", 2), "label").count()
    evidence, label, count = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    design = np.stack([np.ones_like(evidence), evidence], axis=1)
    prior = np.array(_PRIOR_CALIBRATION)
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probability = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (count * (probability - label)) + _PRIOR_WEIGHT * (
            weights - prior
        )
        hessian = (
            design.T * (count * probability * (1 - probability))
        ) @ design + _PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.abs(step).max())
    return float(weights[0]), max(0.0, float(weights[1]))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its segment score distribution on clean text, and a logistic ``calibration`` of the evidence."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    calibration: tuple[float, float]
    params: ToxicityParams = ToxicityParams()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: ToxicityParams = ToxicityParams(),
    ) -> ToxicityModel:
        """Fit on ``labels`` (see ``documents.sample_labelled_texts``). If a class is missing, all texts score the same.

        The distribution and the calibration are fitted on out-of-fold scores, since a lexicon
        gives optimistically biased scores on its own training texts.
        """
        folds = list(range(params.folds))
        with scratch_scope():
            labelled = documents.sample_labelled_texts(
                docs, labels, params.max_examples
            )
            examples = materialize(
                labelled.withColumn(
                    "fold", F.pmod(F.xxhash64("text"), F.lit(params.folds))
                )
            )
            counts = materialize(_count_document_frequencies(examples, params.folds))
            subsets = [
                folds,
                *([other for other in folds if other != fold] for fold in folds),
            ]
            lexicon, *out_of_fold_lexicons = run_concurrently(
                docs.sparkSession,
                [partial(_build_lexicon, counts, s, params) for s in subsets],
            )
            out_of_fold_scans = (
                out_of_fold_lexicons[fold].scan(
                    examples.filter(F.col("fold") == fold), params
                )
                for fold in folds
            )
            scanned = materialize(reduce(DataFrame.union, out_of_fold_scans))
            clean = scanned.filter("label = 0")
            moments = clean.selectExpr("explode(segments.log_odds) AS s").selectExpr(
                "count(s)", "avg(s)", "var_pop(s)"
            )
            clean_stats = (*clean.agg(F.sum("n_words")).first(), *moments.first())
            median_word_score = (
                float(np.median(lexicon.log_odds)) if len(lexicon.words) else 0.0
            )
            distribution = ExtremeValueDistribution.fit(
                *(round(stat or 0, 9) for stat in clean_stats), median_word_score
            )
            return cls(
                lexicon,
                distribution,
                _calibrate(_with_evidence(scanned, distribution, params.significance)),
                params,
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, toxicity probability (``score``) and significant ``passages``.

        A null or empty text gets no passages and the lowest score. Ties between a longer segment and shorter
        ones resolve to the shorter ones. Ids are passed through, even if null or duplicated. Other columns are ignored,
        and an empty input returns no rows.
        """
        scanned = self.lexicon.scan(
            documents.select_texts(docs, documents.doc_id()), self.params
        )
        intercept, slope = self.calibration
        score = 1 / (1 + F.exp(-intercept - slope * F.col("evidence")))
        return _with_evidence(scanned, self.law, self.params.significance).select(
            "doc_id", score.alias("score"), "passages"
        )
