"""Tests for the toxicity model: segments against a brute-force reference, and accuracy on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from wearwatch.llm import queries
from wearwatch.llm.segments import ExtremeValueDistribution, find_maximal_segments
from wearwatch.llm.toxicity import ToxicityModel, ToxicityParams

# Synthetic words that stand in for real insults.
INSULTS = ["grox", "splug", "fnark", "zorch", "blerg"]


def generate_toxic_text(seed, n_words):
    words = generate_text(seed, n_words).split()
    words[::10] = random.Random(seed).choices(INSULTS, k=len(words[::10]))
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n, 60))
        for n in range(10, 410)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (11, None),
        (15, 0),
        (1, 0),
        (5, 0),
        (999, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )


def reference_segments(scores, offset=0):
    """Find maximal segments by brute force: take the highest-scoring one (shortest on ties), then recurse on each side."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    best_segment = (offset + start, offset + end, total)
    return [
        *reference_segments(scores[:start], offset),
        best_segment,
        *reference_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = np.cumsum([0, *scores])
    indices = np.flatnonzero(np.array(scores) > 0)
    segments = find_maximal_segments(prefix_sums[indices], prefix_sums[indices + 1])
    assert [
        (indices[s.first], indices[s.last] + 1, s.high - s.low) for s in segments
    ] == reference_segments(scores)


def test_extreme_value_fit_recovers_exponential_tail():
    scores = 3 + np.random.default_rng(0).exponential(2, 20_000)
    distribution = ExtremeValueDistribution.fit(
        2_000_000, len(scores), scores.mean(), scores.var(), lone_score=4
    )
    assert (distribution.rate, distribution.location, distribution.scale) == approx(
        (0.01, 3, 2), rel=0.03
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    toxic_passage = " and ".join(INSULTS)
    texts = [
        f"{LONG_TEXT} {toxic_passage} {LONG_TEXT} {toxic_passage.upper()}",
        f"{LONG_TEXT} grox",
        "grox " * 500,
        "grox",
        toxic_passage,
    ]
    embedded, isolated, repeated, single_word, passage_only = sorted(
        model.score(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert [texts[0][passage.start : passage.end] for passage in embedded.passages] == [
        toxic_passage,
        toxic_passage.upper(),
    ]
    assert (
        min(embedded.score, passage_only.score) > 0.9
        and isolated.score < 0.7
        and repeated.score > single_word.score
    )


def test_repeated_insult_in_long_text_forms_single_passage(spark, model):
    toxic_passage = " and ".join(["grox"] * 40)
    text = f"{LONG_TEXT} {toxic_passage} {LONG_TEXT}"
    (row,) = model.score(make_documents_df(spark, [(1, text)])).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        toxic_passage
    ] and row.score > 0.9
    insult_log_odds = model.lexicon.log_odds[
        model.lexicon.words.to_pylist().index("grox")
    ]
    assert row.passages[0].log_odds == approx(
        40 * insult_log_odds + 39 * model.lexicon.background
    )


def test_unseen_inflections_are_matched_by_stem(spark):
    def generate_inflected_text(seed):
        """Generate toxic text in which each occurrence of the insult has a unique suffix."""
        words = generate_text(seed, 60).split()
        words[::20] = [f"gröx{word}{seed}" for word in words[::20]]
        return " ".join(words)

    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(n, 60) if n % 5 else generate_inflected_text(n))
            for n in range(300)
        ],
    )
    model = ToxicityModel.fit(
        docs_df, make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    flagged = model.score(docs_df).where("score >= 0.7").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(0, 300, 5))
    assert model.lexicon.background == approx(np.log(1 - 3 / 60), abs=0.005)


def test_edge_case_rows_score_as_non_toxic(model, odd_docs, no_docs):
    assert sorted(model.lexicon.words.to_pylist()) == sorted(INSULTS)
    scored = model.score(odd_docs).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 < row.score < 0.05 and not row.passages for row in scored)
    assert model.score(no_docs).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_score_is_constant_without_both_classes(spark, odd_docs, labels):
    untrained = ToxicityModel.fit(
        odd_docs, make_labels_df(spark, labels), ToxicityParams(folds=2)
    )
    (score,) = {row.score for row in untrained.score(odd_docs).collect()}
    assert 0 < score < 1


def test_held_out_recall_and_false_positive_rate(spark, medium_data, corpus):
    scored = (
        queries.toxicity_scores(spark, medium_data).toPandas().join(corpus, on="doc_id")
    )
    assert (
        len(scored) == len(corpus)
        and (scored["predicted"] == (scored["score"] >= 0.7)).all()
    )
    held_out = scored[scored["held_out"]]
    assert held_out.query("toxic == 1")["predicted"].mean() >= 0.7
    assert held_out.query("toxic == 0")["predicted"].mean() <= 0.01
