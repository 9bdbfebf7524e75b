"""Tests for language identification on synthetic languages and held-out documents."""

from collections import Counter

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text
from wearwatch.llm import queries
from wearwatch.llm.language import LanguageIdentifier, LanguageParams

TRAINING_ROWS = [
    (n, generate_text(n, 100, lang), lang)
    for lang, n_docs in (("xb", 60), ("xa", 40))
    for n in range(n_docs)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        make_documents_df(
            spark, TRAINING_ROWS + EDGE_CASE_ROWS + [(0, "123 ...", "digits")]
        )
    )


def test_classifies_full_text_and_rejects_low_margins(spark, identifier):
    expected_by_text = {
        generate_text("new", 30): ("xa", "xa"),
        generate_text("new", 30, "xb").upper().replace(" ", "!!! "): ("xb", "xb"),
        f"{generate_text('start', 2000, 'xb')} {generate_text('rest', 30_000)}": (
            "xa",
            "xa",
        ),
        "Ελληνικό κείμενο που καμία γλώσσα δεν ξέρει": ("xb", "und"),
        "12 345 !?": ("und", "und"),
    }
    actual = sorted(
        identifier.identify(
            make_documents_df(spark, list(enumerate(expected_by_text)))
        ).collect()
    )
    assert list(identifier.dictionaries) == ["xb", "xa"]
    assert [(row.nearest, row.lang) for row in actual] == list(
        expected_by_text.values()
    )


def test_dictionaries_are_bounded_and_ignore_ids_order_and_duplicates(spark):
    params = LanguageParams(passages=10, passage_bytes=100)
    modified_rows = [
        (7, text, lang)
        for _, text, lang in TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 200
    ]
    first, second = (
        LanguageIdentifier.fit(make_documents_df(spark, rows), params)
        for rows in (TRAINING_ROWS, modified_rows)
    )
    assert first == second and all(
        900 < len(content) <= 1010 for content in first.dictionaries.values()
    )


def test_handles_edge_case_rows_and_too_few_languages(identifier, odd_docs, no_docs):
    expected = Counter(
        (row[0], "xa" if (row[1] or "").strip() else "und") for row in EDGE_CASE_ROWS
    )
    single_language_predictions = LanguageIdentifier.fit(odd_docs).identify(odd_docs)
    assert (
        Counter(single_language_predictions.select("doc_id", "nearest").collect())
        == expected
    )
    assert {
        row[1:] for row in LanguageIdentifier.fit(no_docs).identify(odd_docs).collect()
    } == {("und", 0.0, "und")}
    assert all(0 <= row.margin < 1 for row in identifier.identify(odd_docs).collect())
    assert identifier.identify(no_docs).collect() == []


def test_identifies_language_of_held_out_documents(spark, medium_data, corpus):
    predictions = (
        queries.language_predictions(spark, medium_data)
        .toPandas()
        .join(corpus, on="doc_id")
    )
    assert (
        len(predictions) == len(corpus)
        and predictions["score"].between(0, 1).all()
        and predictions["rejected"].mean() < 0.02
    )
    assert predictions.query("held_out").eval("lang_pred == lang").mean() >= 0.98
