"""Tests for the license scan, using a naive phrase search as a reference and notices with known edits."""

import re
from collections import Counter

import pytest
from pytest import approx

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearwatch.llm import licenses, queries
from wearwatch.llm.license_templates import BASE_PHRASES, NOTICES, Template

NOTICE = generate_text("notice", 30).split()


def reference_base_matches(text):
    words = re.findall(licenses.WORD_PATTERN, (text or "").encode().lower().decode())
    phrases = [(phrase.text.split(), phrase.label) for phrase in BASE_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for ngram, label in phrases
        if words[i : i + len(ngram)] == ngram
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_base_phrase_detection_matches_naive_search(spark, corpus, tmp_path):
    edge_case_texts = [
        "cc by",
        "CC_BY cc-by cc cc by by",
        "cc",
        "ccby all rights\n\nRESERVED.",
        "cc by écc by",
    ]
    edge_case_texts.append("cc by " * 3000)
    rows = [
        *corpus["text"].items(),
        *EDGE_CASE_ROWS,
        *enumerate(edge_case_texts),
        (None, f"{LONG_TEXT} General Public License"),
    ]
    with_conflicting_columns(
        make_documents_df(spark, rows + rows[-4:-1])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.license_report(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in report) == Counter(
        (row[0], *reference_base_matches(row[1])) for row in rows + rows[-4:-1]
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report
    )
    assert all(row.score == bool(row.labels) for row in report)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in report}


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    variants = {
        "exact": (NOTICE, [(10, 40, 0)]),
        "insertions": (
            [*NOTICE[:8], "x", "y", *NOTICE[8:20], "z", *NOTICE[20:]],
            [(10, 43, 3)],
        ),
        "deletions": (NOTICE[:10] + NOTICE[12:20] + NOTICE[22:], [(10, 36, 4)]),
        "changed ends": (["x", *NOTICE[1:28], "y", NOTICE[29]], [(10, 40, 2)]),
        "twice in a row": (
            NOTICE + NOTICE[:15] + NOTICE[16:],
            [(10, 40, 0), (40, 69, 1)],
        ),
        "votes but too many edits": ([*NOTICE[:12], *"abcdefg", *NOTICE[19:]], []),
        "halves swapped": (NOTICE[15:] + NOTICE[:15], []),
    }
    rows = [
        (n, " ".join([generate_text(n, 10), *words, generate_text(-n, 10)]))
        for n, (words, _) in enumerate(variants.values())
    ]
    rows += [(100, " ".join(NOTICE[3:-2]))]
    scanned = licenses.scan_licenses(
        make_documents_df(spark, rows), [Template("own", " ".join(NOTICE), 0.8)]
    )
    actual = [
        [(m.first_word, m.end_word, m.similarity) for m in row.matches]
        for row in sorted(scanned.collect())
    ]
    expected = [spans for _, spans in variants.values()] + [[(0, 25, 5)]]
    assert actual == [
        [(start, end, approx(1 - edits / 30)) for start, end, edits in spans]
        for spans in expected
    ]


def test_detects_each_public_notice_with_one_word_missing(spark):
    rows = [
        (doc_id, re.sub(r"^(\S+ \S+ \S+) \S+", r"\1", notice.text))
        for doc_id, notice in enumerate(NOTICES)
    ]
    scanned = sorted(
        licenses.scan_licenses(make_documents_df(spark, rows), NOTICES).collect()
    )
    assert [row.labels for row in scanned] == [[notice.label] for notice in NOTICES]
    assert all(0.9 < row.score < 1 for row in scanned)


def test_plan_has_one_file_scan_and_no_python_udfs_or_cross_joins(
    spark, medium_data, monkeypatch, capsys
):
    monkeypatch.setattr(licenses, "materialize", lambda df: df.explain() or df)
    report = queries.license_report(spark, medium_data)
    assert capsys.readouterr().out.count("FileScan") == 1
    report.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_empty_input_and_rejects_invalid_templates(no_docs):
    assert licenses.scan_licenses(no_docs).collect() == []
    for templates in (
        [],
        [Template("blank", "...")],
        [Template("book", generate_text(1, 300))],
    ):
        with pytest.raises(ValueError, match="template"):
            licenses.scan_licenses(no_docs, templates)
