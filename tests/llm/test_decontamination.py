"""Tests for decontamination, using a reference alignment implementation and injected benchmark items."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_every_nth_word,
    generate_text,
)
from wearwatch.llm import queries
from wearwatch.llm.alignment import smith_waterman
from wearwatch.llm.batches import Words
from wearwatch.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)

BENCHMARK_ITEM = generate_text("item", 40)
# Contains only the most frequent words in the test corpus.
COMMON_WORDS_ITEM = "to be or not to be that is to be or not that is it"


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, COMMON_WORDS_ITEM),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, LONG_TEXT[-400:]),
    ]
    return spark.createDataFrame(rows, "item_id bigint, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS key"
    )


def reference_alignment_score(query, target):
    scores = np.zeros((len(query) + 1, len(target) + 1), int)
    for i, j in np.ndindex(len(query), len(target)):
        diagonal_score = scores[i, j] + (2 if query[i] == target[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_full_matrix_reference(query, target):
    score, start, end = smith_waterman(np.array(query), np.array(target))
    assert (
        score
        == reference_alignment_score(query, target)
        == reference_alignment_score(query, target[start:end])
    )


@given(st.lists(st.text("aB1 İé,\n—漢😀"), min_size=1))
def test_word_offsets_refer_to_original_texts(texts):
    words = Words.of(pa.array(["sliced away", *texts])[1:])
    expected = [
        (n, *word.span())
        for n, text in enumerate(texts)
        for word in re.finditer("漢|[aB1İé]+", text)
    ]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    assert list(zip(text_indices, words.starts, words.ends)) == expected
    assert words.values.to_pylist() == [
        texts[n][start:end].replace("İ", "i").lower() for n, start, end in expected
    ]


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "B", "é", " ", "—", "漢", "abcdefgh", "12345678"])
        ).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    values = words.values.to_pylist()
    hashes = words.hashes().tolist()
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


def test_flags_edited_copies_but_not_coincidental_overlaps(spark, benchmark):
    words = BENCHMARK_ITEM.split()
    similarity_by_passage = {
        BENCHMARK_ITEM: 1.0,
        BENCHMARK_ITEM.upper().replace(" ", ",\n"): 1.0,
        replace_every_nth_word(BENCHMARK_ITEM, 4): 51 / 80,
        replace_every_nth_word(BENCHMARK_ITEM, 3): 41 / 80,
        " ".join([*words[:10], "and", "so", *words[10:25], *words[28:]]): 69 / 80,
        " ".join(words[20:] + words[:20]): 0.5,
        " ".join(words[5:18]): 26 / 80,
        " ".join(words[5:13]): 0.0,
        " ".join(words[::-1]): 0.0,
        COMMON_WORDS_ITEM: 1.0,
        " ".join(sorted(COMMON_WORDS_ITEM.split() * 500)): 0.0,
    }
    rows = [
        (n, f"{generate_text(n, 15_000, 'xb')} {passage} {generate_text(-n, 50, 'xb')}")
        for n, passage in enumerate(similarity_by_passage)
    ]
    actual = sorted(
        flag_contamination(make_documents_df(spark, rows), benchmark).collect()
    )
    assert [(row.contaminated, row.similarity) for row in actual] == [
        (value > 0, value) for value in similarity_by_passage.values()
    ]
    (leak,) = actual[0].leaks
    assert (leak.item_id, rows[0][1][leak.start : leak.end]) == (1, BENCHMARK_ITEM)


def test_detects_item_present_in_every_document(spark, benchmark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 5)} {BENCHMARK_ITEM}")
        for doc_id in range(1500)
    ]
    assert drop_contaminated(make_documents_df(spark, rows), benchmark).count() == 0


def test_reports_shared_prompt_for_every_item(spark):
    prompt = generate_text("prompt", 20)
    items = [(n, f"{prompt} {generate_text(n, 25 - (n == 70))}") for n in range(300)]
    items += [(1000 + n, items[5][1].upper() + "!" * n) for n in range(100)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [
        f"{generate_text('a', 30, 'xb')} {prompt}",
        items[5][1],
        replace_every_nth_word(items[200][1], 5),
        generate_text("b", 5000, "xb"),
    ]
    actual = flag_contamination(
        make_documents_df(spark, list(enumerate(texts))), benchmark
    ).collect()
    all_ids = [item_id for item_id, _ in items]
    assert [sorted(leak.item_id for leak in row.leaks) for row in sorted(actual)] == [
        all_ids,
        all_ids,
        all_ids,
        [],
    ]
    assert sorted(
        leak.item_id for leak in sorted(actual)[1].leaks if leak.similarity == 1
    ) == [5, *range(1000, 1100)]


def test_detects_edited_copy_with_only_common_seeds(spark):
    phrase = generate_text("phrase", 7)
    items = [
        (0, phrase),
        *((n, f"{phrase} {generate_text(n, 20)}") for n in range(1, 50)),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    # Replace enough words after the shared phrase that no seed n-gram unique to this item remains.
    words = items[9][1].split()
    words[7:25:2] = ["changed"] * 9
    (row,) = flag_contamination(
        make_documents_df(spark, [(1, " ".join(words))]), benchmark
    ).collect()
    assert [(leak.item_id, leak.score) for leak in row.leaks] == [(9, 27)]


def test_detects_item_with_only_shared_passages(spark):
    items = [
        (
            10 * a + b,
            f"{generate_text(a, 9)} {generate_text('link', 9)} {generate_text(b, 9, 'xb')}",
        )
        for a, b in np.ndindex(4, 4)
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    leaks = find_leaks(make_documents_df(spark, items), benchmark)
    exact_matches = (
        leaks.filter("similarity = 1").select("key.doc_id", "item_id").collect()
    )
    assert sorted(exact_matches) == [(item_id, item_id) for item_id, _ in items]


def test_corpus_flags_match_ngram_overlap_reference(spark, medium_data, corpus):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{medium_data}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in corpus["text"].items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, medium_data)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs, benchmark):
    actual = (
        flag_contamination(odd_docs, benchmark)
        .selectExpr("doc_id", "string(leaks.item_id)")
        .collect()
    )
    assert Counter(actual) == Counter(
        (row[0], "[null]" if row[1] == LONG_TEXT else "[]") for row in EDGE_CASE_ROWS
    )
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert (
        clean_docs.dtypes == odd_docs.dtypes
        and clean_docs.count() == len(EDGE_CASE_ROWS) - 1
    )
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert flag_contamination(no_docs, benchmark).collect() == []
