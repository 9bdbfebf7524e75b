"""Tests for passage deduplication, using injected duplicates and a brute-force search over all 50-word windows."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from wearwatch.llm import queries, substrings
from wearwatch.llm.substrings import (
    ChunkingParams,
    deduplicate_passages,
    drop_repeated_passages,
)


def split_into_chunks(text):
    data = np.frombuffer(text.encode(), np.uint8)
    boundaries = substrings.find_chunk_boundaries(
        data, np.array([0, len(data)]), ChunkingParams()
    )
    return [chunk.tobytes() for chunk in np.split(data, boundaries[1:-1])]


@given(st.binary(max_size=80))
def test_vectorized_gear_hash_matches_rolling_hash(data):
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(substrings.gear_hashes(np.uint8([byte]))[0]))
            % 2**16
        )
    assert (
        substrings.gear_hashes(np.frombuffer(data, np.uint8)).tolist()
        == rolling_hashes[1:]
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]} something new {text[5000:]}")
    assert b"".join(before) == text.encode() and 30 < len(text) / len(before) < 60
    assert len(set(before) - set(after)) <= 3
    assert max(map(len, split_into_chunks("a" * 5000))) == ChunkingParams().max_bytes


def test_removes_long_duplicate_passages_and_keeps_short_ones(spark):
    rows, expected = [], {}
    for n in range(120):
        passage = generate_text(f"passage {n}", 51 if n % 2 else 46, "xb")
        for copy in range(3):
            doc_id = 1000 * copy + n
            prefix = generate_text(f"a{doc_id}", n % 7 * 9)
            suffix = generate_text(f"b{doc_id}", n % 5 * 11)
            wrapped = passage.replace(". ", ".\n") if copy == 2 else passage
            rows.append((doc_id, f"{prefix} {wrapped} {suffix}".strip()))
            expected[doc_id] = (
                f"{prefix} {suffix}".split() if copy and n % 2 else rows[-1][1].split()
            )
    actual = sorted(deduplicate_passages(make_documents_df(spark, rows)).collect())
    assert {row.doc_id: row.text.split() for row in actual} == expected
    assert actual == sorted(
        deduplicate_passages(make_documents_df(spark, rows[::-1], 1)).collect()
    )
    for row in actual:
        original_text = dict(rows)[row.doc_id]
        assert row.removed_chars == len(original_text) - len(row.text)
        assert all(
            original_text[:start] + original_text[end:] == row.text
            for start, end in row.removed_spans
        )


def test_corpus_removed_spans_agree_with_brute_force_search(spark, medium_data, corpus):
    removed_spans = {
        row.doc_id: row.removed_spans
        for row in queries.deduplicated_texts(spark, medium_data).collect()
    }
    first_doc_by_hash = {}
    n_duplicated = 0
    n_missed = 0
    for doc_id, text in corpus["text"].items():
        words, starts = text.split(), [
            word.start() for word in re.finditer(r"\S+", text)
        ]
        seen_before, is_duplicate = np.zeros((2, len(words)), bool)
        for i in range(len(words) - 4):
            short_hash, long_hash = (
                hash(tuple(words[i : i + size])) for size in (5, 50)
            )
            seen_before[i : i + 5] |= short_hash in first_doc_by_hash
            is_duplicate[i : i + 50] |= (
                i + 50 <= len(words)
                and first_doc_by_hash.setdefault(long_hash, doc_id) != doc_id
            )
            first_doc_by_hash.setdefault(short_hash, doc_id)
        is_removed = np.array(
            [any(a <= start < b for a, b in removed_spans[doc_id]) for start in starts],
            bool,
        )
        assert seen_before[is_removed].all() and all(
            len(text[a:b].split()) >= 48 for a, b in removed_spans[doc_id]
        )
        n_duplicated += is_duplicate.sum()
        n_missed += (is_duplicate & ~is_removed).sum()
    assert n_missed < 0.005 * n_duplicated


def assert_dedup_matches_reference(spark, texts):
    seen_windows, expected = set(), []
    for words in map(str.split, texts):
        removed_indices = set()
        for i in range(len(words) - 49):
            if (window := tuple(words[i : i + 50])) in seen_windows:
                removed_indices.update(range(i, i + 50))
            seen_windows.add(window)
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    actual = sorted(
        deduplicate_passages(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert expected != [text.split() for text in texts]
    assert (
        sum(
            row.text.split() != words
            for row, words in zip(actual, expected, strict=True)
        )
        == 0
    )


def test_removes_duplicate_passage_with_earlier_partial_match(spark):
    texts = []
    for n in range(120):
        words = generate_text(f"passage {n}", 55).split()
        texts.append(
            " ".join(
                [
                    generate_text(f"before {n}", 9),
                    *(words[8:33] if n % 2 else words[4:51]),
                    "end",
                ]
            )
        )
        texts += [
            " ".join(
                [generate_text(f"{copy}{n}", 9), *words, generate_text(f"{n}{copy}", 9)]
            )
            for copy in "ab"
        ]
    assert_dedup_matches_reference(spark, texts)


def test_removes_duplicate_passage_regardless_of_chunk_boundaries(spark):
    passages = [
        " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyzé", k=50))
        for seed in range(300)
    ]
    max_inner_chunk_lengths = [
        max(map(len, split_into_chunks(passage)[1:-1]), default=0)
        for passage in passages
    ]
    assert 0 in max_inner_chunk_lengths and any(
        0 < length < 32 for length in max_inner_chunk_lengths
    )
    passages += [
        " ".join([word] * 70) for word in generate_text("stammer", 20, "xb").split()
    ]
    texts = [
        f"{generate_text(f'{copy} {n}', (n + copy) % 9)} {passage} {generate_text(f'{n}, {copy}', (n + copy) % 4)}".strip()
        for n, passage in enumerate(passages)
        for copy in range(2)
    ]
    assert_dedup_matches_reference(spark, texts)


def test_keeps_first_occurrence_within_document(spark):
    passage = generate_text("echo", 70)
    (row,) = deduplicate_passages(
        make_documents_df(spark, [(1, " ".join([passage] * 40))])
    ).collect()
    assert row.text.split() == passage.split()


def test_frequent_chunk_adds_one_row_per_batch_to_window_partition(spark):
    chunks = substrings.chunk_documents(
        make_documents_df(
            spark, [(doc_id, generate_text("common", 100)) for doc_id in range(600)], 3
        )
    )
    assert (
        chunks.filter("NOT seen")
        .groupBy("digest")
        .count()
        .agg({"count": "max"})
        .first()[0]
        == 3
    )


def test_edge_case_rows_are_unchanged(odd_docs, no_docs):
    actual = (
        deduplicate_passages(odd_docs)
        .select("doc_id", "text", "removed_chars")
        .collect()
    )
    assert Counter(actual) == Counter(
        (doc_id, text, 0) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (
        deduplicate_passages(no_docs).collect()
        == drop_repeated_passages(no_docs).collect()
        == []
    )


def test_preserves_columns_and_drops_emptied_documents(spark, odd_docs):
    extra_rows = [
        (30, generate_text("no id", 60)),
        (2**62 + 1, LONG_TEXT),
        *[(31, f"Über {generate_text('twice', 80)} ß", "xb", None)] * 2,
    ]
    docs = odd_docs.unionByName(
        make_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    deduped_docs = drop_repeated_passages(docs)
    assert deduped_docs.dtypes == docs.dtypes
    changes = Counter(row[:6] for row in deduped_docs.collect())
    changes.subtract(row[:6] for row in odd_docs.collect())
    assert +changes == {(31, "Über ß", "xb", None, 6, None): 2} and not -changes
