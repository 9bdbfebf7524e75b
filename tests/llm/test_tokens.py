"""Tests for tokenization, packing and token files, using full-text tokenization as the reference."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, models

from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text
from wearwatch.llm import packing, queries, token_files, tokenizing
from wearwatch.llm.packing import BestFitPacker, PackingParams
from wearwatch.llm.tokenizing import CachingEncoder, resolve_tokenizer_path

WORDS, BYTES = (
    resolve_tokenizer_path(name)
    for name in (queries.PACKING_TOKENIZER, queries.TOKEN_FILE_TOKENIZER)
)
EDGE_CASE_FRAGMENTS = [
    *"abZ  \n\n\t\r.,!?'s1éİΣ漢😀",
    "́",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'ll",
    "<|endoftext|>",
]


@cache
def load_tokenizer(path):
    return Tokenizer.from_file(path)


@cache
def encoder(path):
    return CachingEncoder(Path(path).read_text())


def reference_token_ids(text, path):
    return (*load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 0)


def encode_texts(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts), 0)
    return [tuple(part) for part in np.split(ids, offsets[1:-1])]


def unpack_token_ids(token_ids):
    return tuple(np.frombuffer(token_ids, "<u4").tolist())


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [WORDS, BYTES], ids=["words", "bytes"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    )
)
@example(["a\n\n", "b"])
@example(["a", ".", "\n", "b"])
def test_per_word_encoding_matches_reference(path, texts):
    assert encoder(path).by_word
    assert encode_texts(encoder(path), texts) == [
        reference_token_ids(text, path) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    for seed in (1, 2, 1, 3):
        assert encode_texts(encoder(BYTES), [generate_text(seed, 300)]) == [
            reference_token_ids(generate_text(seed, 300), BYTES)
        ]


def test_cross_word_merges_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer(
        models.BPE({"end": 0, "f": 1, " ": 2, "t": 3, "f ": 4}, [("f", " ")])
    )
    text_encoder = CachingEncoder(tokenizer.to_str())
    assert not text_encoder.by_word and encode_texts(text_encoder, ["f t", ""]) == [
        (4, 3, 0),
        (0,),
    ]


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_best_fit_selects_tightest_bin_and_closes_fullest(lengths, max_open_bins):
    packer, free_spaces = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        tightest = min((space for space in free_spaces if space >= length), default=20)
        assert packer.place(length)[1] == 20 - tightest
        free_spaces = (
            Counter(free_spaces) - Counter([tightest]) + Counter([tightest - length])
        )
        free_spaces = sorted(space for space in free_spaces.elements() if space)[
            -max_open_bins:
        ]
        assert packer.n_open == len(free_spaces)


def assert_contiguous_packing(pieces, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_corpus_packing_is_lossless_and_near_optimal(spark, medium_data, corpus):
    pieces = queries.packed_pieces(spark, medium_data).collect()
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
        )
        for doc_id, ids in corpus["text"]
        .map(lambda text: reference_token_ids(text, WORDS))
        .items()
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == expected
    assert assert_contiguous_packing(pieces, 2048) <= 1.005 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_layout_query_packs_pieces_with_token_ids(spark, medium_data, monkeypatch):
    place_pieces = packing.place_pieces
    input_columns = []

    def place_pieces_spy(pieces_df, *args):
        input_columns.extend(pieces_df.columns)
        return place_pieces(pieces_df, *args)

    monkeypatch.setattr(packing, "place_pieces", place_pieces_spy)
    layout_df = queries.packed_pieces(spark, medium_data)
    assert layout_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert "token_ids" in input_columns


def test_edge_case_rows_are_packed_exactly_once(odd_docs, no_docs):
    pieces = packing.pack(odd_docs, WORDS).collect()
    tokenized_docs = [
        (row[0], reference_token_ids(row[1], WORDS)) for row in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    ]
    assert Counter(
        (piece.doc_id, piece.start, unpack_token_ids(piece.token_ids))
        for piece in pieces
    ) == Counter(expected)
    assert_contiguous_packing(pieces, 2048)
    assert packing.pack(no_docs, WORDS).collect() == []


def test_parallel_packing_is_independent_of_input_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id % 150, doc_id % 30)) for doc_id in range(200)]
    params = PackingParams(capacity=32, open_bins=4, waves_per_packer=5)
    packed_df = packing.pack(make_documents_df(spark, rows), WORDS, params)
    pieces = sorted(packed_df.collect())
    assert pieces == sorted(
        packing.pack(make_documents_df(spark, rows[::-1], 2), WORDS, params).collect()
    )
    sequences = {row.sequence_id: row for row in packing.sequences(packed_df).collect()}
    assert assert_contiguous_packing(pieces, 32) == len(sequences)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert unpack_token_ids(sequence.token_ids)[piece.offset :][
            : piece.length
        ] == unpack_token_ids(piece.token_ids)
        assert 4 * sum(sequence.lengths) == len(sequence.token_ids)


def test_corpus_round_trips_through_token_files(spark, medium_data, corpus):
    ids = corpus["text"].map(lambda text: reference_token_ids(text, BYTES))
    sizes = ids.map(len)
    expected = list(zip(corpus.index, sizes.cumsum() - sizes, sizes, ids.map(checksum)))
    assert sorted(queries.token_file_index(spark, medium_data).collect()) == expected


def test_edge_case_rows_round_trip_with_multiple_shards_and_task_retries(
    spark, odd_docs, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    encode = CachingEncoder.encode

    def fail_first_attempt(*args):
        if TaskContext.get().attemptNumber() == 0 == TaskContext.get().partitionId():
            raise InterruptedError("stopped by the test")
        return encode(*args)

    monkeypatch.setattr(CachingEncoder, "encode", fail_first_attempt)
    shards_df = token_files.write_token_files(
        session.createDataFrame(odd_docs.toArrow()), tmp_path.as_uri(), BYTES
    )
    stored = (
        token_files.read_token_files(session, str(tmp_path)).orderBy("start").collect()
    )
    expected = Counter(
        (row[0], reference_token_ids(row[1], BYTES)) for row in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, unpack_token_ids(row.token_ids)) for row in stored)
        == expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**62,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored[:-1]]
    ).tolist()

    shard_names = [shard.name for shard in sorted(shards_df.collect())]
    assert 1 < len(shard_names) == len(list(tmp_path.glob("*.tokens"))) - 1
    memmap_ids = np.concatenate(
        [np.memmap(tmp_path / f"{name}.tokens", "<u2", "r") for name in shard_names]
    )
    assert memmap_ids.tolist() == [
        token for row in stored for token in unpack_token_ids(row.token_ids)
    ]


def test_large_ids_use_32_bits_and_empty_input_writes_no_shards(
    spark, no_docs, tmp_path
):
    token_files.write_token_files(
        make_documents_df(spark, [(1, "a")]), f"{tmp_path}/wide", BYTES, end_id=70_000
    )
    assert unpack_token_ids(
        token_files.read_token_files(spark, f"{tmp_path}/wide").first().token_ids
    ) == (64, 70_000)
    assert (
        token_files.write_token_files(no_docs, f"{tmp_path}/none", BYTES).collect()
        == []
    )
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []
