"""Tests for SimHash near-duplicate grouping, using an all-pairs fingerprint comparison as a reference."""

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text
from wearwatch.llm import queries, simhash
from wearwatch.llm.components import connected_components
from wearwatch.llm.simhash import SimHashParams


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def reference_components(nodes, has_edge):
    groups = []
    for node in nodes:
        adjacent_groups = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            frozenset([node]).union(*adjacent_groups)
        ]
    return set(groups)


def close(a, b, distance=4):
    return ((a ^ b) % 2**64).bit_count() <= distance


def reference_near_duplicates(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    min_id_by_fingerprint = {}
    for group in reference_components({value for _, value in fingerprints}, close):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_id_by_fingerprint |= dict.fromkeys(group, min(ids, default=None))
    return Counter(
        (doc_id, value, min_id_by_fingerprint[value]) for doc_id, value in fingerprints
    )


def collect_components(components):
    members = components.groupBy("component").agg({"node": "collect_list"}).collect()
    return {frozenset(nodes) for _, nodes in members}


def test_corpus_groups_match_all_pairs_reference(spark, medium_data, corpus):
    rows = queries.near_duplicate_groups(spark, medium_data).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert actual == reference_near_duplicates(corpus["text"].items())


def test_groups_edge_case_rows_by_text(odd_docs, no_docs):
    actual = simhash.find_near_duplicates(odd_docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_near_duplicates(EDGE_CASE_ROWS)
    assert (
        simhash.find_near_duplicates(no_docs).collect()
        == simhash.drop_near_duplicates(no_docs).collect()
        == []
    )


@pytest.mark.parametrize(
    "params",
    [SimHashParams(), SimHashParams(list_size=16), SimHashParams(4, 6, 16)],
    ids=str,
)
def test_large_buckets_and_tiling_preserve_connectivity(spark, params):
    rng, fingerprints = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for n_bytes in rng.choices([3, 4, 4, 5, 6, 7], k=6):
            fingerprints.add(value)
            value ^= sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), n_bytes)
            )
    fingerprints |= {
        value ^ rng.getrandbits(24) << shift for shift in (0, 40) for _ in range(150)
    }
    signed = [value - 2**63 for value in fingerprints]
    edges = simhash.build_similarity_edges(
        spark.createDataFrame([(value,) for value in signed], "fingerprint bigint"),
        params,
    )
    expected = reference_components(
        signed, lambda a, b: close(a, b, params.max_distance)
    )
    assert collect_components(connected_components(edges)) == {
        group for group in expected if len(group) > 1
    }


@pytest.mark.parametrize("last_edges", [0, 20])
def test_connected_components_on_path_and_star_graphs(spark, last_edges):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1500)]
        + [(-1, -2), (-2, -1)]
    )
    actual = collect_components(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), last_edges
        )
    )
    assert actual == {
        frozenset(range(201)),
        frozenset(range(1000, 1500)),
        frozenset([-1, -2]),
    }


def test_keeps_exactly_one_row_per_duplicate_group(spark, odd_docs):
    text = generate_text("copied", 2000)
    duplicates = [
        (20, text),
        (19, text.upper(), "xb", "a"),
        (19, text.upper(), "xb", "b"),
        (None, text),
        (21, f"{text} x"),
    ]
    docs = odd_docs.unionByName(
        make_documents_df(spark, duplicates), allowMissingColumns=True
    )
    deduped_docs = simhash.drop_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_docs.collect()) == Counter(
        [1, 4, None, None, 5, 6, 6, -7, 2**62, 19]
    )


def test_rejects_max_distance_above_index_limit():
    with pytest.raises(ValueError, match="0 to 7"):
        SimHashParams(max_distance=8)
