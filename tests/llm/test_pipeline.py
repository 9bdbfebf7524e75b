"""End-to-end pipeline tests on synthetic cases, and checks that held-out labels do not leak into training."""

import zlib

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearwatch.llm import queries
from wearwatch.session import run_concurrently
from wearwatch.sources.tables import read_table

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


def write_tables(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, n - 50)) for n in range(100, 200)]
    injected_rows = [
        (10, generate_text("copied", 900).upper()),
        (11, generate_text("copied", 900)),
        (12, f"{generate_text('copied', 900)} more"),
        (13, f"{generate_text('a', 200)} {PASSAGE}"),
        (14, f"{PASSAGE} {generate_text('b', 200)}"),
        (15, f"{generate_text('c', 100)} {ITEM} {generate_text('d', 100)}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + injected_rows + EDGE_CASE_ROWS)
    )
    packed = corpus_pipeline.run(
        spark, write_tables(spark, docs, tmp_path), f"{tmp_path}/out"
    )

    dropped_ids, before = [], docs
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = read_table(spark, f"{tmp_path}/out/{name}")
        assert after.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in before.select("doc_id")
                .exceptAll(after.select("doc_id"))
                .collect()
            )
        )
        before = after
    assert dropped_ids == [[-7, 1, 2, 3, 4, 10], [5, 12], [], [15]]
    texts = dict(
        before.filter("doc_id IN (13, 14) AND n_chars = length(text)")
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {13: injected_rows[3][1], 14: generate_text("b", 200)}
    first_pieces = packed.filter("piece = 0").select("doc_id")
    assert (
        first_pieces.count() == before.count()
        and first_pieces.exceptAll(before.select("doc_id")).isEmpty()
    )


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, no_docs, tmp_path)).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "fold", "n_folds"),
    [
        (queries.toxicity_scores, 1, 3),
        (queries.language_predictions, 2, 4),
        (queries.quality_scores, 0, 5),
    ],
)
def test_held_out_labels_and_languages_do_not_affect_results(
    spark, medium_data, tmp_path, query, fold, n_folds
):
    is_held_out = f"crc32(string(doc_id)) % {n_folds} = {fold}"
    docs, labels = (
        queries.load_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    docs.selectExpr(
        "doc_id", "text", f"if({is_held_out}, 'zz', lang) lang"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = (
        f"if({is_held_out}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    labels.selectExpr("doc_id", *flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs = [
        lambda folder=folder: sorted(query(spark, folder).collect())
        for folder in (medium_data, str(tmp_path))
    ]
    original, altered = run_concurrently(spark, jobs)
    assert original == altered
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in original
    )
