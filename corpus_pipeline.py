"""Convert raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema, so nulls,
unusual ids and extra columns pass through; see each stage's operator for how it handles these cases.
An empty input table produces empty output at every stage.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm import decontamination, packing, quality_rules, simhash, substrings
from wearwatch.llm.queries import PACKING_TOKENIZER, load_table
from wearwatch.llm.tokenizing import resolve_tokenizer_path
from wearwatch.session import build_session
from wearwatch.sources.storage import create_scratch_folder, scratch_scope
from wearwatch.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers within each language and source."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest id."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashParams(shingle_words=4, max_distance=4)
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur earlier in the corpus, and drop documents that become empty as a result."""
    return substrings.drop_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each document piece. Empty text yields only the EOS token."""
    return packing.pack(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to ``output`` (or a scratch folder) and read back."""
    docs = load_table(spark, sf_dir, "documents")
    output = output or create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
