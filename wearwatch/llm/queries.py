"""Queries that run the corpus operators with production settings over a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Jobs that train a model hold out one fold of the ids to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm import (
    decontamination,
    licenses,
    packing,
    quality_rules,
    simhash,
    substrings,
    token_files,
)
from wearwatch.llm.language import UNDETERMINED, LanguageIdentifier
from wearwatch.llm.license_templates import BASE_PHRASES, TEMPLATES
from wearwatch.llm.quality_classifier import RuleEnsemble
from wearwatch.llm.tokenizing import resolve_tokenizer_path
from wearwatch.llm.toxicity import ToxicityModel
from wearwatch.sources.storage import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the checksum of ``doc_id`` assigns a row to the given fold. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    model_cls: type,
    label_col: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    """Fit ``model_cls`` on the labels outside the held-out fold, and score every document."""
    docs = load_table(spark, data_dir, "documents")
    train_labels_df = (
        load_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )
    scored_df = model_cls.fit(docs, train_labels_df).score(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out,
        "score",
        predicted,
        *scored_df.drop("doc_id", "score").columns,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences, with a checksum of its token ids."""
    return packing.pack(
        load_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    ).drop("token_ids")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into rows of up to 2,048 token ids, with the lengths of the pieces in each."""
    return packing.sequences(
        packing.pack(
            load_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(PACKING_TOKENIZER),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with the count and positions of its base phrase matches."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    scanned_df = licenses.scan_licenses(load_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match.template.isin(base_template_ids)
    )
    return scanned_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text any passages of 50 or more words that occur earlier in the corpus."""
    return substrings.deduplicate_passages(load_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group, linked by a Hamming distance of at most 4."""
    groups_df = simhash.find_near_duplicates(load_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A third of the ids are held out."""
    return _fit_and_score(
        spark, data_dir, ToxicityModel, "toxic", in_fold(1, 3), TOXICITY_THRESHOLD
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and report its location."""
    return decontamination.flag_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as rejected. A quarter of the ids are held out."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions_df = (
        LanguageIdentifier.fit(docs.filter(~held_out))
        .identify(docs)
        .select("*", held_out)
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "nearest AS lang_pred",
        "margin AS score",
        f"lang = '{UNDETERMINED}' AS rejected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts and whether it passes the base rules and the outlier check."""
    quality_df = quality_rules.evaluate_quality(
        load_table(spark, data_dir, "documents")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. A fifth of the ids are held out."""
    return _fit_and_score(
        spark, data_dir, RuleEnsemble, "quality", in_fold(0, 5), QUALITY_THRESHOLD
    )


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's position, size and checksum.

    Files are written to the new ``folder``, or to a scratch folder if none is given.
    """
    folder = folder or create_scratch_folder(spark)
    token_files.write_token_files(
        load_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(TOKEN_FILE_TOKENIZER),
    )
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
