"""Shared column expressions and helpers for keying, filtering and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.sources.tables import fan_out


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key(*extra_cols: str) -> Column:
    """Build a composite join key from ``doc_id`` and a hash of the text and ``extra_cols``.

    The hash distinguishes documents with null or duplicate ids, while duplicate rows share a key.
    Joins on the key are null-safe because the id is a struct field.
    """
    content = [text(), F.to_json(F.struct(*extra_cols))] if extra_cols else [text()]
    # Cast to the type read back from Parquet; joining keys with different nullability would add a shuffle.
    return (
        F.struct(doc_id(), F.xxhash64(*content))
        .cast("struct<doc_id: bigint, content: bigint>")
        .alias("key")
    )


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the text of every document, partitioned across the available cores."""
    return fan_out(docs.select(*columns, text()))


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``key``, with all columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("row"))


def exclude_by_key(
    docs: DataFrame, excluded_keys: DataFrame, *extra_cols: str
) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on ``document_key(*extra_cols)``, preserving all columns."""
    return (
        to_keyed_rows(docs, *extra_cols)
        .join(excluded_keys.select("key"), "key", "left_anti")
        .select("row.*")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the distinct ``text`` and binary ``label`` for the first ``max_examples`` labelled ids in hash order.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Conflicting labels for
    the same id or text resolve to 1. The sample is broadcast to avoid shuffling the corpus.
    """
    valid_labels = labels.select(
        doc_id(), (F.col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select(doc_id(), text()).join(F.broadcast(sample), "doc_id")
    return examples.groupBy("text").agg(F.max("label").alias("label"))
