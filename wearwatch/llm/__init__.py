"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and follows these conventions:

* Only the documented input columns are read. Other columns are ignored regardless of their names,
  and filters pass them through unchanged.
* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* ``doc_id`` may be null or duplicated. A "per document" result has one row per input row.
* Texts are never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
"""
