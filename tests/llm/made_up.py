"""Synthetic texts and documents for tests."""

import random

import pyarrow as pa

from wearwatch.sources.tables import arrow_schema

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "xa": "ba be bi bo da de di do ka ke ko la le li lo ma me mi na no".split(),
    "xb": "schu pfü trä zug wurt gür hüt sträu yx vür jäh quy".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row score fingerprint kept start length distance group spans left wave copy rest hash label".split()


def generate_text(seed, n_words, lang="xa"):
    """Generate sentences of synthetic words. Texts with different seeds have no passage in common."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    for end in range(rng.randint(5, 12), n_words, 11):
        words[end - 1] += "."
        words[end] = words[end].capitalize()
    return " ".join(words)


def replace_every_nth_word(text, n):
    """Return the text with every n-th word replaced."""
    return " ".join(
        "changed" if i % n == n - 1 else word for i, word in enumerate(text.split())
    )


def make_documents_df(spark, rows, n_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples with optional trailing ``lang`` and ``source``."""
    full_rows = [
        (*row, *("xa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    schema = arrow_schema(DOCUMENT_SCHEMA)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in full_rows], schema
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('a', 1) AS `odd.name`",
    )


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\f\v"),
    (4, "one"),
    (None, generate_text("no id", 60)),
    (None, generate_text("no id either", 70), None, None),
    (5, generate_text("twice", 80)),
    (5, generate_text("twice", 80)),
    (6, generate_text("shared id", 40), None, "web"),
    (6, generate_text("shared id too", 90), "xa", None),
    (-7, "İstanbul ÉTÉ 漢字かな 😀 no break é \x00 <|endoftext|> 12,5%\n\n"),
    (2**62, LONG_TEXT),
]
