"""Builders for test documents. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.llm.corpus import DOCUMENTS_SCHEMA
from tests.made_up import make_df

SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ou", "ly", "and", "sh", "ea", "ck", "oo", "ed"),
    "de": ("sch", "ung", "ei", "keit", "ö", "pf", "tz", "ge", "lich", "ä", "zu", "au"),
    "ru": ("ст", "ов", "ни", "пр", "ый", "жи", "да", "ще", "ко", "ль", "ва", "юб"),
}

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "digest",
    "score",
    "lang_pred",
    "label",
    "size",
    "slice",
    "before",
    "draw",
    "range",
    "Shard",
    "piece",
    "weight",
    "taken",
    "node",
    "a.b",
)


def generate_text(num_words: int, seed: object = 0, lang: str = "en") -> str:
    """Generate ``num_words`` pseudo-words from the syllables of ``lang``."""
    rng = Random(f"{lang} {seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, num_edits: int, seed: object = 0) -> str:
    """Replace ``num_edits`` random words in ``text`` with tokens unique to the seed and position."""
    words = text.split()
    for index in Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def documents(spark: SparkSession, rows: Iterable[Mapping | str | None]) -> DataFrame:
    """Build a documents DataFrame; plain texts get their zero-based position as ``doc_id``."""
    rows = [
        row if isinstance(row, Mapping) else make_document(n, row)
        for n, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, label int", rows)


VERY_LONG_TEXT = generate_text(60_000, "long")

EDGE_CASE_DOCUMENTS = [
    make_document(1, None, lang=None, source=None),
    make_document(2, ""),
    make_document(3, " \t\r\n"),
    make_document(4, "12 345 !?"),
    make_document(5, VERY_LONG_TEXT),
    make_document(6, generate_text(40, "repeated", "de"), lang="de", source="books"),
    make_document(6, generate_text(40, "repeated", "de"), lang="de", source="books"),
    make_document(7, generate_text(30, "one id")),
    make_document(7, generate_text(30, "two texts")),
    make_document(None, generate_text(20, "no id"), lang=None),
    make_document(None, generate_text(30, "one id"), source=None),
    make_document(-(2**63), "İ ẞ 😀 é\x00    <|endoftext|>"),
]


def make_edge_case_documents(
    spark: SparkSession, rows: Iterable[Mapping] = EDGE_CASE_DOCUMENTS
) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicates and conflicting columns."""
    return documents(spark, rows).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_rows_unchanged(output_df: DataFrame, input_df: DataFrame) -> Counter:
    """Assert that every output row is an unmodified input row; return the row count per id."""
    assert output_df.dtypes == input_df.dtypes
    rows = output_df.collect()
    assert set(rows) <= set(input_df.collect())
    return Counter(row.doc_id for row in rows)


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard_similarity(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0
