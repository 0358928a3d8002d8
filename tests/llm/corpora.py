"""Helpers for building small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.sources.tables import create_small_dataframe
from tests.comparison import collect_rows
from tests.tables import Row

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "KEY2",
    "size",
    "spans",
    "range",
    "count",
    "host",
    "kept",
    "copies",
    "origin",
    "_block",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> Row:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns to test for name collisions."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .repartition(3)
        .select("*", *extra_columns)
    )


def generate_text(num_words: int, seed: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[Row]:
    """Return documents covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    shared_text = generate_text(40, seed=900)
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \t\r\n\v\f"),
        document(None, shared_text),
        document(None, None, source=None, lang=None),
        document(9004, shared_text, source=None),
        document(9005, f"Ünï cödé 😀 {shared_text.upper()} a b\x00c", lang=None),
        *[document(9006, generate_text(30, seed=901))] * 2,
        document(9007, generate_text(30, seed=902)),
        document(9007, generate_text(30, seed=903)),
        document(9008, f"{generate_text(30_000, seed=904)} {shared_text}"),
        document(9009, "ha " * 50_000),
        document(-9010, "x" * 150_000),
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples for order-independent comparison."""
    return Counter(tuple(row.values()) for row in collect_rows(df.select(*columns)))
