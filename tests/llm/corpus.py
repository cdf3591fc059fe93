"""Small test corpora. All texts, including the toxic samples and benchmark questions, are synthetic."""

import random
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

VOCABULARY = [
    "the",
    "of",
    "and",
    *map("".join, product("ba re mi tor lun kes vo".split(), repeat=3)),
]

# Column names that the operators use themselves, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = "key row size shard slot position offset range score kept toxic draw epoch a.b x`y".split()


def generate_text(seed: int, num_words: int, vocabulary: list[str] = VOCABULARY) -> str:
    """Generate text by sampling words from a Zipf distribution."""
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no break here \x1c İstanbul ÉTÉ straße 東京 🙂 \x00",
    "a a a a a a",
    "same line\nother\n\n \nsame line\r\nsame line",
    "#*$%&|<> 12345 !!!",
    "x" * 70_000,
    generate_text(0, 60_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts, partitions: int = 2) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions, "doc_id"
    )


def build_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, nulls in every column, boundary and duplicate IDs, and exact duplicates."""
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, generate_text(1, 80), "en", "s0")] * 3
    rows += [
        (50, generate_text(2, 80), None, None),
        (None, generate_text(3, 80), "de", ""),
        (None, None, None, None),
    ]
    return [
        *rows,
        (-(2**63), generate_text(4, 80), "de", "s1"),
        (2**63 - 1, generate_text(5, 80), "de", None),
    ]


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or need quoting, plus an unorderable map column."""
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"tags": F.expr("map('a', 1)")}
    )
