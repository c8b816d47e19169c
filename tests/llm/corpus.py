"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, length: int, vocab_size: int = 500) -> str:
    """Generate `length` random words following a Zipf distribution."""
    word_ids = random.Random(seed).choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=length
    )
    return " ".join(
        "".join(string.ascii_lowercase[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "Word",
    "12 + 34",
    "Émile émile İstanbul ǅ ß",
    "no\xa0break\x1cand\x00nul\x00",
    "😀 𝒜𝒷 漢字かな交じり文 " * 3,
    "x" * 40_000,
    "again " * 5_000,
    generate_text(0, 30_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to the literal `extra`, including one with a dot in its name."""
    return df.withColumns(dict.fromkeys([*names, "fields", "odd.name"], F.lit("extra")))


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))
