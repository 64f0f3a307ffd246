"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.runtime import create_local_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "version",
    "score",
    "block",
    "rows",
    "count",
    "found",
    "stretches",
    "_salt",
    "label",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose column name collisions."""
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_random_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def edited(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random substitutions, deletions or insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(max(len(words), 1))
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def plain_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))
