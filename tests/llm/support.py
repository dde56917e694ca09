"""Synthetic corpus helpers for testing the training-data operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import create_local_df

_SYLLABLES = "ka lo mi ré su ta ne vi do ña pu ße zo ri be ga".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row rank text_hash node key bucket count size place lines spans kept n_words score epoch "
    "part payload _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a b c \x00 😀\x0bÉ",
    "\n\nx\n\n",
    "x" * 300,
]

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with conflicting columns and at most three partitions."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    ).coalesce(3)
