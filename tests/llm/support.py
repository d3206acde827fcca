"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "a\x00b \x00",
    "Żółć gęślą jaźń \U0001f600\U0001f600 é İΣß",
    "no-spaces-" * 3000,
]

_SYLLABLES = "ka lo mi ren tu sha vel or ni po dex an ul bri zo em".split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words. Short words repeat more often than long ones."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        f"{' '.join(random_words(rng, 10)).capitalize()}." for _ in range(n_sentences)
    )


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
