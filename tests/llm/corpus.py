"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "key",
    "cut",
    "found",
    "repeats",
    "removed",
    "kept",
    "score",
    "label",
    "value",
    "values",
    "digest",
    "sketch",
    "matches",
    "length",
    "offset",
    "start",
    "passage",
    "size",
    "quality",
    "licence",
    "fingerprint",
    "host",
    "path",
    "site",
    "verdict",
    "odd name.with `quotes`",
)


def words(count: int, seed: object) -> list[str]:
    """Generate random words. Different seeds are unlikely to produce the same word."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_words(
    original: list[str], num_replacements: int, seed: object
) -> list[str]:
    """Return a copy of ``original`` with ``num_replacements`` randomly chosen words replaced."""
    indices = random.Random(str(seed)).sample(range(len(original)), num_replacements)
    replacements = dict(zip(indices, words(num_replacements, f"edit {seed}")))
    return [replacements.get(index, word) for index, word in enumerate(original)]


def table(
    spark: SparkSession, rows: Iterable, schema="doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LONG_TEXT = generate_text(150_000, "long")
ORDINARY_TEXT = generate_text(80, "ordinary")

# Null and empty texts, a very long text, a very long word, a duplicate row, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "x" * 200_000),
    (6, ORDINARY_TEXT),
    (6, ORDINARY_TEXT),
    (-(2**63), "\x00 İ ß \U0001f695 漢字 \uffff"),
    (2**63 - 1, "42 ..."),
    (None, generate_text(60, "nameless")),
    (None, None),
]
