"""Benchmark contamination detection in training text, including edited or paraphrased copies.

Corpus-wide word counts determine which n-grams of an item are too rare to occur by chance. These
seeds are the join key between passages and items, and Smith-Waterman alignment scores each candidate.
Rarity is estimated from unigram counts, so a frequently copied item is still considered rare.

If the benchmark's measured size allows, it is broadcast and the corpus is never shuffled. A larger
benchmark stays on the executors and is shuffle-joined with the corpus on the seeds.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.bloom import BloomFilter
from kerbside.llm.frames import (
    broadcast_if_small,
    flat_map,
    map_partitions,
    sanitize_text,
    texts,
)
from kerbside.llm.hashing import sorted_unique
from kerbside.llm.seeds import ContaminationRule, SeedIndex, tokenize_and_hash
from kerbside.workspace import checkpoint

BLOCK_CHARACTERS = 32_000_000

_WORD_COUNT_BUCKETS = 1 << 14
_MATCHES_TYPE = "array<struct<item_id: long, start: long, end: long, score: long, similarity: double>>"
_MATCHES_SCHEMA = f"key long, doc_id long, matches {_MATCHES_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, ``similarity`` and ``matches``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each match contains the item ID, the
    ``start`` and ``end`` offsets in code points, the alignment ``score``, and that score as a
    fraction of an exact match's. The document's ``similarity`` is the highest such fraction. Ties
    within a passage go to the first alignment. In both inputs, null and empty texts never match,
    duplicate rows count once and IDs may be null. ``block_characters`` limits how much of the
    benchmark is broadcast or held by one task, and doesn't affect the result.
    """
    return (
        _find_matches(docs, benchmark, rule, block_characters)
        .groupBy("key", "doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("matches"))).alias("matches"))
        .selectExpr(
            "doc_id",
            "size(matches) > 0 AS contaminated",
            "coalesce(array_max(matches.similarity), 0.0D) AS similarity",
            "sort_array(matches) AS matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item, preserving all columns."""
    contaminated = _find_matches(docs, benchmark, rule, BLOCK_CHARACTERS).filter(
        "size(matches) > 0"
    )
    contaminated = broadcast_if_small(checkpoint(contaminated.select("key").distinct()))
    keyed_docs = docs.select(_key(), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated, "key", "left_anti").select("row.*")


def compute_word_surprisal(docs: DataFrame) -> np.ndarray:
    """Compute the surprisal, in bits, of each word hash bucket from corpus-wide counts."""

    def count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(_WORD_COUNT_BUCKETS, np.int64)
        for (text,) in rows:
            np.add.at(
                counts,
                (tokenize_and_hash(text) % _WORD_COUNT_BUCKETS).view(np.int64),
                1,
            )
        yield (counts,)

    partition_counts = map_partitions(
        texts(docs).select("text"), count_words, "counts array<long>"
    )
    totals = partition_counts.select(F.posexplode("counts")).groupBy("pos").sum("col")
    counts = np.ones(_WORD_COUNT_BUCKETS)
    for bucket, count in totals.collect():
        counts[bucket] += count
    return -np.log2(counts / counts.sum())


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_size: int
) -> DataFrame:
    """Find each document's matches, which may be split across several output rows."""
    surprisal = compute_word_surprisal(docs)
    keyed_docs = texts(docs).select(_key(), "*")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    items = checkpoint(items.filter("text != ''").distinct())
    (total_chars,) = items.agg(F.zeroifnull(F.sum(F.length("text")))).first()
    if total_chars > block_size:
        return _join_on_seeds(
            keyed_docs, items, surprisal, rule, ceil(total_chars / block_size)
        )
    return _match_with_index(keyed_docs, SeedIndex(items.collect(), surprisal, rule))


def _match_with_index(keyed_docs: DataFrame, index: SeedIndex) -> DataFrame:
    def seed_and_align(key: int, doc_id: int | None, text: str) -> Iterator[tuple]:
        yield key, doc_id, index.matches(text)

    return flat_map(keyed_docs, seed_and_align, _MATCHES_SCHEMA)


def _join_on_seeds(
    keyed_docs: DataFrame,
    items: DataFrame,
    surprisal: np.ndarray,
    rule: ContaminationRule,
    num_blocks: int,
) -> DataFrame:
    """Join each document to the items it shares a seed with, and align at most one block at a time.

    Only n-grams that pass a Bloom filter of the seeds are shuffled. All joins are sort-merge joins,
    so adaptive query execution can split partitions skewed by a very common seed or item.
    """

    def extract_item_seeds(item_key: int, text: str) -> Iterator[tuple]:
        yield item_key, sorted_unique(
            rule.seeds(tokenize_and_hash(text), surprisal).view(np.int64)
        )

    def find_candidate_seeds(key: int, text: str) -> Iterator[tuple]:
        ngrams = rule.ngrams(tokenize_and_hash(text)).view(np.int64)
        yield key, sorted_unique(ngrams[seed_filter.may_hold(ngrams)])

    def align_items(
        key: int, doc_id: int | None, text: str, block: list | None
    ) -> Iterator[tuple]:
        item_rows = [tuple(item.values()) for item in block or ()]
        yield key, doc_id, (
            SeedIndex(item_rows, surprisal, rule).matches(text) if item_rows else []
        )

    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    seeds = flat_map(
        items.select("item", "text"), extract_item_seeds, "item long, seed array<long>"
    )
    seeds = checkpoint(seeds).withColumn("seed", F.explode("seed"))
    seed_filter = BloomFilter.of(seeds.select("seed"))
    candidates = (
        flat_map(
            keyed_docs.select("key", "text"),
            find_candidate_seeds,
            "key long, seed array<long>",
        )
        .withColumn("seed", F.explode("seed"))
        .join(seeds.hint("merge"), "seed")
        .select("key", "item")
        .distinct()
        .join(items.hint("merge"), "item")
        .groupBy("key", F.pmod("item", F.lit(num_blocks)))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("met"))
        .select("key", "met")
    )
    return flat_map(
        keyed_docs.join(candidates.hint("merge"), "key", "left"),
        align_items,
        _MATCHES_SCHEMA,
    )


def _key() -> Column:
    """Hash the ID and text into a join key that distinguishes documents with the same ID."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias("key")
