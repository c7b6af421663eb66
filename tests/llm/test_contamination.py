"""Tests for detecting exact and edited copies of benchmark items. All items are synthetic."""

import random

import numpy as np

from kerbside.llm.alignment import GAP, MATCH, MISMATCH, align
from kerbside.llm.bloom import BloomFilter
from kerbside.llm.contamination import drop_contaminated, find_contamination
from kerbside.llm.seeds import ContaminationRule
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    replace_words,
    get_physical_plan,
    generate_text,
    table,
    words,
)
from tests.support import assert_rows_equal


def items(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def reference_alignment_score(query, target) -> int:
    best, prev_row = 0, [0] * (len(target) + 1)
    for word in query:
        row = [0]
        for column, target_word in enumerate(target):
            diagonal = prev_row[column] + (MATCH if word == target_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[column + 1] + GAP, row[-1] + GAP))
        best, prev_row = max(best, *row), row
    return best


def test_alignment_matches_reference_implementation():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(4, size=rng.integers(25)) for _ in range(2))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_contamination_matches_brute_force_alignment(spark):
    rng = random.Random(1)
    benchmark = [words(15 + 5 * n, ("item", n)) for n in range(8)]
    texts = []
    for doc_id in range(80):
        item = rng.choice(benchmark)
        edited = replace_words(item, rng.randrange(len(item) // 4), doc_id)[
            : rng.randrange(80)
        ]
        edited.insert(len(edited) // 2, "inserted")
        texts.append(
            words(rng.randrange(40), doc_id) + edited + words(20, ("after", doc_id))
        )
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark)
        if (score := reference_alignment_score(item, text))
        >= ContaminationRule().least_score(len(item))
    ]
    docs = documents(spark, map(" ".join, texts))
    items_df = items(spark, map(" ".join, benchmark))
    for block_characters in (10**6, 500):
        result = find_contamination(docs, items_df, block_characters=block_characters)
        matches = result.selectExpr("doc_id", "inline(matches)")
        assert_rows_equal(matches.select("doc_id", "item_id", "score"), expected)
    assert 40 < len(expected) < 80


def test_reports_paraphrase_offsets_and_ignores_shared_phrase(spark):
    item = "A farmer has twelve sheep and all but nine of them run away. How many sheep are left?"
    paraphrase = "a FARMER owns twelve sheep, and all but nine of them wander off; how many sheep"
    texts = [
        f"İ \U0001f695: {paraphrase} remain?",
        "All but nine of the guests had left.",
    ]
    result = index_by_id(
        find_contamination(documents(spark, texts), items(spark, [item]))
    )
    (match,) = result[0].matches
    assert texts[0][match.start : match.end] == paraphrase
    assert (match.score, result[0].similarity) == (13 * 2 - 3, 23 / 36)
    assert result[1][1:] == (False, 0.0, [])


def test_detects_item_with_high_document_frequency(spark):
    item = generate_text(20, "item")
    docs = documents(spark, (f"own{n} {item}" for n in range(2000)))
    assert drop_contaminated(docs, items(spark, [item])).isEmpty()


def test_detects_long_item_excerpt_and_item_without_spaces(spark):
    long_item = words(1000, "long item")
    cjk_item = "一个农夫有十二只羊还剩下几只"
    docs = documents(spark, [" ".join(long_item[400:413]), f"问题是{cjk_item}呢"])
    assert drop_contaminated(
        docs, items(spark, [" ".join(long_item), cjk_item])
    ).isEmpty()


def test_large_benchmark_is_joined_once_regardless_of_block_count(spark):
    benchmark = [
        f"which of the following is {generate_text(25, ('item', n))}" for n in range(60)
    ]
    texts = [
        f"{generate_text(30, n)} {benchmark[n % 3 * n % 60]}" for n in range(90)
    ] + ["clean text"]
    docs = documents(spark, texts)
    items_df = items(spark, benchmark)
    joined = find_contamination(docs, items_df, block_characters=400)
    plan = get_physical_plan(joined)
    assert plan.count("MapInArrow") == 2 and "Broadcast" not in plan
    assert_rows_equal(joined, find_contamination(docs, items_df).collect())
    assert joined.filter("contaminated").count() == 90


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark):
    members, non_members = np.random.default_rng(2).integers(-(2**63), 2**63, (2, 5000))
    values = table(spark, zip(members.tolist()), "value long")
    bloom = BloomFilter.of(values)
    undersized = BloomFilter.of(values, most_words=64)
    assert bloom.may_hold(members).all() and bloom.may_hold(non_members).mean() < 0.01
    assert undersized.may_hold(members).all() and len(undersized.words) == 64
    assert not BloomFilter.of(values.limit(0)).may_hold(members).any()


def test_detects_repetitive_item_in_longer_repetitive_text(spark):
    docs = documents(spark, [f"{generate_text(9, 1)} {'row your boat ' * 5000}"])
    (match,) = (
        find_contamination(docs, items(spark, ["row your boat " * 100])).first().matches
    )
    assert (match.start, match.end, match.similarity) == (63, 63 + 1399, 1.0)


def test_handles_edge_case_rows_and_items(spark, odd_docs, no_docs):
    leaked = [
        (1, LONG_TEXT[-139:]),
        (1, LONG_TEXT[-139:]),
        (None, generate_text(60, "nameless")),
    ]
    benchmark = table(
        spark, [*leaked, (2, None), (3, ""), (4, "42")], "item_id long, text string"
    )
    expected = [
        (doc_id, [1] if doc_id == 4 else [None] if text == leaked[2][1] else [])
        for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    for block_characters in (10**6, 100):
        result = find_contamination(
            odd_docs, benchmark, block_characters=block_characters
        )
        assert_rows_equal(result.select("doc_id", "matches.item_id"), expected)
        assert find_contamination(
            no_docs, benchmark, block_characters=block_characters
        ).isEmpty()
    clean_rows = odd_docs.filter("doc_id != 4 OR text IS NULL").collect()
    assert_rows_equal(drop_contaminated(odd_docs, benchmark), clean_rows)
    assert_rows_equal(
        drop_contaminated(odd_docs, benchmark.limit(0)), odd_docs.collect()
    )
