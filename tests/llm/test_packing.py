"""Tests that sequence packing assigns each token exactly once and respects all sequence limits."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from kerbside.llm.packing import (
    SequenceLimits,
    dot_product_packing,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_clashing_columns
from tests.support import assert_rows_equal

EXAMPLES_SCHEMA = "name long, length long, loss_tokens long"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def validate_and_count_sequences(packed: list, limits: SequenceLimits) -> int:
    """Assert that each sequence is contiguous and within the limits, then return the count."""
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sum(
            prev_row.length for prev_row in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        assert len(rows) <= limits.segments
        assert sum(row.length for row in rows) <= limits.tokens
        assert (
            sum(getattr(row, "loss_tokens", row.length) for row in rows)
            <= limits.loss_tokens
        )
    return len(sequences)


def test_packs_examples_with_complementary_demands_together():
    demands = np.array([(6, 1), (6, 1), (4, 1), (4, 1), (3, 9), (3, 9), (11, 1)])
    assert dot_product_packing(demands, (10, 10)) == [[4, 0], [5, 1], [2, 3]]


def test_sequence_count_is_near_lower_bound(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 300) for _ in range(3000)]
    rows = [(n, length, rng.randint(0, length)) for n, length in enumerate(lengths)]
    for bounds in (1024, 64, 1024), (1024, 5, 1024), (1024, 64, 400), (1024, 7, 512):
        limits = SequenceLimits(*bounds)
        packed = pack_examples(
            table(spark, rows, EXAMPLES_SCHEMA), limits, pool_examples=1000
        ).collect()
        assert_rows_equal([row[:3] for row in packed], rows)
        totals = sum(lengths), len(rows), sum(loss for _, _, loss in rows)
        assert validate_and_count_sequences(packed, limits) < 1.1 * max(
            np.divide(totals, bounds)
        )


def test_packing_is_independent_of_partitioning(spark):
    examples = table(
        spark, [(n, 1 + n * 37 % 500, n % 2) for n in range(500)], EXAMPLES_SCHEMA
    )
    expected = pack_examples(examples, pool_examples=100).collect()
    assert_rows_equal(
        pack_examples(examples.repartition(7), pool_examples=100), expected
    )


def test_duplicate_examples_do_not_skew_pools(spark):
    rows = [(None, 300, 100)] * 2000 + [(n, 1 + n % 120, 0) for n in range(2000)]
    packed = pack_examples(
        table(spark, rows, EXAMPLES_SCHEMA), pool_examples=200
    ).collect()
    assert_rows_equal([row[:3] for row in packed], rows)
    assert max(Counter(row.sequence_id >> 32 for row in packed).values()) < 300
    assert (
        validate_and_count_sequences(packed, SequenceLimits())
        < 1.1 * sum(row[1] for row in rows) / 1024
    )


def test_handles_null_duplicate_and_oversized_examples(spark):
    rows = [
        (1, 600, None),
        (1, 600, None),
        (None, None, None),
        (2, 1025, 0),
        (3, 9, 2000),
    ]
    examples = with_clashing_columns(
        table(spark, rows, "name long, n long, loss_tokens long")
    )
    packed = pack_examples(examples.withColumn("length", examples.n))
    assert_rows_equal(
        packed.select("name", "sequence_id", "offset", "row"),
        [
            (1, 0, 0, "row"),
            (None, 0, 600, "row"),
            (1, 1, 0, "row"),
            (2, None, None, "row"),
            (3, None, None, "row"),
        ],
    )


def test_chunks_of_edge_case_documents_cover_all_token_ids(
    odd_docs, no_docs, vocabulary, ids_of
):
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
            )
    packed = pack_documents(odd_docs, vocabulary).collect()
    assert_rows_equal([row[:5] for row in packed], expected)
    validate_and_count_sequences(packed, SequenceLimits())
    assert pack_documents(no_docs, vocabulary).isEmpty()


def test_only_assistant_turns_count_toward_loss_and_long_conversations_are_split(
    spark, vocabulary
):
    # The turns are synthetic. Each " a" is one token, and the end-of-text token adds one more.
    turns = [
        (1, 0, "user", " a" * 5),
        (1, 1, "assistant", " a" * 3),
        (2, 9000, "assistant", " a" * 6),
        (2, 1, "user", " a" * 2),
        (2, None, None, None),
        (None, 0, "assistant", ""),
        (None, 0, "assistant", ""),
    ]
    limits = SequenceLimits(tokens=10, segments=2, loss_tokens=5)
    packed = pack_conversations(
        table(spark, turns, TURNS_SCHEMA), vocabulary, limits
    ).collect()
    assert_rows_equal(
        [row[:4] for row in packed],
        [(1, 0, 10, 4), (2, 0, 5, 1), (2, 5, 5, 5), (2, 10, 1, 1), (None, 0, 2, 2)],
    )
    assert validate_and_count_sequences(packed, limits) == 4
    assert pack_conversations(table(spark, [], TURNS_SCHEMA), vocabulary).isEmpty()
