"""Tests that packed token matrices preserve every token ID of every document."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.best_fit import best_fit_decreasing
from kerbside.llm.token_shards import (
    load_shard,
    pack_token_matrices,
    unpack_segments,
    write_token_matrices,
)
from kerbside.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "a",
    "é",
    "1",
    "²",
    "!",
]


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text()).map(
        "".join
    )
)
def test_token_ids_match_reference_tokenizer(encode, ids_of, text):
    assert encode(text).tolist() == ids_of(text)


def test_supports_other_tokenizer_types(tokenizer_dir):
    word_vocab = Vocabulary.load(f"{tokenizer_dir}/word_bpe_49k.json", end_id=70_000)
    expected = word_vocab.tokenizer().encode("Two  WORDS", add_special_tokens=False).ids
    assert word_vocab.encoder()("Two  WORDS").tolist() == [*expected, 70_000]
    assert word_vocab.id_type().itemsize == 4


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 40))
def test_best_fit_decreasing_matches_linear_search(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in loads if load + size <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in members) for members in bins) == sorted(
        loads
    )
    assert sorted(item for members in bins for item in members) == list(
        range(len(sizes))
    )


def test_texts_round_trip_through_stored_matrices(spark, vocabulary, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(int(rng.expovariate(1 / 25)), n) for n in range(600)]
    packed = pack_token_matrices(
        documents(spark, texts), vocabulary, length=128, shard_tokens=8000
    )
    stored = write_token_matrices(packed, str(tmp_path / "matrices"))

    ids_by_doc = defaultdict(list)
    for doc_id, start, segment in sorted(unpack_segments(stored).collect()):
        assert start == len(ids_by_doc[doc_id]) and start % 128 == 0
        ids_by_doc[doc_id] += segment
    tokenizer = vocabulary.tokenizer()
    assert [tokenizer.decode(ids_by_doc[n][:-1]) for n in range(600)] == texts
    assert stored.selectExpr("avg(n_tokens)").first()[0] > 0.97 * 128


def test_shard_layout_matches_manual_calculation(spark, vocabulary, ids_of):
    docs = documents(spark, [" a" * 2, " b" * 9, " c" * 4, None]).coalesce(1)
    shard = load_shard(pack_token_matrices(docs, vocabulary, length=8), 0)
    a, b, c, _ = ids_of(" a b c")
    assert shard.input_ids.dtype == np.uint16
    assert shard.input_ids.tolist() == [
        [b] * 8,
        [c, c, c, c, 0, a, a, 0],
        [b] + [0] * 7,
    ]
    assert shard.cu_seqlens == [[0, 8], [0, 5, 8], [0, 2, 3]]
    assert shard.position_ids[1:].tolist() == [
        [0, 1, 2, 3, 4, 0, 1, 2],
        [0, 1] + [0] * 6,
    ]


def test_preserves_all_token_ids_of_edge_case_rows(
    odd_docs, no_docs, vocabulary, ids_of, tmp_path
):
    expected = [
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS)
        for start in range(0, len(ids), 2048)
    ]
    assert_rows_equal(
        unpack_segments(pack_token_matrices(odd_docs, vocabulary)), expected
    )
    empty_df = pack_token_matrices(no_docs, vocabulary)
    assert write_token_matrices(empty_df, str(tmp_path / "nothing")).isEmpty()
