"""Tests that line and passage deduplication keeps first occurrences and records removed spans."""

import random

import pytest

from kerbside.llm.repeats import PARAGRAPH_SEPARATOR, RepeatRule, remove_repeats
from kerbside.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    LONG_TEXT,
    index_by_id,
    documents,
    generate_text,
    table,
    words,
)
from tests.support import assert_rows_equal

EVERY_LINE_RULE = RepeatRule(min_line_words=1, passage_words=None)


def test_line_deduplication_matches_reference_implementation(spark):
    rng = random.Random(1)
    line_pool = [generate_text(rng.randint(1, 30), n) for n in range(150)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(80)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        unseen_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append((doc_id, "\n".join(unseen_lines)))
    assert_rows_equal(
        remove_repeats(documents(spark, texts), EVERY_LINE_RULE, record_as=None),
        expected,
    )


def test_lines_match_after_normalisation_and_are_removed_at_original_offsets(spark):
    later_text = "\U0001f695 own\n  CAFE\u0301   Straße \nend"
    result = remove_repeats(
        table(spark, [(7, later_text), (3, "Café STRASSE")]), EVERY_LINE_RULE
    )
    removed_spans = [(8, 24, 3, "line")]
    assert_rows_equal(
        result, [(3, "Café STRASSE", []), (7, "\U0001f695 own\n  end", removed_spans)]
    )


def test_paragraphs_match_regardless_of_line_wrapping(spark):
    rule = RepeatRule(PARAGRAPH_SEPARATOR, min_line_words=3, passage_words=None)
    docs = documents(spark, ["a b\nc d\n\nx y", "x y\n\na\nb c d\n \nc d"])
    assert index_by_id(remove_repeats(docs, rule))[1].text == "x y\n\nc d"


def test_keeps_repeated_phrases_but_keeps_short_lines_only_if_configured(spark):
    short_line = generate_text(19, "short")
    long_line = generate_text(20, "long")
    phrase = generate_text(31, "phrase")
    texts = [
        f"{short_line}\nown{n} {phrase} {generate_text(30, n)}\n{long_line}\nThe end{n}"
        for n in range(2)
    ]
    result = index_by_id(
        remove_repeats(documents(spark, texts), RepeatRule(min_line_words=20))
    )
    assert [result[0].text, result[1].text] == [
        texts[0],
        texts[1].replace(f"{long_line}\n", ""),
    ]
    result = index_by_id(remove_repeats(documents(spark, texts)))
    assert [result[0].text, result[1].text] == [
        texts[0],
        f"own1 {phrase} {generate_text(30, 1)}\nThe end1",
    ]


def test_removes_duplicate_lines_regardless_of_length_or_frequency(spark):
    footer = generate_text(9, "footer")
    lines = [generate_text(size, size) for size in range(1, 20)]
    first_text = "\n".join([*lines, footer])
    later_texts = [f"{line}\nown{n}\n{footer}\nown{n}" for n, line in enumerate(lines)]
    result = remove_repeats(
        documents(spark, [first_text, *later_texts]), record_as=None
    )
    assert_rows_equal(result, enumerate([first_text, *(f"own{n}" for n in range(19))]))


def test_records_lines_separately_without_changing_passage_source(spark):
    passage = f"{generate_text(40, 1)}\nmenu\n{generate_text(40, 2)}"
    texts = ["menu\nback to top", passage, f"own\n{passage}\nback to top\nend"]
    result = index_by_id(remove_repeats(documents(spark, texts)))[2]
    removed_spans = [
        (texts[2][start:end], source, kind)
        for start, end, source, kind in result.removed
    ]
    assert removed_spans == [
        (f"{passage}\n", 1, "passage"),
        ("back to top\n", 0, "line"),
    ]
    assert result.text == "own\nend"


def test_short_line_is_not_removed_from_longer_line_with_same_doc_id(spark):
    docs = table(spark, [(1, "home"), (2, "home\nown"), (2, "home at last")])
    result = remove_repeats(docs, record_as=None)
    assert_rows_equal(result, [(1, "home"), (2, "own"), (2, "home at last")])


@pytest.mark.parametrize("broadcast_limit", [10**8, 0])
def test_removes_exact_passage_span_at_any_offset(spark, configure, broadcast_limit):
    configure(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    rng = random.Random(2)
    texts = []
    expected = []
    sources = {}
    for doc_id in range(300):
        passage_id = rng.choice([0, rng.randrange(40)])
        prefix, suffix = (words(rng.randrange(60), (doc_id, side)) for side in range(2))
        passage = words(50 + passage_id**2 // 10, ("passage", passage_id))
        texts.append(" ".join(prefix + passage + suffix))
        source = sources.setdefault(passage_id, doc_id)
        remaining = " ".join(prefix + suffix)
        expected.append(
            (doc_id, texts[-1], [])
            if source == doc_id
            else (doc_id, remaining, [source])
        )
    result = remove_repeats(documents(spark, texts))
    assert_rows_equal(result.select("doc_id", "text", "removed.source_id"), expected)


def test_deduplicates_long_passages_without_losing_distinct_words(spark):
    rng, book = random.Random(3), words(2000, "book")

    def sample_excerpt(seed):
        start = rng.randrange(len(book))
        return [*words(3, seed), *book[start : start + rng.randrange(150)]]

    input_words = [
        [word for part in range(3) for word in sample_excerpt((n, part))]
        for n in range(60)
    ]
    texts = [
        "".join(word + rng.choice("          \n") for word in text)
        for text in input_words
    ]
    result = index_by_id(remove_repeats(documents(spark, texts)))

    output_words = [row.text.split() for row in result.values()]
    windows = [
        tuple(text[i : i + 50]) for text in output_words for i in range(len(text) - 49)
    ]
    assert len(windows) == len(set(windows))
    assert set().union(*output_words) == set().union(*input_words)
    for doc_id, row in result.items():
        removed_offsets = {
            pos for span in row.removed for pos in range(span.start, span.end)
        }
        assert row.text == "".join(
            c for pos, c in enumerate(texts[doc_id]) if pos not in removed_offsets
        )


def test_passage_removal_does_not_merge_lines(spark):
    passage = generate_text(60, "passage")
    docs = documents(
        spark, [passage, f"one {passage}\ntwo", f"three\n{passage} four", passage]
    )
    result = remove_repeats(docs).select("doc_id", "text")
    assert_rows_equal(result, enumerate([passage, "one\ntwo", "three\nfour", ""]))


def test_removes_duplicates_within_document(spark):
    line = generate_text(25, "line")
    passage = generate_text(70, "passage")
    docs = table(
        spark, [(None, f"{line}\nown\n{line}"), (1, f"a {passage} b {passage} c")]
    )
    result = remove_repeats(docs).select("doc_id", "text")
    assert_rows_equal(result, [(None, f"{line}\nown"), (1, f"a {passage} b c")])


def test_collapses_long_run_of_repeated_phrase_to_one_occurrence(spark):
    result = remove_repeats(documents(spark, [f"start {'one two three ' * 5000}end"]))
    assert result.first().text == "start one two three end"


def test_preserves_edge_case_rows_and_all_columns(odd_docs, no_docs):
    result = remove_repeats(odd_docs, record_as=None)
    assert result.columns == odd_docs.columns
    assert_rows_equal(result, odd_docs.collect())
    assert remove_repeats(no_docs).isEmpty()


def test_detects_passage_at_end_of_very_long_text(spark):
    result = remove_repeats(documents(spark, [LONG_TEXT, f"own {LONG_TEXT[-349:]}"]))
    assert index_by_id(result)[1].text == "own"
