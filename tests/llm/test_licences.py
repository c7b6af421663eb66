"""Tests for detecting licence notices and full texts, including parity with brute-force search."""

import random
from itertools import pairwise

import pytest

from kerbside.llm.licence_templates import FULL_TEXTS
from kerbside.llm.licences import MIN_STRETCH_WORDS, STRETCH_GAP_WORDS, scan_licences
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    get_physical_plan,
    generate_text,
    table,
    words,
)
from tests.support import assert_rows_equal


def reference_spans(tokens: list[str], template_bigrams: set) -> list[list[str]]:
    runs = []
    for pos, bigram in enumerate(pairwise(tokens)):
        if bigram in template_bigrams:
            if not runs or pos - runs[-1][-1] > STRETCH_GAP_WORDS:
                runs.append([])
            runs[-1].append(pos)
    spans = (tokens[run[0] : run[-1] + 2] for run in runs)
    return [span for span in spans if len(span) >= MIN_STRETCH_WORDS]


def reference_notices(
    tokens: list[str], templates: dict, min_dice: float
) -> list[tuple]:
    """Return ``(-dice, name, start, end)`` for short spans with no better overlapping match."""
    bigrams_by_name = {
        name: set(pairwise(template)) for name, template in templates.items()
    }
    candidates = []
    for start in range(len(tokens)):
        for end in range(start + 2, min(start + MIN_STRETCH_WORDS, len(tokens) + 1)):
            bigrams = set(pairwise(tokens[start:end]))
            for name, template_bigrams in bigrams_by_name.items():
                if (
                    dice := 2
                    * len(bigrams & template_bigrams)
                    / (len(bigrams) + len(template_bigrams))
                ) >= min_dice:
                    candidates.append((-dice, name, start, end))
    return [
        (*match, start, end)
        for *match, start, end in candidates
        if not any(
            other < match and other_start < end and start < other_end
            for *other, other_start, other_end in candidates
        )
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_filter_has_no_false_negatives(spark, min_dice):
    rng = random.Random(1)
    templates = {
        f"L{size:03}": words(size, "template") for size in (3, 7, 10, 16, 40, 100)
    }
    texts = [
        replace_words(words(rng.randint(2, 160), "template"), n % 3, n)
        for n in range(300)
    ]
    known_bigrams = {
        bigram for template in templates.values() for bigram in pairwise(template)
    }

    def find_best_match(tokens):
        passage_bigrams = [
            set(pairwise(span))
            for span in (tokens, *reference_spans(tokens, known_bigrams))
        ]
        scores = {}
        for name, template in templates.items():
            template_bigrams = set(pairwise(template))
            scores[name] = max(
                2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams))
                for bigrams in passage_bigrams
            )
        name = max(scores, key=scores.get)
        if scores[name] >= min_dice:
            return name, scores[name]
        trailing_notices = sorted(
            notice
            for notice in reference_notices(tokens, templates, min_dice)
            if notice[3] == len(tokens)
        )
        return (
            (trailing_notices[0][1], -trailing_notices[0][0])
            if trailing_notices
            else (None, None)
        )

    template_texts = [
        (name, " ".join(template)) for name, template in templates.items()
    ]
    result = scan_licences(
        documents(spark, map(" ".join, texts)), template_texts, min_dice
    )
    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert_rows_equal(result.drop("licences", "inline"), expected)


def test_detects_every_full_text_in_code_comment(spark):
    # The copyright holder is fictitious.
    header = "Copyright (c) 2019-2021 Some Body"
    texts = [(header + text).replace("\n", "\n * ") for text in FULL_TEXTS.values()]
    result = scan_licences(documents(spark, texts)).select("doc_id", "licence", "dice")
    assert_rows_equal(result, [(n, name, 1.0) for n, name in enumerate(FULL_TEXTS)])


def test_detects_every_embedded_full_text_regardless_of_formatting(spark):
    cases = [
        (
            name,
            generate_text(300, 1)
            + text.replace("\n", line_end)
            + generate_text(300, 2),
        )
        for line_end in (" ", "\n// ", "\n\n")
        for name, text in FULL_TEXTS.items()
    ]
    result = scan_licences(documents(spark, [text for _, text in cases]))
    assert_rows_equal(
        result, [(n, name, 1.0, [name], []) for n, (name, _) in enumerate(cases)]
    )


def test_detects_notices_on_any_line_and_ignores_incidental_mentions(spark):
    texts = [
        f"{LONG_TEXT}\nRELEASED under the MIT licence!",
        f"Licensed under CC BY-NC 4.0.\n{generate_text(50, 1)}\n© 2020 Some Body. All rights reserved.",
        f"{generate_text(500, 2)}\n\n{FULL_TEXTS['Apache-2.0']}\n\n{generate_text(500, 3)}",
        f"{generate_text(80, 4)}. Licensed under the Apache License, Version 2.0. {generate_text(80, 5)}",
        "She lost her driving license under the bridge near MIT.",
        "Nobody knows why that old tool was never released under the MIT License by its makers",
    ]
    result = scan_licences(documents(spark, texts)).select("doc_id", "licences")
    both_licences = ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]
    assert_rows_equal(
        result,
        enumerate([["MIT"], both_licences, ["Apache-2.0"], ["Apache-2.0"], [], []]),
    )


def test_detects_wrapped_notices_and_flags_inline_notices(spark):
    texts = [
        "This project is licensed under the MIT License.",
        "The source code of the tool is released under the ISC License - see the file for details",
        f"{generate_text(40, 1)}. Released under the\nMIT License. {generate_text(40, 2)}",
        f"{generate_text(40, 3)} this work is licensed under CC BY-NC 4.0, {generate_text(40, 4)}",
        "Nobody knows why that old tool was never released under the MIT License by its makers",
    ]
    expected = [
        (0, "MIT", 1.0, ["MIT"], ["MIT"]),
        (1, "ISC", 1.0, ["ISC"], ["ISC"]),
        (2, "MIT", 1.0, ["MIT"], []),
        (3, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"], ["CC-BY-NC-4.0"]),
        (4, None, None, [], ["MIT"]),
    ]
    assert_rows_equal(scan_licences(documents(spark, texts)), expected)


def test_handles_very_long_template_and_empty_template_list(spark):
    terms = words(20_000, "terms")
    docs = documents(spark, [" ".join(replace_words(terms, 500, "amended"))])
    assert scan_licences(docs, [("Long", " ".join(terms))]).first().licence == "Long"
    assert scan_licences(docs, []).first().licence is None


def test_breaks_ties_by_name_even_with_null_doc_id(spark):
    result = scan_licences(
        table(spark, [(None, "a b c")]), [("Z", "a b c"), ("Y", "A, b, c.")]
    )
    assert_rows_equal(result, [(None, "Y", 1.0, ["Y"], [])])


def test_edge_case_rows_have_no_licence_and_plan_has_no_python_udfs(odd_docs, no_docs):
    result = scan_licences(odd_docs)
    assert_rows_equal(
        result, [(doc_id, None, None, [], []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "NestedLoop")
    )
    assert scan_licences(no_docs).isEmpty()
