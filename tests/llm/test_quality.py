"""Tests for the factorisation machine quality classifier. All texts and labels are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from kerbside.llm.factorisation import FactorisationMachine
from kerbside.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def compute_holdout_accuracy(spark, rows: list[tuple], **options) -> float:
    """Train on the first 2/3 of ``(text, source, quality)`` rows; return accuracy on the rest."""
    indexed_rows = ((n, *row) for n, row in enumerate(rows))
    docs = table(spark, indexed_rows, ["doc_id", "text", "source", "y"])
    is_train = docs.doc_id < len(rows) * 2 // 3
    labels = docs.filter(is_train).selectExpr("doc_id", "y AS quality")
    model = train_quality_model(docs, labels, **options)
    scored = docs.filter(~is_train).select("y", model.score()).collect()
    return np.mean([(score >= 0.5) == label for label, score in scored])


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(50, 4)
    model.bias, model.table = 0.3, rng.normal(size=(50, 5))
    indexes = rng.permutation(50)[:12]
    values = rng.normal(size=12)
    rows = model.table[indexes] * values[:, None]
    expected = (
        0.3 + rows[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(rows, 2))
    )
    assert model.logit(indexes, values) == pytest.approx(expected)


def test_detects_low_quality_text_by_structure_or_vocabulary(spark):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text.split()[0]} " * 40,
        lambda text: f"{text[:-28]} gambel jakpod pilled bonnie",
    ]
    rows = [(generate_text(40, n), "web", 1) for n in range(600)]
    rows[::2] = [
        (corruptions[n % 3](text), "web", 0) for n, (text, *_) in enumerate(rows[::2])
    ]
    assert compute_holdout_accuracy(spark, rows) > 0.97


def test_learns_feature_interaction_that_linear_model_cannot(spark):
    def make_row(n):
        is_code, has_symbols = n % 2, n // 2 % 2
        text = generate_text(30, n).replace(" ", " {;} " if has_symbols else " ")
        return text, "code" if is_code else "books", int(is_code == has_symbols)

    rows = [make_row(n) for n in range(600)]
    assert compute_holdout_accuracy(spark, rows, metadata=["source"]) > 0.97
    assert compute_holdout_accuracy(spark, rows, metadata=["source"], rank=0) < 0.8


def test_scores_are_in_range_for_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (5, 1),
        (5, 0),
        (6, 1),
        (6, 1),
        (3, None),
        (None, 1),
        (9, 7),
    ]
    model = train_quality_model(
        odd_docs, table(spark, labels, LABELS_SCHEMA), ["nullif(text, text)"]
    )
    scores = [row.score for row in score_quality(odd_docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[-1] < 0.5
    assert scores[4] < 0.5 < scores[5] == scores[6]
    assert score_quality(no_docs, model).isEmpty()


def test_scores_are_neutral_without_labels(spark, odd_docs):
    model = train_quality_model(odd_docs, table(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
