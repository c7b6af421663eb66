"""Tests for language identification on held-out texts, using synthetic languages."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.languages import (
    LanguageModel,
    codewords,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from kerbside.llm.sampling import sample_per_label
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def generate_language_text(language: int, num_words: int, seed: object) -> str:
    """Generate text from language-specific syllables. All languages share one alphabet."""
    syllable_rng = random.Random(language)
    word_rng = random.Random(str((language, seed)))
    syllables = ["".join(syllable_rng.sample("aeiouklmnrst", 2)) for _ in range(12)]
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(num_words))


def labelled(spark, num_languages: int, seeds: range):
    rows = [
        (generate_language_text(n, 40, seed), f"l{n}")
        for n in range(num_languages)
        for seed in seeds
    ]
    return table(
        spark, ((n, *row) for n, row in enumerate(rows)), ["doc_id", "text", "lang"]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(labelled(spark, 4, range(30)))


@pytest.mark.parametrize("languages", [1, 2, 4, 9])
def test_identifies_language_of_held_out_texts(spark, languages):
    model = train_language_model(
        labelled(spark, languages, range(30)), documents_per_language=20
    )
    result = (
        labelled(spark, languages, range(30, 60))
        .select("lang", model.identify())
        .collect()
    )
    assert all(lang == pred.lang_pred and not pred.ambiguous for lang, pred in result)


@pytest.mark.parametrize("count, correctable", [(4, 1), (6, 7), (9, 6), (40, 8)])
def test_codeword_hamming_distance_allows_error_correction(count, correctable):
    assert (
        min((a != b).sum() for a, b in combinations(codewords(count), 2))
        > 2 * correctable
    )


def test_decoding_downweights_unreliable_bits_per_language():
    code_matrix = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([1.0, -2.0])
    uniform = LanguageModel(["a", "b"], code_matrix, np.full((2, 2), 0.5), None)
    weighted = LanguageModel(
        ["a", "b"], code_matrix, np.array([[0.9, 0.1], [0.5, 0.5]]), None
    )
    assert (uniform.decode(margins).argmax(), weighted.decode(margins).argmax()) == (
        1,
        0,
    )


def test_unknown_script_is_ambiguous_and_long_text_is_not_truncated(spark, model):
    texts = [
        "Это совсем другой язык",
        f"{'12345 ' * 50_000} {generate_language_text(2, 30, 'late')}",
    ]
    result = index_by_id(identify_languages(documents(spark, texts), model))
    assert result[0].ambiguous
    assert (result[1].lang_pred, result[1].ambiguous) == ("l2", False)


def test_foreign_quotation_does_not_change_predicted_language(spark, model):
    texts = [
        f"{generate_language_text(n % 4, 400, n)} {generate_language_text((n + 1) % 4, 100, n)}"
        for n in range(20)
    ]
    result = identify_languages(documents(spark, texts), model).select(
        "doc_id", "lang_pred"
    )
    assert_rows_equal(result, [(n, f"l{n % 4}") for n in range(20)])


def test_filter_keeps_only_unambiguous_texts_in_target_languages(spark, model):
    texts = [
        generate_language_text(0, 9, "a"),
        generate_language_text(1, 9, "b"),
        "Это другой язык",
        "1 + 1",
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    assert_rows_equal(filter_by_language(docs, model), docs.take(2))
    assert_rows_equal(filter_by_language(docs, model, ["l0"]), docs.take(1))


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(odd_docs, no_docs):
    lang = F.when(F.col("doc_id") < 5, "a").when(F.col("doc_id") == 5, "b")
    result = identify_languages(
        odd_docs, train_language_model(odd_docs.withColumn("lang", lang))
    )
    for (_, text), row in zip(EDGE_CASE_ROWS, result.collect(), strict=True):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1

    untrained = train_language_model(no_docs.withColumn("lang", lang))
    assert {
        row.lang_pred for row in identify_languages(odd_docs, untrained).collect()
    } == {"und"}
    assert identify_languages(no_docs, untrained).isEmpty()


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'common') AS label"
    )
    sample = sample_per_label(df, 200)
    assert_rows_equal(sample.groupBy("label").count(), [("rare", 7), ("common", 200)])
    assert_rows_equal(sample_per_label(df.repartition(7), 200), sample.collect())
