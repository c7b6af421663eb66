"""Language identification using error-correcting output codes.

Each language is assigned a codeword. For each bit, a logistic classifier over hashed character
n-grams separates the languages that have the bit set from the rest. The predicted language is the
one whose codeword is nearest to the predicted bits under loss-weighted decoding (Escalera, Pujol
and Radeva, 2008), which weights each bit's loss by its observed reliability for that language.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.frames import flat_map, make_row_udf, sanitize_text
from kerbside.llm.hashing import is_run_start
from kerbside.llm.sampling import choose_num_epochs, sample_per_label

UNDETERMINED = "und"

DOCUMENTS_PER_LANGUAGE = 400
NGRAM_LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 17

# Augment each training text with excerpts of these lengths so the model handles short texts too.
_EXCERPT_CHARACTERS = (15, 30, 60, 200)
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXHAUSTIVE_CODE_LIMIT = 6
_LEARNING_RATE = 2.0


class Features(NamedTuple):
    """Sparse vector of hashed n-grams and the square roots of their relative frequencies.

    Square-root scaling lets a text's majority language dominate, but not one highly repeated word.
    """

    ngrams: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Per-language +1/-1 codewords and bit reliabilities, and per-n-gram classifier weights."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as a softmax over the negated weighted codeword losses."""
        losses = np.logaddexp(0, -self.codewords * margins)
        distances = (self.reliability * losses).sum(axis=1) * len(margins)
        likelihoods = np.exp(distances.min() - distances)
        return likelihoods / likelihoods.sum()

    def identify(
        self, text: str | Column = "text", min_score_gap: float = 0.2
    ) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

        A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties go
        to the language that sorts first. Null texts and texts without letters are labelled ``und``
        with score 0 and marked ambiguous, as is every text if the model has no languages.
        """
        letter_mask = build_letter_mask()

        def identify_language(text: str) -> tuple:
            features = extract_ngram_features(text, letter_mask)
            if not len(features.ngrams) or not self.languages:
                return UNDETERMINED, 0.0, None, True
            probs = self.decode(_compute_margins(self.weights, features))
            best, *others = np.argsort(-probs, kind="stable").tolist()
            if not others:
                return self.languages[best], 1.0, None, False
            is_ambiguous = bool(probs[best] - probs[others[0]] < min_score_gap)
            return (
                self.languages[best],
                float(probs[best]),
                self.languages[others[0]],
                is_ambiguous,
            )

        schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
        return make_row_udf(identify_language, schema)(sanitize_text(text))


def train_language_model(
    docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the ``text`` of at most ``documents_per_language`` rows per ``lang``.

    Rows with no id, no language or no letters are ignored.
    """
    letter_mask = build_letter_mask()

    def generate_examples(doc_id: int, language: str, text: str) -> Iterator[tuple]:
        rng = np.random.default_rng(len(text))
        starts = [rng.integers(max(len(text) - n, 0) + 1) for n in _EXCERPT_CHARACTERS]
        excerpts = [
            text[start : start + n] for start, n in zip(starts, _EXCERPT_CHARACTERS)
        ]
        for part in text, *excerpts:
            ngrams, values = extract_ngram_features(part, letter_mask)
            if len(ngrams):
                yield language, ngrams.tobytes(), values.tobytes()

    labelled = docs.select(
        "doc_id", F.col("lang").cast("string").alias("label"), sanitize_text()
    )
    sample = sample_per_label(labelled, documents_per_language)
    schema = "language string, ngrams binary, values binary"
    rows = sorted(flat_map(sample, generate_examples, schema).collect())
    languages, classes = np.unique([row.language for row in rows], return_inverse=True)
    features = [
        Features(*map(np.frombuffer, row[1:], (np.uint32, np.float32))) for row in rows
    ]
    return _fit(languages.tolist(), classes, features)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.identify`` fields for each row of ``docs``."""
    return docs.select("doc_id", model.identify().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: list[str] | None = None
) -> DataFrame:
    """Keep rows unambiguously in one of ``languages`` (default: any), preserving all columns."""
    allowed = model.languages if languages is None else languages
    predictions = docs.select(
        F.struct("*").alias("row"), model.identify().alias("found")
    )
    is_allowed = F.col("found.lang_pred").isin(allowed) & ~F.col("found.ambiguous")
    return predictions.filter(is_allowed).select("row.*")


def codewords(n_classes: int) -> np.ndarray:
    """Build the code matrix, with one row of +1/-1 values per language.

    With few languages, use an exhaustive code with one bit per binary split. Otherwise, pick the
    best-separated code from a set of random candidates with balanced bits.
    """
    if n_classes <= _EXHAUSTIVE_CODE_LIMIT:
        splits = np.arange(1, 2 ** max(n_classes - 1, 0))
        return 2.0 * (splits >> np.arange(n_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(n_classes)
    balanced = np.tile(
        2.0 * (np.arange(n_classes)[:, None] % 2) - 1, ceil(10 * log2(n_classes))
    )
    candidates = (rng.permuted(balanced, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


def build_letter_mask() -> np.ndarray:
    """Return a boolean array, indexed by Unicode code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def extract_ngram_features(text: str, letter_mask: np.ndarray) -> Features:
    """Extract hashed character n-grams after lowercasing and collapsing non-letters to a space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = letter_mask.take(codes)
    if not is_letter.any():
        return Features(np.empty(0, np.uint32), np.empty(0, np.float32))
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    codes = np.where(is_letter, codes, np.uint32(ord(" ")))[keep_mask]
    hashes = [codes * _NGRAM_HASH_MULTIPLIER]
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes.append((hashes[-1][:-1] + codes[length - 1 :]) * _NGRAM_HASH_MULTIPLIER)
    ngram_hashes = np.concatenate([hashes[length - 1] for length in NGRAM_LENGTHS])
    sorted_ids = np.sort(ngram_hashes >> np.uint32(32 - FEATURE_BITS))
    run_starts = np.flatnonzero(is_run_start(sorted_ids))
    frequencies = np.diff(run_starts, append=len(sorted_ids)) / len(sorted_ids)
    return Features(sorted_ids[run_starts], np.sqrt(frequencies, dtype=np.float32))


def _compute_margins(weights: np.ndarray, features: Features) -> np.ndarray:
    return features.values @ weights.take(features.ngrams, 0)


def _fit(
    languages: list[str], classes: np.ndarray, examples: list[Features]
) -> LanguageModel:
    """Fit all bit classifiers at once with stochastic gradient descent.

    The first epoch doubles as progressive validation: each example is scored before its update,
    and the correct predictions determine the reliability of each bit for each language.
    """
    code = codewords(len(languages))
    weights = np.zeros((1 << FEATURE_BITS, code.shape[1]), np.float32)
    correct = np.ones_like(code)
    rng = np.random.default_rng(0)
    epochs = choose_num_epochs(len(examples))
    for epoch in range(epochs):
        learning_rate = _LEARNING_RATE * (1 - epoch / epochs)
        for index in rng.permutation(len(examples)):
            features = examples[index]
            bits = code[classes[index]]
            signed_margins = bits * _compute_margins(weights, features)
            if epoch == 0:
                correct[classes[index]] += signed_margins > 0
            error = np.exp(-np.logaddexp(0, signed_margins))
            step = (learning_rate * bits * error).astype(np.float32)
            weights[features.ngrams] += np.outer(features.values, step)
    return LanguageModel(
        languages, code, correct / correct.sum(axis=1, keepdims=True), weights
    )
