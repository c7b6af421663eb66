"""Document quality scoring with a factorisation machine.

The features are a text's hashed words, its structural statistics and optional metadata. Low-rank
feature interactions let the model learn, for example, that a high symbol ratio is normal for only
one source.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.factorisation import FactorisationMachine
from kerbside.llm.frames import flat_map, make_row_udf, sanitize_text
from kerbside.llm.hashing import hash_words, sorted_unique, is_run_start
from kerbside.llm.sampling import sample_per_label

TRAINING_DOCUMENTS = 10_000
HASHED_FEATURES = 1 << 17
RANK = 8

# Byte classes whose relative frequencies are included in a text's structural statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    b"!?",
    string.punctuation.encode().translate(None, b".,!?"),
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with its feature scaling parameters and metadata SQL expressions."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def vector(
        self, words: np.ndarray, statistics: np.ndarray, tags: np.ndarray
    ) -> tuple:
        """Return a sparse feature vector as indices and values. Word features are L2-normalised."""
        indices = np.concatenate(
            [words, tags, HASHED_FEATURES + np.arange(len(statistics))]
        )
        z_scores = (statistics - self.centre) / self.spread
        clipped = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        values = [
            np.full(len(words), max(len(words), 1) ** -0.5),
            np.ones(len(tags)),
            clipped,
        ]
        return indices.astype(np.int32), np.concatenate(values, dtype=np.float32)

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that a row's quality is 1. Null text is scored as empty text."""

        def score_quality(text: str, metadata: list) -> float:
            return self.machine.chance(*self.vector(*extract_features(text, metadata)))

        return make_row_udf(score_quality, "double")(
            sanitize_text(text), _build_metadata_array(self.metadata)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training_documents: int = TRAINING_DOCUMENTS,
    rank: int = RANK,
) -> QualityModel:
    """Train a quality model on at most ``training_documents`` labelled documents.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Other values are ignored, and
    conflicting labels resolve to the minimum. ``metadata`` lists columns of ``docs``, or SQL
    expressions over them, to use as categorical features; null is its own category. If there are
    no labels, every score is 0.5.
    """

    def featurise(label: int, text: str, values: list) -> Iterator[tuple]:
        yield label, *(array.tobytes() for array in extract_features(text, values))

    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Sample both labels as one stratum to preserve the class ratio and keep scores calibrated.
    sampled_labels = sample_per_label(
        valid_labels.withColumn("label", F.lit(0)), training_documents
    )
    inputs = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        _build_metadata_array(metadata).alias("values"),
    )
    training_sample = (
        inputs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max(F.struct("text", "values")).alias("document"))
        .select("quality", "document.*")
    )
    schema = "label int, words binary, statistics binary, tags binary"
    rows = sorted(flat_map(training_sample, featurise, schema).collect())

    features = [
        tuple(map(np.frombuffer, row[1:], (np.int32, float, np.int32))) for row in rows
    ]
    statistics = np.array([x[1] for x in features or [extract_features("", [])]])
    machine = FactorisationMachine(HASHED_FEATURES + statistics.shape[1], rank)
    scale = statistics.std(axis=0) + 0.01
    model = QualityModel(machine, statistics.mean(axis=0), scale, tuple(metadata))
    machine.fit([model.vector(*x) for x in features], [row.label for row in rows])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the ``doc_id`` and quality ``score`` of each row in ``docs``."""
    return docs.select("doc_id", model.score().alias("score"))


def extract_features(
    text: str, metadata: Sequence[str | None]
) -> tuple[np.ndarray, ...]:
    """Return a document's distinct hashed words, structural statistics and hashed metadata."""
    data = text.encode()
    words = hash_words(data.lower().split())
    sorted_words = np.sort(words)
    run_starts = np.flatnonzero(is_run_start(sorted_words))
    lines = data.splitlines()
    word_count = max(len(words), 1)
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )
    statistics = [
        *np.sqrt(class_counts / max(len(data), 1)),
        log1p(len(words)),
        word_count**-0.5,
        log1p(len(data) / word_count),
        log1p(len(words) / max(len(lines), 1)),
        len(run_starts) / word_count,
        np.diff(run_starts, append=len(words)).max(initial=0) / word_count,
        np.count_nonzero(words[1:] == words[:-1]) / word_count,
        len(set(lines)) / max(len(lines), 1),
    ]
    metadata_hashes = hash_words(repr(pair).encode() for pair in enumerate(metadata))
    return (
        _slots(sorted_words[run_starts]),
        np.array(statistics),
        _slots(metadata_hashes),
    )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return sorted_unique((hashes % HASHED_FEATURES).astype(np.int32))


def _build_metadata_array(metadata: Sequence[str]) -> Column:
    return F.array(*(F.expr(expr).cast("string") for expr in metadata)).cast(
        "array<string>"
    )
