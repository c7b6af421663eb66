"""Homomorphic multiset fingerprints of documents.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the lane-wise sum of
these vectors modulo 2^32. Paragraph order doesn't matter, but multiplicity does. A stored
fingerprint can be updated incrementally from just the inserted or deleted paragraphs, and document
fingerprints sum to the fingerprint of their source or of the whole corpus.

A paragraph's lanes are small, zero-centred integers. That makes the sum a random projection of the
paragraph counts, so two fingerprints also estimate how many paragraphs their texts share. The risk
of accidental collisions is negligible, but the hash isn't designed to resist adversarial input.
"""

import re
from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.frames import iter_chunks, make_row_udf, sanitize_text

NUM_LANES = 128
PARAGRAPH_DELIMITER = r"\n"

_LANE_DTYPE = np.dtype(">i4")
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint_documents(
    docs: DataFrame, delimiter: str = PARAGRAPH_DELIMITER
) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of each row in ``docs``."""
    return docs.select("doc_id", fingerprint("text", delimiter).alias("fingerprint"))


def sum_fingerprints(
    df: DataFrame, keys: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Sum the ``fingerprint`` column grouped by ``keys``, including null keys.

    Two versions of a corpus have equal sums if they contain the same paragraphs, regardless of
    document boundaries. Each row counts ``weight`` times; a null fingerprint or weight contributes
    nothing. Lanes are aggregated map-side, so groups can be arbitrarily large.
    """
    parse_lane_sql = "lane -> shiftright(shiftleft(bigint(conv(lane, 16, 10)), 32), 32)"
    terms = df.select(
        F.struct(*keys).alias("keys"),
        F.expr(
            f"transform(regexp_extract_all(fingerprint, '.{{8}}', 0), {parse_lane_sql}) AS lanes"
        ),
        F.lit(weight).cast("long").alias("copies"),
    )
    sums_sql = ", ".join(f"sum(lanes[{lane}] * copies)" for lane in range(NUM_LANES))
    hex_sql = "total -> format_string('%08x', nvl(total, 0) & 4294967295)"
    groups = terms.groupBy(*(F.col("keys")[key].alias(key) for key in keys))
    return groups.agg(
        F.expr(
            f"array_join(transform(array({sums_sql}), {hex_sql}), '') AS fingerprint"
        )
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, delimiter: str = PARAGRAPH_DELIMITER
) -> DataFrame:
    """Apply a change log, in any order, and return each ``doc_id`` with its new ``fingerprint``.

    A change has a ``doc_id``, a ``text`` and the number of ``copies`` of its paragraphs inserted
    (negative for deletions). Documents missing from ``snapshot`` start empty. In both inputs,
    duplicate rows each count, and rows with a null ID are treated as one document.
    """
    deltas = changes.select("doc_id", fingerprint("text", delimiter), "copies")
    terms = snapshot.selectExpr("doc_id", "fingerprint", "1L AS copies").union(deltas)
    return sum_fingerprints(terms, ["doc_id"], F.col("copies"))


def fingerprint(text: str | Column, delimiter: str = PARAGRAPH_DELIMITER) -> Column:
    """Compute a text's fingerprint, encoded as 8 hex digits per lane.

    Paragraphs are split on the regex ``delimiter``. Surrounding whitespace and blank paragraphs are
    ignored, so null, empty and blank texts all have the zero fingerprint.
    """

    def hash_paragraphs(text: str) -> str:
        return _encode_fingerprint(_sum_paragraph_hashes(text, delimiter))

    return make_row_udf(hash_paragraphs, "string")(sanitize_text(text))


def update_fingerprint(
    current: str | Column,
    inserted: str | Column | None = None,
    deleted: str | Column | None = None,
    delimiter: str = PARAGRAPH_DELIMITER,
) -> Column:
    """Add the paragraphs of ``inserted`` to a fingerprint and subtract those of ``deleted``.

    A null fingerprint represents empty text, and a null text is a no-op.
    """

    def update(current: str | None, inserted: str, deleted: str) -> str:
        added, removed = (
            _sum_paragraph_hashes(text, delimiter) for text in (inserted, deleted)
        )
        return _encode_fingerprint(_decode_fingerprint(current) + added - removed)

    changes = (
        F.lit("") if text is None else sanitize_text(text)
        for text in (inserted, deleted)
    )
    return make_row_udf(update, "string")(current, *changes)


def estimate_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share from their fingerprints.

    This is the Dice coefficient of the paragraph counts, with a standard error of at most 0.09, and
    is exactly 1 only for equal fingerprints. A null fingerprint represents empty text.
    """

    def compare(left: str | None, right: str | None) -> float:
        a = _decode_fingerprint(left).astype(float)
        b = _decode_fingerprint(right).astype(float)
        sq_distance = (a - b) @ (a - b)
        sq_norm_sum = a @ a + b @ b
        return max(1 - sq_distance / sq_norm_sum, 0.0) if sq_distance else 1.0

    return make_row_udf(compare, "double")(left, right)


def _sum_paragraph_hashes(text: str, delimiter: str) -> np.ndarray:
    """Sum paragraph hashes lane-wise, mapping each hash byte to an odd integer from -255 to 255."""
    total = np.zeros(NUM_LANES, np.int64)
    paragraphs = filter(None, map(str.strip, re.split(delimiter, text)))
    for batch in iter_chunks(paragraphs, _PARAGRAPH_BATCH_SIZE):
        hashes = b"".join(
            [shake_128(paragraph.encode()).digest(NUM_LANES) for paragraph in batch]
        )
        sums = (
            np.frombuffer(hashes, np.uint8)
            .reshape(-1, NUM_LANES)
            .sum(axis=0, dtype=np.int64)
        )
        total += 2 * sums - 255 * len(batch)
    return total


def _decode_fingerprint(encoded: str | None) -> np.ndarray:
    if encoded is None:
        return np.zeros(NUM_LANES, np.int64)
    return np.frombuffer(bytes.fromhex(encoded), _LANE_DTYPE).astype(np.int64)


def _encode_fingerprint(lanes: np.ndarray) -> str:
    return lanes.astype(_LANE_DTYPE).tobytes().hex()
