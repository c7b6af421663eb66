"""Deduplication of lines, paragraphs and passages, keeping only the first occurrence.

Each text is split into normalised units, which are grouped by digest across the corpus. The first
occurrence, ordered by document id and then position, is kept and the rest are removed.

Units are lines or paragraphs of any length. A duplicate passage often starts partway through one,
so word n-grams selected by content alone (winnowing) are also units, and every long passage
contains at least one. Each candidate is then verified against the retained copy, which rules out
hash collisions and extends its boundaries to the exact words where the two texts diverge.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kerbside.llm.frames import (
    join_by_doc_id,
    flat_map,
    make_row_udf,
    sanitize_text,
    texts,
)
from kerbside.llm.hashing import MAX_NGRAM_LENGTH, hash_ngrams, hash_words, is_run_start
from kerbside.workspace import checkpoint

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"

_WORD = re.compile(r"\S+")
_REMOVED_SPANS_TYPE = (
    "array<struct<start: long, end: long, source_id: long, kind: string>>"
)
_LINE, _PASSAGE = "line", "passage"


@dataclass(frozen=True)
class RepeatRule:
    """Duplicate detection settings. Case, Unicode composition and whitespace are ignored.

    ``separator`` is a whitespace regex that ends a line or paragraph. All but the first occurrence
    of each are removed. Raise ``min_line_words`` to let short ones, such as headings, repeat.

    Passages of at least ``passage_words`` words are deduplicated wherever they start; ``None``
    restricts deduplication to whole lines. Passages are detected by n-grams of ``span_words``
    words, so duplicates with a length between the two values may also be removed.
    """

    separator: str = LINE_SEPARATOR
    min_line_words: int = 1
    passage_words: int | None = 50
    span_words: int = 32

    def __post_init__(self) -> None:
        if (
            self.min_line_words < 1
            or self.margin < 0
            or not 0 < self.span_words <= MAX_NGRAM_LENGTH
        ):
            raise ValueError(
                "min_line_words, passage_words or span_words is out of range"
            )

    @property
    def margin(self) -> int:
        """The number of words a duplicate passage can extend past its first or last n-gram."""
        return self.passage_words - self.span_words if self.passage_words else 0


class SegmentedText:
    """A text as word hashes. Units and duplicate spans are half-open ranges of word indices."""

    def __init__(self, text: str, rule: RepeatRule) -> None:
        self.text, self.rule = text, rule
        normalised = unicodedata.normalize("NFC", text).casefold()
        lines = [line.split() for line in re.split(rule.separator, normalised)]
        self.words = hash_words(map(str.encode, chain.from_iterable(lines)))
        self.line_bounds = np.cumsum([0, *map(len, lines)])

    def units(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the digests, starts and ends of all units, sorted by digest and then position."""
        is_long_enough = np.diff(self.line_bounds) >= self.rule.min_line_words
        starts, ends = (
            self.line_bounds[:-1][is_long_enough],
            self.line_bounds[1:][is_long_enough],
        )
        digests = hash_words(self.words[start:end] for start, end in zip(starts, ends))
        if self.rule.passage_words and len(self.words) >= self.rule.passage_words:
            ngram_hashes = hash_ngrams(self.words, self.rule.span_words)
            selected_starts = _window_minima(ngram_hashes, self.rule.margin + 1)
            digests = np.concatenate([digests, ngram_hashes[selected_starts]])
            starts = np.concatenate([starts, selected_starts])
            ends = np.concatenate([ends, selected_starts + self.rule.span_words])
        order = np.argsort(digests, kind="stable")
        return digests[order].view(np.int64), starts[order], ends[order]

    def inner_repeats(self) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, kind)`` for each span that also occurs earlier in this text."""
        digests, starts, ends = self.units()
        is_first = is_run_start(digests)
        origins = starts[is_first][np.cumsum(is_first) - 1]
        runs: list[list[int]] = []
        for start, end, origin in sorted(
            np.stack([starts, ends, origins], 1)[~is_first].tolist()
        ):
            if (
                runs
                and start <= runs[-1][1]
                and self._recurs(runs[-1][1], end, runs[-1][2])
            ):
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end, start - origin])
        for start, end, lag in runs:
            if confirmed := self.confirm(
                start, end, self.evidence(start - lag, end - lag)
            ):
                yield confirmed

    def evidence(self, start: int, end: int) -> tuple[bytes, bytes, bytes]:
        """Return a span's 128-bit digest and 32-bit hashes of the words before and after it.

        The context hashes on each side are ordered outwards from the span.
        """
        before = self.words[max(start - self.rule.margin, 0) : start][::-1]
        after = self.words[end : end + self.rule.margin]
        context_hashes = (
            context.astype(np.uint32).tobytes() for context in (before, after)
        )
        return xxh3_128_digest(self.words[start:end]), *context_hashes

    def confirm(
        self, start: int, end: int, source: tuple
    ) -> tuple[int, int, str] | None:
        """Verify a candidate span against ``source``, the ``evidence`` of the retained copy.

        Return the span to remove and its kind, or ``None`` if it doesn't match.
        """
        digest, before, after = self.evidence(start, end)
        if digest != source[0]:
            return None
        match_start = start - _common_prefix_length(before, source[1])
        match_end = end + _common_prefix_length(after, source[2])
        is_line_aligned = self._is_line_bound(start) and self._is_line_bound(end)
        min_words = self.rule.passage_words if is_line_aligned else self.rule.span_words
        if self.rule.passage_words and match_end - match_start >= min_words:
            return match_start, match_end, _PASSAGE
        # A whole line in one row may be only part of a line in another row with the same doc_id.
        return (start, end, _LINE) if is_line_aligned else None

    def without(self, spans: list[tuple]) -> tuple[str, list[tuple]]:
        """Remove the given ``(start, end, kind, source_id)`` word spans.

        Return the remaining text and the removed character spans. Overlapping or adjacent passages
        are merged and attributed to the earliest source. Lines, or the parts of them outside all
        passages, are reported separately, each with its own source.
        """
        lines, passages = (
            [span for span in spans if span[2] == kind] for kind in (_LINE, _PASSAGE)
        )
        label_ids: dict[tuple | None, int] = {None: 0}
        word_labels = np.zeros(len(self.words), np.int64)
        for start, end, kind, source_id in [
            *sorted(lines, reverse=True),
            *_merge_spans(passages),
        ]:
            word_labels[start:end] = label_ids.setdefault(
                (source_id, kind), len(label_ids)
            )
        bounds = np.flatnonzero(np.diff(word_labels, prepend=0, append=0)).tolist()

        text, labels = self.text, list(label_ids)
        word_offsets = chain.from_iterable(word.span() for word in _WORD.finditer(text))
        gaps = np.fromiter(chain([0], word_offsets, [len(text)]), np.int64).reshape(
            -1, 2
        )
        removed = []
        for is_removed, runs in groupby(
            pairwise(bounds), lambda run: word_labels[run[0]] > 0
        ):
            if is_removed:
                starts, ends = map(list, zip(*runs))
                char_start, char_end = self._extent(gaps, starts[0], ends[-1])
                char_spans = pairwise(
                    [char_start, *gaps[starts[1:], 1].tolist(), char_end]
                )
                removed += [
                    (*span, *labels[i])
                    for span, i in zip(char_spans, word_labels[starts])
                ]
        offsets = [0, *(offset for span in removed for offset in span[:2]), len(text)]
        return "".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2])), removed

    def _extent(
        self, gaps: np.ndarray, word_start: int, word_end: int
    ) -> tuple[int, int]:
        """Convert a word span to a character span, given the whitespace ``gaps`` between words.

        The span includes the whitespace on the side with fewer line breaks, so that removing it
        doesn't join separate lines.
        """
        (left, start), (stop, right) = (
            gaps[word_start].tolist(),
            gaps[word_end].tolist(),
        )
        if word_start == 0:
            return left, right
        keep_trailing = self.text.count("\n", stop, right) > self.text.count(
            "\n", left, start
        )
        return (
            (left, stop)
            if word_end == len(self.words) or keep_trailing
            else (start, right)
        )

    def _is_line_bound(self, word_idx: int) -> bool:
        return (
            self.line_bounds[self.line_bounds.searchsorted(word_idx, "right") - 1]
            == word_idx
        )

    def _recurs(self, start: int, end: int, lag: int) -> bool:
        return (
            self.words[start:end].tobytes()
            == self.words[start - lag : end - lag].tobytes()
        )


def remove_repeats(
    docs: DataFrame, rule: RepeatRule = RepeatRule(), record_as: str | None = "removed"
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows and columns of ``docs``.

    The ``record_as`` column, which replaces any existing column of that name, lists the removed
    spans: ``start`` and ``end`` in code points of the original text, the ``source_id`` of the
    document with the first occurrence, and the ``kind``: "passage", or "line" for whole lines
    outside any duplicate passage. Null text stays null. Rows with a null ``doc_id`` are only
    deduplicated internally, and rows that share a ``doc_id`` aren't compared with each other.
    """

    def deduplicate_text(
        doc_id: int | None, text: str, repeats: list[dict] | None
    ) -> tuple:
        if not text:
            return None, []
        segmented = SegmentedText(text, rule)
        spans = [(*repeat, doc_id) for repeat in segmented.inner_repeats()]
        for start, end, source_id, *evidence in (
            repeat.values() for repeat in repeats or ()
        ):
            if confirmed := segmented.confirm(start, end, evidence):
                spans.append((*confirmed, source_id))
        return segmented.without(spans) if spans else (None, [])

    repeats = checkpoint(
        _find_repeats_by_document(texts(docs).filter("doc_id IS NOT NULL"), rule)
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    deduplicate_udf = make_row_udf(
        deduplicate_text, f"text string, removed {_REMOVED_SPANS_TYPE}"
    )
    input_text = sanitize_text(
        F.expr("if(repeats IS NOT NULL OR doc_id IS NULL, row.text, NULL)")
    )
    deduplicated = rows.join(repeats.hint("merge"), "doc_id", "left").select(
        "row", deduplicate_udf("doc_id", input_text, "repeats").alias("cut")
    )
    row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    if record_as:
        row = row.withField(record_as, F.col("cut.removed"))
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_repeats_by_document(docs: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return each document with candidate duplicates, and its ``repeats`` of earlier documents."""

    def extract_distinct_units(doc_id: int, text: str) -> Iterator[tuple]:
        digests, starts, ends = SegmentedText(text, rule).units()
        is_first = is_run_start(digests)
        yield doc_id, digests[is_first], (starts << 32 | ends)[
            is_first
        ], not is_first.all()

    schema = (
        "doc_id long, digest array<long>, place array<long>, repeats_itself boolean"
    )
    units = checkpoint(flat_map(docs, extract_distinct_units, schema))
    return (
        _with_evidence(docs, _find_duplicate_runs(units), rule)
        .unionByName(
            units.filter("repeats_itself").select("doc_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(F.collect_list("repeat").alias("repeats"))
    )


def _find_duplicate_runs(units: DataFrame) -> DataFrame:
    """Return contiguous runs of duplicate units, each with its span in one earlier document."""
    units = units.selectExpr("doc_id", "inline(arrays_zip(digest, place))")
    first_occurrences = units.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("place", "doc_id").alias("source_place"),
        F.count("*").alias("copies"),
    )
    duplicates = (
        units.join(
            checkpoint(first_occurrences.filter("copies > 1").drop("copies")), "digest"
        )
        .filter("doc_id != source_id")
        .selectExpr(
            "doc_id",
            "source_id",
            "shiftright(source_place, 32) - shiftright(place, 32) AS shift",
            "shiftright(place, 32) AS first",
            "place & 4294967295 AS end",
        )
        .distinct()
    )
    window = Window.partitionBy("doc_id", "source_id", "shift").orderBy("first", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        duplicates.withColumn("after_gap", F.col("first") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
    )
    return checkpoint(
        runs.selectExpr(
            "doc_id",
            "first",
            "end",
            "source_id",
            "first + shift AS since",
            "end + shift AS until",
        )
    )


def _with_evidence(docs: DataFrame, runs: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return each run's ``doc_id`` and a ``repeat`` struct with the source span's ``evidence``."""

    def compute_evidence(
        source_id: int, text: str, ranges: list[list[int]]
    ) -> Iterator[tuple]:
        source = SegmentedText(text, rule)
        for start, end in ranges:
            yield source_id, start, end, *source.evidence(start, end)

    spans = runs.groupBy("source_id").agg(
        F.collect_set(F.array("since", "until")).alias("ranges")
    )
    evidence = flat_map(
        join_by_doc_id(
            docs, checkpoint(spans.withColumnRenamed("source_id", "doc_id"))
        ),
        compute_evidence,
        "source_id long, since long, until long, proof binary, before binary, after binary",
    )
    repeat = F.struct("first", "end", "source_id", "proof", "before", "after")
    joined = runs.join(checkpoint(evidence.distinct()), ["source_id", "since", "until"])
    return joined.select("doc_id", repeat.alias("repeat"))


def _merge_spans(spans: list[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent spans of a single kind, keeping the lowest source id."""
    merged: list[list] = []
    for start, end, kind, source_id in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
            merged[-1][3].add(source_id)
        else:
            merged.append([start, end, kind, {source_id}])
    return [
        (start, end, kind, min(source_ids)) for start, end, kind, source_ids in merged
    ]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of values that are the minimum of at least one sliding window."""
    minima = _sliding_window_reduce(values, width, np.minimum)
    padding = np.zeros(width - 1, values.dtype)
    max_minima = _sliding_window_reduce(
        np.concatenate([padding, minima, padding]), width, np.maximum
    )
    return np.flatnonzero(values == max_minima)


def _sliding_window_reduce(
    values: np.ndarray, width: int, reducer: np.ufunc
) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the common prefix, in 32-bit values."""
    count = min(len(left), len(right)) // 4
    mismatches = np.frombuffer(left, np.uint32, count) != np.frombuffer(
        right, np.uint32, count
    )
    return int(mismatches.argmax()) if mismatches.any() else count
