"""Seed-and-extend matching: index rare n-grams of test items and align texts that contain them."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np

from kerbside.llm.alignment import MATCH, align
from kerbside.llm.hashing import (
    MAX_NGRAM_LENGTH,
    hash_ngrams_up_to,
    hash_words,
    is_run_start,
)

# Kana and Han characters are written without spaces, so each counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_CJK_CHARACTER = re.compile(f"[{_CJK_RANGES}]")
_NON_ASCII_DELIMITER = re.compile(rf"[^\x00-\x7f\w{_CJK_RANGES}]")
_ASCII_DELIMITERS_TO_SPACES = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))

_PREFILTER_SIZE = 1 << 24


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a passage to a test item. Case and punctuation are ignored.

    A seed n-gram starts at every word of an item. It has ``seed_words`` words and is extended, up
    to ``longest_seed`` words, while its total surprisal is below ``seed_bits``.

    Alignment scores +2 per matching word and -1 per substitution, insertion or deletion. A match
    must reach ``min_similarity`` times the score of an exact copy, with the item length capped at
    ``excerpt_words``, so by default 13 consecutive words always qualify. It must also reach the
    score of ``min_match_words`` matching words; shorter items must match in full. Items with fewer
    than ``min_item_words`` words could match by chance and are never reported.
    """

    seed_words: int = 3
    longest_seed: int = 5
    seed_bits: float = 24.0
    min_similarity: float = 0.4
    excerpt_words: int = 32
    min_match_words: int = 8
    min_item_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.longest_seed <= MAX_NGRAM_LENGTH:
            raise ValueError("seed_words or longest_seed is out of range")

    def least_score(self, item_length: int) -> int:
        """Return the minimum alignment score needed to match an item of ``item_length`` words."""
        required_words = self.min_similarity * min(item_length, self.excerpt_words)
        return ceil(MATCH * max(required_words, min(item_length, self.min_match_words)))

    def ngrams(self, words: np.ndarray) -> np.ndarray:
        """Return n-gram hashes indexed by seed length and start. Out-of-bounds n-grams are 0."""
        return hash_ngrams_up_to(words, self.longest_seed)[self.seed_words - 1 :]

    def seeds(self, item: np.ndarray, surprisal: np.ndarray) -> np.ndarray:
        """Return an item's seed hashes in order, given the surprisal of each word hash bucket."""
        if len(item) < max(self.min_item_words, self.seed_words):
            return np.empty(0, np.uint64)
        starts = np.arange(len(item) - self.seed_words + 1)
        cum_bits = np.concatenate([[0], np.cumsum(surprisal[item % len(surprisal)])])
        ends = np.minimum(
            np.searchsorted(cum_bits, cum_bits[starts] + self.seed_bits), len(item)
        )
        lengths = np.clip(ends - starts, self.seed_words, self.longest_seed)
        return self.ngrams(item)[lengths - self.seed_words, starts]


class SeedIndex:
    """An index of the seeds of a bounded number of test items, sorted by hash.

    Each seed is stored once per item, with the word offsets of its first and last occurrences.
    """

    def __init__(
        self, items: Iterable[tuple], surprisal: np.ndarray, rule: ContaminationRule
    ) -> None:
        self.rule = rule
        self.items = [(item_id, tokenize_and_hash(text)) for item_id, text in items]
        seeds_by_item = [rule.seeds(words, surprisal) for _, words in self.items]
        counts = np.fromiter(map(len, seeds_by_item), np.int64)
        keys = np.concatenate([np.empty(0, np.uint64), *seeds_by_item])
        order = np.argsort(keys, kind="stable")
        item_indices = np.repeat(np.arange(len(counts)), counts)[order]
        offsets = order - (np.cumsum(counts) - counts)[item_indices]
        is_first = is_run_start(keys[order]) | is_run_start(item_indices)
        columns = (
            item_indices[is_first],
            offsets[is_first],
            offsets[np.roll(is_first, -1)],
        )
        self.keys = keys[order[is_first]]
        self.seeds = np.stack(columns, 1, dtype=np.int32)
        self.sieve = np.zeros(
            min(_PREFILTER_SIZE, 256 << len(order).bit_length()), bool
        )
        self.sieve[self._slots(self.keys)] = True

    def matches(self, text: str) -> list[tuple]:
        """Return ``(item_id, char_start, char_end, score, similarity)`` per match in ``text``."""
        words = tokenize_and_hash(text)
        matches = []
        for item_idx, start, stop in self._seeded_passages(words):
            item_id, item = self.items[item_idx]
            min_score = self.rule.least_score(len(item))
            passage = words[start:stop]
            passage_words = set(passage.tolist())
            if (
                MATCH * sum(word in passage_words for word in item.tolist())
                >= min_score
            ):
                score, rel_start, rel_end = align(item, passage)
                if score >= min_score:
                    matches.append(
                        (item_id, start + rel_start, start + rel_end, score, len(item))
                    )
        if not matches:
            return []
        tokens = islice(
            _WORD.finditer(_lower_preserving_offsets(text)),
            max(match[2] for match in matches),
        )
        spans = np.fromiter((token.span() for token in tokens), np.dtype((np.int64, 2)))
        return [
            (
                item_id,
                int(spans[start, 0]),
                int(spans[end - 1, 1]),
                score,
                score / (MATCH * length),
            )
            for item_id, start, end, score, length in matches
        ]

    def _seeded_passages(self, words: np.ndarray) -> list[list[int]]:
        """Return item indices with candidate word ranges around seed hits, merging overlaps."""
        keys = self.rule.ngrams(words).ravel()
        hits = np.flatnonzero(self.sieve.take(self._slots(keys)))
        lows, highs = (
            self.keys.searchsorted(keys[hits], side) for side in ("left", "right")
        )
        ranges = set()
        for hit, low, high in np.stack([hits, lows, highs], 1)[lows < highs].tolist():
            for item_idx, first, last in self.seeds[low:high].tolist():
                offset = hit % len(words)
                length = len(self.items[item_idx][1])
                start = offset - last - length // 2
                stop = offset - first + length + length // 2
                ranges.add((item_idx, max(start, 0), stop))

        passages: list[list[int]] = []
        for item_idx, start, stop in sorted(ranges):
            if passages and passages[-1][0] == item_idx and start <= passages[-1][2]:
                passages[-1][2] = max(passages[-1][2], stop)
            else:
                passages.append([item_idx, start, stop])
        return passages

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.sieve) - 1)


def tokenize_and_hash(text: str) -> np.ndarray:
    """Hash each word that ``_WORD`` matches. Splitting bytes is twice as fast as the regex."""
    normalised = _lower_preserving_offsets(text)
    if not normalised.isascii():
        normalised = _CJK_CHARACTER.sub(
            r" \g<0> ", _NON_ASCII_DELIMITER.sub(" ", normalised)
        )
    return hash_words(
        normalised.encode().translate(_ASCII_DELIMITERS_TO_SPACES).split()
    )


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text, preserving character offsets. Only the dotted capital I would expand."""
    return text.replace("İ", "i").lower()
