"""Shingle sets, bottom-k sketches, and pairwise comparison of a bounded number of them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from kerbside.llm.hashing import (
    MAX_NGRAM_LENGTH,
    hash_ngrams,
    hash_words,
    sorted_unique,
    is_run_start,
)

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class NearCopyRule:
    """Criteria for treating two texts as near-duplicates.

    Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``percent``. A sketch retains the ``sketch_size`` smallest shingle hashes. The sketch filter's
    false negative rate is below ``miss_chance`` at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= MAX_NGRAM_LENGTH and 0 < self.percent <= 100):
            raise ValueError("shingle_words or percent is out of range")
        if self.least_agreement < 1:
            raise ValueError(
                "sketch_size is too small for this percent and miss_chance"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of shared hashes that a candidate pair needs in a full union sketch."""
        k, p = self.sketch_size, self.percent / 100
        binomial_cdf = accumulate(
            comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. The leading values form the sketch.

        Lowercasing and whitespace splitting are ASCII-only. A text with fewer than
        ``shingle_words`` words produces a single shingle containing all of them.
        """
        word_hashes = hash_words(text.encode().lower().split())
        return sorted_unique(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes))).view(
                np.int64
            )
        )

    def links(self, intersection_size, size_sum):
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def may_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sketches are similar enough to be a near-duplicate candidate pair.

        The smallest hashes across both sketches are a random sample of the set union, and the
        fraction present in both estimates the Jaccard similarity. A sample smaller than
        ``sketch_size`` is the entire union, so the check is then exact.
        """
        merged = np.sort(np.concatenate([left, right]))
        is_first = is_run_start(merged)
        rank = np.cumsum(is_first)
        shared_count = np.count_nonzero(~is_first & (rank <= self.sketch_size))
        if rank[-1] < self.sketch_size:
            return self.links(shared_count, len(merged))
        return shared_count >= self.least_agreement

    def promising(
        self, sketches: Sequence[np.ndarray], pair_mask: np.ndarray
    ) -> set[int]:
        """Return the indexes of sketches that pass ``may_link`` for any pair in ``pair_mask``."""
        sizes = np.array([len(sketch) for sketch in sketches])
        min_overlap = np.minimum(self.percent * sizes // 100, self.least_agreement)
        overlaps = pair_mask & (
            intersection_sizes(sketches) >= np.maximum.outer(min_overlap, min_overlap)
        )
        candidates: set[int] = set()
        for i in np.flatnonzero(overlaps.any(axis=1)).tolist():
            for j in [] if i in candidates else np.flatnonzero(overlaps[i]).tolist():
                if self.may_link(sketches[i], sketches[j]):
                    candidates |= {i, j}
                    break
        return candidates


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), [len(value_set) for value_set in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, columns[-1] + 1 if len(columns) else 0, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMN_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[end - 1] - offset + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - offset] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def iter_spanning_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(node, root)`` for each non-root node; a component's root is its lowest index."""
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        while frontier:
            unvisited[frontier] = False
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited
            ).tolist()
            yield from ((node, root) for node in frontier)
