"""64-bit hashing of the words and word n-grams in a text."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

MAX_NGRAM_LENGTH = 256

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_FACTORS = np.array(
    [xxh3_64_intdigest(bytes([position])) | 1 for position in range(MAX_NGRAM_LENGTH)],
    np.uint64,
)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes, in order of start position."""
    if not 0 < n <= len(word_hashes):
        return np.empty(0, np.uint64)
    sums = np.correlate(word_hashes, _POSITION_FACTORS[:n])
    return (sums ^ (sums >> np.uint64(32))) * _GOLDEN_RATIO


def hash_ngrams_up_to(word_hashes: np.ndarray, max_n: int) -> np.ndarray:
    """Return a zero-padded row of rolling hashes for each n-gram length from 1 to ``max_n``."""
    table = np.zeros((max_n, len(word_hashes)), np.uint64)
    table[0] = word_hashes
    for offset in range(1, max_n):
        table[offset, :-offset] = (
            table[offset - 1, :-offset] * _GOLDEN_RATIO + word_hashes[offset:]
        )
    return table


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
