"""A bounded-size Bloom filter, built with Spark and probed in tasks with arrays of hashes."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter over 64-bit hashes.

    The low 12 bits of a hash select two bits within a word, and the next bits select the word.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, most_words: int = MAX_FILTER_WORDS) -> "BloomFilter":
        """Build a filter from a materialized hash column. ``most_words`` must be a power of two.

        Too many hashes for that size raise the false positive rate but never cause false negatives.
        """
        num_words = min(2 << hashes.count().bit_length(), most_words)
        mask_sql = "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
        word_masks = (
            hashes.toDF("hash")
            .groupBy(F.shiftright("hash", 12).bitwiseAND(num_words - 1).alias("word"))
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it is definitely not in the filter."""
        masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
        return self.words.take(hashes >> 12 & len(self.words) - 1) & masks == masks
