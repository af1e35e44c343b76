"""A Bloom filter of bounded size, built by Spark and probed in tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. Exceeding capacity only produces more false positives, which a downstream join removes.
MAX_WORDS = 1 << 22

# Each key sets four bits in one 64-bit word. Its lowest 24 bits select the bits; the next bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A set of uniformly hashed 64-bit keys that allows false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> "BloomFilter":
        words = np.zeros(min(1 << (8 * df.count()).bit_length(), MAX_WORDS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key_col}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word_index = F.expr(
            f"shiftright({key_col}, {_WORD_SHIFT}) & {len(words) - 1}"
        ).alias("place")
        word_masks = (
            df.groupBy(word_index)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def matches(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the signed keys that may be in the set."""
        words = self.words[keys >> _WORD_SHIFT & len(self.words) - 1]
        candidates = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                words[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
