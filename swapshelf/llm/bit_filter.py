"""A size-bounded, single-hash Bloom filter for any number of 64-bit hashes.

Tasks use it to drop most non-matching rows before a join. It has false positives but no false
negatives, so the join still determines the result and a saturated filter only increases shuffle.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate

WORDS_PER_HASH = 8
# 32 MB.
MAX_WORDS = 2**22


class BitFilter(NamedTuple):
    words: np.ndarray

    def passes(self, hashes: np.ndarray | int) -> np.ndarray:
        return self.words[hashes >> 6 & len(self.words) - 1] >> (hashes & 63) & 1 == 1


def build_bit_filter(hashes: DataFrame, count: int) -> BitFilter:
    """Build a filter in Spark from the single-column `hashes`, sized for about `count` values."""
    words = np.zeros(
        min(2 ** (WORDS_PER_HASH * count).bit_length(), MAX_WORDS), np.int64
    )
    if count:
        bits = hashes.toDF("hash").selectExpr(
            f"shiftright(hash, 6) & {len(words) - 1} AS word",
            "shiftleft(1L, hash & 63) AS bit",
        )
        nonzero_words = aggregate(bits, ["word"], bits="bit_or(bit)").toArrow()
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BitFilter(words)
