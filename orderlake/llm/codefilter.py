"""A table of bits of bounded size that tells most absent 64-bit codes from present ones.

Tasks use it to leave out rows that a later join would drop, before they are
shuffled. It may let absent codes pass, never the reverse, so results don't
depend on it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 16, 27  # 8 KB to 16 MB


class CodeFilter:
    """The codes of ``codes`` (code long), about 32 bits for each of ``expected`` codes, up to 16 MB in all."""

    def __init__(self, codes: DataFrame, expected: int):
        self.shift = 64 - min(MOST_BITS, max(LEAST_BITS, (32 * expected).bit_length()))
        words = (codes.select(F.shiftrightunsigned("code", self.shift).alias("slot"))
                 .selectExpr("shiftright(slot, 6) word", "shiftleft(1L, cast(slot & 63 as int)) bit"))
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (64 - self.shift - 6), np.uint64)
        self.bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        """For each code whether it may be present."""
        slots = codes >> np.uint64(self.shift)
        return (self.bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
