"""A set filter of bounded size that can be sent to every task, however large the set is.

It may take a key for a member that is none, never the other way round.  So it suits
pruning before an exact count: what slips through is counted and dropped later.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_BITS = 1 << 27


def mixed(h: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers, spread evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with two bits per key in ``words``, a power of two of 64-bit words."""

    words: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each unsigned 64-bit key may be a member."""
        last = np.uint64(64 * len(self.words) - 1)
        found = np.ones(len(keys), dtype=bool)
        for bits in (keys & last, (keys >> np.uint64(32)) & last):
            found &= (self.words[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1
        return found


def build_filter(keys: DataFrame, n: int, key: str = "key", most_bits: int = MOST_BITS) -> KeyFilter:
    """A filter of ``n`` evenly spread ``long`` keys; null keys are left out.

    It takes 16 bits per key up to ``most_bits`` (16 MB), and lets more pass beyond that.  Spark
    sets the bits; only the finished words reach the session's process.
    """
    size = min(most_bits, 1 << max(10, (BITS_PER_KEY * n - 1).bit_length()))
    places = F.array(F.col(key).bitwiseAND(size - 1), F.shiftrightunsigned(key, 32).bitwiseAND(size - 1))
    bits = keys.where(F.col(key).isNotNull()).select(F.explode(places).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("word"))
    found = words.toArrow()  # never as Python rows, which would take far more memory
    filled = np.zeros(size >> 6, dtype=np.uint64)
    filled[found["at"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
    return KeyFilter(filled)
