"""A bit set of 64-bit keys, of bounded size, that lets every task leave out rows early.

It holds every key of a table and, by chance, a few others; a fuller set only leaves out
less. So it never decides a result, only how much is shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB, the most that a task ever gets.
FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame) -> np.ndarray:
    """The bit set of the column ``key`` of a table."""
    place = F.pmod("key", F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(key, {FILTER_BITS}) % 64 AS INT))")
    found = keys.select(F.floor(place / 64).cast("int").alias("block"), bit.alias("bits"))
    found = found.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found["block"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the table that the bit set was made of."""
    place = (keys.view(np.int64) % FILTER_BITS).astype(np.uint64)
    return ((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
