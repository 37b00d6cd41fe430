"""A set of hashes as a bitmap of fixed size, small enough for every task at any scale.

A hash that was put in is always found.  Another one may be found by mistake, the more often the fuller the
map is, so what passes must be checked exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bitmap(hashes: DataFrame, column: str = "hash") -> np.ndarray:
    """The bitmap of a column of 64-bit hashes: 8 MB, whatever the table holds."""
    place = F.col(column).bitwiseAND(F.lit(BITS - 1))
    words = hashes.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    ).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags the hashes (unsigned 64 bits) that were put in, and few others."""
    place = hashes & np.uint64(BITS - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
