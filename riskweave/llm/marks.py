"""A table of marks that tells most other hashes from those of a set.

Joining a large table with few wanted hashes moves every row of it, only to drop
most of them. With the marks, the task that makes the rows drops most itself.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

#: The table has 2 ** 27 marks, 16 MB, for a set of any size. Hashes that share a
#: mark pass together, so a larger set lets more others pass but never loses one.
MARK_BITS = 27


def marks_of(hashes: DataFrame) -> Broadcast:
    """The marks of a table's only column, well mixed 64-bit hashes."""
    (column,) = hashes.columns
    mark = F.shiftrightunsigned(column, 64 - MARK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), mark.bitwiseAND(63).cast("int"))
    found = hashes.select(F.shiftright(mark, 6).alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), np.int64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table)


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set."""
    mark = hashes.view(np.uint64) >> np.uint64(64 - MARK_BITS)
    return (table.view(np.uint64)[(mark >> np.uint64(6)).astype(np.int64)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)
