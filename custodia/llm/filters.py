"""A bitmap of fixed size that tells whether a 64-bit key may be in a table.

Its size never depends on the data, so it can go to every task. It only spares
work: a key that it lets through by chance is dropped by the join behind it.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def key_bitmap(keys: DataFrame, key: Column) -> Broadcast:
    """Bitmap (4 MB) of the values of ``key``, a long, on every executor."""
    bit = F.pmod(key, F.lit(BITS))
    cells = keys.select(F.shiftright(bit, 6).alias("cell"), (bit % 64).cast("int").alias("bit")).groupBy("cell").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Mask of the ``keys`` (64-bit) whose bit is set."""
    bit = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (bitmap.view(np.uint64)[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
