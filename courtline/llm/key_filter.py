"""A filter of fixed size that tells which 64-bit keys may belong to a set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, as a power of two. A fuller filter lets more other keys through, never fewer of its own.
FILTER_BITS = 26


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for the slot of each value of the one bigint column of ``keys``: at most 2**(FILTER_BITS - 6) words."""
    key = F.col(keys.columns[0])
    slot = key.bitwiseAND((1 << FILTER_BITS) - 1)
    words = (
        keys.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(`{keys.columns[0]}` & 63 AS int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that surely aren't in the set."""
    slots = keys.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return table[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1) != 0
