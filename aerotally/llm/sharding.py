"""A reproducible shuffle of a table into shards of equal row counts.

A Feistel network permutes the global row numbers, so the shard and slot of
any row can be computed from its number alone, without sorting the table by a
random key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import numbered

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each number under a key."""
    x = x + np.uint64((key * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Where a shuffle of 0 .. ``total`` - 1 puts each of ``numbers``.

    The network permutes the next power of four; a number that lands at
    ``total`` or beyond is sent through again until it lands below.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> half, x & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, seed * ROUNDS + r) & mask)
        out[todo] = x = (left << half) | right
        todo = todo[x >= total]
    return out.astype(np.int64)


def sharded(rows: DataFrame, by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 .. ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``by`` names the columns that tell rows apart; the same values always give
    the same placement.  Shards differ by one row at most.  Rows equal in
    ``by`` are interchangeable, nulls are values like any other, an empty
    table stays empty, and input columns named like the new ones are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    return (
        numbered(rows, by, "_number")
        .withColumn("_place", place("_number"))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards))
        .drop("_number", "_place")
    )
