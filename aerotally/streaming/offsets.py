"""Counting every message once, with a state that grows with gaps.

A topic partition numbers its messages without gaps, so what has been read of
it is a few ranges of offsets, however many messages there were.  The ranges
are kept as keyed state; a message inside one of them is a copy, whenever it
arrives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Every 32nd offset belongs together, so 32 tasks can share a busy partition.
# A checkpoint depends on this number.
LANES = 32
LANE = "_lane"
STATE = "firsts array<long>, lasts array<long>"

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks instead of in memory."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def covered(numbers: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which numbers lie in one of the ranges; ranges are ascending and apart."""
    if not len(firsts):
        return np.zeros(len(numbers), bool)
    at = np.searchsorted(firsts, numbers, "right") - 1
    return (at >= 0) & (numbers <= lasts[at])


def extended(numbers: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges after taking in ascending new numbers; ranges that touch become one."""
    breaks = np.flatnonzero(np.diff(numbers) > 1)
    firsts = np.concatenate([firsts, numbers[:1], numbers[breaks + 1]])
    lasts = np.concatenate([lasts, numbers[breaks], numbers[-1:]])
    order = np.argsort(firsts)
    firsts, lasts = firsts[order], lasts[order]
    apart = firsts[1:] > lasts[:-1] + 1
    return firsts[np.append(True, apart)], lasts[np.append(apart, True)]


def new_rows(rows: DataFrame, within: Sequence[str], number: str, lanes: int = 1) -> DataFrame:
    """The rows of a stream whose ``number`` is seen for the first time among rows equal in ``within``.

    Columns pass through pandas, so select the few that are needed, and parse
    numbers that can be null afterwards.  Filter afterwards too: rows that are
    missing here leave gaps.  Of copies in one trigger any stays.
    """

    def first_time(_key, frames, state: GroupState):
        firsts, lasts = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
        for frame in frames:
            numbers, at = np.unique(frame[number].to_numpy() // lanes, return_index=True)
            new = ~covered(numbers, firsts, lasts)
            if new.any():
                firsts, lasts = extended(numbers[new], firsts, lasts)
                yield frame.iloc[np.sort(at[new])].drop(columns=LANE)
        state.update((firsts.tolist(), lasts.tolist()))

    dealt = rows.withColumn(LANE, F.pmod(number, F.lit(lanes)))
    return dealt.groupBy(*within, LANE).applyInPandasWithState(first_time, rows.schema, STATE, "append", GroupStateTimeout.NoTimeout)


def new_messages(records: DataFrame) -> DataFrame:
    """The messages of a stream that are no copies of earlier ones (see ``new_rows``)."""
    return new_rows(records, ("topic", "partition"), "offset", LANES)
