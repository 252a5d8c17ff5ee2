"""Bounded-memory summaries.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Heavy hitters use mergeable Misra-Gries summaries: each task keeps at
  most ``k`` counters while it reads (Arrow batches, vectorised with
  pandas), emits them with the total it decremented, and the summaries
  are merged by a sum.  Each kept counter is a lower bound that misses at
  most ``D`` (the summed decrements, at most N / (k + 1)); adding ``D``
  gives an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, lower long, decrement long, seen long"


def _misra_gries(k: int, column: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        decremented = seen = 0
        for pdf in batches:
            seen += len(pdf)
            batch = pdf[column].value_counts(dropna=False)
            counters = counters.add(batch, fill_value=0).astype("int64")
            if len(counters) > k:
                counters = counters.sort_values(ascending=False, kind="stable")
                cut = int(counters.iloc[k])
                decremented += cut
                counters = counters.iloc[:k] - cut
                counters = counters[counters > 0]
        yield pd.DataFrame(
            {"item": list(counters.index) + [None], "lower": list(counters.values) + [0],
             "decrement": [0] * len(counters) + [decremented], "seen": [0] * len(counters) + [seen]}
        )

    return summarize


def heavy_hitters(items: DataFrame, column: str, share: float) -> DataFrame:
    """Items whose count is at least ``share`` of all rows, with an
    estimated count in [true, true + share * N / 2].

    ``k = ceil(2 / share)`` counters per task bound the error by
    N / (k + 1) < share * N / 2, so every item reaching ``share * N`` is
    kept and no item below ``share * N / 2`` is reported.  The summaries are
    stored once, so counters, error term and N come from the same single pass.
    """
    k = int(-(-2 // share)) if share > 0 else 0
    summaries = items.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(k, column), _SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("item").agg(
        F.sum("lower").alias("lower"), F.sum("decrement").alias("decrement"), F.sum("seen").alias("seen")
    ).checkpoint(eager=True)
    total_decrement = merged.select(F.sum("decrement")).scalar()
    n = merged.select(F.sum("seen")).scalar()
    return merged.where(F.col("item").isNotNull()).select(
        F.col("item").alias(column), (F.col("lower") + total_decrement).cast("long").alias("est_count")
    ).where(F.col("est_count") >= F.lit(share) * n)
