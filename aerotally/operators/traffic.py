"""Airport traffic: endpoints, counts, rankings.

Counting is a two-phase hash aggregate (partial counts per task, then a
shuffle of one row per airport per task), so a hub airport holding a large
share of all flights never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_endpoints(
    df: DataFrame,
    origin: str = "origin",
    dest: str = "dest",
    out: str = "airport_code",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per flight endpoint: origin and destination, in one pass."""
    return df.select(*keep, F.explode(F.array(F.col(origin), F.col(dest))).alias(out))


def union_endpoints(
    df: DataFrame,
    origin: str = "origin",
    dest: str = "dest",
    out: str = "airport_code",
    keep: Sequence[str] = (),
) -> DataFrame:
    """UNION ALL of the origin column and the destination column.

    Same multiset as :func:`explode_endpoints`; it scans its input twice, so
    :func:`explode_endpoints` is preferred on large inputs.
    """
    return df.select(*keep, F.col(origin).alias(out)).unionByName(
        df.select(*keep, F.col(dest).alias(out))
    )


def count_by_key(df: DataFrame, keys: Sequence[str] | str, name: str = "flight_count") -> DataFrame:
    """Rows per key (partial + final hash aggregate)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def departures_arrivals(df: DataFrame, origin: str = "origin", dest: str = "dest") -> DataFrame:
    """Per airport: departures, arrivals and their sum, in one aggregation."""
    ends = df.select(
        F.explode(
            F.array(
                F.struct(F.col(origin).alias("airport_code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col(dest).alias("airport_code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.groupBy("airport_code")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("total", F.col("departures") + F.col("arrivals"))
    )


def busiest_first(count: str = "flight_count", code: str = "airport_code") -> list[Column]:
    """Ranking order: count descending, then code ascending by bytes."""
    return [F.col(count).desc(), F.col(code).asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k (ties cut by order).

    Planned as a TakeOrderedAndProject: each task keeps its own k best and
    only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Ranks 1..k within each group (row_number, ties cut by order)."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
