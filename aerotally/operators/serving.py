"""The keyed serving table: airport code -> stored total.

Plain Parquet has no MERGE, so an upsert is expressed as a DataFrame: keep
the stored rows whose key is not in the update (left anti join) and add the
update.  Upserting the same totals twice gives the same table, and keys
the update never mentions are kept, never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def to_serving_rows(totals: DataFrame, code: str = "airport_code", count: str = "flight_count",
                    key_col: str = "airportcode", value_col: str = "flightcount") -> DataFrame:
    """Map (code, total) to the serving table's columns, totals as double."""
    return totals.select(F.col(code).alias(key_col), F.col(count).cast("double").alias(value_col))


def upsert(stored: DataFrame, update: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``update`` replace stored rows with equal keys; others stay."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = stored.join(update.select(*keys), keys, "left_anti")
    return kept.unionByName(update.select(*stored.columns))


def diff(stored: DataFrame, computed: DataFrame, key: str = "airport_code") -> DataFrame:
    """Stored vs recomputed values per key: new, stale, same or changed."""
    j = stored.join(computed, key, "full_outer")
    status = (
        F.when(F.col("in_s").isNull(), F.lit("new"))
        .when(F.col("in_c").isNull(), F.lit("stale"))
        .when(F.col("stored") == F.col("computed").cast("double"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(key, "stored", "computed", status.alias("status"))
