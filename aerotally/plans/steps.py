"""The steps of the airport ranking job, each run as a batch job.

The streaming ranking reads topics, decodes payloads, picks the airport
fields, counts them, sorts the totals, previews the busiest and upserts
every total into the serving table.  Each step here runs that same
operator over the whole stored export, so a step can be inspected and
checked on its own; the streaming jobs compose the same building blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators import serving
from aerotally.operators import traffic as ops
from aerotally.operators.messages import COORDS, distinct_messages, fld
from aerotally.plans.common import messages, routes, usable
from aerotally.plans.traffic import airport_totals, sorted_airport_totals
from aerotally.sources.topics import parse_topic_list
from aerotally.streaming.sinks import print_rows

# Zero-based index of the origin airport in a flight line.
ORIGIN_INDEX = 6


def topic_source(spark: SparkSession, tables: str, topics: str | None = None) -> DataFrame:
    """Messages of a comma-separated topic list (names exact, repeats
    once), decoded to text; all topics when ``topics`` is None.  The topic
    filter is a plain predicate, so it reaches the Parquet scan."""
    df = messages(spark, tables)
    if topics is not None:
        df = df.where(F.col("topic").isin(parse_topic_list(topics)))
    return _decoded(df)


def message_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each message's payload as text (invalid UTF-8 repaired), key dropped."""
    return _decoded(messages(spark, tables))


def _decoded(df: DataFrame) -> DataFrame:
    """One decoded line per (topic, partition, offset); exact copies once."""
    return distinct_messages(df, {"line": F.col("line")}, usable_only=False)


def field_key(spark: SparkSession, tables: str, index: int = ORIGIN_INDEX) -> DataFrame:
    """The field at a zero-based index of each usable message, weight 1."""
    keyed = usable(spark, tables, {"airport_code": fld(index)})
    return keyed.select(*COORDS, "airport_code", F.lit(1).alias("weight"))


def explode_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Two rows per usable message: its origin and its destination."""
    return ops.explode_endpoints(routes(spark, tables), keep=COORDS)


def union_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Origins UNION ALL destinations: the same rows as
    :func:`explode_endpoints`, built from two projections of one input."""
    return ops.union_endpoints(routes(spark, tables), keep=COORDS)


def result_records(spark: SparkSession, tables: str) -> DataFrame:
    """Airport totals named and typed as serving-table rows
    (``airportcode``, ``flightcount`` as double)."""
    return serving.to_serving_rows(airport_totals(spark, tables))


def console_preview(spark: SparkSession, tables: str, n: int = 10,
                    printer: Callable[[str], None] = print) -> DataFrame:
    """Print the first ``n`` of the sorted totals and return those rows.

    Only ``n`` rows reach the driver; the sort is a top-``n`` per task
    followed by a merge of at most ``n`` rows per task.
    """
    preview = sorted_airport_totals(spark, tables).limit(n)
    print_rows(preview.collect(), f"-- first {n} airports by flights", printer)
    return preview
