"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from aerotally.operators.messages import distinct_messages, fld
from aerotally.sources.tables import read_table


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """The stored topic export."""
    return read_table(spark, tables, "flight_messages")


def usable(
    spark: SparkSession,
    tables: str,
    columns: Mapping[str, Column] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Usable flight messages, once per coordinate, with chosen columns."""
    return distinct_messages(messages(spark, tables), columns, keep=keep)


def routes(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable messages with their verbatim origin and destination."""
    return usable(spark, tables, {"origin": fld("origin"), "dest": fld("dest")}, keep=keep)
