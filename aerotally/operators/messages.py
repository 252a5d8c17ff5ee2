"""Message-bus records: decoding, splitting, de-duplication, malformed rows.

A message is identified by (topic, partition, offset).  Exports can hold
exact copies of a message; every job counts a message once.  Deduplication
shuffles on the coordinates, which spread evenly (no hot key), and each job
projects the few columns it needs *before* that shuffle so the exchange
carries short strings rather than whole payloads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.lines import decode_utf8, field, has_min_fields, is_usable, java_split

COORDS = ["topic", "partition", "offset"]


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``line`` (decoded value) and ``fields`` (the split line)."""
    return messages.withColumn("line", decode_utf8("value")).withColumn(
        "fields", java_split("line")
    )


def fld(name_or_index: str | int) -> Column:
    """A field of the ``fields`` column added by :func:`with_fields`."""
    return field(F.col("fields"), name_or_index)


def usable_predicate() -> Column:
    """Rows whose value is present and splits into at least eight fields."""
    return F.col("value").isNotNull() & has_min_fields("line")


def distinct_messages(
    messages: DataFrame,
    columns: Mapping[str, Column] | None = None,
    *,
    usable_only: bool = True,
    keep: tuple[str, ...] = (),
    tasks: int | None = None,
) -> DataFrame:
    """One row per (topic, partition, offset) with the named columns.

    ``columns`` maps output names to expressions over ``line``/``fields``
    (use :func:`fld`); ``keep`` passes raw message columns through.  With
    ``usable_only`` malformed messages are dropped before the shuffle.
    ``tasks`` sets how many tasks share the rows, where the steps after this
    one need memory for each row.
    """
    df = with_fields(messages)
    if usable_only:
        df = df.where(usable_predicate())
    cols = [F.col(c) for c in COORDS] + [F.col(c) for c in keep]
    cols += [expr.alias(name) for name, expr in (columns or {}).items()]
    # Copies are equal in every column, so grouping on all projected columns
    # keeps one row per coordinate and runs as a hash aggregate.
    df = df.select(*cols)
    return (df.repartition(tasks, *COORDS) if tasks else df).distinct()


def distinct_values(
    messages: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per byte-identical usable value (retries and copies once)."""
    df = messages.where(F.col("value").isNotNull()).select("value").distinct()
    df = with_fields(df).where(usable_predicate())
    cols = [F.col("line")] + [expr.alias(name) for name, expr in (columns or {}).items()]
    return df.select(*cols)


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages the traffic jobs cannot use, once per coordinate, with reason.

    ``null_value`` for a null payload, else ``too_few_fields`` when the split
    line has under eight fields.  ``n_fields`` is 0 for null payloads.
    """
    df = with_fields(messages).where(~usable_predicate())
    return df.select(
        *COORDS,
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .otherwise(F.lit("too_few_fields"))
        .alias("reason"),
        F.coalesce(F.size("fields"), F.lit(0)).cast("int").alias("n_fields"),
        F.col("line"),
    ).distinct()


def split_messages(messages: DataFrame) -> DataFrame:
    """Every message once, with its split fields and their count."""
    df = with_fields(messages.select(*COORDS, "value").distinct())
    return df.select(
        *COORDS,
        F.coalesce(F.size("fields"), F.lit(0)).cast("int").alias("n_fields"),
        F.col("fields"),
    )


def unsent_lines(lines: DataFrame, values: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose ``line`` is no message's ``value``, byte for byte.

    Rows meet by a hash of eight bytes, on which both sides are sorted, and
    are compared in full where it agrees.  A text that many lines share is one
    value on the other side.
    """
    told = values.where(F.col("value").isNotNull()).distinct().select(F.xxhash64("value").alias("_hash"), "value")
    sent = F.encode("line", "UTF-8")
    asked = lines.withColumn("_own", F.xxhash64(sent))
    # Written as "not different", so that the texts don't become sort keys.
    return asked.join(told, (F.col("_own") == F.col("_hash")) & ~(sent != F.col("value")), "left_anti").drop("_own")
