"""Message-level jobs: de-duplication, quarantine, offsets and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.lines import flight_date, utc_date
from aerotally.operators.messages import COORDS, malformed_messages, split_messages, with_fields, fld
from aerotally.operators.ordering import numbered
from aerotally.plans.common import messages, usable

# Offsets per block when scanning a topic partition in offset order; bounds
# the rows any one task sorts, however long a partition grows.
OFFSET_BLOCK = 1 << 20


def dedupe_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (topic, partition, offset); exact copies collapse."""
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    return messages(spark, tables).select(*cols).distinct()


def split_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Each message's line split the way the original traffic jobs do."""
    return split_messages(messages(spark, tables))


def quarantine_malformed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every unusable message once, with its reason and field count."""
    return malformed_messages(messages(spark, tables))


def dedupe_flight_records(spark: SparkSession, tables: str) -> DataFrame:
    """The latest message per flight (date, carrier, number, origin).

    One aggregation picks, per flight, the greatest (timestamp, topic,
    partition, offset); partial aggregation runs before the shuffle.
    """
    df = with_fields(messages(spark, tables)).where(
        F.col("value").isNotNull() & (F.size("fields") >= 8)
    )
    ident = {
        "flight_date": fld("flight_date"),
        "carrier": fld("carrier"),
        "flight_num": fld("flight_num"),
        "origin": fld("origin"),
    }
    order = F.struct("timestamp", "topic", "partition", "offset")
    payload = F.struct(fld("dest").alias("dest"), F.col("line"))
    best = df.groupBy(*[e.alias(n) for n, e in ident.items()]).agg(
        F.max_by(F.struct(order.alias("o"), payload.alias("p")), order).alias("b")
    )
    return best.select(
        *ident.keys(),
        F.col("b.p.dest").alias("dest"),
        F.col("b.p.line").alias("line"),
        F.col("b.o.topic").alias("topic"),
        F.col("b.o.partition").alias("partition"),
        F.col("b.o.offset").alias("offset"),
        F.col("b.o.timestamp").alias("timestamp"),
    )


def offset_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, times."""
    m = messages(spark, tables).select(*COORDS, "timestamp").distinct()
    return (
        m.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
        .select("topic", "partition", "messages", "min_offset", "max_offset", "missing", "first_ts", "last_ts")
    )


def topic_throughput_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, payload bytes and tombstones per topic per UTC minute."""
    m = messages(spark, tables).select(
        *COORDS, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes"),
        F.col("value").isNull().alias("tomb"),
    ).distinct()
    return m.groupBy("topic", F.window("timestamp", "1 minute").start.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("nbytes").cast("long").alias("bytes"),
        F.count(F.when(F.col("tomb"), 1)).alias("null_values"),
    )


def out_of_order_timestamps(spark: SparkSession, tables: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: messages stamped before an earlier-offset message.

    A running maximum in offset order is computed in two levels: the
    maximum of each offset block, carried forward across blocks, then a
    running maximum inside each block.  No task sorts more than one block.
    """
    m = messages(spark, tables).select(*COORDS, "timestamp").distinct()
    m = m.withColumn("blk", F.floor(F.col("offset") / block))
    tp = ["topic", "partition"]
    blocks = m.groupBy(*tp, "blk").agg(F.max("timestamp").alias("blk_max"))
    carry = blocks.withColumn(
        "carry",
        F.max("blk_max").over(Window.partitionBy(*tp).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*tp, "blk", "carry")
    inner = Window.partitionBy(*tp, "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = m.join(carry, [*tp, "blk"]).withColumn(
        "prev_max", F.greatest(F.max("timestamp").over(inner), F.col("carry"))
    )
    lag_s = (F.unix_micros("prev_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    regress = F.col("prev_max").isNotNull() & (F.col("timestamp") < F.col("prev_max"))
    return scanned.groupBy(*tp).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(regress, 1)).alias("regressions"),
        F.coalesce(F.max(F.when(regress, lag_s)), F.lit(0.0)).alias("max_regression_s"),
    )


def late_message_share_per_topic(spark: SparkSession, tables: str) -> DataFrame:
    """How far flight dates stray from the day their message was stamped.

    Per topic and UTC message day: usable messages with a real flight date
    (each coordinate once), how many name an earlier or a later flight
    date, the share that are late (earlier flight date) and the most days
    late.  A streaming job keyed on flight date needs a watermark at least
    that wide to keep late messages.
    """
    df = usable(
        spark, tables, {"flight_date": flight_date(fld("flight_date"))}, keep=("timestamp",)
    ).where(F.col("flight_date").isNotNull())
    df = df.select(
        "topic", utc_date("timestamp").alias("message_date"), "flight_date"
    ).withColumn("days_late", F.datediff("message_date", "flight_date"))
    return (
        df.groupBy("topic", "message_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("days_late") > 0, 1)).alias("earlier_flight_date"),
            F.count(F.when(F.col("days_late") < 0, 1)).alias("later_flight_date"),
            F.greatest(F.max("days_late"), F.lit(0)).alias("max_days_late"),
        )
        .withColumn("late_share", F.col("earlier_flight_date") / F.col("messages"))
    )


def replay_topics_in_time_order(spark: SparkSession, tables: str) -> DataFrame:
    """All topics merged into one numbered feed, to play the stream again.

    Every message once, malformed ones included, by timestamp, then topic,
    partition and offset.  ``wait_us`` is how long after the message before
    it a message is due.
    """
    columns = ["timestamp", *COORDS, "value"]
    feed = numbered(messages(spark, tables).select(*columns).distinct(), columns[:4], "seq", before={"timestamp": "_before"})
    wait = F.unix_micros("timestamp") - F.unix_micros("_before")
    return feed.select("seq", *COORDS, "value", F.coalesce(wait, F.lit(0)).alias("wait_us"))
