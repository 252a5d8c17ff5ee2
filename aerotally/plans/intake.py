"""What each recorded consumer launch read from the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.lines import utc_date
from aerotally.operators.messages import COORDS, fld, usable_predicate, with_fields
from aerotally.plans.common import messages
from aerotally.sources.tables import read_table


def _segments(runs: DataFrame) -> DataFrame:
    """Cut the timeline at every launch and stop time.

    Segment 0 is everything before the first cut; segment k (k >= 1) runs
    from the k-th cut up to the next one (or forever).
    """
    cuts = runs.select(F.explode(F.array("started_at", "stopped_at")).alias("cut")).where(F.col("cut").isNotNull()).distinct()
    w = Window.orderBy("cut")  # a handful of rows: one per launch or stop
    segs = cuts.select(F.row_number().over(w).alias("seg"), F.col("cut").alias("lo"), F.lead("cut").over(w).alias("hi"))
    head = segs.where(F.col("seg") == 1).select(F.lit(0).alias("seg"), F.lit(None).cast("timestamp").alias("lo"),
                                                F.col("lo").alias("hi"))
    return segs.unionByName(head)


def consumer_run_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Per launch: messages read, usable messages and distinct airports.

    A launch reads its subscribed topics (split on commas, as typed) from
    its start position until it stops.  A launch reusing an earlier launch's
    checkpoint resumes at that launch's stop; otherwise the replay flag
    (exactly ``Y``/``y``) reads from the earliest message, else from the
    launch time.

    Launch and stop times cut the timeline into segments (a few dozen,
    bounded by the launch log).  Each message is matched to its segment by
    a day-binned range join, messages are aggregated per (topic, segment),
    and each launch adds up the segments it covers, so the topic export is
    scanned and aggregated once however many launches overlap.
    """
    raw = read_table(spark, tables, "consumer_runs")
    segs = _segments(raw)

    earlier = Window.partitionBy("checkpoint").orderBy("started_at", "run_id")
    runs = raw.withColumn("prev_stop", F.lag("stopped_at").over(earlier)).withColumn(
        "resumed", F.lag("run_id").over(earlier).isNotNull()
    )
    seg_at = segs.where(F.col("seg") >= 1).select(F.col("lo").alias("cut"), F.col("seg").alias("cut_seg"))
    start = (
        F.when(F.col("resumed"), F.col("prev_stop"))
        .when(F.col("from_start").isin("Y", "y"), F.lit(None))
        .otherwise(F.col("started_at"))
    )
    runs = runs.select(
        "run_id", "resumed", start.alias("start_at"), F.col("stopped_at").alias("stop_at"),
        F.array_distinct(F.split("topics", ",", -1)).alias("topic_list"),
    )
    runs = (
        runs.join(seg_at.withColumnRenamed("cut_seg", "lo_seg"), F.col("start_at") == F.col("cut"), "left").drop("cut")
        .join(seg_at.withColumnRenamed("cut_seg", "hi_seg"), F.col("stop_at") == F.col("cut"), "left").drop("cut")
    )
    bounds = runs.where(~(F.col("resumed") & F.col("start_at").isNull())).select(
        "run_id", F.explode("topic_list").alias("topic"),
        F.coalesce("lo_seg", F.lit(0)).alias("lo"),
        F.coalesce("hi_seg", F.lit(1 << 30)).alias("hi"),
    )

    msgs = with_fields(messages(spark, tables)).select(
        *COORDS, "timestamp",
        F.when(usable_predicate(), F.array(fld("origin"), fld("dest"))).alias("codes"),
    ).distinct().withColumn("day", utc_date("timestamp"))
    stamps = messages(spark, tables).select(utc_date("timestamp").alias("day"))
    first_day, last_day = stamps.select(F.min("day")).scalar(), stamps.select(F.max("day")).scalar()
    seg_days = segs.select(
        "seg", "lo", "hi",
        F.coalesce(utc_date("lo"), first_day).alias("d0"),
        F.coalesce(utc_date("hi"), last_day).alias("d1"),
    ).where(F.col("d0") <= F.col("d1")).select("seg", "lo", "hi", F.explode(F.sequence("d0", "d1")).alias("day"))
    inside = (F.col("lo").isNull() | (F.col("timestamp") >= F.col("lo"))) & (
        F.col("hi").isNull() | (F.col("timestamp") < F.col("hi"))
    )
    placed = msgs.join(seg_days, "day").where(inside)
    # Counts per route, null for unusable messages: small, and stored so that
    # both aggregations below share one pass over the payloads.
    per_route = placed.groupBy("topic", "seg", "codes").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    per_seg = per_route.groupBy("topic", "seg").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("codes").isNotNull(), F.col("n"))).alias("n_ok")
    )
    seg_codes = per_route.select("topic", "seg", F.explode("codes").alias("code")).distinct()

    covers = (F.col("seg") >= F.col("lo")) & (F.col("seg") < F.col("hi"))
    counts = bounds.join(per_seg, "topic").where(covers).groupBy("run_id").agg(
        F.sum("n").alias("messages"), F.sum("n_ok").alias("valid_messages")
    )
    airports = bounds.join(seg_codes, "topic").where(covers).groupBy("run_id").agg(
        F.count_distinct("code").alias("airports")
    )
    return (
        raw.select("run_id")
        .join(counts, "run_id", "left")
        .join(airports, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.coalesce("valid_messages", F.lit(0)).cast("long").alias("valid_messages"),
            F.coalesce("airports", F.lit(0)).cast("long").alias("airports"),
        )
    )
