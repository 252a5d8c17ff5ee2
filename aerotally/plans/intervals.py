"""Traffic by arrival interval: the batch form of the streaming triggers.

A live job cuts the stream into 20-second triggers by arrival time.  Over a
stored export the same cut is an event-time window on the message
timestamp (UTC, aligned to the epoch), so these jobs express each trigger
as a window and each running total as a cumulative sum over windows.
Windows per airport are bounded by the calendar span, not by the volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.lines import utc_date
from aerotally.functions.lines import is_usable
from aerotally.operators.messages import distinct_messages, fld
from aerotally.operators.traffic import busiest_first, explode_endpoints, top_k_per_group
from aerotally.plans.common import messages, routes

INTERVAL = "20 seconds"
# Most messages are the only one of their airport and interval, so a task holds
# a count for each endpoint; this many messages need well under 1 GB.
MESSAGES_PER_TASK = 250_000


def _interval(ts: str = "timestamp", every: str = INTERVAL):
    return F.window(ts, every).start


def _tasks(m: DataFrame) -> int:
    """How many tasks share the messages; their number stands in the file footers."""
    return m.count() // MESSAGES_PER_TASK + 1


def interval_counts(spark: SparkSession, tables: str, every: str = INTERVAL) -> DataFrame:
    """Departures plus arrivals per airport within each arrival interval."""
    m = messages(spark, tables)
    df = distinct_messages(m, {"origin": fld("origin"), "dest": fld("dest")}, keep=("timestamp",), tasks=_tasks(m))
    df = df.withColumn("interval_start", _interval(every=every))
    return explode_endpoints(df, keep=["interval_start"]).groupBy("interval_start", "airport_code").agg(
        F.count(F.lit(1)).alias("flight_count")
    )


def distinct_airports_per_interval(spark: SparkSession, tables: str, every: str = INTERVAL) -> DataFrame:
    """Per interval with messages: messages and distinct airport codes."""
    m = messages(spark, tables)
    all_msgs = distinct_messages(
        m,
        {
            "origin": F.when(is_usable("fields"), fld("origin")),
            "dest": F.when(is_usable("fields"), fld("dest")),
        },
        usable_only=False,
        keep=("timestamp",),
        tasks=_tasks(m),
    ).withColumn("interval_start", _interval(every=every))
    # A message counts at its first code; one without codes leaves a row with a null code.
    codes = F.filter(F.array("origin", "dest"), F.isnotnull)
    ends = all_msgs.select("interval_start", F.posexplode_outer(codes).alias("place", "code"))
    first = F.when(F.coalesce("place", F.lit(0)) == 0, 1)
    per_code = ends.groupBy("interval_start", "code").agg(F.count(first).alias("messages"))
    return per_code.groupBy("interval_start").agg(F.sum("messages").alias("messages"), F.count("code").alias("airports"))


def changed_totals_per_interval(spark: SparkSession, tables: str, every: str = INTERVAL) -> DataFrame:
    """After each interval, the new running totals of the airports it changed."""
    counts = interval_counts(spark, tables, every)
    w = Window.partitionBy("airport_code").orderBy("interval_start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("interval_start", "airport_code", F.sum("flight_count").over(w).alias("running_total"))


def sliding_window_airport_counts(
    spark: SparkSession, tables: str, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Departures plus arrivals per airport in sliding arrival-time windows."""
    df = routes(spark, tables, keep=("timestamp",)).withColumn("w", F.window("timestamp", length, slide))
    return (
        explode_endpoints(df, keep=["w"])
        .groupBy("w", "airport_code")
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "airport_code", "flight_count")
    )


def _carry_forward(
    totals: DataFrame, key: str, step: str, value: str, last_step, active_steps: DataFrame
) -> DataFrame:
    """Repeat each key's latest ``value`` at every later active step.

    ``totals`` holds (key, step, value) only where the key changed; the
    result holds (key, step, value) at every step in ``active_steps`` from
    the key's first change on.  A key's rows run until its next change, so
    the output size is keys x steps (bounded by the calendar).
    """
    w = Window.partitionBy(key).orderBy(step)
    stop = F.coalesce(F.col("next") - 1, last_step)
    spans = (
        totals.withColumn("next", F.lead(step).over(w))
        .where(F.col(step) <= stop)
        .select(key, value, F.explode(F.sequence(F.col(step), stop)).alias(step))
    )
    return spans.join(active_steps, step)


def daily_airport_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC arrival day: every airport's running total so far and rank."""
    m = messages(spark, tables)
    days = m.select(F.unix_date(utc_date("timestamp")).alias("d")).distinct()
    df = routes(spark, tables, keep=("timestamp",)).withColumn("d", F.unix_date(utc_date("timestamp")))
    daily = explode_endpoints(df, keep=["d"]).groupBy("airport_code", "d").agg(F.count(F.lit(1)).alias("n"))
    cum = daily.withColumn(
        "running_total",
        F.sum("n").over(Window.partitionBy("airport_code").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)),
    )
    last_day = m.select(F.max(F.unix_date(utc_date("timestamp")))).scalar()
    every_day = _carry_forward(cum, "airport_code", "d", "running_total", last_day, days)
    rank = F.row_number().over(Window.partitionBy("d").orderBy(*busiest_first("running_total")))
    return every_day.select(
        F.date_from_unix_date("d").alias("day"), "airport_code", "running_total", rank.cast("int").alias("rank")
    )


# Instants cross into pandas as microseconds, which no time zone can change.
_TOP10_SCHEMA = "interval_start long, rank int, airport_code string, running_total long"


def _top_of_chunk(k: int):
    """Replay one chunk: start totals, then each interval's changed totals;
    after every interval emit the ``k`` largest (ties by code, by bytes)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        known = pdf["kind"].to_numpy() != 2
        codes, code_id = np.unique(pdf["airport_code"].to_numpy()[known].astype(str), return_inverse=True)
        n = len(codes)
        # Python string order is code-point order, which is UTF-8 byte order.
        totals = np.full(n, -1, dtype=np.int64)
        kinds = pdf["kind"].to_numpy()[known]
        values = pdf["total"].to_numpy()[known].astype(np.int64)
        start = kinds == 0
        totals[code_id[start]] = values[start]

        events = pdf.loc[known].assign(cid=code_id)[~start]
        ticks = np.sort(pdf.loc[pdf["kind"] == 2, "interval_start"].unique())
        events = events.sort_values("interval_start", kind="stable")
        ev_t = events["interval_start"].to_numpy()
        ev_id = events["cid"].to_numpy()
        ev_v = events["total"].to_numpy().astype(np.int64)
        bounds = np.searchsorted(ev_t, ticks, side="right")

        out_t, out_r, out_c, out_n = [], [], [], []
        lo = 0
        for t, hi in zip(ticks, bounds):
            totals[ev_id[lo:hi]] = ev_v[lo:hi]
            lo = hi
            present = np.flatnonzero(totals >= 0)
            if present.size == 0:
                continue
            # Busiest first, then smaller code: one sortable key per code.
            key = -totals[present] * (n + 1) + present
            take = min(k, present.size)
            best = present[np.argpartition(key, take - 1)[:take]] if present.size > take else present
            best = best[np.argsort(-totals[best] * (n + 1) + best, kind="stable")]
            out_t.extend([t] * take)
            out_r.extend(range(1, take + 1))
            out_c.extend(codes[best].tolist())
            out_n.extend(totals[best].tolist())
        return pd.DataFrame(
            {"interval_start": out_t, "rank": out_r, "airport_code": out_c, "running_total": out_n},
            columns=["interval_start", "rank", "airport_code", "running_total"],
        ).astype({"interval_start": "int64", "rank": "int32", "running_total": "int64"})

    return run


def running_top10_per_interval(spark: SparkSession, tables: str, k: int = 10, every: str = INTERVAL) -> DataFrame:
    """After every arrival interval with messages, the ``k`` busiest airports."""
    return busiest_after_each(messages(spark, tables), changed_totals_per_interval(spark, tables, every), k, every)


def busiest_after_each(m: DataFrame, changed: DataFrame, k: int = 10, every: str = INTERVAL, chunk_seconds: int = 3600) -> DataFrame:
    """The ``k`` busiest airports after every interval of the messages ``m``.

    ``changed`` holds the running totals that each interval changed.
    Intervals are processed in chunks of ``chunk_seconds`` (an hour), one
    group per chunk.  A chunk starts from the top ``k`` airports at its
    start (totals only grow, so an airport outside that set can only enter
    by changing) and replays its changed totals interval by interval.  A
    group holds at most one chunk's changes, bounded by the calendar and
    the number of airports, never by traffic volume.
    """

    def chunk_of(ts: str):
        return F.floor(F.unix_seconds(F.col(ts)) / chunk_seconds).cast("long")

    ticks = m.select(_interval(every=every).alias("interval_start")).distinct().withColumn(
        "chunk", chunk_of("interval_start")
    )
    changed = changed.withColumn("chunk", chunk_of("interval_start"))
    chunk_end = changed.groupBy("airport_code", "chunk").agg(F.max("running_total").alias("running_total"))
    # Totals at the start of chunk c are the totals at the end of chunk c - 1.
    after = chunk_end.withColumn("chunk", F.col("chunk") + 1)
    chunks = ticks.select("chunk").distinct()
    last_chunk = ticks.select(F.max("chunk")).scalar()
    start_totals = _carry_forward(after, "airport_code", "chunk", "running_total", last_chunk, chunks)
    start_top = top_k_per_group(start_totals, "chunk", busiest_first("running_total"), k)
    rows = (
        start_top.select("chunk", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("interval_start"),
                         "airport_code", F.col("running_total").alias("total"))
        .unionByName(changed.select("chunk", F.lit(1).alias("kind"), F.unix_micros("interval_start").alias("interval_start"), "airport_code",
                                    F.col("running_total").alias("total")))
        .unionByName(ticks.select("chunk", F.lit(2).alias("kind"), F.unix_micros("interval_start").alias("interval_start"),
                                  F.lit(None).cast("string").alias("airport_code"), F.lit(None).cast("long").alias("total")))
    )
    top = rows.groupBy("chunk").applyInPandas(_top_of_chunk(k), _TOP10_SCHEMA)
    return top.withColumn("interval_start", F.timestamp_micros("interval_start"))
