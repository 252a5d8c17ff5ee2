"""Long-running Structured Streaming jobs over flight-message topics.

Every job takes a streaming DataFrame with the Kafka record schema (see
``aerotally.sources.topics``), so the same job runs on a Kafka
subscription or on a folder of exported records, and returns the started
``StreamingQuery`` (or queries).  State lives in the checkpoint, so a
restarted job resumes where it stopped and no message counts twice.

Exports can hold exact copies of a message.  Kafka never delivers an
offset twice to one checkpointed query, so copies only come from
overlapping exports.  They are dropped whenever they arrive; the state holds
the ranges of offsets read so far (see ``aerotally.streaming.offsets``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.lines import flight_date, to_decimal
from aerotally.operators import serving
from aerotally.operators.messages import COORDS, fld, usable_predicate, with_fields
from aerotally.operators.traffic import busiest_first, explode_endpoints
from aerotally.plans.files import typed_flights
from aerotally.sources.topics import as_records
from aerotally.streaming.offsets import new_messages, state_on_disk
from aerotally.streaming.partitions import PartitionedTable
from aerotally.streaming.runs import AVAILABLE_NOW
from aerotally.streaming.sinks import VersionedTable, console_top, counts_as_lines, print_rows, text_snapshot

Printer = Callable[[str], None]

# Copies of a message count once, however far apart they arrive.
EVER = "ever"
WRITERS_PER_DATE = 8
RANKING_SCHEMA = "origin string, position int, dest string, mean_dep_delay double, departures long, origin_id string"


def _start(df: DataFrame, *, checkpoint: str, trigger: Mapping, mode: str = "append",
           each_batch=None, name: str | None = None, fmt: str | None = None, path: str | None = None,
           partition_by: list[str] | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        w = w.queryName(name)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with state_on_disk(df.sparkSession):
        return w.foreachBatch(each_batch).start() if each_batch is not None else w.format(fmt).start(path)


def checked(records: DataFrame, on_malformed: str = "skip") -> DataFrame:
    """Decode and split; drop malformed messages or fail the job on one."""
    df = with_fields(records)
    if on_malformed == "fail":
        bad = F.raise_error(
            F.concat(F.lit("malformed message at "), F.col("topic"), F.lit("/"),
                     F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string"))
        )
        return df.where(F.when(usable_predicate(), F.lit(True)).otherwise(bad.cast("boolean")))
    if on_malformed != "skip":
        raise ValueError("on_malformed must be 'skip' or 'fail'")
    return df.where(usable_predicate())


def once_per_message(df: DataFrame, dedupe_within: str | None) -> DataFrame:
    """Drop copies of a (topic, partition, offset).

    By default copies are dropped whenever they arrive, with a state that grows
    with the gaps between offsets.  A span such as ``"1 hour"`` keeps a state
    row for each message of that time instead, for feeds that number messages
    with many gaps.  None turns this off for Kafka, which never sends an offset
    twice to a checkpointed query.
    """
    if not dedupe_within:
        return df
    if dedupe_within == EVER:
        return new_messages(df)
    return (
        df.withColumn("_seen_at", F.current_timestamp())
        .withWatermark("_seen_at", dedupe_within)
        .dropDuplicatesWithinWatermark(COORDS)
        .drop("_seen_at")
    )


def usable_once(records: DataFrame, *columns: Column, on_malformed: str = "skip", dedupe_within: str | None = EVER) -> DataFrame:
    """Coordinates and ``columns`` of every usable message, without copies.

    Malformed messages go last, so that they leave no gaps in the state.
    """
    df = with_fields(records) if on_malformed == "skip" else checked(records, on_malformed)
    once = once_per_message(df.select(*COORDS, *columns, usable_predicate().alias("_usable")), dedupe_within)
    return once.where("_usable").drop("_usable")


def running_airport_totals(records: DataFrame, *, on_malformed: str = "skip",
                           dedupe_within: str | None = EVER) -> DataFrame:
    """Streaming departures-plus-arrivals totals per airport (complete mode)."""
    df = usable_once(records, fld("origin").alias("origin"), fld("dest").alias("dest"), on_malformed=on_malformed,
                     dedupe_within=dedupe_within)
    return explode_endpoints(df).groupBy("airport_code").agg(F.count(F.lit(1)).alias("flight_count"))


def airport_popularity(
    records: DataFrame,
    *,
    table: VersionedTable,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
    top_n: int = 10,
    on_malformed: str = "skip",
    dedupe_within: str | None = EVER,
    printer: Printer = print,
) -> StreamingQuery:
    """Keep running airport totals; each trigger print the ``top_n`` busiest
    (ties by code) and upsert every total into the serving table."""
    totals = running_airport_totals(records, on_malformed=on_malformed, dedupe_within=dedupe_within)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.count()  # read every state partition so the trigger commits
        console_top(batch, busiest_first(), top_n, f"-- trigger {batch_id}: busiest airports", printer)
        table.upsert(serving.to_serving_rows(batch))
        batch.unpersist()

    return _start(totals, checkpoint=checkpoint, trigger=trigger, mode="complete", each_batch=each_batch)


def traffic_monitor(
    records: DataFrame,
    *,
    totals_path: str,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
    preview: int = 10,
    dedupe_within: str | None = EVER,
    printer: Printer = print,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over one subscription: distinct airports per trigger, and
    unsorted running totals with a preview of up to ``preview`` rows.  The
    latest totals snapshot is kept at ``totals_path``."""
    ends = explode_endpoints(checked(records).select(fld("origin").alias("origin"), fld("dest").alias("dest")))

    def report_distinct(batch: DataFrame, batch_id: int) -> None:
        n = batch.select("airport_code").distinct().count()
        printer(f"-- trigger {batch_id}: " + (f"{n} distinct airports" if n else "empty batch"))

    totals = running_airport_totals(records, dedupe_within=dedupe_within)

    def keep_totals(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.count()
        print_rows(batch.limit(preview).collect(), f"-- trigger {batch_id}: running totals", printer)
        batch.write.mode("overwrite").parquet(totals_path)
        batch.unpersist()

    q1 = _start(ends, checkpoint=f"{checkpoint}/distinct", trigger=trigger, each_batch=report_distinct)
    q2 = _start(totals, checkpoint=f"{checkpoint}/totals", trigger=trigger, mode="complete", each_batch=keep_totals)
    return q1, q2


def ingest_flights(
    records: DataFrame,
    *,
    flights_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
    dedupe_within: str | None = EVER,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land typed flights partitioned by flight date, and malformed messages
    with their reason in a quarantine table.  Both use Spark's file sink,
    whose commit log writes each trigger exactly once across restarts."""
    df = with_fields(once_per_message(records.select(*COORDS, "value"), dedupe_within))
    flights = df.where(usable_predicate()).select(*COORDS, *typed_flights())
    # Few tasks write a date, so each trigger adds few files to its folder.
    flights = flights.repartition("flight_date", F.pmod("offset", F.lit(WRITERS_PER_DATE)))
    bad = df.where(~usable_predicate()).select(
        *COORDS,
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("too_few_fields")).alias("reason"),
        F.coalesce(F.size("fields"), F.lit(0)).cast("int").alias("n_fields"),
        "line",
    )
    q1 = _start(flights, checkpoint=f"{checkpoint}/flights", trigger=trigger, fmt="parquet", path=flights_path,
                partition_by=["flight_date"])
    q2 = _start(bad, checkpoint=f"{checkpoint}/quarantine", trigger=trigger, fmt="parquet", path=quarantine_path)
    return q1, q2


def republish_clean_lines(
    records: DataFrame,
    *,
    clean_path: str,
    dead_letter_path: str,
    checkpoint: str,
    clean_topic: str = "flights_clean",
    dead_letter_topic: str = "flights_dead_letter",
    trigger: Mapping = AVAILABLE_NOW,
    dedupe_within: str | None = EVER,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish usable lines keyed ``carrier-flightnum-date`` to a clean topic
    and malformed messages unchanged to a dead-letter topic (folder-backed
    topics written by the exactly-once file sink).

    Each source topic has its own pair, such as ``flights_clean.east``, in
    which messages keep their partition and offset and so stay distinct."""
    df = with_fields(once_per_message(records, dedupe_within))
    key = F.concat_ws("-", fld("carrier"), fld("flight_num"), fld("flight_date"))
    clean = df.where(usable_predicate()).select(
        F.encode(key, "UTF-8").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
        F.concat(F.lit(f"{clean_topic}."), "topic").alias("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.col("timestampType"),
    )
    dead = df.where(~usable_predicate()).select(
        "key", "value", F.concat(F.lit(f"{dead_letter_topic}."), "topic").alias("topic"), "partition", "offset",
        "timestamp", "timestampType",
    )
    q1 = _start(clean, checkpoint=f"{checkpoint}/clean", trigger=trigger, fmt="parquet", path=clean_path)
    q2 = _start(dead, checkpoint=f"{checkpoint}/dead", trigger=trigger, fmt="parquet", path=dead_letter_path)
    return q1, q2


def interval_text_snapshot(
    records: DataFrame,
    *,
    path: str,
    checkpoint: str,
    every: str = "20 seconds",
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Each trigger, replace the folder with the airport counts of the latest
    arrival interval so far (``CODE, N`` lines); skip empty triggers.

    The messages of that interval are kept beside the checkpoint, so an
    interval that arrives over several triggers is counted whole and an older
    one never replaces it.  Triggers take turns between two folders: a retried
    one finds what the trigger before it left."""
    df = checked(records).select(
        *COORDS, F.window("timestamp", every).start.alias("interval_start"),
        fld("origin").alias("origin"), fld("dest").alias("dest"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            batch = batch.unionByName(spark.read.schema(df.schema).parquet(f"{checkpoint}/latest/{(batch_id - 1) % 2}"))
        last = batch.agg(F.max("interval_start").alias("last"))
        latest = batch.join(last, F.col("interval_start") == F.col("last"), "left_semi").dropDuplicates(COORDS)
        kept = f"{checkpoint}/latest/{batch_id % 2}"
        latest.write.mode("overwrite").parquet(kept)
        counts = explode_endpoints(spark.read.schema(df.schema).parquet(kept)).groupBy("airport_code").agg(
            F.count(F.lit(1)).alias("flight_count")
        )
        text_snapshot(counts_as_lines(counts), path)

    return _start(df, checkpoint=checkpoint, trigger=trigger, each_batch=each_batch)


def upsert_daily_airport_traffic(
    records: DataFrame,
    *,
    table: PartitionedTable,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
    dedupe_within: str | None = EVER,
) -> StreamingQuery:
    """Departures and arrivals per (flight date, airport), upserted each
    trigger for the rows that trigger changed; late flight dates update
    their old rows (no watermark drops anything).  Only the dates that a trigger
    changed are written."""
    df = usable_once(
        records, flight_date(fld("flight_date")).alias("flight_date"), fld("origin").alias("origin"),
        fld("dest").alias("dest"), dedupe_within=dedupe_within,
    ).where(F.col("flight_date").isNotNull())
    ends = df.select(
        "flight_date",
        F.explode(F.array(
            F.struct(F.col("origin").alias("airport_code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dest").alias("airport_code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )).alias("e"),
    ).select("flight_date", "e.*")
    counts = ends.groupBy("flight_date", "airport_code").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    ).withColumn("total", F.col("departures") + F.col("arrivals"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.count()
        table.upsert(batch, batch_id)
        batch.unpersist()

    return _start(counts, checkpoint=checkpoint, trigger=trigger, mode="update", each_batch=each_batch)


def punctual_destinations(
    records: DataFrame,
    *,
    table: PartitionedTable,
    checkpoint: str,
    k: int = 10,
    min_departures: int = 20,
    trigger: Mapping = AVAILABLE_NOW,
    dedupe_within: str | None = EVER,
) -> StreamingQuery:
    """Keep the ``k`` destinations of each origin with the least mean departure delay.

    Destinations need ``min_departures`` departures with a known delay; ties go
    by code.  A trigger replaces all rows of the origins whose ranking it
    changed and leaves the others alone.  ``table`` holds ``RANKING_SCHEMA``.
    """
    delay = to_decimal(fld("dep_delay"))
    df = usable_once(
        records, fld("origin").alias("origin"), fld("dest").alias("dest"), delay.alias("delay"), dedupe_within=dedupe_within
    ).where(F.col("delay").isNotNull())
    # Decimals add up to the same sum in any order.
    routes = df.groupBy("origin", "dest").agg(
        F.sum(F.col("delay").try_cast("decimal(38,10)")).alias("delay"), F.count(F.lit(1)).alias("departures")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.count()  # read every state partition so the trigger commits
        means = batch.where(F.col("departures") >= min_departures).withColumn(
            "mean_dep_delay", F.col("delay").cast("double") / F.col("departures")
        )
        place = F.row_number().over(Window.partitionBy("origin").orderBy("mean_dep_delay", "dest"))
        # Folders are named by a digest, as codes can be empty or hold any character.
        ranked = means.withColumn("position", place).where(F.col("position") <= k).withColumn("origin_id", F.md5("origin"))
        ranked = ranked.select(*table.schema.names).persist()
        # Rankings never get shorter, so one that changed has a row that is not stored.
        changed = ranked.join(table.read(), table.schema.names, "left_anti").select("origin_id").distinct()
        table.replace(ranked.join(changed, "origin_id", "left_semi"), batch_id)
        ranked.unpersist()
        batch.unpersist()

    return _start(routes, checkpoint=checkpoint, trigger=trigger, mode="complete", each_batch=each_batch)


def delay_alerts(
    records: DataFrame,
    *,
    path: str,
    checkpoint: str,
    threshold: float = 60.0,
    trigger: Mapping = AVAILABLE_NOW,
    dedupe_within: str | None = EVER,
) -> StreamingQuery:
    """Append an alert row for every message departing ``threshold`` late."""
    from aerotally.plans.reports import delay_alerts_from

    alerts = delay_alerts_from(checked(once_per_message(records.select(*COORDS, "value"), dedupe_within)), threshold)
    return _start(alerts, checkpoint=checkpoint, trigger=trigger, fmt="parquet", path=path)


def watermarked_hourly_departures(
    records: DataFrame,
    *,
    path: str,
    misdated_path: str,
    checkpoint: str,
    late_days: int = 2,
    ahead_days: int = 1,
    trigger: Mapping = AVAILABLE_NOW,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Departures per origin per scheduled hour (flight date + departure
    time) in event time.

    A record is on time if it is scheduled from ``late_days`` before to
    ``ahead_days`` after its arrival.  The watermark trails the latest
    scheduled time by both spans together, so as long as messages arrive in
    order it closes no hour that an on-time record can still reach, however
    the triggers fall.  All others go to a table of their own: those dated far
    ahead would close hours early.  Rows are appended when their hour closes."""
    from aerotally.functions.lines import hhmm_value

    t = hhmm_value(fld("dep_time"))
    sched = F.timestamp_seconds(
        F.unix_date(flight_date(fld("flight_date"))).cast("long") * 86400
        + (F.floor(t / 100) * 3600 + (t % 100) * 60).cast("long")
    )
    df = checked(records).select(*COORDS, "timestamp", fld("origin").alias("origin"), sched.alias("scheduled"))
    df = df.where(F.col("scheduled").isNotNull())
    on_time = F.col("scheduled").between(
        F.col("timestamp") - F.expr(f"interval {late_days} days"), F.col("timestamp") + F.expr(f"interval {ahead_days} days")
    )
    timely = df.where(on_time).withWatermark("scheduled", f"{late_days + ahead_days} days")
    hourly = timely.dropDuplicatesWithinWatermark(COORDS).groupBy(F.window("scheduled", "1 hour").alias("hour"), "origin").agg(
        F.count(F.lit(1)).alias("departures")
    ).select(F.col("hour.start").alias("hour_start"), "origin", "departures")
    misdated = once_per_message(df.where(~on_time), EVER)
    q1 = _start(hourly, checkpoint=f"{checkpoint}/hourly", trigger=trigger, fmt="parquet", path=path)
    q2 = _start(misdated, checkpoint=f"{checkpoint}/misdated", trigger=trigger, fmt="parquet", path=misdated_path)
    return q1, q2


def partition_reads(records: DataFrame, *, path: str, checkpoint: str, trigger: Mapping = AVAILABLE_NOW,
                    dedupe_within: str | None = EVER) -> StreamingQuery:
    """What a subscriber has read of each topic partition: first and last
    offset and the number of messages, malformed ones included."""
    read = once_per_message(records.select(*COORDS), dedupe_within).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return _start(read, checkpoint=checkpoint, trigger=trigger, mode="complete", each_batch=each_batch)


def publish_lines(lines: DataFrame, topic: str, *, key_by: str | None = None, order=("file_name", "line_number"),
                  group: str = "file_name") -> DataFrame:
    """Lines as keyless topic records, each file's lines in one partition in
    file order (batch publishing, the re-aimed file-to-topic pipe)."""
    return as_records(lines, topic, value="line", key=key_by, order=order, group=group)


def file_airport_counts(
    lines: DataFrame,
    *,
    path: str,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Departures plus arrivals per airport for each landed file.

    ``lines(file_name, line)`` come from landed text files or a table of their
    lines.  Each trigger's counts go to their own folder, so a retried trigger
    rewrites only its own output, and the checkpoint hands every file to one
    trigger.  A reader adds up the counts of a file whose lines came in parts.
    """
    from aerotally.plans.files import per_file_counts

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        per_file_counts(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return _start(lines, checkpoint=checkpoint, trigger=trigger, each_batch=each_batch)


def changed_airport_totals(
    records: DataFrame,
    *,
    path: str,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
    dedupe_within: str | None = EVER,
) -> StreamingQuery:
    """After each trigger, the new running totals of the airports it changed
    (update mode), appended with the trigger's number."""
    totals = running_airport_totals(records, dedupe_within=dedupe_within)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("trigger", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return _start(totals, checkpoint=checkpoint, trigger=trigger, mode="update", each_batch=each_batch)


def interval_totals(
    records: DataFrame,
    *,
    path: str,
    checkpoint: str,
    every: str = "20 seconds",
    late: str = "7 hours",
    trigger: Mapping = AVAILABLE_NOW,
    top_n: int = 10,
    printer: Printer = print,
) -> StreamingQuery:
    """After each arrival interval, the new running totals of the airports it changed.

    An interval closes once messages stamped ``late`` after it arrive, so
    intervals come whole and in order however the triggers fall; any later
    message, a copy or one without a value, can close the last ones.  Rows
    (interval_start, airport_code, running_total) go to a folder for each
    trigger, and the ``top_n`` busiest airports after its last interval are
    printed.  Triggers take turns between two folders of totals, so a retried
    one finds what the trigger before it left.
    """
    # The test names the timestamp, so that it runs after all messages have moved the watermark.
    usable = F.when(F.col("timestamp").isNotNull(), usable_predicate()).otherwise(F.lit(False))
    df = with_fields(records.withWatermark("timestamp", late)).where(usable)
    df = df.select(*COORDS, "timestamp", fld("origin").alias("origin"), fld("dest").alias("dest"))
    ends = explode_endpoints(df.dropDuplicatesWithinWatermark(COORDS), keep=["timestamp"])
    counts = ends.groupBy(F.window("timestamp", every).alias("interval"), "airport_code").agg(F.count(F.lit(1)).alias("n"))
    schema = "airport_code string, running_total long"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.read.schema(schema).parquet(f"{checkpoint}/totals/{(batch_id - 1) % 2}") if batch_id else spark.createDataFrame([], schema)
        in_order = Window.partitionBy("airport_code").orderBy("interval")
        total = F.coalesce("running_total", F.lit(0)) + F.sum("n").over(in_order)
        changes = batch.join(known, "airport_code", "left").select(
            F.col("interval.start").alias("interval_start"), "airport_code", total.alias("running_total")
        )
        changes.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        changes = spark.read.schema(changes.schema).parquet(f"{path}/batch_id={batch_id}")
        totals = known.unionByName(changes.drop("interval_start")).groupBy("airport_code").agg(F.max("running_total").alias("running_total"))
        totals.write.mode("overwrite").parquet(f"{checkpoint}/totals/{batch_id % 2}")
        last = changes.agg(F.max("interval_start")).first()[0]
        if last is not None:
            totals = spark.read.schema(schema).parquet(f"{checkpoint}/totals/{batch_id % 2}")
            console_top(totals, busiest_first("running_total"), top_n, f"-- interval {last}: busiest airports", printer)

    return _start(counts, checkpoint=checkpoint, trigger=trigger, each_batch=each_batch)
