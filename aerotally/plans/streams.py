"""Streaming jobs run over the stored topic export.

Each function subscribes to ``flight_messages`` as a stream (a folder-
backed topic), runs the streaming job until the export is consumed
(``availableNow``), and returns what the job left behind: the serving
table, a snapshot, a landed table or a topic read back.  Checkpoints and
outputs go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.lines import decode_utf8
from aerotally.plans.files import FILE_KEYS, running_file_totals
from aerotally.plans.intervals import INTERVAL, busiest_after_each
from aerotally.sources.tables import read_table, table_pattern
from aerotally.operators.messages import unsent_lines
from aerotally.sources.topics import (
    KAFKA_SCHEMA,
    folder_stream,
    publish_new,
    publish_to_folder,
    read_topic,
    read_topic_if_any,
    replay_from_start,
    tail_marks,
)
from aerotally.streaming import jobs
from aerotally.streaming.offsets import new_rows
from aerotally.streaming.partitions import PartitionedTable
from aerotally.streaming.runs import new_run_folder
from aerotally.streaming.sinks import VersionedTable


def message_stream(spark: SparkSession, tables: str, topics=None, start_at: DataFrame | None = None) -> DataFrame:
    """The stored export as a stream of topic records."""
    return folder_stream(spark, table_pattern(tables, "flight_messages"), topics, start_at=start_at)


def tail_position(spark: SparkSession, tables: str, at: dt.datetime, folder: str) -> DataFrame:
    """Where a subscriber that starts at the tail at ``at`` begins, stored in ``folder``."""
    tail_marks(read_table(spark, tables, "flight_messages"), at).write.parquet(folder)
    return spark.read.parquet(folder)


def serving_table(spark: SparkSession, tables: str, run: str) -> VersionedTable:
    """A serving table for this run, created from ``airport_serving``."""
    table = VersionedTable(spark, f"{run}/serving", "airportcode")
    table.create_if_missing(read_table(spark, tables, "airport_serving").select("airportcode", "flightcount"))
    return table


def _quiet(_line: str) -> None:
    return None


def airport_popularity(spark: SparkSession, tables: str, printer=print) -> DataFrame:
    """The serving table after the ranking job consumed every message."""
    run = new_run_folder(spark, "airport_popularity")
    table = serving_table(spark, tables, run)
    q = jobs.airport_popularity(message_stream(spark, tables), table=table, checkpoint=f"{run}/checkpoint",
                                printer=printer)
    q.awaitTermination()
    return table.read()


def airport_traffic_monitor(spark: SparkSession, tables: str, printer=print) -> DataFrame:
    """The last running-totals snapshot of the monitoring job."""
    run = new_run_folder(spark, "airport_traffic_monitor")
    for q in jobs.traffic_monitor(message_stream(spark, tables), totals_path=f"{run}/totals",
                                  checkpoint=f"{run}/checkpoint", printer=printer):
        q.awaitTermination()
    return spark.read.parquet(f"{run}/totals")


def ingest_flight_records(spark: SparkSession, tables: str) -> DataFrame:
    """The typed flight table landed from the topics (quarantine beside it)."""
    run = new_run_folder(spark, "ingest_flight_records")
    for q in jobs.ingest_flights(message_stream(spark, tables), flights_path=f"{run}/flights",
                                 quarantine_path=f"{run}/quarantine", checkpoint=f"{run}/checkpoint"):
        q.awaitTermination()
    cols = ["topic", "partition", "offset", "year", "flight_date", "dep_time", "day_of_week", "carrier",
            "flight_num", "origin", "dest", "dep_delay", "arr_time", "arr_delay", "cancelled"]
    return spark.read.parquet(f"{run}/flights").select(*cols)


def republish_clean_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The clean topic read back: flight key and line."""
    run = new_run_folder(spark, "republish_clean_lines")
    for q in jobs.republish_clean_lines(message_stream(spark, tables), clean_path=f"{run}/clean",
                                        dead_letter_path=f"{run}/dead", checkpoint=f"{run}/checkpoint"):
        q.awaitTermination()
    clean = spark.read.parquet(f"{run}/clean")
    return clean.select(F.col("key").cast("string").alias("key"), decode_utf8("value").alias("line"))


def text_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot folder after the stream: the last non-empty interval."""
    run = new_run_folder(spark, "text_snapshot")
    q = jobs.interval_text_snapshot(message_stream(spark, tables), path=f"{run}/snapshot",
                                    checkpoint=f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.text(f"{run}/snapshot").select(F.col("value").alias("line"))


def upsert_daily_airport_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed daily traffic table after the stream."""
    run = new_run_folder(spark, "upsert_daily_airport_traffic")
    schema = "flight_date date, airport_code string, departures long, arrivals long, total long"
    table = PartitionedTable(spark, f"{run}/daily", schema, ["flight_date", "airport_code"], "flight_date")
    q = jobs.upsert_daily_airport_traffic(message_stream(spark, tables), table=table,
                                          checkpoint=f"{run}/checkpoint")
    q.awaitTermination()
    return table.read()


def punctual_destinations_by_origin(spark: SparkSession, tables: str, k: int = 10, min_departures: int = 20) -> DataFrame:
    """The ``k`` most punctual destinations of each origin after the stream."""
    run = new_run_folder(spark, "punctual_destinations_by_origin")
    table = PartitionedTable(spark, f"{run}/ranking", jobs.RANKING_SCHEMA, ["origin", "position"], "origin_id")
    q = jobs.punctual_destinations(message_stream(spark, tables), table=table, checkpoint=f"{run}/checkpoint", k=k,
                                   min_departures=min_departures)
    q.awaitTermination()
    return table.read().drop("origin_id")


def watermarked_hourly_departures(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly departures per origin finalised by an event-time watermark."""
    run = new_run_folder(spark, "watermarked_hourly_departures")
    for q in jobs.watermarked_hourly_departures(message_stream(spark, tables), path=f"{run}/hourly",
                                                misdated_path=f"{run}/misdated", checkpoint=f"{run}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{run}/hourly")


def publish_flight_files(spark: SparkSession, tables: str, topic: str = "flights_in") -> DataFrame:
    """Publish every landed line as a keyless message, then read the topic."""
    run = new_run_folder(spark, "publish_flight_files")
    lines = read_table(spark, tables, "flight_files").select(*FILE_KEYS, "line")
    publish_new(jobs.publish_lines(lines, topic), f"{run}/topics")
    back = read_topic(spark, f"{run}/topics", topic)
    return back.select("topic", decode_utf8("value").alias("line"))


def publish_missing_lines(spark: SparkSession, tables: str, folder: str | None = None, topic: str = "flights_in") -> DataFrame:
    """Finish an interrupted publish: send the landed lines that no message carries.

    ``folder`` is the topic store to publish into; what it holds already
    counts as published, so a second run sends nothing.  Returns the lines sent.
    """
    run = new_run_folder(spark, "publish_missing_lines")
    folder = folder or f"{run}/topics"
    values = read_table(spark, tables, "flight_messages").select("value")
    if (sent := read_topic_if_any(spark, folder)) is not None:
        values = values.unionByName(sent.select("value"))
    lines = read_table(spark, tables, "flight_files").select(*FILE_KEYS, "line").distinct()
    # Written before anything is sent, as sending changes what is missing.
    unsent_lines(lines, values).write.parquet(f"{run}/missing")
    missing = spark.read.schema(lines.schema).parquet(f"{run}/missing")
    publish_new(jobs.publish_lines(missing, topic), folder)
    return missing


def running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The newest running total of every airport the stream counted."""
    run = new_run_folder(spark, "running_totals")
    jobs.changed_airport_totals(message_stream(spark, tables), path=f"{run}/changes",
                                checkpoint=f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/changes").groupBy("airport_code").agg(
        F.max_by("flight_count", "trigger").alias("flight_count")
    )


def changed_totals_per_interval(spark: SparkSession, tables: str, every: str = INTERVAL, printer=print) -> DataFrame:
    """After each arrival interval, the new running totals of the airports it changed."""
    run = new_run_folder(spark, "changed_totals_per_interval")
    # An empty message long after all others closes the last intervals.
    after = F.max("timestamp") + F.expr("interval 1 day")
    end = read_table(spark, tables, "flight_messages").agg(after.alias("timestamp")).withColumns(
        {"topic": F.lit("end of export"), "partition": F.lit(0), "offset": F.lit(0).cast("long"), "timestampType": F.lit(1)}
    ).withColumns({"key": F.lit(None).cast("binary"), "value": F.lit(None).cast("binary")})
    publish_to_folder(end.select(*KAFKA_SCHEMA.names), f"{run}/end")
    records = message_stream(spark, tables).unionByName(folder_stream(spark, f"{run}/end"))
    jobs.interval_totals(records, path=f"{run}/changes", checkpoint=f"{run}/checkpoint", every=every, printer=printer).awaitTermination()
    return spark.read.parquet(f"{run}/changes").select("interval_start", "airport_code", "running_total")


def running_top10_per_interval(spark: SparkSession, tables: str, k: int = 10, every: str = INTERVAL, printer=print) -> DataFrame:
    """After every arrival interval with messages, the ``k`` busiest airports, from the streamed totals."""
    changed = changed_totals_per_interval(spark, tables, every, printer)
    return busiest_after_each(read_table(spark, tables, "flight_messages"), changed, k, every)


def delay_alerts(spark: SparkSession, tables: str, threshold: float = 60.0) -> DataFrame:
    """The alerts streamed out for messages departing ``threshold`` minutes late or more."""
    run = new_run_folder(spark, "delay_alerts")
    jobs.delay_alerts(message_stream(spark, tables), path=f"{run}/alerts", checkpoint=f"{run}/checkpoint",
                      threshold=threshold).awaitTermination()
    return spark.read.parquet(f"{run}/alerts")


def start_position(spark: SparkSession, tables: str,
                   subscribed_at: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Airport totals of the ranking job started mid-stream, once replaying
    history and once from the tail, to see what a start without replay misses."""
    run = new_run_folder(spark, "start_position")
    tail = tail_position(spark, tables, subscribed_at, f"{run}/tail")
    found = []
    for flag, mode in (("Y", "earliest"), ("N", "latest")):
        table = VersionedTable(spark, f"{run}/{mode}/serving", "airportcode")
        table.create_if_missing(spark.createDataFrame([], "airportcode string, flightcount double"))
        records = message_stream(spark, tables, start_at=None if replay_from_start(flag) else tail)
        jobs.airport_popularity(records, table=table, checkpoint=f"{run}/{mode}/checkpoint", printer=_quiet).awaitTermination()
        found.append(table.read().select(F.lit(mode).alias("start_mode"), F.col("airportcode").alias("airport_code"),
                                         F.col("flightcount").cast("long").alias("flight_count")))
    return found[0].unionByName(found[1])


def group_subscription(spark: SparkSession, tables: str, launches: tuple[dt.datetime, ...] = (
        dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))) -> DataFrame:
    """What each launch of a job reads when it subscribes as a new group.

    A new group has no stored position, so it starts at the tail and shares
    nothing with the groups before it."""
    run = new_run_folder(spark, "group_subscription")
    found = None
    for number, launched_at in enumerate(launches):
        group = f"{run}/group-{number}"
        tail = tail_position(spark, tables, launched_at, f"{group}/tail")
        jobs.partition_reads(message_stream(spark, tables, start_at=tail), path=f"{group}/reads",
                             checkpoint=f"{group}/checkpoint").awaitTermination()
        reads = spark.read.parquet(f"{group}/reads").select(F.lit(launched_at).alias("launched_at"), "*")
        found = reads if found is None else found.unionByName(reads)
    return found


def per_file_airport_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Departures plus arrivals per landed file and airport, each file streamed once."""
    run = new_run_folder(spark, "per_file_airport_counts")
    schema = "file_name string, line_number long, line string"
    lines = spark.readStream.schema(schema).parquet(table_pattern(tables, "flight_files"))
    jobs.file_airport_counts(new_rows(lines, ["file_name"], "line_number"), path=f"{run}/counts",
                             checkpoint=f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/counts").groupBy("file_name", "airport_code").agg(
        F.sum("flight_count").alias("flight_count")
    )


def file_stream_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Running airport totals after each landed file, over the counts the file stream stored."""
    return running_file_totals(per_file_airport_counts(spark, tables))


def text_snapshot_subdir(spark: SparkSession, tables: str) -> DataFrame:
    """Origin and destination counts written to two sibling subfolders."""
    from aerotally.plans.common import routes
    from aerotally.operators.traffic import count_by_key
    from aerotally.streaming.sinks import counts_as_lines, text_snapshot as write_snapshot

    run = new_run_folder(spark, "text_snapshot_subdir")
    flights = routes(spark, tables)
    for sub, col in (("origin", "origin"), ("dest", "dest")):
        counts = count_by_key(flights.select(F.col(col).alias("airport_code")), "airport_code")
        write_snapshot(counts_as_lines(counts), f"{run}/snapshot/{sub}")
    out = None
    for sub in ("origin", "dest"):
        part = spark.read.text(f"{run}/snapshot/{sub}").select(F.lit(sub).alias("subdir"), F.col("value").alias("line"))
        out = part if out is None else out.unionByName(part)
    return out
