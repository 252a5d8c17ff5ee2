"""Streaming results don't depend on how many triggers the messages take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerotally.sources.files import landed_lines
from aerotally.sources.tables import read_table
from aerotally.sources.topics import KAFKA_SCHEMA, as_records, folder_stream, publish_new, publish_to_folder, read_topic
from aerotally.streaming import jobs


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def made_up_messages(spark, rows):
    """Topic records for the test: (topic, offset, second of the day, origin, dest)."""
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [
            (None, f"2026,2026-03-02,0900,1,XX,1,{origin},{dest},0,1000,0,0".encode(), topic, 0, offset, day + dt.timedelta(seconds=at), 0)
            for topic, offset, at, origin, dest in rows
        ],
        KAFKA_SCHEMA,
    ).coalesce(1)


def test_hourly_departures_agree_for_one_and_four_triggers(spark, sf0001, scratch):
    messages = read_table(spark, sf0001, "flight_messages").persist()
    found = []
    for name, cuts in (("one", [1, 32]), ("four", [1, 9, 16, 23, 32])):
        for low, high in zip(cuts, cuts[1:]):
            day = F.dayofmonth("timestamp")
            publish_to_folder(messages.where((day >= low) & (day < high)).coalesce(1), f"{scratch}/{name}/topic")
            for query in jobs.watermarked_hourly_departures(
                folder_stream(spark, f"{scratch}/{name}/topic"), path=f"{scratch}/{name}/hourly",
                misdated_path=f"{scratch}/{name}/misdated", checkpoint=f"{scratch}/{name}/checkpoint",
            ):
                query.awaitTermination()
        found.append([rows_of(spark.read.parquet(f"{scratch}/{name}/{table}").select(*columns)) for table, columns in (
            ("hourly", ["hour_start", "origin", "departures"]), ("misdated", ["topic", "partition", "offset"]))])
    messages.unpersist()
    assert found[0][0] and found[0][1] and found[0] == found[1]


def test_interval_totals_agree_for_one_and_four_triggers(spark, sf0001, scratch):
    messages = read_table(spark, sf0001, "flight_messages").persist()
    found, printed = [], []
    for name, cuts in (("one", [1, 32]), ("four", [1, 9, 16, 23, 32])):
        for low, high in zip(cuts, cuts[1:]):
            day = F.dayofmonth("timestamp")
            publish_to_folder(messages.where((day >= low) & (day < high)).coalesce(1), f"{scratch}/{name}/topic")
            jobs.interval_totals(folder_stream(spark, f"{scratch}/{name}/topic"), path=f"{scratch}/{name}/changes",
                                 checkpoint=f"{scratch}/{name}/checkpoint", printer=printed.append).awaitTermination()
        changes = spark.read.parquet(f"{scratch}/{name}/changes").drop("batch_id")
        found.append(rows_of(changes))
    messages.unpersist()
    assert len(found[0]) > 1000 and found[0] == found[1]
    assert sum(line.startswith("-- interval") for line in printed) >= 5


def test_snapshot_keeps_the_newest_interval_whole(spark, scratch):
    snapshots = []
    for rows in (
        [("t", 0, 100, "AAA", "BBB")],
        [("t", 1, 10, "CCC", "DDD")],  # an older interval
        [("t", 2, 119, "AAA", "CCC"), ("t", 0, 100, "AAA", "BBB")],  # the rest of the newest one, and a copy
    ):
        publish_to_folder(made_up_messages(spark, rows), f"{scratch}/topic")
        jobs.interval_text_snapshot(folder_stream(spark, f"{scratch}/topic"), path=f"{scratch}/snapshot",
                                    checkpoint=f"{scratch}/checkpoint").awaitTermination()
        snapshots.append([line for line, in rows_of(spark.read.text(f"{scratch}/snapshot"))])
    assert snapshots == [["AAA, 1", "BBB, 1"], ["AAA, 1", "BBB, 1"], ["AAA, 2", "BBB, 1", "CCC, 1"]]


def test_republished_messages_stay_distinct(spark, scratch):
    rows = [("east", 0, 1, "AAA", "BBB"), ("west", 0, 2, "CCC", "DDD")]
    broken = made_up_messages(spark, rows).withColumns({"offset": F.col("offset") + 1, "value": F.encode(F.lit("cut,off"), "UTF-8")})
    publish_to_folder(made_up_messages(spark, rows).unionByName(broken), f"{scratch}/topic")
    for query in jobs.republish_clean_lines(folder_stream(spark, f"{scratch}/topic"), clean_path=f"{scratch}/clean",
                                            dead_letter_path=f"{scratch}/dead", checkpoint=f"{scratch}/checkpoint"):
        query.awaitTermination()
    place = ["topic", "partition", "offset"]
    assert rows_of(read_topic(spark, f"{scratch}/clean").select(*place)) == [("flights_clean.east", 0, 0), ("flights_clean.west", 0, 0)]
    dead = rows_of(read_topic(spark, f"{scratch}/dead").select(*place, F.col("value").cast("string")))
    assert dead == [("flights_dead_letter.east", 0, 1, "cut,off"), ("flights_dead_letter.west", 0, 1, "cut,off")]


def test_two_publishes_keep_lines_distinct_and_in_order(spark, scratch):
    lines = spark.createDataFrame([(f"f{i % 3}", i, f"f{i % 3} {i:03}") for i in range(90)], "file_name string, line_number long, line string")
    for _ in range(2):
        publish_new(as_records(lines, "t", order=("file_name", "line_number"), group="file_name"), f"{scratch}/topic")
    sent = read_topic(spark, f"{scratch}/topic").orderBy("partition", "offset").select("partition", "offset", F.col("value").cast("string")).collect()
    assert len({row[:2] for row in sent}) == 180
    for file in ("f0", "f1", "f2"):
        own = [row[2] for row in sent if row[2].startswith(file)]
        assert own == sorted(own[:30]) * 2


def test_landed_files_count_once_across_restarts(spark, scratch, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, airports in (("b.csv", "AAA,BBB"), ("a.csv", "AAA,CCC")):
        (tmp_path / "landing" / name).write_text(f"2026,2026-03-02,0900,1,XX,1,{airports}\r\n")
        jobs.file_airport_counts(landed_lines(spark, f"{scratch}/landing"), path=f"{scratch}/counts",
                                 checkpoint=f"{scratch}/checkpoint").awaitTermination()
    counts = spark.read.parquet(f"{scratch}/counts").select(F.substring_index("file_name", "/", -1), "airport_code", "flight_count")
    assert rows_of(counts) == [("a.csv", "AAA", 1), ("a.csv", "CCC\r", 1), ("b.csv", "AAA", 1), ("b.csv", "BBB\r", 1)]
