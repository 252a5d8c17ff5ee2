"""Tables that keep, clean or partly rewrite what they hold."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from aerotally.plans import serving, streams
from aerotally.sources.topics import read_topic
from aerotally.streaming.partitions import PartitionedTable

SCHEMA = "day date, code string, total long"


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def files_of(root: Path) -> dict[str, set[str]]:
    return {folder.name: {file.name for file in folder.glob("*.parquet")} for folder in root.glob("day=*")}


def test_an_upsert_rewrites_only_its_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["day", "code"], "day")
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert table.read().collect() == []
    table.upsert(spark.createDataFrame([(first, "A", 1), (first, "B", 1), (second, "A", 1)], SCHEMA), 0)
    before = files_of(tmp_path / "rows")
    update = spark.createDataFrame([(second, "A", 2), (second, "C", 5)], SCHEMA)
    table.upsert(update, 1)
    after = files_of(tmp_path / "rows")
    assert after["day=2026-03-01"] == before["day=2026-03-01"] and after["day=2026-03-02"] != before["day=2026-03-02"]
    expected = [(first, "A", 1), (first, "B", 1), (second, "A", 2), (second, "C", 5)]
    assert rows_of(table.read()) == expected
    table.upsert(update, 1)
    table.upsert(update.limit(0), 2)
    assert rows_of(table.read()) == expected


def test_an_upsert_cut_off_while_it_replaces_rows_is_finished_by_its_retry(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["day", "code"], "day")
    day = dt.date(2026, 3, 1)
    table.upsert(spark.createDataFrame([(day, "A", 1), (day, "B", 1)], SCHEMA), 0)
    update = spark.createDataFrame([(day, "A", 2)], SCHEMA)
    table.upsert(update, 1)
    # As if the folder had been emptied but not filled again when the job stopped.
    table.read().limit(0).withColumn("day", F.lit(day)).write.mode("overwrite").parquet(f"{tmp_path}/rows")
    assert table.read().collect() == []
    table.upsert(update, 1)
    assert rows_of(table.read()) == [(day, "A", 2), (day, "B", 1)]


def test_versions_stay_readable(spark, sf0001, scratch):
    history = serving.serving_table_history(spark, sf0001, folder=f"{scratch}/history")
    assert rows_of(serving.table_as_of(history, 0)) == rows_of(serving.stored_serving(spark, sf0001))
    newest = history.agg(F.max("version")).first()[0]
    stored = spark.read.parquet(f"{scratch}/history")
    assert rows_of(serving.table_as_of(stored, newest)) == rows_of(serving.serving_after_counts(spark, sf0001))


def test_dropped_codes_are_listed(spark, sf0001, scratch):
    clean = serving.clean_serving_table(spark, sf0001, folder=scratch)
    stored = {row.airportcode: row.flightcount for row in serving.stored_serving(spark, sf0001).collect()}
    dropped = {row.airportcode: row.flightcount for row in spark.read.parquet(f"{scratch}/dropped").collect()}
    assert dropped and dropped.items() <= stored.items()
    named = {code.strip('" \t\r\n ').upper() for code in stored.keys() - dropped.keys()}
    assert named <= {row.airportcode for row in clean.collect()}
    assert not any(len(code.strip('" \t\r\n ')) == 3 for code in dropped)


def test_codes_in_odd_spellings(spark):
    codes = ["ABC", ' "abc"\r', " aBc ", "\u0085abc", "ab c", "ABCD", "äbc", "ıbc", "ORIGIN", '""', None]
    found = spark.createDataFrame([(i, code) for i, code in enumerate(codes)], "i int, code string").orderBy("i")
    assert [c for c, in found.select(serving.clean_code(F.col("code"))).collect()] == ["ABC"] * 4 + [None] * 7


def test_a_second_publish_sends_nothing(spark, sf0001, scratch):
    sent = streams.publish_missing_lines(spark, sf0001, folder=f"{scratch}/topics")
    published = read_topic(spark, f"{scratch}/topics").select(F.col("value").cast("string"))
    assert rows_of(published) == rows_of(sent.select("line")) != []
    assert streams.publish_missing_lines(spark, sf0001, folder=f"{scratch}/topics").collect() == []
    assert read_topic(spark, f"{scratch}/topics").count() == sent.count()
