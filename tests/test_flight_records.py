"""Curated flights, forecasts and rankings against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from aerotally.plans import curated, forecasts, movements
from aerotally.sources.tables import read_table
from aerotally.sources.topics import KAFKA_SCHEMA, folder_stream, publish_to_folder
from aerotally.streaming import jobs
from aerotally.streaming.partitions import PartitionedTable

CODE = re.compile("[A-Z]{3}")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_outside_quotes(line):
    fields, quotes = [""], 0
    for char in line:
        quotes += char == '"'
        if char == "," and quotes % 2 == 0:
            fields.append("")
        else:
            fields[-1] += char
    return fields


def plain_record(line):
    """The typed record of a line, or None if it names no flight."""
    fields = [field.replace('"', "") for field in split_outside_quotes(line)]
    fields += [None] * (12 - len(fields))
    fields[4] = fields[4] and fields[4].split(",")[0]
    upper = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    fields = [field if field is None else field.strip(curated.WHITE_SPACE).translate(upper) for field in fields]
    try:
        day = dt.datetime.strptime(fields[1] or "", "%Y-%m-%d").date()
    except ValueError:
        return None
    if len(fields[1]) != 10 or not fields[4] or not fields[5] or not all(CODE.fullmatch(fields[i] or "") for i in (6, 7)):
        return None
    number = lambda text: float(text) if text and NUMBER.fullmatch(text) else None
    def clock(text):
        good = text and re.fullmatch("[0-9]{1,4}", text) and int(text) <= 2400 and int(text) % 100 < 60
        return f"{int(text) % 2400:04}" if good else None
    return (day, *fields[4:8], clock(fields[2]), number(fields[8]), clock(fields[9]), number(fields[10]),
            {1.0: True, 0.0: False}.get(number(fields[11])))


def check_curated(spark, tables, folder):
    newest, unusable = {}, set()
    for row in read_table(spark, tables, "flight_messages").collect():
        place = (row.topic, row.partition, row.offset)
        try:
            record = row.value is not None and plain_record(row.value.decode())
        except UnicodeDecodeError:
            record = None
        if record:
            key = record[:4]
            newest[key] = max(newest.get(key, ((),)), ((1, row.timestamp, *place), (*record, "topic")))
        else:
            unusable.add((*place, None, None))
    for row in read_table(spark, tables, "flight_files").collect():
        record = row.line is not None and plain_record(row.line)
        if record:
            key = record[:4]
            newest[key] = max(newest.get(key, ((),)), ((0, row.file_name, row.line_number), (*record, "file")))
        else:
            unusable.add((None, None, None, row.file_name, row.line_number))
    found = curated.curated_flight_table(spark, tables, folder=folder)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((record for _, record in newest.values()), key=repr) != []
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    listed = [tuple(row)[1:6] for row in quarantine.select("source", "topic", "partition", "offset", "file_name", "line_number").collect()]
    assert len(listed) == len(set(listed)) and set(listed) == unusable
    assert quarantine.where("reason is null").isEmpty()


def test_curated_flights_equal_a_plain_version(spark, sf0001, scratch):
    check_curated(spark, sf0001, scratch)


def test_curated_flights_of_odd_tables(spark, data_root, scratch):
    check_curated(spark, f"{data_root}/odd", scratch)


def test_quoted_split(spark):
    lines = ["", ",", ",,a", 'x,"Air, One",b', 'a"b,c"d,e', 'open,"quote,to the end', '"",' + '"' * 4001 + ",a", "a\nb,c"]
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, line string").orderBy("i")
    split = [fields for fields, in rows.select(curated.quoted_split(F.col("line"))).collect()]
    assert split == [split_outside_quotes(line.upper()) for line in lines]


def test_lines_split_alike_with_and_without_quotes(spark):
    lines = ["", ",", "A,B,,", "a,B\r", " \u00e9x,\u00df,y", "A\nB,C"]
    rows = spark.createDataFrame([(n, line, f'{line},"') for n, line in enumerate(lines)], "n int, plain string, quoted string")
    split = rows.select(curated.quoted_split(F.col("plain")), curated.quoted_split(F.col("quoted"))).collect()
    assert all(quoted == [*plain, '"'] for plain, quoted in split)


def test_forecast_beats_last_week_and_ignores_the_future(spark, sf001, scratch):
    first = dt.date(2026, 3, 23)
    for day in (first, first - dt.timedelta(days=2)):
        rows = forecasts.airport_traffic_forecast(spark, sf001, first_day=day).collect()
        assert all(row.forecast >= 0 for row in rows)
        week_before = {(row.airport_code, row.flight_date + dt.timedelta(days=7)): row.actual
                       for row in forecasts.airport_traffic_forecast(spark, sf001, first_day=day - dt.timedelta(days=7)).collect()}
        error = sum(abs(row.forecast - row.actual) for row in rows)
        naive = sum(abs(week_before.get((row.airport_code, row.flight_date), 0) - row.actual) for row in rows)
        assert 0 < error < naive
    messages = read_table(spark, sf001, "flight_messages")
    known = messages.where(~F.col("value").cast("string").rlike("^[^,]*,2026-0(3-2[3-9]|3-3|[4-9])"))
    known.write.parquet(f"{scratch}/flight_messages.parquet")
    expected = forecasts.airport_traffic_forecast(spark, sf001).drop("actual")
    assert sorted(map(tuple, forecasts.airport_traffic_forecast(spark, scratch).drop("actual").collect())) == sorted(map(tuple, expected.collect()))


def test_rankings_agree_for_one_and_three_triggers(spark, scratch):
    """Messages made up for the test; later ones push a destination out of the ranking."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    flights = [(origin, f"D{(i * 7) % 5}", (i * 13) % 29 + Decimal(i % 10) / 10) for i in range(90) for origin in ("", "A/B", "C") if origin != "C" or i < 30]
    rows = [(None, f"2026,2026-03-02,0900,1,XX,1,{origin},{dest},{delay},1000,0,0".encode(), "t", 0, i, start, 0)
            for i, (origin, dest, delay) in enumerate(flights)]
    found = []
    for name, cuts in (("one", [0, len(rows)]), ("three", [0, 80, 150, len(rows)])):
        table = PartitionedTable(spark, f"{scratch}/{name}/ranking", jobs.RANKING_SCHEMA, ["origin", "position"], "origin_id")
        for low, high in zip(cuts, cuts[1:]):
            publish_to_folder(spark.createDataFrame(rows[low:high], KAFKA_SCHEMA).coalesce(1), f"{scratch}/{name}/topic")
            jobs.punctual_destinations(folder_stream(spark, f"{scratch}/{name}/topic"), table=table, k=3, min_departures=5,
                                       checkpoint=f"{scratch}/{name}/checkpoint").awaitTermination()
        found.append(sorted(map(tuple, table.read().drop("origin_id").collect())))
    sums = defaultdict(list)
    for origin, dest, delay in flights:
        sums[origin, dest].append(delay)
    expected = []
    for origin in {origin for origin, _ in sums}:
        means = sorted((float(sum(d)) / len(d), dest, len(d)) for (o, dest), d in sums.items() if o == origin and len(d) >= 5)
        expected += [(origin, i + 1, dest, mean, n) for i, (mean, dest, n) in enumerate(means[:3])]
    assert found[0] == found[1] == sorted(expected)


def test_knock_on_of_few_flights(spark, sf0001):
    """Airports with one pair of hours, or a constant side, are left out."""
    found = movements.delay_knock_on(spark, sf0001, min_hours=1).collect()
    assert found and all(-1.000001 <= row.correlation <= 1.000001 for row in found)
