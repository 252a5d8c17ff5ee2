"""The ranking job over a hand-built four-trigger stream."""

from __future__ import annotations

import datetime as dt

import pytest

from aerotally.operators.serving import upsert
from aerotally.sources.topics import KAFKA_SCHEMA, folder_stream
from aerotally.streaming import jobs

# Made-up flight lines, one list per trigger; trigger 2 is empty.
BATCHES = [
    ["2008,2008-01-03,0800,4,AA,1,ATL,ORD,5,1000,3,0",
     "2008,2008-01-03,0900,4,DL,2,ATL,LAX,-2,1130,-8,0",
     "2008,2008-01-03,1200,4,UA,3,ORD,ATL,0,1500,12,0"],
    ["2008,2008-01-04,,5,UA,4,LAX,ORD,,,,1",
     "2007,2007-12-31,0700,1,AA,5,ORD,ORD,1,0745,0,0",
     "short,line"],
    [],
    ["2008,2008-01-05,2200,6,B6,6,SFO,JFK,30,0630,25,0"],
]
AFTER = [
    {"ATL": 3, "ORD": 2, "LAX": 1},
    {"ORD": 5, "ATL": 3, "LAX": 2},
    {"ORD": 5, "ATL": 3, "LAX": 2},
    {"ORD": 5, "ATL": 3, "LAX": 2, "JFK": 1, "SFO": 1},
]


def _write_batch(spark, folder, i, lines):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(None, bytearray(line.encode()), "flights", 0, i * 100 + j, t0 + dt.timedelta(seconds=20 * i), 0)
            for j, line in enumerate(lines)]
    spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, topics, table, ckpt, printed):
    q = jobs.airport_popularity(folder_stream(spark, topics, max_files_per_trigger=1), table=table,
                                checkpoint=ckpt, printer=printed.append, dedupe_within=None)
    q.awaitTermination()
    return q


def test_upsert_twice_changes_nothing(spark):
    stored = spark.createDataFrame([("ATL", 99.0), ("BOS", 7.0)], "airportcode string, flightcount double")
    update = spark.createDataFrame([("ATL", 3.0), ("ORD", 2.0)], "airportcode string, flightcount double")
    once = upsert(stored, update, "airportcode")
    twice = upsert(once, update, "airportcode")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("ATL", 3.0), ("BOS", 7.0), ("ORD", 2.0)]
