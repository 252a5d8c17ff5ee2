"""Copies count once whenever they arrive, and the state holds ranges, not messages."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from aerotally.sources.topics import KAFKA_SCHEMA, folder_stream, publish_to_folder
from aerotally.streaming import jobs
from aerotally.streaming.offsets import LANES, covered, extended


def test_ranges_equal_a_set():
    rng, seen = random.Random(2), set()
    firsts = lasts = np.zeros(0, np.int64)
    for _ in range(200):
        numbers = np.array(sorted({rng.randrange(300) for _ in range(rng.randrange(1, 9))}), np.int64)
        new = ~covered(numbers, firsts, lasts)
        assert new.tolist() == [n not in seen for n in numbers.tolist()]
        if new.any():
            firsts, lasts = extended(numbers[new], firsts, lasts)
        seen |= set(numbers.tolist())
        assert [n for a, b in zip(firsts, lasts) for n in range(a, b + 1)] == sorted(seen)
        assert (firsts[1:] > lasts[:-1] + 1).all()


def made_up_records(spark, offsets, airport="AAA"):
    """Topic records for the test, one flight each."""
    line = f"2026,2026-03-02,0900,1,XX,1,{airport},BBB,0,1000,0,0".encode()
    return spark.createDataFrame([(None, line, "t", 0, offset, dt.datetime(2026, 3, 2), 0) for offset in offsets], KAFKA_SCHEMA).coalesce(1)


def test_state_follows_gaps_across_restarts(spark, scratch):
    landings = [range(0, 3000), range(2500, 6000), [*range(0, 100), *range(7000, 7001)], range(6000, 7000), range(0, 7001)]
    ranges = []
    for offsets in landings:
        publish_to_folder(made_up_records(spark, offsets), f"{scratch}/topic")
        # Each landing is read by a new query on the same checkpoint.
        jobs.changed_airport_totals(folder_stream(spark, f"{scratch}/topic"), path=f"{scratch}/totals", checkpoint=f"{scratch}/checkpoint").awaitTermination()
        # Of the two stateful steps, the second in the plan holds the ranges.
        states = [spark.read.format("statestore").option("operatorId", i).load(f"{scratch}/checkpoint") for i in (0, 1)]
        state = next(s for s in states if "_lane" in s.select("key.*").columns)
        ranges.append(state.selectExpr("size(value.groupState.firsts) as n").groupBy().sum("n").first()[0])
    totals = spark.read.parquet(f"{scratch}/totals").where("airport_code = 'AAA'").orderBy("trigger").select("flight_count")
    assert [n for n, in totals.collect()] == [3000, 6000, 6001, 7001]
    assert ranges == [LANES, LANES, LANES + 1, LANES, LANES]
