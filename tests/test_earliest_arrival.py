"""Earliest arrivals equal a plain search over all flights in order of departure."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from aerotally.plans.graph import earliest_arrival_from_hub
from aerotally.sources.tables import table_path
from aerotally.sources.topics import KAFKA_SCHEMA

START = dt.datetime(2026, 3, 16)


def minutes(text: str) -> int | None:
    """Minutes after midnight of a clock time written HHmm, padded or not."""
    if not text.isascii() or not text.isdigit() or len(text) > 4 or int(text) > 2400 or int(text) % 100 > 59:
        return None
    return int(text) // 100 * 60 + int(text) % 100


def flight(line: str):
    fields = line.rstrip(",").split(",")
    try:
        flown = len(fields) > 11 and float(fields[11].strip()) == 0
        day = dt.datetime.strptime(fields[1], "%Y-%m-%d") if flown and len(fields[1]) == 10 else None
    except ValueError:
        return None
    if day is None or (out := minutes(fields[2])) is None or (back := minutes(fields[9])) is None:
        return None
    departs = day + dt.timedelta(minutes=out % 1440)
    return departs, departs + dt.timedelta(minutes=(back - out - 1) % 1440 + 1), fields[6], fields[7]


def searched(lines, source):
    """One pass in order of departure; flights that leave together are judged by what arrived before."""
    reached = {source: START}
    for departs, arrives, origin, dest in sorted(filter(None, map(flight, lines))):
        if departs >= START and origin in reached and (departs > reached[origin] or origin == source):
            reached[dest] = min(arrives, reached.get(dest, arrives))
    return reached


def found(spark, tables, **options):
    rows = earliest_arrival_from_hub(spark, tables, start=START, **options).selectExpr("airport_code", "cast(earliest_arrival as string)").collect()
    return {code: dt.datetime.fromisoformat(at) for code, at in rows}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_stored_flights(spark, data_root, size):
    tables = f"{data_root}/{size}"
    values = duckdb.sql(f"select distinct value from '{table_path(tables, 'flight_messages')}' where value is not null").fetchall()
    lines = [value.decode("utf-8", "replace") for value, in values]
    reached = found(spark, tables)
    source = next(code for code, at in reached.items() if at == START)
    assert len(reached) > 50 and reached == searched(lines, source)


def test_midnight_and_tight_connections(spark, scratch):
    # Made-up flights: date, departure, origin, dest, arrival, cancelled.
    flights = [
        ("2026-03-16", "2400", "AAA", "BBB", "0100", "0"),  # leaves at the start
        ("2026-03-16", "100", "BBB", "CCC", "0200", "0"),  # leaves as the first arrives: too early
        ("2026-03-16", "101", "BBB", "CCC", "0101", "0.00"),  # a day long
        ("2026-03-16", "2350", "BBB", "DDD", "10", "0"),
        ("2026-03-17", "11", "DDD", "CCC", "100", "0"),
        ("2026-03-16", "0500", "AAA", "EEE", "0600", "1"),  # cancelled
        ("2026-03-15", "2359", "AAA", "FFF", "0600", "0"),  # before the start
    ]
    rows = [
        (None, f"2026,{day},{out},1,XX,1,{origin},{dest},0,{back},0,{flag}".encode(), "t", 0, i, START, 0)
        for i, (day, out, origin, dest, back, flag) in enumerate(flights)
    ]
    spark.createDataFrame(rows, KAFKA_SCHEMA).write.parquet(table_path(scratch, "flight_messages"))
    at = lambda day, hour, minute: dt.datetime(2026, 3, day, hour, minute)
    assert found(spark, scratch, source="AAA") == {"AAA": START, "BBB": at(16, 1, 0), "CCC": at(17, 1, 0), "DDD": at(17, 0, 10)}
    assert found(spark, scratch, source="nowhere") == {"nowhere": START}
