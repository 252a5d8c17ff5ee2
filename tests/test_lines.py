"""The comma split and field readers on hand-written odd lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerotally.functions.lines import (
    decode_utf8,
    field,
    flight_date,
    has_min_fields,
    hhmm_value,
    is_usable,
    java_split,
    to_decimal,
    to_whole,
)

PREFIX = "2008,2008-01-03,0800,4,AA,1,"

# (line, expected fields, usable, origin, dest) -- made-up lines for the test.
CASES = [
    (PREFIX + "ATL,ORD", None, True, "ATL", "ORD"),
    (PREFIX + "ATL,ORD,,,,", None, True, "ATL", "ORD"),
    (PREFIX + "ATL,,0,1000,0,0", None, True, "ATL", ""),
    (PREFIX + ",ORD,0,1000,0,0", None, True, "", "ORD"),
    (PREFIX + '"ATL","ORD",0,1000,0,0', None, True, '"ATL"', '"ORD"'),
    (PREFIX + " atl,ORD,0,1000,0,0", None, True, " atl", "ORD"),
    ('2008,2008-01-03,0800,4,"A,A",1,ATL,ORD,0,1000,0,0', None, True, "1", "ATL"),
    ("Year,Date,Dep,Dow,Carrier,Num,Origin,Dest", None, True, "Origin", "Dest"),
    (PREFIX + "ATL,,,,,", None, False, None, None),
    (PREFIX + "ATL", None, False, None, None),
    (",,,,,,,,", [], False, None, None),
    ("", [""], False, None, None),
    (PREFIX + "ATL,ORD,0,1000,0,0\r", None, True, "ATL", "ORD"),
    ("a,b,,\r", ["a", "b", "", "\r"], False, None, None),
]


def test_split_and_usable(spark):
    rows = spark.createDataFrame([(c[0],) for c in CASES] + [(None,)], "line string")
    got = rows.select(
        "line",
        java_split("line").alias("f"),
        is_usable(java_split("line")).alias("u"),
        has_min_fields("line").alias("h"),
    ).collect()
    by_line = {r.line: r for r in got}
    for line, fields, usable, origin, dest in CASES:
        r = by_line[line]
        assert r.f == (fields if fields is not None else line.rstrip(",").split(",")), line
        assert r.u == usable and r.h == usable, line
        if usable:
            assert r.f[6] == origin and r.f[7] == dest
    assert by_line[None].f is None and by_line[None].u is False


def test_decode_replaces_invalid_bytes(spark):
    raw = b"\xff\xc3" + b"026,x"  # made-up invalid UTF-8 for the test
    df = spark.createDataFrame([(bytearray(raw),), (None,)], "value binary")
    got = [r.s for r in df.select(decode_utf8("value").alias("s")).collect()]
    assert got == [raw.decode("utf-8", "replace"), None]


@pytest.mark.parametrize(
    "text, number",
    [("12.00", 12.0), (" 3 ", 3.0), ("-7\r", -7.0), ("1.5", 1.5), ("", None), ("1d", None), ("NaN", None),
     ("1e2", None), (None, None), (".5", 0.5)],
)
def test_to_decimal(spark, text, number):
    assert spark.range(1).select(to_decimal(F.lit(text).cast("string"))).first()[0] == number


def test_whole_dates_and_clock_times(spark):
    df = spark.createDataFrame(
        [("2026", "2026-03-05", "805"), ("7.00", "2026-02-30", "2400"), ("3.5", "2026-3-5", "1260"),
         ("x", " 2026-03-05", "12345")],
        "n string, d string, t string",
    )
    got = df.select(to_whole("n"), flight_date("d").cast("string"), hhmm_value("t")).collect()
    assert [tuple(r) for r in got] == [
        (2026, "2026-03-05", 805), (7, None, 2400), (None, None, None), (None, None, None)
    ]


def test_commas_before_a_carriage_return_are_fields(spark):
    """The carriage return is text of the last field, so no field is dropped."""
    row = spark.createDataFrame([(",,,,,,,,,,,\r",)], "line string").select(java_split("line").alias("f")).first()
    assert row["f"] == [""] * 11 + ["\r"]
