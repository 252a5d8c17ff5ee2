"""Landed-file quality and message lateness against plain-Python counts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from aerotally.plans import files, messages

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
SPACE = " \t\r\n\f\v"


def _split(line: str) -> list[str]:
    """Comma split with trailing empty fields dropped."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line else [""]


def _date(text: str):
    if not DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_per_file_quality_report_matches_python(spark, tables):
    rows = pd.read_parquet(os.path.join(tables, "flight_files.parquet"))
    rows = rows.drop_duplicates(["file_name", "line_number"])
    want = {}
    for name, lines in rows.groupby("file_name"):
        counts = dict(lines=0, usable_lines=0, short_lines=0, blank_lines=0, header_lines=0, cr_lines=0)
        for number, line in zip(lines.line_number, lines.line):
            blank = line.strip(SPACE) == ""
            fields = _split(line)
            counts["lines"] += 1
            counts["usable_lines"] += len(fields) >= 8
            counts["short_lines"] += len(fields) < 8 and not blank
            counts["blank_lines"] += blank
            counts["header_lines"] += number == 1 and not blank and not NUMBER.match(fields[0].strip(SPACE))
            counts["cr_lines"] += line.endswith("\r")
        counts["last_line_number"] = int(lines.line_number.max())
        want[name] = counts
    got = {r.file_name: {k: v for k, v in r.asDict().items() if k != "file_name"}
           for r in files.per_file_quality_report(spark, tables).collect()}
    assert got == want


def test_late_message_share_matches_python(spark, tables):
    rows = pd.read_parquet(os.path.join(tables, "flight_messages.parquet"))
    rows = rows.drop_duplicates(["topic", "partition", "offset"])
    groups: dict = {}
    for topic, value, stamp in zip(rows.topic, rows.value, rows.timestamp):
        if value is None:
            continue
        fields = _split(bytes(value).decode("utf-8", errors="replace"))
        if len(fields) < 8 or (flown := _date(fields[1])) is None:
            continue
        day = pd.Timestamp(stamp).tz_localize(None).date() if pd.Timestamp(stamp).tzinfo else pd.Timestamp(stamp).date()
        late = (day - flown).days
        g = groups.setdefault((topic, day), [0, 0, 0, 0])
        g[0] += 1
        g[1] += late > 0
        g[2] += late < 0
        g[3] = max(g[3], late)
    want = {k: (n, e, l, m, e / n) for k, (n, e, l, m) in groups.items()}
    got = {(r.topic, r.message_date): (r.messages, r.earlier_flight_date, r.later_flight_date, r.max_days_late,
                                       r.late_share)
           for r in messages.late_message_share_per_topic(spark, tables).collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key][:4] == value[:4]
        assert got[key][4] == pytest.approx(value[4])
