"""Streaming jobs read all files of a table that is stored as a folder."""

from __future__ import annotations

import datetime as dt
from inspect import signature

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerotally.plans import reference_sql as ref
from aerotally.plans import streams
from tests.compare import assert_same

CASES = {
    "airport_traffic_monitor": (streams.airport_traffic_monitor, ref.AIRPORT_TRAFFIC_MONITOR),
    "file_stream_running_totals": (streams.file_stream_running_totals, ref.FILE_STREAM_RUNNING_TOTALS),
    "delay_alerts": (streams.delay_alerts, ref.DELAY_ALERTS),
    "ingest_flight_records": (streams.ingest_flight_records, ref.INGEST_FLIGHT_RECORDS),
    "group_subscription": (streams.group_subscription, ref.GROUP_SUBSCRIPTION),
    "per_file_airport_counts": (streams.per_file_airport_counts, ref.PER_FILE_AIRPORT_COUNTS),
    "republish_clean_lines": (streams.republish_clean_lines, ref.REPUBLISH_CLEAN_LINES),
    "running_totals": (streams.running_totals, ref.AIRPORT_TOTALS),
    "running_top10_per_interval": (streams.running_top10_per_interval, ref.RUNNING_TOP10_PER_INTERVAL),
    "text_snapshot": (streams.text_snapshot, ref.TEXT_SNAPSHOT),
}
MESSAGE = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32()),
])
LINE = pa.schema([("file_name", pa.string()), ("line_number", pa.int64()), ("line", pa.string())])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up flights of 20 days, dealt over three files for each table."""
    root = tmp_path_factory.mktemp("tables")
    (root / "flight_messages.parquet").mkdir()
    (root / "flight_files.parquet").mkdir()
    for part in range(3):
        sent, landed = [], []
        for n in range(part, 60, 3):
            at = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n // 3)
            line = f"2026,{at:%Y-%m-%d},0900,1,XX,{n},A{n % 4},B{n % 5},{n * 3},1000,0,0"
            sent.append({"value": line.encode(), "topic": "t", "partition": n % 2, "offset": n // 2, "timestamp": at, "timestampType": 0})
            landed.append({"file_name": f"f{n % 4}.csv", "line_number": n // 4 + 1, "line": line})
        pq.write_table(pa.Table.from_pylist(sent, MESSAGE), root / "flight_messages.parquet" / f"part-{part}.parquet")
        pq.write_table(pa.Table.from_pylist(landed, LINE), root / "flight_files.parquet" / f"part-{part}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("flight_messages", "flight_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_all_files_of_a_folder_are_streamed(spark, folder, duck, name):
    job, sql = CASES[name]
    kwargs = {"printer": lambda _line: None} if "printer" in signature(job).parameters else {}
    assert_same(job(spark, folder, **kwargs), duck, sql)


def test_hours_close_over_all_files_of_a_folder(spark, folder):
    hours = streams.watermarked_hourly_departures(spark, folder).collect()
    closed = {(row.hour_start.day, row.origin): row.departures for row in hours}
    # The last hours stay open, as flights of theirs could still come.
    assert closed == {(2 + n // 3, f"A{n % 4}"): 1 for n in range(60) if n // 3 < 16}
