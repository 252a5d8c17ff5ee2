"""Streaming jobs, run over the stored export until it is consumed."""

from __future__ import annotations

from inspect import signature

import pytest

from aerotally.plans import reference_sql as ref
from aerotally.plans import streams
from tests.compare import assert_same, duck_connection

CASES = {
    "airport_popularity": (streams.airport_popularity, ref.AIRPORT_POPULARITY),
    "airport_traffic_monitor": (streams.airport_traffic_monitor, ref.AIRPORT_TRAFFIC_MONITOR),
    "ingest_flight_records": (streams.ingest_flight_records, ref.INGEST_FLIGHT_RECORDS),
    "republish_clean_lines": (streams.republish_clean_lines, ref.REPUBLISH_CLEAN_LINES),
    "text_snapshot": (streams.text_snapshot, ref.TEXT_SNAPSHOT),
    "text_snapshot_subdir": (streams.text_snapshot_subdir, ref.TEXT_SNAPSHOT_SUBDIR),
    "upsert_daily_airport_traffic": (streams.upsert_daily_airport_traffic, ref.UPSERT_DAILY_AIRPORT_TRAFFIC),
    "changed_totals_per_interval": (streams.changed_totals_per_interval, ref.CHANGED_TOTALS_PER_INTERVAL),
    "running_top10_per_interval": (streams.running_top10_per_interval, ref.RUNNING_TOP10_PER_INTERVAL),
    "delay_alerts": (streams.delay_alerts, ref.DELAY_ALERTS),
    "running_totals": (streams.running_totals, ref.AIRPORT_TOTALS),
    "start_position": (streams.start_position, ref.START_POSITION),
    "group_subscription": (streams.group_subscription, ref.GROUP_SUBSCRIPTION),
    "per_file_airport_counts": (streams.per_file_airport_counts, ref.PER_FILE_AIRPORT_COUNTS),
    "file_stream_running_totals": (streams.file_stream_running_totals, ref.FILE_STREAM_RUNNING_TOTALS),
    "publish_missing_lines": (streams.publish_missing_lines, ref.PUBLISH_MISSING_LINES),
    "publish_flight_files": (streams.publish_flight_files, ref.PUBLISH_FLIGHT_FILES),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_result_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    kwargs = {"printer": lambda _line: None} if "printer" in signature(job).parameters else {}
    assert_same(job(spark, sf001, **kwargs), duck, sql)


def test_popularity_prints_top_ten_each_trigger(spark, sf0001):
    lines: list[str] = []
    streams.airport_popularity(spark, sf0001, printer=lines.append)
    headers = [i for i, line in enumerate(lines) if line.startswith("-- trigger")]
    assert headers
    first = lines[headers[0] + 1: headers[0] + 11]
    counts = [int(line.rsplit(",", 1)[1]) for line in first]
    assert len(first) == 10 and counts == sorted(counts, reverse=True)


def test_monitor_reports_distinct_airports(spark, sf0001):
    lines: list[str] = []
    streams.airport_traffic_monitor(spark, sf0001, printer=lines.append)
    assert any("distinct airports" in line for line in lines)
