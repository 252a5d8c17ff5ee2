"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from aerotally.plans import files, intake, intervals, messages, movements, reference_sql as ref, reports, serving, steps, streams, traffic
from tests.compare import assert_same, duck_connection

CASES = {
    "top_airports": (traffic.top_airports, ref.TOP_AIRPORTS),
    "airport_totals": (traffic.airport_totals, ref.AIRPORT_TOTALS),
    "airport_departures_arrivals": (traffic.airport_departures_arrivals, ref.AIRPORT_DEPARTURES_ARRIVALS),
    "airport_connectivity": (traffic.airport_connectivity, ref.AIRPORT_CONNECTIVITY),
    "route_counts": (traffic.route_counts, ref.ROUTE_COUNTS),
    "top_routes": (traffic.top_routes, ref.TOP_ROUTES),
    "top_airports_per_topic": (traffic.top_airports_per_topic, ref.TOP_AIRPORTS_PER_TOPIC),
    "carrier_share_by_airport": (traffic.carrier_share_by_airport, ref.CARRIER_SHARE_BY_AIRPORT),
    "format_result_lines": (traffic.format_result_lines, ref.FORMAT_RESULT_LINES),
    "first_seen_airports": (traffic.first_seen_airports, ref.FIRST_SEEN_AIRPORTS),
    "deduplicated_airport_totals": (traffic.deduplicated_airport_totals, ref.DEDUPLICATED_AIRPORT_TOTALS),
    "carrier_delay_report": (reports.carrier_delay_report, ref.CARRIER_DELAY_REPORT),
    "origin_delay_report": (reports.origin_delay_report, ref.ORIGIN_DELAY_REPORT),
    "weekday_delay_report": (reports.weekday_delay_report, ref.WEEKDAY_DELAY_REPORT),
    "cancellation_rate_by_airport": (reports.cancellation_rate_by_airport, ref.CANCELLATION_RATE_BY_AIRPORT),
    "on_time_performance_by_carrier": (reports.on_time_performance_by_carrier, ref.ON_TIME_PERFORMANCE_BY_CARRIER),
    "route_delay_report": (reports.route_delay_report, ref.ROUTE_DELAY_REPORT),
    "hourly_departures_by_airport": (reports.hourly_departures_by_airport, ref.HOURLY_DEPARTURES_BY_AIRPORT),
    "busiest_airport_per_day": (reports.busiest_airport_per_day, ref.BUSIEST_AIRPORT_PER_DAY),
    "field_consistency_report": (reports.field_consistency_report, ref.FIELD_CONSISTENCY_REPORT),
    "late_flight_records": (reports.late_flight_records, ref.LATE_FLIGHT_RECORDS),
    "airport_delay_anomalies": (reports.airport_delay_anomalies, ref.AIRPORT_DELAY_ANOMALIES),
    "delay_incidents": (movements.delay_incidents, ref.DELAY_INCIDENTS),
    "peak_aircraft_by_carrier": (movements.peak_aircraft_by_carrier, ref.PEAK_AIRCRAFT_BY_CARRIER),
    "delay_knock_on": (movements.delay_knock_on, ref.DELAY_KNOCK_ON),
    "punctual_destinations_by_origin": (streams.punctual_destinations_by_origin, ref.PUNCTUAL_DESTINATIONS_BY_ORIGIN),
    "dedupe_messages": (messages.dedupe_messages, ref.DEDUPE_MESSAGES),
    "split_fields": (messages.split_fields, ref.SPLIT_FIELDS),
    "quarantine_malformed_messages": (messages.quarantine_malformed_messages, ref.QUARANTINE_MALFORMED_MESSAGES),
    "dedupe_flight_records": (messages.dedupe_flight_records, ref.DEDUPE_FLIGHT_RECORDS),
    "offset_gap_report": (messages.offset_gap_report, ref.OFFSET_GAP_REPORT),
    "replay_topics_in_time_order": (messages.replay_topics_in_time_order, ref.REPLAY_TOPICS_IN_TIME_ORDER),
    "topic_throughput_per_minute": (messages.topic_throughput_per_minute, ref.TOPIC_THROUGHPUT_PER_MINUTE),
    "out_of_order_timestamps": (messages.out_of_order_timestamps, ref.OUT_OF_ORDER_TIMESTAMPS),
    "interval_counts": (intervals.interval_counts, ref.INTERVAL_COUNTS),
    "distinct_airports_per_interval": (intervals.distinct_airports_per_interval, ref.DISTINCT_AIRPORTS_PER_INTERVAL),
    "changed_totals_per_interval": (intervals.changed_totals_per_interval, ref.CHANGED_TOTALS_PER_INTERVAL),
    "sliding_window_airport_counts": (intervals.sliding_window_airport_counts, ref.SLIDING_WINDOW_AIRPORT_COUNTS),
    "daily_airport_rank": (intervals.daily_airport_rank, ref.DAILY_AIRPORT_RANK),
    "running_top10_per_interval": (intervals.running_top10_per_interval, ref.RUNNING_TOP10_PER_INTERVAL),
    "stale_serving_keys": (serving.stale_serving_keys, ref.STALE_SERVING_KEYS),
    "serving_table_diff": (serving.serving_table_diff, ref.SERVING_TABLE_DIFF),
    "serving_after_counts": (serving.serving_after_counts, ref.SERVING_AFTER_COUNTS),
    "serving_table_history": (serving.serving_table_history, ref.SERVING_TABLE_HISTORY),
    "clean_serving_table": (serving.clean_serving_table, ref.CLEAN_SERVING_TABLE),
    "backfill_serving_from_files": (serving.backfill_serving_from_files, ref.BACKFILL_SERVING_FROM_FILES),
    "parse_flights": (files.parse_flights, ref.PARSE_FLIGHTS),
    "consumer_run_intake": (intake.consumer_run_intake, ref.CONSUMER_RUN_INTAKE),
    "topic_source": (steps.topic_source, ref.TOPIC_SOURCE),
    "message_values": (steps.message_values, ref.MESSAGE_VALUES),
    "field_key": (steps.field_key, ref.FIELD_KEY),
    "explode_endpoints": (steps.explode_endpoints, ref.EXPLODE_ENDPOINTS),
    "union_endpoints": (steps.union_endpoints, ref.UNION_ENDPOINTS),
    "result_records": (steps.result_records, ref.RESULT_RECORDS),
    "console_preview": (lambda spark, tables: steps.console_preview(spark, tables, printer=lambda _: None),
                        ref.CONSOLE_PREVIEW),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("name", ["airport_totals", "split_fields", "quarantine_malformed_messages",
                                  "parse_flights", "backfill_serving_from_files", "serving_table_diff",
                                  "message_values", "field_key", "union_endpoints", "delay_incidents",
                                  "peak_aircraft_by_carrier", "delay_knock_on"])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    """The odd tables carry nulls, copies and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck_connection(odd), sql)


def test_sorted_totals_come_busiest_first(spark, sf001):
    rows = [(-r.flight_count, r.airport_code) for r in traffic.sorted_airport_totals(spark, sf001).collect()]
    assert len(rows) > 1 and rows == sorted(rows)
