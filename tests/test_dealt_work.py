"""Jobs deal their rows over tasks where one task would take long or need much memory."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerotally.plans import intervals
from aerotally.plans.itineraries import two_leg_itineraries
from aerotally.sources.topics import KAFKA_SCHEMA


def test_pairs_of_one_route_are_made_by_several_tasks(spark, tmp_path):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    lines = [f"2026,2026-03-02,{hour}00,1,XX,{n},{route},0,{hour}30,0,0" for hour, route in ((10, "AAA,BBB"), (12, "BBB,CCC")) for n in range(20)]
    sent = [(None, line.encode(), "t", 0, offset, day, 0) for offset, line in enumerate(lines)]
    spark.createDataFrame(sent, KAFKA_SCHEMA).write.parquet(f"{tmp_path}/flight_messages.parquet")
    pairs = two_leg_itineraries(spark, str(tmp_path), "AAA", "BBB", "CCC", "02/03/2026", "02/03/2026")
    shares = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in shares) == 400 and len(shares) > 1


@pytest.mark.parametrize("job", [intervals.distinct_airports_per_interval, intervals.interval_counts])
def test_more_messages_get_more_tasks(spark, sf0001, monkeypatch, capsys, job):
    messages = intervals.messages(spark, sf0001).count()
    for per_task in (1000, 100):
        monkeypatch.setattr(intervals, "MESSAGES_PER_TASK", per_task)
        job(spark, sf0001).explain()
        assert f", {messages // per_task + 1}), REPARTITION_BY_NUM" in capsys.readouterr().out
