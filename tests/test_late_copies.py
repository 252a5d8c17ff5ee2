"""Copies of a message that land in a later trigger count once."""

from __future__ import annotations

from aerotally.sources.tables import read_table
from aerotally.sources.topics import folder_stream, publish_to_folder
from aerotally.streaming.jobs import running_airport_totals


def test_copies_in_a_later_trigger_count_once(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "flight_messages").limit(200).coalesce(1).persist()
    totals = []
    for landing in range(2):
        publish_to_folder(rows, f"{scratch}/topic")
        query = (
            running_airport_totals(folder_stream(spark, f"{scratch}/topic"))
            .writeStream.outputMode("complete")
            .option("checkpointLocation", f"{scratch}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, _: totals.append(sorted(map(tuple, batch.collect()))))
            .start()
        )
        query.awaitTermination()
    rows.unpersist()
    assert totals[0] and totals[-1] == totals[0]
