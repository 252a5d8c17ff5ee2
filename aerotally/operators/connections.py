"""The earliest arrival anywhere over connecting flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL = 100_000  # airports reached sooner in one step that may be sent to all tasks


def earliest_arrivals(flights: DataFrame, source: str, start: int) -> DataFrame:
    """When each airport can first be reached from ``source``: (id, arrives).

    ``flights(origin, dest, departs, arrives)`` hold whole numbers of one time
    unit and must arrive after they depart.  The first flight leaves at
    ``start`` or later, each further one after the last has arrived.

    A step follows the flights from airports that the step before reached
    sooner than known, and the search ends when none is left.  An airport's
    later arrivals are never needed, since whoever comes first can take every
    flight that others can.
    """
    spark = flights.sparkSession
    # Of flights that leave together on a route only the fastest matters.
    fastest = flights.where(F.col("departs") >= start).groupBy("origin", "dest", "departs").agg(F.min("arrives").alias("arrives"))
    fastest = fastest.checkpoint(eager=True)
    # A moment before the start, so that a flight at the start leaves later.
    reached = known = spark.createDataFrame([(source, start - 1)], "id string, arrives long")
    count = 1
    while count:
        ready = reached.select(F.col("id").alias("origin"), F.col("arrives").alias("ready"))
        onward = fastest.join(F.broadcast(ready) if count <= SMALL else ready, "origin").where(F.col("departs") > F.col("ready"))
        offered = onward.groupBy(F.col("dest").alias("id")).agg(F.min("arrives").alias("arrives"))
        before = known.select("id", F.col("arrives").alias("before"))
        reached = offered.join(before, "id", "left").where(F.col("before").isNull() | (F.col("arrives") < F.col("before")))
        reached = reached.select("id", "arrives").checkpoint(eager=True)
        count = reached.count()
        known = known.unionByName(reached).groupBy("id").agg(F.min("arrives").alias("arrives")).checkpoint(eager=True)
    return known.withColumn("arrives", F.when(F.col("id") == source, F.lit(start)).otherwise(F.col("arrives")))
