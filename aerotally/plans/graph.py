"""Route-graph jobs: components, distances and arrivals from a hub, PageRank."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.lines import flight_date, hhmm_value, to_decimal
from aerotally.operators.connections import earliest_arrivals
from aerotally.operators.graph import bfs_levels, connected_components, pagerank
from aerotally.operators.messages import fld
from aerotally.operators.traffic import busiest_first, top_k
from aerotally.plans.common import routes, usable
from aerotally.plans.traffic import top_airports


def _route_weights(spark: SparkSession, tables: str) -> DataFrame:
    """One row per directed route with its message count."""
    return routes(spark, tables).groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def _nodes(weights: DataFrame) -> DataFrame:
    return weights.select(F.col("src").alias("id")).unionByName(weights.select(F.col("dst").alias("id"))).distinct()


def route_graph_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of the undirected route graph."""
    weights = _route_weights(spark, tables).checkpoint(eager=True)
    labels = connected_components(_nodes(weights), weights)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("airport_code"), F.col("label").alias("component_id"), "component_size"
    )


def min_legs_from_hub(spark: SparkSession, tables: str, source: str | None = None) -> DataFrame:
    """Fewest flights from ``source`` (default: the busiest airport)."""
    weights = _route_weights(spark, tables).checkpoint(eager=True)
    if source is None:
        # Departures plus arrivals per airport, from the route weights.
        ends = weights.select(F.explode(F.array(
            F.struct(F.col("src").alias("airport_code"), "weight"),
            F.struct(F.col("dst").alias("airport_code"), "weight"))).alias("e")).select("e.*")
        totals = ends.groupBy("airport_code").agg(F.sum("weight").alias("flight_count"))
        start = top_k(totals, busiest_first(), 1).select(F.col("airport_code").alias("id"))
    else:
        start = spark.createDataFrame([(source,)], "id string")
    levels = bfs_levels(weights.select("src", "dst"), start)
    return levels.select(F.col("id").alias("airport_code"), F.col("legs").cast("int"))


def airport_pagerank(spark: SparkSession, tables: str, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of airports on the route graph weighted by flight counts."""
    weights = _route_weights(spark, tables).checkpoint(eager=True)
    nodes = _nodes(weights)
    edges = weights.where(F.col("src") != F.col("dst"))
    ranks = pagerank(nodes, edges, damping=damping, tol=tol)
    return ranks.select(F.col("id").alias("airport_code"), "score")


def earliest_arrival_from_hub(spark: SparkSession, tables: str, source: str | None = None,
                              start: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The earliest moment each airport can be reached from ``source``
    (default: the busiest airport) over any number of flown connections.

    A flight arrives when the clock next shows its arrival time, so one that
    shows its departure time again is a day later.  ``start`` is in UTC if it
    has no time zone.
    """
    if source is None:
        source = top_airports(spark, tables, k=1).first()["airport_code"]
    start = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
    minutes = lambda name: (F.floor(F.col(name) / 100) * 60 + F.col(name) % 100) % 1440
    flown = usable(spark, tables, {
        "origin": fld("origin"), "dest": fld("dest"), "day": F.unix_date(flight_date(fld("flight_date"))),
        "dep": hhmm_value(fld("dep_time")), "arr": hhmm_value(fld("arr_time")), "cancelled": to_decimal(fld("cancelled")),
    }).where("cancelled = 0 and day is not null and dep is not null and arr is not null")
    departs = F.col("day").cast("long") * 1440 + minutes("dep")
    takes = F.pmod(minutes("arr") - minutes("dep") - 1, F.lit(1440)) + 1
    second = 1_000_000
    flights = flown.select("origin", "dest", (departs * 60 * second).alias("departs"), ((departs + takes) * 60 * second).alias("arrives"))
    begins = (start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return earliest_arrivals(flights, source, begins).select(
        F.col("id").alias("airport_code"), F.timestamp_micros("arrives").alias("earliest_arrival")
    )
