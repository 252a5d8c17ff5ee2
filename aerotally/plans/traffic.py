"""Airport traffic totals and rankings over all flight messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.render import result_line
from aerotally.operators.messages import distinct_values, fld
from aerotally.operators.traffic import (
    busiest_first,
    count_by_key,
    departures_arrivals,
    explode_endpoints,
    top_k,
    top_k_per_group,
)
from aerotally.plans.common import messages, routes, usable


def airport_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Departures plus arrivals per verbatim airport code."""
    return count_by_key(explode_endpoints(routes(spark, tables)), "airport_code")


def top_airports(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest airports, ranked 1..k (count desc, code asc)."""
    ranked = top_k(airport_totals(spark, tables), busiest_first(), k)
    return ranked.select(F.col("rank").cast("int"), "airport_code", "flight_count")


def sorted_airport_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Every airport total, busiest first (a range-partitioned global sort)."""
    return airport_totals(spark, tables).orderBy(*busiest_first())


def airport_departures_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Departures, arrivals and their sum per airport."""
    return departures_arrivals(routes(spark, tables))


def airport_connectivity(spark: SparkSession, tables: str) -> DataFrame:
    """Departures, arrivals and distinct neighbours in each direction.

    Routes are aggregated first (one row per directed route), so the
    distinct counts run over at most airports^2 rows whatever the volume.
    """
    per_route = routes(spark, tables).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    ends = per_route.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("origin").alias("airport_code"),
                    F.col("n").alias("dep"),
                    F.lit(0).cast("long").alias("arr"),
                    F.lit(1).alias("out_r"),
                    F.lit(0).alias("in_r"),
                ),
                F.struct(
                    F.col("dest").alias("airport_code"),
                    F.lit(0).cast("long").alias("dep"),
                    F.col("n").alias("arr"),
                    F.lit(0).alias("out_r"),
                    F.lit(1).alias("in_r"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("airport_code").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        F.sum("out_r").cast("long").alias("out_routes"),
        F.sum("in_r").cast("long").alias("in_routes"),
    )


def route_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Flights per directed route (origin, dest)."""
    return routes(spark, tables).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))


def top_routes(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes, ranked 1..k."""
    order = [F.col("flights").desc(), F.col("origin").asc(), F.col("dest").asc()]
    ranked = top_k(route_counts(spark, tables), order, k)
    return ranked.select(F.col("rank").cast("int"), "origin", "dest", "flights")


def top_airports_per_topic(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest airports within each topic."""
    per_topic = count_by_key(
        explode_endpoints(routes(spark, tables), keep=["topic"]), ["topic", "airport_code"]
    )
    ranked = top_k_per_group(per_topic, "topic", busiest_first(), k)
    return ranked.select("topic", F.col("rank").cast("int"), "airport_code", "flight_count")


def carrier_share_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    """Departures per (origin, carrier) and the carrier's share of the origin.

    The share window is partitioned by origin over the aggregated pairs, so
    each window partition holds at most one row per carrier.
    """
    df = usable(spark, tables, {"origin": fld("origin"), "carrier": fld("carrier")})
    counts = df.groupBy("origin", "carrier").agg(F.count(F.lit(1)).alias("departures"))
    total = F.sum("departures").over(Window.partitionBy("origin"))
    return counts.withColumn("share", F.col("departures") / total)


def format_result_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each airport total rendered as ``CODE, N``."""
    return airport_totals(spark, tables).select(result_line("airport_code", "flight_count").alias("line"))


def first_seen_airports(spark: SparkSession, tables: str) -> DataFrame:
    """First and last message time naming each code, and how many messages."""
    df = routes(spark, tables, keep=("timestamp",))
    codes = df.select(
        "timestamp", F.explode(F.array_distinct(F.array("origin", "dest"))).alias("airport_code")
    )
    return codes.groupBy("airport_code").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
    )


def deduplicated_airport_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Airport totals counting each byte-identical flight line once."""
    lines = distinct_values(messages(spark, tables), {"origin": fld("origin"), "dest": fld("dest")})
    return count_by_key(explode_endpoints(lines), "airport_code")
