"""Approximate answers from bounded-memory summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.lines import to_decimal
from aerotally.operators.messages import fld, usable_predicate, with_fields
from aerotally.operators.sketches import heavy_hitters
from aerotally.operators.traffic import explode_endpoints
from aerotally.plans.common import messages, routes, usable


def approx_distinct_airports_per_topic(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct airport codes per topic (HyperLogLog++).

    Copies of a message only repeat codes, which never change a distinct
    estimate, so no de-duplication shuffle is needed.
    """
    df = with_fields(messages(spark, tables)).where(usable_predicate()).select(
        "topic", F.explode(F.array(fld("origin"), fld("dest"))).alias("code")
    )
    return df.groupBy("topic").agg(F.approx_count_distinct("code", rsd).cast("double").alias("approx_airports"))


def approx_top_airports(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Airports holding at least ``share`` of departures plus arrivals."""
    ends = explode_endpoints(routes(spark, tables))
    return heavy_hitters(ends, "airport_code", share)


def approx_delay_quantiles(spark: SparkSession, tables: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile departure delay per carrier.

    ``percentile_approx`` keeps a summary of O(accuracy) entries per
    carrier; its rank error is at most n / accuracy.
    """
    df = usable(spark, tables, {"carrier": fld("carrier"), "cancel": to_decimal(fld("cancelled")),
                                "dep": to_decimal(fld("dep_delay"))})
    df = df.where((F.col("cancel") == 0) & F.col("dep").isNotNull())
    q = F.percentile_approx("dep", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "carrier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
