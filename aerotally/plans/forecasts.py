"""Expected airport traffic of the days ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.lines import flight_date
from aerotally.operators.messages import fld
from aerotally.operators.traffic import explode_endpoints
from aerotally.plans.common import usable

AHEAD = 7  # days


def airport_traffic_forecast(spark: SparkSession, tables: str, first_day: dt.date = dt.date(2026, 3, 23),
                             history: int = 21) -> DataFrame:
    """Departures plus arrivals of each airport for the seven days from ``first_day`` on.

    The forecast is the median day of the last ``history`` days, after
    evening out how busy each weekday is in the whole network.  A median keeps
    single disrupted or extra busy days out of the plan.  Days without traffic
    count as such.  ``actual`` is what the feed holds for the day, to judge the
    forecast by; only earlier dates inform the forecast.  Airports last seen
    before the history are expected to stay quiet.
    """
    if history < 1:
        raise ValueError("the history needs a day at least")
    flights = usable(spark, tables, {
        "flight_date": flight_date(fld("flight_date")), "origin": fld("origin"), "dest": fld("dest")
    }).where(F.col("flight_date").isNotNull())
    # Days from the first one: negative ones are history.  Everything after
    # this table is bounded by the calendar and the airports.
    ahead = F.datediff("flight_date", F.lit(first_day)).alias("ahead")
    daily = explode_endpoints(flights, keep=["flight_date"]).where(
        F.col("flight_date") < F.lit(first_day + dt.timedelta(days=AHEAD))
    ).groupBy("airport_code", ahead).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    weekday = F.pmod("ahead", F.lit(7))
    recent = F.col("ahead").between(-history, -1)

    # Mean traffic of a weekday, relative to all days; weekdays without any
    # traffic, or outside a short history, count as average ones.
    days = spark.range(-history, 0).select(F.pmod("id", F.lit(7)).alias("weekday")).groupBy("weekday").agg(F.count(F.lit(1)).alias("days"))
    seen = daily.where(recent).groupBy(weekday.alias("weekday")).agg(F.sum("n").alias("n"))
    shares = {row.weekday: row.n / row.days for row in days.join(seen, "weekday").collect()}  # seven rows at most
    mean = sum(shares.values()) / len(shares) if shares else 1.0
    busy = F.array(*[F.lit(shares.get(day, mean) / mean) for day in range(7)])

    evened = F.when(recent, F.col("n") / F.get(busy, weekday))
    coming = F.when(F.col("ahead") >= 0, F.struct("ahead", "n"))
    airports = daily.groupBy("airport_code").agg(
        F.min("ahead").alias("first"), F.collect_list(evened).alias("past"), F.collect_list(coming).alias("coming")
    ).where("first < 0")
    quiet = F.array_repeat(F.lit(0.0), F.lit(history) - F.size("past"))
    sorted_days = F.sort_array(F.concat("past", quiet))
    median = (F.get(sorted_days, F.lit((history - 1) // 2)) + F.get(sorted_days, F.lit(history // 2))) / 2
    rows = airports.select(
        "airport_code", median.alias("level"), F.map_from_entries("coming").alias("coming"),
        F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("ahead"),
    )
    return rows.select(
        "airport_code", F.date_add(F.lit(first_day), F.col("ahead")).alias("flight_date"),
        (F.col("level") * F.get(busy, F.col("ahead"))).alias("forecast"),
        F.coalesce(F.try_element_at("coming", F.col("ahead")), F.lit(0)).cast("long").alias("actual"),
    )
