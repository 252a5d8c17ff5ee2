"""Two-flight connections through a transit airport."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.lines import hhmm_value, to_decimal
from aerotally.operators.messages import distinct_values, fld
from aerotally.operators.traffic import busiest_first, top_k
from aerotally.plans.common import messages

LEG_COLUMNS = ("carrier", "flight_num", "dep_time", "arr_time")


def _date(text: str) -> dt.date:
    """A leg date parameter written dd/MM/yyyy."""
    return dt.datetime.strptime(text, "%d/%m/%Y").date()


def legs(spark: SparkSession, tables: str, days: tuple[dt.date, ...] = ()) -> DataFrame:
    """Flown legs: byte-identical lines once, cancel flag 0.

    With ``days``, lines that name none of these dates are left out before
    they are split.
    """
    sent = messages(spark, tables)
    if days:
        sent = sent.where(reduce(or_, [F.contains("value", F.lit(bytearray(day.isoformat(), "ascii"))) for day in days]))
    cols = {name: fld(name) for name in ("flight_date", "origin", "dest", *LEG_COLUMNS)}
    cols["cancel"] = to_decimal(fld("cancelled"))
    cols["arr_delay"] = to_decimal(fld("arr_delay"))
    return distinct_values(sent, cols).where(F.col("cancel") == 0).drop("cancel")


def _pick(df: DataFrame, origin: Column | str | None, dest: Column | str | None, day: dt.date) -> DataFrame:
    cond = F.col("flight_date") == F.lit(day.isoformat())
    if origin is not None:
        cond &= F.col("origin") == origin
    if dest is not None:
        cond &= F.col("dest") == dest
    return df.where(cond)


def default_route(spark: SparkSession, tables: str) -> dict[str, str]:
    """Parameters for a well-travelled connection when none are given:
    the busiest flight date, its busiest origin, that origin's busiest
    destination as transit, and the transit's busiest onward destination.

    Legs are read once into counts per (date, origin, dest), a table
    bounded by the calendar and the route network; the four picks run on
    that checkpointed table.
    """
    counts = legs(spark, tables).groupBy("flight_date", "origin", "dest").agg(
        F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    day = top_k(counts.groupBy("flight_date").agg(F.sum("n").alias("n")),
                [F.col("n").desc(), F.col("flight_date").asc()], 1).first()["flight_date"]
    on_day = counts.where(F.col("flight_date") == day)

    def busiest(df: DataFrame, key: str) -> str:
        totals = df.groupBy(F.col(key).alias("airport_code")).agg(F.sum("n").alias("flight_count"))
        return top_k(totals, busiest_first(), 1).first()["airport_code"]

    origin = busiest(on_day, "origin")
    hop = busiest(on_day.where((F.col("origin") == origin) & (F.col("dest") != origin)), "dest")
    onward = busiest(on_day.where((F.col("origin") == hop) & (F.col("dest") != hop) & (F.col("dest") != origin)),
                     "dest")
    when = dt.date.fromisoformat(day).strftime("%d/%m/%Y")
    return {"origin": origin, "transit": hop, "dest": onward, "leg1_date": when, "leg2_date": when}


def two_leg_itineraries(spark: SparkSession, tables: str, origin: str | None = None, transit: str | None = None,
                        dest: str | None = None, leg1_date: str | None = None,
                        leg2_date: str | None = None) -> DataFrame:
    """Every pair of flown legs origin -> transit -> dest on the two dates.

    On equal dates the second leg must depart after the first arrives
    (HHmm numbers); pairs with an unreadable time are dropped then.
    """
    if None in (origin, transit, dest, leg1_date, leg2_date):
        p = default_route(spark, tables)
        origin, transit, dest, leg1_date, leg2_date = (p["origin"], p["transit"], p["dest"], p["leg1_date"],
                                                       p["leg2_date"])
    d1, d2 = _date(leg1_date), _date(leg2_date)
    flown = legs(spark, tables, (d1, d2))
    one = _pick(flown, origin, transit, d1).select(
        F.col("dest").alias("via"), hhmm_value("arr_time").alias("lands"), *[F.col(c).alias(f"leg1_{c}") for c in LEG_COLUMNS])
    two = _pick(flown, transit, dest, d2).select(
        F.col("origin").alias("onward"), hhmm_value("dep_time").alias("leaves"), *[F.col(c).alias(f"leg2_{c}") for c in LEG_COLUMNS])
    cond = F.col("via") == F.col("onward")
    if d1 == d2:
        cond &= F.col("leaves") > F.col("lands")
    # Both sides are one route on one date, few rows with one join key, but their
    # pairs grow with the square: all tasks take a share of the first legs.
    one = one.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return one.join(F.broadcast(two), cond).drop("via", "onward", "lands", "leaves")


def best_two_leg_itinerary(spark: SparkSession, tables: str, origin: str | None = None, dest: str | None = None,
                           leg1_date: str | None = None, leg2_date: str | None = None) -> DataFrame:
    """Per transit, the connection with the least total arrival delay.

    Ties go to leg-1 carrier, leg-1 flight number, leg-2 carrier, leg-2
    flight number.  No pairs are built: on different dates the best pair
    is the best first leg plus the best second leg; on one date each
    second leg takes the best first leg arriving before it departs, a
    running minimum over first legs in arrival order per transit.
    """
    if None in (origin, dest, leg1_date, leg2_date):
        p = default_route(spark, tables)
        origin, dest, leg1_date, leg2_date = p["origin"], p["dest"], p["leg1_date"], p["leg2_date"]
    d1, d2 = _date(leg1_date), _date(leg2_date)
    flown = legs(spark, tables, (d1, d2)).where(F.col("arr_delay").isNotNull())
    one = _pick(flown, origin, None, d1).where((F.col("dest") != origin) & (F.col("dest") != dest)).select(
        F.col("dest").alias("transit"),
        F.struct(F.col("arr_delay").alias("d"), F.col("carrier").alias("c"), F.col("flight_num").alias("n")).alias("l1"),
        hhmm_value("arr_time").alias("t"),
    )
    two = _pick(flown, None, dest, d2).where((F.col("origin") != origin) & (F.col("origin") != dest)).select(
        F.col("origin").alias("transit"),
        F.struct(F.col("arr_delay").alias("d"), F.col("carrier").alias("c"), F.col("flight_num").alias("n")).alias("l2"),
        hhmm_value("dep_time").alias("t"),
    )
    if d1 != d2:
        first = one.groupBy("transit").agg(F.min("l1").alias("l1"))
        pairs = two.join(first, "transit")
    else:
        # First legs and second legs in one timeline per transit; a second
        # leg sees the best first leg with an earlier arrival time.
        events = one.where(F.col("t").isNotNull()).select("transit", "t", F.lit(0).alias("kind"), "l1",
                                                          F.lit(None).cast(two.schema["l2"].dataType).alias("l2"))
        events = events.unionByName(two.where(F.col("t").isNotNull()).select(
            "transit", "t", F.lit(1).alias("kind"), F.lit(None).cast(one.schema["l1"].dataType).alias("l1"), "l2"))
        w = Window.partitionBy("transit").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
        pairs = events.withColumn("l1", F.min("l1").over(w)).where((F.col("kind") == 1) & F.col("l1").isNotNull())
    ranked = pairs.select(
        "transit",
        F.struct(
            (F.col("l1.d") + F.col("l2.d")).alias("total"), F.col("l1.c").alias("c1"), F.col("l1.n").alias("n1"),
            F.col("l2.c").alias("c2"), F.col("l2.n").alias("n2"),
        ).alias("p"),
    ).groupBy("transit").agg(F.min("p").alias("p"))
    return ranked.select(
        "transit",
        F.col("p.c1").alias("leg1_carrier"), F.col("p.n1").alias("leg1_flight_num"),
        F.col("p.c2").alias("leg2_carrier"), F.col("p.n2").alias("leg2_flight_num"),
        F.col("p.total").alias("total_arr_delay"),
    )
