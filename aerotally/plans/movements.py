"""When flights really left and landed, and what follows from it.

A flight line names its scheduled date, the clock times of departure and
arrival, and the delay.  A flight leaves when the clock shows its departure
time, exactly its delay after some moment of the flight date: a delay past
midnight, or of more than a day, moves it to a later date.  It lands when the
clock next shows its arrival time, at most 24 hours later.  Times are UTC and
whole minutes.  Messages with the same bytes are one flight.

Every job first sums up by minute or hour, so the ordered steps after that run
over the calendar's minutes and not over flights, however busy an airport is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.lines import flight_date, hhmm_value, to_decimal
from aerotally.operators.messages import distinct_values, fld
from aerotally.plans.common import messages

DAY = 1440  # minutes


def clock_minute(hhmm: Column) -> Column:
    """Minute of the day of an HHmm number; 2400 is midnight."""
    return (F.floor(hhmm / 100) * 60 + hhmm % 100) % DAY


def departure_minute(day: Column, clock: Column, delay: Column) -> Column:
    """Minutes since 1970 when a flight of ``day`` left: the first moment that
    shows ``clock`` and lies ``delay`` minutes or more after the day began."""
    return (day.cast("long") + F.ceil((delay - clock) / DAY)) * DAY + clock


def minute_time(minute: Column | str) -> Column:
    return F.timestamp_seconds(F.col(minute) * 60 if isinstance(minute, str) else minute * 60)


def _departures(spark: SparkSession, tables: str, columns: Mapping[str, Column]) -> DataFrame:
    """Flights with a known departure, with its ``leaves`` minute and ``columns``."""
    flights = distinct_values(messages(spark, tables), {
        "_day": F.unix_date(flight_date(fld("flight_date"))),
        "_clock": clock_minute(hhmm_value(fld("dep_time"))),
        "dep_delay": to_decimal(fld("dep_delay")),
    } | dict(columns))
    return flights.where("_day is not null and _clock is not null and dep_delay is not null").withColumn(
        "leaves", departure_minute(F.col("_day"), F.col("_clock"), F.col("dep_delay"))
    )


def _flown(spark: SparkSession, tables: str, columns: Mapping[str, Column]) -> DataFrame:
    """Flights that were not cancelled, with their ``leaves`` and ``lands`` minutes."""
    flights = _departures(spark, tables, {
        "_cancelled": to_decimal(fld("cancelled")), "_shown": clock_minute(hhmm_value(fld("arr_time")))
    } | dict(columns))
    takes = F.pmod(F.col("_shown") - F.col("_clock") - 1, F.lit(DAY)) + 1
    return flights.where("_cancelled = 0 and _shown is not null").withColumn("lands", F.col("leaves") + takes)


def delay_incidents(spark: SparkSession, tables: str, threshold: float = 60.0, gap: int = 60) -> DataFrame:
    """Very late departures of each airport, grouped into incidents.

    Departures ``threshold`` minutes late or more belong to one incident while
    each follows the last by at most ``gap`` minutes.  One row per incident:
    its first and last departure, their number and the largest delay.
    """
    late = _departures(spark, tables, {"origin": fld("origin")}).where(F.col("dep_delay") >= threshold)
    minutes = late.groupBy("origin", "leaves").agg(F.count(F.lit(1)).alias("n"), F.max("dep_delay").alias("worst"))
    in_order = Window.partitionBy("origin").orderBy("leaves")
    begins = F.coalesce(F.col("leaves") - F.lag("leaves").over(in_order) > gap, F.lit(True))
    numbered = minutes.withColumn("_begins", begins.cast("long")).withColumn("_incident", F.sum("_begins").over(in_order))
    return numbered.groupBy("origin", "_incident").agg(
        minute_time(F.min("leaves")).alias("started_at"), minute_time(F.max("leaves")).alias("ended_at"),
        F.sum("n").alias("flights"), F.max("worst").alias("max_dep_delay"),
    ).drop("_incident")


def peak_aircraft_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    """The most flights a carrier has in the air at one moment of each day.

    A flight is in the air from leaving until just before landing, so an
    aircraft that lands can leave again in the same minute.  ``peak_at`` is the
    first moment of the day with that many.
    """
    flown = _flown(spark, tables, {"carrier": fld("carrier")}).select("carrier", "leaves", "lands")
    midnight = (F.floor(F.col("leaves") / DAY) + 1) * DAY
    # A flight over midnight is in the air from the start of the next day, so
    # that each day can be counted by itself.
    change = lambda minute, n: F.struct(minute.alias("minute"), F.lit(n).alias("n"))
    changes = F.when(F.col("lands") < midnight, F.array(change(F.col("leaves"), 1), change(F.col("lands"), -1))).when(
        F.col("lands") > midnight, F.array(change(F.col("leaves"), 1), change(midnight, 1), change(F.col("lands"), -1))
    ).otherwise(F.array(change(F.col("leaves"), 1)))
    by_minute = flown.select("carrier", F.explode(changes).alias("c")).groupBy("carrier", F.col("c.minute").alias("minute")).agg(
        F.sum("c.n").alias("n")
    ).withColumn("_day", F.floor(F.col("minute") / DAY))
    so_far = Window.partitionBy("carrier", "_day").orderBy("minute")
    top = F.max(F.struct(F.col("up"), (-F.col("minute")).alias("earliest")))
    days = by_minute.withColumn("up", F.sum("n").over(so_far)).groupBy("carrier", "_day").agg(top.alias("top"))
    return days.select(
        "carrier", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), F.col("top.up").alias("peak"),
        minute_time(-F.col("top.earliest")).alias("peak_at"),
    )


def delay_knock_on(spark: SparkSession, tables: str, min_hours: int = 24) -> DataFrame:
    """How closely an airport's late departures follow its late arrivals.

    Pairs the mean arrival delay of each clock hour with the mean departure
    delay of the next and correlates them over all hours that have both.
    Airports with under ``min_hours`` pairs, or with one side always equal, are
    left out, as they have no meaningful correlation.
    """
    flown = _flown(spark, tables, {
        "origin": fld("origin"), "dest": fld("dest"), "arr_delay": to_decimal(fld("arr_delay"))
    }).where(F.col("arr_delay").isNotNull())
    hour, none = lambda minute: F.floor(F.col(minute) / 60), F.lit(None).cast("double")
    ends = flown.select(F.explode(F.array(
        F.struct(F.col("origin").alias("airport_code"), hour("leaves").alias("hour"), none.alias("arr"), F.col("dep_delay").alias("dep")),
        F.struct(F.col("dest").alias("airport_code"), (hour("lands") + 1).alias("hour"), F.col("arr_delay").alias("arr"), none.alias("dep")),
    )).alias("e")).select("e.*")
    hours = ends.groupBy("airport_code", "hour").agg(F.avg("arr").alias("arr"), F.avg("dep").alias("dep"))
    varies = lambda side: F.min(side) < F.max(side)
    # corr() fails in ANSI mode where a side is constant, before any filter applies.
    correlation = F.try_divide(F.covar_pop("arr", "dep"), F.stddev_pop("arr") * F.stddev_pop("dep"))
    return hours.where("arr is not null and dep is not null").groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("hours"), F.when(varies("arr") & varies("dep"), correlation).alias("correlation")
    ).where((F.col("hours") >= min_hours) & F.col("correlation").isNotNull())
