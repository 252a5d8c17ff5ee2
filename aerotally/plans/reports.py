"""Delay, cancellation and data-quality reports over flight messages.

Numeric fields are trimmed and read as plain decimals; a field that is
missing or unparseable is null and drops out of means and rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.lines import flight_date, hhmm_value, to_decimal, to_whole, utc_date
from aerotally.operators.messages import fld
from aerotally.operators.traffic import explode_endpoints, top_k_per_group
from aerotally.plans.common import usable


def _num(name: str):
    return to_decimal(fld(name))


def carrier_delay_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per carrier: flights, cancellations, mean departure/arrival delay."""
    df = usable(
        spark,
        tables,
        {"carrier": fld("carrier"), "cancel": _num("cancelled"), "dep": _num("dep_delay"), "arr": _num("arr_delay")},
    )
    flown = F.coalesce(F.col("cancel") != 1, F.lit(True))
    return df.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("cancel") == 1, 1)).alias("cancelled"),
        F.avg(F.when(flown, F.col("dep"))).alias("avg_dep_delay"),
        F.avg(F.when(flown, F.col("arr"))).alias("avg_arr_delay"),
    )


def origin_delay_report(spark: SparkSession, tables: str, threshold: float = 15.0) -> DataFrame:
    """Per origin: departures, timed departures, mean delay, share delayed."""
    df = usable(spark, tables, {"origin": fld("origin"), "dep": _num("dep_delay")})
    timed = F.count("dep")
    return df.groupBy("origin").agg(
        F.count(F.lit(1)).alias("departures"),
        timed.alias("timed"),
        F.avg("dep").alias("avg_dep_delay"),
        (F.count(F.when(F.col("dep") > threshold, 1)) / F.when(timed > 0, timed)).alias("delayed_share"),
    )


def weekday_delay_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per stated day of week: flights, cancellation rate, mean arrival delay."""
    df = usable(
        spark,
        tables,
        {"dow": to_whole(fld("day_of_week")), "cancel": _num("cancelled"), "arr": _num("arr_delay")},
    ).where(F.col("dow").isin(*range(1, 8)))
    known = F.col("cancel").isin(0, 1)
    return df.groupBy(F.col("dow").cast("int").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("flights"),
        (F.count(F.when(F.col("cancel") == 1, 1)) / F.when(F.count(F.when(known, 1)) > 0, F.count(F.when(known, 1)))).alias(
            "cancel_rate"
        ),
        F.avg(F.when(F.coalesce(F.col("cancel") != 1, F.lit(True)), F.col("arr"))).alias("avg_arr_delay"),
    )


def cancellation_rate_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    """Per origin: flights with a known cancel flag, cancellations, rate."""
    df = usable(spark, tables, {"origin": fld("origin"), "cancel": _num("cancelled")}).where(
        F.col("cancel").isin(0, 1)
    )
    return (
        df.groupBy("origin")
        .agg(F.count(F.lit(1)).alias("flights"), F.count(F.when(F.col("cancel") == 1, 1)).alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))
    )


def _completed(spark: SparkSession, tables: str, **cols) -> DataFrame:
    """Completed flights: cancel flag 0 and a numeric arrival delay."""
    base = {"cancel": _num("cancelled"), "arr": _num("arr_delay")}
    base.update(cols)
    return usable(spark, tables, base).where((F.col("cancel") == 0) & F.col("arr").isNotNull())


def on_time_performance_by_carrier(spark: SparkSession, tables: str, threshold: float = 15.0) -> DataFrame:
    """Per carrier: completed flights and the share within ``threshold``."""
    df = _completed(spark, tables, carrier=fld("carrier"))
    return (
        df.groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("completed"), F.count(F.when(F.col("arr") <= threshold, 1)).alias("on_time"))
        .withColumn("on_time_share", F.col("on_time") / F.col("completed"))
    )


def route_delay_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per directed route: completed flights, mean and max arrival delay."""
    df = _completed(spark, tables, origin=fld("origin"), dest=fld("dest"))
    return df.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("completed"),
        F.avg("arr").alias("avg_arr_delay"),
        F.max("arr").alias("max_arr_delay"),
    )


def hourly_departures_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    """Departures per (flight date, hour of actual departure, origin)."""
    df = usable(
        spark, tables, {"flight_date": flight_date(fld("flight_date")), "t": hhmm_value(fld("dep_time")), "origin": fld("origin")}
    ).where(F.col("flight_date").isNotNull() & F.col("t").isNotNull())
    hour = (F.floor(F.col("t") / 100) % 24).cast("int")
    return df.groupBy("flight_date", hour.alias("hour"), "origin").agg(F.count(F.lit(1)).alias("departures"))


def busiest_airport_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per flight date, the airport with most departures plus arrivals."""
    df = usable(
        spark, tables, {"flight_date": flight_date(fld("flight_date")), "origin": fld("origin"), "dest": fld("dest")}
    ).where(F.col("flight_date").isNotNull())
    counts = explode_endpoints(df, keep=["flight_date"]).groupBy("flight_date", "airport_code").agg(
        F.count(F.lit(1)).alias("flight_count")
    )
    order = [F.col("flight_count").desc(), F.col("airport_code").asc()]
    return top_k_per_group(counts, "flight_date", order, 1).select("flight_date", "airport_code", "flight_count")


def field_consistency_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: usable messages and how many break field rules."""
    df = usable(
        spark,
        tables,
        {
            "d": flight_date(fld("flight_date")),
            "year": to_decimal(fld("year")),
            "dow": to_decimal(fld("day_of_week")),
            "cancel": _num("cancelled"),
        },
    )
    good = F.col("d").isNotNull()
    iso_dow = ((F.dayofweek("d") + 5) % 7) + 1
    year_bad = good & F.coalesce(F.col("year") != F.year("d"), F.lit(True))
    dow_bad = good & F.coalesce(F.col("dow") != iso_dow, F.lit(True))
    cancel_bad = F.coalesce(~F.col("cancel").isin(0, 1), F.lit(True))
    return df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count(F.when(~good, 1)).alias("bad_date"),
        F.count(F.when(year_bad, 1)).alias("year_mismatch"),
        F.count(F.when(dow_bad, 1)).alias("weekday_mismatch"),
        F.count(F.when(cancel_bad, 1)).alias("bad_cancel_flag"),
    )


def late_flight_records(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose flight date is over a day before, or after, arrival."""
    df = usable(spark, tables, {"flight_date": flight_date(fld("flight_date"))}, keep=("timestamp",))
    out = df.where(F.col("flight_date").isNotNull()).select(
        "topic", "partition", "offset", "flight_date", utc_date("timestamp").alias("message_date")
    )
    out = out.withColumn("lateness_days", F.datediff("message_date", "flight_date").cast("int"))
    return out.where((F.col("lateness_days") > 1) | (F.col("lateness_days") < 0))


def delay_alerts_from(df: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Alert rows for usable messages departing ``threshold`` minutes late.

    Works on batch and streaming input with ``line``/``fields`` columns.
    """
    return df.select(
        "topic",
        "partition",
        "offset",
        fld("flight_date").alias("flight_date"),
        fld("carrier").alias("carrier"),
        fld("flight_num").alias("flight_num"),
        fld("origin").alias("origin"),
        fld("dest").alias("dest"),
        _num("dep_delay").alias("dep_delay"),
    ).where(F.col("dep_delay") >= threshold)


def airport_delay_anomalies(
    spark: SparkSession, tables: str, z: float = 3.0, min_departures: int = 20
) -> DataFrame:
    """Airport days whose mean departure delay is ``z`` deviations high.

    Daily means are aggregated first; the per-origin statistics window then
    holds one row per day (bounded by the calendar, not the volume).
    """
    df = usable(
        spark, tables, {"origin": fld("origin"), "flight_date": flight_date(fld("flight_date")), "dep": _num("dep_delay")}
    ).where(F.col("flight_date").isNotNull() & F.col("dep").isNotNull())
    days = (
        df.groupBy("origin", "flight_date")
        .agg(F.count(F.lit(1)).alias("departures"), F.avg("dep").alias("mean_dep_delay"))
        .where(F.col("departures") >= min_departures)
    )
    w = Window.partitionBy("origin")
    scored = days.withColumn("mu", F.avg("mean_dep_delay").over(w)).withColumn(
        "sigma", F.stddev_pop("mean_dep_delay").over(w)
    )
    scored = scored.where(F.col("sigma") > 0).withColumn(
        "score", (F.col("mean_dep_delay") - F.col("mu")) / F.col("sigma")
    )
    return scored.where(F.col("score") > z).select("origin", "flight_date", "departures", "mean_dep_delay", "score")
