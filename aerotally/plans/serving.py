"""Jobs over the keyed serving table."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.operators import serving
from aerotally.operators.traffic import count_by_key, explode_endpoints
from aerotally.operators.messages import COORDS, fld, usable_predicate, with_fields
from aerotally.plans.common import messages, routes
from aerotally.plans.files import file_routes
from aerotally.plans.traffic import airport_totals
from aerotally.sources.tables import read_table
from aerotally.streaming.runs import new_run_folder


def stored_serving(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "airport_serving").select("airportcode", "flightcount")


def seen_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every verbatim code named as origin or destination by a usable message."""
    return explode_endpoints(routes(spark, tables)).distinct()


def stale_serving_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Stored airports that no flight message mentions."""
    seen = seen_codes(spark, tables).withColumnRenamed("airport_code", "airportcode")
    return stored_serving(spark, tables).join(seen, "airportcode", "left_anti")


def serving_table_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Stored totals beside totals recomputed from the flight stream."""
    stored = stored_serving(spark, tables).select(
        F.col("airportcode").alias("airport_code"), F.col("flightcount").alias("stored"), F.lit(True).alias("in_s")
    )
    computed = airport_totals(spark, tables).select(
        "airport_code", F.col("flight_count").alias("computed"), F.lit(True).alias("in_c")
    )
    return serving.diff(stored, computed)


def serving_after_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after upserting every airport total of the stream."""
    update = serving.to_serving_rows(airport_totals(spark, tables))
    return serving.upsert(stored_serving(spark, tables), update, "airportcode")


def backfill_serving_from_files(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after upserting airport totals of landed files."""
    totals = count_by_key(explode_endpoints(file_routes(spark, tables)), "airport_code")
    update = serving.to_serving_rows(totals)
    return serving.upsert(stored_serving(spark, tables), update, "airportcode")


def table_as_of(history: DataFrame, version: int) -> DataFrame:
    """The serving table as it was after upsert ``version`` (0: before the first).

    A stored history has a folder for each version, and only that one is read.
    """
    return history.where(F.col("version") == version).select("airportcode", "flightcount")


def serving_table_history(spark: SparkSession, tables: str, interval: str = "1 day", folder: str | None = None) -> DataFrame:
    """Every version of the serving table, as the ranking job upserts it once an ``interval``.

    Each interval with any message stores a version in ``folder``, with what
    changed since the one before.  All versions stay readable, see
    ``table_as_of``.  Intervals are of message time and begin at UTC midnight.
    """
    folder = folder or f"{new_run_folder(spark, 'serving_table_history')}/versions"
    start = F.window("timestamp", interval).start
    df = with_fields(messages(spark, tables))
    ends = F.when(usable_predicate(), F.array(fld("origin"), fld("dest"))).otherwise(F.array().cast("array<string>"))
    seen = df.select(*COORDS, start.alias("interval_start"), ends.alias("ends")).distinct()
    # A message without airports still makes a version; its row has a null code.
    counts = seen.select("interval_start", F.explode_outer("ends").alias("airportcode")).groupBy("interval_start", "airportcode").agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint(eager=True)

    # From here on tables are bounded by the calendar and the airports.
    versions = counts.select("interval_start").distinct().withColumn(
        "version", F.row_number().over(Window.orderBy("interval_start")).cast("long")
    )
    last = versions.count()
    so_far = Window.partitionBy("airportcode").orderBy("version")
    totals = counts.where(F.col("airportcode").isNotNull()).join(versions, "interval_start").select(
        "airportcode", "version", F.sum("n").over(so_far).cast("double").alias("flightcount")
    )
    before = stored_serving(spark, tables).select("airportcode", F.lit(0).cast("long").alias("version"), "flightcount")
    points = before.unionByName(totals).select(
        "*",
        F.lag("version").over(so_far).alias("_earlier"),
        F.lag("flightcount").over(so_far).alias("_was"),
        F.coalesce(F.lead("version").over(so_far), F.lit(last + 1)).alias("_until"),
    )
    # A value holds until the airport's next one.
    rows = points.withColumn("_from", F.col("version")).withColumn("version", F.explode(F.sequence("_from", F.col("_until") - 1)))
    change = (
        F.when(F.col("version") == 0, F.lit(None))
        .when(F.col("version") > F.col("_from"), "same")
        .when(F.col("_earlier").isNull(), "inserted")
        .when(F.col("flightcount").eqNullSafe(F.col("_was")), "same")
        .otherwise("changed")
    )
    found = rows.withColumn("change", change).join(versions, "version", "left").select(
        "version", "interval_start", "airportcode", "flightcount", "change"
    )
    found.repartition("version").write.partitionBy("version").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder).select(*found.columns)


def clean_code(code: Column) -> Column:
    """An airport code without white space (of any script) and quotes around it, in capitals; null if it is none."""
    bare = F.regexp_replace(code, r'^[\p{IsWhite_Space}"]+|[\p{IsWhite_Space}"]+\z', "")
    named = F.translate(bare, ascii_lowercase, ascii_uppercase)
    return F.when(named.rlike(r"^[A-Z]{3}\z"), named)


def clean_serving_table(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Rebuild the serving table with one key for each airport.

    Spellings of a code are merged: counted airports get their total, others
    the sum of what was stored.  ``folder`` gets the new table (``serving``)
    and the stored codes that are no airports, with their values (``dropped``).
    """
    folder = folder or new_run_folder(spark, "clean_serving_table")
    stored = stored_serving(spark, tables).withColumn("_clean", clean_code(F.col("airportcode")))
    stored.where(F.col("_clean").isNull()).drop("_clean").write.mode("overwrite").parquet(f"{folder}/dropped")

    # Counted by spelling first, so each is cleaned once.
    counts = airport_totals(spark, tables).select(clean_code(F.col("airport_code")).alias("airportcode"), F.col("flight_count").alias("counted"))
    kept = stored.select(F.col("_clean").alias("airportcode"), "flightcount")
    merged = counts.withColumn("flightcount", F.lit(None).cast("double")).unionByName(kept, allowMissingColumns=True)
    table = merged.where(F.col("airportcode").isNotNull()).groupBy("airportcode").agg(
        F.coalesce(F.sum("counted").cast("double"), F.sum("flightcount")).alias("flightcount")
    )
    table.write.mode("overwrite").parquet(f"{folder}/serving")
    return spark.read.schema(table.schema).parquet(f"{folder}/serving")
