"""Jobs over landed flight files (one row per line of a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.lines import field, flight_date, has_min_fields, java_split, to_decimal, to_whole
from aerotally.operators.traffic import explode_endpoints
from aerotally.sources.tables import read_table

FILE_KEYS = ["file_name", "line_number"]


def file_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines, each (file_name, line_number) once."""
    return read_table(spark, tables, "flight_files").select(*FILE_KEYS, "line").distinct()


def usable_lines(lines: DataFrame, keep=("file_name",)) -> DataFrame:
    """Lines with origin and destination, split; works on streams too."""
    return lines.where(has_min_fields("line")).select(*keep, java_split("line").alias("fields"))


def file_routes(spark: SparkSession, tables: str, keep=("file_name",)) -> DataFrame:
    df = usable_lines(file_lines(spark, tables), keep=keep)
    return df.select(*keep, field("fields", "origin").alias("origin"), field("fields", "dest").alias("dest"))


def typed_flights(fields: str = "fields") -> list:
    """The twelve typed flight columns read from a split line."""
    f = F.col(fields)
    cancel = to_decimal(field(f, "cancelled"))
    return [
        to_whole(field(f, "year")).alias("year"),
        flight_date(field(f, "flight_date")).alias("flight_date"),
        field(f, "dep_time").alias("dep_time"),
        to_whole(field(f, "day_of_week")).alias("day_of_week"),
        field(f, "carrier").alias("carrier"),
        field(f, "flight_num").alias("flight_num"),
        field(f, "origin").alias("origin"),
        field(f, "dest").alias("dest"),
        to_decimal(field(f, "dep_delay")).alias("dep_delay"),
        field(f, "arr_time").alias("arr_time"),
        to_decimal(field(f, "arr_delay")).alias("arr_delay"),
        F.when(cancel == 1, F.lit(True)).when(cancel == 0, F.lit(False)).alias("cancelled"),
    ]


def parse_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines as the typed twelve-column flight table."""
    df = usable_lines(file_lines(spark, tables), keep=FILE_KEYS)
    return df.select(*FILE_KEYS, *typed_flights())


def per_file_counts(lines: DataFrame) -> DataFrame:
    """Departures plus arrivals per (file, airport); batch or streaming."""
    df = usable_lines(lines).select(
        "file_name", field("fields", "origin").alias("origin"), field("fields", "dest").alias("dest")
    )
    return explode_endpoints(df, keep=["file_name"]).groupBy("file_name", "airport_code").agg(
        F.count(F.lit(1)).alias("flight_count")
    )


def running_file_totals(counts: DataFrame) -> DataFrame:
    """Running airport totals after each file, files taken in name order.

    ``counts(file_name, airport_code, flight_count)`` has one row per file
    that named an airport, so the window runs over few rows, and a file that
    lands late takes its place in the order.
    """
    w = Window.partitionBy("airport_code").orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("file_name", "airport_code", F.sum("flight_count").over(w).alias("running_total"))


def per_file_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: how many of its lines the traffic jobs can use.

    ``lines`` counts each (file_name, line_number) once; ``usable_lines``
    have origin and destination (eight fields); ``short_lines`` are
    non-blank lines with fewer fields (cut off mid-line); ``blank_lines``
    are empty or white space only; ``header_lines`` is 1 when the first
    line's year field is not a number (a column header); ``cr_lines`` end
    in a carriage return.  One partial and one final aggregate per file.
    """
    df = file_lines(spark, tables)
    line = F.col("line")
    blank = F.trim(line, F.lit(" \t\r\n\f\u000b")) == ""
    usable = has_min_fields("line")
    header = (F.col("line_number") == 1) & ~blank & to_decimal(field(java_split(line), "year")).isNull()
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(usable, 1)).alias("usable_lines"),
        F.count(F.when(~usable & ~blank, 1)).alias("short_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(header, 1)).alias("header_lines"),
        F.count(F.when(line.endswith("\r"), 1)).alias("cr_lines"),
        F.max("line_number").alias("last_line_number"),
    )
