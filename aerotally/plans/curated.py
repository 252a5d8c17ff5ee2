"""One clean, typed record per real flight, from topics and landed files."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.lines import FLIGHT_FIELDS, flight_date, hhmm_value, to_decimal
from aerotally.operators.messages import COORDS
from aerotally.plans.common import messages
from aerotally.plans.files import FILE_KEYS
from aerotally.sources.tables import read_table
from aerotally.streaming.runs import new_run_folder

FLIGHT_KEY = ["flight_date", "carrier", "flight_num", "origin"]
# A comma and the field after it, in which quoted parts may hold commas.  The
# last quote may be left open.
_FIELD = r',([^",]*+(?:"[^"]*+"?+[^",]*+)*+)'

# All characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted_split(line: Column) -> Column:
    """Split at commas outside double quotes, a-z in capitals.

    Few lines hold small letters or quotes, so most take the short way.
    """
    capitals = F.when(line.rlike("[a-z]"), F.translate(line, ascii_lowercase, ascii_uppercase)).otherwise(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), capitals), F.lit(_FIELD), F.lit(1))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(capitals, ",", -1))


def clean_field(fields: Column, name: str) -> Column:
    """A field without quotes and outer white space of any script.

    A carrier's name ends at its first comma.  Missing fields are null.
    """
    text = F.replace(F.get(fields, F.lit(FLIGHT_FIELDS[name])), F.lit('"'), F.lit(""))
    if name == "carrier":
        text = F.substring_index(text, ",", 1)
    return F.trim(text, F.lit(WHITE_SPACE))


def _clock(hhmm: Column) -> Column:
    return F.lpad((hhmm_value(hhmm) % 2400).cast("string"), 4, "0")


def flight_identity(fields: Column) -> list[Column]:
    """The columns that a line needs to name a flight."""
    names = ("carrier", "flight_num", "origin", "dest")
    return [flight_date(clean_field(fields, "flight_date")).alias("flight_date"), *(clean_field(fields, n).alias(n) for n in names)]


def flight_record(fields: Column) -> list[Column]:
    """The typed columns of a curated flight, read from a split line."""
    get = lambda name: clean_field(fields, name)
    cancelled = to_decimal(get("cancelled"))
    return [
        *flight_identity(fields),
        _clock(get("dep_time")).alias("dep_time"), to_decimal(get("dep_delay")).alias("dep_delay"),
        _clock(get("arr_time")).alias("arr_time"), to_decimal(get("arr_delay")).alias("arr_delay"),
        F.when(cancelled == 1, F.lit(True)).when(cancelled == 0, F.lit(False)).alias("cancelled"),
    ]


def unusable_reason() -> Column:
    """Why a line, with its record's columns, names no flight; null if it does."""
    code = lambda name: F.coalesce(F.col(name).rlike(r"^[A-Z]{3}\z"), F.lit(False))
    empty = lambda name: F.coalesce(F.col(name), F.lit("")) == ""
    return (
        F.when(F.col("value").isNull(), "no_value")
        .when(F.col("line").isNull(), "invalid_utf8")
        .when(F.col("flight_date").isNull(), "bad_flight_date")
        .when(empty("carrier"), "no_carrier")
        .when(empty("flight_num"), "no_flight_number")
        .when(~code("origin"), "bad_origin")
        .when(~code("dest"), "bad_destination")
    )


def sourced_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All messages and landed lines with their coordinates, ``value`` and, if it is valid text, ``line``."""
    sent = messages(spark, tables).select(F.lit("topic").alias("source"), "timestamp", *COORDS, "value")
    landed = read_table(spark, tables, "flight_files").select(
        F.lit("file").alias("source"), *FILE_KEYS, F.encode("line", "UTF-8").alias("value")
    )
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return sent.unionByName(landed, allowMissingColumns=True).withColumn("line", text)


def curated_flight_table(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Merge topics and landed files into one record per flight.

    A flight is a date, carrier, flight number and origin.  Its record comes
    wholly from one line: the latest message, or without messages the last line
    of the last file.  ``folder`` gets the records (``flights``, by date) and
    every line that names no flight (``quarantine``, with its coordinates, its
    bytes and the reason).
    """
    folder = folder or new_run_folder(spark, "curated_flight_table")
    lines = sourced_lines(spark, tables)
    split = lines.withColumn("fields", quoted_split(F.col("line")))

    def read_as(*record: Column) -> DataFrame:
        # Filters don't move below inline(), where they would read the fields again for each condition.
        return split.select(*lines.columns, F.inline(F.array(F.struct(*record)))).withColumn("reason", unusable_reason())

    where = ["source", *COORDS, *FILE_KEYS]
    unusable = read_as(*flight_identity(F.col("fields"))).where(F.col("reason").isNotNull())
    unusable.select(*where, "reason", "value").distinct().write.mode("overwrite").parquet(
        f"{folder}/quarantine"
    )

    # Files have no timestamp, and null sorts first, so any message is newer.
    read = read_as(*flight_record(F.col("fields")))
    newest = F.struct("timestamp", *COORDS, *FILE_KEYS)
    rest = [name for name in read.columns if name in FLIGHT_FIELDS and name not in FLIGHT_KEY] + ["source"]
    # Few flights have a second line, so lines are sorted once where their flight is, not also before they move.
    named = read.where(F.col("reason").isNull()).select(*FLIGHT_KEY, *rest, "timestamp", *COORDS, *FILE_KEYS).repartition(*FLIGHT_KEY)
    flights = named.groupBy(*FLIGHT_KEY).agg(F.max_by(F.struct(*rest), newest).alias("record")).select(
        *FLIGHT_KEY, "record.*"
    )
    # Few files for each date; busy dates are written by several tasks.
    flights.hint("rebalance", "flight_date").write.mode("overwrite").partitionBy("flight_date").parquet(f"{folder}/flights")
    return spark.read.schema(flights.schema).parquet(f"{folder}/flights").select(*flights.columns)
