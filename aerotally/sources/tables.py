"""Reading the stored tables.

Each table is Parquet, stored as ``<folder>/<name>.parquet``.  Readers are
lazy: Catalyst prunes columns and pushes filters down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.
TABLES = ("flight_messages", "flight_files", "airport_serving", "consumer_runs")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """The table's path for a stream, which may be one file or a folder of files.

    Streams take a single file only by a pattern, so the name stands in braces.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
