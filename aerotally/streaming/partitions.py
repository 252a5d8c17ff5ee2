"""A keyed Parquet table that rewrites only the partitions an update touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.operators import serving


class PartitionedTable:
    """Rows with unique ``keys``, in one folder for each value of ``partition``.

    An upsert reads the partitions that occur in the update, writes their new
    rows aside, and then replaces those folders alone.  If it is cut off while
    it replaces them, the same upsert started again finds the rows aside, so
    nothing is lost.  One writer at a time may use a table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, keys: Sequence[str], partition: str):
        self.spark, self.root, self.keys, self.partition = spark, root.rstrip("/"), list(keys), partition
        self.schema = spark.createDataFrame([], schema).schema

    def _stored(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}").select(*self.schema.names)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self) -> DataFrame:
        """All rows; none before the first upsert."""
        stored = self._stored("rows")
        return self.spark.createDataFrame([], self.schema) if stored is None else stored

    def _ready(self, slot: int) -> int | None:
        """The upsert whose rows lie whole in a slot."""
        try:
            return self.spark.read.schema("upsert long").parquet(f"{self.root}/ready/{slot}").agg(F.max("upsert")).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def upsert(self, update: DataFrame, number: int) -> None:
        """Rows of ``update`` replace rows with equal keys; all others stay.

        ``number`` names the upsert, such as a trigger's number; a retry has
        the same one.  The values of ``partition`` in one update are held in
        the driver, like the folders they stand for.
        """
        if self._ready(number % 2) != number:
            touched = [row[0] for row in update.select(self.partition).distinct().collect()]
            if not touched:
                return
            current = self.read().where(F.col(self.partition).isin(touched))
            update = serving.upsert(current, update, self.keys)
        self.replace(update, number)

    def replace(self, rows: DataFrame, number: int) -> None:
        """``rows`` take the place of all that their partitions hold; other partitions stay.

        ``number`` names the change, as for ``upsert``.
        """
        slot = number % 2
        if self._ready(slot) != number:
            if rows.isEmpty():
                return
            rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/aside/{slot}")
            self.spark.range(1).select(F.lit(number).cast("long").alias("upsert")).write.mode("overwrite").parquet(f"{self.root}/ready/{slot}")
        # Few tasks write a partition, so each upsert leaves few files in it.
        self._stored(f"aside/{slot}").repartition(self.partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition
        ).parquet(f"{self.root}/rows")
