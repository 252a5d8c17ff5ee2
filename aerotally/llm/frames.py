"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from aerotally.streaming.runs import new_run_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files instead of running ``df`` again, also after an
    executor is lost.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def numbered(rows: DataFrame, by: list[str], name: str, per_bucket: int = 1024) -> DataFrame:
    """Adds gapless row numbers from 0 that depend on the values in ``by`` alone.

    Rows are numbered inside hash buckets of about ``per_bucket`` rows, and
    each bucket starts where the one before it ends, so that no task orders
    the whole table.  Rows equal in ``by`` get neighbouring numbers.
    """
    buckets = max(1, -(-rows.count() // per_bucket))
    bucket = F.pmod(F.xxhash64(*by), F.lit(buckets))
    starts = (
        rows.groupBy(bucket.alias("_bucket"))
        .count()
        .select(
            "_bucket",
            F.coalesce(
                F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_start"),
        )
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*by))
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn("_within", within)
        .join(starts, "_bucket")
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_bucket", "_within", "_start")
    )


def per_text(docs: DataFrame, answers: str, start, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and what a Python function says of each text.

    ``start()`` runs once in each task and returns a function from a text (or
    None) to a tuple in the order of ``answers``, a schema.  Rows travel in
    Arrow batches and leave 1,000 at a time.
    """
    kept = docs.select(*keep, "text")
    new = T._parse_datatype_string(answers)
    schema = T.StructType([f for f in kept.schema.fields if f.name in keep] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = schema.names

    def run(batches):
        answer = start()
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                rows = [answer(text) for text in part.column("text").to_pylist()]
                found = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(name) for name in keep] + found, names)

    return kept.mapInArrow(run, schema)
