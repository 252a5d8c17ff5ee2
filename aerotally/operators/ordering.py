"""Row numbers over a whole sorted table.

A window without partitions would order the table in one task.  Here the
sort splits it into ranges, each task counts its own range, and the counts of
the ranges before it are added afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotally.streaming.runs import new_run_folder

# Columns that are added on the way: the range, and the row's place in it.
RANGE, PLACE = "_range", "_place"


def _placed(ranges: DataFrame, before: Mapping[str, str]) -> DataFrame:
    """Adds each row's place in its range and values of the row before it.

    The first row of a range gets nulls.  Rows pass as Arrow batches; only the
    last row of a batch is remembered.
    """
    taken = [f for f in ranges.schema.fields if f.name in before]
    new = [T.StructField(before[f.name], f.dataType) for f in taken]
    schema = T.StructType([*ranges.schema.fields, T.StructField(PLACE, T.LongType()), *new])

    def run(batches):
        place, last = 0, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = list(batch.columns)
            columns.append(pa.array(range(place, place + batch.num_rows), pa.int64()))
            for f in taken:
                own = batch.column(f.name)
                head = last.get(f.name, pa.nulls(1, own.type))
                columns.append(pa.concat_arrays([head, own.slice(0, batch.num_rows - 1)]))
                last[f.name] = pa.concat_arrays([own.slice(batch.num_rows - 1)])
            place += batch.num_rows
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, PLACE, *(f.name for f in new)])

    return ranges.mapInArrow(run, schema)


def numbered(
    rows: DataFrame, by: Sequence[str], name: str, *, start: int = 1, before: Mapping[str, str] | None = None
) -> DataFrame:
    """Numbers ``rows`` in ascending order of ``by``, without gaps from ``start``.

    Nulls come first.  Rows equal in all of ``by`` get neighbouring numbers in
    any order.  ``before`` maps columns to names under which each row gets the
    value of the row before it (null in the first row).  The sorted table is
    written once under the checkpoint root, so numbers stay the same when a
    lost task runs again.  An empty table stays empty.
    """
    before = dict(before or {})
    folder = new_run_folder(rows.sparkSession, "numbered")
    ranges = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(RANGE, F.spark_partition_id())
    placed = _placed(ranges, before)
    placed.write.parquet(folder)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(folder)

    # One row for each range, so this table stays as small as the number of tasks.
    earlier = Window.orderBy(RANGE)
    ends = placed.groupBy(RANGE).agg(
        F.count(F.lit(1)).alias("_rows"), *(F.max_by(F.struct(c), PLACE).alias(f"_last_{c}") for c in before)
    )
    starts = ends.select(
        RANGE,
        F.coalesce(F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        *(F.lag(f"_last_{c}").over(earlier).alias(f"_last_{c}") for c in before),
    )
    found = placed.join(F.broadcast(starts), RANGE).withColumn(name, F.col("_start") + F.col(PLACE) + start)
    for column, own in before.items():
        found = found.withColumn(own, F.when(F.col(PLACE) == 0, F.col(f"_last_{column}")[column]).otherwise(F.col(own)))
    return found.select(name, *rows.columns, *before.values())
