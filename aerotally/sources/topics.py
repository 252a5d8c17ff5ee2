"""Message topics: a Kafka subscription or a Parquet folder of records.

Both sides use Spark's Kafka record schema (key, value, topic, partition,
offset, timestamp, timestampType).  The Kafka path needs the
``spark-sql-kafka`` package on the classpath; the folder path is the same
contract over Parquet files (a topic export, or topics published by
:func:`publish_to_folder`), which is what runs without a broker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


# The part of a generated row id that counts rows within a partition.
OFFSET_BITS = (1 << 33) - 1


def parse_topic_list(topics: str) -> list[str]:
    """Comma-separated topics as typed: no trimming, repeats once, in order."""
    seen: list[str] = []
    for name in topics.split(","):
        if name not in seen:
            seen.append(name)
    return seen


def replay_from_start(flag: str | None) -> bool:
    """The replay flag: exactly ``Y`` or ``y`` replays retained history."""
    return flag in ("Y", "y")


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: Iterable[str],
    *,
    from_start: bool = False,
    group_id_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to Kafka topics as a stream with the Kafka record schema.

    ``from_start`` maps to ``startingOffsets`` (earliest or latest); it only
    applies to a new checkpoint, a restart resumes from the checkpoint.  The
    stream fails if unread messages have expired, since totals would silently
    lack them; ``fail_on_data_loss=False`` accepts the gap.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest" if from_start else "latest")
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def folder_stream(
    spark: SparkSession,
    folder: str,
    topics: Iterable[str] | None = None,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    start_at: DataFrame | None = None,
) -> DataFrame:
    """Stream records of a Parquet folder with the Kafka record schema.

    ``topics`` keeps only the named topics (exact names).  ``start_at``
    holds the first (topic, partition, offset) to read, see
    :func:`tail_marks`; partitions it lacks are read from their beginning.
    Like a subscriber's position it has to outlive restarts, so pass a stored
    table.
    """
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder).select(*KAFKA_SCHEMA.fieldNames())
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    if start_at is not None:
        marks = start_at.select("topic", "partition", F.col("offset").alias("_mark"))
        df = df.join(marks, ["topic", "partition"], "left").where(
            F.col("_mark").isNull() | (F.col("offset") >= F.col("_mark"))
        ).drop("_mark")
    return df


def tail_marks(records: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The offset per topic partition from which a tail subscriber reads.

    That is the first offset stamped at or after ``at``, and the next one to
    come if there is none or no ``at``.
    """
    coming = F.max("offset") + 1
    if at is not None:
        coming = F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(at), F.col("offset"))), coming)
    return records.groupBy("topic", "partition").agg(coming.alias("offset"))


def as_records(
    df: DataFrame,
    topic: str,
    *,
    value: str = "line",
    key: str | None = None,
    order: Iterable[str] = (),
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Rows as topic records: UTF-8 value, optional key, partition, offset.

    Records are hash-partitioned on ``key`` (or ``group`` for keyless
    records, so a group stays in one partition) and numbered in ``order``
    within each partition, so a reader sees each group in its order.  Without
    ``partitions`` the session's shuffle settings and the input's size decide.
    """
    route = F.col(key) if key else (F.col(group) if group else F.rand(seed=17))
    routed = df.repartition(partitions, route) if partitions else df.repartition(route)
    if order:
        routed = routed.sortWithinPartitions(*order)
    return routed.select(
        (F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")).alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(OFFSET_BITS)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )


def publish_to_folder(records: DataFrame, folder: str, mode: str = "append") -> None:
    """Write topic records into a folder-backed topic store."""
    records.write.mode(mode).parquet(folder)


def publish_new(records: DataFrame, folder: str) -> None:
    """Append newly made records to a folder-backed topic.

    Their offsets continue after those stored, so no two messages share an
    identity.  One publisher at a time may write to a folder.
    """
    stored = read_topic_if_any(records.sparkSession, folder)
    if stored is not None:
        marks = tail_marks(stored).withColumnRenamed("offset", "_next")
        records = records.join(marks, ["topic", "partition"], "left").withColumn(
            "offset", F.col("offset") + F.coalesce("_next", F.lit(0))
        )
    publish_to_folder(records.select(*KAFKA_SCHEMA.fieldNames()), folder)


def publish_to_kafka(records: DataFrame, brokers: str) -> None:
    """Write topic records (key, value, topic) to Kafka."""
    records.select("key", "value", "topic").write.format("kafka").option(
        "kafka.bootstrap.servers", brokers
    ).save()


def read_topic(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Read a folder-backed topic back as a batch of records."""
    df = spark.read.schema(KAFKA_SCHEMA).parquet(folder)
    return df.where(F.col("topic") == topic) if topic else df


def read_topic_if_any(spark: SparkSession, folder: str) -> DataFrame | None:
    """The records of a folder-backed topic, or None before anything was published."""
    try:
        return read_topic(spark, folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
