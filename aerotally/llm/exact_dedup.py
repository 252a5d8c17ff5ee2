"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  Distinct blocks are sorted within
hash buckets, and bucket and rank together are the block's integer name.
Neighbouring names are then named as pairs, level by level, until one name
stands for the whole text.  Two texts get the same name only if all their
blocks are equal; equal hashes of different blocks get different ranks.

All steps are DataFrame expressions.  Block contents are shuffled once,
combined before the shuffle, so that a passage in many texts is sent once by
each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import stored

BLOCK_BYTES = 2048
BUCKET_BITS = 40  # the other 23 bits of a name hold the rank in the bucket
ROW = ["doc_id", "n_chars", "digest", "blocks"]


def plain_text(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), " \n\t\r\x0b\x0c", text)


def named(rows: DataFrame, contents: list[str], bucket_bits: int) -> DataFrame:
    """Adds ``name``, an integer that only rows with equal ``contents`` share."""
    content = F.struct(*contents)
    bucket = F.shiftrightunsigned(F.xxhash64(*contents), 64 - bucket_bits)
    # Only buckets with several contents need ranks; elsewhere the rank is 0.
    shared = stored(
        rows.groupBy(bucket.alias("_bucket"))
        .agg(F.sort_array(F.collect_set(content)).alias("_contents"))
        .where(F.size("_contents") > 1),
        "block_names",
    )
    rank = F.coalesce(F.array_position("_contents", content) - 1, F.lit(0))
    return (
        rows.withColumn("_bucket", bucket)
        .join(shared, "_bucket", "left")
        .withColumn("name", F.shiftleft("_bucket", 63 - bucket_bits) + rank)
        .drop("_bucket", "_contents")
    )


def identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """The identity of every text: equal (blocks, name) means equal plain text.

    Returns one row for each (doc_id, n_chars, digest), with ``copies``, the
    number of such rows in ``docs``.  ``digest`` is the SHA-256 of the plain
    text; it tells rows with a repeated doc_id apart.
    """
    texts = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), plain_text(F.col("text")).alias("plain"))
    texts = texts.select(
        "doc_id",
        "n_chars",
        F.unhex(F.sha2("plain", 256)).alias("digest"),
        F.greatest(F.ceil(F.octet_length("plain") / block_bytes), F.lit(1)).cast("int").alias("blocks"),
        F.col("plain").cast("binary").alias("plain"),
    )
    cut = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.struct(i.alias("place"), F.substring("plain", i * block_bytes + 1, F.lit(block_bytes)).alias("block")),
    )
    level = named(texts.select(*ROW, F.inline(cut)), ["block"], bucket_bits).drop("block").withColumn("copies", F.lit(1).cast("long"))
    level = stored(level.groupBy(*ROW, "place", "name").agg(F.sum("copies").alias("copies")).withColumn("left", F.col("blocks")), "block_names")
    done = []
    while True:
        done.append(level.where("left = 1").select(*ROW, "name", "copies"))
        longer = level.where("left > 1")
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, done)
        even = F.col("place") % 2 == 0
        pairs = stored(
            longer.groupBy(*ROW, F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
                F.max(F.when(even, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second"),
                F.max("copies").alias("copies"),
            ),
            "block_names",
        )
        level = named(pairs, ["first", "second"], bucket_bits).drop("first", "second")


def exact_copies(docs: DataFrame, **options) -> DataFrame:
    """One row for each document, with the one that stays of its equals.

    Texts are equal if they agree without ASCII white space; a null text is an
    empty one.  The row with the most code points in its text stays, then the
    one with the smallest doc_id; a null doc_id comes last.  Of repeated rows
    one is kept.  Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    rows = stored(identities(docs, **options), "block_names")
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("order"), "doc_id"))
    groups = rows.groupBy("blocks", "name").agg(F.sum("copies").alias("group_size"), best.alias("best"))
    stays = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_chars") == F.col("best.n_chars"))
    return (
        rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .join(groups, ["blocks", "name"])
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (stays & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of each set of equal texts, all columns kept."""
    copies = exact_copies(docs, **options)
    kept = stored(copies.where("kept").select(F.col("doc_id").alias("_kept_id"), F.unhex("text_sha256").alias("_digest"), "group_size"), "exact_copies")
    rows = docs.withColumn("_digest", F.unhex(F.sha2(plain_text(F.col("text")), 256)))
    same = rows["doc_id"].eqNullSafe(kept["_kept_id"]) & (rows["_digest"] == kept["_digest"])
    unique = rows.join(kept.where("group_size = 1"), same, "left_semi")
    # Rows that share both doc_id and text are copies of each other, too.
    chosen = rows.join(kept.where("group_size > 1"), same, "left_semi").dropDuplicates(["doc_id", "_digest"])
    return unique.unionByName(chosen).select(*docs.columns)
