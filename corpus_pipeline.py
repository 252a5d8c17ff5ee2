"""From raw documents to a tokenized training mix, stage by stage.

Each stage takes what the one before it kept, and its result is written before
the next begins, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import bpe, exact_dedup, mixing, near_dedup, quality
from aerotally.llm.frames import stored
from aerotally.llm.queries import tokenizer
from aerotally.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or are mostly boilerplate."""
    return quality.good(docs, quality.learned(docs, read_table(spark, tables, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one of each set of documents that differ at most in white space."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes pieces of documents until each source has its target share of the words.

    The pieces come in the order of the mix: whole shards, each shuffled.
    """
    mix = mixing.mixed(docs).repartition("shard").sortWithinPartitions("shard", "slot", "place")
    return mix.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every piece."""
    return bpe.encoded(docs, tokenizer("word_bpe_49k.json"), ("doc_id", "source", "lang")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long")
    )


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs all stages over the documents in ``tables``."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, tables)
