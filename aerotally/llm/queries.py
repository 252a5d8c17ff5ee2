"""The corpus jobs over the stored tables, each ``job(spark, tables_folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import alignment, bpe, exact_dedup, language, mixing, near_dedup, quality, records, sharding, site_text
from aerotally.sources.tables import read_table
from aerotally.streaming.runs import new_run_folder

END_OF_TEXT = 2  # the id written after every document


def tokenizer(file: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def words_taken_by_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.words_taken(read_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with shards of equal row counts.

    ``size`` is the text's UTF-8 bytes plus 16 for its record; a null text
    counts as empty.  ``grown_shard`` stays null: growing the number of shards
    deals all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.sharded(rows, ["doc_id", "size", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_dedup.exact_copies(read_table(spark, tables, "documents"))


def tokenized_documents(spark: SparkSession, tables: str, file: str = "byte_bpe_50k.json") -> DataFrame:
    """Writes all documents as token records, and reads their places and checksums back."""
    folder = new_run_folder(spark, "token_records")
    docs = read_table(spark, tables, "documents")
    records.write_tokens(docs, f"{folder}/records", tokenizer(file), END_OF_TEXT)
    records.write_index(spark, f"{folder}/records", f"{folder}/index")
    return records.read_tokens(spark, f"{folder}/records", f"{folder}/index").select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def word_piece_round_trips(spark: SparkSession, tables: str, file: str = "word_bpe_49k.json") -> DataFrame:
    """Encodes and decodes every document with a word vocabulary."""
    return bpe.round_trips(read_table(spark, tables, "documents"), tokenizer(file))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality figures and verdict of every document, the labeller fitted to ``labels``."""
    docs = read_table(spark, tables, "documents")
    return quality.judged(docs, quality.learned(docs, read_table(spark, tables, "labels")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return site_text.main_text(read_table(spark, tables, "pages"))


def near_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_dedup.near_copies(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the other quarter, on which accuracy can be measured.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", language.held_out(F.col("doc_id")).alias("held_out"))
    learned = language.learned(docs.where("doc_id is not null and not held_out"))
    return language.identified(docs.drop("lang"), learned, ("doc_id", "held_out"))


def token_alignment(
    spark: SparkSession, tables: str, bytes_file: str = "byte_bpe_50k.json", pieces_file: str = "piece_bpe_32k.model", folder: str | None = None
) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], pieces_file), "rb") as f:
        pieces = f.read()
    found = alignment.aligned(
        read_table(spark, tables, "documents"), tokenizer(bytes_file, folder), pieces, shown=lambda groups: hashlib.sha256(groups.encode()).hexdigest()
    )
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.scored(found.withColumnRenamed("groups", "groups_sha256")).select(*columns)
