"""Numbering a sorted table equals numbering it in one place."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerotally.operators.ordering import numbered


def test_numbers_run_on_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("k"), F.hash("id").alias("v"))
    found = numbered(rows, ["k", "v"], "n", start=0, before={"k": "k_before", "v": "v_before"}).orderBy("n").collect()
    pairs = sorted(map(tuple, rows.collect()))
    assert [tuple(r)[:3] for r in found] == [(i, *pair) for i, pair in enumerate(pairs)]
    assert [tuple(r)[3:] for r in found] == [(None, None), *pairs[:-1]]


def test_one_key_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "x"), (1, "x"), (None, "x"), (1, None)], "k int, text string")
    found = numbered(rows, ["k", "text"], "n", before={"text": "last"}).orderBy("n").collect()
    assert [tuple(r) for r in found] == [(1, None, "x", None), (2, None, "x", "x"), (3, 1, None, "x"), (4, 1, "x", None)]
    assert numbered(rows.limit(0), ["k"], "n").collect() == []
