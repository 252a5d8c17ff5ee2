"""Iterative graph algorithms on DataFrames: connected components,
breadth-first distances and PageRank.

Each iteration is a join of the edge list with the current vertex values
and an aggregation; edges are pre-aggregated (one row per distinct pair),
so their size is bounded by the number of distinct codes squared, not by
the traffic.  Each iterate is written as a reliable checkpoint (the session's
checkpoint folder), so lineage stays one step long and a lost executor
recomputes at most one step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class _Steps:
    """Writes each iterate as a reliable checkpoint.  Each step joins the
    previous iterate with itself, so an uncut plan would double in size
    every step."""

    def __init__(self):
        self.prev: DataFrame | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        # Held in storage while the checkpoint is written, so writing it
        # reads the computed rows instead of running the join again.
        held = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept = held.checkpoint(eager=True)
        if self.prev is not None:
            self.prev.unpersist()
        self.prev = held
        return kept


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id in its component.

    ``nodes(id)``, ``edges(src, dst)`` (direction ignored).  Min-label
    propagation with pointer jumping; stops when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    steps = _Steps()
    labels = steps.keep(nodes.select("id", F.col("id").alias("label")))
    while True:
        offered = both.join(labels, both.src == labels.id).select(F.col("dst").alias("id"), F.col("label"))
        best = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of your label.
        jumped = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        )
        nxt = jumped.join(labels.withColumnRenamed("label", "old"), "id")
        nxt = steps.keep(nxt)
        if nxt.where(F.col("label") != F.col("old")).isEmpty():
            return nxt.select("id", "label")
        labels = nxt.select("id", "label")


def bfs_levels(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest edges from ``source(id)`` to every reachable node.

    ``edges(src, dst)`` directed, one row per pair.  Returns ``(id, legs)``;
    one join per level, stopping when a level reaches nothing new.
    """
    seen = source.select("id", F.lit(0).alias("legs")).checkpoint(eager=True)
    frontier = seen
    level = 0
    while True:
        level += 1
        reached = frontier.join(edges, frontier.id == edges.src).select(F.col("dst").alias("id")).distinct()
        frontier = reached.join(seen, "id", "left_anti").withColumn("legs", F.lit(level)).checkpoint(eager=True)
        if frontier.isEmpty():
            return seen
        seen = seen.unionByName(frontier).checkpoint(eager=True)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``nodes(id)``, ``edges(src, dst, weight)`` without self-loops.  Each node
    passes ``damping`` of its score along out-edges in proportion to weight;
    nodes without out-edges spread theirs evenly; every node also receives
    ``(1 - damping) / N``.  Iterates until the summed absolute change is
    below ``tol``, and fails if ``max_iter`` steps don't get there.  One aggregation per step yields both the change and the
    next step's dangling mass.
    """
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    links = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p")).checkpoint(eager=True)
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    steps = _Steps()
    ranks = steps.keep(nodes.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score")
    ))
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        flow = links.join(ranks.select(F.col("id").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow")
        )
        base = (1 - damping) / n + damping * dangling / n
        nxt = steps.keep(ranks.join(flow.withColumnRenamed("dst", "id"), "id", "left").select(
            "id",
            "has_out",
            (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("score"),
            F.col("score").alias("prev"),
        ))
        delta, dangling = nxt.agg(
            F.sum(F.abs(F.col("score") - F.col("prev"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)),
        ).first()
        ranks = nxt.drop("prev")
        if delta < tol:
            return ranks.select("id", "score")
    raise RuntimeError(f"scores still change by {delta} after {max_iter} steps; allow more steps or a larger tol")
