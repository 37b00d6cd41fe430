"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm.scratch import written


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or the node itself."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest one."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_nearest(both), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    low = _nearest(edges)
    tied = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.unionAll(low.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of undirected edges (``a``, ``b``); a component is its smallest node.

    Alternates two steps that keep components and pull all nodes towards the smallest one, until nothing
    changes.  That takes about as many rounds as the logarithm of the longest path.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = written(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
