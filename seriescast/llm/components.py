"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (a, b), as (node, component).

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour (alternating large and small stars) until nothing
    changes. Only minima are gathered per node, so a node with very many links
    does not land in one task. Nodes without links do not appear.
    """
    edges = stored(_between_different(links.select("a", "b")), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _between_different(edges: DataFrame) -> DataFrame:
    """Links with the larger node first, without loops and repetitions."""
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    return edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 31))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return _between_different(hung)


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _between_different(moved.unionByName(least.select("a", F.col("least").alias("b"))))
