"""Connected components of an undirected graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects the larger neighbours of every node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects the smaller neighbours of every node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (two columns of one integer type) with the smallest node it reaches.

    Returns ``node, root``. Alternates the large-star and small-star steps until the edges no
    longer change; each round is written to the checkpoint folder, so the plan does not grow. A
    node with very many neighbours is combined before the shuffle and, in the joins, is an
    ordinary skewed key that adaptive execution splits. Self-links, repeated links and links with
    a null end are allowed; the last two add nothing, a null end drops the link.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    loops = edges.where("a = b").select("a").distinct()
    edges = saved(edges.where("a > b"), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = saved(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    alone = loops.select("a", F.col("a").alias("b")).join(edges.select("a"), "a", "left_anti")
    return edges.union(roots).union(alone).distinct().toDF("node", "root")
