"""Connected components of large graphs, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.withColumnRenamed("m", "b").unionAll(moved).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph.

    ``edges`` holds ``a, b`` (whole numbers, in any order; loops and repeats are
    ignored, rows with a null as well). Returns ``node, component`` for each node that has
    an edge to another. Edges are rewired in alternating rounds until every
    component is a star around its smallest node; the number of rounds grows
    with the logarithm of the component size, and the loop has no other end.
    """
    checkpoint_dir(edges.sparkSession)
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = _small_star(_large_star(now)).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
