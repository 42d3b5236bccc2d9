"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component_id).

    `links` holds pairs (a, b) of different integers in any order. Every round
    hangs the larger neighbours of a node onto its smallest one, then the smaller
    neighbours (the large-star and small-star steps), until all point at their
    root. Rounds are checkpointed and grow with the logarithm of the longest
    chain. A node with very many links is joined, never gathered.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a > b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = small.where("a > b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct())
        state = now
