"""Groups of things that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b); a group is named by its smallest node.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond") pull every node towards the smallest one it can reach, in a logarithmic number of rounds.
    A step is a minimum per node and a join, so no node's links meet in one
    place. Each round is checkpointed, which needs a checkpoint folder."""
    def pulled(edges: DataFrame) -> DataFrame:
        """Every edge with the smallest node next to its first end."""
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")

    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = pulled(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = pulled(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        down = small.where("a <> b").distinct().checkpoint()
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return down.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("group")).distinct()
        before = state
