"""Connected components of an edge table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of comparable ids, one row (a, b) per node that is not its component's smallest:
    a is the node and b the smallest node reachable from it. Smallest nodes themselves have no row.

    Rounds of large-star and small-star steps: every node hands its neighbours the smallest id it
    knows, so long chains shrink geometrically. Nulls, loops and repeated edges have no effect.
    """
    forest = materialize(edges.select("a", "b").where("a <> b"))
    before = None
    while True:
        both = forest.select(F.col("a").alias("u"), F.col("b").alias("v")).union(forest.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        forest = materialize(small.union(down).distinct())
        state = forest.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return forest
        before = state
