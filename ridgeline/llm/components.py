"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the least node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its least neighbour, then its smaller ones. Every step is an
    aggregate and an equi-join, so a node with very many neighbours is no group
    that has to fit a task. The number of rounds grows with the logarithm of the
    longest chain. Each round is checkpointed. Self-loops and null ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
               .distinct().checkpoint())
    before = None
    while True:
        both = current.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(
            current.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
        least = both.groupBy("n").agg(F.min("m").alias("least")).select("n", F.least("n", "least").alias("least"))
        larger = (both.where("m > n").join(least, "n").select(F.col("m").alias("hi"), F.col("least").alias("lo"))
                  .distinct())
        roots = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(roots, "hi")
        current = (smaller.select("hi", F.col("root").alias("lo"))
                   .union(smaller.where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
                   .distinct().checkpoint())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
