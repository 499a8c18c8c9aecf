"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """One row for each node of the edges (a, b): node, component (its smallest node).

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself to the smallest. Every step keeps the
    components as they are, and the graph ends as one star for each; the number of rounds grows
    with the logarithm of the longest path."""
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before, turn = scratch.store(state, f"{name}-0"), None, 0
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == before:
            break
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        linked = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        turn, before = turn + 1, seen
        state = scratch.store(linked.union(least.select("a", "least")).distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select("b", "b").distinct()
    )
