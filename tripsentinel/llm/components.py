"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsentinel.session import cut_lineage


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Label every vertex of ``edges`` (columns a, b: long, not null) with the
    smallest vertex that it is connected to; returns (vertex, component).

    Each pass hangs vertices on the smallest neighbour of their neighbours and
    on their own smallest neighbour in turn, which about halves the depth of
    every component, and ends when only stars around the smallest vertices are
    left. Neighbourhoods are only ever reduced to their minimum, never
    gathered, and no join broadcasts them. Each pass is a table in the shared
    folder, so a lost executor costs no earlier pass.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct(), name)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(least.hint("merge"), "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = cut_lineage(hung.distinct(), name)

        least = down.groupBy("a").agg(F.min("b").alias("low"))
        hung = down.join(least.hint("merge"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(hung.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), name)

        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
