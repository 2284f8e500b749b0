"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.checkpoints import save


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: node, component.

    links has the columns a and b (long, any order; repeats, loops and nulls do no harm). Each round points the larger
    neighbours of a node, then the smaller ones, at the smallest; both steps keep the components and never add links.
    The rounds end when nothing changes. Each round is checkpointed, so a lost executor costs one round.
    """
    edges = save(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).dropna().where("u != v").distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _point_at_smallest(both).where("u > m").select("u", F.col("m").alias("v")).distinct()
        edges = save(_point_at_smallest(edges, keep_own=True).where("u != m").select("u", F.col("m").alias("v")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _point_at_smallest(edges: DataFrame, keep_own: bool = False) -> DataFrame:
    """Link each neighbour v of u (larger ones, or all of those given) to the smallest neighbour m of u."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    found = edges.join(smallest, "u")
    if keep_own:
        return found.select(F.col("v").alias("u"), "m").unionByName(smallest)
    return found.where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("m")).unionByName(smallest)
