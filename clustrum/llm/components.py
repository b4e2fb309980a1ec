"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``; a component is named by its least node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the least node it sees (the large-star and small-star steps), which needs
    few rounds even for long chains.  Only least neighbours are aggregated, so
    a node with very many edges costs no task more than others.  Edges with a
    null end are passed over.
    """
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    seen = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct().checkpoint())
        # Every node is now tied only to smaller ones.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        links = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))
