"""Connected components of a link table by alternating star contraction (a distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``; the root is the smallest node of its component.

    Each round first hangs a node's larger neighbours on the smallest node it knows, then hangs
    the node and its smaller neighbours there too. Links only ever move towards smaller nodes, so
    the rounds end by themselves, after about the logarithm of the longest path. Both steps are a
    grouped minimum and a join, so a node with very many links is never gathered in one place.
    Links of a node with itself and repeated links are allowed; null ends are ignored.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(),
        "links",
    )
    loops = edges.where("u = v").select("u").distinct()
    edges = edges.where("u > v")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = stored(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    rooted = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = edges.select(F.col("v").alias("node")).unionByName(loops.select(F.col("u").alias("node"))).distinct()
    return rooted.unionByName(roots.join(rooted, "node", "left_anti").select("node", F.col("node").alias("root")))
