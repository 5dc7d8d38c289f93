"""Iterative graph algorithms over the bipartite credit graph, as DataFrame loops.

The graph is kept as its edge list of distinct (title, person) pairs, never
as person-to-person pairs: a title with many people would turn into a
quadratic number of links.  Every step is a join of the edge list with a
per-node table followed by a grouped aggregate, which Spark combines
map-side, so a hub title costs one partial row per task.  Searches and ranks
read the edges from two bucketed tables, one by title and one by person, so
a round shuffles what it passes on along the edges, never the edges
themselves.  Loops cut their lineage with tables in the session's checkpoint
folder, so a lost executor recomputes a round or two, not the whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_root, scratch_path


def bipartite_edges(credits: DataFrame, left: str = "tconst", right: str = "nconst") -> DataFrame:
    """Distinct (left, right) pairs, written once for reuse by every round."""
    spark = credits.sparkSession
    checkpoint_root(spark)
    edges, path = credits.select(left, right).distinct(), scratch_path(spark, "edges")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


@contextmanager
def bucketed_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that writes a DataFrame in buckets of a key and reads it back.

    Joins and groupings by that key need no shuffle of such a table. The catalog forgets the tables
    at the end; their files stay in the checkpoint folder, where DataFrames read from them still work.
    """
    names = []

    def bucketed(df: DataFrame, key: str) -> DataFrame:
        names.append(f"graph_{uuid.uuid4().hex}")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = scratch_path(spark, "buckets")
        df.write.bucketBy(buckets, key).option("path", path).saveAsTable(names[-1])
        return spark.table(names[-1])

    try:
        yield bucketed
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def hop_distances(edges: DataFrame, start: str) -> DataFrame:
    """(nconst, degree): least number of shared-title links from ``start``.

    Breadth-first search in two half-steps per round: from the frontier's people to their titles,
    and on to the people of those. A title's people are one half-step nearer or farther than it
    is, so only the frontier just left has to be taken out, and a round writes no more than the
    titles and people that it reaches.
    """
    with bucketed_tables(edges.sparkSession) as bucketed:
        by_title, by_person = (bucketed(edges.repartition(key), key) for key in ("tconst", "nconst"))
        people = edges.where(F.col("nconst") == start).select("nconst").distinct().checkpoint(eager=True)
        titles = edges.select("tconst").limit(0)
        reached = []
        while not people.isEmpty():
            reached.append(people.select("nconst", F.lit(len(reached)).alias("degree")))
            met = by_person.join(people, "nconst", "left_semi").select("tconst").distinct()
            titles = met.join(titles, "tconst", "left_anti").checkpoint(eager=True)
            met = by_title.join(titles, "tconst", "left_semi").select("nconst").distinct()
            people = met.join(people, "nconst", "left_anti").checkpoint(eager=True)
    return reduce(DataFrame.unionByName, reached, people.select("nconst", F.lit(0).alias("degree")))


def min_label_components(edges: DataFrame) -> DataFrame:
    """(nconst, component): the smallest person key reachable through shared titles.

    A person's label is another person of the same group, at first the person. In every round
    people take the smallest label of a label among all who share a title with them, and pass it
    on to the person that their old label names. Chains of labels halve that way, so the number of
    rounds grows with the logarithm of a group's diameter. The loop ends when no label changes.
    """
    labels = edges.select("nconst").distinct().withColumn("component", F.col("nconst")).checkpoint(eager=True)
    while True:
        named = labels.select(F.col("nconst").alias("component"), F.col("component").alias("next"))
        ahead = labels.join(named, "component").select("nconst", "component", "next")
        of_title = edges.join(ahead, "nconst").groupBy("tconst").agg(F.min("next").alias("next"))
        offered = edges.join(of_title, "tconst").groupBy("nconst").agg(F.min("next").alias("offered"))
        offered = labels.join(offered, "nconst").checkpoint(eager=True)
        passed_on = offered.groupBy(F.col("component").alias("nconst")).agg(F.min("offered").alias("passed"))
        updated = offered.join(passed_on, "nconst", "left").select(
            "nconst", F.least("component", "offered", "passed").alias("component"), F.col("component").alias("before")
        ).checkpoint(eager=True)
        labels = updated.select("nconst", "component")
        if updated.where("component != before").isEmpty():
            return labels


def bipartite_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_sweeps: int = 200,
) -> DataFrame:
    """(node, rank) solving r = (1 - d) / n + d * sum of r(u) / deg(u) over neighbours.

    Both sides of the bipartite edge list are nodes, and every edge links a
    title to a person, so a sweep computes all titles from the people's ranks
    and then all people from the new title ranks. Alone, sweeps shrink the
    error by d squared. As links have no direction, the factors of all parts
    of the error lie between 0 and d squared, and Chebyshev's weights for the
    last two results shrink it faster: by 0.31 a sweep instead of 0.72 for
    d = 0.85. The loop stops when no rank changes by more than ``tolerance``
    of itself, which leaves an error below that. If ``max_sweeps`` do not get
    there, a RuntimeError is raised.
    """
    spark = edges.sparkSession
    with bucketed_tables(spark) as bucketed:
        by_title, by_person = (bucketed(edges.repartition(key), key) for key in ("tconst", "nconst"))
        titles = bucketed(by_title.groupBy("tconst").agg(F.count("*").alias("deg")), "tconst")
        people = by_person.groupBy("nconst").agg(F.count("*").alias("deg"))
        edge_count, n = edges.count(), titles.count() + people.count()
        base = F.lit((1.0 - damping) / max(n, 1))

        def half_step(ranks: DataFrame, links: DataFrame, src: str, dst: str, dst_nodes: DataFrame) -> DataFrame:
            share = ranks.select(src, (F.col("rank") / F.col("deg")).alias("_share")).hint("shuffle_hash")
            incoming = links.join(share, src).groupBy(dst).agg(F.sum("_share").alias("_in"))
            reached = base + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
            return dst_nodes.join(incoming, dst, "left").withColumn("_reached", reached).drop("_in")

        def title_step(person_ranks: DataFrame) -> DataFrame:
            return half_step(person_ranks, by_person, "nconst", "tconst", titles).withColumnRenamed("_reached", "rank")

        # Without damping, ranks are in proportion to degrees.
        first = base + F.lit(damping / max(2 * edge_count, 1)) * F.col("deg")
        ranks = bucketed(people.select("nconst", "deg", first.alias("rank"), first.alias("before")), "nconst")
        step = 2 / (2 - damping**2)
        spread = damping**2 / (2 - damping**2)
        weight = 1.0
        for sweep in range(1, max_sweeps + 1):
            swept = half_step(title_step(ranks), by_title, "tconst", "nconst", ranks)
            ahead = F.col("rank") + F.lit(step) * (F.col("_reached") - F.col("rank"))
            rank = F.col("before") + F.lit(weight) * (ahead - F.col("before"))
            ranks = bucketed(swept.select("nconst", "deg", rank.alias("rank"), F.col("rank").alias("before")), "nconst")
            change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.abs("rank"))).first()[0]
            if change is None or change < tolerance:
                break
            weight = 1 / (1 - spread**2 * weight / (2 if sweep == 1 else 4))
        else:
            raise RuntimeError(f"ranks still change by more than {tolerance} after {max_sweeps} sweeps")
        path = scratch_path(spark, "title-ranks")
        title_step(ranks).select(F.col("tconst").alias("node"), "rank").write.parquet(path)
    return spark.read.parquet(path).unionByName(ranks.select(F.col("nconst").alias("node"), "rank"))
