"""Analyses of the credit network: people and titles linked by credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import bipartite_edges, bipartite_pagerank, hop_distances, min_label_components
from marquee.operators.similarity import jaccard_pairs, lsh_jaccard_pairs, member_sets, top_similar
from marquee.sources.tables import read_table

START_PERSON = "nm0000001"
MIN_PEOPLE = 3
SIMILARITY = 0.5
SIMILAR_PER_TITLE = 5


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return bipartite_edges(read_table(spark, folder, "title_principals"))


def separation_degrees(spark: SparkSession, folder: str, start: str = START_PERSON) -> DataFrame:
    """Each person reachable from ``start`` with the least number of shared-title links."""
    return hop_distances(_edges(spark, folder), start)


def credit_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's connected group (its smallest person key) with the group's people and titles."""
    edges = _edges(spark, folder)
    labels = min_label_components(edges)
    people = labels.groupBy("component").agg(F.count("*").alias("people"))
    titles = (
        edges.join(labels, "nconst")
        .select("component", "tconst")
        .distinct()
        .groupBy("component")
        .agg(F.count("*").alias("titles"))
    )
    return labels.join(people, "component").join(titles, "component").select(
        "nconst", "component", "people", "titles"
    )


def credit_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stationary link-following score of every title and person in the credit network."""
    ranks = bipartite_pagerank(_edges(spark, folder))
    kind = F.when(F.col("node").startswith("tt"), F.lit("title")).otherwise(F.lit("person"))
    return ranks.select("node", kind.alias("kind"), "rank")


def _people_sets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    credits = read_table(spark, folder, "title_principals").select("tconst", "nconst")
    sets = member_sets(credits, "tconst", "nconst", MIN_PEOPLE)
    return credits, sets


def similar_titles(spark: SparkSession, folder: str, n: int = SIMILAR_PER_TITLE) -> DataFrame:
    """Per title, the ``n`` titles sharing the largest share of its credited people (Jaccard >= 0.5)."""
    _, sets = _people_sets(spark, folder)
    top = top_similar(jaccard_pairs(sets, "tconst", SIMILARITY), "tconst", n)
    return top.select("tconst", F.col("position").cast("int"), F.col("other").alias("similar_tconst"), "similarity")


def similar_titles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of titles with Jaccard >= 0.5 found by MinHash banding, with their similarity."""
    credits, sets = _people_sets(spark, folder)
    pairs = lsh_jaccard_pairs(credits, sets, "tconst", "nconst", SIMILARITY)
    return pairs.select(F.col("a").alias("tconst"), F.col("b").alias("similar_tconst"), "similarity")
