"""Rankings beyond the single top-N: per group, global positions, floor sweeps.

Grouped top-N uses a ``row_number`` filter, which Spark plans with a partial
group limit before the shuffle, so even a group holding most rows (a hot
genre, the lowest vote floor) reaches the exchange as at most N rows per map
task.  Group means come from a partial-then-final aggregation joined back on
the group key; they never need the whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.operators.ranking import (
    global_positions,
    score_order,
    scored_eligible,
    scored_per_group,
    top_n_per_group,
)
from marquee.sources.tables import read_table

FLOOR = 500


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_ratings").select("tconst", "numVotes", "averageRating")


def _labelled_eligible(spark: SparkSession, folder: str, extra: Sequence[str]) -> DataFrame:
    """Eligible rating rows (repeats kept) joined to their title row's columns."""
    basics = read_table(spark, folder, "title_basics").select("tconst", "primaryTitle", *extra)
    eligible = _ratings(spark, folder).where(F.col("numVotes") >= FLOOR)
    return eligible.join(basics, "tconst", "inner")


def _grouped_top(rows: DataFrame, group: str, n: int, keep: Sequence[str]) -> DataFrame:
    scored = scored_per_group(rows, [group])
    top = top_n_per_group(scored, [group], n, score_order("rankingScore", "tconst"))
    return top.select(group, F.col("position").cast("int"), "tconst", "primaryTitle", "rankingScore", *keep)


def split_genres(col: str = "genres") -> F.Column:
    """The distinct comma-separated genre names of a title; none for null or empty."""
    return F.array_distinct(F.filter(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda g: g != ""))


def top_rated_by_genre(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` best titles of each genre, scored against the genre's mean votes."""
    rows = _labelled_eligible(spark, folder, ["genres"]).withColumn("genre", F.explode(split_genres()))
    return _grouped_top(rows, "genre", n, [])


def top_rated_by_type(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` best titles of each title type, with the type's mean votes."""
    rows = _labelled_eligible(spark, folder, ["titleType"])
    return _grouped_top(rows, "titleType", n, ["mean_votes"])


def top_rated_by_decade(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` best titles of each release decade, scored within the decade."""
    rows = _labelled_eligible(spark, folder, ["startYear"]).where(F.col("startYear").isNotNull())
    rows = rows.withColumn("decade", (F.col("startYear") - F.pmod("startYear", F.lit(10))).cast("int"))
    return _grouped_top(rows, "decade", n, [])


def full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible row with its unique position and the dense rank of its score.

    Positions come from a range-partitioned sort plus per-partition offsets;
    the dense rank numbers the distinct non-null scores the same way and is
    joined back on the score, so no step runs in a single partition.
    """
    scored = scored_eligible(_ratings(spark, folder), FLOOR).select("tconst", "rankingScore")
    placed = global_positions(scored, score_order("rankingScore", "tconst"))
    scores = scored.select("rankingScore").where(F.col("rankingScore").isNotNull()).distinct()
    ranks = global_positions(scores, [F.col("rankingScore").desc()], "dense_rank")
    out = placed.join(ranks, "rankingScore", "left")
    return out.select(
        F.col("position").cast("bigint"), "tconst", "rankingScore", F.col("dense_rank").cast("bigint")
    )


SWEEP_FLOORS = (1, 100, 500, 1000, 10000, 100000)


def vote_floor_sweep(
    spark: SparkSession, folder: str, floors: Sequence[int] = SWEEP_FLOORS
) -> DataFrame:
    """Per vote floor: eligible rows, their mean votes and the best title.

    Each rating row is repeated once per floor it passes (a bounded factor,
    the number of floors), so all floors share one scan, one aggregation and
    one grouped top-1.
    """
    ratings = _ratings(spark, folder)
    tagged = ratings.withColumn(
        "floor", F.explode(F.array(*[F.lit(int(f)).cast("bigint") for f in floors]))
    ).where(F.col("numVotes") >= F.col("floor"))
    stats = tagged.groupBy("floor").agg(
        F.count("*").alias("eligible"), F.avg(F.col("numVotes").cast("double")).alias("mean_votes")
    )
    scored = tagged.join(F.broadcast(stats.select("floor", "mean_votes")), "floor", "inner").withColumn(
        "rankingScore", F.try_divide(F.col("numVotes").cast("double"), F.col("mean_votes")) * F.col("averageRating")
    )
    best = top_n_per_group(scored, ["floor"], 1, score_order("rankingScore", "tconst")).select(
        "floor", F.col("tconst").alias("best_tconst")
    )
    all_floors = spark.createDataFrame(
        [(int(f),) for f in floors], StructType([StructField("floor", LongType(), False)])
    )
    return (
        all_floors.join(stats, "floor", "left")
        .join(best, "floor", "left")
        .select(
            "floor",
            F.coalesce("eligible", F.lit(0)).cast("bigint").alias("eligible"),
            "mean_votes",
            "best_tconst",
        )
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rated rows per title type and whole rating step."""
    ratings = _ratings(spark, folder).distinct().where(F.col("averageRating").isNotNull())
    types = read_table(spark, folder, "title_basics").select("tconst", "titleType")
    rows = ratings.join(types, "tconst", "left").withColumn("bucket", F.floor("averageRating").cast("int"))
    return rows.groupBy("titleType", "bucket").agg(
        F.count("*").alias("rows"),
        F.sum("numVotes").cast("bigint").alias("votes"),
        F.count_if(F.col("numVotes") >= FLOOR).alias("eligible"),
    )


def _rating_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated title (exact copies once): vote sum, weighted-rating parts, floor flag."""
    ratings = _ratings(spark, folder).distinct()
    weighted = F.col("numVotes").isNotNull() & F.col("averageRating").isNotNull() & (F.col("numVotes") > 0)
    return ratings.groupBy("tconst").agg(
        F.sum("numVotes").alias("_votes"),
        F.sum(F.when(weighted, F.col("numVotes") * F.col("averageRating"))).alias("_wsum"),
        F.sum(F.when(weighted, F.col("numVotes"))).alias("_wvotes"),
        F.max(F.coalesce(F.col("numVotes") >= FLOOR, F.lit(False))).alias("_eligible"),
        F.sum("averageRating").alias("_rsum"),
        F.count("averageRating").alias("_rn"),
        F.lit(True).alias("_rated"),
    )


def year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year: titles, rated titles, votes and vote-weighted mean rating."""
    basics = read_table(spark, folder, "title_basics").select("tconst", "startYear")
    rows = basics.join(_rating_facts(spark, folder), "tconst", "left")
    out = rows.groupBy("startYear").agg(
        F.count("*").alias("titles"),
        F.count_if(F.col("_rated").isNotNull()).alias("rated"),
        F.coalesce(F.sum("_votes"), F.lit(0)).cast("bigint").alias("votes"),
        F.sum("_wsum").alias("_wsum"),
        F.sum("_wvotes").alias("_wvotes"),
    )
    return out.select(
        "startYear", "titles", "rated", "votes",
        F.try_divide(F.col("_wsum"), F.col("_wvotes").cast("double")).alias("weighted_rating"),
    )


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: titles, rated titles, titles passing the floor and mean rating."""
    basics = read_table(spark, folder, "title_basics").select("tconst", F.explode(split_genres()).alias("genre"))
    rows = basics.join(_rating_facts(spark, folder), "tconst", "left")
    out = rows.groupBy("genre").agg(
        F.count("*").alias("titles"),
        F.count_if(F.col("_rated").isNotNull()).alias("rated"),
        F.count_if(F.col("_eligible")).alias("eligible"),
        F.sum("_rsum").alias("_rsum"),
        F.sum("_rn").alias("_rn"),
    )
    return out.select(
        "genre", "titles", "rated", "eligible",
        F.try_divide(F.col("_rsum"), F.col("_rn").cast("double")).alias("mean_rating"),
    )


def _scored_once(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (tconst, rankingScore) of the globally scored eligible rows."""
    return scored_eligible(_ratings(spark, folder), FLOOR).select("tconst", "rankingScore").distinct()


def best_title_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Per credited person, their best-scoring credited title and their credits on it."""
    per_pair = read_table(spark, folder, "title_principals").groupBy("nconst", "tconst").agg(
        F.count("*").alias("credits")
    )
    scored = per_pair.join(_scored_once(spark, folder), "tconst", "inner")
    best = top_n_per_group(scored, ["nconst"], 1, score_order("rankingScore", "tconst"))
    names = read_table(spark, folder, "name_basics").select("nconst", "primaryName")
    return best.join(names, "nconst", "left").select("nconst", "primaryName", "tconst", "rankingScore", "credits")


def top_rated_per_region(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` best titles known in each region through an alternative title."""
    known = (
        read_table(spark, folder, "title_akas")
        .where(F.col("region").isNotNull())
        .select(F.col("titleId").alias("tconst"), "region")
        .distinct()
    )
    labels = read_table(spark, folder, "title_basics").select("tconst", "primaryTitle")
    rows = known.join(_scored_once(spark, folder), "tconst", "inner").join(labels, "tconst", "inner")
    top = top_n_per_group(rows, ["region"], n, score_order("rankingScore", "tconst"))
    return top.select("region", F.col("position").cast("int"), "tconst", "primaryTitle", "rankingScore")


def top_rated_by_region_language(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` best titles known to each audience: a region and language that an alternative title names together."""
    audience = ["region", "language"]
    akas = read_table(spark, folder, "title_akas").where(F.col("region").isNotNull() & F.col("language").isNotNull())
    known = akas.select(F.col("titleId").alias("tconst"), *audience).distinct()
    labels = read_table(spark, folder, "title_basics").select("tconst", "primaryTitle")
    rows = known.join(_scored_once(spark, folder), "tconst", "inner").join(labels, "tconst", "inner")
    top = top_n_per_group(rows, audience, n, score_order("rankingScore", "tconst"))
    return top.select(*audience, F.col("position").cast("int"), "tconst", "primaryTitle", "rankingScore")
