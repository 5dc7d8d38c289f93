"""Approximate answers with stated error bounds, each in one pass of bounded memory.

Every sketch is a partial aggregate: tasks build sketches of their rows and
the shuffle carries sketches, not rows, so a hot key costs one sketch per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.operators.ranking import scored_eligible
from marquee.sources.tables import read_table

# HLL sketch sizes (log2 of the register count).  The relative standard error
# is about 1.04 / sqrt(2**lg_k): 0.8% for 14 and 0.4% for 16, a sixth and a
# fifth of the allowed 5% and 2%.  Small sets stay in the sketch's list mode,
# which keeps 26-bit hash coupons and is exact in practice, so a title with
# five people is not counted as four because two hashed alike.
PEOPLE_LG_K = 14
REGION_LG_K = 16
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Names that the frequent-items sketch keeps track of: each count is off by 0.004% of all rows at most.
TOP_NAMES_TRACKED = 100_000
# Report threshold halfway between the must-report (0.1%) and must-not-report (0.05%) shares.
TOP_NAME_SHARE = 0.00075


def distinct_estimate(col: str, lg_k: int) -> F.Column:
    """Estimated distinct count of ``col`` from a mergeable HLL sketch, rounded."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint")


def approx_people_per_title(spark: SparkSession, folder: str, lg_k: int = PEOPLE_LG_K) -> DataFrame:
    """Estimated distinct people per credited title."""
    credits = read_table(spark, folder, "title_principals")
    return credits.groupBy("tconst").agg(distinct_estimate("nconst", lg_k).alias("people"))


def approx_titles_per_region(spark: SparkSession, folder: str, lg_k: int = REGION_LG_K) -> DataFrame:
    """Estimated distinct titles known in each non-null region."""
    akas = read_table(spark, folder, "title_akas").where(F.col("region").isNotNull())
    return akas.groupBy("region").agg(distinct_estimate("titleId", lg_k).alias("titles"))


def approx_score_quantiles(
    spark: SparkSession,
    folder: str,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of the non-null weighted scores of eligible rating rows."""
    scores = scored_eligible(read_table(spark, folder, "title_ratings")).where(F.col("rankingScore").isNotNull())
    values = scores.agg(
        F.percentile_approx("rankingScore", list(quantiles), accuracy).alias("_v")
    )
    qs = spark.createDataFrame([(float(q),) for q in quantiles], StructType([StructField("q", DoubleType())]))
    indexed = values.select(F.posexplode_outer("_v").alias("_i", "score"))
    numbered = qs.withColumn("_i", F.array_position(F.lit(list(quantiles)).cast("array<double>"), F.col("q")) - 1)
    return numbered.join(indexed, "_i", "left").select("q", F.col("score").cast("double"))


def frequent_items(df: DataFrame, col: str, min_share: float, tracked: int) -> DataFrame:
    """(item, count): the non-null values of ``col`` that take up about ``min_share`` of its rows or more.

    Counts come from a sketch of ``tracked`` items and are off by 3.5 / ``tracked`` of all rows at most.
    """
    most = int(1 / min_share) + 1
    found = df.where(F.col(col).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("rows")
    )
    return found.select(F.inline("top"), "rows").where(F.col("count") >= F.col("rows") * min_share).select("item", "count")


def approx_top_names(
    spark: SparkSession,
    folder: str,
    min_share: float = TOP_NAME_SHARE,
    tracked: int = TOP_NAMES_TRACKED,
) -> DataFrame:
    """Names carrying the largest shares of resolved credits."""
    credits = read_table(spark, folder, "title_principals").select("nconst")
    names = read_table(spark, folder, "name_basics").select("nconst", "primaryName")
    found = frequent_items(credits.join(names, "nconst", "inner"), "primaryName", min_share, tracked)
    return found.select(F.col("item").alias("primaryName"), F.col("count").alias("credits"))
