"""Audits of the catalog tables: the problems the report would silently absorb.

Every audit is one or two aggregations that combine map-side before the
shuffle, and reference checks are anti or left joins on the key, so none of
them gathers a table or a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table



def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("problems"))


def _check(table: str, check: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"), "problems")


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, as one ``problems`` value."""
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return distinct.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("problems"))


def dangling(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` has no row in ``ref`` (a left anti join)."""
    return df.join(ref.select(F.col(ref_key).alias("_ref")), F.col(key) == F.col("_ref"), "left_anti")


def catalog_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and check, the number of offending rows.

    Checks: ``rows``, ``null_key``, ``repeated_rows``, ``unknown_title``
    (ratings, credits, aliases), ``unknown_person`` (credits) and
    ``null_label`` (titles, people, aliases).
    """
    basics = read_table(spark, folder, "title_basics")
    tables = {
        "title_basics": (basics, "tconst", "primaryTitle"),
        "title_ratings": (read_table(spark, folder, "title_ratings"), "tconst", None),
        "title_principals": (read_table(spark, folder, "title_principals"), "tconst", None),
        "name_basics": (read_table(spark, folder, "name_basics"), "nconst", "primaryName"),
        "title_akas": (read_table(spark, folder, "title_akas"), "titleId", "title"),
    }
    parts = []
    for name, (df, key, label) in tables.items():
        counts = [F.count("*").alias("rows"), F.count_if(F.col(df.columns[0]).isNull()).alias("null_key")]
        if label:
            counts.append(F.count_if(F.col(label).isNull()).alias("null_label"))
        row = df.agg(*counts)
        checks = [c for c in ("rows", "null_key", "null_label") if c in row.columns]
        stacked = row.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("problems")) for c in checks])).alias("s")
        ).select(F.lit(name).alias("table_name"), "s.check", "s.problems")
        parts.append(stacked)
        parts.append(_check(name, "repeated_rows", repeated_rows(df)))
        if name in ("title_ratings", "title_principals", "title_akas"):
            parts.append(_check(name, "unknown_title", _count(dangling(df, key, basics, "tconst"))))
    principals, names = tables["title_principals"][0], tables["name_basics"][0]
    parts.append(_check("title_principals", "unknown_person", _count(dangling(principals, "nconst", names, "nconst"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("problems", F.col("problems").cast("bigint"))


NATURAL_KEYS = {
    "title_ratings": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "title_akas": ["titleId", "ordering"],
    "ratings_feed": ["file_name", "delivered_at", "line_no"],
}


def key_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows, keys held by several rows, and keys held by differing rows.

    Exact copies are first collapsed with a count (combined map-side), so the
    second aggregation sees one row per distinct row; a key with more than
    one distinct row is a conflict.
    """
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    per_key = distinct.groupBy(*key).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_variants"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
    )


def key_conflict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per table with a natural key: rows, repeated keys and conflicting keys."""
    parts = [
        key_conflicts(read_table(spark, folder, t), key).select(F.lit(t).alias("table_name"), "*")
        for t, key in NATURAL_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unresolved_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows whose person has no row in the people table."""
    credits = read_table(spark, folder, "title_principals").select("tconst", "ordering", "nconst", "category")
    return dangling(credits, "nconst", read_table(spark, folder, "name_basics"), "nconst").select(
        "tconst", "ordering", "nconst", "category"
    )


def ratings_without_title(spark: SparkSession, folder: str, floor: int = 500) -> DataFrame:
    """Distinct rating rows without a catalog row, flagged if they pass the floor."""
    ratings = read_table(spark, folder, "title_ratings").select("tconst", "averageRating", "numVotes")
    orphans = dangling(ratings, "tconst", read_table(spark, folder, "title_basics"), "tconst").distinct()
    return orphans.withColumn("eligible", F.coalesce(F.col("numVotes") >= floor, F.lit(False)))


def unrated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per title type: titles, titles with a rating row, titles without."""
    basics = read_table(spark, folder, "title_basics").select("tconst", "titleType")
    rated_keys = read_table(spark, folder, "title_ratings").select(F.col("tconst").alias("_rk")).distinct()
    flagged = basics.join(rated_keys, F.col("tconst") == F.col("_rk"), "left").withColumn(
        "_rated", F.col("_rk").isNotNull()
    )
    out = flagged.groupBy("titleType").agg(F.count("*").alias("titles"), F.count_if("_rated").alias("rated"))
    return out.withColumn("unrated", F.col("titles") - F.col("rated"))


def person_credit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per credited person: credit rows, distinct titles and sorted role categories."""
    credits = read_table(spark, folder, "title_principals")
    per_title = credits.groupBy("nconst", "tconst").agg(
        F.count("*").alias("_n"), F.collect_set("category").alias("_cats")
    )
    per_person = per_title.groupBy("nconst").agg(
        F.sum("_n").alias("credit_rows"),
        F.count("*").alias("titles"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cats")))).alias("categories"),
    )
    names = read_table(spark, folder, "name_basics").select("nconst", "primaryName")
    return per_person.join(names, "nconst", "left").select(
        "nconst", "primaryName", "credit_rows", "titles", "categories"
    )


def most_credited_names(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` names with the most resolved credits, with the people behind them."""
    per_person = read_table(spark, folder, "title_principals").groupBy("nconst").agg(F.count("*").alias("_n"))
    names = read_table(spark, folder, "name_basics").select("nconst", "primaryName").where(
        F.col("primaryName").isNotNull()
    )
    per_name = per_person.join(names, "nconst", "inner").groupBy("primaryName").agg(
        F.sum("_n").alias("credits"), F.count("*").alias("people")
    )
    order = [F.col("credits").desc(), F.col("primaryName").asc()]
    top = per_name.orderBy(*order).limit(n)
    from pyspark.sql import Window

    # The window sees only the n rows left after the fused sort-and-limit.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "primaryName", "credits", "people"
    )


MAIN_CATEGORIES = ["actor", "actress", "self", "director", "writer", "producer"]


def credits_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, credit counts per main role category, the rest and the total."""
    credits = read_table(spark, folder, "title_principals")
    counts = [F.count_if(F.col("category") == c).alias(c) for c in MAIN_CATEGORIES]
    other = F.count_if(~F.col("category").isin(MAIN_CATEGORIES) | F.col("category").isNull()).alias("other")
    return credits.groupBy("tconst").agg(*counts, other, F.count("*").alias("total"))
