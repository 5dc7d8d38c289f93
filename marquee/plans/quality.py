"""Data-quality jobs: quarantine of bad rating rows and cleaned labels and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import clean_text, fold_label
from marquee.session import scratch_path
from marquee.sources.tables import read_table

LONG_LABEL = 200


def quarantine_reasons(ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """Each rating row with the first rule it breaks, or a null reason when clean.

    Of ``n`` exact copies that pass the other rules, one stays clean and the
    rest are marked ``repeated``.  Copies share a key, and a key has only its
    copies, so the numbering window holds a handful of rows per key.
    """
    known = basics.select("tconst").withColumn("_known", F.lit(True))
    rows = ratings.select("tconst", "averageRating", "numVotes").join(known, "tconst", "left")
    copies = Window.partitionBy("tconst", "averageRating", "numVotes").orderBy(F.lit(1))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_title"))
        .when(F.col("numVotes").isNull(), F.lit("null_votes"))
        .when(F.col("averageRating").isNull(), F.lit("null_rating"))
        .when((F.col("averageRating") < 1.0) | (F.col("averageRating") > 10.0), F.lit("rating_out_of_range"))
        .when(F.col("numVotes") < 0, F.lit("negative_votes"))
        .when(F.row_number().over(copies) > 1, F.lit("repeated"))
    )
    return rows.select("tconst", "averageRating", "numVotes", reason.alias("reason"))


def write_quarantine(labelled: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with reasons) as two tables."""
    labelled = labelled.persist()
    try:
        labelled.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
        labelled.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        labelled.unpersist()


def quarantine_bad_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the delivered ratings into a clean table and a quarantine; return both, labelled."""
    root = (out or scratch_path(spark, "ratings_quarantine")).rstrip("/")
    labelled = quarantine_reasons(read_table(spark, folder, "title_ratings"), read_table(spark, folder, "title_basics"))
    write_quarantine(labelled, f"{root}/clean", f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{root}/quarantine"))


def clean_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's name in NFC with spacing folded, and whether it changed."""
    names = read_table(spark, folder, "name_basics").select("nconst", "primaryName")
    cleaned = names.withColumn("clean_name", clean_text(F.col("primaryName")))
    return cleaned.withColumn("changed", ~F.col("clean_name").eqNullSafe(F.col("primaryName")))


def clean_title_labels(spark: SparkSession, folder: str, long_label: int = LONG_LABEL) -> DataFrame:
    """Display labels with spacing folded, blanks as null, and a status per title."""
    titles = read_table(spark, folder, "title_basics").select("tconst", "primaryTitle")
    labelled = titles.withColumn("label", clean_text(F.col("primaryTitle")))
    status = (
        F.when(F.col("primaryTitle").isNull(), F.lit("missing"))
        .when(F.col("label").isNull(), F.lit("blank"))
        .when(F.length("label") > long_label, F.lit("long"))
        .when(F.col("label") != F.col("primaryTitle"), F.lit("changed"))
        .otherwise(F.lit("ok"))
    )
    return labelled.select("tconst", "label", status.alias("status"))


def normalized_alias_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, its distinct folded alternative labels and its count of distinct raw labels.

    Distinct (title, label) pairs are formed first, so a title with very many
    alias rows reaches the per-title aggregation as its distinct labels only;
    the set itself is built with partial aggregation.
    """
    pairs = read_table(spark, folder, "title_akas").select("titleId", "title").distinct()
    folded = pairs.withColumn("_norm", fold_label(F.col("title")))
    return folded.groupBy("titleId").agg(
        F.array_sort(F.collect_set("_norm")).alias("labels"),
        F.count("title").alias("raw_labels"),
    )


def alias_region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per region (null included): alias rows, distinct titles, distinct labels, languages."""
    akas = read_table(spark, folder, "title_akas").select("region", "titleId", "title", "language")
    return akas.groupBy("region").agg(
        F.count("*").alias("alias_rows"),
        F.count_distinct("titleId").alias("titles"),
        F.count_distinct("title").alias("labels"),
        F.array_sort(F.collect_set("language")).alias("languages"),
    )
