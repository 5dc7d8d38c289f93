"""The film catalog as five DataFrames, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "title_basics",
    "title_ratings",
    "title_principals",
    "name_basics",
    "title_akas",
    "ratings_feed",
)


@dataclass(frozen=True)
class Catalog:
    """The five tables one report needs: titles, ratings, credits, people, aliases."""

    basics: DataFrame
    ratings: DataFrame
    principals: DataFrame
    names: DataFrame
    akas: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Bind the catalog tables of a folder to their roles."""
    return Catalog(
        basics=read_table(spark, folder, "title_basics"),
        ratings=read_table(spark, folder, "title_ratings"),
        principals=read_table(spark, folder, "title_principals"),
        names=read_table(spark, folder, "name_basics"),
        akas=read_table(spark, folder, "title_akas"),
    )
