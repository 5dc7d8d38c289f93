"""Versions of a set of tables under one root folder.

New tables are written to folders of their own. Only then a record names them all, as one file, so
a reader sees the whole set of one version and never half of the next. Old folders stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import path_exists

RECORD = "version int, name string, folder string"


def records(spark: SparkSession, root: str) -> DataFrame:
    """(version, name, folder) of everything published under ``root``; folders are relative to it."""
    path = f"{root.rstrip('/')}/versions"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(path)


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the last published version, from 1."""
    return (records(spark, root).agg(F.max("version")).first()[0] or 0) + 1


def publish(spark: SparkSession, root: str, version: int, folders: Mapping[str, str]) -> None:
    """Make ``version`` current: each table's name with its folder below ``root``."""
    rows = [(version, name, folder) for name, folder in folders.items()]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/versions")


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of each table of the newest version; empty if nothing was published."""
    rows = records(spark, root)
    last = rows.join(rows.agg(F.max("version").alias("version")), "version")
    return {row["name"]: f"{root.rstrip('/')}/{row['folder']}" for row in last.collect()}
