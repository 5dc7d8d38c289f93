"""Keep a staged catalog up to date with full deliveries of its tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.changes import row_changes
from marquee.sinks.versions import current_tables, next_version, publish

# What identifies a row of each catalog table.
ROW_KEYS = {
    "title_basics": ["tconst"],
    "title_ratings": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "name_basics": ["nconst"],
    "title_akas": ["titleId", "ordering"],
}


def catalog_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, ordering, change, changed_columns) over all tables of ``new``.

    A table that ``old`` lacks counts as empty, so all its rows are added.
    """
    parts = []
    for name, table in new.items():
        keys = ROW_KEYS[name]
        ordering = F.col("ordering").cast("int") if "ordering" in keys else F.lit(None).cast("int")
        parts.append(
            row_changes(old.get(name, table.limit(0)), table, keys).select(
                F.lit(name).alias("table_name"), F.col(keys[0]).alias("row_key"), ordering.alias("ordering"), "change", "changed_columns"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def staged_catalog(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current version of the tables staged under ``root``."""
    return {name: spark.read.parquet(path) for name, path in current_tables(spark, root).items() if name in ROW_KEYS}


def refresh_catalog(spark: SparkSession, delivery: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Bring the tables under ``root`` to ``delivery`` and return the list of changes.

    The delivery is read once, into folders of a new version, and compared there with the version
    before. The list is stored beside the tables, and readers change over to all of them at once.
    A run that stopped is simply started again. Taking in the same delivery again lists no row.
    """
    old, version = staged_catalog(spark, root), next_version(spark, root)
    folders = {name: f"{name}/{version:09d}" for name in [*delivery, "changes"]}
    paths = {name: f"{root.rstrip('/')}/{folder}" for name, folder in folders.items()}
    for name, table in delivery.items():
        table.write.mode("overwrite").parquet(paths[name])
    new = {name: spark.read.parquet(paths[name]) for name in delivery}
    catalog_changes(old, new).write.mode("overwrite").parquet(paths["changes"])
    publish(spark, root, version, folders)
    return spark.read.parquet(paths["changes"])
