"""What changed between two full deliveries of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, change, changed_columns) for every key whose row was added, removed or changed.

    Both tables have the same columns, and rows with equal ``keys`` are copies, which count once.
    Keys must not be null. Other values are compared as they are, and null equals null.
    ``changed_columns`` is ascending, and empty for added and removed rows.
    """
    values = sorted(c for c in new.columns if c not in keys)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.dropDuplicates(list(keys)).select(*keys, F.struct(F.lit(True).alias("_there"), *values).alias(name))

    both = side(old, "_old").join(side(new, "_new"), list(keys), "full_outer")
    differs = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values]
    changed = F.array_compact(F.array(*differs)) if differs else F.array().cast("array<string>")
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    compared = both.select(*keys, change.alias("change"), F.when(in_both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
