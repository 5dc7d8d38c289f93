"""Intermediate tables in the shared folder, and small expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The files cut the lineage and survive lost executors, and their size is known to the
    optimiser, which then broadcasts a table only if it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sieved(df: DataFrame, wanted: DataFrame, columns: list[str], slots: int = 1 << 20) -> DataFrame:
    """The rows of ``df`` whose ``columns`` occur in ``wanted``, and a few others.

    Only the hash slots of the wanted keys are broadcast, at most ``slots`` numbers whatever the
    data, so that most rows need not be shuffled for the exact join that has to follow.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(slots))
    return df.join(F.broadcast(wanted.select(slot.alias("_slot")).distinct()), slot == F.col("_slot"), "left_semi")
