"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size`` times. The expected
copies are summed along the source, shifted by one random offset, and a document is emitted once
for every whole number its own step crosses. The copies of all documents then add up to the
expected total within one, whatever the offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.quality import WORD
from marquee.llm.tables import stored
from marquee.operators.ranking import global_positions


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(weights: tuple[int, ...]) -> Callable[[Column], Column]:
    """Weights given to the sources in turn, by their position from 0."""
    return lambda place: F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))


def share_out(sources: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """Add ``target``: ``share`` times all sizes, divided by weight, none above ``max_repeat`` sizes.

    ``sources`` has one row per source with ``source_size`` and ``weight``. What a full source
    cannot take goes to the others by weight. Sources fill up in the order of room per weight, so
    running sums in that order tell which are full and what level the others reach.
    """
    room = sources.withColumn("room", max_repeat * F.col("source_size").cast("double"))
    order = [F.col("room") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    total = F.lit(share) * F.sum("source_size").over(every)
    weights = F.sum("weight").over(every).cast("double")
    level = lambda taken, used: F.try_divide(total - F.coalesce(taken, F.lit(0.0)), weights - F.coalesce(used, F.lit(0)))
    marked = room.withColumn("total", total).withColumn(
        "full", F.col("room") / F.col("weight") <= level(F.sum("room").over(before), F.sum("weight").over(before))
    )
    full = lambda c: F.sum(F.when(F.col("full"), F.col(c))).over(every)
    marked = marked.withColumn("level", level(full("room"), full("weight")))
    return marked.withColumn(
        "target", F.when(F.col("full"), F.col("room")).otherwise(F.least("room", F.col("level") * F.col("weight")))
    ).drop("room", "total", "full", "level")


def mix_sources(
    docs: DataFrame,
    weight: Callable[[Column], Column] = cycled_weights((5, 2, 1)),
    share: float = 1.5,
    max_repeat: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """(row, key, size, source_size, target, copies) for every row of ``docs``.

    ``weight`` gives a source's weight from its place in code point order, null last. ``row`` is
    the row's ``monotonically_increasing_id`` in ``docs``. Sizes are words; empty texts take part
    with size 0. The documents of a source are passed in order of size, so neighbours that get one
    copy more or less are of about equal size and the words taken stay close to the target: off by
    less than the largest document. Copies never exceed ``max_repeat`` rounded up. Reruns over the
    same rows with the same seed give the same mix.

    The running sum needs no source in one place: rows are numbered over all partitions of the
    sorted table. Only the table of sources, one row each, is handled by one task.
    """
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
            F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        ),
        "sizes",
    )
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = sources.withColumn("weight", weight(F.row_number().over(by_source) - 1)).withColumn(
        "first", F.sum("n").over(by_source.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), F.lit(1 << 30)) / float(1 << 30)
    targets = stored(
        share_out(sources, share, max_repeat).select(
            F.col("source").alias("of"), "source_size", "target", "first", offset.alias("offset"),
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"),
        ),
        "mix-targets",
    )
    placed = global_positions(
        sized, [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("key"), F.col("row")], "position"
    )
    crossed = lambda documents: F.floor(documents * F.col("rate") + F.col("offset"))
    index = F.col("position") - 1 - F.col("first")
    copies = crossed(index + 1) - crossed(index)
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    return joined.select(
        "row", F.col("key").alias(key), "size", "source_size", "target",
        F.least(copies, F.ceil(F.lit(max_repeat))).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Options as for ``mix_sources``.

    ``docs`` is read twice and its rows are matched by their place, so it has to be a stored table.
    """
    numbered = docs.withColumn("_mix_row", F.monotonically_increasing_id())
    copies = mix_sources(docs, **options).where("copies > 0").select(F.col("row").alias("_mix_row"), F.col("copies").alias("_mix_copies"))
    repeated = numbered.join(copies, "_mix_row").withColumn("_mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_mix_copies")))
    return repeated.select(*docs.columns)
