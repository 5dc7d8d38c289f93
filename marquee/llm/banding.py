"""Classes of similar sets from banded signatures, without the pairs of large groups.

Sets that agree on a band of their signatures are in one bucket. In every bucket all sets are
compared with one hub, which links a large group of copies without its pairs. What may be missing
then are links between sets of one bucket that the hub did not bring together. In small buckets
these sets are compared with each other. In large ones they are joined by their rarest elements:
two similar sets have one among them, and sets that only have a long passage in common do not.

What is stored and shuffled are the texts, which take much less room than their sets of hashes;
the tasks that compare two texts make the sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import sieved, stored
from marquee.llm.text_arrays import distinct_lists, text_blocks

# Turns a block of texts, as bytes and offsets, into parallel arrays (element, number of the text).
Shingler = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Sets in one size band differ in size by less than this factor.
SIZE_STEP = 1.03
# Pairs between two classes that are compared at first; each round compares this many times more.
FEW = 8
# In buckets of up to this many sets, all pairs that the hub left in different classes are compared.
SMALL = 16


def pairs_with_hub(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b): each node of a bucket, and as ``b`` its hub, the node that shares its buckets with most others."""
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = members.join(company, "node").groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("hub"))
    met = members.join(hubs, "band").where("node != hub")
    return met.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def _sets(column: pa.Array, shingled: Shingler) -> Iterator[tuple[int, int, pa.ListArray]]:
    """(first row, row after the last, distinct elements of each text) for runs of rows."""
    for first, last, data, offsets in text_blocks(column):
        yield first, last, distinct_lists(*shingled(data, offsets), last - first)


def _linked(batches: Iterator[pa.RecordBatch], shingled: Shingler, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = np.zeros(len(batch), bool)
        for first, last, left in _sets(batch.column(2), shingled):
            for start, stop, right in _sets(batch.column(3).slice(first, last - first), shingled):
                (a, a_ends), (b, b_ends) = ((c.values.to_numpy(), c.offsets.to_numpy()) for c in (left, right))
                for i in range(start, stop):
                    one, other = a[a_ends[i]: a_ends[i + 1]], b[b_ends[i - start]: b_ends[i - start + 1]]
                    least, most = sorted((len(one), len(other)))
                    if least and least >= threshold * most:
                        common = len(np.intersect1d(one, other, assume_unique=True))
                        similar[first + i] = common >= threshold * (least + most - common)
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(similar)) for c in batch.columns[:2]], names=["a", "b"])


def similar_pairs(pairs: DataFrame, texts: DataFrame, shingled: Shingler, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of ``threshold`` or more. Empty sets are similar to none."""
    def side(name: str) -> DataFrame:
        wanted = sieved(texts, pairs.select(F.col(name).alias("node")), ["node"])
        return wanted.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(partial(_linked, shingled=shingled, threshold=threshold), "a long, b long")


def _elements(batches: Iterator[pa.RecordBatch], shingled: Shingler) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, sets in _sets(batch.column(2), shingled):
            yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns[:2]), sets], names=["node", "root", "elements"])


def pairs_in_small_buckets(rooted: DataFrame) -> DataFrame:
    """Pairs (a, b) of the (band, node, root) that share a band but no root."""
    left = rooted.select("band", F.col("node").alias("a"), F.col("root").alias("root_a"))
    right = rooted.select("band", F.col("node").alias("b"), F.col("root").alias("root_b"))
    return left.join(right, "band").where("a < b and root_a != root_b").select("a", "b")


def _band(size: Column) -> Column:
    return F.floor(F.log(size) / F.log(F.lit(SIZE_STEP))).cast("int")


def pairs_by_rare_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) of (node, root, elements) with other roots, among them all similar ones.

    A set's elements are put in order: first those that occur with one root only, then the others,
    rare ones first. For a similarity of ``threshold``, sets of n and m elements share at least
    threshold / (1 + threshold) * (n + m) of them, so the first one that they share has at least as
    many places after it, itself included, in both sets. Each set offers, for each size that a
    similar set can have, only the elements in such places. Where an element occurs in many sets
    with one root, these sets do not meet each other.
    """
    every = sets.select("node", "root", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    frequency = every.groupBy("element").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    frequency = stored(frequency.where("least != most").select("element", "n"), "shared-elements")
    of_node = Window.partitionBy("node")
    # Elements with one root take the first places, but lead to no pair.
    known = sieved(every, frequency, ["element"]).join(frequency, "element").withColumn("single", F.col("size") - F.count("*").over(of_node))
    after = F.col("size") - F.col("single") - F.row_number().over(of_node.orderBy("n", "element")) + 1
    placed = known.withColumn("after", after).where(F.col("after") >= threshold * F.col("size") - 1e-6)
    size = F.col("size").cast("double")
    other = F.explode(F.sequence(_band(F.greatest(size * threshold - 1e-6, F.lit(1.0))), _band(size / threshold + 1e-6)))
    offered = placed.select("node", "root", "element", "after", "size", _band(size + 1e-6).alias("own"), other.alias("other"))
    least = threshold / (1 + threshold) * (size + F.pow(F.lit(SIZE_STEP), F.col("other")))
    offered = stored(offered.where(F.col("after") >= least - 1e-3).drop("after", "size"), "rare-elements")

    common = offered.groupBy("element", "root").agg(F.count("*").alias("n")).groupBy("element").agg(F.max_by("root", "n").alias("common"))
    marked = offered.join(common, "element").withColumn("minor", F.col("root") != F.col("common")).drop("common")
    left = marked.where("minor").select("element", "own", "other", F.col("node").alias("a"), F.col("root").alias("root_a"))
    right = marked.select(
        "element", F.col("other").alias("own"), F.col("own").alias("other"), F.col("node").alias("b"), F.col("root").alias("root_b"), "minor"
    )
    met = left.join(right, ["element", "own", "other"]).where("root_a != root_b and (not minor or a < b)")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with_roots(nodes: DataFrame, roots: DataFrame, node: str = "node", root: str = "root") -> DataFrame:
    """Add each node's root; a node without links is its own."""
    known = roots.select(F.col("node").alias(node), F.col("root").alias(root))
    return nodes.join(known, node, "left").withColumn(root, F.coalesce(root, node))


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (node, root) after ``links`` have made some of them one."""
    between = stored(_with_roots(_with_roots(links, roots, "a", "root_a"), roots, "b", "root_b").select("root_a", "root_b"), "class-links")
    merged = stored(connected_components(between, "root_a", "root_b").select(F.col("node").alias("root"), F.col("root").alias("top")), "merged-classes")
    known = roots.unionByName(merged.select(F.col("root").alias("node"), "root")).distinct()
    return stored(known.join(merged, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "classes")


def similar_classes(
    items: DataFrame, texts_of: Callable[[DataFrame], DataFrame], shingled: Shingler, threshold: float
) -> DataFrame:
    """(node, root) for items that are linked to another one; the root is the least node of the class.

    ``items`` is a stored table of (node, bands), one row per node. ``texts_of`` returns (node,
    text) for a table of nodes, and ``shingled`` makes the sets of texts.

    Two classes become one with the first link found between them. So the pairs that are left after
    the hubs are compared a few at a time for every two classes, then ``FEW`` times as many, until no
    pair with two classes is left. The number of rounds grows with the logarithm of a group's pairs.
    """
    buckets = items.select(F.explode("bands").alias("band"), "node")
    shared = stored(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = stored(sieved(buckets, shared, ["band"], 1 << 22).join(shared, "band"), "band-members")
    texts = stored(texts_of(members.select("node").distinct()), "compared-texts")
    links = stored(similar_pairs(stored(pairs_with_hub(members), "candidate-pairs"), texts, shingled, threshold), "links")
    roots = stored(connected_components(links), "classes")

    rooted = stored(_with_roots(members.where("n > 2"), roots), "rooted-members")
    parted = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    rest = stored(rooted.join(parted.select("band"), "band", "left_semi"), "parted-members")
    large = rest.where(F.col("n") > SMALL).select("node", "root").distinct()
    sets = large.join(texts, "node").select("node", "root", "text").mapInArrow(
        partial(_elements, shingled=shingled), "node long, root long, elements array<long>"
    )
    rare = pairs_by_rare_elements(stored(sets, "sets"), threshold)
    pairs = stored(pairs_in_small_buckets(rest.where(F.col("n") <= SMALL)).unionByName(rare).distinct(), "candidate-pairs")
    few = FEW
    while True:
        apart = _with_roots(_with_roots(pairs, roots, "a", "root_a"), roots, "b", "root_b").where("root_a != root_b")
        between = Window.partitionBy(F.least("root_a", "root_b"), F.greatest("root_a", "root_b")).orderBy(F.xxhash64("a", "b"))
        ranked = stored(apart.select("a", "b", (F.row_number().over(between) <= few).alias("now")), "candidate-pairs")
        if ranked.isEmpty():
            return roots
        links = stored(similar_pairs(ranked.where("now").select("a", "b"), texts, shingled, threshold), "links")
        if not links.isEmpty():
            roots = _joined(roots, links)
        pairs, few = ranked.where("not now").select("a", "b"), few * FEW
