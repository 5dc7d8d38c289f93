"""Near-duplicate documents by DartMinHash.

A document is the set of its distinct five-word shingles. Each weighs 1 however often it occurs, so
that signatures estimate the very similarity by which documents are compared afterwards. Darts are
thrown over every element's region at random ranks that depend only on the element. The earliest
dart of each coordinate is the signature, so two documents agree on a coordinate with a probability
equal to their Jaccard similarity, and the number of darts per document hardly depends on its
length. Documents that agree on a band of coordinates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.banding import similar_classes
from marquee.llm.tables import sieved, stored
from marquee.llm.text_arrays import (
    SpanHasher, distinct_lists, lowered, mix, owners, salted, shingles, text_blocks, unit, word_runs,
)

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 5
# Ranks are divided at powers of two from 2**FIRST_SLAB on; darts are drawn for one slab at a time.
FIRST_SLAB = -4


@lru_cache(maxsize=64)
def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities, to turn a uniform number into a count."""
    k = np.arange(int(mean + 12 * np.sqrt(mean) + 20))
    logs = k * np.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.cumsum(np.exp(logs))


def dart_minhash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures (``sets`` by ``size``) of weighted sets given as parallel arrays; empty sets stay infinite.

    ``elements`` are 64-bit hashes and ``weights`` positive. An element of weight w covers unit
    regions, the last one in part; the darts of a region are a Poisson process drawn from hashes
    of the region, so equal elements get equal darts in every set. A set looks at the ranks in
    which it expects enough darts for all coordinates, and at twice as many until none is missing.
    """
    regions = np.ceil(weights).astype(np.int64)
    begin = np.cumsum(regions) - regions
    part = np.repeat(np.arange(len(elements)), regions)
    number = np.arange(len(part)) - begin[part]
    cells = salted(elements[part] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 7)
    cover, owner = np.minimum(weights[part] - number, 1.0), owner[part]
    total = np.bincount(owner, cover, sets)
    earliest = np.full(sets * size, np.inf)
    limit = np.divide(size * (np.log(size) + 4), total, out=np.zeros(sets), where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        reach = np.where(open_sets, limit, 0.0)[owner]
        slab, low = FIRST_SLAB, 0.0
        while low < reach.max(initial=0.0):
            high = 2.0**slab
            some = np.flatnonzero(reach > low)
            seeds = salted(cells[some], 100 + slab)
            counts = np.searchsorted(_poisson_steps(high - low), unit(seeds), "right")
            hit = np.flatnonzero(counts)
            counts = counts[hit]
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            of = np.repeat(some[hit], counts)
            darts = salted(np.repeat(seeds[hit], counts) + nth.astype(np.uint64), 1)
            ranks = low + unit(darts) * (high - low)
            aim = salted(darts, 2)
            inside = (ranks < reach[of]) & (unit(aim) < cover[of])
            coordinate = (salted(darts[inside], 3) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, owner[of[inside]] * size + coordinate, ranks[inside])
            slab, low = slab + 1, high
        open_sets = open_sets & np.isinf(earliest.reshape(sets, size)).any(1)
        limit = limit * 2
    return earliest.reshape(sets, size)


def text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hash, text) for the words of a block, in lower case."""
    data = lowered(data)
    starts, ends = word_runs(data, offsets)
    return shingles(SpanHasher(data)(starts, ends), owners(starts, offsets), len(offsets) - 1, SHINGLE_WORDS)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [None] * len(batch)
        for first, last, data, offsets in text_blocks(batch.column(0)):
            sets = distinct_lists(*text_shingles(data, offsets), last - first)
            elements, of = sets.values.to_numpy().view(np.uint64), np.repeat(np.arange(last - first), np.diff(sets.offsets))
            signature = dart_minhash(elements, np.ones(len(elements)), of, last - first, BANDS * ROWS)
            full = np.flatnonzero(np.isfinite(signature[:, 0]))
            bands = signature[full].view(np.uint64).reshape(len(full), BANDS, ROWS)
            joint = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
            for row in range(ROWS):
                joint = mix(joint * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
            for text, own in zip(full, joint.view(np.int64)):
                keys[first + text] = own
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names[1:], "bands"])


def texts_of_nodes(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) for the ``wanted`` nodes, whose rows all have the same text."""
    wanted = stored(nodes.select("node", "key", "digest").join(wanted, "node"), "compared-nodes")
    found = sieved(docs, wanted, ["key", "digest"]).alias("d")
    same = (F.col("d.digest") == F.col("w.digest")) & F.col("d.key").eqNullSafe(F.col("w.key"))
    return found.join(wanted.alias("w"), same).select("node", "text").dropDuplicates(["node"])


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """(row, key, class_id, first) for every row of ``docs``, repeated rows included.

    Two documents are linked if they share at least ``threshold`` of their distinct five-word
    shingles (letters and digits, in lower case), and a class is all that links connect.
    ``class_id`` is the least key in the class; ``first`` marks one row of each class, and ``row``
    is the row's ``monotonically_increasing_id``. Equal texts are one node from the start. Null and
    empty texts are in a class of their own each, even if keys repeat.

    Texts with a similarity of 0.8 share one of the bands, and so are compared, with a probability
    of 0.9996; ``similar_classes`` tells which pairs are compared.
    """
    digest = F.when(F.length(text) > 0, F.md5(F.col(text)))
    source = docs.select(F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), digest.alias("digest"))
    key_type = source.schema["key"].dataType.simpleString()
    signed = stored(source.mapInArrow(_band_keys, f"row long, key {key_type}, digest string, bands array<long>"), "signatures")
    nodes = stored(
        signed.where("digest is not null").groupBy("digest").agg(
            F.min("row").alias("node"), F.min("key").alias("key"), F.any_value("bands").alias("bands")
        ),
        "distinct-texts",
    )
    texts = source.select("key", "digest", "text")
    classes = similar_classes(nodes, lambda wanted: texts_of_nodes(wanted, nodes, texts), text_shingles, threshold)
    labelled = nodes.select("digest", "node", "key").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.groupBy("root").agg(F.min("key").alias("class_id"))
    labelled = stored(labelled.join(least, "root").select("digest", "root", "class_id"), "labelled-texts")
    return signed.select("row", "key", "digest").join(labelled, "digest", "left").select(
        "row", F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
        (F.coalesce("root", "row") == F.col("row")).alias("first"),
    )


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of every class.

    ``docs`` is read more than once and its rows are matched by their place, so it has to be a
    stored table. Options as for ``near_duplicate_classes``.
    """
    kept = near_duplicate_classes(docs, **options).where("first").select(F.col("row").alias("_row"))
    return docs.withColumn("_row", F.monotonically_increasing_id()).join(kept, "_row").select(*docs.columns)
