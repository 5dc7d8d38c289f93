"""Importance resampling towards a target distribution, with bit-sliced sums.

Words are hashed to buckets. A bucket's gain is the logarithm of how much more often the target
texts hold it than the corpus does, as a whole number, and a document weighs the sum of its words'
gains. The sum is exact: the number of times that a document has each bucket becomes bit planes,
one bit per bucket, and so do the gains, apart by sign. The bits that two planes have in common
count as often as the product of the planes' powers of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.text_arrays import ascii_lowered, owners, text_blocks, word_runs
from marquee.operators.ranking import global_positions

BUCKETS = 10_000


def _buckets(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bucket of each word, text of each word) for blocks of texts."""
    for first, last, data, offsets in text_blocks(column):
        data = ascii_lowered(data)
        starts, ends = word_runs(data, offsets)
        raw = data.tobytes()
        hashes = [crc32(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        yield first, last, np.array(hashes, np.int64) % buckets, owners(starts, offsets)


def _totals(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """(bucket, n) for all texts of the task."""
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, _, found, _ in _buckets(batch.column(0), buckets):
            total += np.bincount(found, minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def bucket_totals(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all ``texts`` fall into each bucket; only these ``buckets`` numbers reach the driver."""
    parts = texts.select(text).mapInArrow(partial(_totals, buckets=buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the corpus, rounded down.

    Every bucket counts once more than it was seen, so that none has an infinite gain.
    """
    in_target, in_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    ratios = [(t + 1.0) * in_corpus / ((s + 1.0) * in_target) for t, s in zip(target.tolist(), corpus.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Planes of ``numbers``, a (rows, buckets) table of whole numbers from 0: plane k holds bit k of each.

    The result has the shape (planes, rows, 64-bit words).
    """
    size = int(numbers.max(initial=0)).bit_length()
    bits = (numbers >> np.arange(size).reshape(-1, 1, 1)) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def sliced_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """For each row of ``counts`` (rows, buckets) the sum of count * gain over all buckets."""
    total = np.zeros(len(counts), np.int64)
    signed = [(sign, bit_planes(np.maximum(sign * gains, 0).reshape(1, -1))) for sign in (1, -1)]
    for j, plane in enumerate(bit_planes(counts)):
        for sign, slices in signed:
            for k, gain in enumerate(slices):
                total += sign * (np.bitwise_count(plane & gain).sum(1, dtype=np.int64) << (j + k))
    return total


def _weights(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, weights = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for first, last, found, owner in _buckets(batch.column(0), len(gains)):
            # Short texts are many in a block, so their tables are made for some rows at a time.
            edges = np.searchsorted(owner, np.arange(0, last - first + 64, 64))
            for part, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
                low, rows = part * 64, min(64, last - first - part * 64)
                cells = (owner[begin:end] - low) * len(gains) + found[begin:end]
                counts = np.bincount(cells, minlength=rows * len(gains)).reshape(rows, len(gains))
                sizes[first + low: first + low + rows] = counts.sum(1)
                weights[first + low: first + low + rows] = sliced_sums(counts, gains)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(sizes), pa.array(weights)], names=[*batch.schema.names[1:], "n_features", "weight"]
        )


def importance_weights(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS
) -> DataFrame:
    """(key, n_features, weight) for every row of ``docs``, repeated rows included.

    ``target`` has the texts that the sample should resemble, also in column ``text``. A word is a
    run of letters and digits, with A-Z in lower case; characters beyond ASCII count as letters.
    Null texts have no words and weigh 0. Other columns of ``docs`` are left out.
    """
    gains = bucket_gains(bucket_totals(target, text, buckets), bucket_totals(docs, text, buckets))
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(text).alias("text"), F.col(key).alias("key"))
    return rows.mapInArrow(partial(_weights, gains=gains), f"key {key_type}, n_features long, weight long").withColumnRenamed("key", key)


def resample(weights: DataFrame, percent: int = 10, key: str = "doc_id", fewest: int = 20, seed: int = 2024) -> DataFrame:
    """Add ``score`` and ``rank`` to ``weights``: a draw without replacement by weight.

    A row's score is its weight plus noise that depends on ``seed`` and its key only, distributed
    so that the highest scores are such a draw (Gumbel). Of the rows with at least ``fewest``
    words, ``percent`` of a hundred are drawn; their rank counts from 1, and all other rows have
    none. Equal scores go to the smaller key, null first; a null key takes the noise of an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    able = F.col("n_features") >= fewest
    scored = stored(weights.withColumn("score", F.col("weight") + noise), "importance-weights")
    drawn = scored.where(able).count() * percent // 100
    placed = global_positions(scored, [able.desc(), F.col("score").desc(), F.col(key).asc()], "rank")
    return placed.withColumn("rank", F.when(able & (F.col("rank") <= drawn), F.col("rank")).cast("long"))
