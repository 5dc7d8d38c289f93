"""Approximate nearest neighbours by collision counting over single projections.

Vectors are projected onto random lines, and each line keeps them in order. A query starts with a
narrow window around its own projection on every line and widens all windows step by step, as if
it were hashed again with wider buckets. A vector that lies in enough of the windows is verified
with its exact cosine, and the search ends when the neighbours found are nearer than the radius
that the windows cover.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

# A vector within the radius lies in a window with probability 0.68; of 40 windows it then lies in
# at least 22 with probability 0.97.
LINES = 40
COLLISIONS = 22
FIRST_RADIUS = 0.25
GROWTH = 2**0.5
# Queries that are broadcast at a time; the vectors are passed once for each such block.
QUERY_BLOCK = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class SortedLines:
    """The projections of a block of unit vectors, in order on every line."""

    def __init__(self, units: np.ndarray, directions: np.ndarray):
        projections = (units @ directions).T
        self.order = np.argsort(projections, axis=1)
        self.values = np.take_along_axis(projections, self.order, 1)

    def candidates(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """(radius, newly found rows) for ever wider windows around a query's projections."""
        counts = np.zeros(self.order.shape[1], np.int64)
        found = np.zeros(len(counts), bool)
        edges = np.array([np.searchsorted(v, p) for v, p in zip(self.values, query)])
        low, high = edges.copy(), edges.copy()
        radius = FIRST_RADIUS
        while not found.all():
            new_low = np.array([np.searchsorted(v, p - radius) for v, p in zip(self.values, query)])
            new_high = np.array([np.searchsorted(v, p + radius, "right") for v, p in zip(self.values, query)])
            parts = [o[a:b] for o, a, b in zip(self.order, new_low, low)] + [o[a:b] for o, a, b in zip(self.order, high, new_high)]
            counts += np.bincount(np.concatenate(parts), minlength=len(counts))
            low, high = new_low, new_high
            fresh = np.flatnonzero((counts >= COLLISIONS) & ~found)
            found[fresh] = True
            yield radius, fresh
            radius *= GROWTH


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, cosine) of each query's ``k`` nearest vectors of a block, ties to smaller ids."""
    norms, query_norms = np.sqrt((vectors**2).sum(1)), np.sqrt((queries**2).sum(1))
    lines = SortedLines(vectors / norms[:, None], directions)
    places = (queries / query_norms[:, None]) @ directions
    out: list[tuple] = []
    for query_id, query, norm, place in zip(query_ids, queries, query_norms, places):
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for radius, fresh in lines.candidates(place):
            fresh = fresh[ids[fresh] != query_id]
            if len(fresh):
                cosines = (vectors[fresh] * query).sum(1) / (norms[fresh] * norm)
                rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, cosines])
                best = np.lexsort((ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
            if len(rows) == k and 2 - 2 * scores[-1] <= radius**2:
                break
        out.append((np.full(len(rows), query_id), ids[rows], scores))
    return tuple(np.concatenate(column) for column in zip(*out))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", seed: int = 0
) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest other vectors of every row that ``queries`` selects.

    Nearest is the largest cosine, computed in double precision on the vectors as given; ties go
    to the smaller key, a whole number. Vectors that are null, zero or not finite take no part, nor do rows with a
    null key, and vectors are compared with those of equal length. Rows with the query's own key
    are no candidates. A query with fewer than ``k`` candidates gets all of them.

    The vectors stay in their partitions, where every batch is a block with sorted lines of its
    own. The queries go there in blocks of about ``QUERY_BLOCK``, so what is broadcast is bounded,
    and only the best of each block are merged.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asked")
    )
    asked = stored(rows.where("asked").select("id", "v", F.size("v").alias("length")).dropDuplicates(["id", "length"]), "queries")
    found = []
    for length, number in asked.groupBy("length").count().collect():
        directions = np.random.default_rng(seed).standard_normal((length, LINES))
        blocks = math.ceil(number / QUERY_BLOCK)
        for block in range(blocks):
            chosen = asked.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            if not len(chosen):
                continue
            shared = vectors.sparkSession.sparkContext.broadcast((
                chosen["id"].to_numpy(), np.array(chosen["v"].combine_chunks().flatten()).reshape(-1, length), directions
            ))

            def search(batches: Iterator[pa.RecordBatch], shared=shared, length=length) -> Iterator[pa.RecordBatch]:
                query_ids, query_vectors, directions = shared.value
                for batch in batches:
                    if len(batch):
                        ids, own = batch.column(0).to_numpy(), np.array(batch.column(1).flatten()).reshape(-1, length)
                        result = nearest_in_block(ids, own, query_ids, query_vectors, k, directions)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in result], names=["query_id", "id", "score"])

            same = rows.where(F.size("v") == length).select("id", "v")
            found.append(stored(same.mapInArrow(search, "query_id long, id long, score double"), "block-neighbours"))
    if not found:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
