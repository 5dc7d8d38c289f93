"""Set-similarity joins over (item, member) pairs: exact prefix filtering and MinHash LSH.

Neither join compares all pairs of items that share a member.  The exact
join orders each item's members rarest first and pairs two items only when
they share a member among their first few (the prefix): two sets with
Jaccard similarity >= t must share one of the first |s| - ceil(t |s|) + 1
members of each, in any common order.  Frequent members sit at the end of
every set and rarely enter a prefix, so a member that belongs to millions of
items does not produce millions squared candidates.  Candidates are then
checked exactly with array intersections.

The approximate join builds a MinHash signature per item with one grouped
aggregate of ``min`` over salted hashes, cuts it into bands, and pairs items
whose band values agree.  Each candidate's exact similarity is then computed,
so estimates are exact and only recall is traded for speed.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def member_sets(pairs: DataFrame, item: str, member: str, min_size: int) -> DataFrame:
    """(item, members, size) with members sorted rarest first, for sets of at least ``min_size``.

    Rarity is the number of items a member belongs to; ties go by the
    member's text, so every set uses the same total order.
    """
    distinct = pairs.select(item, member).distinct()
    freq = distinct.groupBy(member).agg(F.count("*").alias("_freq"))
    keyed = distinct.join(freq, member).select(item, F.struct("_freq", member).alias("_m"))
    sets = keyed.groupBy(item).agg(F.array_sort(F.collect_list("_m")).alias("_ms"))
    return sets.select(
        item, F.transform("_ms", lambda m: m[member]).alias("members"), F.size("_ms").alias("size")
    ).where(F.col("size") >= min_size)


def _with_overlap(candidates: DataFrame, sets: DataFrame, item: str) -> DataFrame:
    """Attach the exact Jaccard similarity to candidate pairs (a, b)."""
    a = sets.select(F.col(item).alias("a"), F.col("members").alias("_ma"), F.col("size").alias("_sa"))
    b = sets.select(F.col(item).alias("b"), F.col("members").alias("_mb"), F.col("size").alias("_sb"))
    joined = candidates.join(a, "a").join(b, "b")
    inter = F.size(F.array_intersect("_ma", "_mb"))
    return joined.select(
        "a", "b", (inter / (F.col("_sa") + F.col("_sb") - inter)).cast("double").alias("similarity")
    )


def exact_threshold(threshold: float) -> Fraction:
    """The fraction that a decimal threshold stands for, as 0.56 does for 14/25.

    Products with the binary number are off in the last digit, which would shorten a prefix by
    one member. The result is exact for sets of up to a million members.
    """
    return Fraction(str(threshold)).limit_denominator(1_000_000)


def band_bounds(threshold: float, limit: int = 1 << 31, max_bands: int = 256) -> list[int]:
    """Integer lower bounds of the size bands: each is ceil(previous / threshold).

    Computed with exact fractions, so for sizes a <= b with a >= threshold * b,
    b is below the bound two bands above a's: the two lie in the same or
    adjacent bands. The last band takes every larger size, which keeps that
    property while bounding the list for thresholds near one.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be in (0, 1], got {threshold}")
    t = exact_threshold(threshold)
    bounds = [1]
    while bounds[-1] < limit and len(bounds) < max_bands:
        bounds.append(max(bounds[-1] + 1, math.ceil(Fraction(bounds[-1]) / t)))
    return bounds


def size_band(size: Column, threshold: float) -> Column:
    """The band of a set size: how many band bounds above the first it reaches."""
    bounds = F.array(*[F.lit(b) for b in band_bounds(threshold)])
    return (F.size(F.filter(bounds, lambda b: b <= size)) - 1).cast("int")


def jaccard_pairs(sets: DataFrame, item: str, threshold: float) -> DataFrame:
    """Every unordered pair (a < b) with Jaccard similarity >= ``threshold``, exactly.

    Prefix entries are joined on (member, size band), each side offered to
    its own band and the band below, so a large set never meets the many
    small sets that share one of its members: their sizes alone rule the
    pair out, and the pair is never produced.
    """
    exact = exact_threshold(threshold)
    above, below = F.lit(exact.numerator).cast("long"), F.lit(exact.denominator).cast("long")
    # size - ceil(threshold * size) + 1, from products of whole numbers.
    prefix_len = (F.floor(F.col("size") * (below - above) / below) + 1).cast("int")
    prefixes = sets.select(
        F.col(item).alias("_item"),
        "size",
        size_band(F.col("size"), threshold).alias("_band"),
        F.explode(F.slice("members", 1, prefix_len)).alias("_token"),
    )
    left = prefixes.select(F.col("_item").alias("a"), F.col("size").alias("_sa"), "_token", "_band")
    # _below marks the copy offered to the band below: that pair crosses
    # bands and is met once; a same-band pair is met twice, kept as a < b.
    right = prefixes.select(
        F.col("_item").alias("b"),
        F.col("size").alias("_sb"),
        "_token",
        F.posexplode(F.array(F.col("_band"), F.col("_band") - 1)).alias("_below", "_band"),
    )
    # Length filter: J(a, b) <= min/max of the sizes.
    candidates = (
        left.join(right, ["_token", "_band"])
        .where(
            ((F.col("_below") == 1) | (F.col("a") < F.col("b")))
            & (F.least("_sa", "_sb") * below >= above * F.greatest("_sa", "_sb"))
        )
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return _with_overlap(candidates, sets, item).where(F.col("similarity") >= threshold)


def minhash_candidates(
    pairs: DataFrame, sets: DataFrame, item: str, member: str, bands: int, rows: int, seed: int = 17
) -> DataFrame:
    """Unordered pairs (a < b) agreeing on all ``rows`` MinHash values of some band."""
    kept = pairs.select(item, member).join(sets.select(item), item, "left_semi")
    hashes = [F.min(F.xxhash64(F.lit(seed + i), F.col(member))).alias(f"_h{i}") for i in range(bands * rows)]
    signatures = kept.groupBy(item).agg(*hashes)
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"_h{b * rows + r}") for r in range(rows)]).alias("key"))
        for b in range(bands)
    ])
    buckets = signatures.select(item, F.explode(band_keys).alias("_b")).select(item, "_b.band", "_b.key")
    left = buckets.select(F.col(item).alias("a"), "band", "key")
    right = buckets.select(F.col(item).alias("b"), "band", "key")
    return left.join(right, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def lsh_jaccard_pairs(
    pairs: DataFrame, sets: DataFrame, item: str, member: str, threshold: float, bands: int = 32, rows: int = 4
) -> DataFrame:
    """Pairs (a < b) found by MinHash banding whose exact similarity is >= ``threshold``.

    A pair with similarity J is found with probability 1 - (1 - J**rows)**bands:
    about 0.99 at J = 0.6 with 32 bands of 4 rows.
    """
    candidates = minhash_candidates(pairs, sets, item, member, bands, rows)
    return _with_overlap(candidates, sets, item).where(F.col("similarity") >= threshold)


def detection_probability(similarity: float, bands: int, rows: int) -> float:
    """Chance that a pair of the given similarity shares at least one band."""
    return 1.0 - math.pow(1.0 - math.pow(similarity, rows), bands)


def top_similar(pairs: DataFrame, item: str, n: int) -> DataFrame:
    """Both directions of each pair, the first ``n`` per item by similarity desc, other item asc."""
    both = pairs.select(F.col("a").alias(item), F.col("b").alias("other"), "similarity").unionByName(
        pairs.select(F.col("b").alias(item), F.col("a").alias("other"), "similarity")
    )
    w = Window.partitionBy(item).orderBy(F.col("similarity").desc(), F.col("other").asc())
    return both.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
