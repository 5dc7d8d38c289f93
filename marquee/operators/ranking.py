"""Scoring and ordering operators.

An item's score is its rating weighted by how popular it is relative to the
mean: ``(votes / mean_votes) * rating``, divided first and multiplied second,
in double precision.  The mean is taken over the rows that pass the vote
floor, before any join, and stays inside the plan as a scalar subquery so no
value makes a round trip through the driver.

All orderings are total: score descending with nulls last, then the key
ascending.  That makes every top-N reproducible, so the winners can be used
several times in one plan and always name the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Above this many rows a top-N result is not broadcast to the joins that use it.
BROADCAST_ROW_LIMIT = 1_000_000
# Above this many groups, per-group means are joined back by a shuffle instead of a broadcast.
GROUP_BROADCAST_LIMIT = 100_000


def min_support(df: DataFrame, count_col: str, floor: int) -> DataFrame:
    """Keep rows whose count reaches the floor (inclusive); null counts fail."""
    return df.where(F.col(count_col) >= F.lit(floor))


def global_mean(df: DataFrame, count_col: str) -> Column:
    """Mean of ``count_col`` over ``df`` as an uncorrelated scalar subquery."""
    return df.agg(F.avg(F.col(count_col).cast("double"))).scalar()


def weighted_score(
    df: DataFrame,
    count_col: str,
    rating_col: str,
    mean: Column,
    out: str = "rankingScore",
) -> DataFrame:
    """Append ``(count / mean) * rating``; a zero or null mean gives null."""
    ratio = F.try_divide(F.col(count_col).cast("double"), mean)
    return df.withColumn(out, ratio * F.col(rating_col))


def score_order(score_col: str, key_col: str) -> list[Column]:
    """The total order used by every ranking: score desc nulls last, key asc."""
    return [F.col(score_col).desc_nulls_last(), F.col(key_col).asc()]


def top_n(df: DataFrame, n: int, score_col: str, key_col: str) -> DataFrame:
    """The first ``n`` rows by score; planned as one fused sort-and-limit."""
    return df.orderBy(*score_order(score_col, key_col)).limit(n)


def by_score(df: DataFrame, score_col: str, key_col: str) -> DataFrame:
    """Order a result by score descending, nulls last, ties by key."""
    return df.orderBy(*score_order(score_col, key_col))


def maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the row count is bounded by a small limit."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROW_LIMIT else df


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    n: int,
    order: Sequence[Column],
    position: str = "position",
) -> DataFrame:
    """The first ``n`` rows of every group, numbered from 1.

    The filter on ``row_number`` lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``n`` rows per
    group; a hot group never reaches the exchange whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def scored_eligible(
    ratings: DataFrame,
    floor: int = 500,
    votes: str = "numVotes",
    rating: str = "averageRating",
    out: str = "rankingScore",
    mean_col: str | None = None,
) -> DataFrame:
    """Rows at or above the vote floor, scored against their own mean."""
    eligible = min_support(ratings, votes, floor)
    mean = global_mean(eligible, votes)
    if mean_col:
        eligible = eligible.withColumn(mean_col, mean)
        mean = F.col(mean_col)
    return weighted_score(eligible, votes, rating, mean, out)


def scored_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    votes: str = "numVotes",
    rating: str = "averageRating",
    out: str = "rankingScore",
    mean_col: str = "mean_votes",
) -> DataFrame:
    """Score rows against the mean of their own group.

    The group means come from a partial-then-final aggregation.  Their number
    is counted first: up to ``GROUP_BROADCAST_LIMIT`` groups they are
    broadcast, so the rows stay where they are and a later per-group top-N
    can cut each task's rows before any shuffle by group; a hot group never
    travels whole.  Beyond the limit the means are joined by a shuffle.
    """
    means = rows.groupBy(*group_cols).agg(F.avg(F.col(votes).cast("double")).alias(mean_col)).persist()
    small = means.count() <= GROUP_BROADCAST_LIMIT
    joined = rows.join(F.broadcast(means) if small else means, list(group_cols), "inner")
    return weighted_score(joined, votes, rating, F.col(mean_col), out)


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
) -> DataFrame:
    """Number every row 1..n in a total order without a single-partition window.

    The rows are range-partitioned and sorted, each row gets its offset inside
    its partition, and a per-partition count (one small row per partition)
    gives each partition its starting position.  The sorted, tagged rows are
    checkpointed so that both uses read the same partitioning even if a task
    is recomputed.
    """
    pid, local = "_pos_pid", "_pos_local"
    tagged = (
        df.orderBy(*order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(local, F.monotonically_increasing_id())
    )
    from marquee.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    tagged = tagged.withColumn(local, F.col(local) - F.shiftleft(F.col(pid).cast("long"), 33))
    counts = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = counts.withColumn(
        "_pos_offset",
        F.coalesce(
            F.sum("_pos_n").over(
                Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(pid, "_pos_offset")
    # One row per partition of the sorted data, so the broadcast is bounded
    # by the partition count, not by the data.
    out = tagged.join(F.broadcast(offsets), pid, "inner").withColumn(
        position, F.col("_pos_offset") + F.col(local) + F.lit(1)
    )
    return out.drop(pid, local, "_pos_offset")
