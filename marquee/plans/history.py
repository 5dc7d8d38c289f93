"""The ratings feed over time: dated periods of each title's values, and vote counts out of line.

An observation is a title's value on one feed day. The history of a title is a chain of periods in
which its rating and votes stayed the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.latest import latest_per_key
from marquee.plans.feed import RATING_COLUMNS, base_ratings, file_manifest, ingested_feed, raw_feed
from marquee.session import scratch_path
from marquee.sinks.versions import next_version, publish, records

PERIOD_COLUMNS = ["tconst", "valid_from", "valid_to", *RATING_COLUMNS, "observed_days"]


def observations(ingested: DataFrame) -> DataFrame:
    """One row per (tconst, feed_day): the one of the highest line, then of the greatest file name."""
    return latest_per_key(ingested, ["tconst", "feed_day"], ["line_no", "file_name"], RATING_COLUMNS)


def rating_periods(observed: DataFrame) -> DataFrame:
    """Periods of equal values from observations, each with the days it was ``seen`` on.

    A title has at most one observation a day, so its windows are bounded by the length of the feed.
    """
    days = Window.partitionBy("tconst").orderBy("feed_day")
    same = [F.col(c).eqNullSafe(F.lag(c).over(days)) for c in RATING_COLUMNS]
    turns = F.lag("feed_day").over(days).isNull() | ~(same[0] & same[1])
    numbered = observed.withColumn("_turns", turns).withColumn("_period", F.count_if("_turns").over(days))
    periods = numbered.groupBy("tconst", "_period").agg(
        F.min("feed_day").alias("valid_from"),
        *[F.first(c).alias(c) for c in RATING_COLUMNS],
        F.count("*").alias("observed_days"),
        F.array_sort(F.collect_list(F.struct("feed_day", "line_no", "file_name"))).alias("seen"),
    )
    follows = F.lead("valid_from").over(Window.partitionBy("tconst").orderBy("valid_from"))
    return periods.withColumn("valid_to", follows).select(*PERIOD_COLUMNS, "seen")


def _current_periods(spark: SparkSession, root: str) -> DataFrame | None:
    """The periods of each title from the last version that has it; None before the first one."""
    published = records(spark, root)
    if published.isEmpty():
        return None
    rows = spark.read.parquet(f"{root.rstrip('/')}/periods").join(F.broadcast(published.select("version")), "version", "left_semi")
    return rows.join(rows.groupBy("tconst").agg(F.max("version").alias("version")), ["tconst", "version"]).drop("version")


def extend_history(spark: SparkSession, ingested: DataFrame, root: str) -> None:
    """Take new feed rows into the history table under ``root``, whatever days they are from.

    Only titles with new rows are written: all their periods, rebuilt from the days on which each
    was seen, form a new version. So a late file corrects the past of its titles, and taking rows
    in twice or in another order gives the same history.
    """
    old, version = _current_periods(spark, root), next_version(spark, root)
    rows = ingested.select("tconst", "feed_day", "line_no", "file_name", *RATING_COLUMNS)
    if old is not None:
        touched = old.join(rows.select("tconst").distinct(), "tconst", "left_semi")
        known = touched.select("tconst", F.inline("seen"), *RATING_COLUMNS)
        rows = rows.unionByName(known)
    folder = f"periods/version={version}"
    rating_periods(observations(rows)).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{folder}")
    publish(spark, root, version, {"periods": folder})


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """(tconst, valid_from, valid_to, averageRating, numVotes, observed_days) as of now.

    ``valid_to`` is exclusive, and null for a title's last period.
    """
    current = _current_periods(spark, root)
    if current is None:
        raise ValueError(f"no history under {root}")
    return current.select(*PERIOD_COLUMNS)


def ratings_on(history: DataFrame, day: str) -> DataFrame:
    """(tconst, averageRating, numVotes) as they stood at the end of ``day``, an ISO date."""
    date = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))).select("tconst", *RATING_COLUMNS)


def rating_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The history of all feed files: first the punctual ones, then the late ones as a correction."""
    root, raw = out or scratch_path(spark, "rating_history"), raw_feed(spark, folder)
    files = file_manifest(raw).select("file_name", "late")
    rows = ingested_feed(raw).join(files, "file_name")
    extend_history(spark, rows.where(~F.col("late")), root)
    extend_history(spark, rows.where("late"), root)
    return read_history(spark, root)


def suspect_observations(observed: DataFrame, base: DataFrame, factor: int = 10) -> DataFrame:
    """Observations with more than ``factor`` times the title's typical votes, with all their columns.

    Typical is the median of all counts known of the title, the lower one of two: those of its
    observations and that of ``base``, if above 0. ``is_latest`` marks the title's last observed day.
    """
    counts = observed.select("tconst", "numVotes", "feed_day").unionByName(
        base.where("numVotes > 0").select("tconst", "numVotes", F.lit(None).cast("date").alias("feed_day"))
    )
    # The typical count is no less than the least one, so only titles whose counts are far apart have suspect ones.
    exact = lambda count: count.cast("decimal(20,0)")
    apart = counts.groupBy("tconst").agg(
        F.min("numVotes").alias("_least"), F.max("numVotes").alias("_most"), F.max("feed_day").alias("_last")
    ).where(exact(F.col("_most")) > exact(F.col("_least")) * factor)
    # A title has one count a day and that of the base, so its list is short.
    typical = counts.join(apart.where("_last is not null").select("tconst", "_last"), "tconst").groupBy("tconst", "_last").agg(
        F.array_sort(F.collect_list("numVotes")).alias("_counts")
    ).select(
        "tconst", "_last", F.get("_counts", F.expr("(size(_counts) - 1) div 2").cast("int")).alias("typical_votes")
    )
    far = exact(F.col("numVotes")) > exact(F.col("typical_votes")) * factor
    return observed.join(typical, "tconst").where(far).withColumn("is_latest", F.col("feed_day") == F.col("_last")).drop("_last")


def suspect_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values whose votes are more than ten times what is typical of the title."""
    found = suspect_observations(observations(ingested_feed(raw_feed(spark, folder))), base_ratings(spark, folder))
    return found.select("tconst", "feed_day", "numVotes", "typical_votes", "is_latest")
