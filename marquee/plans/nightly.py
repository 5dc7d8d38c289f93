"""The nightly job: from new ratings files to a published report on current numbers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.feed import current_top, latest_ratings, merge_ratings, positions
from marquee.plans.history import observations, suspect_observations
from marquee.plans.report import ranked_report
from marquee.session import persist_sized
from marquee.sinks.csv import write_csv
from marquee.sinks.versions import next_version, publish
from marquee.sources.tables import Catalog
from marquee.streaming.feed_ingest import ingested, run_feed_ingest


def refresh_report(
    spark: SparkSession,
    landing: str,
    state: str,
    catalog: Catalog,
    output: str,
    n: int = 10,
    credit_threshold: int = 1,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Take in the feed files of ``landing``, update the ratings and publish the report to ``output``.

    Every feed file is taken in once, and bad lines go to quarantine (see ``feed_ingest``, whose
    tables lie in ``<state>/feed``). Values with far too many votes are held back: each title takes
    its latest value that is not. The new ratings and the values held back become a version of the
    tables ``ratings`` and ``suspects`` under ``state``. The report is a CSV folder with a header, and
    its first ten rows are printed. ``position`` counts all winners, also those without a title
    row, which the report lacks; ``previous_position`` is the place by the catalog's own ratings.

    A run that stopped is started again with the same arguments, and a run without new files
    publishes the same report.
    """
    run_feed_ingest(spark, landing, f"{state.rstrip('/')}/feed", max_files_per_batch=max_files_per_batch)
    version = next_version(spark, state)
    folders = {name: f"{name}/{version:09d}" for name in ("suspects", "ratings")}
    paths = {name: f"{state.rstrip('/')}/{folder}" for name, folder in folders.items()}

    base = catalog.ratings.select("tconst", "averageRating", "numVotes").distinct()
    # Both tables come from the observations of the whole feed, so these are made once.
    observed = persist_sized(observations(ingested(spark, f"{state.rstrip('/')}/feed")))
    try:
        suspect_observations(observed, base).write.mode("overwrite").parquet(paths["suspects"])
        held = spark.read.parquet(paths["suspects"]).select("tconst", "feed_day")
        sound = observed.join(held, ["tconst", "feed_day"], "left_anti")
        merge_ratings(base, latest_ratings(sound)).write.mode("overwrite").parquet(paths["ratings"])
    finally:
        observed.unpersist()
    publish(spark, state, version, folders)

    ratings = spark.read.parquet(paths["ratings"])
    places = current_top(ratings, catalog.basics, n).select("tconst", "position")
    before = positions(base).select("tconst", F.col("position").cast("bigint").alias("previous_position"))
    lists = ranked_report(replace(catalog, ratings=ratings), n, 500, credit_threshold)
    report = lists.join(places, "tconst").join(before, "tconst", "left").select(
        "position", "tconst", "primaryTitle", "rankingScore", "mostCreditedPersons", "differentTitles", "previous_position"
    )
    # At most n rows, so they are computed once and kept for the file, the preview and the caller.
    report = report.orderBy("position").persist()
    write_csv(report, output, order=["position"], single_file=True)
    report.show(10, truncate=False)
    return report
