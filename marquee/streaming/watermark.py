"""Per-day feed line counts that are final once a day closes.

The event time of a line is the start of its feed day in UTC, whatever the
session's time zone.  The watermark trails
the latest feed day seen by a lateness limit; a day's counts are emitted,
once, when the watermark passes the day's end, and lines of a day that
arrive after that are dropped instead of changing a published count.
Re-delivered files and repeated lines are removed by a deduplication whose
state is bounded by the same watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.feed import RAW_FEED_SCHEMA, parse_feed_lines


def feed_line_counts(raw_stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming counts per feed day: data lines, valid lines and bad lines."""
    parsed = parse_feed_lines(raw_stream).withColumn("event_time", F.timestamp_seconds(F.unix_date("feed_day") * F.lit(86400).cast("long")))
    lines = parsed.withWatermark("event_time", lateness).dropDuplicates(["file_name", "line_no", "event_time"])
    counts = lines.groupBy(F.window("event_time", "1 day").alias("day")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("error").isNull()).alias("valid_lines"),
        F.count_if(F.col("error").isNotNull()).alias("bad_lines"),
    )
    return counts.select(
        F.date_from_unix_date((F.unix_seconds("day.start") / 86400).cast("int")).alias("feed_day"), "lines", "valid_lines", "bad_lines"
    )


def run_feed_counts(
    spark: SparkSession,
    landing: str,
    out: str,
    lateness: str = "2 days",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Count the feed files now in ``landing`` into the Parquet table ``out``/counts.

    The file sink appends each closed day once; its metadata log and the
    checkpoint make a restart continue without repeating a day. Every batch
    opens and saves the state of all partitions, however few lines it has, so
    there are no more of them than tasks that can run at once.
    """
    # Files count as new whatever their date.
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    root = out.rstrip("/")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    # A stream keeps the settings that it was started with.
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        query = (
            feed_line_counts(reader.parquet(landing), lateness)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{root}/counts")
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{root}/counts")
