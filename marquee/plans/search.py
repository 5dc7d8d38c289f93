"""Finding titles by their names: a word index, and titles that were probably entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import fold_label, nfc
from marquee.session import scratch_path
from marquee.sources.tables import read_table

INDEX_SCHEMA = "word string, tconst string, labels long, in_primary boolean, slot int"
# Folders of the word index; a word lies in one of them.
INDEX_SLOTS = 64
# Titles with more pairs of a label and a person than this are matched label by label.
MOST_PAIRS = 10_000


def title_labels(basics: DataFrame, akas: DataFrame) -> DataFrame:
    """(tconst, label, is_primary): every distinct name of each title in ``basics``, as stored."""
    own = basics.select("tconst", F.inline(F.array(
        F.struct(F.col("primaryTitle").alias("label"), F.lit(True).alias("is_primary")),
        F.struct(F.col("originalTitle").alias("label"), F.lit(False).alias("is_primary")),
    )))
    others = akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("label"), F.lit(False).alias("is_primary"))
    others = others.where(F.col("label").isNotNull()).distinct().join(basics.select("tconst"), "tconst", "left_semi")
    named = own.where(F.col("label").isNotNull()).unionByName(others)
    return named.groupBy("tconst", "label").agg(F.bool_or("is_primary").alias("is_primary"))


def word_index(labels: DataFrame) -> DataFrame:
    """(word, tconst, labels, in_primary): in how many labels of a title each word occurs.

    A word is a run of letters, combining marks and numbers, in NFC and lower case.
    """
    found = F.regexp_extract_all(F.lower(nfc(F.col("label"))), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))
    words = labels.select("tconst", "is_primary", F.explode(F.array_distinct(found)).alias("word"))
    return words.groupBy("word", "tconst").agg(F.count("*").alias("labels"), F.bool_or("is_primary").alias("in_primary"))


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_SLOTS)).cast("int")


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the index by word: each slot is a folder, and its files follow each other in word order.

    A very frequent word is spread over several files, in the order of its titles.
    """
    slotted = index.withColumn("slot", _slot(F.col("word")))
    ordered = slotted.repartitionByRange("slot", "word", "tconst").sortWithinPartitions("slot", "word", "tconst")
    ordered.write.mode("overwrite").partitionBy("slot").parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word, given in lower case; reads the word's folder only, and there the row groups around it."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path).where((F.col("slot") == _slot(F.lit(word))) & (F.col("word") == word)).drop("slot")


def title_word_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the word index over all names of all titles, and return it."""
    target = path or scratch_path(spark, "title_words")
    labels = title_labels(read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_akas"))
    write_word_index(word_index(labels), target)
    return spark.read.parquet(target).drop("slot")


def shared_names(names: DataFrame) -> DataFrame:
    """The rows of ``names`` (tconst, label, ...; each pair once) whose label several titles have.

    Other labels match nothing, so they need not be repeated for every person of their title.
    """
    shared = names.groupBy("label").agg(F.count("*").alias("n")).where("n > 1").select("label")
    return names.join(shared, "label", "left_semi")


def duplicate_titles(basics: DataFrame, akas: DataFrame, credits: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """(tconst_a, tconst_b, shared_labels, shared_people, same_type) for titles that look like the same work.

    Such titles have a folded label and a credited person in common, and known years at most one
    apart. They are matched on label, person and year at once, so that neither a frequent label nor
    a busy person alone brings titles together. A title with more than ``most_pairs`` pairs of a
    label and a person would take too many rows for that. There are few of them, and each meets the
    titles that share a label with it, whose people are then compared with its own.
    """
    titles = basics.where(F.col("startYear").isNotNull()).select("tconst", "titleType", F.col("startYear").alias("year"))
    names = title_labels(basics, akas).select("tconst", fold_label(F.col("label")).alias("label"))
    names = names.where(F.col("label").isNotNull()).distinct().join(titles.select("tconst", "year"), "tconst")
    people = credits.select("tconst", "nconst").where(F.col("nconst").isNotNull()).distinct()

    sizes = names.groupBy("tconst").agg(F.count("*").alias("n")).join(people.groupBy("tconst").agg(F.count("*").alias("m")), "tconst")
    large = sizes.where(F.col("n") * F.col("m") > most_pairs).select("tconst")

    both = shared_names(names).join(large, "tconst", "left_anti").join(people, "tconst")
    # The older title of a pair looks for the other one in the two-year spans of its own and the next year.
    span = lambda year: F.shiftright(year, 1)
    older = both.select(
        "label", "nconst", F.col("tconst").alias("older"), F.col("year").alias("since"),
        F.explode(F.array_distinct(F.array(span(F.col("year")), span(F.col("year") + 1)))).alias("span"),
    )
    small = both.withColumn("span", span(F.col("year"))).join(older, ["label", "nconst", "span"])
    small = small.where("year = since + 1 or (year = since and older < tconst)")
    small = small.groupBy(F.least("older", "tconst").alias("tconst_a"), F.greatest("older", "tconst").alias("tconst_b")).agg(
        F.count_distinct("label").alias("shared_labels"), F.count_distinct("nconst").alias("shared_people")
    )

    ours = names.join(large, "tconst", "left_semi").select(F.col("tconst").alias("ours"), "label", F.col("year").alias("our_year"))
    met = ours.join(names, "label").where((F.col("ours") != F.col("tconst")) & (F.abs(F.col("year") - F.col("our_year")) <= 1))
    met = met.groupBy("ours", "tconst").agg(F.count("*").alias("shared_labels"))
    our_people = people.join(large, "tconst", "left_semi").select(F.col("tconst").alias("ours"), "nconst")
    met = met.join(people, "tconst").join(our_people, ["ours", "nconst"]).groupBy("ours", "tconst", "shared_labels").agg(F.count("*").alias("shared_people"))
    # Two large titles meet each other twice, with the same counts.
    met = met.select(F.least("ours", "tconst").alias("tconst_a"), F.greatest("ours", "tconst").alias("tconst_b"), "shared_labels", "shared_people").distinct()

    kind = lambda side: titles.select(F.col("tconst").alias(f"tconst_{side}"), F.col("titleType").alias(f"_type_{side}"))
    return small.unionByName(met).join(kind("a"), "tconst_a").join(kind("b"), "tconst_b").select(
        "tconst_a", "tconst_b", "shared_labels", "shared_people", F.col("_type_a").eqNullSafe(F.col("_type_b")).alias("same_type")
    )


def duplicate_title_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of catalog titles for an editor to review, since they may be one work entered twice."""
    return duplicate_titles(*(read_table(spark, folder, name) for name in ("title_basics", "title_akas", "title_principals")))
