"""The corpus operators applied to whole tables; each query takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    importance, language, lines, mixing, near_duplicates, neighbours, packing, phrases, quality, secrets, simhash, toxicity, urls,
)
from marquee.sources.tables import read_table


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the fixed forms, and all spans.

    A document's source counts as the owner, and each language of a source as a repository.
    """
    docs = read_table(spark, folder, "documents")
    found = secrets.scan_secrets(
        docs, repository=F.concat_ws("/", "source", "lang"), owner="source"
    )
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secrets.FORMS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, with the verdict of the current policy."""
    rows = quality.ledger(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(F.col("failures"), version=1)).alias("base_failed"),
        quality.passes(F.col("failures")).alias("kept"), "failures",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: 150% of the corpus, weights 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


URL_RULES = (
    urls.UrlRule("com", "/", "allow"),
    urls.UrlRule("example.com", "/en/", "block"),
    urls.UrlRule("www.example.com", "/en/", "allow"),
    urls.UrlRule("net", "/es/", "block"),
    urls.UrlRule("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest listed rule or else by the language models."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = language.train_languages(docs.where(_fold(4) != 2))
    predicted = language.identify_languages(docs, model, keep={"held_out": _fold(4) == 2})
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


# Labelled documents that the toxicity model learns from, at most about this many.
TOXICITY_SAMPLE = 60_000


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where((_fold(5) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = TOXICITY_SAMPLE / max(labels.count(), TOXICITY_SAMPLE)
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample is bounded, so it can be broadcast and the texts stay where they are.
    model = toxicity.train_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    scored = toxicity.score_toxicity(docs, model, keep={"held_out": _fold(5) == 0})
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to, and which one of it to keep."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "first")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens; TOKENIZER_DIR names the vocabulary's folder."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document, or it, has already in similar form."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "n_dropped", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by cosine."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark texts."""
    weights = importance.importance_weights(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return importance.resample(weights)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand most sticky phrases of two to four words in every language."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and the group of documents that near fingerprints connect it to."""
    return simhash.simhash_components(read_table(spark, folder, "documents"))
