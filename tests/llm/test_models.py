"""Languages and toxicity by held-out accuracy, neighbours by recall, and the pipeline as a whole."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import language, neighbours, queries, toxicity


def test_codewords_differ():
    for languages in (2, 3, 5, 7, 8, 30):
        code = language.codewords(languages)
        assert len({tuple(row) for row in code}) == languages
        assert (np.abs(code.sum(0)) < languages).all()


def test_languages_of_held_out_texts(spark, sf01):
    found = queries.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def plain_segments(scores: list[float], first: int = 0) -> list[tuple[int, int]]:
    """The best segment, then the best ones on either side of it."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    spans = [(sums[b] - sums[a], a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    _, a, b = max(spans)
    return [*plain_segments(scores[:a], first), (first + a, first + b - 1), *plain_segments(scores[b:], first + b)]


def test_segments_are_maximal():
    rng = np.random.default_rng(3)
    for _ in range(60):
        places = np.flatnonzero(rng.random(40) < 0.3)
        scores = rng.uniform(0.1, 2.0, len(places))
        whole = np.full(40, -0.37)
        whole[places] = scores
        assert [(a, b) for a, b, _ in toxicity.segments(places, scores, 0.37)] == plain_segments(whole.tolist())


def test_toxic_passages_are_found(spark, sentence):
    """Made-up texts in which invented words stand for insults."""
    rng = random.Random(7)
    insults = ["grobnik", "vextard", "smorlo", "pluggit"]
    rows = []
    for i in range(1200):
        words, bad = sentence(rng, rng.randint(20, 400)).split(), i % 4 == 0
        at = rng.randrange(len(words))
        rows.append((i, " ".join(words[:at] + (rng.choices(insults, k=4) if bad else []) + words[at:]), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.where("doc_id < 800"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 800"), model, keep={"toxic": F.col("toxic")}).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    passage = next(r for r in scored if r["toxic"])
    best = max(passage["passages"], key=lambda p: p["score"])
    found = rows[passage["doc_id"]][1][best["start"]: best["end"]].split()
    assert len(found) == 4 and set(found) <= set(insults)


def test_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((40, 24))[rng.integers(0, 40, 3000)] + rng.standard_normal((3000, 24))).round(3)
    vectors[77] = vectors[50]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(5000, None), (5050, [0.0] * 24), (5051, [float("nan")] * 24), (5052, [1.0, None] * 12), (None, [1.0] * 24), (5053, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found: dict[int, list] = {}
    for row in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert set(found) == set(range(0, 3000, 50))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in found.items():
        cosines = units @ units[query]
        cosines[query] = -2
        best = np.lexsort((np.arange(3000), -cosines))[:5]
        hits += len(set(best) & {i for i, _ in own})
        assert len(own) == 5 and all(abs(cosines[i] - score) < 1e-12 for i, score in own)
    assert hits >= 0.9 * 5 * len(found)
    assert found[50][0][0] == 77


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    some = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], schema)
    rows = neighbours.nearest_neighbours(some, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in rows] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).collect() == []


def test_pipeline_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf001)
        assert result.columns == docs.columns, name
        assert 0 < result.count() <= 2 * docs.count(), name
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.where("length between 1 and 2048").count() == packed.count() > 0


def test_pipeline_takes_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        assert result.count() == 0, name
        docs = result if "text" in result.columns else docs
