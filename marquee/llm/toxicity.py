"""Toxic passages by maximum-scoring segments.

Words get log-odds between toxic and other documents, with a Dirichlet prior taken from the
words' overall use, and only clearly toxic words keep a positive score; every other word costs a
little. A linear scan then finds all segments of a text that score best on their own, so the
passage is found whatever surrounds it. How high the best segment of a harmless text of the same
length gets is an extreme value; a document's score says how far its passages exceed that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import SpanHasher, lowered, owners, text_blocks, word_runs

# What a word that is not toxic takes from a segment.
GAP_COST = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic words (sorted hashes) with scores, the extreme-value fit and the final calibration."""

    words: np.ndarray
    scores: np.ndarray
    location: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = -3.0


def segments(places: np.ndarray, scores: np.ndarray, gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first place, last place, score), in text order.

    ``places`` are the word positions of the positive scores; every other position scores
    ``-gap_cost``. Each new word joins an earlier segment as long as the joint segment scores
    more than either alone. Every segment knows the nearest earlier one that starts from a lower
    sum, the only one it could join, so the others are never looked at and the scan is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= (place - last - 1) * gap_cost
        begin, left, right = place, total, total + score
        total, last = right, place
        lower = len(found) - 1
        while lower >= 0:
            first, _, low, high, before = found[lower]
            if low >= left:
                lower = before
            elif high < right:
                begin, left = first, low
                del found[lower:]
                lower = before
            else:
                break
        found.append((begin, place, left, right, lower))
    return [(first, end, high - low) for first, end, low, high, _ in found]


def _hashed_words(column: pa.Array) -> Iterator[tuple]:
    """Per block of texts: first row, offsets, bytes, word spans, word hashes and each word's text."""
    for first, _, data, offsets in text_blocks(column):
        data = lowered(data)
        starts, ends = word_runs(data, offsets)
        yield first, offsets, data, starts, ends, SpanHasher(data)(starts, ends), owners(starts, offsets)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word hash, toxic texts, other texts) with each word of a text counted once."""
    for batch in batches:
        toxic = np.asarray(batch.column(0)).astype(bool)
        for first, _, _, _, _, hashes, owner in _hashed_words(batch.column(1)):
            once = np.unique(np.stack([hashes, owner.astype(np.uint64)]), axis=1) if len(hashes) else np.zeros((2, 0), np.uint64)
            words, at = np.unique(once[0], return_inverse=True)
            flags = toxic[first + once[1].astype(np.int64)]
            bad, good = (np.bincount(at, weights, len(words)).astype(np.int64) for weights in (flags, ~flags))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(good)], names=["word", "bad", "good"])


def best_segments(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Per text: number of words, best segment score and all segments with code point positions."""
    n_words, best = np.zeros(len(column)), np.zeros(len(column))
    passages: list[list[dict]] = [[] for _ in range(len(column))]
    for first, offsets, data, starts, ends, hashes, owner in _hashed_words(column):
        counts = np.bincount(owner, minlength=len(offsets) - 1)
        n_words[first: first + len(counts)] = counts
        if not len(hashes) or not len(model.words):
            continue
        place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        hits = np.flatnonzero(model.words[place] == hashes)
        begins = np.cumsum(counts) - counts
        for text in np.unique(owner[hits]):
            own = hits[np.searchsorted(owner[hits], text): np.searchsorted(owner[hits], text, "right")]
            found = segments(own - begins[text], model.scores[place[own]])
            points = np.cumsum((data[offsets[text]: offsets[text + 1]] & 0xC0) != 0x80)
            at = lambda byte: int(points[byte - offsets[text] - 1]) if byte > offsets[text] else 0
            passages[first + text] = [
                {"start": at(starts[begins[text] + a]), "end": at(ends[begins[text] + b]), "score": score} for a, b, score in found
            ]
            best[first + text] = max(score for _, _, score in found)
    return n_words, best, passages


def excess(n_words: np.ndarray, best: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """How many scales the best segment lies above what harmless texts of that length reach."""
    return (best - model.location) / model.scale - np.log1p(n_words / 1000)


def probability(n_words: np.ndarray, best: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * excess(n_words, best, model) + model.intercept, -30, 30)))


def train_toxicity(
    labelled: DataFrame, text: str = "text", toxic: str = "toxic", prior: float = 2.0, significance: float = 20.0
) -> ToxicityModel:
    """Learn from ``labelled``, a sample of bounded size with a 0/1 column ``toxic``.

    A word's log-odds are those of the texts that use it, with ``prior`` texts of the average mix
    added. It is kept if the log-likelihood ratio against that mix exceeds ``significance`` (20:
    about one harmless word in 100,000 gets in by chance). Repeated texts count once. The driver gets the toxic words, and two numbers for each sampled text.
    """
    rows = labelled.where(F.col(toxic).isNotNull() & F.col(text).isNotNull()).select(
        F.col(toxic).cast("int").alias("toxic"), F.col(text).alias("text")
    )
    rows = rows.dropDuplicates(["text"])
    counts = rows.mapInArrow(_word_counts, "word long, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    sums = counts.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")).first()
    all_bad, all_good = float(sums["all_bad"] or 0), float(sums["all_good"] or 0)
    if not all_bad or not all_good:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    bad, good, rate = F.col("bad"), F.col("good"), all_bad / (all_bad + all_good)
    score = F.log((bad + prior * rate) / (good + prior * (1 - rate))) - float(np.log(rate / (1 - rate)))
    surprise = lambda n, share: F.when(n > 0, 2 * n * F.log(n / ((bad + good) * share))).otherwise(0.0)
    evidence = surprise(bad, rate) + surprise(good, 1 - rate)
    kept = counts.where((score > 1) & (evidence > significance)).select("word", score.alias("score")).toPandas()
    words = kept["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = ToxicityModel(words[order], kept["score"].to_numpy(float)[order])

    def maxima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, best, _ = best_segments(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(best)], names=["toxic", "n_words", "best"])

    seen = rows.mapInArrow(maxima, "toxic int, n_words double, best double").toPandas()
    return calibrate(model, seen["toxic"].to_numpy(bool), seen["n_words"].to_numpy(), seen["best"].to_numpy())


def calibrate(model: ToxicityModel, toxic: np.ndarray, n_words: np.ndarray, best: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value distribution of harmless texts' maxima, then a logistic curve over the excess."""
    quiet = best[~toxic]
    scale = max(float(quiet.std()) * np.sqrt(6) / np.pi, 0.5)
    fitted = ToxicityModel(model.words, model.scores, float(quiet.mean()) - 0.5772 * scale, scale)
    x = np.stack([np.clip(excess(n_words, best, fitted), -10, 10), np.ones(len(best))], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (toxic - p) - 1e-3 * weights)
        weights += np.clip(step, -2, 2)
    return ToxicityModel(fitted.words, fitted.scores, fitted.location, scale, max(float(weights[0]), 1e-3), float(weights[1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None
) -> DataFrame:
    """(key, kept columns..., score, passages) for every row, from its whole text.

    ``score`` is the probability that the text is toxic; ``passages`` lists (start, end, score)
    of every maximal toxic segment in code points. Null and empty texts have no passage and the
    score of a harmless text.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, best, passages = best_segments(batch.column(0), shared.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(probability(n_words, best, shared.value)), pa.array(passages, pa.list_(passage))],
                schema=pa.schema([*list(batch.schema)[1:], ("score", pa.float64()), ("passages", pa.list_(passage))]),
            )

    rows = docs.select(F.col(text).alias("_text"), F.col(key), *[column.alias(name) for name, column in keep.items()])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(scored, f"{schema}, score double, passages array<struct<start:long,end:long,score:double>>")
