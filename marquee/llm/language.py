"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One binary n-gram classifier per bit tells the languages
with a 1 there from those with a 0, and the text gets the language whose codeword has the least
loss over all bits. A few classifiers that err are outvoted by the rest, and a small difference
between the two best codewords marks a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import lowered, text_blocks

BUCKET_BITS = 15
# Neighbouring n-grams are not independent: a long text counts as at most this many of them.
EVIDENCE = 40
UNKNOWN = "und"

_LETTER = np.full(256, 32, np.uint8)
_LETTER[ord("a"): ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (+1 and -1) and each classifier's log-odds per n-gram bucket."""

    languages: tuple[str, ...]
    codes: np.ndarray
    odds: np.ndarray


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A +1/-1 matrix of languages by bits in which no two rows, and no two columns, say the same.

    Up to seven languages get all possible splits in two; more get random codewords of ten bits
    per doubling, the best of fifty draws by the least distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 1), np.float32)
    if languages <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, np.float32).T
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    draws = []
    while len(draws) < 50:
        code = rng.choice(np.array([1, -1], np.float32), (languages, bits))
        if (np.abs(code.sum(0)) < languages).all():
            apart = bits - code @ code.T
            np.fill_diagonal(apart, np.inf)
            draws.append((apart.min(), len(draws), code))
    return max(draws, key=lambda d: d[:2])[2]


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three-byte gram that ends at each byte; digits and signs count as spaces."""
    letters = _LETTER[lowered(data)].astype(np.uint32)
    code = letters.copy()
    code[1:] |= letters[:-1] << np.uint32(8)
    code[2:] |= letters[:-2] << np.uint32(16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, bucket, n) over the batches of one task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, _, data, offsets in text_blocks(batch.column(1)):
            buckets = gram_buckets(data)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                total = totals.setdefault(languages[first + i], np.zeros(1 << BUCKET_BITS, np.int64))
                total += np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS)
    for language, total in totals.items():
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(there), pa.string()), pa.array(there.astype(np.int32)), pa.array(total[there])],
            names=["language", "bucket", "n"],
        )


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2000) -> LanguageModel:
    """Learn from about ``per_language`` rows of each non-null language, chosen by hash of the text.

    The n-grams are counted in Spark; the driver gets one count per language and bucket.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("language"), F.col(text).alias("text"))
    sizes = rows.groupBy("language").count().collect()
    if not sizes:
        return LanguageModel((), codewords(0), np.zeros((1 << BUCKET_BITS, 1), np.float32))
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("language") == row["language"], per_language / row["count"]).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counted = chosen.mapInArrow(_gram_counts, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    languages = tuple(sorted(row["language"] for row in sizes))
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    found = counted.toPandas()
    place = {name: i for i, name in enumerate(languages)}
    counts[found["language"].map(place).to_numpy(int), found["bucket"].to_numpy()] += found["n"].to_numpy()
    likelihood = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(languages))
    mean = lambda side: side.T.astype(float) @ likelihood / np.maximum(side.sum(0), 1)[:, None]
    odds = np.log(mean(codes > 0)) - np.log(mean(codes < 0)) if len(languages) > 1 else np.zeros((1, 1 << BUCKET_BITS))
    return LanguageModel(languages, codes, np.ascontiguousarray(odds.T, np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(best language, its probability, the runner-up's) from the classifiers' margins, by logistic loss."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None]).sum(2)
    odds = np.exp(loss.min(1, keepdims=True) - loss)
    odds /= odds.sum(1, keepdims=True)
    best = odds.argmax(1)
    top = odds[np.arange(len(odds)), best]
    odds[np.arange(len(odds)), best] = 0
    return best, top, odds.max(1)


def identify_languages(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None
) -> DataFrame:
    """(key, kept columns..., lang_pred, score, ambiguous) for every row, from its whole text.

    Texts that are null or hold no letter, and all texts if the model knows no language, get
    ``und`` with score 0. ``keep`` names further columns to pass through.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            best = np.full(len(batch), len(names) - 1)
            score, second = np.zeros(len(batch)), np.zeros(len(batch))
            lettered = np.asarray(batch.column(1).fill_null(False)) & bool(model.languages)
            for first, last, data, offsets in text_blocks(batch.column(0)):
                full = np.flatnonzero(np.diff(offsets) > 0)
                if not len(full):
                    continue
                sums = np.add.reduceat(model.odds[gram_buckets(data)], offsets[full], axis=0, dtype=np.float64)
                size = np.diff(offsets)[full][:, None]
                full = full + first
                best[full], score[full], second[full] = decode(model, sums / size * np.minimum(size, EVIDENCE))
            best[~lettered], score[~lettered], second[~lettered] = len(names) - 1, 0, 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(names[best], pa.string()), pa.array(score), pa.array(second > score / 2)],
                schema=pa.schema([*list(batch.schema)[2:], ("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]),
            )

    rows = docs.select(
        F.col(text).alias("_text"), F.col(text).rlike(r"\p{L}").alias("_lettered"),
        F.col(key), *[column.alias(name) for name, column in keep.items()],
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return rows.mapInArrow(predict, f"{schema}, lang_pred string, score double, ambiguous boolean")
