"""Phrase collocations by Rabin-Karp fingerprints.

Prefix polynomials over the bytes of a block of texts give every run of words its fingerprint.
Fingerprints are counted for single words first, then for two words and more, where a run counts
only if both runs of one word less in it are frequent: otherwise it cannot be frequent itself. In the
last pass over the texts each frequent fingerprint points to one occurrence in its block, the others
are compared with its text, and only then phrases become strings, by which they are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.text_arrays import SpanHasher, ascii_lowered, owners, runs, salted, spaced_words, text_blocks
from marquee.operators.ranking import top_n_per_group

UNKNOWN = "und"
# A sieve has one bit for each of this many slots, whatever the data; a frequent fingerprint sets the bit of its slot.
SLOT_BITS = 26
# Fingerprints that a task gathers before it counts them, and bytes of text in a block.
GATHERED = 1 << 21
BLOCK_BYTES = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


def passes(fingerprints: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be frequent: false only for those that are not."""
    slot = fingerprints >> np.uint64(64 - SLOT_BITS)
    return (sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


class WordBlock:
    """The words of a block of texts; a run of words is named by its first word and lies in one piece of a text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        data = ascii_lowered(data)
        starts, ends = runs(~_GAP[data], offsets)
        self.owner = owners(starts, offsets)
        piece = np.concatenate([[0], np.cumsum(_BREAK[data])])[starts]
        self._joined = np.append((np.diff(self.owner) == 0) & (np.diff(piece) == 0), False)[: len(starts)]
        self._data, self._places = spaced_words(data, starts, ends)
        self._hash = SpanHasher(self._data)
        self._language = languages[self.owner]
        self._windows = np.ndarray((len(self._data) + 1,), "<u8", np.append(self._data, np.zeros(8, np.uint8)), strides=(1,))

    def fingerprints(self, first: np.ndarray, width: int) -> np.ndarray:
        """One number for each run of ``width`` words and its text's language."""
        return salted(self._hash(self._places[first], self._places[first + width] - 1) ^ self._language[first], width)

    def runs(self, width: int, sieves: Sequence[np.ndarray]) -> np.ndarray:
        """All runs of ``width`` words in which no run is ruled out by the sieve for its length."""
        first = np.arange(len(self.owner))
        for size in range(1, width + 1):
            if size > 1:
                first = first[:-1][np.diff(first) == 1]
            if size == 2:
                first = first[self._joined[first]]
            if size <= len(sieves):
                first = first[passes(self.fingerprints(first, size), sieves[size - 1])]
        return first

    def same(self, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
        """Whether runs ``a`` and ``b`` have the same text and language, by all their bytes."""
        left = self._places[a + width] - self._places[a]
        equal = (left == self._places[b + width] - self._places[b]) & (self._language[a] == self._language[b])
        open_runs, step = np.flatnonzero(equal), 0
        while len(open_runs):
            rest = left[open_runs] - step
            unread = np.maximum(8 - rest, 0).astype(np.uint64) * np.uint64(8)
            one, other = (self._windows[self._places[x[open_runs]] + step] << unread for x in (a, b))
            equal[open_runs[one != other]] = False
            open_runs, step = open_runs[(one == other) & (rest > 8)], step + 8
        return equal

    def texts(self, first: np.ndarray, width: int) -> pa.Array:
        """The runs as strings, with one space between words."""
        start = self._places[first]
        size = self._places[first + width] - 1 - start
        ends = np.concatenate([[0], np.cumsum(size)])
        data = self._data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, WordBlock]]:
    """(first row, words) of the blocks of a batch of (text, language, hash of the language)."""
    languages = batch.column(2).to_numpy().view(np.uint64)
    for first, last, data, offsets in text_blocks(batch.column(0), BLOCK_BYTES):
        yield first, WordBlock(data, offsets, languages[first:last])


def _counts(batches: Iterator[pa.RecordBatch], width: int, sieves: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(fingerprint, n) of the runs of ``width`` words."""
    def counted() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["fingerprint", "n"])

    gathered, size = [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for _, words in _blocks(batch):
            gathered.append(words.fingerprints(words.runs(width, sieves), width))
            size += len(gathered[-1])
            if size >= GATHERED:
                yield counted()
                gathered, size = [np.zeros(0, np.uint64)], 0
    yield counted()


def _phrases(batches: Iterator[pa.RecordBatch], longest: int, sieves: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, words, n) of the runs that may be frequent; a null phrase counts all words of a block's language."""
    names = ["lang", "phrase", "words", "n"]
    for batch in batches:
        for begin, block in _blocks(batch):
            of = lambda run: batch.column(1).take(pa.array(begin + block.owner[run]))
            _, one, n = np.unique(block._language, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([of(one), pa.nulls(len(n), pa.string()), pa.array(np.ones(len(n), np.int32)), pa.array(n)], names=names)
            for width in range(1, longest + 1):
                first = block.runs(width, sieves)
                while len(first):
                    _, index, group = np.unique(block.fingerprints(first, width), return_index=True, return_inverse=True)
                    pointed = first[index]
                    same = block.same(first, pointed[group], width)
                    n = np.bincount(group[same], minlength=len(pointed))
                    size = pa.array(np.full(len(n), width, np.int32))
                    yield pa.RecordBatch.from_arrays([of(pointed), block.texts(pointed, width), size, pa.array(n)], names=names)
                    # Other texts with the same fingerprint get their own pointers.
                    first = first[~same]


def frequent_sieve(texts: DataFrame, width: int, sieves: Sequence[np.ndarray], fewest: int) -> np.ndarray:
    """The slots of all runs of ``width`` words that occur ``fewest`` times or more."""
    counts = texts.mapInArrow(partial(_counts, width=width, sieves=sieves), "fingerprint long, n long")
    frequent = counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)
    slot = F.shiftrightunsigned("fingerprint", 64 - SLOT_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    cells = frequent.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    sieve = np.zeros(1 << SLOT_BITS - 6, np.uint64)
    sieve[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return sieve


def phrase_counts(docs: DataFrame, longest: int, fewest: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """Stored (lang, phrase, words, n): all runs of up to ``longest`` words that occur ``fewest`` times or more.

    The row without a phrase has the number of all words of the language. Occurrences may overlap.
    """
    language = F.coalesce(F.col(lang), F.lit(UNKNOWN))
    texts = docs.select(F.col(text).alias("text"), language.alias("lang"), F.xxhash64(language).alias("hash"))
    sieves = []
    for width in range(1, longest + 1):
        sieves.append(frequent_sieve(texts, width, sieves, fewest))
    found = texts.mapInArrow(partial(_phrases, longest=longest, sieves=sieves), "lang string, phrase string, words int, n long")
    totals = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return stored(totals.where(F.col("phrase").isNull() | (F.col("n") >= fewest)), "phrase-counts")


def collocations(
    docs: DataFrame, longest: int = 4, fewest: int = 30, covered: int = 80, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` most sticky phrases of every language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and
    tabs; A-Z count as lower case, null texts are empty and a null language is ``und``. A phrase has
    2 to ``longest`` words and occurs ``a`` times, ``fewest`` at least. Cut in two parts that occur
    ``l`` and ``r`` times, it scores two million times a / (l + r), rounded down, for the lowest cut,
    the first one of equals. A phrase is left out if a longer one around it occurs at least
    ``covered`` percent as often. ``n`` is the number of words of the language. Equal scores go to
    the more frequent phrase, then to the first by its bytes.
    """
    counts = phrase_counts(docs, longest, fewest, text, lang)
    known = counts.where("phrase is not null").select("lang", "phrase", "n")
    phrases = counts.where("phrase is not null and words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))
    run = lambda start, size: F.array_join(F.slice("parts", start, size), " ")

    def part(name: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = phrases.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(1, F.col("k")).alias("head"), run(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("words > 2").select("lang", "a", "words", "parts", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    longer = longer.select("lang", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    longer = longer.groupBy("lang", run(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"around is null or 100 * cast(around as decimal(20, 0)) < {covered} * cast(a as decimal(20, 0))")
    )
    order: list[Column] = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    ranked = top_n_per_group(free, ["lang"], top, order, "rank")
    words = counts.where("phrase is null").select("lang", "n")
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
