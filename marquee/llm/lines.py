"""Fuzzy line deduplication over a whole corpus.

Every line is a set of character shingles with a MinHash signature. Lines that agree on a band are
compared exactly, similar ones are joined into components by a distributed union-find, and only
the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.banding import similar_classes
from marquee.llm.tables import bind, sieved, stored
from marquee.llm.text_arrays import SpanHasher, is_space, lowered, mix, runs, salted, text_blocks

# Characters of a shingle, in bytes: eight make one 64-bit number.
SHINGLE_BYTES = 8
BANDS = 14
ROWS = 5


def line_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line number from 0, start, end) of the lines that hold more than white space."""
    starts, ends = runs(data != 10, offsets)
    if not len(starts):
        return starts, starts, starts, ends
    shown = np.add.reduceat(~is_space(data), starts, dtype=np.int64) > 0
    starts, ends = starts[shown], ends[shown]
    text = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    return text, breaks[starts] - breaks[offsets[text]], starts, ends


def character_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hash, line) for every eight-byte window of the lines; shorter lines have none."""
    counts = np.maximum(ends - starts - SHINGLE_BYTES + 1, 0)
    line = np.repeat(np.arange(len(starts)), counts)
    places = np.arange(len(line)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    if not len(places):
        return np.zeros(0, np.uint64), line
    windows = np.ndarray((len(data) - SHINGLE_BYTES + 1,), np.uint64, np.ascontiguousarray(data), strides=(1,))
    hashes = windows[places] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, line


def line_signatures(hashes: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """MinHash signatures by one permutation: its range is cut into parts, each with its own minimum.

    A part without a shingle takes over the value of the next part that has one.
    """
    size = BANDS * ROWS
    part = ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
    least = np.full(lines * size, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, line * size + part, hashes)
    least = least.reshape(lines, size)
    empty = least == np.iinfo(np.uint64).max
    gaps = np.flatnonzero(empty.any(1) & ~empty.all(1))
    own, open_parts = least[gaps], empty[gaps]
    column = np.where(open_parts, 2 * size, np.arange(size))
    ahead = np.minimum.accumulate(np.concatenate([column, column + size], 1)[:, ::-1], axis=1)[:, ::-1][:, :size]
    steps = (ahead - np.arange(size)).astype(np.uint64)
    least[gaps] = np.take_along_axis(own, ahead % size, 1) + steps * np.uint64(0xA24BAED4963EE407)
    return least


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, line number, hash of the line in lower case, band keys) for every line with a character."""
    for batch in batches:
        for first, _, data, offsets in text_blocks(batch.column(0)):
            data = lowered(data)
            text, number, starts, ends = line_runs(data, offsets)
            if not len(text):
                continue
            names = salted(SpanHasher(data)(starts, ends), 1)
            hashes, line = character_shingles(data, starts, ends)
            signature = line_signatures(hashes, line, len(text)).reshape(len(text), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(text), BANDS)).copy()
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
            banded = np.where(ends - starts >= SHINGLE_BYTES, BANDS, 0)
            bands = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(banded)]).astype(np.int32), keys[banded > 0].reshape(-1).view(np.int64)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(text + first)), pa.array(number.astype(np.int32)), pa.array(names.view(np.int64)), bands],
                names=["row", "number", "node", "bands"],
            )


def _line_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hash, line) for a block of lines, in lower case."""
    return character_shingles(lowered(data), offsets[:-1], offsets[1:])


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(row, dropped): for rows that lose lines, the numbers of those lines from 0, ascending.

    ``docs`` has (row, text). Two lines are linked if they are equal but for letter case, or share
    at least ``threshold`` of their distinct eight-byte shingles (found with a probability of 0.996
    at 0.8). Of all lines that links connect, the first one by row and number stays. Lines
    of white space are never dropped.
    """
    lines = stored(
        docs.select("text", "row").mapInArrow(_lines, "row long, number int, node long, bands array<long>"), "lines"
    )
    nodes = stored(
        lines.groupBy("node").agg(F.min(F.struct("row", "number")).alias("place"), F.any_value("bands").alias("bands")),
        "distinct-lines",
    )

    def lines_of(wanted: DataFrame) -> DataFrame:
        places = stored(sieved(nodes, wanted, ["node"]).join(wanted, "node").select("node", "place.*"), "compared-lines")
        # Each text is cut into its lines once, however many of them are wanted.
        cut = sieved(docs, places, ["row"]).select("row", F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
        return sieved(cut, places, ["row", "number"]).join(places, ["row", "number"]).select("node", F.col("line").alias("text"))

    classes = similar_classes(nodes.select("node", "bands"), lines_of, _line_shingles, threshold)
    kept = nodes.select("node", "place").join(classes, "node", "left").groupBy(F.coalesce("root", "node").alias("root")).agg(
        F.min("place").alias("place")
    )
    dropped = lines.select("row", "number").join(kept.select("place.*"), ["row", "number"], "left_anti")
    return dropped.groupBy("row").agg(F.array_sort(F.collect_list("number")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose numbers are in ``dropped``, an ascending array or null."""
    gap = lambda number, i: number - F.coalesce(F.get(dropped, i - 1), F.lit(-1)) - 1
    marks = F.array_join(F.transform(dropped, lambda number, i: F.concat(F.repeat(F.lit("+"), gap(number, i)), F.lit("-"))), "")
    stays = lambda marks, i: F.coalesce(F.get(marks, i), F.lit("+")) != "-"
    left = bind(F.split(marks, ""), lambda m: F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: stays(m, i)), "\n"))
    return F.when(dropped.isNull(), text).otherwise(left)


def drop_repeated_lines(docs: DataFrame, text: str = "text", threshold: float = 0.8, dropped: str = "n_dropped") -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of ``text``, and how many in column ``dropped``.

    Null and empty texts stay as they are; a text of which all lines are repeated becomes empty.
    ``docs`` is read more than once and its rows are matched by their place, so it has to be a
    stored table. A column that is called like ``dropped`` is replaced. See ``repeated_lines``.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    repeated = repeated_lines(numbered.select(F.col("_row").alias("row"), F.col(text).alias("text")), threshold)
    joined = numbered.join(repeated.select(F.col("row").alias("_row"), F.col("dropped").alias("_dropped")), "_row", "left")
    return joined.select(
        *[without_lines(F.col(text), F.col("_dropped")).alias(c) if c == text else F.col(c) for c in docs.columns if c != dropped],
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias(dropped),
    )
