"""Order-preserving packing of documents into training sequences.

The documents of a task are one stream of token ids, and dynamic programming chooses where to cut
it into windows: at document ends, which is free, or at sentence ends, which costs a little, so
that padding and cut penalties together are least. The best earlier cut for each place comes from
a monotone queue, so the work is linear in the number of places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import text_blocks
from marquee.llm.tokens import PieceEncoder, piece_encoder

END_OF_TEXT = 1
# Cost of a cut, in padding tokens: at a sentence end, and anywhere in a sentence.
SENTENCE_CUT = 8
FREE_CUT = 64
# Within long sentences a cut is possible after this many tokens.
FREE_STEP = 128
# Windows that are planned together, and how many of the last are planned again with what follows.
PLANNED = 256
REPLANNED = 4


def best_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Ends of windows of at most ``size`` tokens, from 0 to the last place, at the least total cost.

    ``places`` ascend and lie at most ``size`` apart; a window costs its padding and the cost of
    the place where it ends. The queue holds earlier places in order, cheapest first.
    """
    places, costs = [0, *places.tolist()], [0, *costs.tolist()]
    came = [0] * len(places)
    queue, head = [0], 0
    keys = [0] * len(places)
    for i in range(1, len(places)):
        at = places[i]
        while places[queue[head]] < at - size:
            head += 1
        came[i] = best = queue[head]
        key = keys[best] + size + costs[i]
        keys[i] = key
        while len(queue) > head and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = came[i]
    return cuts[::-1]


def with_free_places(places: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add places within gaps that are longer than ``FREE_STEP``."""
    gaps = np.diff(places, prepend=0)
    extra = np.maximum((gaps - 1) // FREE_STEP, 0)
    if not extra.any():
        return places, costs
    number = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra)
    between = np.repeat(places - gaps, extra) + (number + 1) * FREE_STEP
    places = np.concatenate([places, between])
    order = np.argsort(places, kind="stable")
    return places[order], np.concatenate([costs, np.full(len(between), FREE_CUT)])[order]


def power_parts(begin: int, end: int) -> list[int]:
    """Cuts that divide a last, short window into powers of two, which need no padding."""
    cuts = []
    while begin < end:
        begin += 1 << (end - begin).bit_length() - 1
        cuts.append(begin)
    return cuts


class Packer:
    """Packs a stream of encoded texts; ``rows`` turns finished windows into pieces."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.ids, self.places, self.costs = [], [], []
        self.texts: list[tuple[object, int, int]] = []
        self.held = 0

    def add(self, key: object, ids: np.ndarray, sentence_ends: np.ndarray) -> None:
        """One text: its ids with the end mark, and the numbers of ids before each sentence's end."""
        self.texts.append((key, self.held, len(ids)))
        inner = sentence_ends[(sentence_ends > 0) & (sentence_ends < len(ids) - 1)]
        self.ids.append(ids)
        self.places.append(np.append(inner, len(ids)) + self.held)
        self.costs.append(np.append(np.full(len(inner), SENTENCE_CUT), 0))
        self.held += len(ids)

    def full(self) -> bool:
        return self.held >= PLANNED * self.size

    def rows(self, last: bool) -> list[tuple]:
        """(key, start, ids, text's ids, sequence, offset) of the pieces in finished windows."""
        if not self.held:
            return []
        ids = np.concatenate(self.ids)
        places, costs = np.concatenate(self.places), np.concatenate(self.costs)
        cuts = best_cuts(*with_free_places(places, costs), self.size)
        if last:
            final = cuts[-2] if len(cuts) > 1 else 0
            if cuts[-1] - final < self.size:
                cuts[-1:] = power_parts(final, cuts[-1])
        else:
            cuts = cuts[:-REPLANNED]
        done, out, text = cuts[-1], [], 0
        begin = 0
        for end in cuts:
            at = begin
            while at < end:
                key, first, length = self.texts[text]
                stop = min(end, first + length)
                out.append((key, at - first, ids[at:stop], length, self.sequence, at - begin))
                at = stop
                text += at == first + length
            begin, self.sequence = end, self.sequence + 1
        self.texts = [(key, first - done, length) for key, first, length in self.texts[text:]]
        rest = places > done
        self.ids, self.places, self.costs, self.held = [ids[done:]], [places[rest] - done], [costs[rest]], len(ids) - done
        return out


def encoded_texts(column: pa.Array, encoder: PieceEncoder) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, ids with the end mark, ids before each sentence end) for every text."""
    mark = np.array([END_OF_TEXT], np.uint32)
    stops = np.array([*b".!?\n"], np.uint8)
    for first, last, data, offsets in text_blocks(column):
        ids, sizes, ends = encoder.encode(data, offsets)
        after = np.cumsum(sizes)
        closes = np.isin(data[ends - 1], stops)
        bounds = np.searchsorted(ends, offsets, "right")
        for i in range(last - first):
            own = slice(bounds[i], bounds[i + 1])
            begin = after[bounds[i] - 1] if bounds[i] else 0
            end = after[bounds[i + 1] - 1] if bounds[i + 1] else 0
            yield first + i, np.concatenate([ids[begin:end], mark]), after[own][closes[own]] - begin


def pack_documents(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", size: int = 2048, with_ids: bool = False
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens.

    (key, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]): ``length`` ids from
    ``start`` of the document lie at ``offset`` of the sequence. A document is the ids of its text
    and the end mark; null and empty texts are the mark alone, and repeated rows are documents of
    their own. Every id lies in exactly one piece. Documents keep the order in which their task
    reads them. A sequence stays in one task, so nothing is shuffled, and the last window of a
    task is divided into powers of two. ``vocabulary`` is a file that every worker can read.
    """
    key_field = docs.select(key).schema[0]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, key_type = piece_encoder(vocabulary), Packer(size, TaskContext.get().partitionId() << 32), None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            keys, starts, ids, totals, sequences, offsets = zip(*rows)
            columns = {
                key: pa.array(keys, key_type), "start": pa.array(starts, pa.int64()),
                "length": pa.array(map(len, ids), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(own.astype("<u4").tobytes()) for own in ids], pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()), "sequence_id": pa.array(sequences, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
            if with_ids:
                lengths = np.concatenate([[0], np.cumsum([len(own) for own in ids])]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(lengths, np.concatenate(ids).astype(np.int32))
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            key_type, keys = batch.schema.types[0], batch.column(0).to_pylist()
            for row, ids, sentence_ends in encoded_texts(batch.column(1), encoder):
                packer.add(keys[row], ids, sentence_ends)
                if packer.full():
                    yield batch_of(packer.rows(last=False))
        if packer.held:
            yield batch_of(packer.rows(last=True))

    schema = f"`{key}` {key_field.dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(key), F.col(text)).mapInArrow(packed, schema + ", ids array<int>" * with_ids)
