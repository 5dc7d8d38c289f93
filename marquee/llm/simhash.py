"""Near duplicates by SimHash, linked through a hierarchical index in Gray order.

A document's fingerprint has 64 bits; each is the majority among the hashes of its three-word
shingles. In the order of a Gray code, fingerprints that stand together share most of their bits.
The index takes the shared bits of a run of neighbours up into a node above them, and those of
neighbouring nodes into the next level. A search starts at the top and adds up the bits in which a
fingerprint differs from the nodes on its way; a node with too many is left out with all below it.

Two fingerprints with at most r different bits agree on one of r + 1 separate groups of bits. So they are
put in Gray order r + 1 times, each time with another group in front, and near ones share their first bits
in one of these orders. The orders are cut into blocks where the first bits change; every task indexes one
block at a time and searches it for the block's own fingerprints. However many blocks there are, a
fingerprint is in r + 1 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.components import connected_components
from marquee.llm.tables import stored
from marquee.llm.text_arrays import ascii_lowered, owners, space_separated, spaced_words, text_blocks

SHINGLE_WORDS = 3
SEED = 42
# Fingerprints in a block, unless more have the same first bits, and the most tasks that share the blocks.
BLOCK = 1 << 14
MOST_TASKS = 1 << 13
# Nodes or fingerprints below one node, and fingerprints that are searched for at a time.
FANOUT = 8
TOGETHER = 1 << 11

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_TOP = np.uint64(1 << 63)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For runs of ``counts`` hashes the number whose bits are set in more than half of the run; 0 for no hash."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
        first = np.cumsum(counts[some]) - counts[some]
        often = np.add.reduceat(bits, first, axis=0, dtype=np.int64) * 2 > counts[some].reshape(-1, 1)
        out[some] = np.packbits(often, axis=1).view("<u8").reshape(-1)
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order of the 64-bit Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, place): the Gray rank of each text's fingerprint, moved so that signed numbers keep its order."""
    for batch in batches:
        codes = np.zeros(len(batch), np.uint64)
        for first, last, data, offsets in text_blocks(batch.column(0)):
            starts, ends = space_separated(data, offsets)
            words = np.bincount(owners(starts, offsets), minlength=last - first)
            spaced, places = spaced_words(ascii_lowered(data), starts, ends)
            counts = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
            text = np.repeat(np.arange(last - first), counts)
            begin = np.arange(len(text)) + np.repeat(np.cumsum(words) - words - (np.cumsum(counts) - counts), counts)
            raw, end = spaced.tobytes(), places[begin + np.minimum(words, SHINGLE_WORDS)[text]] - 1
            hashes = [xxh64_intdigest(raw[a:b], SEED) for a, b in zip(places[begin].tolist(), end.tolist())]
            codes[first:last] = majority_bits(np.array(hashes, np.uint64), counts)
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array((gray_rank(codes) ^ _TOP).view(np.int64))], names=["key", "place"])


def fingerprint(place: Column) -> Column:
    """The fingerprint at a place, as a signed number."""
    rank = place.bitwiseXOR(F.lit(-(1 << 63)))
    return rank.bitwiseXOR(F.shiftrightunsigned(rank, 1))


class GrayIndex:
    """A hierarchy over fingerprints in Gray order: each node holds the bits that all below it have in common."""

    def __init__(self, codes: np.ndarray):
        pattern, fixed = codes, np.full(len(codes), _ALL)
        self.levels = []
        while True:
            first = np.arange(0, len(pattern), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & fixed, first)
            shared = ones | np.bitwise_and.reduceat(~pattern & fixed, first)
            top = len(pattern) <= FANOUT
            # An entry keeps only the bits that the node above it has not.
            above = np.zeros(len(pattern), np.uint64) if top else np.repeat(shared, FANOUT)[: len(pattern)]
            self.levels.insert(0, (pattern, fixed & ~above))
            if top:
                break
            pattern, fixed = ones, shared

    def search(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(code, entry): every entry that differs from a code in at most ``radius`` bits."""
        size = len(self.levels[0][0])
        code, node = np.repeat(np.arange(len(codes)), size), np.tile(np.arange(size), len(codes))
        differences = np.zeros(len(code), np.uint8)
        for depth, (pattern, own) in enumerate(self.levels):
            if depth:
                code, differences = np.repeat(code, FANOUT), np.repeat(differences, FANOUT)
                node = (node.reshape(-1, 1) * FANOUT + np.arange(FANOUT)).reshape(-1)
                there = node < len(pattern)
                code, node, differences = code[there], node[there], differences[there]
            differences = differences + np.bitwise_count((codes[code] ^ pattern[node]) & own[node])
            near = differences <= radius
            code, node, differences = code[near], node[near], differences[near]
        return code, node


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) for all numbers in ``a`` and ``b``; links a[i] - b[i] connect nodes to their least one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        a, b, low, high = (x[low < high] for x in (a, b, low, high))
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _codes(places: np.ndarray) -> np.ndarray:
    rank = places.view(np.uint64) ^ _TOP
    return rank ^ (rank >> np.uint64(1))


def _turned(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Each code with its first ``bits`` bits moved to its end."""
    bits = bits.astype(np.uint64)
    return (codes << bits) | (codes >> ((np.uint64(64) - bits) & np.uint64(63)))


def _orders(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """(turn, place): where each fingerprint stands in the Gray order of every turn."""
    width = 64 // (radius + 1)
    for batch in batches:
        codes = _codes(batch.column(0).to_numpy())
        for turn in range(radius + 1):
            turns = np.full(len(codes), turn, np.int32)
            places = (gray_rank(_turned(codes, turns * width)) ^ _TOP).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(turns), pa.array(places)], names=["turn", "place"])


def _links(batches: Iterator[pa.RecordBatch], radius: int, block: int) -> Iterator[pa.RecordBatch]:
    """(a, b) links that connect all near fingerprints with the same first bits in a turn; rows come in order."""
    width = 64 // (radius + 1)
    turns, places, waiting = [], [], 0

    def linked(turn: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
        for run in np.split(np.arange(len(turn)), np.flatnonzero(np.diff(turn)) + 1):
            codes = _codes(place[run])
            own = (gray_rank(_turned(codes, (64 - turn[run] * width) % 64)) ^ _TOP).view(np.int64)
            index = GrayIndex(codes)
            for first in range(0, len(run), TOGETHER):
                code, entry = index.search(codes[first: first + TOGETHER], radius)
                code, entry = code[code + first < entry] + first, entry[code + first < entry]
                a, b = forest(own[code], own[entry])
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    for batch in batches:
        turns.append(batch.column(0).to_numpy())
        places.append(batch.column(1).to_numpy())
        waiting += len(batch)
        if waiting >= block:
            turn, place = np.concatenate(turns), np.concatenate(places)
            lead = place >> (64 - width)
            cuts = np.flatnonzero((np.diff(lead) != 0) | (np.diff(turn) != 0)) + 1
            end = cuts[-1] if len(cuts) else 0
            if end:
                yield from linked(turn[:end], place[:end])
            turns, places, waiting = [turn[end:]], [place[end:]], 0
    if turns:
        yield from linked(np.concatenate(turns), np.concatenate(places))


def in_orders(nodes: DataFrame, radius: int) -> DataFrame:
    """(turn, place): every one of ``nodes`` (place) once in each of the ``radius`` + 1 orders."""
    return nodes.select("place").mapInArrow(partial(_orders, radius=radius), "turn int, place long")


def near_places(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all pairs of ``nodes`` (place, distinct) with at most ``radius`` different bits, 63 at most.

    Not every pair is returned: links that follow from others of the same task are left out.
    """
    tasks = min(-(-nodes.count() * (radius + 1) // BLOCK), MOST_TASKS)
    first_bits = F.shiftright("place", 64 - 64 // (radius + 1))
    ordered = in_orders(nodes, radius).repartitionByRange(max(tasks, 1), "turn", first_bits).sortWithinPartitions("turn", "place")
    return ordered.mapInArrow(partial(_links, radius=radius, block=BLOCK), "a long, b long")


def simhash_components(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``, repeated rows included.

    Words are separated by ASCII white space and A-Z count as lower case. A text with fewer than
    three words is one shingle; null texts and texts without words have the fingerprint 0.
    Fingerprints with at most ``radius`` different bits are linked, and ``component_id`` is the
    least key that links lead to; null keys count only where there is no other.
    """
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(text).alias("text"), F.col(key).alias("key"))
    signed = stored(rows.mapInArrow(_places, f"key {key_type}, place long"), "fingerprints")
    nodes = stored(signed.groupBy("place").agg(F.min("key").alias("key")), "distinct-fingerprints")
    roots = connected_components(near_places(nodes, radius)).select(F.col("node").alias("place"), "root")
    labelled = nodes.join(roots, "place", "left").withColumn("root", F.coalesce("root", "place"))
    least = labelled.groupBy("root").agg(F.min("key").alias("component_id"))
    components = stored(labelled.join(least, "root").select("place", "component_id"), "fingerprint-components")
    return signed.join(components, "place").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex(fingerprint(F.col("place"))), 16, "0")).alias("fingerprint"), "component_id"
    )
