"""Vectorised text primitives for Arrow batches: words, shingles and hashes as numpy arrays.

A block is the UTF-8 bytes of several texts laid end to end with the offsets where each text
starts. Every function handles a whole block at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17

_ODD = 0x9E3779B97F4A7C15
_BASE = 0x100000001B3
_WORD = np.zeros(256, bool)
_WORD[ord("0"): ord("9") + 1] = _WORD[ord("a"): ord("z") + 1] = _WORD[ord("A"): ord("Z") + 1] = True
_WORD[128:] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def salted(x: np.ndarray, salt: int) -> np.ndarray:
    """An independent 64-bit hash of ``x`` for each ``salt``."""
    return mix(x + np.uint64((salt + 1) * _ODD & 0xFFFFFFFFFFFFFFFF))


def unit(x: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to [0, 1)."""
    return (x >> np.uint64(11)).astype(np.float64) * (1.0 / (1 << 53))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < size."""
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SpanHasher:
    """Hashes of any byte spans of a block from one prefix sum; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        size = max(BLOCK_BYTES * 2, 1 << int(len(data) + 1).bit_length())
        up, self._down = _powers(size, base)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._down[starts])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, text offsets) for runs of rows of about ``limit`` bytes.

    Null texts are empty. A text longer than the limit is a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of marked bytes; a run never crosses a text's end."""
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(member))]
    begins, finishes = member.copy(), member.copy()
    begins[1:] &= ~member[:-1]
    finishes[:-1] &= ~member[1:]
    begins[inner] = member[inner]
    finishes[inner - 1] = member[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of letters and digits; bytes of characters beyond ASCII count as letters."""
    return runs(_WORD[data], offsets)


def space_separated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans between ASCII white space."""
    return runs(~_SPACE[data], offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def owners(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The text that each span lies in."""
    counts = np.diff(np.searchsorted(starts, offsets))
    return np.repeat(np.arange(len(offsets) - 1), counts)


def shingles(hashes: np.ndarray, owner: np.ndarray, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of each run of ``width`` words; a shorter text has one shingle of all its words."""
    counts = np.bincount(owner, minlength=texts)
    firsts = np.cumsum(counts) - counts
    factors = [np.uint64(pow(_ODD, k + 1, 1 << 64)) for k in range(width)]
    found, of = [], []
    if len(hashes) >= width:
        n = len(hashes) - width + 1
        full = np.flatnonzero(owner[:n] == owner[width - 1:])
        total = np.zeros(n, np.uint64)
        for k, factor in enumerate(factors):
            total += hashes[k: k + n] * factor
        found.append(total[full])
        of.append(owner[full])
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k, factor in enumerate(factors):
            there = counts[short] > k
            total[there] += hashes[firsts[short[there]] + k] * factor
        found.append(total)
        of.append(short)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix(np.concatenate(found)), np.concatenate(of)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z and the accented capitals of Latin-1 in lower case; lengths stay the same."""
    out = _LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 0x20
    return out


def ascii_lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    return _LOWER[data]


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, places): the words at the given spans, each followed by one space.

    Words i to k - 1 with one space in between are the bytes from ``places[i]`` to ``places[k] - 1``.
    """
    places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    source = np.arange(places[-1]) + np.repeat(starts - places[:-1], ends - starts + 1)
    out = np.append(data, np.uint8(0))[source]
    out[places[1:] - 1] = 32
    return out, places


def distinct_lists(found: np.ndarray, owner: np.ndarray, sets: int) -> pa.ListArray:
    """The different numbers of each set, given as parallel (number, set) arrays, as lists of signed numbers."""
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=sets))])
    return pa.ListArray.from_arrays(ends.astype(np.int32), found[new].view(np.int64))
