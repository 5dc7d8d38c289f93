"""Byte-level BPE token ids for blocks of texts.

A text is cut where the tokenizer's own splitting pattern is sure to cut, and every distinct piece
is encoded once: its ids go to a table of fixed size that later blocks and tasks of the same
Python worker look up in bulk.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from marquee.llm.text_arrays import SpanHasher, is_space

# The splitting pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLOT_BITS = 21
# Pieces with more ids than this are encoded each time.
ROOM = 6

_LETTER = np.zeros(256, bool)
_LETTER[ord("A"): ord("Z") + 1] = _LETTER[ord("a"): ord("z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[[*b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~0123456789']] = True


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder:
    """Token ids by a byte-level BPE vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        self._special = {content.encode(): i for content, i in special.items()}
        vocabulary, value = spec["model"]["vocab"], _byte_values()
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self._encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self._sizes = np.zeros(1 << SLOT_BITS, np.uint8)
        self._ids = np.zeros((1 << SLOT_BITS, ROOM), np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, ids per piece, end byte of each piece) of a block; no piece crosses a text's end."""
        raw = data.tobytes()
        starts = self._around_special(raw, piece_starts(data, offsets), offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = SpanHasher(data)(starts, ends)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != hashes)
        fresh: dict[int, list[int]] = {}
        if len(missing):
            for i, key in zip(missing.tolist(), hashes[missing].tolist()):
                if key not in fresh:
                    piece = raw[starts[i]: ends[i]]
                    own = self._special.get(piece)
                    fresh[key] = self._encoding.encode_ordinary(piece.decode("utf-8", "replace")) if own is None else [own]
        sizes = self._sizes[slots].astype(np.int64)
        if fresh:
            sizes[missing] = [len(fresh[key]) for key in hashes[missing].tolist()]
        begin = np.cumsum(sizes) - sizes
        ids = np.zeros(int(sizes.sum()), np.uint32)
        known = np.ones(len(starts), bool)
        known[missing] = False
        for k in range(ROOM):
            some = np.flatnonzero(known & (sizes > k))
            ids[begin[some] + k] = self._ids[slots[some], k]
        for i, key in zip(missing.tolist(), hashes[missing].tolist()):
            ids[begin[i]: begin[i] + sizes[i]] = fresh[key]
        for key, own in fresh.items():
            if len(own) <= ROOM:
                slot = key >> (64 - SLOT_BITS)
                self._keys[slot], self._sizes[slot] = key, len(own)
                self._ids[slot, : len(own)] = own
        return ids, sizes, ends

    def _around_special(self, raw: bytes, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """``starts`` changed so that every special token written in a text is a piece of its own."""
        for token in self._special:
            at = raw.find(token)
            while at >= 0:
                end = at + len(token)
                if not ((offsets > at) & (offsets < end)).any():
                    starts = np.union1d(starts[(starts <= at) | (starts >= end)], [at, end] if end < len(raw) else [at])
                at = raw.find(token, end)
        return starts


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes where the splitting pattern always cuts, the starts of the texts among them.

    That is white space after another character, and an ASCII digit or sign (but no apostrophe)
    after an ASCII letter. White space beyond ASCII joins the white space that follows it, so there
    is no cut after bytes that may end such a character.
    """
    space = is_space(data)
    cut = np.zeros(len(data), bool)
    before = data[:-1]
    maybe_space = np.zeros(len(before), bool)
    maybe_space[1:] = (before[1:] >= 0x80) & np.isin(before[:-1], np.array([0xC2, 0x80, 0x81, 0x9A], np.uint8))
    cut[1:] = (space[1:] & ~space[:-1] & ~maybe_space) | (_LETTER[before] & _MARK[data[1:]])
    firsts = offsets[:-1][np.diff(offsets) > 0]
    cut[firsts] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return PieceEncoder(path)
