"""Source mixing against its targets, and packing as an exact round trip."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import mixing, packing


def plain_targets(sizes: list[int], weights: list[int], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Give full sources their limit and share the rest out again, until no source is above its limit."""
    full: set[int] = set()
    while True:
        rest = share * sum(sizes) - sum(most * sizes[i] for i in full)
        open_weights = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else rest * weights[i] / open_weights for i, s in enumerate(sizes)]
        above = {i for i, t in enumerate(targets) if i not in full and t > most * sizes[i]}
        if not above:
            return targets
        full |= above


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    sources = [None, "Z", "a", "b", "é", "empty"]
    rows = [(i, "w " * rng.randint(1, 30), rng.choices(sources[:5], [1, 2, 20, 5, 5])[0]) for i in range(3000)]
    rows += [(5000, "", "empty"), (5001, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = mixing.mix_sources(docs).collect()
    source_of, size_of = {r[0]: r[2] for r in rows}, defaultdict(int)
    for row in rows:
        size_of[row[2]] += len((row[1] or "").split())
    order = sorted([s for s in sources if s is not None]) + [None]
    targets = dict(zip(order, plain_targets([size_of[s] for s in order], [5, 2, 1, 5, 2, 1])))
    taken = defaultdict(int)
    for row in mixed:
        source = source_of[row["doc_id"]]
        assert row["source_size"] == size_of[source]
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["copies"] <= 2
        taken[source] += row["copies"] * row["size"]
    for source in order:
        assert abs(taken[source] - targets[source]) <= 30
    again = mixing.mix_sources(docs).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in mixed)


def test_mixed_documents_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 9), (2, "c", "y", 8)], "doc_id long, text string, source string, row long")
    kept = mixing.mixed_documents(docs, share=2.0)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 2, 2]


def test_cuts_cost_least():
    rng = np.random.default_rng(0)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 10, 40))
        costs = rng.choice([0, 3, 20], 40)
        costs[-1] = 0
        best = [0.0]
        known = [0, *places.tolist()]
        for i in range(1, len(known)):
            best.append(min(best[j] + 16 - (known[i] - known[j]) + costs[i - 1] for j in range(i) if known[i] - known[j] <= 16))
        cuts = packing.best_cuts(places, costs, 16)
        paid = sum(16 - (b - a) + costs[known.index(b) - 1] for a, b in zip([0, *cuts], cuts))
        assert paid == best[-1]
        assert cuts[-1] == known[-1]


def test_packing_round_trip(spark, odd_rows, sf01, vocabulary):
    """Pieces put together again are the tokenizer's ids, and sequences have no gaps."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id < 300").select("doc_id", "text")
    strange = odd_rows.where("text is not null").dropDuplicates(["text"]).selectExpr("coalesce(-doc_id, -99) as doc_id", "text")
    signs = ["it's I'LL we'd 12,000  x　y\xa0 z \t\n\n a", "a b   c\x85d", "</s><|endoftext|> <s>", "汉字 кот 🙂🙂"]
    made = spark.createDataFrame([(-100 - i, t) for i, t in enumerate([*signs, None])], "doc_id long, text string")
    rows = docs.unionByName(strange.unionByName(made).dropDuplicates(["doc_id"]))
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    tokenizer = Tokenizer.from_file(vocabulary)
    parts, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(rows, vocabulary, with_ids=True).collect():
        assert row["length"] == len(row["ids"]) and row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        parts[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert parts.keys() == texts.keys()
    for key, pieces in parts.items():
        pieces.sort(key=lambda r: r["start"])
        ids = [i for piece in pieces for i in piece["ids"]]
        assert ids == [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 1]
        assert [p["start"] for p in pieces] == [0, *np.cumsum([p["length"] for p in pieces])[:-1]]
        assert {p["doc_tokens"] for p in pieces} == {len(ids)}
    padding = used = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
        used += end
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.05 * used


def test_packing_an_empty_table(no_rows, vocabulary):
    assert packing.pack_documents(no_rows, vocabulary).collect() == []
