"""Near duplicates, repeated lines and components against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from marquee.llm import banding, lines, near_duplicates
from marquee.llm.components import connected_components


def components(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def similar_pairs(sets: list[frozenset], threshold: float = 0.8) -> list[tuple[int, int]]:
    return [
        (i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j])
        if a == b or (a and b and len(a & b) >= threshold * len(a | b))
    ]


def edited(rng: random.Random, text: str, words: int) -> str:
    parts = text.split()
    for _ in range(words):
        parts[rng.randrange(len(parts))] = "".join(rng.choices("xyz", k=6))
    return " ".join(parts)


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1200)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [x for x in links if None not in x]
    assert found == components({n for link in links for n in link}, links)


def test_near_duplicate_classes(spark, sentence):
    """Groups of copies of all sizes, chains of edits, and a large group that shares one long passage."""
    rng = random.Random(4)
    texts = [sentence(rng, 200) for _ in range(60)]
    for i in range(20):
        texts += [edited(rng, texts[i], rng.randint(1, 6)) for _ in range(i % 4)]
    texts += [edited(rng, texts[30], 2) for _ in range(60)]
    passage = sentence(rng, 150)
    texts += [passage + " " + sentence(rng, 60) for _ in range(60)]
    texts += [f"{t} tail" for t in texts[-60:-50]]
    chain = sentence(rng, 200)
    for _ in range(8):
        texts.append(chain := edited(rng, chain, 3))
    shingles = []
    for text in texts:
        words = text.lower().split()
        shingles.append(frozenset(zip(*[words[k:] for k in range(5)])))
    wanted = components(range(len(texts)), similar_pairs(shingles))
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == wanted
    firsts = [r["class_id"] for r in rows if r["first"]]
    assert sorted(firsts) == sorted(set(wanted.values()))


@pytest.mark.parametrize("texts", [100, 400])
def test_a_shared_passage_takes_few_rounds(spark, sentence, monkeypatch, texts):
    """Texts with most of their words in common, all below the threshold but for a chain of near copies among them."""
    rng = random.Random(14)
    passage, rounds = sentence(rng, 180), []
    rows = [f"{passage} {sentence(rng, 28)}" for _ in range(texts)]
    rows += [edited(rng, rows[7], 1), edited(rng, rows[8], 1)]
    compare = banding.similar_pairs
    monkeypatch.setattr(banding, "similar_pairs", lambda *args: rounds.append(1) or compare(*args))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    sets = [frozenset(zip(*[text.split()[k:] for k in range(5)])) for text in rows]
    assert found == components(range(len(rows)), similar_pairs(sets))
    assert len(rounds) <= 3


def test_repeated_passages_do_not_part_copies(spark, sentence):
    """A text pasted several times over has nearly the same distinct shingles as the text itself."""
    rng = random.Random(11)
    texts = [sentence(rng, 200) for _ in range(30)]
    rows = [(100 * i + n, " ".join([text] * n)) for i, text in enumerate(texts) for n in (1, 2, 3)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {doc: doc // 100 * 100 + 1 for doc, _ in rows}


def test_copies_beyond_the_reach_of_a_hub(spark, sentence):
    """The last text is similar to the middle one only, which is nearly the same as the first."""
    rng = random.Random(13)
    rows = []
    for i in range(0, 120, 3):
        hub = sentence(rng, 600)
        near = " ".join(hub.split()[:-12]) if i % 2 else f"{hub} {sentence(rng, 12)}"
        rows += [(i, f"{near} {sentence(rng, 140)}"), (i + 1, near), (i + 2, hub)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {doc: doc // 3 * 3 for doc, _ in rows}


def test_near_copies_without_a_key(spark, sentence):
    rng = random.Random(12)
    text = sentence(rng, 200)
    rows = [(None, text), (None, edited(rng, text, 2)), (None, edited(rng, text, 2)), (None, sentence(rng, 200))]
    assert near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).count() == 2


def test_one_of_each_keeps_all_columns(spark, sentence):
    text = sentence(random.Random(8), 100)
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, None, "c")], "doc_id long, text string, row string")
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["row"] for r in kept.collect()} in ({"a", "c"}, {"b", "c"})


def test_repeated_lines(spark, sentence):
    rng = random.Random(6)
    pool = [sentence(rng, 12) for _ in range(40)]
    pool += [edited(rng, line, 1) for line in pool for _ in range(2)] + ["short", "SHORT", "", "  "]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(60)]
    places = [(i, n, line) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n")) if line.strip()]
    distinct = sorted({line.lower() for _, _, line in places})
    sets = [frozenset(line[k: k + 8] for k in range(len(line) - 7)) or frozenset([line]) for line in distinct]
    root = components(range(len(distinct)), similar_pairs(sets))
    seen, gone = set(), defaultdict(set)
    for i, n, line in places:
        part = root[distinct.index(line.lower())]
        if part in seen:
            gone[i].add(n)
        seen.add(part)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_dropped string").coalesce(1)
    for row in lines.drop_repeated_lines(docs).collect():
        i = row["doc_id"]
        assert row["text"] == "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in gone[i])
        assert row["n_dropped"] == len(gone[i])
