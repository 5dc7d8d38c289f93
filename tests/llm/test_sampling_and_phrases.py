"""Importance resampling, phrase mining and SimHash against plain Python over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from marquee.llm import importance, phrases, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_bit_sliced_sums_equal_products():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 40, (7, 1000)) * (rng.random((7, 1000)) < 0.1)
    counts[3, 5] = 1_000_000
    gains = rng.integers(-9000, 9000, 1000)
    assert importance.sliced_sums(counts, gains).tolist() == (counts @ gains).tolist()
    assert importance.sliced_sums(np.zeros((2, 1000), np.int64), gains).tolist() == [0, 0]


def plain_resample(docs, target, buckets=10_000, percent=10, fewest=20):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    bucket = lambda word: crc32(word.encode()) % buckets
    corpus = Counter(bucket(w) for _, text in docs for w in words(text))
    wanted = Counter(bucket(w) for text in target for w in words(text))
    in_corpus, in_target = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(
        1000 * math.log((wanted[b] + 1) * (in_corpus + buckets) / ((corpus[b] + 1) * (in_target + buckets)))
    )
    rows = []
    for key, text in docs:
        found = words(text)
        weight = sum(gain(bucket(w)) for w in found)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-score, key) for key, n, _, score in rows if n >= fewest)
    rank = {key: i for i, (_, key) in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*row, rank.get(row[0])) for row in rows)


def test_importance_resampling(spark, sentence):
    rng = random.Random(21)
    docs = [(i, sentence(rng, rng.choice([3, 19, 20, 21, 150]))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "É É é ÉCOLE École"), (403, "the The THE " * 5000), (404, "漢字" * 900)]
    target = [sentence(rng, 80) for _ in range(30)] + [None]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, weight string, rank int").repartition(5)
    weights = importance.importance_weights(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    found = [tuple(r) for r in importance.resample(weights).select("doc_id", "n_features", "weight", "score", "rank").collect()]
    assert sorted(found, key=lambda r: r[0]) == plain_resample(docs, target)


def test_resampling_of_odd_and_no_rows(spark, odd_rows, no_rows):
    draw = lambda docs: importance.resample(importance.importance_weights(docs, docs), percent=50)
    rows = draw(odd_rows).collect()
    assert len(rows) == odd_rows.count()
    able = sum(r["n_features"] >= 20 for r in rows)
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, able // 2 + 1))
    assert draw(no_rows).collect() == []


def plain_collocations(docs, longest=4, fewest=30, covered=80, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for width in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i: i + width]) for i in range(len(words) - width + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= fewest and len(p) > 1}
        around = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i: i + size]] = max(around[p[i: i + size]], a)
        kept = []
        for p, a in frequent.items():
            if 100 * around[p] >= covered * a:
                continue
            score, _, left, right = min(
                (2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))
            )
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def phrase_texts():
    """Made-up texts of few words, with phrases that occur together and separators of all kinds."""
    rng = random.Random(22)
    words = [*"abcdefgh", "É", "é", "New", "york", "漢字", "x y", "\x01"]
    texts = []
    for i in range(300):
        parts = [rng.choice([*words, "New York City", "of the people by"]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(60)]
        texts.append(("".join(parts), rng.choice(["en", "de", None])))
    return [*texts, (None, "en"), ("", "fr"), (" . ", "es"), ("only here", "fr")]


@pytest.mark.parametrize("options", [{}, {"fewest": 5, "top": 40}, {"longest": 2, "covered": 50}])
def test_collocations(spark, phrase_texts, options):
    docs = spark.createDataFrame([(*t, "x") for t in phrase_texts], "text string, lang string, phrase string").repartition(4)
    assert sorted(tuple(r) for r in phrases.collocations(docs, **options).collect()) == plain_collocations(phrase_texts, **options)


def test_texts_with_the_same_fingerprint_are_told_apart(spark, phrase_texts, monkeypatch):
    """Fingerprints of one bit collide all the time; the counts stay exact."""
    data = "aa bb aa bb cc dd aa bb".encode()
    monkeypatch.setattr(phrases.WordBlock, "fingerprints", lambda self, first, width: np.uint64(0) * first.astype(np.uint64))
    batch = pa.RecordBatch.from_arrays([pa.array([data.decode()]), pa.array(["en"]), pa.array([7])], names=["text", "lang", "hash"])
    rows = [r for out in phrases._phrases(iter([batch]), 2, []) for r in out.to_pylist() if r["n"]]
    found = {r["phrase"]: r["n"] for r in rows}
    assert found == {None: 8, "aa": 3, "bb": 3, "cc": 1, "dd": 1, "aa bb": 3, "bb aa": 1, "bb cc": 1, "cc dd": 1, "dd aa": 1}


def test_collocations_of_odd_and_no_rows(spark, odd_rows, no_rows):
    found = phrases.collocations(odd_rows, fewest=2).collect()
    assert {r["lang"] for r in found} == {"de", "en"}
    assert phrases.collocations(no_rows).collect() == []


def plain_fingerprint(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    hashes = [xxh64_intdigest(" ".join(words[i: i + 3]).encode(), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, sentence):
    rng = random.Random(23)
    texts = [sentence(rng, rng.randint(0, 200)) for _ in range(150)]
    texts += [" ".join(t.split()[: -rng.randint(1, 4)]) for t in texts for _ in range(4)]
    texts += [None, "", " \n", "one", "One Two", "one  two\tthree", "É x é"]
    codes = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for j, b in enumerate(codes):
        for i, a in enumerate(codes[:j]):
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, place string").repartition(6)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_components(docs).collect()}
    assert found == {i: (f"{codes[i]:016x}", root[i]) for i in range(len(texts))}
    assert len(set(root)) < len(texts) - 100


def test_gray_index_finds_all_near_codes(spark, monkeypatch):
    """Codes in dense groups, near each other over the borders of many blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 40)
    rng = random.Random(24)
    codes = {rng.getrandbits(64) for _ in range(300)}
    for code in [*codes][:40]:
        for _ in range(15):
            code ^= 1 << rng.randrange(64)
            codes.add(code)
    places = (simhash.gray_rank(np.array([*codes], np.uint64)) ^ np.uint64(1 << 63)).view(np.int64).tolist()
    links = simhash.near_places(spark.createDataFrame([(p,) for p in places], "place long"), 2).collect()
    of = dict(zip(places, codes))
    root = {p: p for p in places}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    parts = []
    for pairs in ([(r["a"], r["b"]) for r in links], [(p, q) for p in places for q in places if p < q and (of[p] ^ of[q]).bit_count() <= 2]):
        root = {p: p for p in places}
        for a, b in pairs:
            low, high = sorted((top(a), top(b)))
            root[high] = low
        parts.append({p: top(p) for p in places})
    assert parts[0] == parts[1]


def test_fingerprints_are_searched_in_few_blocks(spark, monkeypatch):
    """However many blocks there are, each fingerprint is sent to three of them for two different bits."""
    rng = random.Random(25)
    nodes = spark.createDataFrame([(rng.getrandbits(64) - (1 << 63),) for _ in range(4000)], "place long")
    for block in (2000, 50):
        monkeypatch.setattr(simhash, "BLOCK", block)
        assert simhash.in_orders(nodes, 2).groupBy("turn").count().orderBy("turn").collect() == [(turn, 4000) for turn in range(3)]
        assert simhash.near_places(nodes, 2).count() == 0


def test_simhash_of_odd_and_no_rows(odd_rows, no_rows):
    rows = simhash.simhash_components(odd_rows).collect()
    assert len(rows) == odd_rows.count()
    assert {(r["fingerprint"], r["component_id"]) for r in rows if r["doc_id"] == 2} == {("0" * 16, 1)}
    assert simhash.simhash_components(no_rows).collect() == []
