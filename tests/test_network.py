"""Credit-network analyses against plain in-memory computations on small tables."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.plans import network, reference_sql
from marquee.sources.tables import read_table
from oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _edges(spark, folder):
    rows = read_table(spark, folder, "title_principals").select("tconst", "nconst").distinct().collect()
    return [(r["tconst"], r["nconst"]) for r in rows]


def test_separation_degrees(spark, folder):
    edges = _edges(spark, folder)
    titles_of, people_of = defaultdict(set), defaultdict(set)
    for t, p in edges:
        titles_of[p].add(t)
        people_of[t].add(p)
    want = {}
    if network.START_PERSON in titles_of:
        want[network.START_PERSON] = 0
        queue = deque([network.START_PERSON])
        while queue:
            p = queue.popleft()
            for t in titles_of[p]:
                for q in people_of[t]:
                    if q not in want:
                        want[q] = want[p] + 1
                        queue.append(q)
    got = {r["nconst"]: r["degree"] for r in network.separation_degrees(spark, folder).collect()}
    assert got == want


def test_credit_components(spark, folder):
    edges = _edges(spark, folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, p in edges:
        parent[find(t)] = find(p)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    all_people = {p for _, p in edges}
    all_titles = {t for t, _ in edges}
    want = {}
    for nodes in members.values():
        people = sorted(all_people & set(nodes))
        titles = all_titles & set(nodes)
        for p in people:
            want[p] = (people[0], len(people), len(titles))
    got = {r["nconst"]: (r["component"], r["people"], r["titles"]) for r in network.credit_components(spark, folder).collect()}
    assert got == want


def test_credit_rank(spark, folder):
    edges = _edges(spark, folder)
    nodes = sorted({t for t, _ in edges} | {p for _, p in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    deg = np.zeros(n)
    for t, p in edges:
        deg[index[t]] += 1
        deg[index[p]] += 1
    src = np.array([index[t] for t, _ in edges] + [index[p] for _, p in edges])
    dst = np.array([index[p] for _, p in edges] + [index[t] for t, _ in edges])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * np.bincount(dst, weights=r[src] / deg[src], minlength=n)
        if np.max(np.abs(nxt - r) / nxt) < 1e-13:
            r = nxt
            break
        r = nxt
    got = {row["node"]: (row["kind"], row["rank"]) for row in network.credit_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for node, (kind, rank) in got.items():
        assert kind == ("title" if node.startswith("tt") else "person")
        assert abs(rank - r[index[node]]) <= 1e-4 * r[index[node]]


def test_similar_titles(spark, folder):
    assert_same(network.similar_titles(spark, folder), duck(folder), reference_sql("similar_titles"))


def test_similar_titles_approx(spark, folder):
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(folder).execute(
            "WITH d AS (SELECT DISTINCT tconst, nconst FROM title_principals), "
            "sz AS (SELECT tconst, COUNT(*) AS n FROM d GROUP BY tconst HAVING COUNT(*) >= 3), "
            "d3 AS (SELECT d.* FROM d JOIN sz USING (tconst)), "
            "i AS (SELECT x.tconst a, y.tconst b, COUNT(*) c FROM d3 x JOIN d3 y ON x.nconst = y.nconst "
            "AND x.tconst < y.tconst GROUP BY 1, 2) "
            "SELECT a, b, CAST(c AS DOUBLE) / (sa.n + sb.n - c) FROM i JOIN sz sa ON sa.tconst = a JOIN sz sb ON sb.tconst = b"
        ).fetchall()
    }
    got = {(r["tconst"], r["similar_tconst"]): r["similarity"] for r in network.similar_titles_approx(spark, folder).collect()}
    strong = [k for k, v in exact.items() if v >= 0.6]
    found = sum(1 for k in strong if k in got)
    assert found >= 0.9 * len(strong)
    for k, v in got.items():
        assert k[0] < k[1]
        assert exact.get(k, 0.0) >= 0.3
        assert abs(v - exact[k]) <= 0.1


def test_band_bounds_keep_similar_sizes_adjacent():
    from marquee.operators.similarity import band_bounds

    for threshold in (0.3, 0.5, 0.7, 0.9, 1.0):
        bounds = band_bounds(threshold)

        def band(size):
            return sum(1 for b in bounds if b <= size) - 1

        for a in range(1, 400):
            for b in range(a, int(a / threshold) + 1):
                if a >= threshold * b:
                    assert band(b) - band(a) in (0, 1), (threshold, a, b)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.56, 0.8, 1.0])
def test_jaccard_pairs_match_all_pairs(spark, threshold):
    from itertools import combinations

    from marquee.operators.similarity import jaccard_pairs, member_sets

    rng = np.random.default_rng(7)
    rows = []
    # Sets of many sizes over a small member pool, with exact repeats and one
    # member shared by nearly all sets, so bands, edges and ties all occur.
    for i in range(120):
        size = int(rng.choice([1, 2, 3, 4, 5, 7, 9, 14, 20, 31]))
        members = {f"m{int(x)}" for x in rng.integers(0, 40, size)} | {"hot"}
        rows += [(f"s{i:03d}", m) for m in members]
    rows += [("s900", m) for m in ("m1", "m2", "hot")] + [("s901", m) for m in ("m1", "m2", "hot")]
    # Exactly 14/25 alike, and their common members are the frequent ones.
    common = [f"m{i}" for i in range(14)]
    rows += [("s910", m) for m in common] + [("s911", m) for m in [*common, *(f"rare{i}" for i in range(11))]]
    pairs = spark.createDataFrame(rows, "item string, member string")
    sets = member_sets(pairs, "item", "member", 1)
    got = {(r["a"], r["b"]): r["similarity"] for r in jaccard_pairs(sets, "item", threshold).collect()}
    by_item = defaultdict(set)
    for item, member in rows:
        by_item[item].add(member)
    want = {}
    for a, b in combinations(sorted(by_item), 2):
        j = len(by_item[a] & by_item[b]) / len(by_item[a] | by_item[b])
        if j >= threshold:
            want[(a, b)] = j
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_long_chains_and_stars(spark):
    """Groups and distances along a chain of 40 people, a title with 50 people, and a person alone."""
    from marquee.operators.graph import bipartite_edges, hop_distances, min_label_components

    order = [int(i) for i in np.random.default_rng(3).permutation(40)]
    rows = [(f"chain{i}", f"p{order[i + k]:02d}") for i in range(39) for k in (0, 1)]
    rows += [("star", f"q{i:02d}") for i in range(50)] + [("own", "alone"), ("own", "alone")]
    edges = bipartite_edges(spark.createDataFrame(rows, "tconst string, nconst string"))
    got = {r["nconst"]: r["component"] for r in min_label_components(edges).collect()}
    assert got == {p: {"p": "p00", "q": "q00", "a": "alone"}[p[0]] for _, p in rows}
    middle = f"p{order[5]:02d}"
    near = edges.where(F.col("tconst").isin([f"chain{i}" for i in range(10)]))
    degrees = {r["nconst"]: r["degree"] for r in hop_distances(near, middle).collect()}
    assert degrees == {f"p{order[i]:02d}": abs(i - 5) for i in range(11)}
    assert hop_distances(edges, "nobody").count() == 0


def test_ranks_settle_in_few_sweeps(spark):
    """A chain with a star at its end, where plain sweeps shrink the error by a quarter at a time."""
    from marquee.operators.graph import bipartite_edges, bipartite_pagerank

    rows = [(f"chain{i}", f"p{i + k:02d}") for i in range(30) for k in (0, 1)] + [("star", f"q{i:02d}") for i in range(50)]
    edges = bipartite_edges(spark.createDataFrame([*rows, ("star", "p30")], "tconst string, nconst string"))
    ranks = {r["node"]: r["rank"] for r in bipartite_pagerank(edges, max_sweeps=18).collect()}
    linked = defaultdict(set)
    for title, person in [*rows, ("star", "p30")]:
        linked[title].add(person)
        linked[person].add(title)
    assert ranks.keys() == linked.keys()
    for node, rank in ranks.items():
        want = 0.15 / len(linked) + 0.85 * sum(ranks[other] / len(linked[other]) for other in linked[node])
        assert rank == pytest.approx(want, rel=1e-5)


def test_bucketed_edges_need_no_shuffle(spark):
    from marquee.operators.graph import bucketed_tables, hop_distances

    edges = spark.createDataFrame([(f"t{i}", f"p{i + k}") for i in range(6) for k in (0, 1)], "tconst string, nconst string")
    with bucketed_tables(spark) as bucketed:
        table = bucketed(edges.repartition("nconst"), "nconst")
        plan = table.groupBy("nconst").count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
    before = {t.name for t in spark.catalog.listTables()}
    assert {r["nconst"]: r["degree"] for r in hop_distances(edges, "p2").collect()} == {f"p{i}": abs(i - 2) for i in range(7)}
    assert {t.name for t in spark.catalog.listTables()} == before
