"""Change capture, rating history, suspect votes, the word index, duplicate titles and the nightly job on small made-up tables."""

from __future__ import annotations

import datetime
import random

from marquee.operators.changes import row_changes
from marquee.plans.history import extend_history, observations, ratings_on, read_history, suspect_observations
from marquee.plans.refresh import refresh_catalog, staged_catalog
from marquee.plans.search import duplicate_titles, find_word, shared_names, title_labels, word_index, write_word_index

DAY = lambda n: datetime.date(2026, 9, n)
FEED = "file_name string, line_no long, feed_day date, tconst string, averageRating double, numVotes long"


def test_row_changes(spark):
    columns = "k string, n int, a string, b double"
    old = spark.createDataFrame([("x", 1, None, 1.0), ("x", 2, "a", 2.0), ("y", 1, "a", None), ("z", 1, "a", 1.0)], columns)
    new = spark.createDataFrame([("x", 1, None, 1.0), ("x", 1, None, 1.0), ("x", 2, "A", 2.5), ("y", 1, "a", 0.0), ("w", 1, None, None)], columns)
    found = sorted((r["k"], r["n"], r["change"], r["changed_columns"]) for r in row_changes(old, new, ["k", "n"]).collect())
    assert found == [("w", 1, "added", []), ("x", 2, "changed", ["a", "b"]), ("y", 1, "changed", ["b"]), ("z", 1, "removed", [])]


def test_refreshed_catalog_equals_the_delivery(spark, sf001, tmp_path):
    names = ["title_ratings", "title_akas"]
    new = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in names}
    old = {"title_ratings": new["title_ratings"].where("numVotes > 50"), "title_akas": new["title_akas"]}
    refresh_catalog(spark, old, str(tmp_path))
    before = staged_catalog(spark, str(tmp_path))
    changes = refresh_catalog(spark, new, str(tmp_path))
    assert {(r["table_name"], r["change"]) for r in changes.collect()} == {("title_ratings", "added")}
    for name, table in staged_catalog(spark, str(tmp_path)).items():
        assert table.exceptAll(new[name]).isEmpty() and new[name].exceptAll(table).isEmpty()
    # Tables opened before the refresh still read their own version.
    assert before["title_ratings"].count() == old["title_ratings"].count()
    assert refresh_catalog(spark, new, str(tmp_path)).isEmpty()


def test_history_does_not_depend_on_arrival(spark, tmp_path):
    """Values that return, equal days and null ratings, taken in at once, in order, and in any order and twice."""
    rng = random.Random(3)
    rows = [
        (f"f{rng.randrange(3)}", line, DAY(rng.randint(1, 12)), f"t{rng.randrange(9)}", rng.choice([None, 5.0]), rng.choice([7, 8]))
        for line in range(400)
    ]
    found = []
    for i, parts in enumerate(([rows], [rows[:200], rows[200:]], [rows[250:], rows[:10], rows[:300]])):
        for part in parts:
            extend_history(spark, spark.createDataFrame(part, FEED), f"{tmp_path}/{i}")
        found.append(sorted(map(str, read_history(spark, f"{tmp_path}/{i}").collect())))
    assert found[0] == found[1] == found[2]
    history = read_history(spark, f"{tmp_path}/0").persist()
    assert history.where("valid_to is null").count() == 9
    last = {}
    for file_name, line, day, title, rating, votes in rows:
        if day <= DAY(6):
            last[title] = max(last.get(title, (DAY(1), -1)), (day, line, file_name, rating or 0, votes))
    stood = {r["tconst"]: (r["averageRating"] or 0, r["numVotes"]) for r in ratings_on(history, "2026-09-06").collect()}
    assert stood == {title: value[3:] for title, value in last.items()}


def test_late_rows_rewrite_only_their_titles(spark, tmp_path):
    root = str(tmp_path)
    extend_history(spark, spark.createDataFrame([("f", i, DAY(2), f"t{i}", 5.0, i) for i in range(50)], FEED), root)
    extend_history(spark, spark.createDataFrame([("g", 1, DAY(1), "t7", 5.0, 3)], FEED), root)
    assert spark.read.parquet(f"{root}/periods").where("version = 2").select("tconst").distinct().count() == 1
    assert [(r["valid_from"], r["valid_to"], r["numVotes"]) for r in read_history(spark, root).where("tconst = 't7'").orderBy("valid_from").collect()] == [
        (DAY(1), DAY(2), 3), (DAY(2), None, 7)
    ]


def test_suspect_votes_use_the_lower_median(spark):
    counts = {"one": [5000], "even": [10, 101], "odd": [10, 100, 101], "base": [2000], "max": [2**62, 1, 1]}
    rows = [("f", 1, DAY(i + 1), title, 5.0, votes) for title, all_votes in counts.items() for i, votes in enumerate(all_votes)]
    base = spark.createDataFrame([("base", 5.0, 150), ("even", 5.0, 0), ("other", 5.0, 9)], "tconst string, averageRating double, numVotes long")
    found = suspect_observations(observations(spark.createDataFrame(rows, FEED)), base).collect()
    assert {(r["tconst"], r["feed_day"].day, r["typical_votes"], r["is_latest"]) for r in found} == {
        ("even", 2, 10, True), ("base", 1, 150, True), ("max", 1, 1, False)
    }


def test_suspect_votes_with_nulls_and_zeros(spark):
    votes = {"tt1": [10, 20, None, 1000, 30], "tt2": [5, 51, None], "tt3": [None, None], "tt5": [0, 0, 1]}
    rows = [("f", 2, DAY(i + 1), key, 5.0, n) for key, counts in votes.items() for i, n in enumerate(counts)]
    base = spark.createDataFrame([("tt1", 40), ("tt2", 0), ("tt4", 7), (None, 1)], "tconst string, numVotes long")
    found = suspect_observations(observations(spark.createDataFrame(rows, FEED)), base).collect()
    # Known of tt1 are 10, 20, 30, 40 and 1000, and of tt2 only 5 and 51.
    assert sorted((r["tconst"], r["feed_day"].day, r["numVotes"], r["typical_votes"], r["is_latest"]) for r in found) == [
        ("tt1", 4, 1000, 30, False), ("tt2", 2, 51, 5, False), ("tt5", 3, 1, 0, True)
    ]


def test_one_word_is_read_from_one_folder(spark, sf001, tmp_path):
    """A lookup works although all files in the other folders are spoilt."""
    labels = title_labels(*(spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("title_basics", "title_akas")))
    write_word_index(word_index(labels), str(tmp_path / "words"))
    index = spark.read.parquet(str(tmp_path / "words"))
    slot, word, n = index.groupBy("slot", "word").count().orderBy("count", ascending=False).first()
    others = [path for path in (tmp_path / "words").glob("slot=*/*") if path.parent.name != f"slot={slot}"]
    assert len(others) > 100
    for path in others:
        path.write_bytes(b"spoilt")
    assert find_word(spark, str(tmp_path / "words"), word).select("word").distinct().count() == 1
    assert find_word(spark, str(tmp_path / "words"), word).count() == n


def test_duplicate_titles_of_any_size(spark):
    """The same pairs, whether a title counts as large or not."""
    rng = random.Random(5)
    titles = [(f"t{i:02d}", rng.choice(["Up", "up ", "Pilot", None, "X"]), "Y", rng.choice([1990, 1991, 1993, None]), rng.choice(["movie", "short"])) for i in range(60)]
    basics = spark.createDataFrame(titles, "tconst string, primaryTitle string, originalTitle string, startYear int, titleType string")
    akas = spark.createDataFrame([("t00", f"a{i}") for i in range(30)] + [("t05", "a3"), ("t06", "A3")], "titleId string, title string")
    credits = spark.createDataFrame([(f"t{rng.randrange(60):02d}", f"p{rng.randrange(30)}") for _ in range(300)], "tconst string, nconst string")
    found = [sorted(map(tuple, duplicate_titles(basics, akas, credits, most).collect())) for most in (10_000, 20, 0)]
    assert found[0] == found[1] == found[2] and len(found[0]) > 50


def test_duplicate_titles_of_neighbouring_years(spark):
    """Every two titles at most one year apart are a pair once, also where years are odd, equal or below zero."""
    years = [-2, -1, 0, 1, 1, 2, 3, 3, 5, 8]
    titles = [(f"tt{i}", "movie", "Same", "Same", year) for i, year in enumerate(years)]
    basics = spark.createDataFrame(titles, "tconst string, titleType string, primaryTitle string, originalTitle string, startYear int")
    akas = spark.createDataFrame([("tt0", "Other")], "titleId string, title string")
    credits = spark.createDataFrame([(t[0], p) for t in titles for p in ("nm1", "nm2")], "tconst string, nconst string")
    found = sorted(map(tuple, duplicate_titles(basics, akas, credits).collect()))
    near = [(i, j) for j in range(len(years)) for i in range(j) if abs(years[i] - years[j]) <= 1]
    assert found == sorted((f"tt{i}", f"tt{j}", 1, 2, True) for i, j in near)


def test_labels_of_one_title_are_not_matched(spark):
    names = spark.createDataFrame([("tt1", "a"), ("tt2", "a"), ("tt2", "b")], "tconst string, label string")
    assert sorted(map(tuple, shared_names(names).select("tconst", "label").collect())) == [("tt1", "a"), ("tt2", "a")]
