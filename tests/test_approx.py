"""Approximate queries stay within their stated error bounds against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.ranking import scored_eligible
from marquee.plans import approx
from marquee.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_people_per_title_within_five_percent(spark, folder):
    exact = read_table(spark, folder, "title_principals").groupBy("tconst").agg(
        F.count_distinct("nconst").alias("exact")
    )
    got = approx.approx_people_per_title(spark, folder)
    assert got.count() == exact.count() == got.select("tconst").distinct().count()
    worst = got.join(exact, "tconst").select(F.max(F.abs(F.col("people") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


def test_titles_per_region_within_two_percent(spark, folder):
    akas = read_table(spark, folder, "title_akas").where(F.col("region").isNotNull())
    exact = akas.groupBy("region").agg(F.count_distinct("titleId").alias("exact"))
    got = approx.approx_titles_per_region(spark, folder)
    assert got.count() == exact.count()
    worst = got.join(exact, "region").select(F.max(F.abs(F.col("titles") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.02


def test_score_quantiles_rank_error(spark, folder):
    values = sorted(
        r[0]
        for r in scored_eligible(read_table(spark, folder, "title_ratings"))
        .where(F.col("rankingScore").isNotNull())
        .select("rankingScore")
        .collect()
    )
    n = len(values)
    rows = {r["q"]: r["score"] for r in approx.approx_score_quantiles(spark, folder).collect()}
    assert sorted(rows) == sorted(approx.QUANTILES)
    for q, score in rows.items():
        assert score in values
        rank = sum(1 for v in values if v <= score)
        assert abs(rank - q * n) <= 0.01 * n + 1


def test_top_names_shares(spark, folder):
    credits = read_table(spark, folder, "title_principals").select("nconst")
    names = read_table(spark, folder, "name_basics").where(F.col("primaryName").isNotNull())
    exact = credits.join(names, "nconst").groupBy("primaryName").agg(F.count("*").alias("exact"))
    n = exact.agg(F.sum("exact")).first()[0]
    got = {r["primaryName"]: r["credits"] for r in approx.approx_top_names(spark, folder).collect()}
    truth = {r["primaryName"]: r["exact"] for r in exact.collect()}
    for name, c in truth.items():
        if c >= 0.001 * n:
            assert name in got
    for name, est in got.items():
        assert truth[name] >= 0.0005 * n
        assert abs(est - truth[name]) <= 0.0001 * n


def test_frequent_items_within_the_bound(spark):
    # Made-up skewed values: one item holds a third of all rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "item string").repartition(4)
    got = {r["item"]: r["count"] for r in approx.frequent_items(df, "item", 0.05, 128).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 9000 * 3.5 / 128
    assert approx.frequent_items(df.limit(0), "item", 0.05, 128).collect() == []
