"""Every operator on documents takes odd rows and empty tables, and answers once for every row."""

from __future__ import annotations

import pytest

from marquee.llm import language, lines, mixing, near_duplicates, quality, secrets, toxicity, urls

OPERATORS = {
    "secrets": lambda d: secrets.scan_secrets(d, repository="source", owner="source"),
    "quality": quality.ledger,
    "mixing": mixing.mix_sources,
    "near duplicates": near_duplicates.near_duplicate_classes,
    "lines": lines.drop_repeated_lines,
    "languages": lambda d: language.identify_languages(d, language.train_languages(d)),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity(d)),
    "urls": lambda d: urls.judge_urls(d, [urls.UrlRule("com", "/", "allow")], key="doc_id", url="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_has_one_result(name, odd_rows):
    keys = lambda rows: sorted(str(r["doc_id"]) for r in rows)
    assert keys(OPERATORS[name](odd_rows).collect()) == keys(odd_rows.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(name, no_rows):
    result = OPERATORS[name](no_rows)
    assert result.collect() == []
    assert "doc_id" in result.columns


def test_blank_texts_have_defined_results(odd_rows):
    for row in quality.ledger(odd_rows).where("doc_id in (1, 2)").collect():
        assert (row["n_words"], row["failures"] & 1) == (0, 1)
    languages = OPERATORS["languages"](odd_rows).where("doc_id in (1, 2)")
    assert {(r["lang_pred"], r["score"]) for r in languages.collect()} == {("und", 0.0)}
    classes = near_duplicates.near_duplicate_classes(odd_rows)
    assert classes.where("doc_id = 1 and first").count() == 2
    assert {r["text"] for r in lines.drop_repeated_lines(odd_rows).where("doc_id = 1").collect()} == {None}


def test_equal_texts_are_one_class(odd_rows):
    classes = near_duplicates.near_duplicate_classes(odd_rows).where("doc_id is null or doc_id = 4").collect()
    assert {r["class_id"] for r in classes} == {4}
    assert sum(r["first"] for r in classes) == 1
