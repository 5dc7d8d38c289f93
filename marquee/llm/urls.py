"""URL filter: listed rules first, then the ratio of two character language models.

One smoothed variable-order Markov model is learned from accepted URLs and one from rejected
URLs. A URL's score is the difference of its log-likelihoods per character; URLs below a
threshold, calibrated on labelled URLs that the models have not seen, are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import bind, stored


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


# Letters, one digit, eight signs and one stand-in for all other characters: with contexts of up
# to three characters a model has at most 36**4 + 36**3 + 36**2 + 36 rows, whatever the corpus.
def symbols(url: Column) -> Column:
    """The characters of a URL over a fixed alphabet, with marks for its start and end."""
    folded = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]", "0"), "[^a-z0./?=_:-]", "~")
    return F.split(F.concat(F.lit("^"), folded, F.lit("$")), "")


def grams(chars: Column, width: int) -> Column:
    """For each character after the start mark, it and up to ``width - 1`` characters before it."""
    def gram(chars: Column, i: Column) -> Column:
        return F.concat(*[F.when(i >= k, F.get(chars, i - k)).otherwise("") for k in range(width - 1, -1, -1)])

    # The URL is split once, not again for each character.
    return bind(chars, lambda c: F.transform(F.slice(c, 2, F.size(c) - 1), lambda _, i: gram(c, i + 1)))


def markov_ratio(urls: DataFrame, width: int = 4) -> list[DataFrame]:
    """Log-likelihood ratios (gram, ratio) of the two classes for contexts of 0 to ``width - 1`` characters.

    ``urls`` has ``url`` and ``accepted``. Each longer context is smoothed with the next shorter
    one, which weighs as much as the context has different successors.
    """
    longest = urls.select("accepted", F.explode(grams(symbols(F.col("url")), width)).alias("gram"))
    longest = longest.groupBy("gram").agg(
        F.count_if("accepted").cast("double").alias("n1"), F.count_if(~F.col("accepted")).cast("double").alias("n0")
    )
    longest = stored(longest, "url-grams")
    tables, shorter = [], None
    for size in range(1, width + 1):
        counts = longest.where(F.length("gram") >= size).groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(
            F.sum("n1").alias("n1"), F.sum("n0").alias("n0")
        )
        context = F.left("gram", F.lit(size - 1))
        sums = counts.groupBy(context.alias("context")).agg(
            *[F.sum(f"n{c}").alias(f"s{c}") for c in "10"], *[F.count_if(F.col(f"n{c}") > 0).alias(f"t{c}") for c in "10"]
        )
        rows = counts.join(F.broadcast(sums), context == F.col("context"))
        if shorter is None:
            rows = rows.withColumns({f"q{c}": F.lit(1 / 36) for c in "10"}).withColumns({f"t{c}": F.greatest(f"t{c}", F.lit(1)) for c in "10"})
        else:
            lower = shorter.select(F.col("gram").alias("suffix"), F.col("p1").alias("q1"), F.col("p0").alias("q0"))
            rows = rows.join(F.broadcast(lower), F.right("gram", F.lit(size - 1)) == F.col("suffix"))
        p = lambda c: F.when(
            F.col(f"s{c}") + F.col(f"t{c}") > 0,
            (F.col(f"n{c}") + F.col(f"t{c}") * F.col(f"q{c}")) / (F.col(f"s{c}") + F.col(f"t{c}")),
        ).otherwise(F.col(f"q{c}"))
        shorter = stored(rows.select("gram", p("1").alias("p1"), p("0").alias("p0")), "url-model")
        tables.append(shorter.select("gram", F.log(F.col("p1") / F.col("p0")).alias("ratio")))
    return tables


def likelihood_scores(urls: DataFrame, model: Sequence[DataFrame]) -> DataFrame:
    """Add ``score``: the mean log-likelihood ratio per character, from the longest context known.

    ``urls`` needs ``url``. The model is broadcast: its size is bounded by the alphabet. Characters
    carry only a number for their URL, so that a very long URL is not repeated for each of them.
    """
    numbered = stored(urls.withColumn("_row", F.monotonically_increasing_id()), "numbered-urls")
    rows = numbered.select("_row", F.explode(grams(symbols(F.col("url")), len(model))).alias("_gram"))
    ratios = []
    for size, table in enumerate(model, 1):
        rows = rows.join(
            F.broadcast(table.select(F.col("gram").alias(f"_g{size}"), F.col("ratio").alias(f"_r{size}"))),
            (F.right("_gram", F.lit(size)) == F.col(f"_g{size}")) & (F.length("_gram") >= size), "left",
        )
        ratios.insert(0, F.col(f"_r{size}"))
    scores = rows.groupBy("_row").agg(F.avg(F.coalesce(*ratios, F.lit(0.0))).alias("score"))
    return numbered.join(scores, "_row").drop("_row")


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", false_blocks: float = 0.01
) -> DataFrame:
    """(key, host, path, rule, verdict, score) for every row of ``pages``, repeated rows included.

    The rules' verdicts are the labels of the models; a fifth of the labelled URLs, chosen by
    hash, is left out of the models and sets the threshold, below which ``false_blocks`` of the
    accepted ones fall. A URL that is likelier among the accepted ones is never blocked. Without labels of both kinds all unlisted URLs are allowed. Null URLs count
    as empty.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("listed", longest_rule(F.col("host"), F.col("path"), rules))
    accepted = F.col("listed.verdict") == "allow"
    apart = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    labelled = ruled.where(F.col("listed").isNotNull()).select("url", accepted.alias("accepted"), apart.alias("apart"))
    scored = stored(likelihood_scores(ruled, markov_ratio(labelled.where(~F.col("apart")))), "url-scores")
    classes = scored.where(F.col("listed").isNotNull()).select(accepted.alias("accepted"), "score", apart.alias("apart"))
    threshold, blocked = classes.agg(
        F.percentile_approx(F.when(F.col("apart") & F.col("accepted"), F.col("score")), false_blocks, 10_000),
        F.count_if(~F.col("accepted")),
    ).first()
    judged = F.lit("allow") if threshold is None or not blocked else F.when(F.col("score") < min(threshold, 0.0), "block").otherwise("allow")
    return scored.select(
        F.col("key").alias(key), "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", judged).alias("verdict"), "score",
    )
