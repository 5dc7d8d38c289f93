"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document and leaves one bit (set: the document fails it) beside
the measurements. A policy is a set of rules, so applying another policy version, or asking what
one rule costs, needs only bitwise arithmetic on the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import bind

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements that a poor document meets. Bits are never reused."""

    name: str
    bit: int
    fails: Callable[[Column], Column]


RULES = (
    Rule("few_words", 0, lambda m: m.n_words < 50),
    Rule("repeated_words", 1, lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("symbols", 2, lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", 3, lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("word_length", 4, lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words)),
    Rule("capitals", 5, lambda m: 2 * m.n_capitals > m.word_chars),
)

# Rules by policy version. Published versions stay as they are; a change is a new version.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words that lie in a ``width``-word window which occurs at least twice in ``words``.

    The windows are compared by 64-bit hash: sorted, so that equal ones are neighbours.
    """
    def marked(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(windows, a)["h"] == F.get(windows, b)["h"], F.lit(False))
        found = F.filter(windows, lambda w, k: same(k, k - 1) | same(k, k + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda w: F.sequence(w["i"], w["i"] + width - 1)))))

    hashed = F.transform(
        F.slice(words, 1, F.size(words) - (width - 1)),
        lambda word, i: F.struct(
            F.xxhash64(word, *[F.get(words, i + k) for k in range(1, width)]).alias("h"), i.alias("i")
        ),
    )
    return F.when(F.size(words) < width, 0).otherwise(bind(F.array_sort(hashed), marked))


def measurements(text: Column) -> Column:
    """All measurements of a text as one struct of longs; a null text has none but zeros.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_capitals,
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words (words in three-word windows that occur at least twice).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def counted(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_window_words(words),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in values.items()])

    words = F.array_remove(F.split(text, GAP, -1), "")
    return bind(F.struct(words.alias("words"), lines.alias("lines")), lambda t: counted(t["words"], t["lines"]))


def failures(measured: Column, rules: Iterable[Rule] = RULES) -> Column:
    """The bits of the rules that a document fails, as a long."""
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(rule.fails(measured), F.lit(1 << rule.bit)).otherwise(0).cast("long"))
    return bits


def policy_mask(version: int) -> int:
    """The bits of a policy's rules."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[version])


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, measurements..., failures) for every row of ``docs``, repeated rows included.

    Other columns of ``docs`` play no part, whatever their names. Null and empty texts measure
    zero and fail ``few_words``.
    """
    measured = docs.select(F.col(key), measurements(F.col(text)).alias("m"))
    return measured.select(key, "m.*", failures(F.col("m")).alias("failures"))


def passes(failed: Column, version: int = 2) -> Column:
    """Whether a document with these failure bits is kept under a policy version."""
    return failed.bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def keep_good(docs: DataFrame, text: str = "text", version: int = 2) -> DataFrame:
    """The rows of ``docs`` that pass a policy, all columns unchanged."""
    return docs.where(bind(measurements(F.col(text)), lambda m: passes(failures(m), version)))


def ablations(ledger: DataFrame, version: int = 2) -> DataFrame:
    """(rule, failing, only_this): documents that fail a rule, and those the policy would keep without it.

    The ledger is first summed by failure bits, so the rules are compared over a few counts.
    """
    mask = policy_mask(version)
    sums = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(
        F.count("*").alias("n")
    )
    rules = [r for r in RULES if mask >> r.bit & 1]
    each = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules]))
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias
    return (
        sums.select("bits", "n", each.alias("r")).groupBy("r.rule")
        .agg(
            count(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)("failing"),
            count(F.col("bits") == F.col("r.bit"))("only_this"),
        )
    )
