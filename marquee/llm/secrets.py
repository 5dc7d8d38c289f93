"""Secret scan with corpus-wide ownership frequency.

Texts are searched for credentials in fixed forms, and for further random-looking strings. Every
found value is hashed, and the hashes are counted over the distinct repositories and owners that
hold them. A value that many owners have is a copied example (documentation, test fixtures); a
value that only one owner has is likely to be a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

# Kinds in the order in which spans with the same start are listed. Each is (pattern, the least
# length of the value, the group that is the value). Matches never overlap within a kind.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = {
    "assign": (ASSIGN, 8, 2),
    "access": (r"AKIA[A-Z0-9]+", 16, 0),
    "hex": (r"[0-9a-f]{32,}", 32, 0),
}
# A run of 20 or more token characters that holds lower case, upper case and a digit.
RANDOM = r"(?<![A-Za-z0-9+_-])(?=[a-z0-9+_-]*[A-Z])(?=[A-Z0-9+_-]*[a-z])(?=[A-Za-z+_-]*[0-9])[A-Za-z0-9+_-]{20,}"


def matches(text: Column, kind: str, order: int, pattern: str, least: int, group: int) -> Column:
    """Matches of a pattern as an array of (order, kind, nth, gap, length, value_sha256), in text order.

    ``gap`` is the number of code points since the match before, and the digest is null if the value
    is too short to count. Texts without a match have an empty array.
    """
    def described(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("length"),
            F.when(F.length(value) >= least, F.sha2(value, 256)).alias("value_sha256"),
        )

    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), described)
    numbered = F.transform(found, lambda m, i: F.struct(
        F.lit(order).alias("order"), F.lit(kind).alias("kind"), i.alias("nth"), m["gap"].alias("gap"),
        m["length"].alias("length"), m["value_sha256"].alias("value_sha256"),
    ))
    # The text after the last match is no match.
    listed = F.filter(numbered, lambda m: m["length"].isNotNull())
    none = F.array().cast("array<struct<order:int,kind:string,nth:int,gap:int,length:int,value_sha256:string>>")
    return F.when(text.rlike(pattern), listed).otherwise(none)


def find_matches(text: Column) -> Column:
    """The matches of all fixed forms and of random-looking strings."""
    text = F.coalesce(text, F.lit(""))
    forms = [*FORMS.items(), ("random", (RANDOM, 20, 0))]
    return F.concat(*[matches(text, kind, i, *form) for i, (kind, form) in enumerate(forms)])


def placed_spans(matched: DataFrame) -> DataFrame:
    """(row, ..., start, order, end, kind, value_sha256) from the exploded matches ``m`` of each row.

    Running sums over gaps and lengths give the positions, so that time follows the number of
    matches in a text. Random-looking strings within a fixed form are left out: of the fixed forms
    that start no later, the one that reaches furthest tells whether a string lies in one.
    """
    so_far = Window.partitionBy("row", "m.order").orderBy("m.nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap").cast("long") + F.col("m.length")).over(so_far)
    spans = matched.withColumn("end", end).where("m.value_sha256 is not null").select(
        *[c for c in matched.columns if c != "m"], (F.col("end") - F.col("m.length")).alias("start"),
        F.col("m.order").alias("order"), "end", F.col("m.kind").alias("kind"), F.col("m.value_sha256").alias("value_sha256"),
    )
    before = Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("kind") != "random", F.col("end"))).over(before)
    return spans.withColumn("reach", reach).where("kind != 'random' or reach is null or reach < end").drop("reach")


def scan_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    repository: Column | str = "repository",
    owner: Column | str = "owner",
    example_owners: int = 3,
) -> DataFrame:
    """(key, found): for every row of ``docs`` the credentials in its text, with who else has them.

    ``found`` is an array of (start, end, kind, value_sha256, owners, repositories, live), ordered
    by start, then by kind as in ``FORMS``. ``live`` is false for values that at least
    ``example_owners`` owners hold. Fixed forms are always listed; a random-looking string is
    listed only if it is live. Null and empty texts have an empty array, repeated rows a result
    each, and all rows without an owner count as one owner.

    The texts are read once: what is found in them goes to a table in the shared folder, and only
    that table is counted and joined. A value that very many rows hold is counted in each task
    before it is shuffled.
    """
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
            F.coalesce(as_column(repository).cast("string"), F.lit("")).alias("repository"),
            F.coalesce(as_column(owner).cast("string"), F.lit("")).alias("owner"),
            find_matches(F.col(text)).alias("found"),
        ),
        "secret-matches",
    )
    each = stored(placed_spans(scanned.select("row", "repository", "owner", F.explode("found").alias("m"))), "secret-spans")
    frequency = stored(
        each.select("value_sha256", "repository", "owner").distinct()
        .groupBy("value_sha256").agg(
            F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
        ),
        "secret-owners",
    )
    judged = (
        each.drop("repository", "owner").join(frequency, "value_sha256")
        .withColumn("live", F.col("owners") < example_owners)
        .where((F.col("kind") != "random") | F.col("live"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "start", "order", "end", "kind", "value_sha256", "owners", "repositories", "live"
        ))).alias("judged"))
    )
    public = lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "value_sha256", "owners", "repositories", "live")])
    return scanned.select("row", "key").join(judged, "row", "left").select(
        F.col("key").alias(key),
        F.transform(F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType)), public).alias("found"),
    )
