"""Secret scans over whole texts, linking credentials that come in parts.

Some patterns are a secret by themselves. Others, such as a login name, a bare key or
a web address, are weak: they are reported only where a complementary part stands
nearby, as a login does near a password. Positions are code points from 0, ends
exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrywell.session import reliable_checkpoint
from ferrywell.sources.tables import read_table


class Kind(NamedTuple):
    """A pattern, of whose leftmost matches those count that have ``least``
    characters in ``group``; what part of a credential it is, and if it is weak.
    Every match has one of the ``signs``, which are quicker to look for."""

    name: str
    pattern: str
    group: int
    least: int
    role: str
    signs: tuple[str, ...] = ("",)
    weak: bool = False

    def occurs_in(self, text: str) -> Column:
        signed = F.lit(False)
        for s in self.signs:
            signed = signed | F.col(text).contains(s)
        return signed & F.col(text).rlike(self.pattern)


KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret", (":", "=")),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier", ("AKIA",)),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
    Kind("login", r"""(?i:(user|user_?name|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]+)""", 2, 3, "identifier", (":", "="), True),
    Kind("key", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40, "secret", weak=True),
    Kind("endpoint", r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\x00-\x20"'<>]+""", 0, 10, "endpoint", ("://",), True),
)
# What a weak part needs nearby.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}


def find_parts(texts: DataFrame) -> DataFrame:
    """``(key, rank, kind, role, weak, start, end)`` of every match in distinct
    ``texts (key, text)``.

    A text is split at the matches: a match starts after all gaps and matches before
    it. Those are added up over rows, so a text may have any number of matches.
    """
    def lengths(values: Column) -> Column:
        return F.transform(values, lambda x: F.length(x))

    def matches(k: Kind) -> Column:
        whole = F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))
        counted = whole if k.group == 0 else F.regexp_extract_all("text", F.lit(k.pattern), F.lit(k.group))
        return F.arrays_zip(lengths(F.split("text", k.pattern)).alias("gap"), lengths(whole).alias("size"), lengths(counted).alias("counted"))

    any_match = F.lit(False)
    for k in KINDS:
        any_match = any_match | k.occurs_in("text")
    # explode_outer, as Spark would compute what explode() gets twice, to filter on it.
    rows = (texts.where(any_match)
            .select("key", F.explode_outer(F.array(*[F.struct(F.lit(i).alias("rank"), matches(k).alias("m")) for i, k in enumerate(KINDS)])).alias("k"))
            .select("key", "k.rank", F.posexplode_outer("k.m").alias("i", "m")).select("key", "rank", "i", "m.*").where("size is not null").distinct())
    upto = Window.partitionBy("key", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
    about = F.array(*[F.struct(F.lit(k.name).alias("kind"), F.lit(k.role).alias("role"), F.lit(k.weak).alias("weak"), F.lit(k.least).alias("least")) for k in KINDS])
    return (ends.select("key", "rank", F.get(about, F.col("rank")).alias("k"), (F.col("end") - F.col("size")).alias("start"), "end", "counted")
            .where("counted >= k.least").select("key", "rank", "k.kind", "k.role", "k.weak", "start", "end"))


def link_parts(parts: DataFrame, reach: int = 200) -> DataFrame:
    """All parts that are no weak ones, and the weak ones with at most ``reach``
    characters between them and a complementary part in the same text. Parts that
    overlap have none between them.

    Of the complementary parts that start before a weak part's reach is over, the one
    that ends last tells if any is near. A running maximum over the text gives its end,
    so many parts in a text never meet pair by pair.
    """
    needs = F.create_map(*[x for role, others in COMPLEMENTS.items() for x in (F.lit(role), F.array(*map(F.lit, others)))])
    told = parts.select("*", F.col("role").alias("needed"), F.col("start").alias("at"), F.lit(False).alias("asks"))
    weak = parts.where("weak").select("*", F.explode(F.element_at(needs, F.col("role"))).alias("needed"), (F.col("end") + reach).alias("at"), F.lit(True).alias("asks"))
    before = Window.partitionBy("key", "needed").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.when(~F.col("asks"), F.col("end"))).over(before)
    linked = told.union(weak).withColumn("last", last).where(F.col("asks") & (F.col("last") >= F.col("start") - reach))
    return parts.where("not weak").union(linked.select(parts.columns).distinct())


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: matches of the three strong kinds, the SHA-256 of their
    list, and ``spans``, the list with linked weak parts. A list has ``kind:start:end``
    by start, then kind. Null and empty texts have none; equal texts share theirs."""
    keyed = docs.select("doc_id", F.md5("text").alias("key"), "text")
    found = link_parts(reliable_checkpoint(find_parts(keyed.select("key", "text"))))
    shown = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    # Stored, so that the join can split a very common text.
    lists = reliable_checkpoint(found.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "weak", shown.alias("span")))).alias("all"),
        *[F.count(F.when(F.col("kind") == k.name, 1)).alias(f"n_{k.name}") for k in KINDS if not k.weak]))
    joined = keyed.select("doc_id", "key").join(lists, "key", "left")

    def text_list(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: s["span"]), ","), F.lit(""))

    return joined.select("doc_id", *[F.coalesce(f"n_{k.name}", F.lit(0).cast("long")).alias(f"n_{k.name}") for k in KINDS if not k.weak],
                         F.sha2(text_list(F.filter("all", lambda s: ~s["weak"])), 256).alias("base_sha256"), text_list(F.col("all")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, root, "documents"))
