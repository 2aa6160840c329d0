"""URL filters: rules on a host and its subdomains, and on a path's beginning.

Every URL is expanded into the rules that could fit it: each ending of its host at a
dot with each beginning of its path, of the sizes that rules have. These meet the
rules on a short prefix of their digests, which keeps the join key small, and the
full digests then confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.session import reliable_checkpoint
from ferrywell.sources.tables import read_table

_SHORT = 8  # hex digits of the digest that are joined on
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, path)
DEFAULT_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty for null and for URLs without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules (verdict, host, path)`` fit their host and its subdomains where the URL's
    path starts with theirs. The longest rule wins, then the one with the longer
    host, then ``block``. Pages that no rule fits, among them those without a host,
    have a null rule and the verdict ``otherwise``. Rules with nulls fit nothing.
    """
    sites = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule = F.concat("host", "path")
    listed = rules.where("host != '' and path is not null and verdict is not null").select(
        "verdict", rule.alias("rule"), F.length("host").alias("host_size"), F.sha2(rule, 256).alias("digest"))
    # How many labels and characters rules have: bounded by the longest host name and path of a rule.
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("sizes")).first()

    distinct = sites.where("host != ''").select("host", "path").distinct()
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in sorted(shape["labels"])])) if shape["labels"] else F.array().cast("array<string>")
    paths = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in sorted(shape["sizes"])])) if shape["sizes"] else F.array().cast("array<string>")
    expanded = (distinct.select("host", "path", F.explode(hosts).alias("h")).select("host", "path", "h", F.explode(paths).alias("p"))
                .select("host", "path", F.sha2(F.concat("h", "p"), 256).alias("own")))
    found = (expanded.withColumn("short", F.substring("own", 1, _SHORT))
             .join(listed.withColumn("short", F.substring("digest", 1, _SHORT)), "short").where("own = digest")
             .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "host_size", (F.col("verdict") == "block").alias("block"), "rule", "verdict")).alias("best")))
    # Stored, so that the join can split a very common URL.
    return sites.join(reliable_checkpoint(found), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page judged by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, root, "pages"), rules)
