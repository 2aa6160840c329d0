"""Mixing sources to target weights.

Documents form a tree of domains, languages and sources. A budget of tokens is handed
down by weight. A branch that has too little takes what it has, and its siblings share
the rest by their weights; only when they are all used up does it go to the siblings
of their parent. Each source then gives whole passes over its documents, each in an
order of its own drawn from the seed, and the beginning of one more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrywell.llm.words import with_word_counts
from ferrywell.session import broadcast_if_small, reliable_checkpoint
from ferrywell.sources.tables import read_table

_BUCKET_SHIFT = 52  # the top 12 bits of the order: each source is summed up in 4096 stretches

# Sources that are no general web text, and the weights of each level; what is not listed has weight 1.
DOMAINS = {"src1": "reference", "src2": "reference", "src3": "reference", "src4": "forum", "src5": "forum"}
WEIGHTS = ({"web": 6.0, "reference": 3.0, "forum": 1.0}, {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}, {})


def branch(domains: Mapping[str, str] = DOMAINS) -> list[Column]:
    """The levels of the tree for documents; a null language or source is an empty name."""
    lang, source = (F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source"))
    domain = F.lit("web")
    for name in sorted(set(domains.values())):
        domain = F.when(source.isin([s for s, d in domains.items() if d == name]), name).otherwise(domain)
    return [domain, lang, source]


def share_budget(leaves: DataFrame, weights: Sequence[Mapping[str, float]], share: float, epochs: int) -> DataFrame:
    """Add ``budget`` to ``leaves (l0, l1, ..., tokens)``: ``share`` of all tokens, of
    which no leaf takes more than ``epochs`` times its own."""
    names = [f"l{i}" for i in range(len(weights))]
    given = leaves.agg((share * F.sum("tokens")).alias("budget"))
    for depth, listed in enumerate(weights):
        above, own = names[:depth], names[depth]
        weight = F.lit(1.0)
        for name, value in listed.items():
            weight = F.when(F.col(own) == name, float(value)).otherwise(weight)
        level = leaves.groupBy(*above, own).agg((epochs * F.sum("tokens")).cast("double").alias("most")).withColumn("weight", weight)
        level = level.join(given, above) if above else level.join(F.broadcast(given))  # one row
        # By what they have per weight, the first siblings are used up. What the others get per
        # weight is (budget - used up) / weights left, which is greatest at the first of them.
        siblings = Window.partitionBy(*above)
        order = siblings.orderBy(F.col("most") / F.col("weight"), own)
        used = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        rates = level.withColumn("rate", (F.col("budget") - used) / left)
        given = rates.select(*above, own, F.least("most", F.col("weight") * F.max("rate").over(siblings)).alias("budget"))
    return leaves.join(given, names)


def _order(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def plan_mixture(sized: DataFrame, weights: Sequence[Mapping[str, float]], share: float, epochs: int, seed: int) -> DataFrame:
    """Per leaf the number of ``whole`` passes, and the place in the order of the next
    one up to which documents are taken (``upto``; null: none), from narrow rows
    ``sized (doc_id, l0, l1, ..., tokens)``.

    The prefix ends before the document that would exceed the budget. Sums over 4096
    stretches of the order show in which stretch that is, and only its documents are
    sorted, so a source may hold any share of all rows.
    """
    names = [f"l{i}" for i in range(len(weights))]
    leaves = reliable_checkpoint(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    budgets = share_budget(leaves, weights, share, epochs).withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0))
    budgets = reliable_checkpoint(budgets.select(*names, "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest")))

    placed = sized.join(broadcast_if_small(budgets), names).withColumn("place", _order(seed, F.col("whole"))).withColumn("stretch", F.shiftright("place", _BUCKET_SHIFT))
    before = Window.partitionBy(*names).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy(*names, "stretch").agg(F.sum("tokens").alias("sum"), F.max("place").alias("end"), F.first("rest").alias("rest"))
    stretches = reliable_checkpoint(stretches.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0))))
    passed = stretches.where("before + sum <= rest").groupBy(*names).agg(F.max("end").alias("end"))
    border = stretches.where("before <= rest and before + sum > rest").select(*names, "stretch", "before")
    # Peers count together: rows with one doc_id are taken or left as one.
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place")) + F.col("before")
    last = placed.join(broadcast_if_small(border), [*names, "stretch"]).withColumn("upto", upto).where("upto <= rest").groupBy(*names).agg(F.max("place").alias("last"))
    return budgets.join(passed, names, "left").join(last, names, "left").select(*names, "whole", F.greatest("end", "last").alias("upto"))


def mix_sources(docs: DataFrame, levels: Sequence[Column] | None = None, weights: Sequence[Mapping[str, float]] = WEIGHTS,
                share: float = 1.0, epochs: int = 4, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with an ``epoch`` from 0: a row
    comes once for every pass that it is in.

    ``share`` is the budget as a share of the tokens there are; tokens are words. Texts
    without words cost nothing and go with their place in the order. Rows with the same
    doc_id in one source are taken together.
    """
    levels = branch() if levels is None else levels
    names = [f"l{i}" for i in range(len(levels))]
    sized = with_word_counts(docs.select("doc_id", "text", *[c.alias(n) for c, n in zip(levels, names)]), "tokens").select("doc_id", *names, "tokens")
    plan = plan_mixture(reliable_checkpoint(sized), weights, share, epochs, seed)
    plan = reliable_checkpoint(plan.select(*[F.col(n).alias(f"_{n}") for n in names], F.col("whole").alias("_whole"), F.col("upto").alias("_upto")))
    same = F.lit(True)
    for c, n in zip(levels, names):
        same = same & (c == F.col(f"_{n}"))
    passes = F.col("_whole") + F.when(_order(seed, F.col("_whole")) <= F.col("_upto"), 1).otherwise(0)
    taken = docs.join(broadcast_if_small(plan), same).withColumn("_passes", passes.cast("int")).where("_passes > 0")
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"], F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)).alias("epoch"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to the default weights, with up to four passes over a source."""
    docs = read_table(spark, root, "documents")
    domain, lang, source = branch()
    return mix_sources(docs).select("doc_id", "epoch", domain.alias("domain"), lang.alias("lang"), source.alias("source"))
