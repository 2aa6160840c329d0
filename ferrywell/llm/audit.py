"""How filters interact: what every order of five text filters removes, step by step.

Each document becomes a mask of the filters it fails, and the masks are counted per
source. That small table holds all that the 120 orders need: a recursive query extends
filter prefixes letter by letter, carrying the bits that are applied already, and every
level says what its filter does with each mask. No order reads the documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.session import reliable_checkpoint
from ferrywell.sources.tables import read_table

FILTERS = "ABCDE"
_WHITE = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# One row per filter prefix and mask. Every level applies the prefix's last filter; the
# number of rows depends on the filters alone.
PREFIX_STEPS_SQL = """
WITH RECURSIVE prefixes (prefix, step, mask, bit, before, applied) AS (
  SELECT letter, 1, mask, bit, 0, bit FROM {letters} LATERAL VIEW explode(sequence(0, 31)) AS mask
  UNION ALL
  SELECT concat(p.prefix, l.letter), p.step + 1, p.mask, l.bit, p.applied, p.applied | l.bit
  FROM prefixes p JOIN {letters} l ON (p.applied & l.bit) = 0
)
SELECT prefix, step, mask,
       (mask & applied) = 0 AS kept,
       (mask & bit) != 0 AND (mask & before) = 0 AS removed,
       (mask & bit) != 0 AND (mask & before) != 0 AS redundant,
       mask = bit AS unique_fails
FROM prefixes
"""


def failure_mask(text: Column) -> Column:
    """The bits of filters A to D that ``text`` (not null) fails: under 50 words; fewer
    than 65 distinct words in 100; over 5 capitals in 100 characters; a symbol."""
    words, hundred = F.array_remove(F.split(text, _WHITE), ""), F.lit(100).cast("long")
    return F.when(F.size(words) < 50, 1).otherwise(0) \
        + F.when(hundred * F.size(F.array_distinct(words)) < 65 * F.size(words), 2).otherwise(0) \
        + F.when(hundred * (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) > 5 * F.length(text), 4).otherwise(0) \
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, docs, good, toxic)``: documents per source and failure mask.

    Filter E fails a text that a smaller doc_id has too. A document is good or toxic if
    any of its labels says so. Texts are compared by SHA-256 and never moved.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = reliable_checkpoint(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                             failure_mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")))
    copied = reliable_checkpoint(narrow.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = F.col("first").isNotNull() & F.coalesce(F.col("doc_id") > F.col("first"), F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    return (narrow.join(copied, "digest", "left").select("doc_id", "part", (F.col("mask") + F.when(later, 16).otherwise(0)).alias("mask"))
            .join(marks, "doc_id", "left").groupBy("part", "mask")
            .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` (source; null and empty are one), ``filter_order`` and ``step``: the
    documents that the step's filter keeps and removes, those it would have removed had
    an earlier filter not done so, those that fail it alone, the good and toxic ones it
    removes, and ``shapley``, what the filter removes over all orders.

    A null text counts as empty. A missing doc_id is larger than any other. Without
    documents there are no parts and the result is empty.
    """
    spark = docs.sparkSession
    bits = spark.createDataFrame([(f, 1 << i) for i, f in enumerate(FILTERS)], "letter string, bit int")
    steps = reliable_checkpoint(spark.sql(PREFIX_STEPS_SQL, letters=bits))
    cells = reliable_checkpoint(mask_cells(docs, labels))
    count = lambda flag, n="docs": F.sum(F.when(F.col(flag), F.col(n)).otherwise(0)).alias(flag if n == "docs" else f"{n}_lost")
    per_prefix = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step").agg(
        *[count(c) for c in COUNTS[:4]], count("removed", "good"), count("removed", "toxic"))
    # A prefix stands in every order that begins with it.
    orders = steps.where(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    places = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")).select(
        "filter_order", F.expr("left(filter_order, step)").alias("prefix"))
    rows = reliable_checkpoint(per_prefix.join(F.broadcast(places), "prefix").withColumn("letter", F.right("prefix", F.lit(1))))
    shapley = rows.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shapley, ["part", "letter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of five filters over all documents, per source."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
