"""Quality rules whose cutoffs follow the data.

A few measures of every text are summed up in quantile sketches per language and
source. A text fails a rule if its measure lies far outside what is usual in its
group, so a cutoff suits code-like sources and prose alike. Sketches are counts of
values per logarithmic bin: they merge by addition, so groups can be rolled up, and
a task that is run again gives the same counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrywell.llm.words import SPACE, Words, find_words, gram_hashes, mix, pieces, text_bytes, word_hashes
from ferrywell.session import broadcast_if_small, reliable_checkpoint
from ferrywell.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), range(65, 91))
NOT_LINE_FEED = np.arange(256) == 0x0A
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

_LEAST_VALUE = 1e-3  # smaller values share bin 0
_BIN_RATIO = 1.04  # quantiles are right to within 2 %


@dataclass(frozen=True)
class Rule:
    """A measure, and how far above its group's median it may lie: ``spreads``
    times the distance from the lower quartile to the median, and at least
    ``slack``. Only the lower half sets the limit, so a group may be nearly half
    junk."""

    measure: str
    slack: float
    spreads: float = 8.0

    @property
    def limit(self) -> str:
        return f"{self.measure}_limit"


RULES = (Rule("symbols_per_word", 0.1), Rule("capital_share", 0.25), Rule("repeat_share", 0.3),
         Rule("dup_lines_per_100_words", 3.0), Rule("chars_per_word", 4.0))


def _per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """The sum of one flag per word, for each text."""
    return np.diff(np.append(0, np.cumsum(flags))[words.text])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each item's value is in its text."""
    key = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, which, times = np.unique(key, return_inverse=True, return_counts=True)
    return times[which]


def count_features(texts: pa.Array) -> list[np.ndarray]:
    """The columns ``COUNTS`` of each text."""
    words = find_words(texts)
    data, borders = text_bytes(texts)
    running = lambda hit: np.append(0, np.cumsum(hit))
    inside = lambda hit: np.diff(running(hit)[borders])

    owner = words.owner()
    grams = gram_hashes(word_hashes(words), 3)
    again = np.zeros(len(owner) + 2, bool)
    whole = owner[2:] == owner[:-2] if len(owner) > 2 else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    at = at[_repeats(owner[at], grams[at]) > 1]
    for i in range(3):
        again[at + i] = True

    lines = find_words(texts, NOT_LINE_FEED)
    filled = running(~SPACE[data])
    with_word = filled[lines.end] > filled[lines.first]
    line_owner, line_hash = lines.owner()[with_word], word_hashes(lines)[with_word]
    distinct = np.unique(mix(line_hash ^ mix(line_owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    n_lines, n_distinct = (np.bincount(x, minlength=len(texts)) for x in (line_owner, line_owner[distinct]))

    return [words.counts(), inside(~SPACE[data] & ((data & 0xC0) != 0x80)), inside(SYMBOLS[data]), n_lines - n_distinct,
            _per_text(words, again[:len(owner)]), inside(CAPITALS[data])]


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the ``COUNTS`` of its texts (null: no words)."""
    source = docs.select(F.col("text").alias("_text"), *[F.col(f"`{c}`") for c in keep])
    kept = source.schema.fields[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            counts = [pa.array(x.astype(np.int64)) for x in count_features(batch["_text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *counts], [*(f.name for f in kept), *(f"_{c}" for c in COUNTS)])

    schema = type(source.schema)([*kept])
    for c in COUNTS:
        schema = schema.add(f"_{c}", "long")
    return source.mapInArrow(run, schema)


def measures() -> dict[str, Column]:
    """The measures that rules look at, from the count columns."""
    n, chars = F.greatest(F.col("_n_words"), F.lit(1)), F.greatest(F.col("_word_chars"), F.lit(1))
    return {"symbols_per_word": F.col("_n_symbols") / n, "capital_share": F.col("_n_capitals") / chars,
            "repeat_share": F.col("_n_repeat_words") / n, "dup_lines_per_100_words": 100 * F.col("_n_dup_lines") / n,
            "chars_per_word": F.col("_word_chars") / n}


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("_n_words") < 50) | (100 * F.col("_n_repeat_words") > 50 * F.col("_n_words"))


def sketch(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Quantile sketches: ``(lang, source, measure, bin, n)``. Texts that fail the
    base rules say nothing about what is usual and are left out."""
    values = measures()
    bins = [F.struct(F.lit(r.measure).alias("measure"), F.when(values[r.measure] <= _LEAST_VALUE, 0).otherwise(
        F.ceil(F.log(values[r.measure] / _LEAST_VALUE) / float(np.log(_BIN_RATIO)))).cast("int").alias("bin")) for r in rules]
    return (counted.where(~base_failed()).select(F.col("lang").alias("lang"), "source", F.explode(F.array(*bins)).alias("x"))
            .groupBy("lang", "source", "x.measure", "x.bin").agg(F.count("*").alias("n")))


def limits(sketches: DataFrame, rules: tuple[Rule, ...] = RULES, least: int = 200) -> DataFrame:
    """One row per language and source with each rule's limit: that of the group's own
    sketch, blended with that of its language's merged one. A group of ``least`` texts
    counts as much as its language, a larger one more, so no single text tips the scale."""
    def quartiles(keys: list[str]) -> DataFrame:
        merged = sketches.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*keys, "measure")
        placed = merged.select("*", F.sum("n").over(group.orderBy("bin")).alias("upto"), F.sum("n").over(group).alias("total"))
        value = F.when(F.col("bin") == 0, 0.0).otherwise(_LEAST_VALUE * F.pow(F.lit(_BIN_RATIO), F.col("bin") - 0.5))
        at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), value))
        limit = {r.measure: at(0.5) + F.greatest(F.lit(r.slack), r.spreads * (at(0.5) - at(0.25))) for r in rules}
        per = placed.groupBy(*keys, "measure").agg(F.max("total").alias("total"), *[v.alias(f"_{m}") for m, v in limit.items()])
        return per.groupBy(*keys).agg(F.max("total").alias("total"), *[
            F.max(F.when(F.col("measure") == r.measure, F.col(f"_{r.measure}"))).alias(r.limit) for r in rules])

    own = quartiles(["lang", "source"])
    wide = quartiles(["lang"]).select(F.col("lang").alias("_lang"), *[F.col(r.limit).alias(f"_{r.limit}") for r in rules])
    return own.join(wide, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[((F.col("total") * F.col(r.limit) + least * F.col(f"_{r.limit}")) / (F.col("total") + least)).alias(f"_{r.limit}") for r in rules])


def judge(counted: DataFrame, group_limits: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``counted`` with ``_base_failed`` and ``_kept``. A group without limits (all
    of its texts fail the base rules) keeps nothing that it could keep."""
    values = measures()
    within = F.lit(True)
    for r in rules:
        within = within & F.coalesce(values[r.measure] <= F.col(f"_{r.limit}"), F.lit(True))
    joined = counted.join(broadcast_if_small(group_limits), F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select(*[F.col(f"`{c}`") for c in counted.columns], base_failed().alias("_base_failed"),
                         (~base_failed() & within).alias("_kept"))


def score_quality(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: its doc_id, counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail. Null languages and sources are
    groups like any other. Repeated rows are judged alike.
    """
    counted = reliable_checkpoint(with_counts(docs, ["doc_id", "lang", "source"]))
    judged = judge(counted, limits(sketch(counted)))
    return judged.select("doc_id", *[F.col(f"_{c}").alias(c) for c in COUNTS[:5]], F.col("_base_failed").alias("base_failed"),
                         F.col("_kept").alias("kept"), F.col("_n_capitals").alias("n_capitals"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns. The texts are read
    twice and not shuffled: once for the sketches, once to judge them."""
    group_limits = reliable_checkpoint(limits(sketch(with_counts(docs, ["lang", "source"]))))
    return judge(with_counts(docs, docs.columns), group_limits).where("_kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_quality(read_table(spark, root, "documents"))
