"""Benchmark decontamination by winnowing.

Of every run of ``w`` consecutive k-grams of words, the one with the least hash is
kept as a fingerprint. A passage of ``k + w - 1`` words that a document shares with a
benchmark item holds one such run, so both keep the same fingerprint inside it.
Fingerprints that meet are extended word by word to either side, which finds every
shared passage of the full length and nothing shorter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.session import broadcast_if_small, reliable_checkpoint
from ferrywell.sources.tables import read_table

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())

WINDOW = 13
GRAM = 8


def split_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, _CAPITALS + _BETWEEN, _CAPITALS.lower() + " " * len(_BETWEEN)), " "), "")


def _roll(df: DataFrame, array: str, width: int, merge: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """Add ``name``: for each place of ``array``, the elements of ``width`` places
    from there on merged into one. Each step pairs the array with itself shifted, so
    ``merge`` sees elements twice where widths overlap. Places near the end merge less."""
    df, size = df.withColumn(name, F.col(array)), 1
    while size < width:
        step = min(size, width - size)
        df = df.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.greatest(F.size(name) - step, F.lit(0))), merge))
        size += step
    return df


def _least_grams(worded: DataFrame, length: int, gram: int) -> DataFrame:
    """Texts of at least ``length`` words with their words' hashes (``codes``), those of
    k-grams (``grams``), and for each run of k-grams the ``least``."""
    others = [F.col(c) for c in worded.columns if c != "words"]
    codes = worded.where(F.size("words") >= length).select(*others, F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    return _roll(_roll(codes, "codes", gram, lambda a, b: F.xxhash64(a, b), "grams"), "grams", length - gram + 1, lambda a, b: F.least(a, b), "least")


def winnow(worded: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per fingerprint of the ``words`` of each row: its ``hash``, where it
    starts (``at``, from 1) and the hashes of the words that a passage of ``length``
    words with it could hold: its ``own``, and those ``before`` and ``after`` it, the
    nearest first, null beyond the text."""
    run, reach = length - gram + 1, length - gram

    def around(array: str, i: Column, offsets: range) -> list[Column]:
        return [F.get(F.col(array), i + o) for o in offsets]  # slice() would copy the whole array each time

    kept = F.sequence(F.lit(0), F.size("codes") - gram)
    if run > 1:
        # A k-gram is kept if it is the least of some run that it is in: then the greatest of those runs' minima is its own hash.
        kept = F.filter(kept, lambda i: F.greatest(*around("least", i, range(1 - run, 1))) == F.get("grams", i))
    prints = F.transform(kept, lambda i: F.struct(
        (i + 1).alias("at"), F.get("grams", i).alias("hash"), F.array(*around("codes", i, range(gram))).alias("own"),
        F.array(*around("codes", i, range(-1, -reach - 1, -1))).cast("array<long>").alias("before"),
        F.array(*around("codes", i, range(gram, length))).cast("array<long>").alias("after")))
    # Not explode: Spark would put a filter on the exploded array below all of the above, computing it inside lambdas.
    others = [c for c in worded.columns if c != "words"]
    return _least_grams(worded, length, gram).select(*others, F.explode_outer(prints).alias("p")).select(*others, "p.*")


def _count_words(text: Column) -> Column:
    return F.coalesce(F.size(split_words(text)), F.lit(0)).cast("long")


def _alike(a: str, b: str) -> Column:
    """How many words two runs have in common before they first differ."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differ > 0, differ - 1).otherwise(F.size(a)).cast("int")


def _meeting(docs: DataFrame, theirs: DataFrame, length: int, gram: int) -> DataFrame:
    """The ``docs`` that have a fingerprint of ``theirs`` at all. Only bare hashes are
    compared here, so the rest of the work is done for few texts."""
    worded = docs.select("key", split_words(F.col("text")).alias("words"))
    hashes = _least_grams(worded, length, gram).select("key", F.explode_outer(F.array_distinct("least")).alias("hash"))
    keys = hashes.join(broadcast_if_small(theirs.select("hash").distinct(), 2_000_000), "hash", "left_semi").select("key").distinct()
    return docs.join(broadcast_if_small(reliable_checkpoint(keys)), "key", "left_semi")


def shared_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(key, item_id, first, last)``: the words of the texts with this ``key`` that
    are in a passage of ``WINDOW`` words of the item, or in the whole of a shorter
    item. Overlapping passages may come as several rows."""
    worded_items = items.select("item_id", split_words(F.col("text")).alias("words"))
    short = [r["n"] for r in worded_items.select(F.size("words").alias("n")).where(f"n between 1 and {WINDOW - 1}").distinct().collect()]
    found = None
    for length, gram, of_length in [(WINDOW, GRAM, F.size("words") >= WINDOW), *((n, n, F.size("words") == n) for n in sorted(short))]:
        theirs = reliable_checkpoint(winnow(worded_items.where(of_length), length, gram).select(
            "item_id", "hash", *[F.col(c).alias(f"item_{c}") for c in ("own", "before", "after")]))
        worded = _meeting(docs, theirs, length, gram).select("key", split_words(F.col("text")).alias("words"))
        met = winnow(worded, length, gram).join(broadcast_if_small(theirs), "hash").where("own = item_own")
        spans = (met.select("key", "item_id", "at", _alike("before", "item_before").alias("left"), _alike("after", "item_after").alias("right"))
                 .where(F.col("left") + gram + F.col("right") >= length)
                 .select("key", "item_id", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + gram - 1 + F.col("right")).alias("last")))
        found = spans if found is None else found.union(spans)
    return found


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per text with a shared passage: its ``key``, ``n_hit`` words in such passages,
    and the sorted ``item_ids`` (as strings; an item without an id is not listed)."""
    spans = shared_passages(docs.select(F.md5("text").alias("key"), "text"), items)
    return (spans.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"),
                                     F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .select("key", F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))).cast("long").alias("n_hit"),
                    "item_ids"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are the benchmark's."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def judge_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs``. Null and empty texts have no words and are clean;
    equal texts share their result; items without words match nothing."""
    hits = reliable_checkpoint(contamination(docs, items))  # stored, so that the join can split a very common text
    joined = docs.select("doc_id", F.md5("text").alias("key"), _count_words(F.col("text")).alias("n_words")).join(hits, "key", "left")
    n_hit, ids = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("item_ids", F.array().cast("array<string>"))
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                         F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts are not contaminated, with all their columns."""
    hits = reliable_checkpoint(contamination(docs, items).select(F.col("key").alias("_key"), F.col("n_hit").alias("_n_hit")))
    joined = docs.join(broadcast_if_small(hits), F.md5(docs["text"]) == F.col("_key"), "left")
    dirty = F.coalesce(is_contaminated(F.col("_n_hit"), _count_words(docs["text"])), F.lit(False))
    return joined.where(~dirty).drop("_key", "_n_hit")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """All documents against all benchmark items."""
    return judge_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
