"""A full-text index of stored messages, and ranked search over it.

The index is a table of postings: one row per word and message. It grows by batches, each
in its own partition, so new mail never rewrites old postings. Within a batch the postings
lie in ``BUCKETS`` folders by the word's hash and are sorted by word: a search for a word
opens one folder per batch, and there only the files whose range of words has it. A word
that most messages contain is spread over several files like any other run of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywell.operators.store import BatchStore
from ferrywell.session import broadcast_if_small, reliable_checkpoint, with_one_row

BUCKETS = 64
WORD = r"[\p{L}\p{M}\p{Nd}]+"
POSTINGS = "word string, message_id string, subject_hits bigint, body_hits bigint, bucket int"
LENGTHS = "message_id string, words bigint"


def words_of(text: Column) -> Column:
    """The words of ``text``, lower-cased: unbroken runs of letters, combining marks and
    decimal digits. Null has none."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def count_words(messages: DataFrame) -> DataFrame:
    """``(word, message_id, subject_hits, body_hits)`` of messages (message_id, subject,
    body_text)."""
    one = lambda c, s: F.transform(words_of(F.col(c)), lambda w: F.struct(w.alias("word"), F.lit(s).alias("in_subject")))
    found = messages.select("message_id", F.inline(F.concat(one("subject", True), one("body_text", False))))
    return found.groupBy("word", "message_id").agg(F.count_if("in_subject").alias("subject_hits"), F.count_if(~F.col("in_subject")).alias("body_hits"))


def index_batch(store: BatchStore, messages: DataFrame, batch_id: int) -> None:
    """Add the messages that no earlier batch has indexed. Their lengths are written last
    and mark them as indexed, so a repeated batch completes a half-written one."""
    seen = store.rows("message_words", LENGTHS, before=batch_id).select("message_id")
    fresh = messages.select("message_id", "subject", "body_text").join(seen, "message_id", "left_anti")
    postings = reliable_checkpoint(count_words(fresh)).withColumn("bucket", word_bucket(F.col("word")))
    sorted_postings = postings.repartitionByRange("bucket", "word", "message_id").sortWithinPartitions("bucket", "word", "message_id")
    store.write("postings", sorted_postings, batch_id, partition_by=["bucket"])
    hits = postings.groupBy("message_id").agg(F.sum(F.col("subject_hits") + F.col("body_hits")).alias("words"))
    store.write("message_words", fresh.select("message_id").join(hits, "message_id", "left").select(
        "message_id", F.coalesce("words", F.lit(0)).cast("long").alias("words")), batch_id)


def indexed_words(store: BatchStore) -> DataFrame:
    """The whole index."""
    return store.rows("postings", POSTINGS).drop("bucket")


def search_index(store: BatchStore, searches: Sequence[str]) -> DataFrame:
    """``(search, message_id, found, score)``: the messages with at least one word of each
    search, and how relevant they are by BM25; see :func:`relevance`.

    The words asked for are a short parameter list; their buckets prune the folders that
    are read. Repeated words of a search count once, repeated searches too.
    """
    spark = store.spark
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    terms = asked.select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word")).withColumn("bucket", word_bucket(F.col("word")))
    wanted = terms.select("word", "bucket").distinct().collect()
    postings = store.rows("postings", POSTINGS).where(
        F.col("bucket").isin(sorted({r["bucket"] for r in wanted})) & F.col("word").isin(sorted({r["word"] for r in wanted})))
    hits = postings.select("word", "message_id", (F.col("subject_hits") + F.col("body_hits")).alias("f"))
    spread = hits.groupBy("word").agg(F.count("*").alias("n"))  # one row per word asked for
    lengths = store.rows("message_words", LENGTHS)
    totals = lengths.agg(F.count("*").alias("messages"), F.avg("words").alias("mean_words"))
    matched = with_one_row(hits.join(F.broadcast(spread), "word").join(lengths, "message_id"), totals)
    scored = matched.select("word", "message_id", relevance(*[F.col(c) for c in ("messages", "n", "f", "words", "mean_words")]).alias("part"))
    return (scored.join(broadcast_if_small(terms.select("search", "word")), "word").groupBy("search", "message_id")
            .agg(F.count("*").cast("int").alias("found"), F.sum("part").alias("score"))
            .orderBy("search", F.col("score").desc(), "message_id"))


def relevance(messages: Column, with_word: Column, f: Column, words: Column, mean_words: Column) -> Column:
    """What a word adds to a message's score: more if few of all messages have it, if it
    occurs often (``f``), and if the message is short. BM25 with k = 1.2 and b = 0.75."""
    rare = F.log(1 + (messages - with_word + 0.5) / (with_word + 0.5))
    return rare * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * words / mean_words))
