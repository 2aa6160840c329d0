"""Removing long passages that an earlier document already has.

Runs of ``WINDOW`` words are the edges of a De Bruijn graph, each leading from its
first words to its last. Edges that several documents share are compacted: where an
edge always leads to the same next one, and that one always comes from it, both lie on
one path. Only where a path begins has then to be looked up in the documents.

Edges are matched by hashes, so each match is verified: the words at the source
coordinates of a path are compared with those of every document that seems to have it.
Where they differ, the windows concerned are looked up once more by their words.

Most windows occur once, and to find that out none of them is shuffled. A first pass
shuffles only a sample that every repeated window takes part in: its least k-gram.
Texts are larger than all that is found in them, so only those that a step concerns
are shuffled. A filter of fixed size tells which, whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrywell.llm.words import find_words, gram_hashes, pieces, word_hashes
from ferrywell.session import BROADCAST_MAX_ROWS, reliable_checkpoint, scratch_folder
from ferrywell.sources.tables import read_table

WINDOW = 13
GRAM = 6
FILTER_BITS = 27  # a filter has 2**27 bits, 16 MB, whatever it holds
_LAST = (1 << 63) - 1  # stands for a missing doc_id, which is larger than any other


class Windows:
    """The windows of a piece of texts: the text and word each starts at, its own hash
    of ``bits`` bits, never 0, and that of its least k-gram."""

    def __init__(self, texts: pa.Array, bits: int = 64):
        words = find_words(texts)
        owner, hashes = words.owner(), word_hashes(words)
        least = gram_hashes(hashes, GRAM)
        run, size = WINDOW - GRAM + 1, 1
        while size < run:
            step = min(size, run - size)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            size += step
        grams = gram_hashes(hashes, WINDOW)
        whole = np.flatnonzero(owner[WINDOW - 1:] == owner[:len(grams)])
        self.text, self.least = owner[whole], least[whole]
        self.hash = np.maximum(grams[whole] >> np.uint64(64 - bits), np.uint64(1))
        self.at = whole - words.text[self.text]


def passes(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter from :func:`hash_filter` lets through."""
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (filter_words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap that has every ``hash``. It may let others through, which costs work
    but changes no result. Its size is fixed, so it can be sent to every task."""
    bit = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (hashes.select(F.shiftright(bit, 6).cast("int").alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bits"))
            .groupBy("word").agg(F.bit_or("bits").alias("bits"))).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _sampled(texts: DataFrame) -> DataFrame:
    """``(hash, doc)``: the least k-grams of every window, from ``texts (doc, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            w = Windows(batch["text"])
            new = np.ones(len(w.least), bool)
            new[1:] = (w.least[1:] != w.least[:-1]) | (w.text[1:] != w.text[:-1])
            docs = batch["doc"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(w.least[new].view(np.int64)), pa.array(docs[w.text[new]])], ["hash", "doc"])

    return texts.select("doc", "text").mapInArrow(run, "hash long, doc long")


def _edges(texts: DataFrame, repeated: np.ndarray, bits: int) -> DataFrame:
    """``(hash, after, doc, of, at)``: the windows whose least k-gram is in ``repeated``,
    with the window after each (0 if that is not among them), and where they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            w = Windows(batch["text"], bits)
            on = passes(repeated, w.least)
            after = np.zeros(len(on), np.uint64)
            after[:-1] = np.where((w.text[1:] == w.text[:-1]) & on[1:], w.hash[1:], np.uint64(0))
            rows = pa.array(w.text[on])
            yield pa.RecordBatch.from_arrays([pa.array(w.hash[on].view(np.int64)), pa.array(after[on].view(np.int64)), batch["doc"].take(rows), batch["of"].take(rows), pa.array(w.at[on])],
                                             ["hash", "after", "doc", "of", "at"])

    return texts.select("doc", "of", "text").mapInArrow(run, "hash long, after long, doc long, of long, at long")


def compact(edges: DataFrame) -> DataFrame:
    """``(hash, doc, of, at, size)``: the first window of every path of windows that several
    documents share, where the smallest document has it, and its number of windows."""
    shared = (edges.groupBy("hash").agg(F.min(F.struct("doc", "of", "at")).alias("source"), F.max("doc").alias("last"), F.count("*").alias("n"),
                                        F.when(F.min("after") == F.max("after"), F.min("after")).alias("after"))
              .where("source.doc < last").select("hash", "source.*", "n", "after"))
    # If a window always leads to the same next one, and both occur equally often, then that
    # one always comes from it. All of their occurrences lie side by side, the first ones too,
    # so the window before is the one before it in their source.
    along = Window.partitionBy("doc", "of").orderBy("at")
    led = (F.lag("after").over(along) == F.col("hash")) & (F.lag("n").over(along) == F.col("n"))
    placed = shared.withColumn("begins", ~F.coalesce(led, F.lit(False)))
    return (placed.withColumn("path", F.sum(F.col("begins").cast("int")).over(along)).groupBy("doc", "of", "path")
            .agg(F.max(F.when(F.col("begins"), F.col("hash"))).alias("hash"), F.min("at").alias("at"), F.count("*").alias("size"))
            .select("hash", "doc", "of", "at", "size"))


def concerned(found: DataFrame, on: list[str]) -> Column:
    """Whether a row may have a match in ``found`` by the columns ``on``. A filter of fixed
    size tells; it lets few others through."""
    wanted = hash_filter(found.select(F.xxhash64(*on).alias("hash")))

    @F.pandas_udf("boolean")
    def may_match(hashes: pd.Series) -> pd.Series:
        return pd.Series(passes(wanted, hashes.to_numpy().view(np.uint64)))

    return may_match(F.xxhash64(*on))


def join_few(texts: DataFrame, found: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``texts`` joined to ``found`` by the columns ``on``. Only texts that ``found`` may
    concern are shuffled; a left join adds the others."""
    some = concerned(found, on)
    joined = texts.where(some).join(found, on, how)
    return joined if how == "inner" else joined.unionByName(texts.where(~some), allowMissingColumns=True)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared scratch folder, where ranges take far less room than
    in a checkpoint: their numbers are small, and their digests repeat."""
    folder = scratch_folder(df.sparkSession, "ranges")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with the ``ranges (doc, of, ...)`` of each as a list. A text has at most
    as many as it has windows; those of repeated rows count once."""
    lists = ranges.groupBy("doc", "of").agg(F.collect_set(F.struct(*[c for c in ranges.columns if c not in ("doc", "of")])).alias("ranges"))
    return join_few(texts, lists, ["doc", "of"], how)


def _split(text: bytes | None) -> list[bytes]:
    return (text or b"").split()


def _digest(words: list[bytes], at: int, size: int) -> bytes:
    """A digest of the words of ``size`` windows, which no other words are known to share."""
    return blake2b(b" ".join(words[at:at + size + WINDOW - 1]), digest_size=16).digest()


def _read_sources(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """``(hash, first, size, digest)``: the paths with a digest of the words at their source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc, text, ranges in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist(), batch["ranges"].to_pylist()):
                words = _split(text)
                rows += [(r["hash"], doc, r["size"], _digest(words, r["at"], r["size"])) for r in ranges]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 3 + [pa.binary()])], ["hash", "first", "size", "digest"])

    return _with_ranges(texts, paths).select("doc", "text", "ranges").mapInArrow(run, "hash long, first long, size long, digest binary")


def _beginnings(texts: DataFrame, heads: np.ndarray, bits: int) -> DataFrame:
    """``(doc, of, hash, at)`` of the windows in ``heads``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            w = Windows(batch["text"], bits)
            on = passes(heads, w.hash)
            rows = pa.array(w.text[on])
            yield pa.RecordBatch.from_arrays([batch["doc"].take(rows), batch["of"].take(rows), pa.array(w.hash[on].view(np.int64)), pa.array(w.at[on])],
                                             ["doc", "of", "hash", "at"])

    return texts.select("doc", "of", "text").mapInArrow(run, "doc long, of long, hash long, at long")


def _verify(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``(doc, of, at, end, same)``: the word ranges of ``found (doc, of, at, size, digest)``
    and whether they have the words of their source. Ranges of one text that touch and
    have the same answer become one, as near copies have many short paths side by side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows: list[list] = []
            for doc, of, text, ranges in zip(batch["doc"].to_pylist(), batch["of"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist(), batch["ranges"].to_pylist()):
                words, last = _split(text), {}
                for at, size, digest in sorted((r["at"], r["size"], r["digest"]) for r in ranges):
                    same, end = _digest(words, at, size) == digest, at + size + WINDOW - 1
                    if same in last and at <= last[same][3]:
                        last[same][3] = max(end, last[same][3])
                    else:
                        last[same] = [doc, of, at, end, same]
                        rows.append(last[same])
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 4 + [pa.bool_()])], ["doc", "of", "at", "end", "same"])

    return _with_ranges(texts, found).select("doc", "of", "text", "ranges").mapInArrow(run, "doc long, of long, at long, end long, same boolean")


def _look_up_words(texts: DataFrame, doubtful: DataFrame, bits: int) -> DataFrame:
    """``(doc, of, at, end)``: the windows that an earlier document has too, among those with
    the hash of a window in the ``doubtful (doc, of, at, end)`` ranges, by their words."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            w = Windows(batch["text"], bits)
            start = np.searchsorted(w.text, np.arange(batch.num_rows))
            on = [w.hash[s + r["at"]:s + r["end"] - WINDOW + 1] for s, ranges in zip(start, batch["ranges"].to_pylist()) for r in ranges]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(on)).view(np.int64))], ["hash"])

    wanted = hash_filter(_with_ranges(texts, doubtful).select("text", "ranges").mapInArrow(hashes, "hash long"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            w = Windows(batch["text"], bits)
            on = np.flatnonzero(passes(wanted, w.hash))
            split = {i: _split(batch["text"][i].as_py().encode()) for i in np.unique(w.text[on]).tolist()}
            said = [b" ".join(split[i][a:a + WINDOW]) for i, a in zip(w.text[on].tolist(), w.at[on].tolist())]
            rows = pa.array(w.text[on])
            yield pa.RecordBatch.from_arrays([batch["doc"].take(rows), batch["of"].take(rows), pa.array(w.at[on]), pa.array(said, pa.binary())], ["doc", "of", "at", "words"])

    said = texts.select("doc", "of", "text").mapInArrow(windows, "doc long, of long, at long, words binary")
    first = reliable_checkpoint(said.groupBy("words").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last"))
    return said.join(first, "words").where("first < doc").select("doc", "of", "at", (F.col("at") + WINDOW).alias("end"))


def _cut(covered: DataFrame) -> DataFrame:
    """Cut the words of ``ranges`` out of each text, and all windows of a ``copy``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for text, copy, ranges in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["copy"].to_pylist(), batch["ranges"].to_pylist()):
                words = _split(text)
                kept = words
                if copy and len(words) >= WINDOW:
                    kept = []
                elif ranges:
                    kept, done = [], 0
                    for at, end in sorted((r["at"], r["end"]) for r in ranges):
                        kept += words[done:at]
                        done = max(done, end)
                    kept += words[done:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return covered.select("doc_id", "text", "copy", "ranges").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")


def remove_repeated_passages(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    ``kept`` has the words that remain, joined by one space, in UTF-8. A word goes if a
    window of ``WINDOW`` words around it also starts in a document with a smaller doc_id;
    a missing doc_id is larger than any other. Shorter and empty texts keep all words.
    Equal texts are looked at once, so a large group of copies costs no more than one.
    An empty table gives an empty one. The result is the same with any ``hash_bits``;
    fewer make more matches fail their verification.
    """
    keyed = (docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.md5("text").alias("key"), "text")
             .withColumn("of", F.xxhash64("key")))
    copies = reliable_checkpoint(keyed.where("key is not null").groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    few = copies.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    marked = keyed.join(F.broadcast(copies), "key", "left") if few else join_few(keyed, copies, ["key"], "left")
    marked = marked.withColumn("copy", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)))
    texts = marked.where("not copy")

    samples = _sampled(texts).groupBy("hash").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    paths = _stored(compact(_edges(texts, hash_filter(samples), hash_bits)))
    sources = _stored(_read_sources(texts, paths).distinct())
    found = _beginnings(texts, hash_filter(paths), hash_bits).join(sources, "hash").where("first < doc")
    ranges = _stored(_verify(texts, _stored(found.select("doc", "of", "at", "size", "digest"))))
    repeated, doubtful = (ranges.where(c).drop("same") for c in ("same", "not same"))
    if not doubtful.isEmpty():
        repeated = _stored(repeated.union(_look_up_words(texts, doubtful, hash_bits)))
    return _cut(_with_ranges(marked, repeated, "left"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier ones already have, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
