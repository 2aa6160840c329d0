"""Near-duplicate documents by MinHash, verified in steps.

Equal shingle sets become one item. Items whose signatures agree on a whole band are
candidates. The rest of a pair's signatures is then compared batch by batch: once the
posterior chance that the pair is similar enough falls below ``MISS``, it is dropped.
What survives is decided on the full shingle sets.

Pairs within a large bucket are never listed. First every item is tried with one partner
only, which joins most groups of copies. Items that share a bucket but are not connected
by then are compared inside tasks, a block of a bucket against another, and only as many
links come out as connect them. Items that signatures alone connect form a cluster, whose
full sets are compared in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.llm.components import connected_components
from ferrywell.llm.words import LOWER, find_words, gram_hashes, mix, pieces, word_hashes
from ferrywell.session import broadcast_if_small, reliable_checkpoint, spread
from ferrywell.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 48, 8  # a pair at similarity 0.85 shares no band with a chance of 2 in 10 million
SIGNATURE = 128  # minima of which a pair's signatures keep a byte each
BATCH = 32
MISS = 1e-7
BLOCK = 1024  # items of a bucket that are compared with as many others at once
SHINGLES = 1 << 21  # shingles of the items that are compared with others by their sets at once
COLUMNS = 4096

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(32))


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes: ``size`` consecutive words
    with A-Z lower-cased, or all words of a shorter text."""
    words = find_words(texts)
    hashes = word_hashes(words._replace(data=LOWER[words.data]))
    grams, counts = gram_hashes(hashes, size), words.counts()
    sets = []
    for first, n in zip(words.text[:-1].tolist(), counts.tolist()):
        if 0 < n < size:
            sets.append(gram_hashes(hashes[first:first + n], n) + np.uint64(n))
        else:
            sets.append(np.unique(grams[first:first + max(n - size + 1, 0)]))
    return sets


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and signature bytes of sets that are not empty."""
    values, starts = np.concatenate(sets), np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = np.stack([np.minimum.reduceat((values ^ m) * f, starts) for m, f in zip(_MASKS, _FACTORS)], axis=1)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(sets), axis=0)
    for row in range(ROWS):
        keys = mix(keys ^ least[:, row::ROWS])
    return keys, (mix(least[:, :SIGNATURE]) & np.uint64(255)).astype(np.uint8)


def summarize(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n, same, bands, signature)`` per row; ``same`` is equal for
    equal shingle sets, and null with ``bands`` and ``signature`` for empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch["text"])
            full = [i for i, s in enumerate(sets) if len(s)]
            same, bands, signature = ([None] * len(sets) for _ in range(3))
            if full:
                keys, low = signatures([sets[i] for i in full])
                for i, k, x in zip(full, keys.view(np.int64), low):
                    same[i], bands[i], signature[i] = xxhash.xxh3_128_digest(sets[i].tobytes()), k, x.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
                ["doc_id", "text_key", "n", "same", "bands", "signature"])

    return spread(docs.select("doc_id", "text")).select("doc_id", F.md5("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key string, n long, same binary, bands array<long>, signature binary")


@lru_cache
def least_matches(percent: int) -> np.ndarray:
    """How many of the first ``BATCH``, ``2 * BATCH``, ... signature bytes must agree for
    a similarity of ``percent`` to stay possible.

    With a flat prior, the chance that the true share of agreeing bytes is at least ``p``
    after ``m`` of ``n`` agree is that of at most ``m`` hits in ``n + 1`` draws at ``p``.
    """
    p = percent / 100 + (1 - percent / 100) / 256  # bytes also agree by chance
    needed = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += math.comb(n + 1, m) * p ** m * (1 - p) ** (n + 1 - m)
        needed.append(m)
    return np.array(needed)


def plausible(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs ``(x[i], y[i])`` of rows of the signatures ``a`` and ``b`` pass every batch."""
    left, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
    for at, needed in zip(range(0, SIGNATURE, BATCH), least_matches(percent)):
        matches = matches + (a[x[left], at:at + BATCH] == b[y[left], at:at + BATCH]).sum(axis=1)
        stay = matches >= needed
        left, matches = left[stay], matches[stay]
    return left


def _rows(column: pa.Array) -> np.ndarray:
    """Signatures as a matrix, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def _plausible_pairs(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` of items that pass the comparison of signatures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).take(pa.array(plausible(_rows(batch["sa"]), _rows(batch["sb"]), every, every, percent)))

    side = lambda c: items.select(F.col("item").alias(c), F.col("signature").alias(f"s{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _blocks(members: DataFrame, key: str, count: Column, columns: list[str]) -> DataFrame:
    """Rows ``(i, j, m)`` in which each two of a group's ``count`` blocks meet; a group's
    members are dealt into its blocks by their item."""
    own = members.withColumn("block", F.pmod(F.xxhash64("item"), count).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))))
    return own.groupBy(key, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).agg(
        F.collect_list(F.struct("block", *columns)).alias("m")).select("i", "j", "m")


def components(n: int, x: np.ndarray, y: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """The least of ``n`` nodes that each can reach over the links ``(x[i], y[i])`` and
    between nodes with equal ``labels``."""
    least = np.arange(n)
    if labels is not None:
        _, first, group = np.unique(labels, return_index=True, return_inverse=True)
        x, y = np.concatenate([x, np.arange(n)]), np.concatenate([y, first[group]])
    while len(x):
        low = np.minimum(least[x], least[y])
        before = least.copy()
        np.minimum.at(least, x, low)
        np.minimum.at(least, y, low)
        least = least[least]
        if (before == least).all():
            break
    return least


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The size of every intersection of two ``sets``, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    twice = count[column] > 1
    owner, column = owner[twice], (np.cumsum(count > 1) - 1)[column[twice]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        out += has @ has.T
    return out


def _linked(blocks: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links ``(a, b)`` that connect what similar items of :func:`_blocks` connect: similar
    by their signatures, or also by their ``shingles`` if ``exact``.

    Pairs are not listed. Within a block every item is linked to the least that it reaches;
    two blocks add only links between groups that neither of them has connected.
    """
    def links(i: int, j: int, m: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        block, item, root, n = (m.field(c).to_numpy() for c in ("block", "item", "root", "n"))
        x, y = np.triu_indices(len(item), 1)
        on = (root[x] != root[y]) & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y]))
        x, y = x[on], y[on]
        rows = _rows(m.field("signature"))
        keep = plausible(rows, rows, x, y, percent)
        x, y = x[keep], y[keep]
        if exact and len(x):
            some, place = np.unique(np.concatenate([x, y]), return_inverse=True)
            shingles = m.field("shingles")
            shared = shared_shingles([shingles[k].values.to_numpy() for k in some.tolist()])[place[:len(x)], place[len(x):]].astype(np.int64)
            keep = 100 * shared >= percent * (n[x] + n[y] - shared)
            x, y = x[keep], y[keep]
        every = components(len(item), x, y, root)
        inside = block[x] == block[y]
        known = components(len(item), x[inside], y[inside], root) if i != j else components(len(item), x[:0], y[:0], root)
        new = np.flatnonzero((known == np.arange(len(item))) & (every != known))
        return item[new], item[every[new]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [links(i, j, m.values) for i, j, m in zip(batch["i"].to_pylist(), batch["j"].to_pylist(), batch["m"])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found]) if found else [], pa.int64()) for k in (0, 1)], ["a", "b"])

    return reliable_checkpoint(blocks.mapInArrow(run, "a long, b long"))


def _shingles(wanted: DataFrame, items: DataFrame, docs: DataFrame) -> DataFrame:
    """``(item, shingles)`` of the ``wanted (item)``, taken from the texts again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch["text"])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["item"], sets], ["item", "shingles"])

    wanted = reliable_checkpoint(wanted.distinct().join(items.select("item", "text_key"), "item"))
    texts = docs.select(F.md5("text").alias("text_key"), "text").join(broadcast_if_small(wanted), "text_key").dropDuplicates(["item"])
    return reliable_checkpoint(texts.select("item", "text").mapInArrow(run, "item long, shingles array<long>"))


def _confirm(pairs: DataFrame, items: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose full shingle sets are similar enough."""
    pairs = reliable_checkpoint(pairs)
    sets = _shingles(pairs.select(F.explode(F.array("a", "b")).alias("item")), items, docs)
    side = lambda c: sets.select(F.col("item").alias(c), F.col("shingles").alias(f"s{c}"))
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    both = F.size("sa") + F.size("sb") - F.col("shared")
    return reliable_checkpoint(pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared)
                               .where(100 * F.col("shared") >= percent * both).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` in 100 of their
    union; ``component_id`` is the smallest doc_id that can be reached over links, and
    ``kept`` marks the documents that have it. Null, empty and blank texts have no shingles
    and are linked with nothing. Rows with a null doc_id take part and are never the smallest;
    they are kept only where no other row of their component has an id. Repeated rows come
    out repeated, an empty table gives an empty result, and other columns are ignored.
    """
    prints = reliable_checkpoint(summarize(docs))
    distinct = prints.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("first"), F.min("text_key").alias("text_key"), *[F.first(c).alias(c) for c in ("n", "bands", "signature")])
    items = reliable_checkpoint(distinct.withColumn("item", F.monotonically_increasing_id()))

    banded = items.select("item", F.explode("bands").alias("key"))
    buckets = reliable_checkpoint(banded.groupBy("key").agg(F.min("item").alias("least"), F.count("*").alias("size")).where("size > 1"))
    members = reliable_checkpoint(banded.join(buckets, "key"))
    firsts = members.where("item != least").groupBy(F.col("item").alias("a")).agg(F.min("least").alias("b"))
    tried = reliable_checkpoint(_plausible_pairs(firsts, items, percent))
    links = _confirm(tried, items, docs, percent)

    def rooted(links: DataFrame) -> DataFrame:
        """Items with the ``root`` that ``links`` connect them to."""
        return reliable_checkpoint(items.join(connected_components(links), F.col("item") == F.col("node"), "left").select(
            "item", "same", "first", "n", "signature", F.coalesce("root", "item").alias("root")))

    # Clusters hold what signatures connect. Buckets within one cluster need no further look.
    clusters = rooted(tried)
    placed = reliable_checkpoint(members.select("item", "key", "size").join(clusters.select("item", "root"), "item"))
    apart = reliable_checkpoint(placed.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select("key"))
    rest = placed.join(apart, "key").join(items.select("item", "n", "signature"), "item")
    near = _linked(_blocks(rest, "key", F.ceil(F.col("size") / BLOCK), ["item", "root", "n", "signature"]), percent, exact=False)

    # Groups hold what shingle sets connect. Only clusters of several groups are compared by their sets.
    groups = rooted(links)
    cluster = connected_components(tried.union(near)).select(F.col("node").alias("item"), F.col("root").alias("cluster"))
    close = reliable_checkpoint(groups.select("item", "root", "n", "signature").join(cluster, "item"))
    sizes = reliable_checkpoint(close.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("n").alias("total"), F.min("root").alias("a"), F.max("root").alias("b"))
                                .where("a != b").drop("a", "b"))
    several = reliable_checkpoint(close.join(sizes, "cluster"))
    count = F.greatest(F.ceil(F.col("size") / BLOCK), F.ceil(F.col("total") / SHINGLES))
    sets = _shingles(several.select("item"), items, docs)
    more = _linked(_blocks(several.join(sets, "item"), "cluster", count, ["item", "root", "n", "signature", "shingles"]), percent, exact=True)
    if not more.isEmpty():
        groups = rooted(links.union(more))

    least = reliable_checkpoint(groups.groupBy("root").agg(F.min("first").alias("component_id")))
    known = reliable_checkpoint(groups.select("same", "root").join(least, "root").select("same", "component_id", F.lit(True).alias("grouped")))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (prints.select("doc_id", F.col("n").alias("n_shingles"), "same").join(known, "same", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 5-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, root, "documents"))
