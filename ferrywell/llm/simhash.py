"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in few bits. All
such pairs are found by the generalised pigeonhole principle: the 64 bits are
dealt into partitions, and partition ``i`` gets a threshold ``t_i`` such that the
sum of ``t_i + 1`` is one more than the allowed distance. A pair within that
distance is then within ``t_i`` in at least one partition, so probing each
partition with the fingerprints' values and their neighbours misses no pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.llm.components import connected_components
from ferrywell.llm.words import LOWER, SPACE, find_words, pieces
from ferrywell.session import broadcast_if_small, reliable_checkpoint, scratch_folder
from ferrywell.sources.tables import read_table

BITS = 64
SEED = 42
# Cost of comparing two fingerprints that met, as a share of the cost of shuffling one probe.
_COMPARE = 0.1


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``docs`` with a ``fingerprint`` (long) in place of ``text``.

    Words are runs outside ASCII white space with A-Z lower-cased; shingles are
    ``shingle`` consecutive words joined by one space, repeats included, or all
    words of a shorter text. A bit is set if it is set in over half of the
    shingles' XXH64 hashes. Null, empty and blank texts get zero.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = pa.array(_fingerprints(batch["text"], shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), prints],
                                             [*(f.name for f in kept), "fingerprint"])

    schema = type(docs.schema)([*kept]).add("fingerprint", "long")
    return docs.select(*[F.col(f"`{f.name}`") for f in kept], "text").mapInArrow(run, schema)


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = find_words(texts)
    # Words joined by single spaces: the byte after a word stays, as a space.
    keep = np.append(~SPACE[words.data], False)
    keep[words.end] = True
    place = np.cumsum(keep) - keep
    # Where two texts touch without a space, no shingle spans the border.
    joined = np.where(SPACE[words.data], np.uint8(0x20), LOWER[words.data])[keep[:-1]].tobytes()
    first, end = place[words.first], place[words.end - 1] + 1
    count = words.counts()
    shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    starts = np.cumsum(shingles) - shingles
    # Shingle j of a text starts at its word j and ends `shingle` words later, or with the text.
    at = np.arange(shingles.sum()) + np.repeat(words.text[:-1] - starts, shingles)
    last = np.minimum(at + shingle, np.repeat(words.text[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first[at].tolist(), end[last].tolist())),
                         np.uint64, len(at))
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, starts[full], axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > shingles[full, None], axis=1).view(">u8").ravel()
    return out


def bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits ``i`` and ``j`` both
    set (64 x 64). Each task sends one matrix's worth of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(x, axis=1)[:, ::-1].astype(np.float32)  # column i: bit i
            both += bits.T @ bits
            n += len(bits)
        counts = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["cell", "n"])

    rows = prints.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for r in rows:
        flat[r["cell"]] = r["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of near-equal size, correlated bits
    together: what repeats between bits then spoils one partition, not all."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    link = np.abs(np.divide(both / max(n, 1) - np.outer(p, p), spread, out=np.zeros_like(both), where=spread > 0))
    np.fill_diagonal(link, 0)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        room = math.ceil(len(left) / (parts - i))
        group = [max(sorted(left), key=lambda b: link[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < room:
            group.append(max(sorted(left), key=lambda b: link[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds per partition (-1: not probed) with the least estimated cost.

    The estimate is the number of probes plus that of fingerprints they meet, the
    latter from each bit's share of ones. Dynamic programming over partitions
    spends ``distance + 1`` units, of which threshold ``t`` takes ``t + 1``.
    """
    n = max(n, 1)  # without any, all plans would cost the same
    ones = np.diag(both) / n
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = np.array([1.0])  # chance of 0, 1, ... differing bits
        for p in ones[group]:
            q = 2 * p * (1 - p)
            differ = np.convolve(differ, [1 - q, q])
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, min(distance - spent, len(group)) + 1):
                probes = sum(math.comb(len(group), i) for i in range(t + 1))
                total = cost + (n * (probes + 1) if t >= 0 else 0) + _COMPARE * n * n * differ[:t + 1].sum()
                if spent + t + 1 not in step or total < step[spent + t + 1][0]:
                    step[spent + t + 1] = (total, [*chosen, t])
        best = step
    return best[distance + 1]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _flips(bits: list[int], most: int) -> list[int]:
    return [_signed(sum(1 << b for b in c)) for k in range(most + 1) for c in combinations(bits, k)]


def link_fingerprints(prints: DataFrame, distance: int = 4, dense: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``distance`` bits
    apart, from distinct ``prints (fingerprint)``.

    A bucket of a partition with more than ``dense`` fingerprints (a large group of
    near copies) would be compared pair by pair. Its fingerprints, and those that
    probe it, are linked through the points between them instead, see
    :func:`link_dense`; the connected groups are the same.

    Probes are joined by sorting. Spark's size estimates leave out how many rows each
    fingerprint gives, so it would take them for a small table and broadcast them.
    """
    n, both = bit_pairs(prints)
    plans = [(allocate(n, both, g, distance), g) for g in (group_bits(n, both, m) for m in range(2, distance + 2))]
    (_, thresholds), groups = min(plans, key=lambda x: x[0][0])
    probes = [F.struct(F.lit(i).alias("part"), F.lit(_signed(sum(1 << b for b in g))).alias("mask"), F.lit(x).alias("flip"))
              for i, (g, t) in enumerate(zip(groups, thresholds)) if t >= 0 for x in _flips(g, t)]

    def keyed(name: str, which: list[Column]) -> DataFrame:
        return (prints.select(F.col("fingerprint").alias(name), F.explode(F.array(*which)).alias("p"))
                .select(name, "p.part", F.col(name).bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("key")))

    own = {i: sum(math.comb(len(g), k) for k in range(t + 1)) for i, (g, t) in enumerate(zip(groups, thresholds))}
    firsts = [probes[sum(own[j] for j in range(i))] for i, t in enumerate(thresholds) if t >= 0]
    probing, stored = keyed("a", probes), keyed("b", firsts)
    crowded = reliable_checkpoint(stored.groupBy("part", "key").count().where(F.col("count") > dense).select("part", "key"))
    met = F.col("a") < F.col("b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    if crowded.isEmpty():
        return probing.join(stored.hint("merge"), ["part", "key"]).where(met & near).select("a", "b")
    sparse = stored.join(crowded, ["part", "key"], "left_anti")
    rest = probing.join(crowded, ["part", "key"], "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    return (probing.join(sparse.hint("merge"), ["part", "key"]).where(met & near).select("a", "b")
            .union(link_dense(rest, distance)))


def link_dense(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect fingerprints at most ``distance`` apart, without pairs.

    Two fingerprints are that close exactly if some point lies within half the
    distance of one and within the rest of it of the other. So each fingerprint
    visits all points around it, and at each point links to the smallest one that
    is near it: work in proportion to the fingerprints, however dense they lie.
    """
    half = distance // 2
    bits = list(range(BITS))
    around = F.array(*[F.lit(x) for x in _flips(bits, distance - half)])
    inner = sum(math.comb(BITS, k) for k in range(half + 1))
    points = (prints.select("fingerprint", F.posexplode(around).alias("i", "flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), (F.col("i") < inner).alias("hub")))
    hubs = points.where("hub").groupBy("point").agg(F.min("fingerprint").alias("b"))
    return (points.join(hubs.hint("merge"), "point").where(F.col("fingerprint") != F.col("b"))
            .select(F.col("fingerprint").alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, dense: int = 2000) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits. ``component_id`` is the smallest doc_id
    among the documents that can be reached over links of at most ``distance``
    differing bits. Texts without words share fingerprint zero and are linked like
    any other. Rows with a null doc_id take part and are never the smallest; a
    component of such rows alone has a null id. Repeated rows come out repeated.
    """
    prints = reliable_checkpoint(fingerprints(docs.select("doc_id", "text"), shingle))
    return _with_least(prints, F.col("doc_id"), distance, dense).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("least").alias("component_id"))


def _with_least(prints: DataFrame, value: Column, distance: int, dense: int = 2000) -> DataFrame:
    """``prints`` with the ``least`` value among all rows of their component."""
    first = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min(value).alias("first")))
    roots = connected_components(link_fingerprints(first.select("fingerprint"), distance, dense))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    # What aggregates give is stored, so that the joins can split large groups of copies.
    rooted = reliable_checkpoint(rooted)
    least = reliable_checkpoint(rooted.groupBy("root").agg(F.min("first").alias("least")))
    groups = reliable_checkpoint(rooted.join(least, "root").select("fingerprint", "least"))
    return prints.join(groups, "fingerprint")


def keep_representatives(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``: one with
    the smallest doc_id, where a missing one is larger than any other. Rows are stored
    with a number, which tells those with the same id apart."""
    folder = scratch_folder(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    prints = reliable_checkpoint(fingerprints(numbered.select("doc_id", "_row", "text"), shingle))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col("_row").alias("row"))
    later = reliable_checkpoint(mark_rows(_with_least(prints, order, distance).where(F.col("_row") != F.col("least.row"))))
    marked = numbered.withColumn("_block", F.shiftright("_row", 6)).join(broadcast_if_small(later), "_block", "left")
    return marked.where("coalesce(getbit(_marks, _row & 63), 0) = 0").select(*[F.col(f"`{c}`") for c in docs.columns])


def mark_rows(rows: DataFrame) -> DataFrame:
    """``(_block, _marks)``: the numbers ``_row`` as one bit each, 64 to a block. However many
    rows are marked, a table has at most a 64th as many blocks as rows, and a few more."""
    return rows.groupBy(F.shiftright("_row", 6).alias("_block")).agg(F.expr("bit_or(shiftleft(1L, cast(_row & 63 as int)))").alias("_marks"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, up to 4 bits apart."""
    return near_duplicates(read_table(spark, root, "documents"))
