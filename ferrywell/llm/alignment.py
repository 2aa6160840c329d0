"""Aligning the tokens of two tokenizers, and counting which of them go together.

Both cut the same bytes. Where a token of each ends at the same byte, a group of tokens
closes. Texts of up to ``RANGE`` bytes are aligned whole. Longer ones are cut into byte
ranges that are spread over the cluster. A range knows only its closed groups; before and
after them it has open ends, whose groups continue in its neighbours. Joining neighbours
is associative, so the ranges of a text are joined in a tree, ``FAN`` at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.llm.words import pieces
from ferrywell.session import broadcast_if_small, reliable_checkpoint, scratch_folder, spread
from ferrywell.sources.tables import read_table

RANGE = 1 << 16
FAN = 16
SPACE = 0x20
# How byte-level BPE cuts text before it merges: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Vocabularies(NamedTuple):
    """The contents of a byte-level BPE file (JSON) and of a SentencePiece model."""

    a: bytes
    b: bytes


def read_vocabularies(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Vocabularies:
    """Both files from ``folder`` (default: that of the environment variable TOKENIZER_DIR).
    Tasks get their contents, so executors need not have the files."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), "rb") as fa, open(os.path.join(folder, b), "rb") as fb:
        return Vocabularies(fa.read(), fb.read())


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it is
    printable Latin-1, else the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
class Aligner:
    """Tokenizes with both vocabularies and aligns the tokens."""

    def __init__(self, vocabularies: Vocabularies):
        model, letters = json.loads(vocabularies.a)["model"], byte_letters()
        self.bytes_a = [b""] * (1 + max(model["vocab"].values()))
        for token, i in model["vocab"].items():
            if all(c in letters for c in token):
                self.bytes_a[i] = bytes(letters[c] for c in token)
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary must follow its merges")
        once = {self.bytes_a[i]: i for i in sorted({*merged, *(model["vocab"][c] for c in letters)})}
        self.encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=once, special_tokens={}).encode_ordinary
        self.model_b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.b)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.model_b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(self.model_b.id_to_piece(list(range(self.model_b.get_piece_size()))))]
        self.length_a, self.length_b = (np.array([len(x) for x in v]) for v in (self.bytes_a, self.bytes_b))
        # Every id as text, followed by what comes after it: in a group, and at the end of its side.
        self.shown = [f"{i}{end}".encode() for v, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(v)) for end in ends]

    def tokenize(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """The ids of each text by both tokenizers, a space before it; null where the
        tokens do not give back its bytes."""
        out = []
        for text, b in zip(texts, self.model_b.encode(texts, num_threads=1)):
            a, data = self.encode_a(" " + text), (" " + text).encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))
            out.append((a, b) if same else None)
        return out

    def align(self, tokens: list[tuple[list[int], list[int]]]) -> list[tuple[int, bytes, np.ndarray]]:
        """Per pair of id lists over the same bytes: the number of groups, the groups as
        text (``a1,a2|b1;a3|b2;``) and the overlapping pairs as ``a * size of b + b``."""
        if not tokens:
            return []
        sizes = np.array([(len(a), len(b)) for a, b in tokens])
        at_a, at_b = (np.concatenate([[0], np.cumsum(sizes[:, i])]) for i in (0, 1))
        a, b = (np.fromiter((i for t in tokens for i in t[k]), np.int64, sizes[:, k].sum()) for k in (0, 1))
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.zeros(end_a[-1] + 1, bool)
        ends[end_a] = True
        last_b = ends[end_b]
        ends[:] = False
        ends[end_b] = True
        last_a, ended = ends[end_a], np.cumsum(ends)  # ended: tokens of b that end at or before a byte
        first = ended[end_a - self.length_a[a]]
        count = ended[end_a - 1] + 1 - first
        links_at = np.concatenate([[0], np.cumsum(count)])
        other = np.arange(links_at[-1]) - np.repeat(links_at[:-1] - first, count)
        links = np.repeat(a, count) * len(self.bytes_b) + b[other]
        # A group's tokens of a come first, then those of b.
        closed_a, closed_b = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (last_a, last_b))
        groups_a, groups_b = np.concatenate([[0], np.cumsum(last_a)]), np.concatenate([[0], np.cumsum(last_b)])
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + closed_b[groups_a[:-1]]] = 2 * a + last_a
        shown[np.arange(len(b)) + closed_a[groups_b[:-1] + 1]] = 2 * (len(self.bytes_a) + b) + last_b
        at = at_a + at_b
        return [(int(groups_a[at_a[i + 1]] - groups_a[at_a[i]]), b"".join(map(self.shown.__getitem__, shown[at[i]:at[i + 1]].tolist())),
                 links[links_at[at_a[i]]:links_at[at_a[i + 1]]]) for i in range(len(tokens))]


class Fragment(NamedTuple):
    """A byte range of a text: what is open before its first common end and after its last
    one, and what is closed in between. ``bounded``: it has a common end at all. ``links``
    has those of the groups that closed when it was made."""

    ok: bool
    bounded: bool
    head_a: list[int]
    head_b: list[int]
    tail_a: list[int]
    tail_b: list[int]
    closed: bytes
    n_groups: int
    n_tokens_a: int
    n_tokens_b: int
    n_links: int
    links: list[int]


FRAGMENT = ("ok boolean, bounded boolean, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, closed binary, "
            "n_groups long, n_tokens_a long, n_tokens_b long, n_links long, links array<long>")
_FAILED = Fragment(False, False, [], [], [], [], b"", 0, 0, 0, 0, [])


def make_fragment(aligner: Aligner, text: str, start: int, stop: int) -> Fragment:
    """The fragment of the tokens of ``text`` that end after byte ``start`` and not after
    ``stop``; the space before the text is byte 0."""
    tokens = aligner.tokenize([text])[0]
    if tokens is None:
        return _FAILED
    sides = []
    for ids, length in zip(tokens, (aligner.length_a, aligner.length_b)):
        ids, ends = np.array(ids), np.cumsum(length[ids])
        inside = (ends > start) & (ends <= stop)
        sides.append((ids[inside], ends[inside]))
    (a, end_a), (b, end_b) = sides
    common = np.intersect1d(end_a, end_b)
    if not len(common):
        return Fragment(True, False, a.tolist(), b.tolist(), [], [], b"", 0, len(a), len(b), 0, [])
    head, tail = common[0], common[-1]
    part = lambda low, high: [x[(e > low) & (e <= high)].tolist() for x, e in sides]
    n, closed, links = aligner.align([tuple(part(head, tail))])[0] if head < tail else (0, b"", np.zeros(0, np.int64))
    return Fragment(True, True, *part(start, head), *part(tail, stop), closed, n, len(a), len(b), len(links), links.tolist())


def join_fragments(aligner: Aligner, x: Fragment, y: Fragment) -> Fragment:
    """``x`` followed by ``y``; associative but for ``links``, which come from the groups
    that this join closes (with those of earlier joins in ``x``)."""
    if not (x.ok and y.ok):
        return _FAILED
    tokens = {"n_tokens_a": x.n_tokens_a + y.n_tokens_a, "n_tokens_b": x.n_tokens_b + y.n_tokens_b}
    if not x.bounded:
        return y._replace(head_a=x.head_a + y.head_a, head_b=x.head_b + y.head_b, links=x.links, **tokens)
    if not y.bounded:
        return x._replace(tail_a=x.tail_a + y.head_a, tail_b=x.tail_b + y.head_b, **tokens)
    n, closed, links = aligner.align([(x.tail_a + y.head_a, x.tail_b + y.head_b)])[0]
    return x._replace(tail_a=y.tail_a, tail_b=y.tail_b, closed=x.closed + closed + y.closed, n_groups=x.n_groups + n + y.n_groups,
                      n_links=x.n_links + len(links) + y.n_links, links=x.links + links.tolist(), **tokens)


def cut_ranges(text: bytes, size: int) -> Iterator[tuple[bytes, int, int]]:
    """``text`` (with the space before it) in ranges of about ``size`` bytes: each with the
    bytes around it that its tokens depend on, and where it starts and stops in them.

    Both tokenizers start anew at a space between two letters or digits. A border is moved
    to the next such place if there is none between it and the border before.
    """
    data = np.frombuffer(text, np.uint8)
    anew = np.flatnonzero((data[1:-1] == SPACE) & _ALNUM[data[:-2]] & _ALNUM[data[2:]]) + 1
    anew = np.concatenate([[0], anew, [len(data)]])
    border = 0
    while border < len(data):
        stop = min(border + size, len(data))
        if anew[np.searchsorted(anew, stop, "right") - 1] <= border:
            stop = int(anew[np.searchsorted(anew, stop)])
        low, high = int(anew[np.searchsorted(anew, border, "right") - 1]), int(anew[np.searchsorted(anew, stop)])
        yield text[low:high], border - low, stop - low
        border = stop


def _whole_texts(texts: DataFrame, vocabularies) -> DataFrame:
    """Alignments of ``texts (row, doc_id, text)``, each in one go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies.value)
        for batch in pieces(batches):
            tokens = aligner.tokenize([t or "" for t in batch["text"].to_pylist()])
            found = iter(aligner.align([t for t in tokens if t]))
            rows = [(len(t[0]), len(t[1]), *next(found)) if t else None for t in tokens]
            column = lambda f, kind, none: pa.array([none if r is None else f(r) for r in rows], kind)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array([True] * len(rows)), column(lambda r: r[0], pa.int64(), 0), column(lambda r: r[1], pa.int64(), 0),
                 column(lambda r: r[2], pa.int64(), 0), column(lambda r: len(r[4]), pa.int64(), 0),
                 column(lambda r: hashlib.sha256(r[3][:-1]).hexdigest(), pa.string(), ""), column(lambda r: r[4], pa.list_(pa.int64()), [])],
                ["row", "doc_id", "whole", *COUNTS, "groups_sha256", "links"])

    return texts.mapInArrow(run, ALIGNED)


ALIGNED = "row long, doc_id long, whole boolean, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"


def _long_texts(texts: DataFrame, vocabularies, size: int) -> DataFrame:
    """The same for long texts, by their ranges. Rows that are not ``whole`` have links only."""
    fields = [f.split()[0] for f in FRAGMENT.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                for k, (data, start, stop) in enumerate(cut_ranges(b" " + text.encode(), size)):
                    yield pa.RecordBatch.from_pydict({"row": [row], "doc_id": pa.array([doc_id], pa.int64()), "k": [k], "data": [data], "start": [start], "stop": [stop]})

    def output(keys: list, fragments: list[Fragment], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"row": r, "doc_id": d, "k": k, **f._asdict()} for (r, d, k), f in zip(keys, fragments)], schema)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies.value)
        for batch in pieces(batches, "data"):
            rows = batch.to_pylist()
            yield output([(r["row"], r["doc_id"], r["k"]) for r in rows],
                         [make_fragment(aligner, r["data"][1:].decode(), r["start"], r["stop"]) for r in rows], arrow)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies.value)
        for batch in batches:
            for r in batch.to_pylist():
                parts = [Fragment(*(p[f] for f in fields)) for p in r["parts"]]
                # Links of earlier levels are in the rows of those levels.
                joined = reduce(lambda x, y: join_fragments(aligner, x, y), (p._replace(links=[]) for p in parts))
                yield output([(r["row"], r["doc_id"], r["k"])], [joined], arrow)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies.value)
        for batch in batches:
            for r in batch.to_pylist():
                values = dict.fromkeys(COUNTS, 0) | {"groups_sha256": "", "links": []}
                if r["ok"]:
                    n, first, links = aligner.align([(r["head_a"], r["head_b"])])[0]
                    values = {"n_a": r["n_tokens_a"], "n_b": r["n_tokens_b"], "n_groups": n + r["n_groups"], "n_links": len(links) + r["n_links"],
                              "groups_sha256": hashlib.sha256((first + r["closed"])[:-1]).hexdigest(), "links": links.tolist()}
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "doc_id": r["doc_id"], "whole": True, **values}], aligned)

    spark, keyed = texts.sparkSession, "row long, doc_id long, k long, "
    arrow, aligned = (_arrow_schema(spark, s) for s in (keyed + FRAGMENT, ALIGNED))
    ranges = reliable_checkpoint(texts.mapInArrow(cut, "row long, doc_id long, k long, data binary, start long, stop long"))
    count = ranges.agg(F.max("k"), F.count("*")).first()
    if count[0] is None:
        return spark.createDataFrame([], ALIGNED)
    tasks = max(spark.sparkContext.defaultParallelism, count[1] * size >> 22)
    level = reliable_checkpoint(ranges.repartition(tasks, "row", "k").mapInArrow(make, keyed + FRAGMENT))
    levels, most = [level], count[0]
    while most:
        parts = F.array_sort(F.collect_list(F.struct("k", *fields)))
        level = reliable_checkpoint(level.withColumn("up", F.floor(F.col("k") / FAN)).groupBy("row", F.col("up").alias("k")).agg(
            F.first("doc_id").alias("doc_id"), parts.alias("parts")).mapInArrow(join, keyed + FRAGMENT))
        levels, most = [*levels, level], most // FAN
    ready = broadcast_if_small(level.where("ok").select("row"))
    nothing = [F.lit(None).cast("long").alias(c) for c in COUNTS]
    links = [x.where("size(links) > 0").join(ready, "row").select("row", "doc_id", F.lit(False).alias("whole"), *nothing, F.lit(None).cast("string").alias("groups_sha256"), "links")
             for x in levels]
    return reduce(DataFrame.union, links, level.mapInArrow(close, ALIGNED))


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, size: int = RANGE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` (pairs of tokens that overlap), ``groups_sha256`` of the groups as text,
    ``n_best`` (links whose pair of ids is the most frequent one of its b over all texts,
    ties included) and ``count_sum`` (the sum of the links' frequencies).

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have
    no tokens: zeros and an empty digest. Repeated rows count and come out repeated, an empty
    table gives an empty result, and other columns are ignored. The groups of one text, as
    text, must fit into a row (2 GB).
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "aligned")
    sent, n_b = spark.sparkContext.broadcast(vocabularies), len(Aligner(vocabularies).bytes_b)
    rows = spread(docs.select("doc_id", "text")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    long = F.coalesce(F.octet_length("text") >= size, F.lit(False))
    _whole_texts(rows.where(~long), sent).write.option("compression", "zstd").parquet(folder)
    # Rows of the two parts are numbered apart.
    _long_texts(rows.where(long).withColumn("row", -1 - F.col("row")), sent, size).write.mode("append").option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(ALIGNED).parquet(folder)

    links = stored.select("row", F.explode("links").alias("link"))
    counts = reliable_checkpoint(links.groupBy("link").agg(F.count("*").alias("count")))
    most = reliable_checkpoint(counts.groupBy((F.col("link") % n_b).alias("b")).agg(F.max("count").alias("most")))
    ranked = reliable_checkpoint(counts.withColumn("b", F.col("link") % n_b).join(broadcast_if_small(most), "b").select(
        "link", "count", (F.col("count") == F.col("most")).alias("best")))
    scores = links.join(broadcast_if_small(ranked, 2_000_000), "link").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return stored.where("whole").drop("whole", "links").join(scores, "row", "left").select(
        "doc_id", *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of all documents, aligned; ``tokenizers`` is the folder of
    the vocabularies."""
    return align_tokens(read_table(spark, root, "documents"), read_vocabularies(tokenizers))
