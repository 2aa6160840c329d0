"""Words of whole texts, found with numpy over Arrow batches.

A text's bytes are looked at in place: no Python string is made per word. Words
are runs of bytes outside ASCII white space, which in UTF-8 are the same words
as runs of characters outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a run of texts: their bytes, each word's first byte and
    end, and each text's first word (one entry more than texts)."""

    data: np.ndarray
    first: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.text)

    def owner(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.text) - 1), self.counts())


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about a megabyte of text (or one longer text),
    so that memory does not follow the size of an Arrow batch."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, done + _PIECE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, breaks: np.ndarray = SPACE) -> Words:
    """The words of each text, or its other runs of bytes outside ``breaks``."""
    data, at = text_bytes(texts)
    inside = np.concatenate([[False], ~breaks[data], [False]])  # a frame of one byte on either side
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[at[:-1][at[:-1] < len(data)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    first = np.flatnonzero(inside[1:-1] & ~before)
    return Words(data, first, np.flatnonzero(inside[1:-1] & ~after) + 1, np.searchsorted(first, at))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (SplitMix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """The XXH3 hash of each word's bytes, 64 bits."""
    data, digest = words.data.tobytes(), xxhash.xxh3_64_intdigest
    return np.fromiter((digest(data[a:b]) for a, b in zip(words.first.tolist(), words.end.tolist())), np.uint64, len(words.first))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of each run of ``k`` consecutive word hashes."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)


def with_word_counts(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the number of words of its ``text`` as ``name`` (null: 0)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts = pa.array(find_words(batch["text"]).counts(), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, name])

    return df.mapInArrow(run, type(df.schema)([*df.schema.fields]).add(name, "long"))
