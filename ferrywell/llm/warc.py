"""WARC archives: writing them, and making whole-file gzip archives seekable.

Archives often arrive as one gzip stream, which can only be read from the start. The
normaliser inflates such a stream once, rewrites every record as a gzip member of its
own, and writes an index of the members beside the archive, so that any record can be
read alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.session import broadcast_if_small, scratch_folder
from ferrywell.sources.tables import read_table

_CRLF = "\r\n"
_READ = 1 << 20
_TASK_BYTES = 128 << 20  # compressed bytes that one task reads back
_INDEX = "archive string, offset long, length long, record_id string, record_type string"


def _base32(digest_hex: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hex: each five hex digits are four of base32."""
    groups = [F.lpad(F.conv(F.conv(F.substring(digest_hex, i, 5), 16, 10), 10, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(pages: DataFrame) -> DataFrame:
    """One WARC record per row of ``pages``, as text in ``value``.

    The payload is the page's html in UTF-8 (null: empty). Of equal payloads, the page
    with the smallest page_id is a response and the others revisit it; a revisit keeps
    the HTTP header, so it still tells the payload's length. Repeated rows of the
    smallest page_id are responses too, as are pages without an id that share their
    payload with none that has one.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    digest = F.sha1(body)
    first = pages.select(digest.alias("_digest"), "page_id").groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
    # Only payloads that repeat need to know their first page, and those are few.
    repeated = first.where("_n > 1").drop("_n")
    joined = pages.select("page_id", "url", body.alias("_body"), digest.alias("_sha1")).join(
        broadcast_if_small(repeated), F.col("_sha1") == F.col("_digest"), "left")
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK" + _CRLF + "Content-Type: text/html; charset=UTF-8" + _CRLF + "Content-Length: "),
                    F.octet_length("_body").cast("string"), F.lit(_CRLF * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "_body"))
    uri = F.regexp_replace("url", r"[\x00-\x20]", "")
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    fields = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
              F.concat(F.lit("WARC-Record-ID: "), page(F.col("page_id"))), F.concat(F.lit("WARC-Target-URI: "), uri),
              F.lit("WARC-Date: 1970-01-01T00:00:00Z"), F.lit("Content-Type: application/http; msgtype=response"),
              F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("_sha1"))),
              F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
              F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page(F.col("_first")))),
              F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return joined.select(F.concat(F.concat_ws(_CRLF, *fields), F.lit(_CRLF * 2), block).alias("value"))


def write_gzip_archives(records: DataFrame, folder: str) -> None:
    """Write records as archives that are one gzip stream each, one per partition.
    Spark commits the files, so a task that is run again leaves no second copy."""
    records.write.option("lineSep", _CRLF * 2).option("compression", "gzip").text(folder)


class Record(NamedTuple):
    fields: dict[str, str]
    head: bytes
    block: bytes


def read_records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """The records of an archive from its inflated bytes, one held at a time."""
    held, done = bytearray(), False
    while True:
        stop = held.find(b"\r\n\r\n")
        while stop < 0 and not done:
            more = next(chunks, None)
            done = more is None
            seen = max(0, len(held) - 3)
            held += more or b""
            stop = held.find(b"\r\n\r\n", seen)
        if stop < 0:
            if held.strip():
                raise ValueError("the archive ends inside a record's header")
            return
        head = bytes(held[:stop + 4])
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split(_CRLF)[1:] if x)}
        size = len(head) + int(fields["content-length"])
        parts = [held]
        total = len(held)
        while total < size + 4 and (more := next(chunks, None)) is not None:
            parts.append(more)
            total += len(more)
        held = bytearray(b"".join(parts)) if len(parts) > 1 else held
        if len(held) < size:
            raise ValueError("the archive ends inside a record")
        yield Record(fields, head, bytes(held[len(head):size]))
        del held[:size + 4]


def _inflate(data: bytes) -> Iterator[bytes]:
    """Inflate gzip data of one or more members piece by piece."""
    while data:
        stream = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not stream.eof:
            piece = stream.decompress(data, _READ)
            if not piece and not stream.eof and not stream.unconsumed_tail:
                raise ValueError("the gzip stream is cut off")
            data = stream.unconsumed_tail
            if piece:
                yield piece
        data = stream.unused_data


def normalise(source: str, target: str) -> None:
    """Rewrite each archive in ``source`` into ``target`` with one gzip member per
    record, and an index ``<archive>.idx`` of tab-separated offset, length, record id
    and type. Both are folders that every executor reaches. One task rewrites one
    archive; it writes under a name of its own and renames at the end, so a lost or
    repeated task leaves only whole archives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        store, root = fs.FileSystem.from_uri(target)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                name = re.sub(r"(\.txt|\.warc)?\.gz$", "", path.rsplit("/", 1)[-1]) + ".warc.gz"
                own, index, at = f"{root}/_{name}.{attempt}", [], 0
                with store.open_output_stream(own, compression=None) as out:
                    for record in read_records(_inflate(content.as_buffer())):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, zlib.MAX_WBITS | 16)
                        member = deflate.compress(record.head) + deflate.compress(record.block) + deflate.compress(b"\r\n\r\n") + deflate.flush()
                        out.write(member)
                        index.append(f"{at}\t{len(member)}\t{record.fields.get('warc-record-id', '')}\t{record.fields.get('warc-type', '')}\n")
                        at += len(member)
                with store.open_output_stream(f"{own}.idx", compression=None) as out:
                    out.write("".join(index).encode())
                store.move(f"{own}.idx", f"{root}/{name}.idx")
                store.move(own, f"{root}/{name}")
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(index)])], ["archive", "records"])

    spark = SparkSession.getActiveSession()
    store, root = fs.FileSystem.from_uri(target)
    store.create_dir(root)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "content")
    archives.mapInArrow(run, "archive string, records long").write.format("noop").mode("overwrite").save()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index rows of all archives in ``folder``: archive, offset, length, record id and type."""
    rows = spark.read.option("pathGlobFilter", "*.warc.gz.idx").text(folder).select(
        F.regexp_replace(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1), r"\.idx$", "").alias("archive"), F.split("value", "\t").alias("v"))
    return rows.select("archive", *[F.get("v", F.lit(i)).cast(t).alias(n) for i, (n, t) in enumerate(
        [("offset", "long"), ("length", "long"), ("record_id", "string"), ("record_type", "string")])])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the normalised archives in ``folder``, read member by member
    through the index: its type, page_id, payload length and digest, and the page a
    revisit refers to. A response's length and digest come from the payload itself."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    index = read_index(spark, folder)
    # The index is tiny beside what it points to, so its own size must not decide on the number of tasks.
    tasks = max(spark.sparkContext.defaultParallelism, (index.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES)
    index = index.repartition(tasks, "archive", F.floor(F.col("offset") / (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import base64
        import hashlib
        store, root = fs.FileSystem.from_uri(folder)
        page = lambda urn: int(urn[10:-1]) if urn and len(urn) > 11 else None
        name, archive = None, None
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                if x["archive"] != name:
                    if archive:
                        archive.close()
                    name, archive = x["archive"], store.open_input_file(f"{root}/{x['archive']}")
                record = next(read_records(_inflate(archive.read_at(x["length"], x["offset"]))))
                http, _, payload = record.block.partition(b"\r\n\r\n")
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if record.fields["warc-type"] == "revisit":
                    size, digest = int(re.search(rb"(?i)content-length: *(\d+)", http)[1]), record.fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append({"page_id": page(record.fields["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
                             "record_type": record.fields["warc-type"], "refers_to": page(record.fields.get("warc-refers-to"))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                                                              ("record_type", pa.string()), ("refers_to", pa.int64())]))
        if archive:
            archive.close()

    return index.sortWithinPartitions("archive", "offset").mapInArrow(run, schema)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives below ``folder``, normalise them, and read them back."""
    write_gzip_archives(warc_records(pages), f"{folder}/streams")
    normalise(f"{folder}/streams", f"{folder}/members")
    return read_archives(spark, f"{folder}/members")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages, written to archives in the shared scratch folder and read back."""
    return archive_pages(spark, read_table(spark, root, "pages"), scratch_folder(spark, "warc"))
