"""Mail queries over a folder of input tables (``mail_lines``, ``label_names``,
``attachment_data``). Each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.functions.text import base64url_decode
from ferrywell.functions.times import utc_date
from ferrywell.operators import attachments as A
from ferrywell.operators import journal as J
from ferrywell.operators import mail as M
from ferrywell.operators import mailstore as S
from ferrywell.operators import reports as R
from ferrywell.operators import wordindex as W
from ferrywell.operators.archive import MailArchive
from ferrywell.operators.store import BatchStore
from ferrywell.plans.mailjob import STORED_MESSAGE_COLUMNS, ingest_mail_batch
from ferrywell.session import scratch_folder
from ferrywell.sources import mail as mail_source
from ferrywell.sources.tables import read_table

AUTOMATED_THREAD = "18f3c2a9b7d04e51"
AUTOMATED_SENDER = "Build Monitor <alerts@monitor.example.net>"
AS_OF = "2025-03-31T12:00:00Z"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mail_lines")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_names")


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return M.flat_messages(_lines(spark, root))


@dataclass
class _Stored:
    tables: S.MailTables     # the five stored tables, read back from the store
    accepted: DataFrame      # flat rows the job saved
    rejects: DataFrame       # (message_id, reasons) of refused messages
    relabels: DataFrame      # new label sets of the saved messages


def _ingest(spark: SparkSession, root: str) -> _Stored:
    """Run the mail job over every export line into a fresh store below the
    checkpoint root; reports then read the stored Parquet tables, as they
    would in production, instead of recomputing the ingest per table."""
    r = _run_job(spark, root, relabel=True)
    rejects = (r.quarantine.where(F.col("source") == "message").groupBy(F.col("item").alias("message_id"))
               .agg(F.collect_list("reason").alias("reasons")))
    return _Stored(r.tables, r.accepted, rejects, r.relabels)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return R.message_summary(_ingest(spark, root).tables)


def _as_of(value: str = AS_OF):
    return F.to_timestamp(F.lit(value))


def scan_mail(spark: SparkSession, root: str) -> DataFrame:
    return mail_source.scan_mail(_lines(spark, root))


def flatten_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.flatten_messages(_flat(spark, root))


def header_map(spark: SparkSession, root: str) -> DataFrame:
    return M.header_map(_flat(spark, root))


def message_bodies(spark: SparkSession, root: str) -> DataFrame:
    return M.message_bodies(_flat(spark, root))


def message_attachments(spark: SparkSession, root: str) -> DataFrame:
    return M.message_attachments(_flat(spark, root))


def epoch_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return M.epoch_timestamps(_flat(spark, root))


def header_dates(spark: SparkSession, root: str) -> DataFrame:
    return M.header_dates(_flat(spark, root))


def select_messages(spark: SparkSession, root: str) -> DataFrame:
    known = M.known_labels(spark, _labels(spark, root))
    return M.select_messages(_flat(spark, root), known).select("message_id")


def message_batch(spark: SparkSession, root: str, max_per_run: int = 50) -> DataFrame:
    known = M.known_labels(spark, _labels(spark, root))
    return M.message_batch(M.select_messages(_flat(spark, root), known), max_per_run)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return M.check_constraints(_flat(spark, root)).select("message_id", "accepted", "reasons")


def allowed_senders(spark: SparkSession, root: str) -> DataFrame:
    return M.allowed_senders(_flat(spark, root))


def message_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def messages_with_attachments(spark: SparkSession, root: str) -> DataFrame:
    return R.messages_with_attachments(_summary(spark, root))


def lookup_rows(spark: SparkSession, root: str, sender: str = AUTOMATED_SENDER,
                message_id: str | None = None) -> DataFrame:
    return R.lookup_rows(_summary(spark, root), sender=sender, message_id=message_id).select(
        "message_id", "thread_id", "thread_subject", "sender", "subject", "date", "labels",
        "attachment_count")


def thread_overview(spark: SparkSession, root: str) -> DataFrame:
    return R.thread_overview(_ingest(spark, root).tables)


def sender_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.sender_counts(_ingest(spark, root).tables.messages)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.table_counts(_ingest(spark, root).tables)


def processing_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.processing_stats(_summary(spark, root))


def daily_activity(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return R.daily_activity(_ingest(spark, root).tables.messages, _as_of(as_of))


def recent_messages(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return R.recent_messages(_summary(spark, root), _as_of(as_of))


def thread_messages(spark: SparkSession, root: str, thread_id: str = AUTOMATED_THREAD) -> DataFrame:
    return R.thread_messages(_summary(spark, root), thread_id)


def upsert_threads(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root).tables.threads.select(
        "thread_id", "subject", "message_count", "last_message_date", "created_at", "updated_at")


def upsert_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _ingest(spark, root).tables
    links = t.message_labels.groupBy("label_id").agg(F.count(F.lit(1)).alias("link_count"))
    return t.mail_labels.join(links, "label_id", "left").select(
        "label_id", "name", "label_type", F.coalesce("link_count", F.lit(0)).cast("long").alias("link_count"))


def relabel_messages(spark: SparkSession, root: str) -> DataFrame:
    """New label sets of the saved messages, with the default change: add
    Processed and remove INBOX."""
    return _ingest(spark, root).relabels


DEFAULT_LABEL_REQUESTS = (("Processed", "add"), ("INBOX", "remove"), ("Archived", "add"), ("Old", "remove"))


def resolve_labels(spark: SparkSession, root: str, requests=DEFAULT_LABEL_REQUESTS) -> DataFrame:
    return S.resolve_labels(spark, M.known_labels(spark, _labels(spark, root)), list(requests))


def cascade_delete(spark: SparkSession, root: str, thread_ids=(AUTOMATED_THREAD,)) -> DataFrame:
    before = _ingest(spark, root).tables
    ids = spark.createDataFrame([(t,) for t in thread_ids], "thread_id string")
    after = S.cascade_delete(before, ids)
    names = ("threads", "messages", "message_labels", "attachments", "mail_labels")
    b = R.table_counts(before, names).withColumnRenamed("row_count", "rows_before")
    a = R.table_counts(after, names).withColumnRenamed("row_count", "rows_after")
    return b.join(a, "table_name").select("table_name", "rows_before", "rows_after")


def update_status(spark: SparkSession, root: str, as_of: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """Apply the requests in ``status_updates`` to the stored messages, the last one per id,
    and write the new messages table. Lists what became of each id asked for."""
    updates, out = read_table(spark, root, "status_updates"), scratch_folder(spark, "updated-messages")
    new, missing = S.update_status(_ingest(spark, root).tables.messages, updates, _as_of(as_of))
    new.write.parquet(out)
    touched = spark.read.parquet(out).select("message_id", "saved_to_db", "updated_at").join(updates.select("message_id").distinct(), "message_id")
    return touched.select("message_id", F.lit(True).alias("matched"), "saved_to_db", "updated_at").unionByName(
        missing.select("message_id", F.lit(False).alias("matched")), allowMissingColumns=True)


def _run_job(spark: SparkSession, root: str, relabel: bool):
    store = scratch_folder(spark, "mail-tables")
    return ingest_mail_batch(spark, _lines(spark, root), store, batch_id=0,
                             label_names=_labels(spark, root), relabel_saved=relabel)


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    return _run_job(spark, root, relabel=False).messages.select(*STORED_MESSAGE_COLUMNS)


def mail_to_tables(spark: SparkSession, root: str) -> DataFrame:
    return _run_job(spark, root, relabel=True).messages.select(*STORED_MESSAGE_COLUMNS)


def batch_summary(spark: SparkSession, root: str, senders_path: str | None = None) -> DataFrame:
    """Totals of one batch of mail. Its distinct senders are written to
    ``senders_path`` (default: a fresh folder below the checkpoint root)."""
    batch = _ingest(spark, root).accepted.withColumn("label_applied", F.lit(True)).withColumn(
        "saved_to_db", F.lit(True))
    totals, senders = R.batch_summary(batch)
    senders.write.parquet(senders_path or scratch_folder(spark, "batch-senders"))
    return totals


def _attachment_data(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attachment_data")


def attachment_status(spark: SparkSession, root: str, downloads: bool = True,
                      limit: int = A.MAX_ATTACHMENT_BYTES) -> DataFrame:
    parts = M.message_attachments(_flat(spark, root))
    return A.attachment_status(parts, _attachment_data(spark, root), downloads, limit).select(
        "message_id", "position", "attachment_id", "status", "decoded_bytes")


def _downloaded(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded attachments of accepted messages, with their folder (UTC
    date of the fetch) and their unique safe file name. Only narrow rows
    take part in the naming; the bytes are decoded again at the write."""
    accepted = M.check_constraints(_flat(spark, root)).where(F.col("accepted"))
    parts = M.message_attachments(accepted)
    status = A.attachment_status(parts, _attachment_data(spark, root)).where(
        F.col("status") == "downloaded")
    named = status.withColumn("folder", utc_date(F.col("fetched_at"))).withColumn(
        "safe", A.safe_mail_name(F.col("filename")))
    return A.unique_filenames(named, "folder", "safe",
                              [F.col("fetched_at").asc(), F.col("message_id").asc(), F.col("position").asc()])


def unique_filenames(spark: SparkSession, root: str) -> DataFrame:
    return _downloaded(spark, root).select("message_id", "position", "folder", "file_name")


def write_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Store the decoded bytes under ``ingest_date=<date>/`` in a fresh folder
    below the checkpoint root, and list what was stored."""
    out = scratch_folder(spark, "attachments")
    names = _downloaded(spark, root).select(
        "message_id", "attachment_id", F.col("folder").alias("ingest_date"), "file_name",
        F.col("decoded_bytes").alias("size_bytes"))
    content = A.first_fetch(_attachment_data(spark, root)).select(
        "message_id", "attachment_id", base64url_decode(F.col("data")).alias("content"))
    names.join(content, ["message_id", "attachment_id"]).write.mode("overwrite").partitionBy(
        "ingest_date").parquet(out)
    return spark.read.parquet(out).select("message_id", "attachment_id", "ingest_date", "file_name", "size_bytes")


def sender_domains(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages per sender domain."""
    return R.sender_domains(_ingest(spark, root).tables.messages)


def attachment_types(spark: SparkSession, root: str) -> DataFrame:
    """Attachments of every flattened message per MIME type, with how many
    were downloaded or failed and their declared and decoded bytes."""
    parts = M.message_attachments(_flat(spark, root))
    return R.attachment_types(A.attachment_status(parts, _attachment_data(spark, root)))


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected inputs per (source, reason) over mail lines, flat messages and
    transcript responses."""
    lines = mail_source.scan_mail(_lines(spark, root)).where(F.col("reason").isNotNull()).select(
        F.lit("mail_line").alias("source"), "reason",
        F.concat_ws(":", "path", F.col("line_no").cast("string")).alias("item"))
    messages = M.check_constraints(_flat(spark, root)).where(~F.col("accepted")).select(
        F.lit("message").alias("source"), F.explode("reasons").alias("reason"), F.col("message_id").alias("item"))
    transcripts = J.parse_transcripts(J.scan_transcripts(read_table(spark, root, "transcripts"))).where(
        F.col("reason").isNotNull()).select(F.lit("transcript").alias("source"), "reason", F.col("path").alias("item"))
    return (lines.unionByName(messages).unionByName(transcripts).groupBy("source", "reason")
            .agg(F.count_distinct("item").alias("rejects")))


ARCHIVE_BEFORE = "2025-03-01T00:00:00Z"
SEARCHES = ("nightly report", "job failed", "Monitor")


def archive_messages(spark: SparkSession, root: str, cutoff: str = ARCHIVE_BEFORE) -> DataFrame:
    """Move the mail before ``cutoff`` out of the live tables into a monthly archive, and
    list what the archive holds."""
    archive = MailArchive(spark, scratch_folder(spark, "mail-archive"))
    archive.take_over(_ingest(spark, root).tables)
    archive.move(_as_of(cutoff))
    return archive.summary()


def _index(spark: SparkSession, root: str) -> BatchStore:
    store = BatchStore(spark, scratch_folder(spark, "word-index"))
    W.index_batch(store, _run_job(spark, root, relabel=False).messages, 0)
    return store


def index_messages(spark: SparkSession, root: str) -> DataFrame:
    """Which words every stored message has, and how often in its subject and body."""
    return W.indexed_words(_index(spark, root))


def search_messages(spark: SparkSession, root: str, searches=SEARCHES) -> DataFrame:
    """The stored messages that match each search, the most relevant first."""
    return W.search_index(_index(spark, root), searches)


# Reference SQL (DuckDB dialect, input tables as views under their own
# names) stating what the queries above return, for tests. MAIL_TABLES_SQL
# builds the stored tables from the raw lines as named common table
# expressions; each query's SQL adds its final SELECT.

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _decode_sql(x: str) -> str:
    # base64url (padding optional, nothing else allowed), then strict UTF-8.
    core = f"rtrim({x}, '=')"
    return (f"CASE WHEN regexp_full_match({x}, '[A-Za-z0-9_-]*={{0,2}}') AND length({core}) % 4 <> 1 "
            f"THEN try(decode(from_base64(translate({core}, '-_', '+/') || "
            f"repeat('=', CAST((4 - length({core}) % 4) % 4 AS INTEGER))))) END")


def _header_sql(name: str, default: str) -> str:
    hit = f"list_filter(hdrs, lambda h: h.n = '{name}')"
    return f"CASE WHEN len({hit}) > 0 THEN {hit}[-1].v ELSE '{default}' END"


_DATE_RE = (r"(?i)^\s*(?:[a-z]+\s*,\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
            r"\s+([+-]\d{4}|gmt|utc)(?:\s*\([^)]*\))?\s*$")

MAIL_TABLES_SQL = r"""
WITH lines AS (SELECT DISTINCT path, line_no, exported_at, value FROM mail_lines),
ok AS (
  SELECT path, line_no, exported_at, value AS j FROM lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
    AND json_extract_string(value, '$.id') <> ''),
firsts AS (
  SELECT json_extract_string(j, '$.id') AS message_id,
         arg_min(struct_pack(j := j, ts := exported_at), (exported_at, path, line_no)) AS w
  FROM ok GROUP BY 1),
msg AS (
  SELECT message_id, w.j AS j, w.ts AS processing_timestamp,
         CASE WHEN json_type(w.j, '$.payload') = 'OBJECT' THEN json_extract(w.j, '$.payload') END AS payload
  FROM firsts),
RECURSIVE_PLACEHOLDER
"""

_NODES_SQL = r"""
nodes(message_id, node, pos) AS (
  SELECT message_id, c.child, [c.i]
  FROM msg, LATERAL (SELECT unnest(json_extract(payload, '$.parts[*]')) AS child,
                            generate_subscripts(json_extract(payload, '$.parts[*]'), 1) AS i) c
  WHERE payload IS NOT NULL
  UNION ALL
  SELECT n.message_id, c.child, list_append(n.pos, c.i)
  FROM nodes n, LATERAL (SELECT unnest(json_extract(n.node, '$.parts[*]')) AS child,
                                generate_subscripts(json_extract(n.node, '$.parts[*]'), 1) AS i) c
  WHERE json_type(n.node) = 'OBJECT'),
walked AS (
  SELECT message_id, node, pos FROM nodes
  UNION ALL
  SELECT message_id, payload, [] FROM msg WHERE payload IS NOT NULL AND NOT json_exists(payload, '$.parts')),
atts AS (
  SELECT message_id, CAST(row_number() OVER (PARTITION BY message_id ORDER BY pos) AS INTEGER) AS position,
         json_extract_string(node, '$.body.attachmentId') AS attachment_id,
         json_extract_string(node, '$.filename') AS filename,
         json_extract_string(node, '$.mimeType') AS mime_type,
         TRY_CAST(json_extract_string(node, '$.body.size') AS BIGINT) AS size_bytes
  FROM walked
  WHERE json_type(node) = 'OBJECT' AND json_type(node, '$.filename') = 'VARCHAR'
    AND json_extract_string(node, '$.filename') <> ''
    AND coalesce(json_extract_string(node, '$.body.attachmentId'), '') <> ''),
att_agg AS (
  SELECT message_id, count(*) AS n, count(DISTINCT attachment_id) AS n_ids,
         max(length(filename)) AS longest
  FROM atts GROUP BY message_id),
bodies AS (
  SELECT message_id,
    (list(t ORDER BY pos) FILTER (WHERE mime = 'text/plain' AND t IS NOT NULL AND t <> ''))[1] AS plain,
    (list(t ORDER BY pos) FILTER (WHERE mime = 'text/html' AND t IS NOT NULL AND t <> ''))[1] AS html
  FROM (SELECT message_id, pos, json_extract_string(node, '$.mimeType') AS mime,
               """ + _decode_sql("json_extract_string(node, '$.body.data')") + r""" AS t
        FROM nodes WHERE json_type(node) = 'OBJECT' AND coalesce(json_extract_string(node, '$.body.data'), '') <> '')
  GROUP BY message_id),
flat AS (
  SELECT m.message_id, m.processing_timestamp,
    CASE WHEN json_exists(m.j, '$.threadId') THEN json_extract_string(m.j, '$.threadId') ELSE '' END AS thread_id,
    """ + _header_sql("from", "Unknown") + r""" AS sender,
    """ + _header_sql("to", "Unknown") + r""" AS recipient,
    """ + _header_sql("subject", "No Subject") + r""" AS subject,
    """ + _header_sql("date", "Unknown Date") + r""" AS date_raw,
    CASE WHEN json_exists(m.j, '$.snippet') THEN json_extract_string(m.j, '$.snippet')
         ELSE 'No snippet available' END AS snippet,
    CASE WHEN m.payload IS NULL THEN 'No payload found in message'
         WHEN json_exists(m.payload, '$.parts') THEN coalesce(b.plain, 'No text content found')
         WHEN json_extract_string(m.payload, '$.mimeType') = 'text/plain'
              AND coalesce(json_extract_string(m.payload, '$.body.data'), '') <> ''
           THEN coalesce(""" + _decode_sql("json_extract_string(m.payload, '$.body.data')") + r""",
                         'Failed to decode text content')
         WHEN json_extract_string(m.payload, '$.mimeType') = 'text/html'
              AND coalesce(json_extract_string(m.payload, '$.body.data'), '') <> ''
           THEN CASE WHEN """ + _decode_sql("json_extract_string(m.payload, '$.body.data')") + r""" IS NULL
                     THEN 'Failed to decode HTML content' ELSE 'HTML content only' END
         ELSE 'No text content found (mimeType: ' ||
              CASE WHEN NOT json_exists(m.payload, '$.mimeType') THEN ''
                   ELSE coalesce(json_extract_string(m.payload, '$.mimeType'), 'None') END || ')'
    END AS body_text,
    coalesce(a.n, 0) AS attachment_count, coalesce(a.n_ids, 0) AS attachment_ids, a.longest,
    json_extract_string(m.j, '$.internalDate') AS internal_raw,
    TRY_CAST(json_extract_string(m.j, '$.sizeEstimate') AS INTEGER) AS size_estimate,
    CASE WHEN json_exists(m.j, '$.labelIds') THEN CAST(json_extract(m.j, '$.labelIds') AS VARCHAR[])
         ELSE [] END AS label_ids
  FROM (SELECT *, list_transform(coalesce(json_extract(payload, '$.headers[*]'), []),
                    lambda h: struct_pack(n := lower(coalesce(json_extract_string(h, '$.name'), '')),
                                     v := CASE WHEN json_exists(h, '$.value') THEN json_extract_string(h, '$.value')
                                               ELSE '' END)) AS hdrs FROM msg) m
  LEFT JOIN att_agg a USING (message_id) LEFT JOIN bodies b USING (message_id)),
flat2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(internal_raw, '[+-]?[0-9]+') AND TRY_CAST(internal_raw AS HUGEINT) IS NOT NULL THEN
      (SELECT CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(s * 1000000) END
       FROM (SELECT CASE WHEN TRY_CAST(internal_raw AS HUGEINT) > 10000000000
                         THEN CAST(floor(TRY_CAST(internal_raw AS HUGEINT) / 1000) AS BIGINT)
                         ELSE TRY_CAST(internal_raw AS BIGINT) END AS s))
    END AS internal_date,
    regexp_extract(date_raw, '""" + _DATE_RE + r"""', ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'zone']) AS dp
  FROM flat),
dated AS (
  SELECT *,
    CASE WHEN dp.d <> '' AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                           lower(dp.mon)) IS NOT NULL THEN
      try(make_timestamp(CAST(dp.y AS BIGINT),
                         list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                       lower(dp.mon)),
                         CAST(dp.d AS BIGINT), CAST(dp.hh AS BIGINT), CAST(dp.mi AS BIGINT),
                         CAST(coalesce(nullif(dp.ss, ''), '0') AS DOUBLE))
          - to_minutes(CASE WHEN upper(dp.zone) IN ('GMT', 'UTC') THEN 0
                            ELSE (CASE WHEN starts_with(dp.zone, '-') THEN -1 ELSE 1 END)
                                 * (CAST(substr(dp.zone, 2, 2) AS BIGINT) * 60 + CAST(substr(dp.zone, 4, 2) AS BIGINT))
                       END))
    END AS date
  FROM flat2),
checked AS (
  SELECT *, list_filter([
    CASE WHEN length(message_id) > 255 THEN 'message_id_length' END,
    CASE WHEN length(thread_id) > 255 THEN 'thread_id_length' END,
    CASE WHEN length(subject) > 1000 THEN 'subject_length' END,
    CASE WHEN sender IS NULL THEN 'sender_null' END,
    CASE WHEN thread_id IS NULL THEN 'thread_id_null' END,
    CASE WHEN attachment_ids < attachment_count THEN 'attachment_id_repeat' END,
    CASE WHEN coalesce(longest, 0) > 500 THEN 'filename_length' END], lambda r: r IS NOT NULL) AS reasons
  FROM dated),
messages AS (
  SELECT message_id, thread_id, sender, recipient, subject, date,
    internal_date, snippet, body_text, size_estimate, true AS processed_successfully, true AS label_applied,
    true AS saved_to_db, processing_timestamp AS created_at, label_ids, attachment_count
  FROM checked WHERE len(reasons) = 0),
threads AS (
  SELECT thread_id, arg_min(subject, (created_at, internal_date IS NULL, internal_date, message_id)) AS subject,
         CAST(count(*) AS INTEGER) AS message_count, max(internal_date) AS last_message_date,
         min(created_at) AS created_at, max(created_at) AS updated_at
  FROM messages GROUP BY thread_id),
links AS (SELECT DISTINCT message_id, unnest(label_ids) AS label_id FROM messages),
system_labels AS (
  SELECT unnest(['INBOX','SENT','DRAFT','SPAM','TRASH','UNREAD','STARRED','IMPORTANT']) AS label_id),
mail_labels AS (
  SELECT label_id, label_id AS name, 'system' AS label_type FROM system_labels
  UNION ALL
  SELECT u.label_id, coalesce(n.name, u.label_id), coalesce(n.label_type, 'user')
  FROM (SELECT DISTINCT label_id FROM links WHERE label_id IS NOT NULL) u
  LEFT JOIN label_names n USING (label_id)
  WHERE u.label_id NOT IN (SELECT label_id FROM system_labels)),
summary AS (
  SELECT m.message_id, m.thread_id, t.subject AS thread_subject, m.sender, m.recipient, m.subject, m.date,
    m.snippet, m.processed_successfully, m.label_applied, m.saved_to_db, m.created_at,
    coalesce((SELECT list_sort(list(DISTINCT l.name)) FROM links k JOIN mail_labels l USING (label_id)
              WHERE k.message_id = m.message_id AND l.name IS NOT NULL), []) AS labels,
    CAST(m.attachment_count AS BIGINT) AS attachment_count
  FROM messages m LEFT JOIN threads t USING (thread_id))
"""
MAIL_TABLES_SQL = MAIL_TABLES_SQL.replace("WITH lines", "WITH RECURSIVE lines").replace(
    "RECURSIVE_PLACEHOLDER", _NODES_SQL.strip())

MESSAGE_SUMMARY_SQL = MAIL_TABLES_SQL + "SELECT * FROM summary"
INGEST_MESSAGES_SQL = MAIL_TABLES_SQL + "SELECT * EXCLUDE (label_ids, attachment_count) FROM messages"
MAIL_TO_TABLES_SQL = INGEST_MESSAGES_SQL
UPSERT_THREADS_SQL = MAIL_TABLES_SQL + "SELECT * FROM threads"
UPSERT_LABELS_SQL = MAIL_TABLES_SQL + r"""
SELECT l.label_id, l.name, l.label_type, (SELECT count(*) FROM links k WHERE k.label_id = l.label_id) AS link_count
FROM mail_labels l
"""
THREAD_OVERVIEW_SQL = MAIL_TABLES_SQL + r"""
SELECT t.thread_id, t.subject, t.message_count, t.last_message_date,
       (SELECT count(*) FROM messages m WHERE m.thread_id = t.thread_id) AS counted_messages
FROM threads t ORDER BY last_message_date DESC NULLS FIRST
"""
SENDER_COUNTS_SQL = MAIL_TABLES_SQL + "SELECT sender, count(*) AS message_count FROM messages GROUP BY sender"
TABLE_COUNTS_SQL = MAIL_TABLES_SQL + r"""
SELECT 'threads' AS table_name, count(*) AS row_count FROM threads
UNION ALL SELECT 'messages', count(*) FROM messages
UNION ALL SELECT 'mail_labels', count(*) FROM mail_labels
UNION ALL SELECT 'attachments', sum(attachment_count) FROM messages
"""
PROCESSING_STATS_SQL = MAIL_TABLES_SQL + r"""
SELECT count(*) AS total, count(*) FILTER (WHERE processed_successfully) AS processed,
       count(*) FILTER (WHERE saved_to_db) AS saved_to_db,
       count(*) FILTER (WHERE attachment_count > 0) AS with_attachments
FROM summary
"""
DAILY_ACTIVITY_SQL = MAIL_TABLES_SQL + r"""
SELECT CAST(created_at AS DATE) AS day, count(*) AS message_count FROM messages
WHERE created_at >= TIMESTAMP '2025-03-24 00:00:00' GROUP BY 1
"""
RECENT_MESSAGES_SQL = MAIL_TABLES_SQL + r"""
SELECT message_id, sender, subject, date FROM summary WHERE date >= TIMESTAMP '2025-03-24 00:00:00'
"""
MESSAGES_WITH_ATTACHMENTS_SQL = MAIL_TABLES_SQL + r"""
SELECT message_id, sender, subject, date, attachment_count FROM summary WHERE attachment_count > 0
"""
THREAD_MESSAGES_SQL = MAIL_TABLES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY date NULLS LAST, message_id) AS INTEGER) AS pos,
       message_id, subject, date, sender
FROM summary WHERE thread_id = '18f3c2a9b7d04e51'
"""
LOOKUP_ROWS_SQL = MAIL_TABLES_SQL + r"""
SELECT message_id, thread_id, thread_subject, sender, subject, date, labels, attachment_count
FROM summary WHERE sender = 'Build Monitor <alerts@monitor.example.net>'
"""
BATCH_SUMMARY_SQL = MAIL_TABLES_SQL + r"""
SELECT count(*) AS total, count(*) FILTER (WHERE label_applied) AS labelled,
       count(*) FILTER (WHERE NOT coalesce(label_applied, false)) AS not_labelled,
       count(*) FILTER (WHERE saved_to_db) AS saved,
       count(*) FILTER (WHERE NOT coalesce(saved_to_db, false)) AS not_saved,
       count(*) FILTER (WHERE attachment_count > 0) AS with_attachments,
       coalesce(sum(attachment_count), 0) AS total_attachments, count(DISTINCT sender) AS unique_senders
FROM messages
"""
CASCADE_DELETE_SQL = MAIL_TABLES_SQL + r"""
, gone AS (SELECT message_id FROM messages WHERE thread_id = '18f3c2a9b7d04e51')
SELECT 'threads' AS table_name, (SELECT count(*) FROM threads) AS rows_before,
       (SELECT count(*) FROM threads WHERE thread_id <> '18f3c2a9b7d04e51') AS rows_after
UNION ALL SELECT 'messages', (SELECT count(*) FROM messages),
       (SELECT count(*) FROM messages WHERE message_id NOT IN (SELECT message_id FROM gone))
UNION ALL SELECT 'message_labels', (SELECT count(*) FROM links WHERE label_id IS NOT NULL),
       (SELECT count(*) FROM links WHERE label_id IS NOT NULL AND message_id NOT IN (SELECT message_id FROM gone))
UNION ALL SELECT 'attachments', (SELECT sum(attachment_count) FROM messages),
       (SELECT sum(attachment_count) FROM messages WHERE message_id NOT IN (SELECT message_id FROM gone))
UNION ALL SELECT 'mail_labels', (SELECT count(*) FROM mail_labels), (SELECT count(*) FROM mail_labels)
"""

SCAN_MAIL_SQL = r"""
WITH lines AS (SELECT DISTINCT path, line_no, exported_at, value FROM mail_lines),
r AS (SELECT *, CASE
    WHEN regexp_full_match(value, '""" + _WS + r"""*') THEN 'blank'
    WHEN NOT json_valid(value) THEN 'malformed'
    WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(json_type(value, '$.id'), '') <> 'VARCHAR' OR json_extract_string(value, '$.id') = '' THEN 'no_id'
  END AS reason FROM lines)
SELECT path, line_no, exported_at,
  CASE WHEN reason IS NULL THEN json_extract_string(value, '$.id') END AS message_id,
  CASE WHEN reason IS NULL THEN json_extract_string(value, '$.threadId') END AS thread_id,
  CASE WHEN reason IS NULL THEN CAST(coalesce(json_array_length(value, '$.labelIds'), 0) AS INTEGER) END AS label_count,
  reason
FROM r
"""
FLATTEN_MESSAGES_SQL = MAIL_TABLES_SQL + r"""
SELECT message_id, thread_id, sender, recipient, subject, date_raw, snippet, body_text,
       CAST(attachment_count AS INTEGER) AS attachment_count, internal_date, size_estimate, label_ids,
       processing_timestamp
FROM flat2
"""
MESSAGE_ATTACHMENTS_SQL = MAIL_TABLES_SQL + "SELECT * FROM atts"
EPOCH_TIMESTAMPS_SQL = MAIL_TABLES_SQL + "SELECT message_id, internal_raw AS raw, internal_date FROM flat2"
HEADER_DATES_SQL = MAIL_TABLES_SQL + "SELECT message_id, date_raw AS raw, date FROM dated"
CHECK_CONSTRAINTS_SQL = MAIL_TABLES_SQL + "SELECT message_id, len(reasons) = 0 AS accepted, reasons FROM checked"
SELECT_MESSAGES_SQL = MAIL_TABLES_SQL + r"""
SELECT message_id FROM flat2
WHERE list_contains(label_ids, 'INBOX')
  AND NOT list_has_any(label_ids, coalesce((SELECT list(label_id) FROM label_names WHERE name = 'Processed'), []))
"""
MESSAGE_BATCH_SQL = MAIL_TABLES_SQL + r"""
, picked AS (
  SELECT f.message_id, f.internal_date FROM flat2 f
  WHERE list_contains(f.label_ids, 'INBOX')
    AND NOT list_has_any(f.label_ids, coalesce((SELECT list(label_id) FROM label_names WHERE name = 'Processed'), []))
  ORDER BY f.internal_date DESC NULLS LAST, f.message_id DESC LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY internal_date ASC NULLS FIRST, message_id) AS INTEGER) AS batch_pos,
       message_id, internal_date
FROM picked
"""
RELABEL_MESSAGES_SQL = MAIL_TABLES_SQL + r"""
, ids AS (SELECT coalesce((SELECT min(label_id) FROM label_names WHERE name = 'Processed'), 'Processed') AS add_id),
before AS (SELECT message_id, list_distinct(label_ids) AS b FROM messages)
SELECT message_id,
  list_sort(list_filter(list_distinct(list_concat(b, [add_id])), lambda x: x <> 'INBOX')) AS labels_after,
  CASE WHEN list_contains(b, add_id) THEN [] ELSE [add_id] END AS added,
  CASE WHEN list_contains(b, 'INBOX') THEN ['INBOX'] ELSE [] END AS removed,
  NOT list_contains(b, add_id) OR list_contains(b, 'INBOX') AS changed
FROM before, ids
"""

SENDER_DOMAINS_SQL = MAIL_TABLES_SQL + r"""
, addr AS (
  SELECT sender, thread_id,
         lower(regexp_replace(CASE WHEN regexp_matches(sender, '<[^<>]*>')
                                   THEN regexp_extract(sender, '^.*<([^<>]*)>', 1) ELSE sender END,
                              '^""" + _WS + r"""+|""" + _WS + r"""+$', '', 'g')) AS a
  FROM messages)
SELECT CASE WHEN contains(a, '@') THEN regexp_extract(a, '[^@]*$', 0) END AS domain,
       count(*) AS messages, count(DISTINCT sender) AS senders, count(DISTINCT thread_id) AS threads
FROM addr GROUP BY 1
"""
