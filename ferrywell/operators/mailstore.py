"""Flat messages into the five normalized mail tables, and the set-based
upserts, relabelling, status updates and cascading deletes over them.

Each function takes the current tables and a batch and returns new tables as
DataFrames; :mod:`ferrywell.operators.store` persists them. Row ids are
SHA-256 hashes of natural keys, so a retried task or a replayed batch makes
the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrywell.functions.times import header_date_to_timestamp
from ferrywell.operators.mail import SYSTEM_LABELS, check_constraints
from ferrywell.session import broadcast_if_small

THREAD_COLUMNS = ["thread_id", "subject", "message_count", "last_message_date", "created_at",
                  "updated_at", "metadata", "first_key"]
LABEL_COLUMNS = ["label_id", "name", "label_type", "created_at", "metadata"]
MESSAGE_COLUMNS = [
    "id", "message_id", "thread_id", "sender", "recipient", "subject", "date", "internal_date",
    "snippet", "body_text", "size_estimate", "processed_successfully", "label_applied", "saved_to_db",
    "processing_timestamp", "created_at", "updated_at", "metadata",
]
LINK_COLUMNS = ["id", "message_key", "label_id", "applied_at"]
ATTACHMENT_COLUMNS = ["id", "message_key", "attachment_id", "filename", "mime_type", "size_bytes",
                      "file_path", "download_status", "downloaded_at", "created_at"]

THREAD_SCHEMA = (
    "thread_id string, subject string, message_count int, last_message_date timestamp, "
    "created_at timestamp, updated_at timestamp, metadata string, "
    "first_key struct<created_at:timestamp,no_date:boolean,internal_date:timestamp,message_id:string>"
)
LABEL_SCHEMA = "label_id string, name string, label_type string, created_at timestamp, metadata string"
MESSAGE_SCHEMA = (
    "id string, message_id string, thread_id string, sender string, recipient string, subject string, "
    "date timestamp, internal_date timestamp, snippet string, body_text string, size_estimate int, "
    "processed_successfully boolean, label_applied boolean, saved_to_db boolean, "
    "processing_timestamp timestamp, created_at timestamp, updated_at timestamp, metadata string"
)
LINK_SCHEMA = "id string, message_key string, label_id string, applied_at timestamp"
ATTACHMENT_SCHEMA = (
    "id string, message_key string, attachment_id string, filename string, mime_type string, "
    "size_bytes bigint, file_path string, download_status string, downloaded_at timestamp, "
    "created_at timestamp"
)


def row_key(*cols: Column) -> Column:
    """Deterministic id of a natural key: SHA-256 over the NUL-joined parts."""
    return F.sha2(F.concat_ws("\u0000", *[c.cast("string") for c in cols]), 256)


@dataclass
class MailTables:
    threads: DataFrame
    mail_labels: DataFrame
    messages: DataFrame
    message_labels: DataFrame
    attachments: DataFrame

    def items(self):
        return [("threads", self.threads), ("mail_labels", self.mail_labels),
                ("messages", self.messages), ("message_labels", self.message_labels),
                ("attachments", self.attachments)]


def system_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(x, x, "system", None, "{}") for x in SYSTEM_LABELS], LABEL_SCHEMA
    )


def empty_tables(spark: SparkSession) -> MailTables:
    """A fresh store: no rows except the eight seeded system labels."""
    def empty(schema: str) -> DataFrame:
        return spark.createDataFrame([], schema)

    return MailTables(empty(THREAD_SCHEMA), system_labels(spark), empty(MESSAGE_SCHEMA),
                      empty(LINK_SCHEMA), empty(ATTACHMENT_SCHEMA))


@dataclass
class IngestResult:
    tables: MailTables
    accepted: DataFrame       # flat rows newly saved
    rejects: DataFrame        # (message_id, reasons)
    new: MailTables           # only the rows this batch adds or replaces


def _thread_key(created_at: Column, internal_date: Column, message_id: Column) -> Column:
    # Order of a thread's messages for its subject: (created_at, internal_date,
    # message_id) with nulls last.
    return F.struct(created_at.alias("created_at"), internal_date.isNull().alias("no_date"),
                    internal_date.alias("internal_date"), message_id.alias("message_id"))


def upsert_threads(threads: DataFrame, saved: DataFrame) -> DataFrame:
    """Threads after saving ``saved`` messages (columns thread_id, subject,
    created_at, internal_date, message_id).

    The batch is reduced per thread first (partial aggregation keeps a hot
    thread cheap), then merged with the stored row by an associative rule, so
    any split of the messages into batches gives the same table. Only touched
    threads are returned.
    """
    key = _thread_key(F.col("created_at"), F.col("internal_date"), F.col("message_id"))
    batch = saved.groupBy("thread_id").agg(
        F.min_by(F.col("subject"), key).alias("b_subject"),
        F.min(key).alias("b_key"),
        F.count(F.lit(1)).cast("int").alias("b_count"),
        F.max("internal_date").alias("b_last"),
        F.min("created_at").alias("b_created"),
        F.max("created_at").alias("b_updated"),
    )
    old = threads.select(*THREAD_COLUMNS).join(batch.select("thread_id"), "thread_id", "left_semi")
    merged = batch.join(old, "thread_id", "left")
    keep_old = F.col("first_key").isNotNull() & (F.col("first_key") <= F.col("b_key"))
    return merged.select(
        "thread_id",
        F.when(keep_old, F.col("subject")).otherwise(F.col("b_subject")).alias("subject"),
        (F.coalesce(F.col("message_count"), F.lit(0)) + F.col("b_count")).cast("int").alias("message_count"),
        F.greatest("last_message_date", "b_last").alias("last_message_date"),
        F.least("created_at", "b_created").alias("created_at"),
        F.greatest("updated_at", "b_updated").alias("updated_at"),
        F.coalesce(F.col("metadata"), F.lit("{}")).alias("metadata"),
        F.when(keep_old, F.col("first_key")).otherwise(F.col("b_key")).alias("first_key"),
    )


def upsert_labels(mail_labels: DataFrame, links: DataFrame, label_names: DataFrame | None,
                  applied_at_col: str = "applied_at") -> DataFrame:
    """Labels that the batch's links use and the store lacks. Listed ids take
    their name and type from ``label_names``; others get name = id, type 'user'."""
    used = links.groupBy("label_id").agg(F.min(applied_at_col).alias("created_at"))
    unseen = used.join(mail_labels.select("label_id"), "label_id", "left_anti")
    if label_names is not None:
        listed = label_names.select("label_id", F.col("name").alias("l_name"), F.col("label_type").alias("l_type"))
        unseen = unseen.join(broadcast_if_small(listed), "label_id", "left")
    else:
        unseen = unseen.withColumn("l_name", F.lit(None).cast("string")).withColumn(
            "l_type", F.lit(None).cast("string"))
    return unseen.select(
        "label_id",
        F.coalesce("l_name", "label_id").alias("name"),
        F.coalesce("l_type", F.lit("user")).alias("label_type"),
        "created_at",
        F.lit("{}").alias("metadata"),
    )


def attachment_rows(accepted: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """One attachments row per attachment part of each saved message. Without
    a ``status`` table (message_id, position, status, file_path, downloaded_at)
    every attachment is 'pending'."""
    parts = accepted.select("message_id", "created_at", F.inline("attachments"))
    if status is not None:
        parts = parts.join(status.select("message_id", "position", F.col("status").alias("download_status"),
                                         "file_path", "downloaded_at"), ["message_id", "position"], "left")
    else:
        parts = (parts.withColumn("download_status", F.lit("pending"))
                 .withColumn("file_path", F.lit(None).cast("string"))
                 .withColumn("downloaded_at", F.lit(None).cast("timestamp")))
    key = row_key(F.col("message_id"))
    return parts.select(
        row_key(F.col("message_id"), F.col("attachment_id")).alias("id"),
        key.alias("message_key"), "attachment_id", "filename", "mime_type", "size_bytes",
        "file_path", F.coalesce("download_status", F.lit("pending")).alias("download_status"),
        "downloaded_at", "created_at",
    )


def ingest_messages(stored: MailTables, flat: DataFrame, label_names: DataFrame | None = None,
                    attachment_status: DataFrame | None = None) -> IngestResult:
    """Save a batch of flat messages into the five mail tables.

    Messages breaking a constraint are refused whole; a message id already
    stored is refused, so the first write wins. ``body_html`` is not stored.
    Labels are linked as they were before any relabelling.
    """
    checked = check_constraints(flat)
    rejects = checked.where(~F.col("accepted")).select("message_id", "reasons")
    fresh = checked.where(F.col("accepted")).join(
        stored.messages.select("message_id"), "message_id", "left_anti")
    accepted = fresh.withColumn("created_at", F.col("processing_timestamp"))

    messages = accepted.select(
        row_key(F.col("message_id")).alias("id"), "message_id", "thread_id", "sender", "recipient",
        "subject", header_date_to_timestamp(F.col("date_raw")).alias("date"), "internal_date",
        "snippet", "body_text", "size_estimate",
        F.lit(True).alias("processed_successfully"), F.lit(True).alias("label_applied"),
        F.lit(True).alias("saved_to_db"), "processing_timestamp", "created_at",
        F.col("created_at").alias("updated_at"), F.lit("{}").alias("metadata"),
    )
    links = accepted.select(
        "message_id", F.explode(F.array_distinct(F.coalesce("label_ids", F.array().cast("array<string>"))))
        .alias("label_id"), F.col("created_at").alias("applied_at"),
    ).where(F.col("label_id").isNotNull())
    link_rows = links.select(
        row_key(F.col("message_id"), F.col("label_id")).alias("id"),
        row_key(F.col("message_id")).alias("message_key"), "label_id", "applied_at",
    )
    new_labels = upsert_labels(stored.mail_labels, links, label_names)
    new_threads = upsert_threads(stored.threads, accepted)
    new_atts = attachment_rows(accepted, attachment_status)

    touched = new_threads.select("thread_id")
    tables = MailTables(
        threads=stored.threads.join(touched, "thread_id", "left_anti").unionByName(new_threads),
        mail_labels=stored.mail_labels.unionByName(new_labels),
        messages=stored.messages.unionByName(messages),
        message_labels=stored.message_labels.unionByName(link_rows),
        attachments=stored.attachments.unionByName(new_atts),
    )
    new = MailTables(new_threads, new_labels, messages, link_rows, new_atts)
    return IngestResult(tables, accepted, rejects, new)


def resolve_labels(spark: SparkSession, known: DataFrame,
                   requests: Sequence[tuple[str, str]]) -> DataFrame:
    """Label name to id by exact match, for (name, mode) requests.

    A known name gives its id. An unknown name with mode 'add' gets a new id
    ``Label_<n>``, numbered past every numeric id already known; with mode
    'remove' it gives a null id. ``known`` is a configuration-sized table.
    """
    req = spark.createDataFrame([(n, m, i) for i, (n, m) in enumerate(requests)],
                                "name string, mode string, req_pos int")
    by_name = known.groupBy("name").agg(F.min("label_id").alias("known_id"))
    top = known.select(
        F.max(F.regexp_extract("label_id", r"^Label_(\d+)$", 1).try_cast("long")).alias("top")
    ).first()["top"] or 0
    joined = req.join(by_name, "name", "left")
    unknown_add = F.col("known_id").isNull() & (F.col("mode") == "add")
    # Requests are a short parameter list, so this window is small.
    rank = F.dense_rank().over(Window.partitionBy(unknown_add).orderBy("name"))
    new_id = F.concat(F.lit("Label_"), (F.lit(top) + rank).cast("string"))
    return joined.select(
        "name", "mode",
        F.when(F.col("known_id").isNotNull(), F.col("known_id")).when(unknown_add, new_id).alias("label_id"),
        unknown_add.alias("created"),
    )


def relabel(saved: DataFrame, add_ids: Sequence[str], remove_ids: Sequence[str]) -> DataFrame:
    """New label sets of saved messages (message_id, label_ids): add, then
    remove; sorted by code point. ``changed`` is false when nothing moved."""
    before = F.array_distinct(F.coalesce("label_ids", F.array().cast("array<string>")))
    add = F.array(*[F.lit(x) for x in add_ids]).cast("array<string>")
    rem = F.array(*[F.lit(x) for x in remove_ids]).cast("array<string>")
    after = F.sort_array(F.array_except(F.array_union(before, add), rem))
    added = F.sort_array(F.array_except(F.array_distinct(add), before))
    removed = F.sort_array(F.array_intersect(F.array_distinct(rem), before))
    return saved.select(
        "message_id", after.alias("labels_after"), added.alias("added"), removed.alias("removed"),
        ((F.size(added) > 0) | (F.size(removed) > 0)).alias("changed"),
    )


def update_status(messages: DataFrame, updates: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Set ``saved_to_db`` from ``updates`` (update_no, message_id, saved_to_db), where the
    greatest update_no per id wins, refresh ``updated_at`` on the rows touched, and return
    (new messages, update ids that matched no row)."""
    u = updates.groupBy("message_id").agg(F.max_by("saved_to_db", "update_no").alias("u_saved"), F.lit(True).alias("u_hit"))
    joined = messages.join(u, "message_id", "left")
    hit = F.coalesce(F.col("u_hit"), F.lit(False))
    cols = []
    for c in messages.columns:
        if c == "saved_to_db":
            cols.append(F.when(hit, F.col("u_saved")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, as_of).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    missing = u.join(messages.select("message_id"), "message_id", "left_anti").select("message_id")
    return joined.select(*cols), missing


def cascade_delete(tables: MailTables, thread_ids: DataFrame) -> MailTables:
    """Tables after deleting threads: their messages go, and with them the
    messages' label links and attachments. Labels stay."""
    threads = tables.threads.join(thread_ids, "thread_id", "left_anti")
    gone = tables.messages.join(thread_ids, "thread_id", "left_semi").select(F.col("id").alias("message_key"))
    messages = tables.messages.join(thread_ids, "thread_id", "left_anti")
    links = tables.message_labels.join(gone, "message_key", "left_anti")
    atts = tables.attachments.join(gone, "message_key", "left_anti")
    return MailTables(threads, tables.mail_labels, messages, links, atts)
