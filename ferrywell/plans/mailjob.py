"""The mail ingest job: raw export lines to the five stored mail tables.

Steps, in write order: validate lines and messages and quarantine rejects;
threads; labels and label links; attachments; messages (last, since a stored
message marks its input as done); then the relabel results of the saved
messages. Each write replaces the batch's own partition, so a replay of the
same batch id leaves every table as one clean run would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.operators import mail as M
from ferrywell.operators import mailstore as S
from ferrywell.operators.store import BatchStore
from ferrywell.session import deal_evenly, reliable_checkpoint
from ferrywell.sources.mail import scan_mail

STORED_MESSAGE_COLUMNS = [
    "message_id", "thread_id", "sender", "recipient", "subject", "date", "internal_date", "snippet",
    "body_text", "size_estimate", "processed_successfully", "label_applied", "saved_to_db", "created_at",
]

QUARANTINE_SCHEMA = "source string, item string, reason string"
RELABEL_SCHEMA = ("message_id string, labels_after array<string>, added array<string>, "
                  "removed array<string>, changed boolean")


def load_tables(store: BatchStore, before: int | None = None) -> S.MailTables:
    """The stored mail tables as of the batches before ``before`` (all if None)."""
    labels = store.rows("mail_labels", S.LABEL_SCHEMA, before)
    seeded = S.system_labels(store.spark).join(labels.select("label_id"), "label_id", "left_anti")
    return S.MailTables(
        threads=store.latest("threads", S.THREAD_SCHEMA, ["thread_id"], before),
        mail_labels=seeded.unionByName(labels),
        messages=store.rows("messages", S.MESSAGE_SCHEMA, before),
        message_labels=store.rows("message_labels", S.LINK_SCHEMA, before),
        attachments=store.rows("attachments", S.ATTACHMENT_SCHEMA, before),
    )


@dataclass
class MailBatchResult:
    tables: S.MailTables    # the five stored tables after the batch
    messages: DataFrame     # stored messages table after the batch
    accepted: DataFrame     # flat rows saved by this batch
    relabels: DataFrame
    quarantine: DataFrame


def ingest_mail_batch(spark: SparkSession, lines: DataFrame, store_root: str, batch_id: int,
                      label_names: DataFrame | None = None,
                      add_labels: Sequence[str] = ("Processed",),
                      remove_labels: Sequence[str] = ("INBOX",),
                      relabel_saved: bool = True, archived: DataFrame | None = None) -> MailBatchResult:
    """Ingest one batch of export lines into the tables under ``store_root``. Messages that
    are already ``archived (message_id)`` are refused like stored ones."""
    store = BatchStore(spark, store_root)
    before = load_tables(store, before=batch_id)

    flat = reliable_checkpoint(M.flat_messages(lines))
    line_rejects = scan_mail(deal_evenly(lines)).where(F.col("reason").isNotNull()).select(
        F.lit("mail_line").alias("source"),
        F.concat_ws(":", "path", F.col("line_no").cast("string")).alias("item"), "reason")
    fresh = flat if archived is None else flat.join(archived.select("message_id"), "message_id", "left_anti")
    result = S.ingest_messages(before, fresh, label_names)
    message_rejects = result.rejects.select(
        F.lit("message").alias("source"), F.col("message_id").alias("item"),
        F.explode("reasons").alias("reason"))
    quarantine = line_rejects.unionByName(message_rejects)
    store.write("quarantine", quarantine, batch_id)

    new_labels = result.new.mail_labels
    if relabel_saved:
        # Labels that are in use but not listed count too, so that a new label's id is free.
        listed = M.known_labels(spark, label_names).select("label_id", "name")
        known = listed.unionByName(result.tables.mail_labels.select("label_id", "name")).distinct()
        asked = [(n, "add") for n in add_labels] + [(n, "remove") for n in remove_labels]
        resolved = S.resolve_labels(spark, known, asked).collect()  # one row per name asked for
        add_ids = [r["label_id"] for r in resolved if r["mode"] == "add"]
        remove_ids = [r["label_id"] for r in resolved if r["mode"] == "remove" and r["label_id"]]
        created = sorted({(r["label_id"], r["name"], "user", None, "{}") for r in resolved if r["created"]})
        new_labels = new_labels.unionByName(spark.createDataFrame(created, S.LABEL_SCHEMA))

    store.write("threads", result.new.threads, batch_id)
    store.write("mail_labels", new_labels, batch_id)
    store.write("message_labels", result.new.message_labels, batch_id)
    store.write("attachments", result.new.attachments, batch_id)
    store.write("messages", result.new.messages, batch_id)

    saved = store.rows("messages", S.MESSAGE_SCHEMA).where(F.col("saved_to_db")).select("message_id")
    accepted = result.accepted.join(saved, "message_id", "left_semi")
    if relabel_saved:
        store.write("relabels", S.relabel(accepted, add_ids, remove_ids), batch_id)

    return MailBatchResult(
        tables=load_tables(store),
        messages=store.rows("messages", S.MESSAGE_SCHEMA),
        accepted=accepted,
        relabels=store.rows("relabels", RELABEL_SCHEMA),
        quarantine=store.rows("quarantine", QUARANTINE_SCHEMA),
    )
