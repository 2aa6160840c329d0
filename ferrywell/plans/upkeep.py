"""Upkeep of the stores: cleaning tables, auditing their keys, bringing labels up to date."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.operators import files as FO
from ferrywell.operators import journal as J
from ferrywell.operators import keys as K
from ferrywell.operators import mail as M
from ferrywell.operators import mailstore as S
from ferrywell.operators.store import BatchStore
from ferrywell.plans import journal as journal_plan
from ferrywell.plans.mailjob import ingest_mail_batch
from ferrywell.session import reliable_checkpoint, scratch_folder
from ferrywell.sources.mail import parse_mail_lines, scan_mail
from ferrywell.sources.tables import read_table


def _mail_tables(spark: SparkSession, root: str) -> S.MailTables:
    return ingest_mail_batch(spark, read_table(spark, root, "mail_lines"), scratch_folder(spark, "mail-tables"), 0,
                             label_names=read_table(spark, root, "label_names"), relabel_saved=False).tables


def replaced_entries(entries: DataFrame, runs: DataFrame, transcripts: DataFrame) -> DataFrame:
    """The entries (entry_id) whose source file has a newer transcript: only the one with
    the greatest modification time, then path, stays. Each source file is reduced to its
    newest entry before the join."""
    dated = (entries.select("entry_id", "path").join(runs.where("source_file != ''").select("entry_id", "source_file"), "entry_id")
             .join(transcripts.groupBy("path").agg(F.max("modificationTime").alias("time")), "path").withColumn("age", F.struct("time", "path")))
    newest = reliable_checkpoint(dated.groupBy("source_file").agg(F.max("age").alias("newest")))
    return dated.join(newest, "source_file").where("age != newest").select("entry_id")


def clean_stores(mail: S.MailTables, journal: dict[str, DataFrame], transcripts: DataFrame, landed: DataFrame,
                 label_ids: Sequence[str]) -> tuple[K.Deletion, K.Deletion]:
    """Delete unwanted labels from the mail tables; replaced transcripts and source files
    that are no longer on disk from the journal tables."""
    labels = mail.threads.sparkSession.createDataFrame([(x,) for x in label_ids], "label_id string")
    vanished = journal["source_files"].select("path").join(landed.select("path"), "path", "left_anti")
    return (K.delete_rows(dict(mail.items()), K.MAIL_KEYS, {"mail_labels": ("label_id", labels)}),
            K.delete_rows(journal, K.JOURNAL_KEYS, {
                "entries": ("entry_id", replaced_entries(journal["entries"], journal["runs"], transcripts)), "source_files": ("path", vanished)}))


def clean_tables(spark: SparkSession, root: str, label_ids: Sequence[str] = ("Label_5",)) -> DataFrame:
    """Clean the stored tables, write what remains, and list every row that was deleted or
    lost its source file."""
    mail, store = _mail_tables(spark, root), BatchStore(spark, scratch_folder(spark, "cleaned"))
    known, transcripts, landed = (read_table(spark, root, t) for t in ("known_sources", "transcripts", "landed_files"))
    journal_plan.ingest_transcripts_batch(store, transcripts, known, 0)
    sources = known.select("path", "source_id", "created_at").union(store.rows("source_files", journal_plan.SOURCES))
    journal = {"entries": store.rows("entries", journal_plan.ENTRIES), "runs": store.rows("runs", journal_plan.RUNS),
               "usage": store.rows("usage", journal_plan.USAGE), "source_files": sources}
    cleaned = clean_stores(mail, journal, transcripts, landed, label_ids)
    for part, names in zip(cleaned, (("mail_labels", "message_labels"), ("entries", "runs", "usage", "source_files"))):
        for name in names:
            store.write(f"cleaned_{name}", part.remaining[name], 0)

    of_mail, of_journal = cleaned
    path_of = journal["runs"].select("run_id", F.col("path").alias("row_key"))
    message_of = mail.messages.select(F.col("id").alias("message_key"), "message_id")
    keyed = [
        ("mail_labels", "deleted", of_mail.deleted["mail_labels"].select(F.col("label_id").alias("row_key"))),
        ("message_labels", "deleted", of_mail.deleted["message_labels"].join(message_of, "message_key").select(F.concat_ws(" ", "message_id", "label_id").alias("row_key"))),
        ("entries", "deleted", of_journal.deleted["entries"].select(F.col("path").alias("row_key"))),
        ("runs", "deleted", of_journal.deleted["runs"].select(F.col("path").alias("row_key"))),
        ("runs", "unlinked", of_journal.unlinked["runs"].select(F.col("path").alias("row_key"))),
        ("usage", "deleted", of_journal.deleted["usage"].join(path_of, "run_id").select("row_key")),
        ("source_files", "deleted", of_journal.deleted["source_files"].select(F.col("path").alias("row_key"))),
    ]
    return reduce(DataFrame.union, [rows.select(F.lit(table).alias("table_name"), "row_key", F.lit(action).alias("action")) for table, action, rows in keyed])


def audit_keys(spark: SparkSession, root: str) -> DataFrame:
    """Values that repeat where they must be unique, and references to rows that do not
    exist, over the mail, drive and journal inputs and the stored mail tables."""
    t = lambda name: read_table(spark, root, name)
    mail, col = _mail_tables(spark, root), F.col
    lines = scan_mail(t("mail_lines")).where("reason is null").select("path", "line_no", "message_id")
    labels = M.known_labels(spark, t("label_names")).select("label_id")
    fetched = t("attachment_data").select("message_id", "attachment_id", "fetched_at", F.sha2("data", 256))
    heard = J.parse_transcripts(J.scan_transcripts(t("transcripts"))).where("reason is null and source_file != ''").select("path", "source_file")
    stored, on_disk = mail.messages.select("message_id"), t("landed_files").select("path")
    found = [
        K.repeated_values("message_repeated", lines, col("message_id")),
        K.repeated_values("source_path_repeated", t("known_sources"), col("path")),
        K.repeated_values("label_name_repeated", t("label_names"), col("name")),
        K.dangling_values("label_unknown", mail.message_labels.select("id", "label_id"), col("label_id"), labels),
        K.dangling_values("update_unknown", t("status_updates"), col("message_id"), stored),
        K.dangling_values("attachment_unknown", fetched, col("message_id"), stored),
        K.dangling_values("transcript_source_missing", heard, col("source_file"), on_disk),
        K.dangling_values("known_source_missing", t("known_sources"), col("path"), on_disk),
        K.dangling_values("drive_file_unlisted", FO.source_file_ids(on_disk), col("file_id"), t("drive_listing").select("id")),
    ]
    return reduce(DataFrame.union, found)


EXPORTS = "message_id string, latest struct<exported_at: timestamp, path: string, line_no: bigint>, label_ids array<string>"


def sync_labels_batch(store: BatchStore, lines: DataFrame, stored: S.MailTables, batch_id: int, label_names: DataFrame | None = None) -> DataFrame:
    """Give each ``stored`` message the labels of its latest export among all batches of
    ``lines`` so far, in whatever order they come.

    The latest export per message is an upsert log; links follow from it. Labels that the
    links use and the store lacks are added. Returns ``(message_id, label_id, change,
    exported_at)`` for every link before or after: 'kept', 'added' or 'removed'.
    """
    line = F.struct("exported_at", "path", "line_no")
    labels = F.array_compact(F.array_distinct(F.coalesce(F.try_variant_get("v", "$.labelIds", "array<string>"), F.array().cast("array<string>"))))
    exports = (parse_mail_lines(lines).where("reason is null").select(F.try_variant_get("v", "$.id", "string").alias("message_id"), line.alias("latest"), labels.alias("label_ids"))
               .groupBy("message_id").agg(F.max("latest").alias("latest"), F.max_by("label_ids", "latest").alias("label_ids")))
    earlier = store.latest("label_exports", EXPORTS, ["message_id"], before=batch_id)
    known = earlier.select("message_id", F.col("latest").alias("before"))
    newer = exports.join(stored.messages.select("message_id"), "message_id", "left_semi").join(known, "message_id", "left").where("before is null or latest > before")
    store.write("label_exports", newer.drop("before"), batch_id)

    now = reliable_checkpoint(store.latest("label_exports", EXPORTS, ["message_id"], before=batch_id + 1))
    after = now.select("message_id", F.explode("label_ids").alias("label_id"), F.lit(True).alias("after"))
    first = stored.message_labels.join(stored.messages.select(F.col("id").alias("message_key"), "message_id"), "message_key").select("message_id", "label_id")
    synced = earlier.select("message_id", F.explode("label_ids").alias("label_id"))
    linked = first.join(earlier.select("message_id"), "message_id", "left_anti").union(synced).withColumn("linked", F.lit(True))
    changes = F.when(F.col("linked") & F.col("after"), "kept").when(F.col("after"), "added").otherwise("removed")
    result = reliable_checkpoint(linked.join(after, ["message_id", "label_id"], "full").join(now.select("message_id", "latest.exported_at"), "message_id").select(
        "message_id", "label_id", changes.alias("change"), "exported_at"))
    links = result.where("change != 'removed'").select("message_id", "label_id", F.col("exported_at").alias("applied_at"))
    store.write("synced_links", links, batch_id)
    store.write("synced_labels", S.upsert_labels(stored.mail_labels, links, label_names), batch_id)
    return result


def sync_labels(spark: SparkSession, root: str) -> DataFrame:
    """Bring the labels of all stored messages up to date with their latest export."""
    return sync_labels_batch(BatchStore(spark, scratch_folder(spark, "synced")), read_table(spark, root, "mail_lines"), _mail_tables(spark, root), 0,
                             read_table(spark, root, "label_names"))
