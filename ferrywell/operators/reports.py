"""Reports over the stored tables: the message summary view and the counts,
totals and listings built on it, the orchestrator run summary and the usage
roll-up.

Children are aggregated before they are joined (label names and attachment
counts per message), so each join meets at most one row per key. Hot keys
(one thread may hold a third of all messages) only ever sit on the side that
has many rows per key; the adaptive skew-join split handles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywell.functions.mime import bare_address
from ferrywell.functions.times import utc_date, utc_midnight
from ferrywell.operators.mailstore import MailTables
from ferrywell.operators.numbering import number_rows
from ferrywell.session import broadcast_if_small

SUMMARY_COLUMNS = [
    "message_id", "thread_id", "thread_subject", "sender", "recipient", "subject", "date", "snippet",
    "processed_successfully", "label_applied", "saved_to_db", "created_at", "labels", "attachment_count",
]


def message_summary(t: MailTables) -> DataFrame:
    """One row per stored message with its thread's subject, the sorted
    distinct names of its labels ([] if none) and its attachment count."""
    names = (
        t.message_labels.select("message_key", "label_id")
        .join(broadcast_if_small(t.mail_labels.select("label_id", "name")), "label_id", "left")
        .groupBy("message_key")
        .agg(F.sort_array(F.collect_set("name")).alias("labels"))
    )
    counts = t.attachments.groupBy("message_key").agg(F.count(F.lit(1)).alias("attachment_count"))
    threads = t.threads.select("thread_id", F.col("subject").alias("thread_subject"))
    return (
        t.messages.withColumnRenamed("id", "message_key")
        .join(names, "message_key", "left")
        .join(counts, "message_key", "left")
        .join(threads, "thread_id", "left")
        .select(
            "message_id", "thread_id", "thread_subject", "sender", "recipient", "subject", "date",
            "snippet", "processed_successfully", "label_applied", "saved_to_db", "created_at",
            F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
            F.coalesce("attachment_count", F.lit(0)).cast("long").alias("attachment_count"),
        )
    )


def thread_overview(t: MailTables) -> DataFrame:
    """Each thread with its stored count and its counted messages, latest
    activity first (nulls first)."""
    counted = t.messages.groupBy("thread_id").agg(F.count(F.lit(1)).alias("counted_messages"))
    return (
        t.threads.select("thread_id", "subject", "message_count", "last_message_date")
        .join(counted, "thread_id", "left")
        .select("thread_id", "subject", "message_count", "last_message_date",
                F.coalesce("counted_messages", F.lit(0)).cast("long").alias("counted_messages"))
        .orderBy(F.col("last_message_date").desc_nulls_first(), "thread_id")
    )


def sender_counts(messages: DataFrame) -> DataFrame:
    return (messages.groupBy("sender").agg(F.count(F.lit(1)).alias("message_count"))
            .orderBy(F.col("message_count").desc(), F.col("sender").asc_nulls_last()))


def table_counts(t: MailTables, names: tuple[str, ...] = ("threads", "messages", "mail_labels",
                                                             "attachments")) -> DataFrame:
    parts = [getattr(t, n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def processing_stats(summary: DataFrame) -> DataFrame:
    return summary.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce("processed_successfully", F.lit(False))).alias("processed"),
        F.count_if(F.coalesce("saved_to_db", F.lit(False))).alias("saved_to_db"),
        F.count_if(F.col("attachment_count") > 0).alias("with_attachments"),
    )


def _midnight_days_before(as_of: Column, days: int) -> Column:
    """Midnight UTC, ``days`` calendar days before the UTC date of ``as_of``."""
    return utc_midnight(F.date_sub(utc_date(as_of), days))


def daily_activity(messages: DataFrame, as_of: Column) -> DataFrame:
    """Messages per UTC ingest day from midnight seven days before ``as_of``."""
    return (
        messages.where(F.col("created_at") >= _midnight_days_before(as_of, 7))
        .groupBy(utc_date(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .orderBy(F.col("day").desc())
    )


def recent_messages(summary: DataFrame, as_of: Column) -> DataFrame:
    return (summary.where(F.col("date") >= _midnight_days_before(as_of, 7))
            .select("message_id", "sender", "subject", "date")
            .orderBy(F.col("date").desc(), "message_id"))


def messages_with_attachments(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("attachment_count") > 0)
            .select("message_id", "sender", "subject", "date", "attachment_count")
            .orderBy(F.col("date").desc_nulls_first(), "message_id"))


def thread_messages(summary: DataFrame, thread_id: str) -> DataFrame:
    """Rows of one thread numbered by header date (nulls last), then id. The
    numbering is distributed, since one thread can be very large."""
    rows = summary.where(F.col("thread_id") == thread_id).select("message_id", "subject", "date", "sender")
    return number_rows(rows, [F.col("date").asc_nulls_last(), F.col("message_id").asc()], "pos").select(
        F.col("pos").cast("int").alias("pos"), "message_id", "subject", "date", "sender")


def lookup_rows(summary: DataFrame, sender: str | None = None, message_id: str | None = None) -> DataFrame:
    cond = F.col("message_id") == message_id if message_id is not None else F.col("sender") == sender
    return summary.where(cond)


def batch_summary(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals of one processed batch, and its distinct senders as a side
    output (the set is unbounded, so it stays a DataFrame)."""
    labelled = F.coalesce("label_applied", F.lit(False))
    saved = F.coalesce("saved_to_db", F.lit(False))
    totals = batch.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(~labelled).alias("not_labelled"),
        F.count_if(saved).alias("saved"),
        F.count_if(~saved).alias("not_saved"),
        F.count_if(F.col("attachment_count") > 0).alias("with_attachments"),
        F.coalesce(F.sum("attachment_count"), F.lit(0)).cast("long").alias("total_attachments"),
        F.count_distinct("sender").alias("unique_senders"),
    )
    senders = batch.select("sender").where(F.col("sender").isNotNull()).distinct()
    return totals, senders


def run_summary(run_log: DataFrame) -> DataFrame:
    """Per orchestrator run: phase counts, time and overall status."""
    rows = run_log.dropDuplicates()
    completed = F.count_if(F.col("status") == "completed")
    failed = F.count_if(F.col("status") == "failed")
    phases = F.count(F.lit(1))
    return rows.groupBy("run_id").agg(
        phases.alias("phases"), completed.alias("completed"), failed.alias("failed"),
        F.sum("success_count").cast("long").alias("successes"),
        F.sum("total_count").cast("long").alias("totals"),
        F.sum("execution_time").alias("phase_seconds"),
        F.min("started_at").alias("first_start"),
        F.when(completed == phases, F.lit("completed")).when(failed > 0, F.lit("failed"))
        .otherwise(F.lit("partial")).alias("status"),
    )


def usage_rollup(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Runs, tokens and cost by (model, day), by model, and in total.

    ``runs`` has model, day, input_tokens, output_tokens. A run's cost is
    unknown when its model, a price or a token count is missing; unknown
    costs count in ``unpriced_runs``. The day and model levels come from one
    ``rollup``; the total comes from a global aggregate, which has its one
    row even when there are no runs.
    """
    priced = runs.join(broadcast_if_small(prices.select("model", "input_per_million", "output_per_million")),
                       "model", "left")
    cost = (F.col("input_tokens") / 1e6 * F.col("input_per_million")
            + F.col("output_tokens") / 1e6 * F.col("output_per_million"))
    priced = priced.withColumn("cost", cost)
    measures = [
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
        F.count_if(F.col("cost").isNull()).alias("unpriced_runs"),
    ]
    cols = ["level", "model", "day", "runs", "input_tokens", "output_tokens", "cost", "unpriced_runs"]
    levels = (priced.rollup("model", "day").agg(*measures, F.grouping_id().alias("_g"))
              .where(F.col("_g") < 3)
              .withColumn("level", F.when(F.col("_g") == 0, F.lit("day")).otherwise(F.lit("model"))))
    total = (priced.agg(*measures).withColumn("level", F.lit("total"))
             .withColumn("model", F.lit(None).cast("string")).withColumn("day", F.lit(None).cast("date")))
    return levels.select(*cols).unionByName(total.select(*cols))


def sender_domains(messages: DataFrame) -> DataFrame:
    """Stored messages per sender domain (after the last '@' of the bare,
    lower-cased address; null when there is none), with the number of
    distinct raw senders and of threads. Most first."""
    address = bare_address(F.col("sender"))
    domain = F.when(address.contains("@"), F.substring_index(address, "@", -1))
    return (messages.groupBy(domain.alias("domain"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("sender").alias("senders"),
                 F.count_distinct("thread_id").alias("threads"))
            .orderBy(F.col("messages").desc(), F.col("domain").asc_nulls_last()))


def attachment_types(status: DataFrame) -> DataFrame:
    """Attachments per MIME type with their download outcome: counts per
    status and the declared and decoded bytes (sums ignore nulls, 0 when
    none)."""
    return (status.groupBy("mime_type")
            .agg(F.count(F.lit(1)).alias("attachments"),
                 F.count_if(F.col("status") == "downloaded").alias("downloaded"),
                 F.count_if(F.col("status") == "failed").alias("failed"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("declared_bytes"),
                 F.coalesce(F.sum("decoded_bytes"), F.lit(0)).cast("long").alias("decoded_bytes"))
            .orderBy(F.col("attachments").desc(), F.col("mime_type").asc_nulls_last()))


def diary_by_day(entries: DataFrame, listing: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per UTC day: how many ``entries`` (path, file_id, title, text), their titles,
    and their texts with an empty line between two, in order of time and path.

    An entry belongs to the time at which its drive file was created, or else at which its
    landed file was modified. The same text of the same drive file counts once, under its
    smallest path, so landing a file again adds nothing.
    """
    created = listing.groupBy(F.col("id").alias("file_id")).agg(F.min("createdTime").alias("created"))
    of_drive = entries.where("file_id is not null").groupBy("file_id", "text").agg(F.min(F.struct("path", "title")).alias("e")).select(
        "e.path", "e.title", "text", "file_id")
    once = of_drive.union(entries.where("file_id is null").select("path", "title", "text", "file_id"))
    timed = (once.join(created, "file_id", "left").join(landed.select("path", "modificationTime"), "path", "left")
             .select(F.coalesce("created", "modificationTime").alias("time"), "path", "title", "text"))
    day = F.array_sort(F.collect_list(F.struct("time", "path", "title", "text")))
    return timed.groupBy(utc_date(F.col("time")).alias("day")).agg(day.alias("d")).select(
        "day", F.size("d").cast("long").alias("entries"), F.col("d.title").alias("titles"), F.array_join("d.text", "\n\n").alias("text"))
