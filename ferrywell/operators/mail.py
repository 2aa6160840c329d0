"""Raw mail lines to flat messages, and the per-message views derived from them.

The heavy step is one JSON parse per line; everything after it is native
expressions over VARIANT and arrays. The only shuffle is the de-duplication by
message id, which keeps the first line by (exported_at, path, line_no).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrywell.functions import mime
from ferrywell.functions.mime import get_string, present
from ferrywell.functions.times import epoch_to_timestamp, header_date_to_timestamp
from ferrywell.session import deal_evenly
from ferrywell.sources.mail import parse_mail_lines

FLAT_COLUMNS = [
    "message_id", "thread_id", "sender", "recipient", "subject", "date_raw", "snippet",
    "body_text", "attachment_count", "internal_date", "size_estimate", "label_ids",
    "processing_timestamp",
]

SYSTEM_LABELS = ["INBOX", "SENT", "DRAFT", "SPAM", "TRASH", "UNREAD", "STARRED", "IMPORTANT"]


def _header_or(name: str, default: str):
    headers = F.col("headers")
    return F.when(mime.header_present(headers, name), mime.header_value(headers, name)).otherwise(F.lit(default))


def _key_or(path: str, default, typ: str = "string"):
    v = F.col("v")
    return F.when(~present(v, path), default).otherwise(F.try_variant_get(v, path, typ))


def flat_messages(lines: DataFrame) -> DataFrame:
    """Accepted lines, first line per message id, with every derived field.

    Columns: those of :data:`FLAT_COLUMNS` plus ``body_html``, ``attachments``
    (``array<struct<position, attachment_id, filename, mime_type, size_bytes>>``),
    ``internal_raw``, ``headers`` and the winning line's
    ``path`` and ``line_no``.

    The extraction is staged: each array that several fields read (the
    walked parts, their small field structs, the header list, the
    attachments) is computed once in its own projection, and the variant
    subtrees are dropped as soon as the small fields are out.
    """
    parsed = (
        parse_mail_lines(deal_evenly(lines))
        .withColumn("payload", F.try_variant_get(F.col("v"), "$.payload", "variant"))
        # A JSON null payload is treated like an absent one.
        .withColumn("has_payload", F.col("payload").isNotNull()
                    & ~F.coalesce(F.is_variant_null(F.col("payload")), F.lit(False)))
    )
    walked = parsed.withColumn("walked", mime.walk_parts(F.col("payload"), F.col("value")))
    staged = walked.select(
        "v", "payload", "has_payload", "exported_at", "path", "line_no", F.col("reason").isNull().alias("valid"),
        F.transform("walked", lambda n: mime.node_fields(n["v"])).alias("nodes"),
        F.when(F.col("has_payload"), mime.header_entries(F.col("payload"))).otherwise(
            F.array().cast("array<struct<name:string,value:string>>")).alias("headers"),
    )
    parts = staged.select(
        "*",
        mime.bodies(F.col("payload"), F.col("has_payload"), F.col("nodes")).alias("body"),
        mime.attachment_parts(F.col("payload"), F.col("has_payload"), F.col("nodes")).alias("attachments"),
    )
    fields = parts.select(
        "exported_at",
        F.col("exported_at").alias("processing_timestamp"),
        "path", "line_no", "valid",
        F.when(F.col("valid"), F.try_variant_get(F.col("v"), "$.id", "string")).alias("message_id"),
        _key_or("$.threadId", F.lit("")).alias("thread_id"),
        _header_or("from", "Unknown").alias("sender"),
        _header_or("to", "Unknown").alias("recipient"),
        _header_or("subject", "No Subject").alias("subject"),
        _header_or("date", "Unknown Date").alias("date_raw"),
        _key_or("$.snippet", F.lit("No snippet available")).alias("snippet"),
        F.col("body.body_text").alias("body_text"),
        F.col("body.body_html").alias("body_html"),
        "attachments",
        F.size("attachments").cast("int").alias("attachment_count"),
        get_string(F.col("v"), "$.internalDate").alias("internal_raw"),
        F.try_variant_get(F.col("v"), "$.sizeEstimate", "int").alias("size_estimate"),
        _key_or("$.labelIds", F.array().cast("array<string>"), "array<string>").alias("label_ids"),
        "headers",
    )
    # First line per message id. A row_number window (rather than one
    # aggregate over a struct of every field) lets Catalyst prune the fields
    # a query does not use, and the rank filter becomes a per-group limit
    # applied before the shuffle. Rejected lines have no id, so one of each task
    # at most gets that far. They are dropped after the window: a filter before it
    # would be pushed below the parse, and parse every line several times more.
    first_line = Window.partitionBy("message_id").orderBy("exported_at", "path", "line_no")
    first = (fields.withColumn("_rank", F.row_number().over(first_line))
             .where((F.col("_rank") == 1) & F.col("valid")).drop("_rank", "exported_at", "valid"))
    return first.withColumn("internal_date", epoch_to_timestamp(F.col("internal_raw")))


def flatten_messages(flat: DataFrame) -> DataFrame:
    return flat.select(*FLAT_COLUMNS)


def header_map(flat: DataFrame) -> DataFrame:
    """One row per (message, lower-cased header name); the last duplicate wins."""
    return flat.select("message_id", F.inline("headers")).select("message_id", "name", "value")


def message_bodies(flat: DataFrame) -> DataFrame:
    return flat.select("message_id", "body_text", "body_html")


def message_attachments(flat: DataFrame) -> DataFrame:
    """Attachment parts in pre-order, numbered from 1 per message."""
    return flat.select("message_id", F.inline("attachments")).select(
        "message_id", F.col("position").cast("int").alias("position"), "attachment_id",
        "filename", "mime_type", "size_bytes",
    )


def epoch_timestamps(flat: DataFrame) -> DataFrame:
    return flat.select("message_id", F.col("internal_raw").alias("raw"), "internal_date")


def header_dates(flat: DataFrame) -> DataFrame:
    return flat.select(
        "message_id", F.col("date_raw").alias("raw"),
        header_date_to_timestamp(F.col("date_raw")).alias("date"),
    )


def known_labels(spark, label_names: DataFrame | None) -> DataFrame:
    """The eight system labels plus the listed ones, as (label_id, name, label_type)."""
    system = spark.createDataFrame(
        [(x, x, "system") for x in SYSTEM_LABELS], "label_id string, name string, label_type string"
    )
    if label_names is None:
        return system
    listed = label_names.select("label_id", "name", "label_type")
    return listed.unionByName(system.join(listed, "label_id", "left_anti"))


def resolve_label_ids(labels: DataFrame, names: Sequence[str]) -> list[str | None]:
    """Exact-name lookup against a small label table (collected: it is a
    configuration-sized table, bounded by the labels a mailbox defines)."""
    if not names:
        return []
    rows = labels.where(F.col("name").isin(list(names))).select("name", "label_id").collect()
    found: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: r["label_id"]):
        found.setdefault(r["name"], r["label_id"])
    return [found.get(n) for n in names]


def select_messages(flat: DataFrame, labels: DataFrame, include: Sequence[str] = ("INBOX",),
                    exclude: Sequence[str] = ("Processed",), sender: str | None = None,
                    subject: str | None = None) -> DataFrame:
    """Messages carrying every included label and none of the excluded ones.

    Names resolve to ids by exact match; an unknown included name selects
    nothing and an unknown excluded name is ignored. Optional sender and
    subject filters are case-sensitive substring tests.
    """
    inc = resolve_label_ids(labels, include)
    exc = [x for x in resolve_label_ids(labels, exclude) if x is not None]
    cond = F.lit(True)
    if any(x is None for x in inc):
        cond = F.lit(False)
    for lid in inc:
        if lid is not None:
            cond = cond & F.coalesce(F.array_contains("label_ids", lid), F.lit(False))
    if exc:
        cond = cond & ~F.coalesce(F.arrays_overlap("label_ids", F.array(*[F.lit(x) for x in exc])),
                                  F.lit(False))
    if sender is not None:
        cond = cond & F.coalesce(F.col("sender").contains(sender), F.lit(False))
    if subject is not None:
        cond = cond & F.coalesce(F.col("subject").contains(subject), F.lit(False))
    return flat.where(cond)


def message_batch(selected: DataFrame, max_per_run: int = 50) -> DataFrame:
    """The newest ``max_per_run`` messages by (internal_date, message_id), null
    dates lowest, numbered from 1 oldest first. The window runs over at most
    ``max_per_run`` rows, after a distributed top-k."""
    top = selected.orderBy(F.col("internal_date").desc_nulls_last(), F.col("message_id").desc()).limit(
        max_per_run)
    w = Window.orderBy(F.col("internal_date").asc_nulls_first(), F.col("message_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("batch_pos"), "message_id", "internal_date")


def check_constraints(flat: DataFrame) -> DataFrame:
    """Every constraint each flat message breaks, in a fixed order; accepted
    when there is none. Lengths count Unicode characters; nothing is trimmed."""
    att_ids = F.transform("attachments", lambda a: a["attachment_id"])
    checks = [
        ("message_id_length", F.length("message_id") > 255),
        ("thread_id_length", F.length("thread_id") > 255),
        ("subject_length", F.length("subject") > 1000),
        ("sender_null", F.col("sender").isNull()),
        ("thread_id_null", F.col("thread_id").isNull()),
        ("attachment_id_repeat", F.size(F.array_distinct(att_ids)) < F.size(att_ids)),
        ("filename_length", F.exists("attachments", lambda a: F.length(a["filename"]) > 500)),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    return flat.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def allowed_senders(flat: DataFrame, patterns: Sequence[str] = ("*@example.com", "alerts@*")) -> DataFrame:
    """Messages whose bare sender address matches any '*' wildcard pattern,
    ignoring case; an empty list keeps every message."""
    out = flat.select("message_id", mime.bare_address(F.col("sender")).alias("address"))
    if not patterns:
        return out
    regex = "^(?:" + "|".join(
        ".*".join(re.escape(part) for part in p.lower().split("*")) for p in patterns
    ) + ")$"
    return out.where(F.col("address").rlike("(?s)" + regex))
