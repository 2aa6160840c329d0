"""Mail export scan: one JSON message resource per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.functions.mime import present
from ferrywell.functions.text import allow_repeated_keys, closed_json, is_blank, json_document, json_shape
from ferrywell.sources.tables import read_lines

LINE_COLUMNS = ["path", "line_no", "exported_at", "value"]


def read_mail_export(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw JSONL export files as ``(path, line_no, exported_at, value)``;
    ``exported_at`` is the file's modification time."""
    return read_lines(spark, paths).withColumnRenamed("modified", "exported_at")


def _line_reason(value: Column, v: Column) -> Column:
    id_type = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    id_ok = present(v, "$.id") & (id_type == "STRING") & (F.try_variant_get(v, "$.id", "string") != "")
    return (
        F.when(value.isNull() | is_blank(value), F.lit("blank"))
        .otherwise(F.coalesce(json_shape(value, v),
                              F.when(~F.coalesce(id_ok, F.lit(False)), F.lit("no_id"))))
    )


def parse_mail_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parsed VARIANT ``v`` and its reject ``reason``
    (null when accepted). No shuffle: copies of a line stay in place."""
    allow_repeated_keys(lines.sparkSession)
    return (
        lines.select(*LINE_COLUMNS)
        .withColumn("closed", closed_json(F.col("value")))
        .withColumn("v", json_document(F.col("closed"))).drop("closed")
        .withColumn("reason", _line_reason(F.col("value"), F.col("v")))
    )


def scan_mail(lines: DataFrame) -> DataFrame:
    """One row per distinct ``(path, line_no)`` with its message and thread id
    and label count, or a reject reason: 'blank', 'malformed', 'not_object'
    or 'no_id'."""
    parsed = parse_mail_lines(lines)
    ok = F.col("reason").isNull()
    v = F.col("v")
    labels = F.try_variant_get(v, "$.labelIds", "array<variant>")
    return parsed.select(
        "path", "line_no", "exported_at",
        F.when(ok, F.try_variant_get(v, "$.id", "string")).alias("message_id"),
        F.when(ok, F.try_variant_get(v, "$.threadId", "string")).alias("thread_id"),
        F.when(ok, F.coalesce(F.size(labels), F.lit(0))).cast("int").alias("label_count"),
        "reason",
    ).dropDuplicates(["path", "line_no"])  # copies are equal; their few fields are cheaper to shuffle than the lines
