"""Keys between stored tables: deleting rows with what depends on them, and finding values
that repeat or refer to nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywell.session import broadcast_if_small, reliable_checkpoint


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` refers to ``parent.parent_column``. When a parent row is deleted,
    its children are deleted too, or keep their row and lose the reference (``set_null``)."""

    table: str
    column: str
    parent: str
    parent_column: str
    set_null: bool = False


# Parents come before their children.
MAIL_KEYS = [
    ForeignKey("messages", "thread_id", "threads", "thread_id"),
    ForeignKey("message_labels", "label_id", "mail_labels", "label_id"),
    ForeignKey("message_labels", "message_key", "messages", "id"),
    ForeignKey("attachments", "message_key", "messages", "id"),
]
JOURNAL_KEYS = [
    ForeignKey("runs", "source_file", "source_files", "path", set_null=True),
    ForeignKey("runs", "entry_id", "entries", "entry_id"),
    ForeignKey("usage", "run_id", "runs", "run_id"),
]


@dataclass
class Deletion:
    remaining: dict[str, DataFrame]  # every table after the deletion
    deleted: dict[str, DataFrame]    # the rows that went, per table
    unlinked: dict[str, DataFrame]   # rows that stay but lost a reference, as they were


def delete_rows(tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey], doomed: Mapping[str, tuple[str, DataFrame]]) -> Deletion:
    """Delete rows and all that their foreign keys take along.

    ``doomed`` has per table a column and the values (one column of that name) whose rows
    go. ``keys`` lists parents before their children, so one pass over the tables is enough;
    a row that several keys reach goes once. A null never refers to anything.
    """
    out = Deletion({}, {}, {})
    for name in _parents_first(tables, keys):
        table, gone, lost = tables[name], F.lit(False), []
        marks = [(doomed[name][0], doomed[name][1], False)] if name in doomed else []
        marks += [(k.column, out.deleted[k.parent].select(F.col(k.parent_column).alias(k.column)), k.set_null)
                  for k in keys if k.table == name and k.parent in out.deleted]
        for i, (column, values, set_null) in enumerate(marks):
            hit = values.where(F.col(column).isNotNull()).distinct().withColumn(f"_hit{i}", F.lit(True))
            table = table.join(broadcast_if_small(hit), column, "left")
            if set_null:
                lost.append((column, F.col(f"_hit{i}").isNotNull()))
            else:
                gone = gone | F.col(f"_hit{i}").isNotNull()
        marked = reliable_checkpoint(table.withColumn("_gone", gone))
        columns = tables[name].columns
        out.deleted[name] = marked.where("_gone").select(*columns)
        unlinked = F.lit(False)
        for _, hit in lost:
            unlinked = unlinked | hit
        out.unlinked[name] = marked.where(~F.col("_gone") & unlinked).select(*columns)
        cleared = {c: F.when(~hit, F.col(c)).alias(c) for c, hit in lost}
        out.remaining[name] = marked.where("not _gone").select(*[cleared.get(c, F.col(c)) for c in columns])
    return out


def _parents_first(tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey]) -> list[str]:
    order: list[str] = []
    while len(order) < len(tables):
        ready = [t for t in tables if t not in order and all(k.parent in order or k.parent not in tables for k in keys if k.table == t)]
        if not ready:
            raise ValueError("the foreign keys form a circle")
        order += ready
    return order


def repeated_values(rule: str, rows: DataFrame, value: Column) -> DataFrame:
    """``(rule, value, row_count)`` of values that several distinct ``rows`` have."""
    counts = rows.distinct().groupBy(value.alias("value")).agg(F.count("*").alias("row_count"))
    return counts.where("value is not null and row_count > 1").select(F.lit(rule).alias("rule"), "value", "row_count")


def dangling_values(rule: str, rows: DataFrame, value: Column, parents: DataFrame) -> DataFrame:
    """``(rule, value, row_count)`` of values of distinct ``rows`` that ``parents`` (one
    column) lacks. Rows are counted per value before the join, so a value that very many
    rows have is one row there."""
    counts = rows.distinct().groupBy(value.alias("value")).agg(F.count("*").alias("row_count")).where("value is not null")
    known = parents.toDF("value").distinct()
    return counts.join(known, "value", "left_anti").select(F.lit(rule).alias("rule"), "value", "row_count")
