"""Moving old messages from the live mail tables into a monthly archive.

A move changes several tables, and a failure halfway must neither lose nor double a row.
So a run writes next to what is there: the rows that move to archive partitions of their
own, the rest to a new generation of the live tables. One last small write makes the run
count. Readers see only finished runs, and a repeated run replaces an unfinished one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.operators import mailstore as S
from ferrywell.operators.store import BatchStore
from ferrywell.session import reliable_checkpoint

MOVED = {"messages": S.MESSAGE_SCHEMA, "message_labels": S.LINK_SCHEMA, "attachments": S.ATTACHMENT_SCHEMA}


class MailArchive:
    """Live tables and their archive below ``root``. Run 0 takes over the tables of a mail
    store; each later run moves old messages."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def last_run(self) -> int:
        """The last finished run, -1 before the first."""
        return max(self.store.batches("finished_runs"), default=-1)

    def live(self) -> S.MailTables:
        """The live tables as the last finished run left them."""
        run, empty = self.last_run(), S.empty_tables(self.store.spark)
        schemas = MOVED | {"threads": S.THREAD_SCHEMA, "mail_labels": S.LABEL_SCHEMA}
        return replace(empty, **{name: self.store.batch(f"live_{name}", schema, run) for name, schema in schemas.items()})

    def archived(self, name: str) -> DataFrame:
        """The rows of a table in the archive, with their ``month``."""
        return self.store.rows(f"archive_{name}", f"{MOVED[name]}, month string", before=self.last_run() + 1)

    def _finish(self, run: int, live: S.MailTables) -> None:
        for name, table in live.items():
            self.store.write(f"live_{name}", table, run)
        self.store.write("finished_runs", self.store.spark.range(1), run)

    def take_over(self, tables: S.MailTables) -> None:
        """Start with the tables of a mail store."""
        self._finish(0, tables)

    def move(self, cutoff: Column) -> None:
        """Archive the messages with an ``internal_date`` before ``cutoff``, with their
        label links and attachments. Messages without a date stay."""
        live, run = self.live(), self.last_run() + 1
        month = F.date_format("internal_date", "yyyy-MM").alias("month")
        old = reliable_checkpoint(live.messages.where(F.col("internal_date") < cutoff).select(F.col("id").alias("message_key"), month))
        parts = {"messages": live.messages.join(old, F.col("id") == F.col("message_key")).drop("message_key"),
                 "message_labels": live.message_labels.join(old, "message_key"), "attachments": live.attachments.join(old, "message_key")}
        for name, rows in parts.items():
            self.store.write(f"archive_{name}", rows, run, partition_by=["month"])
        keep = lambda table: table.join(old, "message_key", "left_anti")
        self._finish(run, replace(live, messages=live.messages.join(old, F.col("id") == F.col("message_key"), "left_anti"),
                                  message_labels=keep(live.message_labels), attachments=keep(live.attachments)))

    def summary(self) -> DataFrame:
        """One row per archived message, with how many links and attachments moved along."""
        count = lambda name, c: self.archived(name).groupBy("message_key").agg(F.count("*").alias(c))
        return (self.archived("messages").withColumnRenamed("id", "message_key").join(count("message_labels", "label_links"), "message_key", "left")
                .join(count("attachments", "attachments"), "message_key", "left")
                .select("month", "message_id", "thread_id", "internal_date", F.coalesce("label_links", F.lit(0)).cast("long").alias("label_links"),
                        F.coalesce("attachments", F.lit(0)).cast("long").alias("attachments")))
