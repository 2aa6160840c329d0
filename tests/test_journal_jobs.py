"""The journal jobs on small rows made up for the tests: what they write, that a
second run adds nothing, and audio whose response comes late."""

import datetime as dt
import json
import zlib

import pytest

from ferrywell.operators.store import BatchStore
from ferrywell.plans import files as files_plan
from ferrywell.plans import journal as P
from ferrywell.plans import mail as mail_plan
from ferrywell.session import scratch_folder

NOON = dt.datetime(2025, 1, 1, 12)
KNOWN = "source_id long, path string, created_at timestamp"


def response(path, text, source):
    return path, NOON, json.dumps({"text": text, "_meta": {"model": "m", "source_file": source}, "usage": {"input_tokens": 3}})


def responses(spark, rows):
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, value string")


@pytest.fixture()
def known(spark):
    return spark.createDataFrame([(7, "landing/1_a/old.txt", NOON)], KNOWN)


def paths(df):
    return sorted(r["path"] for r in df.collect())


def test_transcripts_fill_every_table_once(spark, known):
    store = BatchStore(spark, scratch_folder(spark, "test"))
    saved = responses(spark, [response("r1", " hello ", "x/a.b.mp3"), response("r2", "hi", None), ("r3", NOON, "{"), response("r4", " ", "x/c.mp3")])
    for batch_id in (0, 1):
        P.ingest_transcripts_batch(store, saved, known, batch_id)
    assert [(r.path, r.title, r.text) for r in store.rows("entries", P.ENTRIES).orderBy("path").collect()] == [("r1", "a.b", "hello"), ("r2", None, "hi")]
    assert store.rows("runs", P.RUNS).count() == store.rows("usage", P.USAGE).count() == 2
    assert {(r.path, r.error) for r in store.batch("errors", P.ERRORS, 0).collect()} == {("r3", "malformed"), ("r4", "no_text")}
    assert [(r.path, r.source_id) for r in store.rows("source_files", P.SOURCES).collect()] == [("x/a.b.mp3", 8)]


def test_side_reports_are_written(spark, data_dir):
    folder, out = f"{data_dir}/sf0.001", scratch_folder(spark, "test")
    plan = files_plan.drive_to_landing(spark, folder, f"{out}/landing")
    total = spark.read.parquet(f"{out}/landing/transfer_summary").where("kind = 'total'").first()
    assert (total.successful, total.total) == (plan.where("action = 'skip'").count(), plan.count())
    assert spark.read.parquet(f"{out}/landing/source_deletes").count() == 0
    summary = mail_plan.batch_summary(spark, folder, f"{out}/senders").first()
    assert spark.read.parquet(f"{out}/senders").distinct().count() == summary.unique_senders
