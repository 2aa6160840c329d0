"""The run from drive to journal, and the diary made of it, over the test tables."""

import hashlib
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ferrywell.operators import files as FO
from ferrywell.operators import inference as I
from ferrywell.operators import reports as R
from ferrywell.plans import files as files_plan
from ferrywell.plans import journal
from ferrywell.session import scratch_folder
from ferrywell.sources import files as FS
from ferrywell.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    names = ["drive_listing", "drive_folders", "landed_files", "known_sources", "speech_replies", "lexicon"]
    root = os.path.join(data_dir, "sf0.001")
    return {n: read_table(spark, root, n) for n in names} | {"drive_content": files_plan.drive_content(spark, root)}


def run(spark, t, store, batch, content=None):
    listed = FS.scan_listing(t["drive_listing"], t["drive_folders"])
    return journal.drive_to_journal_batch(spark, listed, t["drive_content"] if content is None else content, t["landed_files"], t["known_sources"],
                                          t["speech_replies"], I.load_lexicon(t["lexicon"]), store, batch)


def test_every_file_becomes_an_entry_or_an_error_once(spark, tables):
    store = scratch_folder(spark, "test")
    entries = run(spark, tables, store, 0).collect()
    plan = FO.drive_to_landing(FS.scan_listing(tables["drive_listing"], tables["drive_folders"]), tables["landed_files"]).where("action = 'land'").collect()
    on_drive = {r.file_id: bytes(r.content) for r in tables["drive_content"].collect()}
    files = {r.path: bytes(r.content) for r in tables["landed_files"].collect()} | {
        r.landing_path: on_drive[r.file_id] for r in plan if on_drive.get(r.file_id)}
    known = {r.path for r in tables["known_sources"].collect()}
    taken = {p for p in files if p.count("/") == 2 and p.lower().endswith((".mp3", ".m4a", ".wav", ".txt", ".docx", ".pdf"))
             and os.path.basename(p).rfind(".") > 0} - known
    errors = {r.path for r in spark.read.parquet(f"{store}/errors").collect()}
    assert {r.path for r in entries} | errors == taken and len(entries) + len(errors) == len(taken)
    assert any(r.landing_path in taken for r in plan)

    replies = {r.content_hash: r for r in tables["speech_replies"].collect()}
    heard = {}
    for p in taken:
        reply = replies.get(hashlib.sha256(files[p]).hexdigest())
        text = json.loads(reply.response).get("text") if reply and reply.response else None
        if p.lower().endswith((".mp3", ".m4a", ".wav")) and text and text.strip():
            heard[p] = text.strip()
    assert {r.path: r.text for r in entries if r.kind == "transcript"} == heard
    assert spark.read.parquet(f"{store}/usage").count() == len(heard)

    again = run(spark, tables, store, 1)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, entries))
    for table in ("landed", "runs", "usage", "errors", "source_files"):
        assert not spark.read.parquet(f"{store}/{table}").where("batch_id = 1").count()


def test_content_that_arrives_later_gives_the_same_entries(spark, tables):
    store, whole = scratch_folder(spark, "test"), scratch_folder(spark, "test")
    run(spark, tables, store, 0, tables["drive_content"].limit(5))
    assert Counter(map(tuple, run(spark, tables, store, 1).collect())) == Counter(map(tuple, run(spark, tables, whole, 0).collect()))


def test_diary(spark):
    """Made-up entries: one file landed twice, one without a drive id, two on one day."""
    day = lambda d, h: f"2025-01-0{d} {h}:00:00"
    entries = spark.createDataFrame([("l/2_a/x", "a", "two", "same"), ("l/1_a/x", "a", "one", "same"), ("l/3_a/x", "a", None, "new"),
                                     ("l/n/y", None, "y", "hand"), ("l/n/z", None, "z", "hand")], "path string, file_id string, title string, text string")
    listing = spark.createDataFrame([("a", day(2, 9)), ("a", day(1, 9)), ("b", day(1, 1))], "id string, createdTime string").withColumn("createdTime", F.to_timestamp("createdTime"))
    landed = spark.createDataFrame([("l/n/y", day(1, 8)), ("l/n/z", day(2, 8))], "path string, modificationTime string").withColumn("modificationTime", F.to_timestamp("modificationTime"))
    got = {str(r.day): (r.entries, r.titles, r.text) for r in R.diary_by_day(entries, listing, landed).collect()}
    assert got == {"2025-01-01": (3, ["y", "one", None], "hand\n\nsame\n\nnew"), "2025-01-02": (1, ["z"], "hand")}


def test_diary_of_the_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    days = journal.diary_by_day(spark, root).collect()
    assert days and len({r.day for r in days}) == len(days) and all(r.entries == len(r.titles) for r in days)


def test_recorded_replies(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    done = {r.path: r for r in journal.transcribe_files(spark, root).collect()}
    routed = {r.path: r for r in journal.route_language(spark, root).collect()}
    assert done.keys() == routed.keys()
    for path, r in done.items():
        assert (r.response_json is None) != (r.error is None)
        if r.response_json:
            meta = json.loads(r.response_json)["_meta"]
            assert meta["source_file"] == path and meta["routed_language"] == routed[path].routed_language
    lines = [json.loads(r.line) for r in journal.write_transcripts(spark, root).collect()]
    assert len(lines) == journal.scan_manifest(spark, root).count()
