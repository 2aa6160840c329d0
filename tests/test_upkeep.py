"""Deletes along foreign keys, the key audit, label updates and attachment names that
outlast a batch, over the odd test tables and small made-up ones."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from ferrywell.operators import keys as K
from ferrywell.operators.store import BatchStore
from ferrywell.plans import mail, upkeep
from ferrywell.session import scratch_folder
from ferrywell.sources.mail import scan_mail
from ferrywell.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def stored(spark, root):
    return upkeep._mail_tables(spark, root)


def test_deletes_follow_every_key(spark):
    tables = {
        "usage": spark.createDataFrame([("r1", 1), ("r2", 2), (None, 3)], "run_id string, n int"),
        "runs": spark.createDataFrame([("r1", "e1", "s1"), ("r2", "e2", "s1"), ("r3", "e2", None), ("r4", None, "s2")], "run_id string, entry_id string, source_file string"),
        "entries": spark.createDataFrame([("e1",), ("e2",)], "entry_id string"),
        "source_files": spark.createDataFrame([("s1",), ("s2",)], "path string")}
    gone = K.delete_rows(tables, K.JOURNAL_KEYS, {"entries": ("entry_id", spark.createDataFrame([("e1",), ("none",), (None,)], "entry_id string")),
                                                  "source_files": ("path", spark.createDataFrame([("s1",)], "path string"))})
    rows = lambda d: {n: sorted(map(tuple, t.collect()), key=str) for n, t in d.items()}
    assert rows(gone.remaining) == {"entries": [("e2",)], "source_files": [("s2",)], "runs": [("r2", "e2", None), ("r3", "e2", None), ("r4", None, "s2")],
                                    "usage": [("r2", 2), (None, 3)]}
    assert rows(gone.deleted)["runs"] == [("r1", "e1", "s1")] and rows(gone.unlinked)["runs"] == [("r2", "e2", "s1")]
    again = K.delete_rows(gone.remaining, K.JOURNAL_KEYS, {"source_files": ("path", spark.createDataFrame([("s1",)], "path string"))})
    assert rows(again.remaining) == rows(gone.remaining)


def test_clean_tables(spark, root, stored):
    got = {(r.table_name, r.row_key, r.action) for r in upkeep.clean_tables(spark, root).collect()}
    ids = {r.id: r.message_id for r in stored.messages.collect()}
    want = {("mail_labels", r.label_id, "deleted") for r in stored.mail_labels.collect() if r.label_id == "Label_5"}
    want |= {("message_labels", f"{ids[r.message_key]} Label_5", "deleted") for r in stored.message_labels.collect() if r.label_id == "Label_5"}
    heard = upkeep.J.parse_transcripts(upkeep.J.scan_transcripts(read_table(spark, root, "transcripts"))).where("reason is null").collect()
    landed = {r.path for r in read_table(spark, root, "landed_files").collect()}
    files, newest = {r.path for r in read_table(spark, root, "known_sources").collect()}, {}
    for r in heard:
        if r.source_file:
            files.add(r.source_file)
            newest[r.source_file] = max(newest.get(r.source_file, (r.modificationTime, r.path)), (r.modificationTime, r.path))
    want |= {("source_files", p, "deleted") for p in files - landed}
    for r in heard:
        if r.source_file and newest[r.source_file][1] != r.path:
            want |= {(t, r.path, "deleted") for t in ("entries", "runs", "usage")}
        elif r.source_file and r.source_file not in landed:
            want.add(("runs", r.path, "unlinked"))
    assert got == want


def test_audit_keys(spark, root, stored):
    got = defaultdict(dict)
    for r in upkeep.audit_keys(spark, root).collect():
        got[r.rule][r.value] = r.row_count
    rows = lambda name: {tuple(map(str, r)): r for r in read_table(spark, root, name).collect()}.values()
    count = lambda values: Counter(v for v in values if v is not None)
    known, labels, updates, fetched = (rows(t) for t in ("known_sources", "label_names", "status_updates", "attachment_data"))
    lines = scan_mail(read_table(spark, root, "mail_lines")).where("reason is null").collect()
    messages, paths = {r.message_id for r in stored.messages.collect()}, {r.path for r in rows("landed_files")}
    named = {r.label_id for r in labels} | set(upkeep.M.SYSTEM_LABELS)
    listed = {r.id for r in rows("drive_listing")}
    ids = {p: p.split("/")[1].split("_", 1)[1] for p in paths if p.count("/") == 2 and p.split("/")[1].split("_")[0].isdigit() and "_" in p.split("/")[1]}
    want = {
        "message_repeated": {v: n for v, n in count(r.message_id for r in lines).items() if n > 1},
        "source_path_repeated": {v: n for v, n in count(r.path for r in known).items() if n > 1},
        "label_name_repeated": {v: n for v, n in count(r.name for r in labels).items() if n > 1},
        "label_unknown": {v: n for v, n in count(r.label_id for r in stored.message_labels.collect()).items() if v not in named},
        "update_unknown": {v: n for v, n in count(r.message_id for r in updates).items() if v not in messages},
        "attachment_unknown": {v: n for v, n in count(r.message_id for r in fetched).items() if v not in messages},
        "known_source_missing": {v: n for v, n in count(r.path for r in known).items() if v not in paths},
        "drive_file_unlisted": {v: n for v, n in count(ids.values()).items() if v not in listed}}
    assert {k: got[k] for k in want} == want


def links(store):
    latest = max(store.batches("synced_links"))
    return Counter((r.message_id, r.label_id) for r in store.batch("synced_links", "message_id string, label_id string", latest).collect())


def test_labels_follow_the_latest_export(spark, root, stored):
    # A made-up last export takes all labels from one message.
    bare = stored.messages.select("message_id", F.col("id").alias("message_key")).join(stored.message_labels, "message_key").sort("message_id").first()["message_id"]
    last = spark.createDataFrame([("z", 1, dt.datetime(2026, 1, 1), '{"id": "' + bare + '"}')], "path string, line_no long, exported_at timestamp, value string")
    lines = read_table(spark, root, "mail_lines").select(*last.columns).union(last)
    whole, parts = (BatchStore(spark, scratch_folder(spark, "test")) for _ in range(2))
    changes = upkeep.sync_labels_batch(whole, lines, stored, 0).collect()
    half = F.pmod(F.xxhash64("path", "line_no"), F.lit(2)) == 0
    late_first = F.col("exported_at") > F.lit(dt.datetime(2025, 2, 15))
    for i, part in enumerate([late_first & half, ~late_first, late_first]):
        upkeep.sync_labels_batch(parts, lines.where(part), stored, i)
    assert links(whole) == links(parts) and all(m != bare for m, _ in links(whole))
    exported = Counter(r.message_id for r in scan_mail(lines).where("reason is null").collect())
    assert all(r.change == "kept" for r in changes if exported[r.message_id] == 1) and {r.change for r in changes} == {"kept", "added", "removed"}
    before = links(whole)
    assert {r.change for r in upkeep.sync_labels_batch(whole, lines, stored, 1).collect()} == {"kept"} and links(whole) == before
