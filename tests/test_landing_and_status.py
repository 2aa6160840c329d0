"""Landing, label, status and result operators on small rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ferrywell.operators import files as FO
from ferrywell.operators import mailstore as S
from ferrywell.operators import reports as R
from ferrywell.plans import mail as mail_plan
from ferrywell.session import scratch_folder
from ferrywell.sources import sinks

NOON = dt.datetime(2025, 1, 1, 12)
PLAN = "kind string, seq long, file_id string, landing_path string, action string, size long, mimeType string"


def plan(spark):
    return spark.createDataFrame([
        ("audio", 1, "a", "l/1_a/a.mp3", "land", 3, "audio/mpeg"), ("audio", 2, "b", "l/2_b/b.mp3", "skip", 3, "audio/mpeg"),
        ("text", 1, "c", "l/1_c/c.txt", "land", 0, "text/plain"), ("text", 2, "d", "l/2_d/d.txt", "land", 5, "text/plain")], PLAN)


def test_landed_content_is_stored(spark):
    out = scratch_folder(spark, "test")
    content = spark.createDataFrame([("a", b"abc"), ("b", b"old"), ("c", b"")], "file_id string, content binary")
    for _ in range(2):  # a replay replaces the batch
        got = {r.file_id: (r.status, r.ok) for r in FO.land_files(plan(spark), content, out, 4).collect()}
        assert got == {"a": ("landed", True), "b": ("skipped", True), "c": ("empty", False), "d": ("not_fetched", False)}
        assert [(r.path, bytes(r.content), r.length, r.batch_id) for r in spark.read.parquet(out).collect()] == [("l/1_a/a.mp3", b"abc", 3, 4)]


def test_source_deletes_follow_the_flags(spark):
    def ids(**flags):
        return sorted(r.file_id for r in FO.plan_source_deletes(plan(spark), **flags).collect())
    assert (ids(), ids(delete_audio=True), ids(delete_text=True), ids(delete_other=True)) == ([], ["a"], ["d"], [])


def test_labels_resolve_by_exact_name(spark):
    known = spark.createDataFrame([("Label_7", "Old"), ("INBOX", "INBOX"), ("Label_x", "odd")], "label_id string, name string")
    asked = [("Old", "add"), ("old", "remove"), ("New", "add"), ("Another", "add"), ("INBOX", "remove")]
    got = {r.name: (r.label_id, r.created) for r in S.resolve_labels(spark, known, asked).collect()}
    assert got == {"Old": ("Label_7", False), "old": (None, False), "Another": ("Label_8", True), "New": ("Label_9", True), "INBOX": ("INBOX", False)}


def test_status_updates(spark):
    messages = spark.createDataFrame([("m1", True, NOON), ("m2", True, NOON)], "message_id string, saved_to_db boolean, updated_at timestamp")
    updates = spark.createDataFrame([(2, "m1", False), (3, "gone", True), (1, "m1", True)], "update_no long, message_id string, saved_to_db boolean")
    later = NOON + dt.timedelta(days=1)
    new, missing = S.update_status(messages, updates, F.lit(later))
    assert sorted(map(tuple, new.collect())) == [("m1", False, later), ("m2", True, NOON)]
    assert [r.message_id for r in missing.collect()] == ["gone"]


def test_attachment_types(spark):
    status = spark.createDataFrame([("a/b", "downloaded", 5, 4), ("a/b", "failed", 7, None), (None, "pending", None, None)],
                                   "mime_type string, status string, size_bytes long, decoded_bytes long")
    assert [tuple(r) for r in R.attachment_types(status).collect()] == [("a/b", 2, 1, 1, 12, 4), (None, 1, 0, 0, 0, 0)]


def test_results_never_overwrite_earlier_ones(spark):
    out = scratch_folder(spark, "test")
    results = spark.createDataFrame([("a.mp3", '{"text": "é"}', None), ("b.mp3", None, "not_found")], "file string, response_json string, error string")
    first, second = (sinks.write_transcripts(results, out, "0", "stamp") for _ in range(2))
    assert (first, second) == (f"{out}/batch=0", f"{out}/batch=0-stamp")
    for folder in (first, second):
        assert sorted((json.loads(r.value) for r in spark.read.text(folder).collect()), key=len) == [
            {"text": "é"}, {"error": "not_found", "file": "b.mp3", "success": False}]


def test_rejects_are_counted_by_reason(spark):
    root = scratch_folder(spark, "test")
    lines = ["", "{", "[1]", "{}", "{}", '{"id": "m", "threadId": "t", "payload": {}}']
    spark.createDataFrame([("p", i, NOON, x) for i, x in enumerate(lines)], "path string, line_no long, exported_at timestamp, value string").write.parquet(f"{root}/mail_lines.parquet")
    spark.createDataFrame([("r1", NOON, "{"), ("r2", NOON, '{"text": "t"}')], "path string, modificationTime timestamp, value string").write.parquet(f"{root}/transcripts.parquet")
    got = {(r.source, r.reason): r.rejects for r in mail_plan.reject_counts(spark, root).collect() if r.source != "message"}
    assert got == {("mail_line", "blank"): 1, ("mail_line", "malformed"): 1, ("mail_line", "not_object"): 1, ("mail_line", "no_id"): 2, ("transcript", "malformed"): 1}


def test_stored_attachments_have_their_unique_names(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored = sorted((str(r.ingest_date), r.file_name) for r in mail_plan.write_attachments(spark, folder).collect())
    assert stored and len(set(stored)) == len(stored)
    assert stored == sorted((str(r.folder), r.file_name) for r in mail_plan.unique_filenames(spark, folder).collect())
