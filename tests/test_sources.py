"""Readers of raw files: exact round trips through files the test writes."""

import json
import os
import tempfile

from ferrywell.sources.files import read_drive_listing, read_landed_files, read_manifests
from ferrywell.sources.mail import read_mail_export
from ferrywell.sources.tables import read_whole_files


def write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_line_readers_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # made-up export lines: CRLF ends, a blank line, a final line break
    write(folder, "a/export.jsonl", b'{"id": "1"}\r\n\n{"id": "2"}\n')
    write(folder, "b/manifest.txt", b"  landing/x/a.mp3 \n# note\nlanding/x/b.wav")
    lines = {(os.path.basename(r.path), r.line_no): r.value for r in read_mail_export(spark, folder).collect()}
    assert lines == {("export.jsonl", 1): '{"id": "1"}', ("export.jsonl", 2): "", ("export.jsonl", 3): '{"id": "2"}',
                     ("manifest.txt", 1): "  landing/x/a.mp3 ", ("manifest.txt", 2): "# note",
                     ("manifest.txt", 3): "landing/x/b.wav"}
    manifests = read_manifests(spark, os.path.join(folder, "b"))
    assert [r.line_no for r in manifests.orderBy("line_no").collect()] == [1, 2, 3]


def test_whole_files_and_listing_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    body = '{\n  "text": "héllo",\n  "_meta": {"source_file": null}\n}\n'
    write(folder, "t/r.json", body.encode("utf-8"))
    got = read_whole_files(spark, os.path.join(folder, "t")).collect()
    assert [r.value for r in got] == [body]
    resource = {"id": "f1", "name": "a.mp3", "mimeType": "audio/mpeg", "size": "12",
                "createdTime": "2025-01-01T10:00:00Z", "modifiedTime": "2025-01-02T10:00:00Z",
                "parents": ["p1", "p2"], "trashed": False}
    write(folder, "l/listing.json", (json.dumps(resource) + "\n" + json.dumps({"id": "f2"}) + "\n").encode())
    rows = {r.id: r for r in read_drive_listing(spark, os.path.join(folder, "l")).collect()}
    assert rows["f1"].parents == ["p1", "p2"] and rows["f1"].size == "12" and rows["f1"].trashed is False
    assert rows["f2"].name is None and rows["f2"].parents is None


def test_landed_files_reader(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "007_id/a.txt", b"hello")
    write(folder, "inbox/deep/b.pdf", b"%PDF-1.4")
    got = {os.path.relpath(r.path.removeprefix("file:"), folder): (r.length, bytes(r.content))
           for r in read_landed_files(spark, folder).collect()}
    assert got == {"007_id/a.txt": (5, b"hello"), "inbox/deep/b.pdf": (8, b"%PDF-1.4")}
