"""The mail flattening and sender filter against the plain-Python model, on
every message of the odd table folder."""

import os
import re

import duckdb

from ferrywell.operators import mail as M
from ferrywell.sources.tables import read_table
from tests import models

COLUMNS = ["thread_id", "sender", "recipient", "subject", "date_raw", "snippet", "body_text", "body_html",
           "attachment_count", "size_estimate", "label_ids"]


def model_flat(folder):
    rows = duckdb.sql(f"select path, line_no, exported_at, value from '{folder}/mail_lines.parquet'").fetchall()
    return models.flatten([(p, n, models.timestamp_utc(e), v) for p, n, e, v in rows])


def test_flatten_matches_model(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    want = model_flat(folder)
    got = {r["message_id"]: r for r in M.flat_messages(read_table(spark, folder, "mail_lines")).collect()}
    assert set(got) == set(want)
    for mid, w in want.items():
        g = got[mid]
        for c in COLUMNS:
            assert g[c] == w[c], (mid, c)
        when = g["internal_date"]
        assert (None if when is None else when.replace(tzinfo=None)) == w["internal_date"], mid
        atts = [(a.position, a.attachment_id, a.filename, a.mime_type, a.size_bytes) for a in g["attachments"]]
        assert atts == w["attachments"], mid
        assert {h.name: h.value for h in g["headers"]} == w["headers"], mid


def model_address(sender):
    m = re.match(r"(?s)^.*<([^<>]*)>", sender) if sender is not None else None
    return None if sender is None else (m.group(1) if m else sender).strip().lower()


def test_allowed_senders_matches_model(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    patterns = ["*@example.com", "alerts@*"]
    regex = re.compile("|".join(".*".join(re.escape(x) for x in p.split("*")) for p in patterns), re.S)
    want = {mid: model_address(m["sender"]) for mid, m in model_flat(folder).items()
            if model_address(m["sender"]) is not None and regex.fullmatch(model_address(m["sender"]))}
    got = {r.message_id: r.address for r in
           M.allowed_senders(M.flat_messages(read_table(spark, folder, "mail_lines")), patterns).collect()}
    assert got == want


def model_attachments(folder):
    """(message_id, position) -> (attachment_id, status, decoded, fetched_at, filename, accepted)."""
    flat = model_flat(folder)
    fetched = {}
    for mid, aid, data, ts in duckdb.sql(
            f"select message_id, attachment_id, data, fetched_at from '{folder}/attachment_data.parquet'").fetchall():
        key, cand = (mid, aid), (models.timestamp_utc(ts), data)
        if key not in fetched or cand < fetched[key]:
            fetched[key] = cand
    out = {}
    for mid, m in flat.items():
        accepted = not models.check(m)
        for pos, aid, fn, _mime, _size in m["attachments"]:
            ts, data = fetched.get((mid, aid), (None, None))
            raw = models.b64url(data) if data is not None else None
            ok = raw is not None and len(raw) <= 10 * 1024 * 1024
            out[(mid, pos)] = (aid, "downloaded" if ok else "failed", len(raw) if ok else None, ts, fn, accepted)
    return out


def test_attachment_status_matches_model(spark, data_dir):
    from ferrywell.plans import mail as mail_plan
    folder = os.path.join(data_dir, "odd")
    want = {k: (v[0], v[1], v[2]) for k, v in model_attachments(folder).items()}
    got = {(r.message_id, r.position): (r.attachment_id, r.status, r.decoded_bytes)
           for r in mail_plan.attachment_status(spark, folder).collect()}
    assert got == want


def test_unique_filenames_match_model(spark, data_dir):
    from ferrywell.plans import mail as mail_plan
    from tests.test_operators import greedy_names
    folder = os.path.join(data_dir, "odd")
    rows = [(v[3], mid, pos, models.sanitize(v[4], "mail"))
            for (mid, pos), v in model_attachments(folder).items() if v[1] == "downloaded" and v[5]]
    want = {}
    for day in {r[0].date() for r in rows}:
        ordered = sorted(r for r in rows if r[0].date() == day)
        for r, name in zip(ordered, greedy_names([r[3] for r in ordered])):
            want[(r[1], r[2])] = (day, name)
    got = {(r.message_id, r.position): (r.folder, r.file_name)
           for r in mail_plan.unique_filenames(spark, folder).collect()}
    assert got == want
