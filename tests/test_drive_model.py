"""Drive-side names, landing paths and landing decisions against plain
Python over the listing, on the odd and sf0.01 table folders."""

import os

import duckdb
import pytest

from ferrywell.plans import files as files_plan
from tests import models

NATIVE = "application/vnd.google-apps."


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_drive_to_landing_matches_model(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    seq = {(r.kind, r.list_pos): r.seq for r in files_plan.sequence_files(spark, sf).collect()}
    listed = {r.list_pos: r for r in files_plan.scan_listing(spark, sf).collect()}
    landed = {p for (p,) in duckdb.sql(f"select path from '{sf}/landed_files.parquet'").fetchall()}
    want = set()
    for (kind, pos), n in seq.items():
        row = listed[pos]
        safe = models.sanitize(row.name, "drive")
        if (row.mimeType or "").startswith(NATIVE) and not safe.endswith(".txt"):
            safe += ".txt"
        path = f"landing/{n:03d}_{row.id}/{safe}"
        want.add((kind, n, row.id, row.name, path, "skip" if path in landed else "land"))
    got = {tuple(r) for r in files_plan.drive_to_landing(spark, sf).collect()}
    assert got == want
    summary = {r.kind: (r.successful, r.total) for r in files_plan.transfer_summary(spark, sf).collect()}
    for kind in ("audio", "text"):
        rows = [w for w in want if w[0] == kind]
        assert summary[kind] == (sum(1 for w in rows if w[5] == "skip"), len(rows))


@pytest.mark.parametrize("folder", ["odd"])
def test_sanitize_names_match_model(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    got = {(r.profile, r.original): r.safe for r in files_plan.sanitize_names(spark, sf).collect()}
    for (profile, original), safe in got.items():
        assert safe == models.sanitize(original, profile), (profile, original)
    names = {r.name for r in files_plan.scan_listing(spark, sf).collect()}
    assert {o for p, o in got if p == "drive"} == names
