"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferrywell.functions.names import landing_path, sanitize_name, suffix, title
from ferrywell.functions.text import base64url_decode, py_strip
from ferrywell.functions.times import epoch_to_timestamp, header_date_to_timestamp
from tests import models


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_sanitize_examples(spark):
    df = one_col(spark, [" ..q3 plan:v2?.pdf. ", "a<b>c|d*e", "...", "", None, "x\u0000y.txt"])
    rows = df.select(sanitize_name(F.col("x"), "drive").alias("d"), sanitize_name(F.col("x"), "mail").alias("m"))
    got = [(r.d, r.m) for r in rows.collect()]
    assert got == [
        ("q3 plan_v2_.pdf", "q3 plan_v2_.pdf"),
        ("a_b_c_d_e", "a_b_c_d_e"),
        ("unnamed_file", "unnamed_attachment"),
        ("unnamed_file", "unnamed_attachment"),
        (None, "unnamed_attachment"),
        ("x\u0000y.txt", "x_y.txt"),
    ]


def test_sanitize_truncates_keeping_extension(spark):
    long_name = "n" * 300 + ".pdf"
    r = one_col(spark, [long_name]).select(sanitize_name(F.col("x"), "drive").alias("d"),
                                           sanitize_name(F.col("x"), "mail").alias("m")).first()
    assert r.d == "n" * 251 + ".pdf" and len(r.d) == 255
    assert r.m == "n" * 196 + ".pdf" and len(r.m) == 200


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=' .:<>a?b*é/\\|"', max_size=12), min_size=1, max_size=8))
def test_sanitize_matches_model(spark, names):
    got = [r.d for r in one_col(spark, names).select(sanitize_name(F.col("x"), "drive").alias("d")).collect()]
    assert got == [models.sanitize(n, "drive") for n in names]


def test_suffix_and_title(spark):
    df = one_col(spark, ["a/b/a.b.MP3", "a/.mp3", "a/noext", "a/x.", "z.TXT"])
    got = [(r.s, r.t) for r in df.select(suffix(F.substring_index("x", "/", -1)).alias("s"),
                                         title(F.col("x")).alias("t")).collect()]
    assert got == [(".mp3", "a.b"), (None, ".mp3"), (None, "noext"), (".", "x"), (".txt", "z")]


def test_epoch_examples(spark):
    raw = ["1759605044999", "1759605044", "10000000000", "10000000001", "", "1.7e12", "17x", None,
           "-5", "+7", "999999999999999999"]
    got = [r.t for r in one_col(spark, raw).select(epoch_to_timestamp(F.col("x")).alias("t")).collect()]
    got = [None if t is None else t.replace(tzinfo=None) for t in got]
    want = [models.epoch(x) for x in raw]
    assert got == want
    assert got[0] == got[1] == dt.datetime(2025, 10, 4, 19, 10, 44)
    assert got[2].year == 2286 and got[3].year == 1970


def test_header_dates(spark):
    raw = ["Mon, 3 Feb 2025 10:11:12 +0100", "3 feb 2025 10:11 GMT", "Tue, 4 Mar 2025 23:59:59 -0800 (PST)",
           "32 Jan 2025 10:00:00 +0000", "2025-01-03", "", "Unknown Date", None, "1 Foo 2025 10:00 +0000",
           "30 Feb 2025 10:00:00 UTC"]
    got = [r.t for r in one_col(spark, raw).select(header_date_to_timestamp(F.col("x")).alias("t")).collect()]
    got = [None if t is None else t.replace(tzinfo=None) for t in got]
    assert got == [models.header_date(x) for x in raw]
    assert got[0] == dt.datetime(2025, 2, 3, 9, 11, 12)
    assert got[2] == dt.datetime(2025, 3, 5, 7, 59, 59)


def test_base64url(spark):
    # "hi?" in base64url, padded and not; invalid characters; impossible length
    raw = ["aGk_", "aGk", "aGk=", "aGk==", "a", "aG k", "aGk+", "", None]
    got = [r.b for r in one_col(spark, raw).select(base64url_decode(F.col("x")).alias("b")).collect()]
    assert [None if b is None else bytes(b) for b in got] == [models.b64url(x) for x in raw]


def test_strip_matches_python(spark):
    raw = ["　 a b \t\n", "\x1c\x1fx\x85", "​z​", "", "  "]
    got = [r.s for r in one_col(spark, raw).select(py_strip(F.col("x")).alias("s")).collect()]
    assert got == [x.strip() for x in raw]


@pytest.mark.parametrize("seq,name,mime,want", [
    (7, "a.mp3", "audio/mpeg", "007_id/a.mp3"),
    (1000, "a.mp3", "audio/mpeg", "1000_id/a.mp3"),
    (3, "Notes.TXT", "application/vnd.google-apps.document", "003_id/Notes.TXT.txt"),
    (3, "Notes.txt", "application/vnd.google-apps.document", "003_id/Notes.txt"),
])
def test_landing_path(spark, seq, name, mime, want):
    df = spark.createDataFrame([(seq, "id", name, mime)], "seq long, id string, name string, mime string")
    got = df.select(landing_path(F.col("seq"), F.col("id"), F.col("name"), F.col("mime")).alias("p")).first().p
    assert got == want


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_utc_day_ignores_session_zone(spark, zone):
    from ferrywell.functions.times import utc_date, utc_midnight
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_col(spark, ["2025-03-31T23:30:00Z", "2025-03-31T00:30:00Z"]).select(F.to_timestamp("x").alias("t"))
        got = df.select(utc_date(F.col("t")).alias("d"),
                        F.unix_timestamp(utc_midnight(utc_date(F.col("t")))).alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.d, r.u) for r in got] == [(dt.date(2025, 3, 31), 1743379200)] * 2
