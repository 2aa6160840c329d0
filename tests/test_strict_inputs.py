"""Inputs at the edge of what the formats allow. All messages and files are made up."""

import io
import json
import zipfile
import zlib

from pyspark.sql import functions as F

from ferrywell.functions.text import base64url_decode
from ferrywell.functions.times import epoch_to_timestamp
from ferrywell.operators.extract import docx_paragraphs, pdf_pages
from ferrywell.operators import journal as J
from ferrywell.operators.mail import check_constraints, flat_messages
from ferrywell.session import deal_evenly
from ferrywell.sources.mail import scan_mail



def lines(spark, values):
    rows = [("f", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, line_no long, value string").select(
        "path", "line_no", F.timestamp_seconds(F.lit(0)).alias("exported_at"), "value")


def test_a_line_holds_exactly_one_document(spark):
    values = ['{"id":"a"}', ' {"id":"a"} ', '{"id":"a"}{"id":"b"}', '{"id":"a"}}', "5 x", '{"id":"a"},"~end~"', "1,2", "[1]", "null", "", '{"id":""}']
    got = [r.reason for r in scan_mail(lines(spark, values)).orderBy("line_no").collect()]
    assert got == [None, None, "malformed", "malformed", "malformed", "malformed", "malformed", "not_object", "not_object", "blank", "no_id"]


def test_flattening_parses_each_line_once(spark):
    flat = flat_messages(lines(spark, ['{"id":"a"}', "x", "", '{"id":""}', '{"id":"a"}']))
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [(r.message_id, r.line_no) for r in flat.collect()] == [("a", 0)]


def test_rows_in_one_of_many_partitions_are_dealt_evenly(spark):
    crowded = spark.range(0, 16_000, 1, 16).where("id < 1000")
    assert max(map(len, deal_evenly(crowded).rdd.glom().collect())) < 200


def test_parts_at_any_depth(spark):
    part = {"mimeType": "text/plain", "body": {"data": "aGk"}}
    for i in range(40):
        file = {"mimeType": "image/png", "filename": f"{i}.png", "body": {"attachmentId": f"a{i}", "size": 1}}
        part = {"mimeType": "multipart/mixed", "parts": [file, part]}
    message = json.dumps({"id": "m", "threadId": "t", "payload": part})
    row = check_constraints(flat_messages(lines(spark, [message]))).first()
    assert row.body_text == "hi" and row.accepted
    assert [a.filename for a in row.attachments] == [f"{i}.png" for i in reversed(range(40))]


def test_a_line_break_at_the_end_is_no_digit(spark):
    df = spark.createDataFrame([("QUI", "1759605044"), ("QUI\n", "1759605044\n"), ("QU\r\n", "x")], "b string, t string")
    got = df.select(base64url_decode(F.col("b")).alias("b"), epoch_to_timestamp(F.col("t")).isNotNull().alias("t")).collect()
    assert [(r.b and bytes(r.b), r.t) for r in got] == [(b"AB", True), (None, False), (None, False)]


def test_damaged_word_file():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("word/document.xml", "<a>" + "text " * 500 + "</a>")
    data = bytearray(out.getvalue())
    data[60:70] = b"\xff" * 10
    assert docx_paragraphs(bytes(data)) is None


def test_deflated_pdf_text():
    page = zlib.compress(b"BT (Hello) Tj (\\041) Tj ET")
    assert pdf_pages(b"%PDF-1.4\n<</Filter /FlateDecode>>\nstream\n" + page + b"\nendstream\nstream\n\x78broken\nendstream") == ["Hello!"]


def test_long_texts_and_repeated_keys_are_valid_json(spark):
    """Made-up lines: one text of 24 MB, and a key that occurs twice."""
    long = "x" * 24_000_000
    values = ['{"id":"a","snippet":"' + long + '"}', '{"id":"b","k":1,"k":2}', "{'id':'c'}", '{"id":"d","k":NaN}']
    lines = spark.createDataFrame([("f", i, None, v) for i, v in enumerate(values)], "path string, line_no long, exported_at timestamp, value string")
    assert [(r.message_id, r.reason) for r in scan_mail(lines).orderBy("line_no").collect()] == [
        ("a", None), ("b", None), (None, "malformed"), (None, "malformed")]
    responses = ['{"text":"' + long + '"}', '{"text":"first","text":"second"}']
    parsed = J.parse_transcripts(spark.createDataFrame([(str(i), v) for i, v in enumerate(responses)], "path string, response string"))
    assert [(r.reason, len(r.text), r.text[:6]) for r in parsed.orderBy("path").collect()] == [(None, 24_000_000, "xxxxxx"), (None, 6, "second")]
