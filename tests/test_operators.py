"""Operators on small hand-made tables: unique names, numbering, transcript
parsing, language detection, batch inference and the mail store laws."""

import json

import pyarrow as pa
from hypothesis import settings
from pyspark.sql import Window
from pyspark.sql import functions as F
from ferrywell.operators import inference as I
from ferrywell.operators import journal as J
from ferrywell.operators import mail as M
from ferrywell.operators import mailstore as S
from ferrywell.operators.numbering import number_rows


def greedy_names(names):
    taken, out = set(), []
    for n in names:
        if n in taken:
            dot = n.rfind(".")
            stem, ext = (n[:dot], n[dot:]) if dot > 0 else (n, "")
            k = 1
            while f"{stem}_{k}{ext}" in taken:
                k += 1
            n = f"{stem}_{k}{ext}"
        taken.add(n)
        out.append(n)
    return out


def names_df(spark, folders_and_names):
    rows = [(i, f, n) for i, (f, n) in enumerate(folders_and_names)]
    return spark.createDataFrame(rows, "arrival long, folder string, safe string")


def test_number_rows_is_gap_free_and_ordered(spark):
    # a skewed grouping: one group holds most rows
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("v"), F.when(F.col("id") % 10 < 8, "hot")
                                     .otherwise(F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))).alias("g"),
                                     "id")
    got = number_rows(df, [F.col("v"), F.col("id")], "n", within=["g"])
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


RESPONSES = {
    # made-up responses for the test, covering absent, null and odd fields
    "ok": json.dumps({"text": " hello world ", "logprobs": [],
                      "usage": {"type": "tokens", "input_tokens": 10, "output_tokens": 2, "total_tokens": 12,
                                "input_token_details": {"audio_tokens": 10, "text_tokens": 0}},
                      "_meta": {"model": "m", "detect_model": "d", "source_file": "x/a.b.mp3",
                                "forced_language": False, "language_routing_enabled": True,
                                "routed_language": "en", "probe_seconds": 25, "ffmpeg_used": False}}),
    "nulls": json.dumps({"text": "t", "logprobs": None, "usage": None, "_meta": {"forced_language": None}}),
    "absent": json.dumps({"text": "t"}),
    "blank": json.dumps({"text": "  \n "}),
    "notext": json.dumps({"txt": "t"}),
    "number": json.dumps({"text": 5}),
    "array": "[1, 2]",
    "null": "null",
    "string": '"abc"',
    "truncated": '{"text": "a"',
    "trailing": '{"text": "a"} x',
}


def parsed(spark):
    df = spark.createDataFrame(list(RESPONSES.items()), "path string, response string")
    return {r.path: r for r in J.parse_transcripts(df).collect()}


def test_parse_transcripts_reasons_and_defaults(spark):
    p = parsed(spark)
    reasons = {k: v.reason for k, v in p.items()}
    assert reasons == {"ok": None, "nulls": None, "absent": None, "blank": "no_text", "notext": "no_text",
                       "number": "no_text", "array": "not_object", "null": "not_object", "string": "not_object",
                       "truncated": "malformed", "trailing": "malformed"}
    ok = p["ok"]
    assert (ok.text, ok.model, ok.routed_language, ok.probe_seconds, ok.input_tokens, ok.total_tokens,
            ok.audio_tokens, ok.text_tokens, ok.language_routing_enabled, ok.logprobs_present) == (
        "hello world", "m", "en", 25.0, 10, 12, 10, 0, True, True)
    assert p["nulls"].forced_language is None and p["nulls"].ffmpeg_used is False
    assert p["nulls"].logprobs_present is False and p["nulls"].input_tokens is None
    assert p["absent"].forced_language is False and p["absent"].logprobs_present is False
    assert p["array"].text is None


LEXICON = [("pt", 1, ["não", "obrigado"]), ("es", 2, ["gracias", "hola"]), ("en", 3, ["hi", "the"])]


def lexicon_of(spark, languages=LEXICON):
    return I.load_lexicon(spark.createDataFrame([(lang, p, k) for lang, p, ks in languages for k in ks], "lang string, priority int, keyword string"))


def brute_language(text):
    low = text.lower()
    best = (0, None)
    for lang, pri, kws in LEXICON:
        score = sum(1 for k in set(kws) if k in low)
        if score > best[0]:
            best = (score, lang)
    return best[1], best[0]


def test_detect_language_matches_brute_force(spark):
    # made-up texts; keywords also match inside words ("hi" in "this")
    texts = ["Hola, gracias!", "This is the end", "não, obrigado; hola gracias", "nothing", "", None,
             "GRACIAS the"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: (r.language, r.score) for r in I.detect_language(df, lexicon_of(spark)).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (brute_language(t or ""))
    assert {(r.language, r.score) for r in I.detect_language(df, lexicon_of(spark, [])).collect()} == {(None, 0)}


def fake_factory():
    def call(batch: pa.RecordBatch, settings: dict):
        out = []
        for path in batch.column("path").to_pylist():
            if "bad" in path:
                out.append(RuntimeError("cannot decode audio"))
            else:
                words = "hola gracias the" if "es" in path else "the end"
                out.append({"text": words if settings["seconds"] is None else words.split()[0],
                            "usage": {"total_tokens": 3}})
        return out
    return call


def test_transcribe_files_routes_and_keeps_failures(spark):
    audio = spark.createDataFrame([("a/es.mp3", b"x"), ("a/en.wav", b"y"), ("a/bad.m4a", b"")],
                                  "path string, content binary")
    opts = I.TranscribeOptions(language_routing=True)
    got = {r.path: r for r in I.transcribe_files(audio, fake_factory, lexicon_of(spark), opts).collect()}
    assert got["a/es.mp3"].routed_language == "es"
    assert got["a/en.wav"].routed_language == "en"
    assert got["a/bad.m4a"].response_json is None and "cannot decode" in got["a/bad.m4a"].error
    body = json.loads(got["a/es.mp3"].response_json)
    assert body["text"] == "hola gracias the"
    assert body["_meta"]["source_file"] == "a/es.mp3" and body["_meta"]["probe_seconds"] == 25.0
    forced = I.TranscribeOptions(language="de")
    got = {r.path: r.routed_language for r in I.transcribe_files(audio, fake_factory, lexicon_of(spark), forced).collect()}
    assert got == {"a/es.mp3": "de", "a/en.wav": "de", "a/bad.m4a": "de"}


def mail_line(mid, thread, subject, internal, labels=("INBOX",), exported="2025-01-01 00:00:00", line=1):
    # a made-up message resource with one plain-text part and one attachment
    msg = {"id": mid, "threadId": thread, "labelIds": list(labels), "internalDate": str(internal),
           "payload": {"mimeType": "multipart/mixed",
                       "headers": [{"name": "From", "value": "a@x"}, {"name": "Subject", "value": subject}],
                       "parts": [{"mimeType": "text/plain", "body": {"data": "aGk"}},
                                 {"mimeType": "application/pdf", "filename": "f.pdf",
                                  "body": {"attachmentId": f"att-{mid}", "size": 3}}]}}
    return ("p", line, exported, json.dumps(msg))


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, exported_at string, value string").withColumn(
        "exported_at", F.to_timestamp("exported_at"))


def ingest(spark, stored, rows):
    return S.ingest_messages(stored, M.flat_messages(lines_df(spark, rows)))


def test_ingest_twice_equals_once_and_batches_merge(spark):
    rows = [mail_line("m1", "t1", "first", 1000, exported="2025-01-01 00:00:00", line=1),
            mail_line("m2", "t1", "second", 3000, exported="2025-01-02 00:00:00", line=2),
            mail_line("m3", "t2", "other", 2000, exported="2025-01-03 00:00:00", line=3)]
    once = ingest(spark, S.empty_tables(spark), rows)
    again = ingest(spark, once.tables, rows)
    assert again.new.messages.count() == 0
    assert sorted(again.tables.messages.select("message_id").collect()) == sorted(
        once.tables.messages.select("message_id").collect())

    cols = ["thread_id", "subject", "message_count", "last_message_date", "created_at", "updated_at"]
    split = ingest(spark, S.empty_tables(spark), rows[:1])
    split = ingest(spark, split.tables, rows[1:])
    assert sorted(split.tables.threads.select(*cols).collect()) == sorted(once.tables.threads.select(*cols).collect())
    t1 = [r for r in once.tables.threads.collect() if r.thread_id == "t1"][0]
    assert (t1.subject, t1.message_count) == ("first", 2)


def test_header_map_last_duplicate_wins(spark):
    # made-up headers: repeated names in other case, a missing name, a missing and a null value
    msg = {"id": "h1", "threadId": "t", "payload": {"mimeType": "text/plain", "headers": [
        {"name": "To", "value": "a"}, {"name": "Subject", "value": "s1"}, {"value": "no name"},
        {"name": "TO", "value": "b"}, {"name": "X-Empty"}, {"name": "X-Null", "value": None},
        {"name": "subject", "value": "s2"}]}}
    df = lines_df(spark, [("p", 1, "2025-01-01 00:00:00", json.dumps(msg))])
    got = [(r.name, r.value) for r in M.header_map(M.flat_messages(df)).collect()]
    assert got == [("", "no name"), ("to", "b"), ("x-empty", ""), ("x-null", None), ("subject", "s2")]
