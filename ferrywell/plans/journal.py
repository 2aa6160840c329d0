"""Journal queries over a folder of input tables (``transcripts``,
``landed_files``, ``known_sources``, ``manifests``, ``lexicon``,
``model_prices``, ``run_log``). Each takes ``(spark, root)``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.functions.times import utc_date
from ferrywell.operators import extract as X
from ferrywell.operators import files as FO
from ferrywell.operators import inference as I
from ferrywell.operators import journal as J
from ferrywell.operators import reports as R
from ferrywell.operators.store import BatchStore
from ferrywell.session import reliable_checkpoint, scratch_folder
from ferrywell.sources import files as FS
from ferrywell.sources import sinks
from ferrywell.sources.tables import read_table

AS_OF = "2025-04-01T00:00:00Z"
ENTRY_COLUMNS = ["path", "kind", "title", "text", "model"]
ENTRIES = "entry_id string, path string, title string, text string, mood string, tags array<string>"
RUNS = ("entry_id string, run_id string, path string, source_file string, model string, routed_language string, "
        "logprobs_present boolean, response_json string")
USAGE = "run_id string, input_tokens int, output_tokens int, total_tokens int"
SOURCES = "path string, source_id bigint, created_at timestamp"
ERRORS = "path string, error string"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return J.scan_transcripts(_t(spark, root, "transcripts"))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return J.parse_transcripts(_scanned(spark, root))


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root).where(F.col("reason").isNull())


def scan_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return _scanned(spark, root)


def parse_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root).select("path", "reason", *J.PARSED_FIELDS)


def _unprocessed(spark: SparkSession, root: str) -> DataFrame:
    return FO.unprocessed_files(FS.scan_files(_t(spark, root, "landed_files")), _t(spark, root, "known_sources"))


def upsert_source_files(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    batch = _accepted(spark, root).select(F.col("source_file").alias("path")).unionByName(
        _unprocessed(spark, root).where(F.col("kind") == "text").select("path"))
    return J.upsert_source_files(_t(spark, root, "known_sources"), batch, F.to_timestamp(F.lit(as_of))).select(
        "path", "is_new", "created_at")


def _write_journal(store: BatchStore, batch_id: int, rows: Sequence[J.JournalRows], known: DataFrame,
                   errors: DataFrame, as_of: str) -> None:
    """Write what one batch adds to the journal. source_files mark input as done, so they
    come last: a replay completes a half-written batch. New source ids follow those of
    ``known`` (path, source_id, created_at) and of earlier batches."""
    def all_of(table: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [getattr(r, table) for r in rows])

    for table in ("entries", "runs", "usage"):
        store.write(table, all_of(table), batch_id)
    store.write("errors", errors, batch_id)
    listed = known.select("path", "source_id", "created_at").unionByName(store.rows("source_files", SOURCES, before=batch_id))
    merged = J.upsert_source_files(listed, all_of("source_paths"), F.to_timestamp(F.lit(as_of)))
    store.write("source_files", merged.where("is_new").select("path", "source_id", "created_at"), batch_id)


def ingest_transcripts_batch(store: BatchStore, responses: DataFrame, known: DataFrame, batch_id: int,
                             as_of: str = AS_OF) -> None:
    """Write an entry, a run and a usage row per accepted response, and the others with
    their reason to ``errors``. ``responses`` are saved ones (path, modificationTime,
    value); those that an earlier batch gave an entry are skipped."""
    done = store.rows("entries", ENTRIES, before=batch_id).select("path")
    parsed = reliable_checkpoint(J.parse_transcripts(J.scan_transcripts(responses.join(done, "path", "left_anti"))))
    rejected = parsed.where(F.col("reason").isNotNull()).select("path", F.col("reason").alias("error"))
    _write_journal(store, batch_id, [J.transcript_journal(parsed.where(F.col("reason").isNull()))], known, rejected, as_of)


def ingest_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """The entry, run and usage fields of every accepted response, read back from the
    journal tables they were written to."""
    store = BatchStore(spark, scratch_folder(spark, "transcripts"))
    ingest_transcripts_batch(store, _t(spark, root, "transcripts"), _t(spark, root, "known_sources"), 0)
    runs = store.rows("runs", RUNS).select("entry_id", "run_id", "source_file", "model", "routed_language", "logprobs_present")
    usage = store.rows("usage", USAGE).select("run_id", "input_tokens", "output_tokens", "total_tokens")
    return store.rows("entries", ENTRIES).join(runs, "entry_id").join(usage, "run_id").select(
        "path", "title", "text", "model", "routed_language", "logprobs_present", "source_file",
        "input_tokens", "output_tokens", "total_tokens")


def extract_documents(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_documents(FS.scan_files(_t(spark, root, "landed_files")))


def extract_pdf_text(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_pdf_text(FS.scan_files(_t(spark, root, "landed_files")))


def ingest_documents_batch(store: BatchStore, landed: DataFrame, known: DataFrame, batch_id: int, as_of: str = AS_OF) -> None:
    """Write a source file, an entry and a run per readable TXT, DOCX and PDF file that
    neither ``known`` nor an earlier batch has. Unreadable files go to ``errors``."""
    seen = known.select("path").unionByName(store.rows("source_files", SOURCES, before=batch_id).select("path"))
    files = FO.unprocessed_files(FS.scan_files(landed), seen).where(F.col("kind") == "text")
    extracted = reliable_checkpoint(X.extract_text(files))
    unreadable = extracted.where(F.col("error").isNotNull()).select("path", "error")
    _write_journal(store, batch_id, [J.document_journal(J.document_rows(extracted))], known, unreadable, as_of)


def ingest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Entry and run fields of the unprocessed documents, read back from the journal
    tables they were written to."""
    store = BatchStore(spark, scratch_folder(spark, "documents"))
    ingest_documents_batch(store, _t(spark, root, "landed_files"), _t(spark, root, "known_sources"), 0)
    runs = store.rows("runs", RUNS).select("entry_id", "model", "response_json")
    return store.rows("entries", ENTRIES).join(runs, "entry_id").select("path", "title", "text", "model", "response_json")


@dataclass
class JournalBatch:
    entries: DataFrame   # ENTRY_COLUMNS of the entries this batch added
    errors: DataFrame    # (path, error) per file that gave no entry


def accepted_responses(transcripts: DataFrame) -> DataFrame:
    """Saved responses (path, modificationTime, value) that parse, with their
    flat fields; the input to :func:`files_to_journal_batch`."""
    return J.parse_transcripts(J.scan_transcripts(transcripts)).where(F.col("reason").isNull())


def files_to_journal_batch(spark: SparkSession, landed: DataFrame, known: DataFrame, responses: DataFrame,
                           store_root: str, batch_id: int, as_of: str = AS_OF) -> JournalBatch:
    """Ingest one batch of landed files into the journal tables under
    ``store_root``: documents are extracted, audio takes its saved responses
    (``responses`` from :func:`accepted_responses`).

    Paths already in ``known`` or in the store's source_files are skipped, so a
    second run adds nothing. Audio without a response gives an error row, and each
    later batch looks for its response again.
    """
    store = BatchStore(spark, store_root)
    stored = store.rows("source_files", SOURCES, before=batch_id)
    seen = known.select("path").unionByName(stored.select("path"))
    candidates = FO.unprocessed_files(FS.scan_files(landed), seen)

    # Extraction is the costly step (Word and PDF decoding in Python), and
    # entries, runs and errors all read it: materialize it once.
    extracted = reliable_checkpoint(X.extract_text(candidates.where(F.col("kind") == "text")))
    doc_rows = J.document_rows(extracted)
    doc_journal = J.document_journal(doc_rows)

    arrived = candidates.where(F.col("kind") == "audio").select("path")
    waiting = store.rows("errors", ERRORS, before=batch_id).where(F.col("error") == "no_response").select("path")
    audio = reliable_checkpoint(arrived.union(waiting.join(seen, "path", "left_anti")).distinct())
    # Byte-identical responses for one file count once.
    matched = reliable_checkpoint(
        responses.join(audio.select(F.col("path").alias("source_file")), "source_file")
        .dropDuplicates(["source_file", "response"])
        .withColumn("path", F.col("source_file")))
    tr = J.transcript_journal(matched, key=F.concat_ws("\u0000", "source_file", F.sha2("response", 256)))
    # Audio that already waits has its error row from the batch it arrived in.
    no_response = (arrived.join(matched.select("path"), "path", "left_anti").join(waiting, "path", "left_anti")
                   .select("path", F.lit("no_response").alias("error")))
    unreadable = extracted.where(F.col("error").isNotNull()).select("path", "error")
    _write_journal(store, batch_id, [tr, doc_journal], known, no_response.unionByName(unreadable), as_of)
    return JournalBatch(_entries(store.batch("entries", ENTRIES, batch_id), store.batch("runs", RUNS, batch_id)),
                        store.batch("errors", ERRORS, batch_id))


def _entries(entries: DataFrame, runs: DataFrame) -> DataFrame:
    kind = F.when(F.col("model").startswith("text_extractor_"), F.lit("document")).otherwise(F.lit("transcript"))
    return entries.join(runs.select("entry_id", "model"), "entry_id").select("path", kind.alias("kind"), "title", "text", "model")


def saved_responses(store: BatchStore, transcripts: DataFrame, batch_id: int) -> DataFrame:
    """The accepted responses among all saved so far. Only those that no earlier batch
    has seen are parsed; they are kept in the store for the batches to come."""
    seen = store.rows("responses", "path string, modificationTime timestamp", before=batch_id).select("path", "modificationTime")
    fresh = transcripts.join(seen, ["path", "modificationTime"], "left_anti")
    store.write("responses", J.parse_transcripts(J.scan_transcripts(fresh)), batch_id)
    return store.latest("responses", "path string", ["path"], before=batch_id + 1).where(F.col("reason").isNull())


def stored_entries(spark: SparkSession, store_root: str) -> DataFrame:
    """Every entry in the journal tables under ``store_root``, with its kind
    and model."""
    store = BatchStore(spark, store_root)
    return _entries(store.rows("entries", ENTRIES), store.rows("runs", RUNS))


def files_to_journal(spark: SparkSession, root: str) -> DataFrame:
    store = scratch_folder(spark, "journal")
    return files_to_journal_batch(spark, _t(spark, root, "landed_files"), _t(spark, root, "known_sources"),
                                  accepted_responses(_t(spark, root, "transcripts")), store, batch_id=0).entries


LANDED = "path string, content binary, length bigint"


def drive_to_journal_batch(spark: SparkSession, listed: DataFrame, content: DataFrame, landed: DataFrame, known: DataFrame,
                           replies: DataFrame, lexicon: DataFrame, store_root: str, batch_id: int, as_of: str = AS_OF) -> DataFrame:
    """The whole run for drive files, over three stores: what the drive holds is landed,
    every new landed file becomes text, and the journal tables are written.

    Landed content goes to the table ``landed`` below ``store_root``, beside the journal.
    Audio takes the reply recorded for its content. A file that fails gives one error row
    and stops nothing; later runs try it again. source_files are written last, so a run that
    stopped is completed by repeating it, and a run without news adds nothing.
    Returns the entries in the journal.
    """
    store = BatchStore(spark, store_root)
    earlier = store.rows("landed", LANDED, before=batch_id).select("path", "content")
    plan = reliable_checkpoint(FO.drive_to_landing(listed, landed.select("path").union(earlier.select("path"))))
    FO.land_files(plan, content, store.path("landed"), batch_id)

    # A landing path in both stores counts once.
    fetched = store.rows("landed", LANDED, before=batch_id + 1).select("path", "content").join(landed.select("path"), "path", "left_anti")
    seen = known.select("path").union(store.rows("source_files", SOURCES, before=batch_id).select("path"))
    files = FO.unprocessed_files(FS.scan_files(landed.select("path", "content").union(fetched)), seen)

    documents = reliable_checkpoint(X.extract_text(files.where(F.col("kind") == "text")))
    audio = I.with_replies(files.where(F.col("kind") == "audio"), replies)
    heard = reliable_checkpoint(I.transcribe_files(audio, I.recorded_replies, lexicon).select(
        "path", F.col("response_json").alias("response"), "error"))
    parsed = reliable_checkpoint(J.parse_transcripts(heard.where(F.col("error").isNull()).drop("error")))
    errors = (heard.where(F.col("error").isNotNull()).select("path", "error")
              .union(parsed.where(F.col("reason").isNotNull()).select("path", F.col("reason").alias("error")))
              .union(documents.where(F.col("error").isNotNull()).select("path", "error")))
    reported = store.rows("errors", ERRORS, before=batch_id).select("path", "error")
    _write_journal(store, batch_id, [J.transcript_journal(parsed.where(F.col("reason").isNull())), J.document_journal(J.document_rows(documents))],
                   known, errors.join(reported, ["path", "error"], "left_anti"), as_of)
    return stored_entries(spark, store_root)


def _drive_run(spark: SparkSession, root: str, known: DataFrame) -> DataFrame:
    listed = FS.scan_listing(_t(spark, root, "drive_listing"), _t(spark, root, "drive_folders"))
    content = _t(spark, root, "drive_content").select("file_id", "content").dropDuplicates(["file_id"])
    return drive_to_journal_batch(spark, listed, content, _t(spark, root, "landed_files"), known, _t(spark, root, "speech_replies"),
                                  I.load_lexicon(_t(spark, root, "lexicon")), scratch_folder(spark, "drive-journal"), 0)


def _with_file_ids(entries: DataFrame) -> DataFrame:
    """Entries with the drive file id in their landing path, if any."""
    return entries.join(FO.source_file_ids(entries.select("path")).select("path", "file_id"), "path")


def drive_to_journal(spark: SparkSession, root: str) -> DataFrame:
    """Everything on the drive and on the landing disk that is new, as journal entries."""
    return _with_file_ids(_drive_run(spark, root, _t(spark, root, "known_sources"))).select(
        "path", "file_id", "kind", "title", "text", "model")


def diary_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The whole diary in order, one text per UTC day on which something was recorded or
    written. Files that earlier runs processed are in it too."""
    known = _t(spark, root, "known_sources")
    return R.diary_by_day(_with_file_ids(_drive_run(spark, root, known.limit(0))), _t(spark, root, "drive_listing"), _t(spark, root, "landed_files"))


ROUTED = I.TranscribeOptions(language_routing=True)


def _recorded_audio(spark: SparkSession, root: str) -> DataFrame:
    return I.with_replies(FS.scan_files(_t(spark, root, "landed_files")).where(F.col("kind") == "audio"), _t(spark, root, "speech_replies"))


def route_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every landed audio file, from what its short probe said."""
    return I.route_language(_recorded_audio(spark, root), I.recorded_replies, I.load_lexicon(_t(spark, root, "lexicon")), ROUTED).select(
        "path", "routed_language", "probe_error")


def transcribe_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed audio file's reply with its run metadata, or the error of its call."""
    return I.transcribe_files(_recorded_audio(spark, root), I.recorded_replies, I.load_lexicon(_t(spark, root, "lexicon")), ROUTED)


def write_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Batch mode: the audio that manifests list is transcribed, once per file, and every
    manifest line's result is written as one JSON line."""
    requests = J.validate_audio(J.scan_manifest(_t(spark, root, "manifests")), _t(spark, root, "landed_files"))
    valid = requests.where(F.col("status") == "valid").select(F.col("file_path").alias("path")).distinct()
    done = I.transcribe_files(_recorded_audio(spark, root).join(valid, "path", "left_semi"), I.recorded_replies, I.load_lexicon(_t(spark, root, "lexicon")), ROUTED)
    results = requests.join(done.withColumnRenamed("path", "file_path"), "file_path", "left").select(
        F.col("file_path").alias("file"), "response_json", F.when(F.col("status") != "valid", F.col("status")).otherwise(F.col("error")).alias("error"))
    folder = sinks.write_transcripts(results, scratch_folder(spark, "transcripts-out"), batch_id="0", run_stamp="20250401T000000Z")
    return spark.read.text(folder).select(F.col("value").alias("line"))


def scan_manifest(spark: SparkSession, root: str) -> DataFrame:
    return J.scan_manifest(_t(spark, root, "manifests"))


def validate_audio(spark: SparkSession, root: str) -> DataFrame:
    return J.validate_audio(J.scan_manifest(_t(spark, root, "manifests")), _t(spark, root, "landed_files")).select(
        "manifest", "line_no", "file_path", "status")


def rows_exist(spark: SparkSession, root: str) -> DataFrame:
    probes = J.scan_manifest(_t(spark, root, "manifests"))
    return FO.rows_exist(probes, _t(spark, root, "known_sources"), [("file_path", "path")]).select(
        "manifest", "line_no", "file_path", "exists")


def plan_transcription(spark: SparkSession, root: str) -> DataFrame:
    audio = FS.scan_files(_t(spark, root, "landed_files")).where(F.col("kind") == "audio")
    return audio.select("path", *[c.alias(n) for n, c in J.plan_columns().items()])


def manifest_dry_run(spark: SparkSession, root: str) -> DataFrame:
    checked = J.validate_audio(J.scan_manifest(_t(spark, root, "manifests")), _t(spark, root, "landed_files"))
    valid = F.col("status") == "valid"
    plan = J.plan_columns(routing=True, forced_language=None, probing=True, probe_seconds=25.0, slicer=True)
    planned = checked.select("manifest", "line_no", "file_path", "status",
                             *[F.when(valid, plan[n]).alias(n) for n in ("model_calls", "probe_seconds", "language")])
    return J.with_batch_totals(planned, "batch_total", "batch_valid", valid).select(
        "manifest", "line_no", "file_path", "status", "model_calls", "probe_seconds", "language",
        "batch_total", "batch_valid")


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    lexicon = I.load_lexicon(_t(spark, root, "lexicon"))
    return I.detect_language(_accepted(spark, root).select("path", "text"), lexicon).select(
        "path", "language", "score")


def usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    runs = _accepted(spark, root).select("model", utc_date(F.col("modificationTime")).alias("day"), "input_tokens", "output_tokens")
    return R.usage_rollup(runs, _t(spark, root, "model_prices"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.run_summary(_t(spark, root, "run_log"))


# Reference SQL (DuckDB dialect, input tables as views under their own
# names) stating what the queries above return, for tests.

# Python's str.strip() white space, as a regular expression class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"

SCAN_MANIFEST_SQL = r"""
SELECT manifest, line_no, file_path FROM (
  SELECT DISTINCT path AS manifest, line_no, """ + _strip_sql("value") + r""" AS file_path FROM manifests)
WHERE file_path <> '' AND NOT starts_with(file_path, '#')
"""

VALIDATE_AUDIO_SQL = r"""
SELECT m.manifest, m.line_no, m.file_path,
  CASE WHEN NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.path = m.file_path) THEN 'not_found'
       WHEN coalesce(lower(nullif(regexp_extract(regexp_extract(m.file_path, '[^/]*$', 0), '^.+(\.[^.]*)$', 1), ''))
                     IN ('.mp3', '.m4a', '.wav'), false) THEN 'valid'
       ELSE 'unsupported' END AS status
FROM (""" + SCAN_MANIFEST_SQL + r""") m
"""

ROWS_EXIST_SQL = r"""
SELECT m.manifest, m.line_no, m.file_path,
       EXISTS (SELECT 1 FROM known_sources k WHERE k.path = m.file_path) AS exists
FROM (""" + SCAN_MANIFEST_SQL + r""") m
"""

MANIFEST_DRY_RUN_SQL = r"""
WITH v AS (""" + VALIDATE_AUDIO_SQL + r""")
SELECT manifest, line_no, file_path, status,
  CASE WHEN status = 'valid' THEN 2 END AS model_calls,
  CASE WHEN status = 'valid' THEN CAST(25.0 AS DOUBLE) END AS probe_seconds,
  CASE WHEN status = 'valid' THEN 'auto-detect' END AS language,
  count(*) OVER () AS batch_total,
  count(*) FILTER (WHERE status = 'valid') OVER () AS batch_valid
FROM v
"""

RUN_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM run_log)
SELECT run_id, count(*) AS phases,
  count(*) FILTER (WHERE status = 'completed') AS completed,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  sum(success_count) AS successes, sum(total_count) AS totals,
  sum(execution_time) AS phase_seconds, min(started_at) AS first_start,
  CASE WHEN count(*) FILTER (WHERE status = 'completed') = count(*) THEN 'completed'
       WHEN count(*) FILTER (WHERE status = 'failed') > 0 THEN 'failed' ELSE 'partial' END AS status
FROM r GROUP BY run_id
"""

SCAN_TRANSCRIPTS_SQL = r"""
SELECT path, arg_max(modificationTime, (modificationTime, value)) AS modificationTime,
       arg_max(value, (modificationTime, value)) AS response,
       length(arg_max(value, (modificationTime, value))) AS chars
FROM transcripts GROUP BY path
"""


def _flag_sql(key: str) -> str:
    return (f"CASE WHEN NOT coalesce(json_exists(response, '$._meta.{key}'), false) THEN false "
            f"ELSE TRY_CAST(json_extract_string(response, '$._meta.{key}') AS BOOLEAN) END")


_PARSED_SQL = r"""
WITH s AS (""" + SCAN_TRANSCRIPTS_SQL + r"""),
r AS (SELECT path, modificationTime, response,
  CASE WHEN NOT json_valid(response) THEN 'malformed'
       WHEN json_type(response) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(response, '$.text'), '') <> 'VARCHAR'
         OR """ + _strip_sql("json_extract_string(response, '$.text')") + r""" = '' THEN 'no_text'
  END AS reason FROM s)
SELECT path, modificationTime, response, reason,
  CASE WHEN reason IS NULL THEN """ + _strip_sql("json_extract_string(response, '$.text')") + r""" END AS text,
  CASE WHEN reason IS NULL THEN json_extract_string(response, '$._meta.model') END AS model,
  CASE WHEN reason IS NULL THEN json_extract_string(response, '$._meta.detect_model') END AS detect_model,
  CASE WHEN reason IS NULL THEN json_extract_string(response, '$._meta.source_file') END AS source_file,
  CASE WHEN reason IS NULL THEN """ + _flag_sql("forced_language") + r""" END AS forced_language,
  CASE WHEN reason IS NULL THEN """ + _flag_sql("language_routing_enabled") + r""" END AS language_routing_enabled,
  CASE WHEN reason IS NULL THEN json_extract_string(response, '$._meta.routed_language') END AS routed_language,
  CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(response, '$._meta.probe_seconds') AS DOUBLE)
  END AS probe_seconds,
  CASE WHEN reason IS NULL THEN """ + _flag_sql("ffmpeg_used") + r""" END AS ffmpeg_used,
  CASE WHEN reason IS NULL THEN coalesce(json_type(response, '$.logprobs') <> 'NULL', false) END AS logprobs_present,
  CASE WHEN reason IS NULL THEN json_extract_string(response, '$.usage.type') END AS usage_type,
  CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(response, '$.usage.input_tokens') AS INTEGER)
  END AS input_tokens,
  CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(response, '$.usage.output_tokens') AS INTEGER)
  END AS output_tokens,
  CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(response, '$.usage.total_tokens') AS INTEGER)
  END AS total_tokens,
  CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(
    response, '$.usage.input_token_details.audio_tokens') AS INTEGER) END AS audio_tokens,
  CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(
    response, '$.usage.input_token_details.text_tokens') AS INTEGER) END AS text_tokens
FROM r
"""

PARSE_TRANSCRIPTS_SQL = "SELECT * EXCLUDE (modificationTime, response) FROM (" + _PARSED_SQL + ")"

DETECT_LANGUAGE_SQL = r"""
WITH t AS (SELECT path, lower(text) AS text FROM (""" + _PARSED_SQL + r""") WHERE reason IS NULL),
lex AS (SELECT DISTINCT lang, priority, lower(keyword) AS keyword FROM lexicon),
langs AS (SELECT lang, min(priority) AS priority FROM lex GROUP BY lang),
scores AS (
  SELECT t.path, g.lang, g.priority,
         (SELECT count(DISTINCT x.keyword) FROM lex x WHERE x.lang = g.lang AND contains(t.text, x.keyword)) AS score
  FROM t CROSS JOIN langs g),
best AS (SELECT path, arg_max(lang, (score, -priority)) AS lang, max(score) AS score FROM scores GROUP BY path)
SELECT t.path, CASE WHEN b.score > 0 THEN b.lang END AS language, coalesce(b.score, 0) AS score
FROM t LEFT JOIN best b USING (path)
"""

USAGE_ROLLUP_SQL = r"""
WITH runs AS (
  SELECT r.model, CAST(r.modificationTime AS DATE) AS day, r.input_tokens, r.output_tokens,
         r.input_tokens / 1e6 * p.input_per_million + r.output_tokens / 1e6 * p.output_per_million AS cost
  FROM (""" + _PARSED_SQL + r""") r LEFT JOIN model_prices p ON p.model = r.model
  WHERE r.reason IS NULL)
SELECT CASE grouping(model, day) WHEN 0 THEN 'day' WHEN 1 THEN 'model' ELSE 'total' END AS level,
       model, day, count(*) AS runs, coalesce(sum(input_tokens), 0) AS input_tokens,
       coalesce(sum(output_tokens), 0) AS output_tokens, coalesce(sum(cost), 0.0) AS cost,
       count(*) FILTER (WHERE cost IS NULL) AS unpriced_runs
FROM runs GROUP BY ROLLUP (model, day)
"""

INGEST_TRANSCRIPTS_SQL = r"""
SELECT path,
  CASE WHEN source_file IS NOT NULL AND source_file <> '' THEN left(
    CASE WHEN nullif(regexp_extract(regexp_extract(source_file, '[^/]*$', 0), '^.+(\.[^.]*)$', 1), '') IS NULL
         THEN regexp_extract(source_file, '[^/]*$', 0)
         ELSE regexp_extract(regexp_extract(source_file, '[^/]*$', 0), '^(.+)\.[^.]*$', 1) END, 255) END AS title,
  text, model, routed_language, logprobs_present, source_file, input_tokens, output_tokens, total_tokens
FROM (""" + _PARSED_SQL + r""") WHERE reason IS NULL
"""
