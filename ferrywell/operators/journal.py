"""Speech-to-text responses and extracted documents into the four journal
tables: source_files, entries, runs and usage.

A response is parsed once, as VARIANT, and every table is a projection of
that parse. Entry and run ids are SHA-256 hashes of natural keys, so a retried
task or a replayed batch produces the same ids; source ids of new paths are
numbered past the largest stored id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywell.functions.mime import get_string, present
from ferrywell.functions.names import file_name, suffix, title
from ferrywell.functions.text import allow_repeated_keys, closed_json, is_blank, json_document, json_shape, py_strip
from ferrywell.operators.mailstore import row_key
from ferrywell.operators.numbering import number_rows
from ferrywell.session import with_one_row

PARSED_FIELDS = [
    "text", "model", "detect_model", "source_file", "forced_language", "language_routing_enabled",
    "routed_language", "probe_seconds", "ffmpeg_used", "logprobs_present", "usage_type",
    "input_tokens", "output_tokens", "total_tokens", "audio_tokens", "text_tokens",
]


def scan_transcripts(transcripts: DataFrame) -> DataFrame:
    """One row per path with its whole response text, kept verbatim. When a
    path has several rows the latest modificationTime wins (ties: the larger
    text, so the choice is deterministic)."""
    latest = transcripts.groupBy("path").agg(
        F.max_by(F.struct("modificationTime", "value"), F.struct("modificationTime", "value")).alias("w"))
    return latest.select(
        "path", F.col("w.modificationTime").alias("modificationTime"),
        F.col("w.value").alias("response"), F.char_length("w.value").cast("int").alias("chars"))


def _flag(v: Column, path: str) -> Column:
    # False when the key is absent, null when it holds JSON null.
    return F.when(~present(v, path), F.lit(False)).otherwise(F.try_variant_get(v, path, "boolean"))


def parse_transcripts(scanned: DataFrame) -> DataFrame:
    """Flat fields of each response (path, response) plus ``reason``:
    'malformed', 'not_object' or 'no_text' for rejects, whose fields are null.

    An explicitly null ``usage``, ``_meta`` or ``input_token_details`` is
    treated as absent. ``response`` is kept for the run's audit column.
    """
    allow_repeated_keys(scanned.sparkSession)
    text = F.try_variant_get(F.col("v"), "$.text", "variant")
    text_ok = (F.schema_of_variant(text) == "STRING") & ~is_blank(F.try_variant_get(text, "$", "string"))
    documents = scanned.withColumn("closed", closed_json(F.col("response"))).withColumn("v", json_document(F.col("closed"))).drop("closed")
    parsed = documents.withColumn(
        "reason",
        F.coalesce(json_shape(F.col("response"), F.col("v")),
                   F.when(~F.coalesce(text_ok, F.lit(False)), F.lit("no_text"))))
    m, u = "$._meta", "$.usage"
    fields = {
        "text": py_strip(get_string(F.col("v"), "$.text")),
        "model": get_string(F.col("v"), f"{m}.model"),
        "detect_model": get_string(F.col("v"), f"{m}.detect_model"),
        "source_file": get_string(F.col("v"), f"{m}.source_file"),
        "forced_language": _flag(F.col("v"), f"{m}.forced_language"),
        "language_routing_enabled": _flag(F.col("v"), f"{m}.language_routing_enabled"),
        "routed_language": get_string(F.col("v"), f"{m}.routed_language"),
        "probe_seconds": F.try_variant_get(F.col("v"), f"{m}.probe_seconds", "double"),
        "ffmpeg_used": _flag(F.col("v"), f"{m}.ffmpeg_used"),
        "logprobs_present": present(F.col("v"), "$.logprobs") & ~F.coalesce(
            F.is_variant_null(F.try_variant_get(F.col("v"), "$.logprobs", "variant")), F.lit(False)),
        "usage_type": get_string(F.col("v"), f"{u}.type"),
        "input_tokens": F.try_variant_get(F.col("v"), f"{u}.input_tokens", "int"),
        "output_tokens": F.try_variant_get(F.col("v"), f"{u}.output_tokens", "int"),
        "total_tokens": F.try_variant_get(F.col("v"), f"{u}.total_tokens", "int"),
        "audio_tokens": F.try_variant_get(F.col("v"), f"{u}.input_token_details.audio_tokens", "int"),
        "text_tokens": F.try_variant_get(F.col("v"), f"{u}.input_token_details.text_tokens", "int"),
    }
    ok = F.col("reason").isNull()
    keep = [c for c in scanned.columns if c not in fields]
    return parsed.select(*keep, "reason", *[F.when(ok, e).alias(n) for n, e in fields.items()])


def upsert_source_files(known: DataFrame, batch_paths: DataFrame, as_of: Column) -> DataFrame:
    """The processed-sources table after merging ``batch_paths`` (path).

    Known paths keep their id and creation time; new paths get ids numbered
    past the largest stored id, in path order, and ``created_at = as_of``.
    Returns path, source_id, is_new, created_at for every path of either side.
    """
    stored = known.select("path", "source_id", "created_at").dropDuplicates(["path"])
    new = (batch_paths.select("path").where(F.col("path").isNotNull() & (F.col("path") != ""))
           .distinct().join(stored.select("path"), "path", "left_anti"))
    top = stored.agg(F.coalesce(F.max("source_id"), F.lit(0)).alias("_top"))
    numbered = number_rows(new, [F.col("path").asc()], "_n")
    fresh = with_one_row(numbered, top).select(
        "path", (F.col("_top") + F.col("_n")).alias("source_id"), F.lit(True).alias("is_new"),
        as_of.alias("created_at"))
    return stored.select("path", "source_id", F.lit(False).alias("is_new"), "created_at").unionByName(fresh)


def source_title(source_file: Column) -> Column:
    """Entry title of a response: the stem of its source file, cut to 255
    characters; null without a source file."""
    return F.when(source_file.isNotNull() & (source_file != ""), title(source_file))


@dataclass
class JournalRows:
    """Rows one batch adds to the journal tables. ``source_paths`` are the
    paths that must exist in source_files (written last)."""
    entries: DataFrame
    runs: DataFrame
    usage: DataFrame
    source_paths: DataFrame


def transcript_journal(accepted: DataFrame, attempt: str = "1", title_col: str | None = None,
                       key: Column | None = None) -> JournalRows:
    """Journal rows of accepted parsed responses (path, response, fields).

    Each response gives one entry (title from the source file's stem unless
    ``title_col`` supplies one), one run carrying the response JSON, and one
    usage row even when every usage field is null. Entries are keyed by
    ``key`` (default: the response's path) and ``attempt``.
    """
    entry_id = row_key(F.lit("transcript"), F.col("path") if key is None else key, F.lit(attempt))
    default_title = source_title(F.col("source_file"))
    ttl = default_title if title_col is None else F.coalesce(
        F.when(F.col(title_col) != "", F.col(title_col)), default_title)
    base = accepted.withColumn("entry_id", entry_id)
    entries = base.select("entry_id", "path", ttl.alias("title"), "text",
                          F.lit(None).cast("string").alias("mood"),
                          F.lit(None).cast("array<string>").alias("tags"))
    runs = base.select(
        "entry_id", row_key(F.col("entry_id"), F.lit("run")).alias("run_id"), "path", "source_file",
        "model", "detect_model", "forced_language", "language_routing_enabled", "routed_language",
        "probe_seconds", "ffmpeg_used", "logprobs_present", F.col("response").alias("response_json"))
    usage = base.select(
        row_key(F.col("entry_id"), F.lit("run")).alias("run_id"), "usage_type", "input_tokens",
        "output_tokens", "total_tokens", "audio_tokens", "text_tokens")
    sources = base.where(F.col("source_file").isNotNull() & (F.col("source_file") != "")).select(
        F.col("source_file").alias("path"))
    return JournalRows(entries, runs, usage, sources)


def document_rows(extracted: DataFrame) -> DataFrame:
    """Entries' view of extracted documents (path, file_type, text, error):
    error rows dropped, blank text replaced by a placeholder naming the file,
    the title from the path, the extractor model and the response JSON."""
    ok = extracted.where(F.col("error").isNull())
    name = file_name(F.col("path"))
    text = F.when(F.col("text").isNull() | is_blank(F.col("text")),
                  F.concat(F.lit("[No text content extracted from "), name, F.lit("]"))).otherwise(F.col("text"))
    sfx = F.coalesce(suffix(name), F.lit(""))
    response = F.to_json(F.struct(
        text.alias("text"), F.col("path").alias("source_file"), sfx.alias("file_type"),
        F.lit("text_document").alias("ingestion_type")))
    return ok.select("path", title(F.col("path")).alias("title"), text.alias("text"),
                     F.concat(F.lit("text_extractor_"), sfx).alias("model"), response.alias("response_json"))


def document_journal(docs: DataFrame, attempt: str = "1") -> JournalRows:
    """Journal rows of :func:`document_rows`: a source file, an entry and a
    stub run per document, and no usage row."""
    base = docs.withColumn("entry_id", row_key(F.lit("document"), F.col("path"), F.lit(attempt)))
    entries = base.select("entry_id", "path", "title", "text", F.lit(None).cast("string").alias("mood"),
                          F.lit(None).cast("array<string>").alias("tags"))
    nul_s, nul_b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    runs = base.select(
        "entry_id", row_key(F.col("entry_id"), F.lit("run")).alias("run_id"), "path",
        F.col("path").alias("source_file"), "model", nul_s.alias("detect_model"),
        nul_b.alias("forced_language"), nul_b.alias("language_routing_enabled"),
        nul_s.alias("routed_language"), F.lit(None).cast("double").alias("probe_seconds"),
        nul_b.alias("ffmpeg_used"), nul_b.alias("logprobs_present"), "response_json")
    tokens = ["input_tokens", "output_tokens", "total_tokens", "audio_tokens", "text_tokens"]
    usage = base.select(nul_s.alias("run_id"), nul_s.alias("usage_type"),
                        *[F.lit(None).cast("int").alias(c) for c in tokens]).where(F.lit(False))
    return JournalRows(entries, runs, usage, base.select("path"))


def scan_manifest(manifests: DataFrame) -> DataFrame:
    """One work item per kept manifest line: stripped, not blank, not a '#'
    comment. Repeated paths stay, one per line."""
    value = py_strip(F.col("value"))
    return (manifests.dropDuplicates(["path", "line_no"])
            .select(F.col("path").alias("manifest"), "line_no", value.alias("file_path"))
            .where((F.col("file_path") != "") & ~F.col("file_path").startswith("#")))


AUDIO_VALID_SUFFIXES = [".mp3", ".m4a", ".wav"]


def validate_audio(requests: DataFrame, files: DataFrame,
                   allowed: tuple[str, ...] = tuple(AUDIO_VALID_SUFFIXES)) -> DataFrame:
    """'not_found' when no file has exactly that path, else 'unsupported' for
    another suffix, else 'valid'. Existence is tested first."""
    here = files.select(F.col("path").alias("file_path")).distinct().withColumn("_here", F.lit(True))
    sfx = suffix(file_name(F.col("file_path")))
    status = (F.when(F.col("_here").isNull(), F.lit("not_found"))
              .when(~F.coalesce(sfx.isin(list(allowed)), F.lit(False)), F.lit("unsupported"))
              .otherwise(F.lit("valid")))
    return requests.join(here, "file_path", "left").withColumn("status", status).drop("_here")


def plan_columns(routing: bool = False, forced_language: str | None = None, probing: bool = True,
                 probe_seconds: float = 25.0, slicer: bool = True) -> dict[str, Column]:
    """Dry-run plan of a transcription with the given options, by column name."""
    detect = routing and forced_language is None
    return {
        "detect": F.lit(detect),
        "model_calls": F.lit(2 if detect else 1).cast("int"),
        "probe_slice": F.lit(detect and probing and slicer),
        "probe_seconds": (F.lit(float(probe_seconds)) if probing else F.lit(None)).cast("double"),
        "language": F.lit(forced_language if forced_language is not None else "auto-detect"),
    }


def with_batch_totals(rows: DataFrame, total_name: str, valid_name: str, valid: Column) -> DataFrame:
    """Attach the batch's row count and valid count to every row."""
    totals = rows.agg(F.count(F.lit(1)).alias(total_name), F.count_if(valid).alias(valid_name))
    return with_one_row(rows, totals)
