"""Keyword language detection, language routing and batch transcription.

Detection is native: the lexicon is gathered into one row that joins every
text, and each language's score is the number of its keywords found in the
lower-cased text, so there is no Python and no text is shuffled.

Transcription calls a caller-supplied model. Only the audio rows that need a
call go to Python, in Arrow batches through ``mapInArrow``; the model client
is built once per task. Everything around the call (choosing rows, probe
lengths, metadata, detection on probe text) stays in Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywell.session import broadcast_if_small, reliable_checkpoint, with_one_row

# Shortest probe that the router sends to the detection model, in seconds.
MIN_PROBE_SECONDS = 5.0


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """The lexicon (lang, priority, keyword) as one row: an array with each
    language's priority and distinct lower-cased keywords."""
    languages = lexicon.where(F.col("keyword").isNotNull()).groupBy("lang").agg(
        F.min("priority").alias("priority"), F.collect_set(F.lower("keyword")).alias("keywords"))
    return languages.agg(F.collect_list(F.struct("lang", "priority", "keywords")).alias("_lexicon"))


def language_scores(lowered: Column, lexicon: Column) -> Column:
    """``struct<score int, lang string>`` of the winning language: most
    distinct keywords found as substrings of the already lower-cased text;
    ties go to the smaller priority. The score is 0 and lang null when
    nothing hits. Pass a column, not an expression: the text is read once
    per keyword."""
    best = F.array_max(F.transform(lexicon, lambda x: F.struct(
        F.size(F.filter(x["keywords"], lambda k: F.instr(lowered, k) > 0)).alias("score"),
        (-x["priority"]).alias("rank"), x["lang"].alias("lang"))))
    hit = F.coalesce(best["score"] > 0, F.lit(False))
    return F.struct(F.when(hit, best["score"]).otherwise(F.lit(0)).cast("int").alias("score"),
                    F.when(hit, best["lang"]).alias("lang"))


def detect_language(texts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``language`` and ``score`` to every row. ``lexicon`` comes from
    :func:`load_lexicon`."""
    lowered = with_one_row(texts.withColumn("_lower", F.lower(F.col(text_col))), lexicon)
    s = language_scores(F.col("_lower"), F.col("_lexicon"))
    return lowered.withColumn("_lang", s).withColumn("language", F.col("_lang.lang")).withColumn(
        "score", F.col("_lang.score")).drop("_lang", "_lower", "_lexicon")


@dataclass(frozen=True)
class TranscribeOptions:
    model: str = "speech-large"
    detect_model: str = "speech-mini"
    language: str | None = None
    probe_seconds: float = 25.0
    use_probe: bool = True
    language_routing: bool = False
    temperature: float = 0.0
    slicer: bool = True


# A transcriber factory is called once per task and returns a function that
# takes one Arrow record batch of input rows plus the call's settings
# (model, language, temperature, seconds: probe length or None for the whole
# file) and returns one response dict per row (``text`` and optionally
# ``logprobs`` and ``usage``), or raises for the whole batch. A row whose call
# fails individually is given as an exception instance in the list.
TranscriberFactory = Callable[[], Callable[[pa.RecordBatch, dict], list]]


def with_replies(audio: DataFrame, replies: DataFrame) -> DataFrame:
    """Audio rows (path, content) with the replies recorded for their very content:
    ``replies`` is (content_hash, probe_text, response, error), by SHA-256 in hex."""
    recorded = replies.select("content_hash", F.col("probe_text").alias("recorded_probe"), F.col("response").alias("recorded_response"),
                              F.col("error").alias("recorded_error"))
    return (audio.select("path", "content", F.sha2("content", 256).alias("content_hash"))
            .join(broadcast_if_small(recorded), "content_hash", "left").drop("content_hash"))


def recorded_replies() -> Callable[[pa.RecordBatch, dict], list]:
    """A transcriber that answers from the replies of :func:`with_replies` instead of
    calling a model, so that audio is never paid for twice. A call for the first seconds
    gets the probe's text."""
    def call(batch: pa.RecordBatch, settings: dict) -> list:
        if settings.get("seconds") is not None:
            return [LookupError("no probe recorded") if t is None else {"text": t} for t in batch["recorded_probe"].to_pylist()]
        return [LookupError(error or "no reply recorded") if r is None else json.loads(r)
                for r, error in zip(batch["recorded_response"].to_pylist(), batch["recorded_error"].to_pylist())]
    return call


def _call_model(rows: DataFrame, factory: TranscriberFactory, settings_col: str,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One model call per row; ``settings_col`` holds a JSON object of the
    call's settings. Returns path, the ``keep`` string columns, response
    (JSON text) and error."""
    out_fields = [("path", pa.string())] + [(k, pa.string()) for k in keep] + [
        ("response", pa.string()), ("error", pa.string())]
    out_schema = pa.schema(out_fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = factory()
        for batch in batches:
            paths = batch.column("path").to_pylist()
            settings = [json.loads(s) for s in batch.column(settings_col).to_pylist()]
            groups: dict[str, list[int]] = {}
            for i, s in enumerate(settings):
                groups.setdefault(json.dumps(s, sort_keys=True), []).append(i)
            responses: list[str | None] = [None] * len(paths)
            errors: list[str | None] = [None] * len(paths)
            for key, idx in groups.items():
                sub = batch.take(pa.array(idx))
                try:
                    out = call(sub, json.loads(key))
                except Exception as exc:  # the whole sub-batch failed
                    out = [exc] * len(idx)
                for i, r in zip(idx, out):
                    if isinstance(r, Exception):
                        errors[i] = f"{type(r).__name__}: {r}"
                    else:
                        responses[i] = json.dumps(r, ensure_ascii=False)
            cols = {"path": paths, **{k: batch.column(k).to_pylist() for k in keep},
                    "response": responses, "error": errors}
            yield pa.RecordBatch.from_pydict(cols, schema=out_schema)

    return rows.mapInArrow(run, ", ".join(f"{n} string" for n, _ in out_fields))


def route_language(audio: DataFrame, factory: TranscriberFactory, lexicon: DataFrame,
                   options: TranscribeOptions = TranscribeOptions()) -> DataFrame:
    """Language per audio row (path, content, ...): the forced one; else, with
    routing on, keyword detection over a cheap probe transcript of the first
    ``max(5, probe_seconds)`` seconds (the whole file without a slicer); else
    null. A failed probe gives null and an error, and the row goes on."""
    base = audio.select("path", "content", *[c for c in audio.columns if c not in ("path", "content")])
    if options.language is not None or not options.language_routing:
        return base.select("path", F.lit(options.language).cast("string").alias("routed_language"),
                           F.lit(None).cast("string").alias("probe_text"),
                           F.lit(None).cast("string").alias("probe_error"))
    seconds = max(MIN_PROBE_SECONDS, options.probe_seconds) if (options.use_probe and options.slicer) else None
    settings = json.dumps({"model": options.detect_model, "language": None,
                           "temperature": options.temperature, "seconds": seconds})
    calls = _call_model(base.withColumn("_settings", F.lit(settings)), factory, "_settings")
    probed = with_one_row(calls.withColumn("probe_text", F.get_json_object("response", "$.text")).withColumn(
        "_lower", F.lower("probe_text")), lexicon)
    scored = language_scores(F.col("_lower"), F.col("_lexicon"))
    return probed.select("path", scored["lang"].alias("routed_language"), "probe_text",
                         F.col("error").alias("probe_error"))


def transcribe_files(audio: DataFrame, factory: TranscriberFactory, lexicon: DataFrame,
                     options: TranscribeOptions = TranscribeOptions()) -> DataFrame:
    """Transcribe each audio row (path, content, ...) with the main model, in
    the routed language, and attach the run metadata as ``_meta``.

    Returns path, routed_language, response_json (the model's response with
    ``_meta`` added) and error; a failed call gives a null response and the
    error, never a lost row. Calls are at least once: write the result before
    using it twice.
    """
    if options.language is None and options.language_routing:
        # Stored, so that no probe is called twice. Only paths and languages move, not the audio.
        routed = reliable_checkpoint(route_language(audio, factory, lexicon, options).select("path", "routed_language"))
        rows = audio.join(broadcast_if_small(routed), "path", "left")
    else:
        rows = audio.withColumn("routed_language", F.lit(options.language).cast("string"))
    seconds_used = options.language_routing and options.language is None and options.use_probe and options.slicer
    probe = F.lit(options.probe_seconds if options.use_probe else None).cast("double")
    settings = F.to_json(F.struct(
        F.lit(options.model).alias("model"), F.col("routed_language").alias("language"),
        F.lit(options.temperature).alias("temperature"), F.lit(None).cast("double").alias("seconds")),
        {"ignoreNullFields": "false"})
    calls = _call_model(rows.withColumn("_settings", settings), factory, "_settings", keep=("routed_language",))
    meta = F.to_json(F.struct(
        F.lit(options.model).alias("model"), F.lit(options.detect_model).alias("detect_model"),
        F.col("path").alias("source_file"), F.lit(options.language is not None).alias("forced_language"),
        F.lit(options.language_routing).alias("language_routing_enabled"),
        F.col("routed_language").alias("routed_language"), probe.alias("probe_seconds"),
        F.lit(seconds_used).alias("ffmpeg_used")), {"ignoreNullFields": "false"})
    body = F.regexp_replace(F.col("response"), r"\}\s*$", "")
    with_meta = F.when(
        F.col("response").startswith("{"),
        F.concat(body, F.when(F.col("response").rlike(r"^\{\s*\}\s*$"), F.lit("")).otherwise(F.lit(", ")),
                 F.lit('"_meta": '), meta, F.lit("}")))
    return calls.select("path", "routed_language", with_meta.alias("response_json"), "error")
