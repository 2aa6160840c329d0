"""Drive files: classify, number, compute landing paths, decide what to land,
land it, and find what is not processed yet.

Kinds are tested independently, so a file can be both audio and text. The
numbering per kind is distributed (:func:`number_rows`), because a window
partitioned by three kinds would put each kind in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.functions.names import (
    NATIVE_TEXT_TYPES, file_name, is_native_document, landing_path, sanitize_name, suffix, title,
)
from ferrywell.operators.numbering import number_rows
from ferrywell.session import with_one_row

# Suffixes that the drive download treats as audio and as text documents.
AUDIO_SUFFIXES = [".mp3", ".m4a", ".wav", ".ogg", ".flac", ".aac", ".wma"]
TEXT_SUFFIXES = [".txt", ".docx", ".pdf"]
KINDS = ["audio", "text", "other"]

LANDED_PATH = r"^landing/([0-9]+)_([^/]*)/[^/]+$"


def classify_files(listed: DataFrame, audio: bool = True, text: bool = True,
                   other_suffixes: Sequence[str] = ()) -> DataFrame:
    """One row per (listing row, kind) that the row passes."""
    sfx = suffix(F.col("name"))
    tests = []
    if audio:
        tests.append(F.when(sfx.isin(AUDIO_SUFFIXES), F.lit("audio")))
    if text:
        tests.append(F.when(sfx.isin(TEXT_SUFFIXES) | F.col("mimeType").isin(NATIVE_TEXT_TYPES), F.lit("text")))
    if other_suffixes:
        tests.append(F.when(sfx.isin([s.lower() for s in other_suffixes]), F.lit("other")))
    if not tests:
        return listed.select("list_pos", "id", F.lit(None).cast("string").alias("kind")).where(F.lit(False))
    return listed.select("*", F.explode(F.array_compact(F.array(*tests))).alias("kind"))


def sequence_files(classified: DataFrame) -> DataFrame:
    """Numbers from 1 per kind in listing order, before anything is skipped."""
    return number_rows(classified, [F.col("list_pos").asc()], "seq", within=["kind"])


def landing_paths(sequenced: DataFrame, with_sequence: bool = True) -> DataFrame:
    safe = sanitize_name(F.col("name"), "drive")
    return sequenced.withColumn(
        "path", landing_path(F.col("seq"), F.col("id"), safe, F.col("mimeType"), with_sequence))


def drive_to_landing(listed: DataFrame, landed_paths: DataFrame, root: str = "landing",
                     audio: bool = True, text: bool = True,
                     other_suffixes: Sequence[str] = ()) -> DataFrame:
    """Per (kind, seq): the file, its landing path and 'skip' when that exact
    path is already landed, else 'land'."""
    seq = sequence_files(classify_files(listed, audio, text, other_suffixes))
    paths = landing_paths(seq).withColumn("landing_path", F.concat(F.lit(root.rstrip("/") + "/"), "path"))
    present = landed_paths.select(F.col("path").alias("landing_path")).distinct().withColumn("_here", F.lit(True))
    return paths.join(present, "landing_path", "left").select(
        "kind", "seq", F.col("id").alias("file_id"), "name", "landing_path",
        F.when(F.col("_here"), F.lit("skip")).otherwise(F.lit("land")).alias("action"),
        "size", "mimeType", "list_pos",
    )


def transfer_summary(spark: SparkSession, statuses: DataFrame) -> DataFrame:
    """Successful and total files per kind plus a grand total; every kind
    appears, and ``run_ok`` says whether everything succeeded.

    ``statuses`` has kind and a boolean ``ok`` per file.
    """
    kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
    per_kind = statuses.groupBy("kind").agg(F.count_if(F.col("ok")).alias("successful"),
                                            F.count(F.lit(1)).alias("total"))
    rows = kinds.join(per_kind, "kind", "left").select(
        "kind", F.coalesce("successful", F.lit(0)).cast("long").alias("successful"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"))
    grand = rows.agg(F.sum("successful").alias("successful"), F.sum("total").alias("total")).select(
        F.lit("total").alias("kind"), F.col("successful").cast("long"), F.col("total").cast("long"))
    ok = grand.select((F.col("successful") == F.col("total")).alias("run_ok"))
    return with_one_row(rows.unionByName(grand), ok)


def plan_source_deletes(plan: DataFrame, delete_audio: bool = False, delete_text: bool = False,
                        delete_other: bool = False) -> DataFrame:
    """Files that may be removed at the source: newly landed ('land'),
    non-empty or native, and the delete flag of their kind is on."""
    flags = {"audio": delete_audio, "text": delete_text, "other": delete_other}
    on = [k for k, v in flags.items() if v]
    cond = (F.col("action") == "land") & ((F.col("size") > 0) | is_native_document(F.col("mimeType")))
    cond = cond & F.col("kind").isin(on) if on else F.lit(False)
    return plan.where(cond).select("kind", "seq", "file_id", "landing_path")


def source_file_ids(paths: DataFrame) -> DataFrame:
    """Drive file id and sequence from ``landing/<seq>_<file id>/<name>``."""
    matched = F.col("path").rlike(LANDED_PATH)
    return paths.select("path").distinct().select(
        "path",
        F.when(matched, F.regexp_extract("path", LANDED_PATH, 1).try_cast("long")).alias("seq"),
        F.when(matched, F.regexp_extract("path", LANDED_PATH, 2)).alias("file_id"),
    )


def drive_progress(listing: DataFrame, listed: DataFrame, landed: DataFrame, known: DataFrame, waiting: DataFrame) -> DataFrame:
    """Per drive file id of ``listing`` or of a landing path: whether it is ``listed``
    now, and how many distinct paths it has landed, processed, still waiting, and
    processed but gone from disk."""
    states = {"landed": landed, "processed": known, "waiting": waiting}
    marks = reduce(DataFrame.union, [df.select("path", F.lit(s).alias("state")).distinct() for s, df in states.items()])
    paths = marks.groupBy("path").agg(*[F.bool_or(F.col("state") == s).alias(s) for s in states])
    matched = paths.where(F.col("path").rlike(LANDED_PATH)).withColumn("file_id", F.regexp_extract("path", LANDED_PATH, 2))
    counts = matched.groupBy("file_id").agg(*[F.count_if(s).alias(s) for s in states],
                                            F.count_if(F.col("processed") & ~F.col("landed")).alias("gone"))
    on_drive = (listing.select("id", F.lit(False).alias("now")).union(listed.select("id", F.lit(True)))
                .where(F.col("id").isNotNull()).groupBy(F.col("id").alias("file_id")).agg(F.bool_or("now").alias("listed")))
    return on_drive.join(counts, "file_id", "full").select(
        "file_id", F.coalesce("listed", F.lit(False)).alias("listed"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*states, "gone")])


def repeated_landings(ids: DataFrame) -> DataFrame:
    """Files landed under more than one sequence folder."""
    return (ids.where(F.col("file_id").isNotNull()).groupBy("file_id")
            .agg(F.count_distinct("seq").alias("folders"), F.sort_array(F.collect_set("path")).alias("paths"))
            .where(F.col("folders") >= 2))


def dedupe_content(files: DataFrame) -> DataFrame:
    """One row per content hash: the smallest path and the number of paths."""
    hashed = files.select("path", F.sha2(F.col("content"), 256).alias("content_hash")).distinct()
    return hashed.groupBy("content_hash").agg(F.min("path").alias("kept_path"),
                                              F.count(F.lit(1)).alias("copies"))


def unprocessed_files(candidates: DataFrame, known: DataFrame, reprocess: bool = False) -> DataFrame:
    """Candidates whose exact path is not yet known."""
    if reprocess:
        return candidates
    return candidates.join(known.select("path"), "path", "left_anti")


def newest_file(candidates: DataFrame) -> DataFrame:
    """The one newest candidate per kind. Audio ranks by (modificationTime,
    ctime with null lowest, lower-cased path); text by (modificationTime,
    length, path). Partial aggregation keeps this one small row per task."""
    audio_key = F.struct(
        F.col("modificationTime").alias("t"), F.col("ctime").isNotNull().alias("has_c"),
        F.col("ctime").alias("c"), F.lit(None).cast("long").alias("n"), F.lower("path").alias("p"),
        F.col("path").alias("q"))
    text_key = F.struct(
        F.col("modificationTime").alias("t"), F.lit(True).alias("has_c"),
        F.lit(None).cast("timestamp").alias("c"), F.col("length").cast("long").alias("n"),
        F.col("path").alias("p"), F.col("path").alias("q"))
    key = F.when(F.col("kind") == "audio", audio_key).otherwise(text_key)
    return candidates.groupBy("kind").agg(
        F.max_by(F.struct("path", "modificationTime"), key).alias("w")
    ).select("kind", "w.path", "w.modificationTime")


def path_titles(paths: DataFrame) -> DataFrame:
    name = file_name(F.col("path"))
    return paths.select("path").distinct().select("path", suffix(name).alias("suffix"),
                                                   title(F.col("path")).alias("title"))


def land_files(plan: DataFrame, content: DataFrame, out_path: str, batch_id: int) -> DataFrame:
    """Store the content of each 'land' row at its landing path.

    ``content`` is (file_id, content) as fetched, once per file. Rows already landed are
    skipped and count as success; empty or missing content fails and is not stored. Stored
    files go to ``out_path`` partitioned by batch, replacing that batch on a replay. Returns
    one status per plan row; the bytes move only once, to where they are stored.
    """
    wanted = plan.where(F.col("action") == "land").select("file_id", F.col("landing_path").alias("path")).distinct()
    stored = f"{out_path.rstrip('/')}/batch_id={int(batch_id)}"
    (content.where(F.length("content") > 0).join(wanted, "file_id")
     .select("path", "content", F.length("content").cast("long").alias("length"))
     .write.mode("overwrite").parquet(stored))
    landed = plan.sparkSession.read.schema("path string").parquet(stored).select(F.col("path").alias("landing_path"), F.lit("landed").alias("_landed"))
    fetched = content.select("file_id", F.lit("empty").alias("_fetched")).distinct()
    status = F.when(F.col("action") == "skip", F.lit("skipped")).otherwise(F.coalesce("_landed", "_fetched", F.lit("not_fetched")))
    return plan.join(landed, "landing_path", "left").join(fetched, "file_id", "left").withColumn("status", status).select(
        "kind", "seq", "file_id", "landing_path", "status", F.col("status").isin("skipped", "landed").alias("ok"))


def rows_exist(probes: DataFrame, target: DataFrame, conditions: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``exists``: whether some ``target`` row equals the probe on every
    (probe column, target column) pair. Nulls never match; no conditions
    gives false. Probes keep their multiplicity: the target is reduced to
    its distinct keys before the join."""
    if not conditions:
        return probes.withColumn("exists", F.lit(False))
    keys = target.select(*[F.col(t).alias(f"_k{i}") for i, (_, t) in enumerate(conditions)]).dropna().distinct()
    cond = [F.col(p) == F.col(f"_k{i}") for i, (p, _) in enumerate(conditions)]
    hit = keys.withColumn("_hit", F.lit(True))
    joined = probes.join(hit, cond, "left")
    return joined.withColumn("exists", F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_hit", *[f"_k{i}" for i in range(len(conditions))])
