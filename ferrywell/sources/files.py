"""Drive listings and landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.functions.names import file_name, path_depth, suffix
from ferrywell.operators.numbering import number_rows
from ferrywell.session import broadcast_if_small
from ferrywell.sources.tables import read_lines

AUDIO_SCAN_SUFFIXES = [".mp3", ".m4a", ".wav"]
TEXT_SCAN_SUFFIXES = [".txt", ".docx", ".pdf"]


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files below ``root`` as ``binaryFile`` rows (path, modificationTime,
    length, content). Spark's scan skips empty files and names starting with
    '_' or '.', so callers that need those pass a file table instead."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
            .withColumn("ctime", F.lit(None).cast("timestamp")))


LISTING_SCHEMA = ("id string, name string, mimeType string, size string, createdTime timestamp, "
                  "modifiedTime timestamp, parents array<string>, trashed boolean")


def read_drive_listing(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A drive listing export (JSON lines of file resources) with a fixed
    schema; fields a resource lacks are null."""
    return spark.read.schema(LISTING_SCHEMA).json(paths)


def read_manifests(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Manifest files as ``(path, line_no, value)``, one row per line."""
    return read_lines(spark, paths).select("path", "line_no", "value")


def scan_listing(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """Untrashed direct children of the configured folders, numbered by
    (folder order, creation time with nulls last, id).

    A file in two configured folders appears once per folder. The folder
    table is a configuration list, broadcast after a bounded count proves it
    small; most files sit in one folder, so a shuffle join would put them in
    one task.
    """
    rows = listing.dropDuplicates().where(F.col("trashed") == F.lit(False))
    per_folder = rows.select("*", F.explode(F.array_distinct("parents")).alias("folder_id"))
    cfg = broadcast_if_small(folders.select("folder_id", "folder_pos"))
    placed = per_folder.join(cfg, "folder_id").select(
        "folder_id", "folder_pos", "id", "name", "mimeType",
        F.when(F.col("size").rlike(r"^[0-9]+\z"), F.col("size").try_cast("long")).alias("size"),
        "createdTime", "modifiedTime",
    )
    order = [F.col("folder_pos").asc(), F.col("createdTime").asc_nulls_last(), F.col("id").asc(),
             F.col("name").asc_nulls_last(), F.col("modifiedTime").asc_nulls_last()]
    numbered = number_rows(placed, order, "list_pos")
    return numbered.select("list_pos", "folder_id", "folder_pos", "id", "name", "mimeType", "size",
                           "createdTime", "modifiedTime")


def scan_files(files: DataFrame, root: str = "landing", recursive: bool = False,
               audio: Sequence[str] = tuple(AUDIO_SCAN_SUFFIXES),
               text: Sequence[str] = tuple(TEXT_SCAN_SUFFIXES)) -> DataFrame:
    """Landed files that are audio or text candidates, with their ``kind``
    and every input column (content included, so extraction needs no join).

    By default only files exactly one folder below ``root`` count; recursive
    mode takes any depth. Suffixes compare case-insensitively. Paths are
    unique in a file listing, so no de-duplication (and no shuffle) is done.
    """
    prefix = root.rstrip("/") + "/"
    base = files if "ctime" in files.columns else files.withColumn("ctime", F.lit(None).cast("timestamp"))
    depth = path_depth(F.col("path")) - (len(prefix.split("/")) - 1)
    under = F.col("path").startswith(prefix)
    depth_ok = (depth >= 1) if recursive else (depth == 2)
    sfx = suffix(file_name(F.col("path")))
    kind = (F.when(sfx.isin(list(audio)), F.lit("audio"))
            .when(sfx.isin(list(text)), F.lit("text")))
    return base.where(under & depth_ok & kind.isNotNull()).withColumn("kind", kind)
