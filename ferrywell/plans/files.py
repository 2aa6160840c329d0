"""Drive and landing queries over a folder of input tables (``drive_listing``,
``drive_folders``, ``landed_files``, ``known_sources``, ``mail_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.functions.names import sanitize_name
from ferrywell.operators import files as FO
from ferrywell.operators import mail as M
from ferrywell.session import reliable_checkpoint, scratch_folder
from ferrywell.sources import files as FS
from ferrywell.sources.tables import read_table


def _listed(spark: SparkSession, root: str) -> DataFrame:
    return FS.scan_listing(read_table(spark, root, "drive_listing"), read_table(spark, root, "drive_folders"))


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def _known(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_sources")


def scan_listing(spark: SparkSession, root: str) -> DataFrame:
    return _listed(spark, root)


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    return FO.classify_files(_listed(spark, root)).select("list_pos", "id", "kind")


def sequence_files(spark: SparkSession, root: str) -> DataFrame:
    return FO.sequence_files(FO.classify_files(_listed(spark, root))).select("kind", "list_pos", "id", "seq")


def landing_paths(spark: SparkSession, root: str) -> DataFrame:
    seq = FO.sequence_files(FO.classify_files(_listed(spark, root)))
    return FO.landing_paths(seq).select("kind", "seq", F.col("id").alias("file_id"), "path")


def sanitize_names(spark: SparkSession, root: str) -> DataFrame:
    drive = _listed(spark, root).select(F.lit("drive").alias("profile"), F.col("name").alias("original"))
    mail = M.message_attachments(M.flat_messages(read_table(spark, root, "mail_lines"))).select(
        F.lit("mail").alias("profile"), F.col("filename").alias("original"))
    drive = drive.distinct().withColumn("safe", sanitize_name(F.col("original"), "drive"))
    mail = mail.distinct().withColumn("safe", sanitize_name(F.col("original"), "mail"))
    return drive.unionByName(mail)


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return FO.drive_to_landing(_listed(spark, root), _landed(spark, root))


def _transfers(spark: SparkSession, plan: DataFrame) -> DataFrame:
    return FO.transfer_summary(spark, plan.select("kind", (F.col("action") == "skip").alias("ok")))


def drive_to_landing(spark: SparkSession, root: str, reports_path: str | None = None) -> DataFrame:
    """What to land, and where. The transfer summary and the files that may be deleted
    at the source are written below ``reports_path`` (default: a fresh folder below the
    checkpoint root) as ``transfer_summary`` and ``source_deletes``."""
    plan = reliable_checkpoint(_plan(spark, root))
    reports = reports_path or scratch_folder(spark, "landing-reports")
    _transfers(spark, plan).write.parquet(f"{reports}/transfer_summary")
    FO.plan_source_deletes(plan).write.parquet(f"{reports}/source_deletes")
    return plan.select("kind", "seq", "file_id", "name", "landing_path", "action")


def transfer_summary(spark: SparkSession, root: str) -> DataFrame:
    return _transfers(spark, _plan(spark, root))


def plan_source_deletes(spark: SparkSession, root: str, delete_audio: bool = False,
                        delete_text: bool = False) -> DataFrame:
    return FO.plan_source_deletes(_plan(spark, root), delete_audio, delete_text)


def drive_content(spark: SparkSession, root: str) -> DataFrame:
    """What the drive returned for each file id, once."""
    return read_table(spark, root, "drive_content").select("file_id", "content").dropDuplicates(["file_id"])


def land_files(spark: SparkSession, root: str) -> DataFrame:
    """Land what the drive returned for every 'land' row, into a fresh landing store."""
    return FO.land_files(_plan(spark, root), drive_content(spark, root), scratch_folder(spark, "landing"), batch_id=0)


def source_file_ids(spark: SparkSession, root: str) -> DataFrame:
    paths = _landed(spark, root).select("path").unionByName(_known(spark, root).select("path"))
    return FO.source_file_ids(paths)


def repeated_landings(spark: SparkSession, root: str) -> DataFrame:
    return FO.repeated_landings(FO.source_file_ids(_landed(spark, root).select("path")))


def dedupe_content(spark: SparkSession, root: str) -> DataFrame:
    return FO.dedupe_content(_landed(spark, root))


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return FS.scan_files(_landed(spark, root))


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root).select("path", "kind", "modificationTime", "length")


def unprocessed_files(spark: SparkSession, root: str) -> DataFrame:
    return FO.unprocessed_files(_candidates(spark, root), _known(spark, root)).select("path", "kind")


def drive_progress(spark: SparkSession, root: str) -> DataFrame:
    """How far each drive file has come: listed, landed, processed, waiting or gone."""
    landed, known = _landed(spark, root), _known(spark, root)
    return FO.drive_progress(read_table(spark, root, "drive_listing"), _listed(spark, root), landed, known,
                             FO.unprocessed_files(FS.scan_files(landed), known))


def newest_file(spark: SparkSession, root: str) -> DataFrame:
    return FO.newest_file(FO.unprocessed_files(_candidates(spark, root), _known(spark, root))).select(
        "kind", "path")


def next_audio_file(spark: SparkSession, root: str) -> DataFrame:
    return FO.newest_file(FO.unprocessed_files(_candidates(spark, root), _known(spark, root)))


def path_titles(spark: SparkSession, root: str) -> DataFrame:
    return FO.path_titles(_landed(spark, root))


# Reference SQL (DuckDB dialect, input tables as views under their own
# names) stating what the queries above return, for tests.

SCAN_LISTING_SQL = r"""
WITH rows AS (SELECT DISTINCT * FROM drive_listing WHERE trashed = false),
parents AS (SELECT DISTINCT id, name, mimeType, size, createdTime, modifiedTime, parents,
                   unnest(parents) AS folder_id FROM rows),
placed AS (
  SELECT f.folder_id, f.folder_pos, p.id, p.name, p.mimeType,
         CASE WHEN regexp_full_match(p.size, '[0-9]+') THEN TRY_CAST(p.size AS BIGINT) END AS size,
         p.createdTime, p.modifiedTime
  FROM parents p JOIN drive_folders f ON p.folder_id = f.folder_id)
SELECT row_number() OVER (ORDER BY folder_pos, createdTime NULLS LAST, id, name, modifiedTime) AS list_pos,
       folder_id, folder_pos, id, name, mimeType, size, createdTime, modifiedTime
FROM placed
"""

# Lower-cased text from the last dot of a name; none when the only dot leads.
_SUFFIX = r"lower(nullif(regexp_extract({x}, '^.+(\.[^.]*)$', 1), ''))"

CLASSIFY_FILES_SQL = r"""
WITH listed AS (""" + SCAN_LISTING_SQL + r"""),
s AS (SELECT list_pos, id, mimeType, """ + _SUFFIX.format(x="name") + r""" AS sfx FROM listed)
SELECT list_pos, id, 'audio' AS kind FROM s
 WHERE sfx IN ('.mp3', '.m4a', '.wav', '.ogg', '.flac', '.aac', '.wma')
UNION ALL
SELECT list_pos, id, 'text' AS kind FROM s
 WHERE sfx IN ('.txt', '.docx', '.pdf') OR mimeType IN ('application/vnd.google-apps.document',
       'application/vnd.google-apps.spreadsheet', 'application/vnd.google-apps.presentation')
"""

SEQUENCE_FILES_SQL = r"""
SELECT kind, list_pos, id, row_number() OVER (PARTITION BY kind ORDER BY list_pos) AS seq
FROM (""" + CLASSIFY_FILES_SQL + r""")
"""

SOURCE_FILE_IDS_SQL = r"""
WITH paths AS (SELECT path FROM landed_files UNION SELECT path FROM known_sources)
SELECT path,
  CASE WHEN regexp_full_match(path, 'landing/[0-9]+_[^/]*/[^/]+')
       THEN TRY_CAST(regexp_extract(path, '^landing/([0-9]+)_', 1) AS BIGINT) END AS seq,
  CASE WHEN regexp_full_match(path, 'landing/[0-9]+_[^/]*/[^/]+')
       THEN regexp_extract(path, '^landing/[0-9]+_([^/]*)/', 1) END AS file_id
FROM paths
"""

REPEATED_LANDINGS_SQL = r"""
WITH ids AS (
  SELECT DISTINCT path, TRY_CAST(regexp_extract(path, '^landing/([0-9]+)_', 1) AS BIGINT) AS seq,
         regexp_extract(path, '^landing/[0-9]+_([^/]*)/', 1) AS file_id
  FROM landed_files WHERE regexp_full_match(path, 'landing/[0-9]+_[^/]*/[^/]+'))
SELECT file_id, count(DISTINCT seq) AS folders, list_sort(list(DISTINCT path)) AS paths
FROM ids GROUP BY file_id HAVING count(DISTINCT seq) >= 2
"""

DEDUPE_CONTENT_SQL = r"""
SELECT sha256(content) AS content_hash, min(path) AS kept_path, count(DISTINCT path) AS copies
FROM landed_files GROUP BY sha256(content)
"""

SCAN_FILES_SQL = r"""
WITH f AS (SELECT DISTINCT path, modificationTime, length,
                  """ + _SUFFIX.format(x="regexp_extract(path, '[^/]*$', 0)") + r""" AS sfx
           FROM landed_files)
SELECT path, CASE WHEN sfx IN ('.mp3', '.m4a', '.wav') THEN 'audio' ELSE 'text' END AS kind,
       modificationTime, length
FROM f
WHERE sfx IN ('.mp3', '.m4a', '.wav', '.txt', '.docx', '.pdf')
  AND regexp_full_match(path, 'landing/[^/]*/[^/]*')
"""

UNPROCESSED_FILES_SQL = r"""
SELECT path, kind FROM (""" + SCAN_FILES_SQL + r""") c
WHERE NOT EXISTS (SELECT 1 FROM known_sources k WHERE k.path = c.path)
"""

DRIVE_PROGRESS_SQL = r"""
WITH ids AS (""" + SOURCE_FILE_IDS_SQL + r"""),
p AS (SELECT file_id, path IN (SELECT path FROM landed_files) AS landed, path IN (SELECT path FROM known_sources) AS processed,
             path IN (SELECT path FROM (""" + UNPROCESSED_FILES_SQL + r""")) AS waiting
      FROM ids WHERE file_id IS NOT NULL),
every AS (SELECT id AS file_id FROM drive_listing WHERE id IS NOT NULL UNION SELECT file_id FROM p)
SELECT e.file_id, e.file_id IN (SELECT id FROM (""" + SCAN_LISTING_SQL + r""")) AS listed,
       count(*) FILTER (WHERE landed) AS landed, count(*) FILTER (WHERE processed) AS processed,
       count(*) FILTER (WHERE waiting) AS waiting, count(*) FILTER (WHERE processed AND NOT landed) AS gone
FROM every e LEFT JOIN p ON p.file_id = e.file_id GROUP BY e.file_id
"""

NEXT_AUDIO_FILE_SQL = r"""
WITH c AS (
  SELECT s.path, s.kind, s.modificationTime, s.length, l.ctime
  FROM (""" + SCAN_FILES_SQL + r""") s JOIN landed_files l ON l.path = s.path
  WHERE NOT EXISTS (SELECT 1 FROM known_sources k WHERE k.path = s.path))
SELECT * FROM (
  SELECT 'audio' AS kind, path, modificationTime FROM c WHERE kind = 'audio'
  ORDER BY modificationTime DESC, ctime DESC NULLS LAST, lower(path) DESC, path DESC LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'text' AS kind, path, modificationTime FROM c WHERE kind = 'text'
  ORDER BY modificationTime DESC, length DESC, path DESC LIMIT 1)
"""

NEWEST_FILE_SQL = "SELECT kind, path FROM (" + NEXT_AUDIO_FILE_SQL + ")"

PATH_TITLES_SQL = r"""
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$', 0) AS name FROM landed_files),
s AS (SELECT path, name, nullif(regexp_extract(name, '^.+(\.[^.]*)$', 1), '') AS raw FROM p)
SELECT path, lower(raw) AS suffix,
       left(CASE WHEN raw IS NULL THEN name ELSE left(name, length(name) - length(raw)) END, 255) AS title
FROM s
"""
