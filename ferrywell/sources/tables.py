"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as one row per line: ``(path, line_no, modified, value)``.

    ``line_no`` is 1-based within each file and ``modified`` is the file's
    modification time. A final line break does not start another line, and a
    CR before a line break is dropped. Each file is read whole by one task so
    that line numbers are exact; line-oriented exports are expected to be
    many files of bounded size.
    """
    whole = F.regexp_replace(F.col("value"), "\r?\n$", "")
    raw = (spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(paths)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_modification_time").alias("modified"),
                   F.posexplode(F.split(whole, "\n")).alias("pos", "value")))
    return raw.select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "modified",
                      F.regexp_replace("value", "\r$", "").alias("value"))


def read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files whole, one row each: ``(path, modificationTime, value)``,
    the text kept byte for byte (saved speech-to-text responses)."""
    return (spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(paths)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modificationTime"), "value"))
