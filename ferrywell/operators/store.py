"""Plain-Parquet tables written one batch at a time.

Every table lives in ``<root>/<name>/`` and is partitioned by ``batch_id``. A
batch's rows are computed against the state *before* that batch (partitions
with a smaller id) and written to their own partition, replacing it. Hence a
replayed batch rewrites the same rows, whether the earlier attempt finished or
stopped between two tables, and no table needs a transaction log.

Keyed tables (threads) are upsert logs: a batch writes the merged rows of the
keys it touched, and the current table is the newest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _missing(error: AnalysisException) -> bool:
    """Whether a table has no files yet; any other fault must not pass for an empty table."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if not _missing(error):
                raise
            return self.spark.createDataFrame([], f"{schema}, batch_id long")

    def rows(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """All rows of an append table, optionally only from batches < ``before``."""
        df = self._read(name, schema)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")

    def batch(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """The rows one batch wrote to a table."""
        return self._read(name, schema).where(F.col("batch_id") == batch_id).drop("batch_id")

    def latest(self, name: str, schema: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
        """Newest row per key of an upsert log."""
        df = self._read(name, schema)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        newest = df.groupBy(*keys).agg(F.max("batch_id").alias("_newest"))
        return df.join(newest, list(keys)).where(F.col("batch_id") == F.col("_newest")).drop(
            "_newest", "batch_id")

    def write(self, name: str, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Replace the ``batch_id`` partition of table ``name`` with ``df``, which may
        be empty, in folders by ``partition_by``."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path(name)}/batch_id={int(batch_id)}")

    def batches(self, name: str) -> list[int]:
        """Ids of the batches already written to a table (a small list)."""
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if not _missing(error):
                raise
            return []
        return sorted(r["batch_id"] for r in df.select("batch_id").distinct().collect())
