"""Sinks: transcription results as JSON lines, and relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def result_lines(results: DataFrame) -> DataFrame:
    """One JSON text per result (file, response_json, error): the response
    itself for a success, ``{"error", "file", "success": false}`` for a
    failure. Non-ASCII text is kept as is."""
    failure = F.to_json(F.struct(F.col("error").alias("error"), F.col("file").alias("file"),
                                 F.lit(False).alias("success")))
    ok = F.col("error").isNull() & F.col("response_json").isNotNull()
    return results.select("file", ok.alias("success"),
                          F.when(ok, F.col("response_json")).otherwise(failure).alias("line"))


def write_transcripts(results: DataFrame, out_root: str, batch_id: str, run_stamp: str) -> str:
    """Write one JSON line per result under ``<out_root>/batch=<batch_id>``.

    Earlier results are never overwritten: when that folder already exists,
    the new results go to ``batch=<batch_id>-<run_stamp>`` instead. Returns
    the folder written.
    """
    lines = result_lines(results).select("line")
    target = f"{out_root.rstrip('/')}/batch={batch_id}"
    try:
        lines.write.mode("errorifexists").text(target)
    except AnalysisException as e:
        if e.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        target = f"{target}-{run_stamp}"
        lines.write.mode("errorifexists").text(target)
    return target


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000,
                partitions: int | None = None) -> None:
    """Append rows to a relational table, ``batch_size`` rows per insert
    batch and one connection per partition; ``partitions`` caps the number
    of concurrent connections."""
    out = df if partitions is None else df.coalesce(partitions)
    (out.write.mode("append").option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties))


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Read a query's result. With ``partition_column``, the read is split
    into ``partitions`` ranges between ``lower`` and ``upper``, one
    connection each."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
