"""Sharding by rendezvous hashing.

Every record draws a waiting time for each shard from a hash of its key and the
shard's number, exponential with the shard's weight as rate, and goes to the shard
with the shortest. Shares follow the weights. A new shard only adds a draw, so the
records that move all move into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrywell.session import reliable_checkpoint
from ferrywell.sources.tables import read_table

_ROW_BITS = 33  # monotonically_increasing_id has the partition above these bits


def shard_of(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, 0 and up, of a record with these keys; a null is a key like any
    other. ``weights`` are positive, one per shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    waits = []
    for i, weight in enumerate(weights):
        # 53 bits of the hash, as a number between 0 and 1 that is neither.
        uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(i)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        waits.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"), F.lit(i).alias("shard")))
    return F.array_min(F.array(*waits))["shard"]


def add_slots(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``: 0, 1, ... without a gap in each ``shard``.

    The rows are stored first, so that numbers survive a lost executor. Each task
    numbers what one stored partition has of a shard; where it starts comes from the
    counts of the partitions before it. No task gets a whole shard.
    """
    stored = reliable_checkpoint(placed.withColumn("_row", F.monotonically_increasing_id()))
    stored = stored.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("shard", "_part").agg(F.count("*").alias("_n")).select(
        "shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = stored.withColumn("_at", F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")))
    return (numbered.join(starts, ["shard", "_part"])
            .withColumn("slot", (F.col("_start") + F.col("_at") - 1).cast("long")).drop("_row", "_part", "_start", "_at"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every row's shard, its slot there, and its shard if there were one more.

    ``size`` is the text's bytes in UTF-8 plus 1 and ``text_crc32`` their checksum; a
    null text has no bytes. Rows with the same doc_id share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = [F.col("doc_id")]
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("key").alias("law"), shard_of(key, [1.0] * shards).alias("shard"),
                         shard_of(key, [1.0] * (shards + 1)).alias("grown_shard"))
    return add_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt over eight equal shards."""
    return shard_documents(read_table(spark, root, "documents"))
