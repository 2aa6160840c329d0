"""Gap-free row numbers over data of any size and skew.

A window without a partition, or partitioned by a handful of values, sends
every row to one task. Instead the rows are range-partitioned on the sort
key, sorted within partitions and checkpointed, which fixes each row's
partition and offset. Per-partition counts (one small row per partition) give
each partition's starting number; a group's start is its smallest number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywell.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row offset in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str,
                within: Sequence[str] | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` over all rows, or within each
    group of the ``within`` columns. ``order`` should be a total order (end it
    with a unique key) so that the numbers are deterministic."""
    group_cols = list(within or [])
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    fixed = reliable_checkpoint(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid") - F.shiftleft(part, _LOCAL_BITS)
    counts = fixed.groupBy(part.alias("_p")).count().collect()  # one row per partition
    sizes = {r["_p"]: r["count"] for r in counts}
    offsets, running = [], 0
    for p in sorted(sizes):
        offsets.append((p, running))
        running += sizes[p]
    starts = df.sparkSession.createDataFrame(offsets, "_p long, _offset long")
    numbered = (fixed.withColumn("_p", part).join(F.broadcast(starts), "_p")
                .withColumn(name, F.col("_offset") + local + 1).drop("_p", "_offset"))
    if group_cols:
        starts = numbered.groupBy(*group_cols).agg(F.min(name).alias("_start")).select(
            *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], "_start")
        cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
        numbered = (numbered.join(starts, cond)
                    .withColumn(name, F.col(name) - F.col("_start") + 1)
                    .drop("_start", *[f"_g{i}" for i in range(len(group_cols))]))
    return numbered.drop("_rid").withColumn(name, F.col(name).cast("long"))
