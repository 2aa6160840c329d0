"""Session helpers: shared checkpoint folder and scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and the tables that jobs write for later stages go
    below it, so that a lost executor never takes state with it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current if configured is None else configured
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # In local mode driver and executors share one machine, so a fresh
        # temporary folder is shared by construction.
        configured = tempfile.mkdtemp(prefix="ferrywell-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ferrywell-{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's cores when its scan yields fewer
    partitions than there are cores (a small file with one row group), so
    that the costly per-row work after it runs in parallel. Inputs with
    enough partitions, which is every large input, pass through unchanged
    and without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal_evenly(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` evenly over at least as many partitions as the
    cluster has cores, for work on each row that costs far more than a shuffle.
    Unlike :func:`spread` this does not trust the number of partitions: a large
    file with one row group is read in many, of which one has all rows."""
    return df.repartition(max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism))


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of ``one_row``, a global aggregate, to every row of
    ``df``. A global aggregate has exactly one row, so broadcasting it is
    safe at any scale, and no row of ``df`` moves."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


# Largest configuration table (labels, folders, prices) that joins broadcast.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a bounded count proves it has at most
    ``max_rows`` rows; otherwise ``df`` unchanged, so the join shuffles
    (and adaptive execution can still split skewed keys). Used for the small
    side of joins whose other side can hold hot keys, such as message links
    to the INBOX label."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
