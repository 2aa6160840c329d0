"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywell.session import reliable_checkpoint, scratch_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``, where ``root`` is the
    smallest node it can reach.

    Alternates two steps until the links no longer change: every node hands the
    smallest node it knows to its larger neighbours, then to its smaller ones.
    What is left is one star per component. Neighbourhoods are reduced to their
    minimum, and that is stored before it is joined: adaptive execution can then
    split the links of a node that has very many.
    """
    stars = _written(_downward(links))
    state = _digest(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = reliable_checkpoint(both.groupBy("a").agg(F.min("b").alias("m")))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = reliable_checkpoint(larger.distinct())
        least = reliable_checkpoint(larger.groupBy("a").agg(F.min("b").alias("m")))
        smaller = (larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least.select("a", F.col("m").alias("b"))))
        stars = _written(smaller.distinct())
        before, state = state, _digest(stars)
        if state == before:
            break
    roots = stars.select("b").distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))


def _written(links: DataFrame) -> DataFrame:
    """``links`` as a table in the shared scratch folder.

    Spark takes the product of both sides for the size of a join, and a checkpoint keeps
    that estimate. Over the rounds its digits double until planning stalls; a table has
    the size of its files.
    """
    folder = scratch_folder(links.sparkSession, "links")
    links.write.parquet(folder)
    return links.sparkSession.read.schema(links.schema).parquet(folder)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _digest(stars: DataFrame) -> tuple[int, int]:
    """The number of links and a sum over them that any change alters."""
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]
