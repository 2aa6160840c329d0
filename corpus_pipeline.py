"""From raw documents to a sharded training corpus, in five stages.

Each stage takes the documents that the one before it kept. Its result is written as
Parquet and read again, so a lost executor costs no more than a part of one stage.

Null, empty and blank texts fail the quality rules; texts of any length are judged whole.
Of repeated rows one stays. Further columns of the documents, whatever their names, come
out as they went in; only one called ``shard`` is renamed to ``own_shard``. An empty table
gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrywell.llm.columns import with_other_columns
from ferrywell.llm.decontaminate import remove_contaminated
from ferrywell.llm.mixing import mix_sources
from ferrywell.llm.quality import keep_good
from ferrywell.llm.sharding import shard_of
from ferrywell.llm.simhash import keep_representatives
from ferrywell.session import scratch_folder
from ferrywell.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return with_other_columns(docs, keep_good)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return with_other_columns(docs, keep_representatives)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    items = read_table(spark, sf_dir, "benchmark")
    return with_other_columns(docs, lambda d: remove_contaminated(d, items))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the tokens, as near to the target weights as they allow; each
    document at most once, so that no duplicates come back."""
    return with_other_columns(docs, lambda d: mix_sources(d, share=0.9, epochs=1))


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ``shard`` of eight."""
    return with_other_columns(docs, lambda d: d.withColumn("shard", shard_of([F.col("doc_id")], [1.0] * 8)), added=["shard"])


STAGES = [("quality", good_documents), ("near duplicates", distinct_documents), ("decontamination", clean_documents),
          ("mixing", mixed_documents), ("sharding", sharded_documents)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; intermediate tables go to the
    shared scratch folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
