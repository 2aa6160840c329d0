import os

import corpus_pipeline
from ferrywell.sources.tables import read_table


def test_stages_follow_each_other(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, root, "documents")
    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*docs.columns, "shard"]
    assert 0 < result.count() == result.select("doc_id").distinct().count() < docs.count()
    assert result.select(*docs.columns).exceptAll(docs).isEmpty()


def test_empty_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.createDataFrame([], read_table(spark, root, "documents").schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_all_columns_pass_every_stage(spark, data_dir):
    """Made-up columns with the names that the operators use themselves, one of them null."""
    root = os.path.join(data_dir, "sf0.001")
    names = ["epoch", "_row", "shard", "_key", "_n_words", "a.b"]
    docs = read_table(spark, root, "documents")
    long = docs.where("length(text) > 2000").limit(1).selectExpr("10000000L doc_id", "repeat(concat(text, ' '), 1000) text", "lang", "source", "n_chars")
    docs = docs.union(long).selectExpr("*", "doc_id as epoch", "doc_id as _row", "doc_id as shard", "cast(null as string) as _key", "doc_id as _n_words", "doc_id as `a.b`")
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, root)
        rows = kept.collect()
        own = kept.columns[:len(docs.columns)]
        assert [c.replace("own_", "") for c in own] == docs.columns and rows
        for r in rows:
            values = dict(zip(docs.columns, r))
            assert all(values[c] == (None if c == "_key" else r["doc_id"]) for c in names)
