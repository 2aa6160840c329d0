import pytest

from ferrywell.operators.store import BatchStore


def test_an_empty_result_clears_its_batch(spark, tmp_path):
    store, schema = BatchStore(spark, str(tmp_path)), "id long"
    assert store.rows("t", schema).isEmpty() and store.batches("t") == []
    store.write("t", spark.range(3), 1)
    store.write("t", spark.range(5), 2)
    store.write("t", spark.range(0), 1)
    assert store.batch("t", schema, 1).isEmpty()
    assert store.rows("t", schema).count() == 5


def test_only_a_missing_table_is_empty(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part-0.parquet").write_text("damaged on purpose")
    with pytest.raises(Exception):
        BatchStore(spark, str(tmp_path)).rows("t", "id long").count()
