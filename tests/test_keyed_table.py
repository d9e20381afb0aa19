"""Merges into a table that is split by key."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from geotide.sources import keyed_table
from geotide.sources.keyed_table import KeyedTable

SCHEMA = "k long, v int"


def _greatest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


@pytest.fixture
def opened(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    return lambda: KeyedTable(spark, f"{tmp_path}/table", "k", schema, _greatest, buckets=8)


def _values(table):
    return {r.k: r.v for r in table.rows().collect()}


def test_any_order_of_batches_gives_the_same_rows(spark, opened):
    rnd = random.Random(2)
    rows = [(rnd.choice([None, *range(40)]), rnd.randint(0, 99)) for _ in range(300)]
    table = opened()
    for i in (2, 0, 1):
        assert table.merge(spark.createDataFrame(rows[i::3], SCHEMA), f"batch {i}")
    assert _values(table) == {k: max(v for key, v in rows if key == k) for k, _ in rows if k is not None}
    assert not opened().merge(spark.createDataFrame([(1, 1000)], SCHEMA), "batch 2")


def test_one_row_rewrites_one_bucket(spark, opened, tmp_path):
    table = opened()
    table.merge(spark.createDataFrame([(k, 0) for k in range(100)], SCHEMA), "all")
    before = table.folders()
    assert len(before) == 8
    table.merge(spark.createDataFrame([(5, 7)], SCHEMA), "one")
    changed = [bucket for bucket, folder in table.folders().items() if folder != before[bucket]]
    assert len(changed) == 1 and _values(table) == {k: 7 if k == 5 else 0 for k in range(100)}
    assert not Path(f"{tmp_path}/table/{before[changed[0]]}").exists()
    assert _values(opened()) == _values(table)


def test_a_merge_stopped_before_its_list_changes_nothing(spark, opened, monkeypatch):
    table = opened()
    table.merge(spark.createDataFrame([(1, 1), (2, 1)], SCHEMA), "first")
    stopped = opened()
    monkeypatch.setattr(stopped, "_list", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopped.merge(spark.createDataFrame([(1, 5)], SCHEMA), "second")
    assert _values(opened()) == {1: 1, 2: 1}
    assert opened().merge(spark.createDataFrame([(1, 5)], SCHEMA), "second")
    assert _values(opened()) == {1: 5, 2: 1}


def test_an_empty_table_and_an_empty_batch(spark, opened):
    table = opened()
    assert table.rows().count() == 0
    table.merge(spark.createDataFrame([(None, 3)], SCHEMA), "no keys")
    assert table.rows().count() == 0 and table.merges == 1


def test_two_runs_at_once_do_not_lose_a_merge(spark, opened):
    first, second = opened(), opened()
    first.merge(spark.createDataFrame([(1, 1)], SCHEMA), "a")
    with pytest.raises(RuntimeError):
        second.merge(spark.createDataFrame([(2, 2)], SCHEMA), "b")
    assert _values(opened()) == {1: 1}


def test_a_large_bucket_gets_new_rows_as_a_layer(spark, opened, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SMALL_BUCKET_BYTES", 0, raising=False)
    monkeypatch.setattr(keyed_table, "MOST_LAYERS", 3, raising=False)
    table, want = opened(), {k: 5 for k in range(100)}
    table.merge(spark.createDataFrame(list(want.items()), SCHEMA), "all")
    before = table.folders()
    sizes = []
    for i, row in enumerate([(5, 7), (5, 6), (5, 9), (5, 1)]):
        table.merge(spark.createDataFrame([row], SCHEMA), f"one {i}")
        want[5] = max(want[5], row[1])
        assert _values(table) == _values(opened()) == want and table.rows().count() == 100
        bucket, = (b for b, folder in table.folders().items() if folder != before[b])
        sizes.append(spark.read.parquet(f"{tmp_path}/table/{table.folders()[bucket]}").count())
    assert sizes[:2] == [1, 1] and sizes[2] > 1 and sizes[3] == 1
    assert not Path(f"{tmp_path}/table/{before[bucket]}").exists()
