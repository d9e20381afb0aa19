from geotide.operators.keys import dense_ids


def test_dense_ids_are_dense_unique_and_stable(spark):
    # Repeated keys (one key holds a third of the rows) and null keys.
    rows = [("hot", 1)] * 300 + [(f"k{i % 250}", i % 3) for i in range(600)] + [(None, 1), (None, None), ("x", None)]
    df = spark.createDataFrame(rows, "a string, b int")
    a = {(r.a, r.b): r.id for r in dense_ids(df, ["a", "b"], buckets=8).collect()}
    b = {(r.a, r.b): r.id for r in dense_ids(df.repartition(7), ["a", "b"], buckets=8).collect()}
    assert a == b
    assert set(a) == set(rows)
    assert sorted(a.values()) == list(range(len(set(rows))))


def test_dense_ids_single_bucket_is_key_order(spark):
    df = spark.createDataFrame([("c",), ("a",), ("b",), ("a",)], "t string")
    got = {r.t: r.tid for r in dense_ids(df, ["t"], "tid", buckets=1).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}
