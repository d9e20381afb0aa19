from geotide.operators.volume import histogram


def test_counted_values_equal_repeated_rows(spark):
    counted = [(0.0, 3), (0.5, 1), (2.0, 4)]
    rows = spark.createDataFrame([(v,) for v, n in counted for _ in range(n)], "v double")
    short = spark.createDataFrame(counted, "v double, n long")
    assert histogram(short, "v", 4, "rows", times="n").collect() == histogram(rows, "v", 4, "rows").collect()
