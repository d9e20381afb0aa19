from geotide.sources.tables import spread


def test_spread_only_when_fewer_splits_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1).selectExpr("id", "id % 3 AS k")
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(spread_out.collect()) == sorted(narrow.collect())
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
