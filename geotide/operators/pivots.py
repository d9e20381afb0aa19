"""Hour-of-day matrices on fixed axes (hour x month, four-week cycle, weekday)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hour_spine(spark: SparkSession) -> DataFrame:
    """Hours 0 .. 23, so every matrix has exactly 24 rows."""
    return spark.range(0, 24, 1, 1).select(F.col("id").cast("int").alias("hour"))


def fixed_pivot(counts: DataFrame, row: str, col: str, values: list, names: list[str], value: str = "n") -> DataFrame:
    """Turn ``(row, col, value)`` counts into one column per listed ``col`` value.

    The axis is fixed by ``values`` (not read from the data), so the schema never depends on the
    input; a missing cell is null, not 0.  Conditional aggregation keeps it a single aggregate.
    """
    aggs = [F.max(F.when(F.col(col) == F.lit(v), F.col(value))).alias(name) for v, name in zip(values, names)]
    wide = counts.groupBy(row).agg(*aggs)
    return hour_spine(counts.sparkSession).join(wide, row, "left").select(row, *names)
