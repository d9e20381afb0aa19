"""Running sums per group in two levels, so that no task sorts a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def sums_below(rows: DataFrame, by: str, order: str, values: list[str], ranges: int | None = None) -> DataFrame:
    """``rows`` with ``<value>_below`` and ``<value>_total`` for each of ``values``.

    ``_below`` sums the rows of the same ``by`` with a smaller ``order``, ``_total`` all rows of that ``by``.
    ``order`` is a number, at most once per ``by``; null is the smallest and NaN the greatest.  The numbers
    are cut into ``ranges`` (by default the session's shuffle partitions) of about equal row counts: each
    range is summed by itself, and the short table of range sums gives what lies below it."""
    spark = rows.sparkSession
    shared_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.checkpoint()
    number = F.col(order).cast("double")
    shares = [i / ranges for i in range(1, ranges)]
    edges = sorted(set(rows.select(number.alias("v")).approxQuantile("v", shares, 0.25 / ranges))) if shares else []
    cut = F.array(*map(F.lit, edges)).cast("array<double>")
    # Out of a generator, as the optimizer would copy the search into a filter on the range sums.
    ranged = rows.withColumn("_range", F.explode(F.array(F.size(F.filter(cut, lambda edge: edge <= number)))))
    group = Window.partitionBy(by)
    sums = ranged.groupBy(by, "_range").agg(*(F.sum(v).alias(v) for v in values)).select(
        F.col(by).alias("_by"), F.col("_range").alias("_at"),
        *((F.sum(v).over(group.orderBy("_range")) - F.col(v)).alias(f"_{v}_before") for v in values),
        *(F.sum(v).over(group).alias(f"{v}_total") for v in values))
    so_far = Window.partitionBy(by, "_range").orderBy(order)
    return (ranged.withColumns({f"_{v}_in": F.sum(v).over(so_far) - F.col(v) for v in values})
            .join(sums, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_range") == F.col("_at")))
            .withColumns({f"{v}_below": F.col(f"_{v}_before") + F.col(f"_{v}_in") for v in values})
            .select(*rows.columns, *(f"{v}_{part}" for v in values for part in ("below", "total"))))
