"""Message volume over time: dense daily and weekly series, trailing sums, volume gate, histograms.

All of these work on *aggregated* series (one row per day or week), whose size is bounded by the
time span, never by the number of messages.  The raw table is touched only by one partially
aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_index, day_to_date, week_index, week_start


def counts_by(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Rows per value of ``key`` (a shuffle of one small row per key and map task)."""
    return df.select(key.alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def densify(counts: DataFrame, key: str) -> DataFrame:
    """Fill every integer key between the smallest and largest present with ``n = 0``.

    The key range comes from a one-row aggregate exploded with ``sequence``; nothing is
    collected to the driver.
    """
    span = (counts.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
            .select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias(key)))
    return span.join(counts, key, "left").fillna({"n": 0})


def day_counts_dense(posts: DataFrame) -> DataFrame:
    """Rows per UTC day index, zero-filled between the first and last day: ``day, date, n``."""
    daily = counts_by(posts, day_index(F.col("epoch_s")), "day")
    return densify(daily, "day").select("day", day_to_date(F.col("day")).alias("date"), "n")


def week_counts_dense(posts: DataFrame) -> DataFrame:
    """Rows per Monday-based week, zero-filled: ``week, week_start, n``."""
    weekly = counts_by(posts, week_index(F.col("epoch_s")), "week")
    return densify(weekly, "week").select("week", week_start(F.col("week")).alias("week_start"), "n")


def trailing_sum(daily: DataFrame, days: int = 31) -> DataFrame:
    """Add ``trailing`` = sum of ``n`` over days ``d - days`` .. ``d - 1`` to a dense daily series.

    Each day's count is shifted forward to the ``days`` following days and summed per target day,
    so the computation is an ordinary distributed aggregation rather than a single-partition
    window over the whole series.
    """
    shifted = (daily.select("day", F.col("n").alias("m"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("k"))
               .select((F.col("day") + F.col("k")).alias("day"), "m")
               .groupBy("day").agg(F.sum("m").alias("trailing")))
    return (daily.join(shifted, "day", "left")
            .select("day", "date", "n", F.coalesce(F.col("trailing"), F.lit(0)).cast("bigint").alias("trailing")))


def valid_days(trailing: DataFrame, min_total: int) -> DataFrame:
    """Days whose trailing volume is strictly above ``min_total``, excluding the last day of the
    series (a forecast there could not be checked)."""
    last_day = trailing.agg(F.max("day")).scalar()
    return (trailing.filter((F.col("day") < last_day) & (F.col("trailing") > F.lit(min_total)))
            .select("day", "date", "trailing"))


def histogram(values: DataFrame, col: str, bins: int, count_name: str, times: str | None = None) -> DataFrame:
    """Equal-width histogram of ``col`` in exactly ``bins`` bins over ``[min, max]``.

    Bin ``b`` covers ``lo + (b-1)w <= x < lo + bw``, the last bin also holding ``x = max``; when
    all values are equal the range is ``lo +- 0.5``.  Empty bins are present with count 0.
    ``times`` names a column that tells how often a row counts.
    """
    stats = (values.agg(F.min(col).cast("double").alias("lo0"), F.max(col).cast("double").alias("hi0"))
             .select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
             .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins)))
    x = F.col(col).cast("double")
    # lo and w are scalar subqueries over the one-row stats, evaluated once per query.
    lo, w = stats.select("lo").scalar(), stats.select("w").scalar()
    guess = F.floor((x - lo) / w).cast("int") + 1
    # Correct the float division by one against the exact edge formula, then close the last bin.
    guess = (F.when(x < lo + (guess - 1).cast("double") * w, guess - 1)
             .when(x >= lo + guess.cast("double") * w, guess + 1).otherwise(guess))
    binned = (values.filter(F.col(col).isNotNull()).select(col, (F.col(times) if times else F.lit(1)).alias("_times"))
              .select(F.least(F.greatest(guess, F.lit(1)), F.lit(bins)).alias("bin"), "_times")
              .groupBy("bin").agg(F.sum("_times").alias(count_name)))
    edges = stats.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "w")
    return (edges.join(binned, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("w")).alias("left"),
                    (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("right"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))
