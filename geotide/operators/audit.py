"""Data-quality audits of a table: duplicates, nulls and NaNs, usable values per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def duplicate_audit(df: DataFrame, id_col: str) -> DataFrame:
    """One row: total_rows, null_ids, distinct_ids, duplicate_rows, exact_repeats.

    Exact repeats compare whole rows with null equal to null and NaN equal to NaN (Spark's
    grouping semantics).  One shuffle groups identical rows (combined map-side first); the id
    figures are then taken from that much smaller grouped table.
    """
    groups = df.groupBy(*[F.col(_quote(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    idc = F.col(_quote(id_col))
    agg = groups.agg(
        F.sum("_copies").alias("total_rows"),
        F.sum(F.when(idc.isNull(), F.col("_copies")).otherwise(0)).alias("null_ids"),
        F.count_distinct(idc).alias("distinct_ids"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("null_ids"), F.lit(0)).cast("bigint")
    return agg.select(
        total.alias("total_rows"),
        nulls.alias("null_ids"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
        (total - nulls - F.col("distinct_ids")).cast("bigint").alias("duplicate_rows"),
        (total - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
    )


def _stack(pairs: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """``stack`` expression turning one wide row into one row per (label, values...)."""
    args = []
    for label, values in pairs:
        args.append(F.lit(label))
        args.extend(values)
    return F.stack(F.lit(len(pairs)), *args).alias(*names)


def null_audit(df: DataFrame) -> DataFrame:
    """One row per column: nulls, nans (0 for non-floating columns) and total rows.

    A single aggregation pass computes every counter; ``stack`` turns the wide row into rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(_quote(c))
        aggs.append(F.sum(col.isNull().cast("long")).alias(f"_n{i}"))
        nan = F.isnan(col) if _is_float(df, c) else F.lit(False)
        aggs.append(F.sum(F.coalesce(nan, F.lit(False)).cast("long")).alias(f"_x{i}"))
    wide = df.agg(*aggs)
    pairs = [(c, [F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint"),
                  F.coalesce(F.col(f"_x{i}"), F.lit(0)).cast("bigint")]) for i, c in enumerate(df.columns)]
    return wide.select(_stack(pairs, ["column", "nulls", "nans"]), F.col("_rows").alias("rows"))


def usable(df: DataFrame, name: str) -> Column:
    """True where the column is neither null nor NaN."""
    col = F.col(_quote(name))
    if _is_float(df, name):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def non_null_by(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Per value of ``key``, one row per column with the count of usable (non-null, non-NaN) values."""
    aggs = [F.sum(usable(df, c).cast("long")).alias(f"_u{i}") for i, c in enumerate(df.columns)]
    wide = df.withColumn("_key", key).groupBy("_key").agg(*aggs)
    pairs = [(c, [F.col(f"_u{i}").cast("bigint")]) for i, c in enumerate(df.columns)]
    return wide.select(F.col("_key").alias(key_name), _stack(pairs, ["column", "non_null"]))
