"""Non-negative factors of a large sparse matrix kept as rows ``(row keys, column keys, value)``.

The matrix is approximated by the product of a row table and a column table of a few non-negative numbers each,
absent entries counting as zeros.  The tables are fitted in turn: with one fixed, every line of the other
depends only on its own weighted sums over the matrix and on one small product table of ``rank x rank`` numbers.
Only that product reaches the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import write_and_read

# The line update runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Passes over the components of a line in each step.
SWEEPS = 10


def _best_lines(lines: np.ndarray, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Lines moved towards the least squares solution, one component at a time, never below zero."""
    for _ in range(SWEEPS):
        for k in np.flatnonzero(products.diagonal() > 0):
            lines[:, k] = np.maximum(lines[:, k] + (sums[:, k] - lines @ products[:, k]) / products[k, k], 0)
    return lines


def _fit(matrix: DataFrame, value: str, fixed: DataFrame, fixed_keys: list[str], own: DataFrame | None, keys: list[str], rank: int) -> DataFrame:
    names = [f"f{k}" for k in range(rank)]
    flat = fixed.agg(*(F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in names for b in names)).first()
    products = np.array(flat, float).reshape(rank, rank)
    sums = matrix.join(fixed, fixed_keys).groupBy(*keys).agg(*(F.sum(F.col(value) * F.col(n)).alias(f"sum_{n}") for n in names))
    before = sums.join(own, keys) if own else sums.select("*", *(F.lit(0.0).alias(n) for n in names))
    kept = StructType([sums.schema[c] for c in keys])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, totals = (np.stack([np.array(batch.column(f"{p}{n}")) for n in names], 1) for p in ("", "sum_"))
            made = _best_lines(lines, totals, products)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), *(pa.array(made[:, k]) for k in range(rank))], [*keys, *names])
    schema = StructType([*kept.fields, *StructType.fromDDL(", ".join(f"{n} double" for n in names)).fields])
    return before.mapInArrow(update, schema)


def nonnegative_factorization(matrix: DataFrame, rows: list[str], columns: list[str], value: str, path: str,
                              rank: int = 5, iterations: int = 10) -> tuple[DataFrame, DataFrame]:
    """(row table, column table): the keys and ``f0 .. f<rank-1>``, written below ``path``.

    Values must not be negative, and keys not null.  The start depends on the column keys only, so equal input gives
    equal factors up to rounding.  Each step is written and read again, over the tables of two steps before."""
    start = (((F.pmod(F.xxhash64(*columns, F.lit(k)), F.lit(1000)) + 1) / 1000.0).alias(f"f{k}") for k in range(rank))
    right, left = write_and_read(matrix.select(*columns).distinct().select(*columns, *start), f"{path}/columns-1"), None
    for i in range(iterations):
        left = write_and_read(_fit(matrix, value, right, columns, left, rows, rank), f"{path}/rows-{i % 2}")
        right = write_and_read(_fit(matrix, value, left, rows, right, columns, rank), f"{path}/columns-{i % 2}")
    return left, right
