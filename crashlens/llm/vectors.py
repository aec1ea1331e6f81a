"""Embeddings as vectors of whole numbers, whose sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOUBLE_BITS = 53  # doubles hold all whole numbers of so many bits


def usable(vector: Column) -> Column:
    """Whether ``vector`` is neither null nor empty and every entry is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vector: Column, scale: float) -> Column:
    """The entries of ``vector`` as doubles, times ``scale`` and rounded down to longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def common_length(df: DataFrame, vector: str) -> int:
    """The length that most vectors have, the smallest on ties; 0 without rows."""
    return df.agg(F.mode(F.size(vector), deterministic=True)).first()[0] or 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of lists of ``length`` numbers as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def largest(values: np.ndarray) -> int:
    """The largest absolute value, as a Python integer."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def exact_product(a: np.ndarray, b: np.ndarray, bound: int | None = None) -> np.ndarray:
    """The matrix product of whole numbers without rounding.

    ``bound`` limits the sum of absolute products in a cell.  While it has at
    most 53 bits, doubles carry the integers, which is fastest; beyond that
    Python's integers of any width do.
    """
    if bound is None:
        bound = largest(a) * largest(b) * a.shape[1]
    if bound.bit_length() <= _DOUBLE_BITS:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.astype(object)
