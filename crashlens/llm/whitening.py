"""Whitening embeddings: uncorrelated components of unit variance, from exact integer statistics."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import vectors
from crashlens.llm.polynomials import characteristic_polynomial, largest_roots, null_vectors
from crashlens.llm.storage import stored

_LONG_MAX = 2**63 - 1


def _products(rows: DataFrame, column: str, length: int, origin: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of every two entries of (1, vector - origin).

    Each partition sends one number for each pair, so nothing grows with the
    rows.  Whole numbers are summed exactly, others as doubles.
    """
    exact = origin.dtype.kind == "i"

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = vectors.matrix(batch.column(0), length) - origin
                values = np.concatenate((np.ones((len(values), 1), values.dtype), values), 1)
                part = vectors.exact_product(values.T, values).astype(object) if exact else values.T @ values
                total = part if total is None else total + part
        if total is not None:
            cells = [Decimal(int(x)) for x in total.flat] if exact else total.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size, dtype=np.int32)),
                 pa.array(cells, pa.decimal128(38) if exact else pa.float64())], ["cell", "value"]
            )

    kind = "decimal(38,0)" if exact else "double"
    sums = rows.select(column).mapInArrow(products, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value"))
    result = np.zeros((length + 1) ** 2, object if exact else np.float64)
    for cell, value in sums.collect():
        result[cell] = int(value) if exact else value
    return result.reshape(length + 1, length + 1)


def _deviations(steps: np.ndarray, n: int, rest: list[int]) -> list[int | None]:
    """For each row the sum of (n * step - rest) ** 2, exactly; None where a long can't hold it."""
    rest = np.array(rest, object)
    bound = n * vectors.largest(steps) + vectors.largest(rest)
    if bound**2 * len(rest) <= _LONG_MAX:
        return ((n * steps - rest.astype(np.int64)) ** 2).sum(1).tolist()
    sums = ((steps.astype(object) * n - rest) ** 2).sum(1)
    return [int(x) if x <= _LONG_MAX else None for x in sums]


def whiten(df: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vector`` holds longs.  There is a row for each vector and each of the
    first ``components`` principal components, numbered from 1 by falling
    variance.  ``whitened`` is the vector less the mean of all ``n`` vectors,
    projected on the component and divided by its standard deviation;
    ``explained`` is the component's share of the total variance.
    ``deviation`` is the sum over all entries of (n * entry - total) ** 2, or
    null where a long is too small for it.  ``identity_error`` is the largest
    difference between the covariance of the whitened columns, measured over
    all rows, and the identity.

    Sums and products over the rows are exact integers that Spark adds up.
    The characteristic polynomial of their scatter matrix is exact too, so
    close or equal variances and directions without any are told apart.
    Directions without variance give no component: a table of equal vectors,
    a single vector and an empty table give no rows.  Null or empty vectors,
    those with null entries and those of another length than most take no
    part.  Repeated rows count and return as often as they occur.
    """
    rows = stored(
        df.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
        .where(vectors.usable(F.col("vector"))),
        "vectors",
    )
    length = vectors.common_length(rows, "vector")
    rows = rows.where(F.size("vector") == length)
    # Any vector serves as origin, as differences have the same scatter; small ones are quick to multiply.
    first = rows.select("vector").first()
    origin = np.array(first[0] if first else [], np.int64)
    sums = _products(rows, "vector", length, origin)
    n = int(sums[0, 0])
    scatter = [[int(n * sums[i, j] - sums[0, i] * sums[0, j]) for j in range(1, length + 1)]
               for i in range(1, length + 1)]
    trace = sum(scatter[i][i] for i in range(length))
    axes, explained = [], []
    for numerator, bits, copies in largest_roots(characteristic_polynomial(df.sparkSession, scatter), components):
        variance = Fraction(numerator, 2**bits * n * n)
        copies = min(copies, components - len(axes))
        for axis in null_vectors(scatter, numerator, bits, copies):
            axes.append(np.array(axis) / float(variance) ** 0.5)
            explained.append(float(variance * n * n / trace))
    centre = [round(Fraction(int(s), n)) for s in sums[0, 1:]] if n else []
    rest = [int(s) - n * c for s, c in zip(sums[0, 1:], centre)]
    whitened = _project(rows, origin + np.array(centre, np.int64), n, rest, np.array(axes).reshape(len(axes), length))
    whitened = stored(whitened, "whitened")
    error = 0.0
    if axes:
        spread = _products(whitened, "whitened", len(axes), np.zeros(len(axes))) / n
        covariance = spread[1:, 1:] - np.outer(spread[0, 1:], spread[0, 1:])
        error = float(np.abs(covariance - np.eye(len(axes))).max())
    shares = F.array(*(F.lit(x) for x in explained)).cast("array<double>")
    return (
        whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
    )


def _project(rows: DataFrame, centre: np.ndarray, n: int, rest: list[int], axes: np.ndarray) -> DataFrame:
    """``vec_id``, ``deviation`` and the whitened vector; the mean is ``centre`` + ``rest`` / ``n``."""
    fraction = np.array([r / n for r in rest])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = vectors.matrix(batch.column(1), len(centre)) - centre
            values = (steps - fraction) @ axes.T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_deviations(steps, n, rest), pa.int64()),
                 pa.array(list(values), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"]
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")
