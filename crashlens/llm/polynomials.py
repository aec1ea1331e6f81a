"""Exact characteristic polynomials of integer matrices, their roots and null spaces.

The matrices are symmetric without negative eigenvalues, as scatter matrices
are, so all roots are real and none is negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_ROOT_BITS = 140  # leading bits found of each root
_DIGITS = 70  # decimal digits carried when solving for null vectors
_PRIMES_A_TASK = 16


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every odd n from 11 to 2**31."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x != 1 and all(pow(x, 2**i, n) != n - 1 for i in range(twos)):
            return False
    return True


def _primes(product_bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has at least ``product_bits`` bits."""
    found, candidate = [], 2**31 - 1
    while len(found) * 30 < product_bits:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def characteristic_mod(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo each prime, constant term first.

    The matrix is brought to Hessenberg form by similar matrices, for all
    primes at once, and the polynomials of its leading blocks follow from
    each other.
    """
    size, count = len(matrix), len(primes)
    h = np.array([[[x % p for x in row] for row in matrix] for p in primes], np.int64).reshape(count, size, size)
    p, each = np.array(primes, np.int64)[:, None, None], np.arange(count)
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(1)
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1]
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1]
        inverse = [pow(int(x), -1, q) if x else 0 for x, q in zip(h[:, k + 1, k], primes)]
        factor = h[:, k + 2 :, k] * np.array(inverse)[:, None] % p[:, 0]
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, None, k + 1]) % p
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None] % p).sum(2)) % p[:, 0]
    blocks = np.zeros((size + 1, count, size + 1), np.int64)
    blocks[0, :, 0] = 1
    for k in range(size):
        blocks[k + 1, :, 1:] = blocks[k, :, :-1]
        chain = np.ones((count, 1), np.int64)
        for i in range(k, -1, -1):
            weight = h[:, i, k, None] * chain % p[:, 0]
            blocks[k + 1] = (blocks[k + 1] - weight * blocks[i]) % p[:, 0]
            chain = chain * h[:, i, i - 1, None] % p[:, 0] if i else chain
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The coefficients of det(xI - matrix), constant term first, by Chinese remaindering.

    Spark deals the primes to tasks.  What comes back is one number for each
    coefficient and prime, which depends on the matrix alone.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # All coefficients together are at most the product of 1 + eigenvalue; one bit more for the sign.
    primes = _primes(size * (1 + trace // max(size, 1) + 1).bit_length() + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [primes[i] for i in batch.column(0).to_pylist()]
            for at in range(0, len(chosen), _PRIMES_A_TASK):
                part = chosen[at : at + _PRIMES_A_TASK]
                rows = characteristic_mod(matrix, part).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["prime", "coefficients"]
                )

    tasks = -(-len(primes) // _PRIMES_A_TASK)
    reduced = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "prime long, coefficients array<long>")
    values, modulus = [0] * (size + 1), 1
    for prime, remainders in reduced.collect():
        inverse = pow(modulus, -1, prime)
        values = [v + modulus * ((r - v) * inverse % prime) for v, r in zip(values, remainders)]
        modulus *= prime
    return [v - modulus if 2 * v > modulus else v for v in values]


def _scaled(coefficients: list[int], bits: int) -> list[int]:
    """The polynomial whose roots are 2**bits times as large, highest power first."""
    top = len(coefficients) - 1
    return [c << bits * (top - i) for i, c in zip(range(top, -1, -1), reversed(coefficients))]


def _roots_above(coefficients: list[int], point: int, bits: int) -> int:
    """How many roots exceed point / 2**bits, repeated ones counted as often as they occur.

    With real roots only, that is exactly the number of sign changes among
    the coefficients of the polynomial moved to that point.
    """
    moved = _scaled(coefficients, bits)
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += point * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(coefficients: list[int], point: int, bits: int) -> int:
    value = 0
    for c in _scaled(coefficients, bits):
        value = value * point + c
    return value


def _narrowed(coefficients: list[int], low: int, high: int, bits: int) -> tuple[int, int]:
    """The only root in (low, high] / 2**bits, by halving with the sign of the polynomial."""
    above = _value(coefficients, high, bits)
    if above == 0:
        return high, bits
    while low.bit_length() < _ROOT_BITS or high - low > 1:
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        value = _value(coefficients, middle, bits)
        if value == 0:
            return middle, bits
        if (value > 0) == (above > 0):
            high = middle
        else:
            low = middle
    return high, bits


def largest_roots(coefficients: list[int], count: int) -> list[tuple[int, int, int]]:
    """The largest positive roots as (numerator, bits, times it occurs), falling, for ``count`` in all.

    A root is numerator / 2**bits to 140 leading bits.  Roots that agree in
    all of them are taken for one.  The last may occur more often than asked.
    """
    while coefficients and coefficients[0] == 0:
        coefficients = coefficients[1:]  # roots that are exactly zero
    degree = len(coefficients) - 1
    if degree < 1 or count < 1:
        return []
    high = 1 << (-coefficients[-2]).bit_length()  # the sum of the roots
    found, left = [], [(0, high, 0, degree, 0)]
    while left and sum(f[2] for f in found) < count:
        low, high, bits, above_low, above_high = left.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if inside == 1:
            found.append((*_narrowed(coefficients, low, high, bits), 1))
        elif high - low == 1 and low.bit_length() >= _ROOT_BITS:
            found.append((high, bits, inside))
        else:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            above = _roots_above(coefficients, middle, bits)
            left += [(low, middle, bits, above_low, above), (middle, high, bits, above, above_high)]
    return found


def _triangular(matrix: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Gaussian elimination in place: factors below the diagonal, and the row chosen in each step."""
    tiny = max(abs(x) for x in matrix.flat) * Decimal(10) ** -_DIGITS or Decimal(1)
    chosen = []
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(np.abs(matrix[k:, k])))
        matrix[[k, pivot]] = matrix[[pivot, k]]
        chosen.append(pivot)
        if abs(matrix[k, k]) < tiny:
            matrix[k, k] = tiny
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.multiply.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return matrix, chosen


def _solve(factors: np.ndarray, chosen: list[int], right: np.ndarray) -> np.ndarray:
    x = right.copy()
    for k, pivot in enumerate(chosen):
        x[k], x[pivot] = x[pivot], x[k]
    for k in range(len(x)):
        x[k + 1 :] -= factors[k + 1 :, k] * x[k]
    for k in range(len(x) - 1, -1, -1):
        x[k] /= factors[k, k]
        x[:k] -= factors[:k, k] * x[k]
    return x


def null_vectors(matrix: list[list[int]], numerator: int, bits: int, copies: int) -> list[list[float]]:
    """Unit vectors, orthogonal to each other, that ``matrix`` stretches by the root.

    Inverse iteration in 70-digit arithmetic: each solution of the nearly
    singular system lies in the null space of matrix - root, but for errors
    far below double precision.
    """
    with localcontext(prec=_DIGITS, Emax=10**9, Emin=-(10**9)):
        size = len(matrix)
        moved = np.array([[Decimal(x) for x in row] for row in matrix], object)
        moved[np.diag_indices(size)] -= Decimal(numerator) / Decimal(2**bits)
        factors, chosen = _triangular(moved)
        found = []
        for copy in range(copies):
            vector = np.array([Decimal(1 + (7 * i + 3 * copy) % 11) for i in range(size)], object)
            vector[copy] += 20
            for _ in range(3):
                for _ in range(2):  # twice, as the first pass leaves rounding errors
                    for other in found:
                        vector = vector - other * (vector @ other)
                vector = _solve(factors, chosen, vector / (vector @ vector).sqrt())
            for _ in range(2):
                for other in found:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return [[float(x) for x in v] for v in found]
