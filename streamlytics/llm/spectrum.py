"""Leading eigenpairs of an integer scatter matrix by way of its exact polynomial.

The characteristic polynomial has whole coefficients, too long for any machine
word. So it is computed modulo many primes, each a small task of its own, and put
together by Chinese remainders. The eigenvalues are its real roots, isolated by
exact counts of sign changes; so close ones are told apart from equal ones. Each
component then solves a system that is singular but for the last digits of its
eigenvalue.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

ROOT_BITS, WORK_BITS = 128, 384  # fractional bits of eigenvalues, and of the systems solved
Polynomial = list[int]  # coefficients, the constant first


def primes_below(start: int) -> Iterator[int]:
    """Primes under ``start`` <= 2**31 in falling order, by a test that is exact in this range."""
    for n in range(start - 1 | 1, 2, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if n < start and all(
            (x := pow(base, odd, n)) in (1, n - 1) or any(
                (x := x * x % n) == n - 1 for _ in range(twos - 1))
            for base in (2, 3, 5, 7) if n != base
        ):
            yield n


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p``, by reduction to Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)  # of the leading blocks, one after another
    minors[0, 0] = 1
    for k in range(d):
        under = [1, *accumulate((int(h[i + 1, i]) for i in range(k - 1, -1, -1)), lambda a, b: a * b % p)]
        share = h[:k + 1, k] * np.array(under[::-1]) % p
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (share[:, None] * minors[:k + 1] % p).sum(axis=0)) % p
    return minors[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> Polynomial:
    """Exact coefficients of det(x - matrix) for a matrix of Python integers without
    negative eigenvalues; one row and one small task for each prime."""
    d, trace = len(matrix), int(np.trace(matrix))
    # The size of any coefficient, by the inequality of means over the eigenvalues.
    bound, primes, product = (2 + trace // d) ** d, [], 1
    for p in primes_below(2**31):
        if product > 2 * bound:
            break
        primes.append(p)
        product *= p
    shared = spark.sparkContext.broadcast(matrix)

    def reduce_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(shared.value, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("p"), pa.array(found, pa.list_(pa.int64()))], ["p", "coefficients"])

    images = (spark.createDataFrame([(p,) for p in primes], "p long")
              .mapInArrow(reduce_all, "p long, coefficients array<long>").collect())
    lifts = [(rest := product // p) * pow(rest, -1, p) for p, _ in images]
    joined = [sum(lift * c for lift, c in zip(lifts, column, strict=True)) % product
              for column in zip(*(coefficients for _, coefficients in images), strict=True)]
    return [c - product if 2 * c > product else c for c in joined]


def roots_above(polynomial: Polynomial, at: int) -> int:
    """How many roots exceed ``at``, if all roots are real: the sign changes around it."""
    shifted = list(polynomial)
    for low in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, low - 1, -1):
            shifted[i] += at * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: Polynomial, k: int) -> list[int]:
    """The k largest positive roots with repeats, in units of 2**-ROOT_BITS, rounded up."""
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(polynomial)]
    top = -scaled[-2] + 1 if degree else 1  # the sum of all roots
    counts = {0: roots_above(scaled, 0), top: 0}
    found = []
    for place in range(1, min(k, counts[0]) + 1):
        low = max(at for at, above in counts.items() if above >= place)
        high = min(at for at, above in counts.items() if above < place)
        more, fewer = counts[low], counts[high]
        while high - low > 1:
            middle = (low + high) // 2
            if more - fewer > 1:
                above = counts[middle] = roots_above(scaled, middle)
            else:  # one root left: the sign tells on which side it is
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = more if value and (value < 0) == more % 2 else fewer
            if above >= place:
                low, more = middle, above
            else:
                high, fewer = middle, above
        found.append(high)
    return found


def _solve(system: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a system in units of 2**-WORK_BITS, by elimination with row exchange."""
    rows = np.column_stack([system, right])
    d = len(rows)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1  # the eigenvalue is met exactly
        factor = (rows[k + 1:, k] << WORK_BITS) // rows[k, k]
        rows[k + 1:, k:] -= factor[:, None] * rows[k, k:] >> WORK_BITS
    solution = np.zeros(d, object)
    for k in reversed(range(d)):
        rest = rows[k, d] - ((rows[k, k + 1:d] * solution[k + 1:]).sum() >> WORK_BITS)
        solution[k] = (rest << WORK_BITS) // rows[k, k]
    return solution


def _unit(vector: np.ndarray) -> np.ndarray:
    length = isqrt(int((vector * vector).sum())) or 1
    return (vector << WORK_BITS) // length


def leading_components(spark: SparkSession, matrix: np.ndarray, k: int) -> list[tuple[float, np.ndarray]]:
    """Share of the trace and unit eigenvector of the k largest positive eigenvalues.

    ``matrix`` is symmetric, of Python integers, without negative eigenvalues.
    There are fewer than k if the rank is lower. An eigenvalue that comes several
    times gets as many orthogonal vectors.
    """
    trace = int(np.trace(matrix)) if len(matrix) else 0
    if not trace:
        return []
    found: list[tuple[int, np.ndarray]] = []
    random = np.random.default_rng(0)
    identity = np.diag([1] * len(matrix)).astype(object)
    for root in largest_roots(characteristic_polynomial(spark, matrix), k):
        # Scaled by the trace, so that all entries are at most 1.
        system = ((matrix << WORK_BITS) - identity * (root << WORK_BITS - ROOT_BITS)) // trace
        vector = _unit(random.integers(1, 2**31, len(matrix)).astype(object))
        for _ in range(2):
            vector = _unit(_solve(system, vector))
            for other, held in found:
                if other == root:
                    vector = vector - ((vector * held).sum() * held >> 2 * WORK_BITS)
            vector = _unit(vector)
        found.append((root, vector))
    return [(root / (trace << ROOT_BITS), np.array([v / 2**WORK_BITS for v in vector]))
            for root, vector in found]


