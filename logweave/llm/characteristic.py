"""Exact eigenvalues of a symmetric whole-number matrix without negative ones, and their vectors.

The characteristic polynomial is computed modulo many primes, each by a task of its own, and put
together by Chinese remainders, so its coefficients are exact.  All its roots are
real; therefore the sign changes of the polynomial shifted by ``a`` count exactly the roots above ``a``,
repeated ones included.  Bisection with that count gives each root to any precision, and inverse
iteration in decimals the vector that belongs to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Digits of the decimals; roots are found to half as many.
DIGITS = 80


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 3 * 10**9."""
    if n % 2 == 0:
        return n == 2
    odd = (n - 1) // ((n - 1) & (1 - n))
    for base in (2, 3, 5, 7):
        x, rest = pow(base, odd, n), odd
        while rest != n - 1 and x not in (1, n - 1):
            x, rest = x * x % n, rest * 2
        if x != n - 1 and rest % 2 == 0:
            return False
    return True


def primes_for(bound: int) -> list[int]:
    """Primes just below 2**31 whose product is above ``bound``."""
    found, product, n = [], 1, 2 ** 31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``prime``, lowest power first."""
    h = np.array([[x % prime for x in row] for row in matrix], np.int64)
    size = len(h)
    for k in range(1, size - 1):  # similar matrix with zeros below its first subdiagonal
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % prime).sum(axis=1)) % prime
    found = np.zeros((size + 1, size + 1), np.int64)  # row k: polynomial of the leading k x k matrix
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % prime).sum(axis=0)) % prime
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), lowest power first.

    ``matrix`` is symmetric and has no negative eigenvalue, so the coefficients sum in size to
    at most (1 + mean eigenvalue) ** size.
    """
    size = len(matrix)
    if not size:
        return [1]
    mean = -(-sum(matrix[i][i] for i in range(size)) // size)
    primes = primes_for(2 * (1 + mean) ** size)
    shared = spark.sparkContext.broadcast((matrix, primes))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, primes = shared.value
        for batch in batches:
            at = batch.column(0).to_pylist()
            rows = [polynomial_modulo(matrix, primes[i]) for i in at]
            yield pa.RecordBatch.from_arrays([pa.array([primes[i] for i in at], pa.int64()), pa.array(rows, pa.list_(pa.int64()))],
                                             names=["prime", "coefficients"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    product, found = 1, [0] * (size + 1)
    for prime, rest in spark.range(0, len(primes), 1, tasks).mapInArrow(solve, "prime long, coefficients array<long>").collect():
        inverse = pow(product, -1, prime)
        found = [x + product * ((r - x) * inverse % prime) for x, r in zip(found, rest)]
        product *= prime
    return [x - product if 2 * x > product else x for x in found]


def roots_above(polynomial: list[int], numerator: int, bits: int) -> int:
    """How many roots are greater than ``numerator / 2**bits``, which is positive, repeated ones counted each time.

    All roots must be real.
    """
    size = len(polynomial) - 1
    # Roots of the scaled polynomial are those of the given one divided by the border; shift them by one.
    scaled = np.array([c * numerator ** k << bits * (size - k) for k, c in enumerate(polynomial)], object)[::-1]
    for stop in range(size + 1, 1, -1):
        scaled[:stop] = np.add.accumulate(scaled[:stop])
    signs = [x > 0 for x in scaled if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, or all if there are fewer, in falling order, each as often as it occurs."""
    zeros = next(k for k, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    if len(polynomial) == 1:
        return []
    top = abs(polynomial[-2]) + 1  # above the sum of all roots
    bits = int(DIGITS / 2 * 3.33)
    found = []
    for k in range(1, min(count, len(polynomial) - 1) + 1):
        low, high, places = 0, top, 0  # at least k roots above low, fewer above high, both over 2**places
        while high - low > 1 or low.bit_length() < bits:
            if high - low == 1:
                low, high, places = low * 2, high * 2, places + 1
            middle = (low + high) // 2
            if roots_above(polynomial, middle, places) >= k:
                low = middle
            else:
                high = middle
        with localcontext(prec=2 * DIGITS):
            found.append(Decimal(low + high) / 2 ** (places + 1))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray, least: Decimal) -> np.ndarray:
    """Solution of a system of decimals; pivots of zero become ``least``."""
    rows, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        pivot = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or least
        rows[k + 1:, k:] -= (rows[k + 1:, k] / rows[k, k])[:, None] * rows[k, k:]
    for k in range(size - 1, -1, -1):
        rows[k, size] = (rows[k, size] - rows[k, k + 1:size].dot(rows[k + 1:, size])) / rows[k, k]
    return rows[:, size]


def unit_vectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each of the falling ``roots``, as rows; all are at right angles."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        whole = np.array([[Decimal(x) for x in row] for row in matrix], object).reshape(size, size)
        found: list[np.ndarray] = []
        for root in roots:
            moved = whole.copy()
            moved[np.arange(size), np.arange(size)] -= root
            # Any start will do that isn't at right angles to the vector looked for.
            x = np.array([Decimal(1 + (i * i + 7 * len(found) * i) % 101) for i in range(size)], object)
            for _ in range(3):
                x = _solve(moved, x, root.scaleb(-DIGITS // 2))
                for _ in range(2):
                    x = x / x.dot(x).sqrt()
                    for other in found:
                        x = x - other * x.dot(other)
                x = x / x.dot(x).sqrt()
            found.append(x)
        return np.array(found, float).reshape(len(roots), size)
