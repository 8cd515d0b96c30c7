"""Exact eigenvalues and eigenvectors of a symmetric integer matrix without negative eigenvalues.

1. The characteristic polynomial is found modulo many primes, by reduction to Hessenberg form,
   and put together by Chinese remaindering. Its whole-number coefficients are exact.
2. All roots are real, so the polynomial shifted to ``a`` has as many sign changes as there are
   roots above ``a``. Halving intervals by that count isolates each root; halving by the sign
   alone then narrows it to ``EXTRA_BITS`` binary places.
3. With the root on its diagonal the matrix has a null space. Inverse iteration in fixed-point
   numbers of ``PLACES`` binary places finds it; equal roots get orthogonal vectors.

The work grows with the number of rows only: some 3 seconds for 64.
"""

from __future__ import annotations

from fractions import Fraction
from math import isqrt

import numpy as np

#: Binary places of the roots, and of the numbers that eigenvectors are computed with.
EXTRA_BITS, PLACES = 192, 320


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide all numbers below 3,215,031,751."""
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        for _ in range(twos - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` whose product has more than ``bits`` bits."""
    found, product, n = [], 1, limit
    while product.bit_length() <= bits:
        n -= 1
        if _is_prime(n):
            found.append(n)
            product *= n
    return found


def _inverses(base: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The inverse of each number modulo its prime."""
    return np.array([pow(int(b), -1, int(p)) for b, p in zip(base, primes)], dtype=np.int64)


def hessenberg(a: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """For each prime, a similar matrix that is zero below its first subdiagonal."""
    a, every = a.copy(), np.arange(len(primes))
    p = primes[:, None]
    for m in range(1, a.shape[1] - 1):
        pivot = m + np.argmax(a[:, m:, m - 1] != 0, axis=1)
        a[every, m], a[every, pivot] = a[every, pivot], a[every, m]
        a[every, :, m], a[every, :, pivot] = a[every, :, pivot], a[every, :, m]
        head = a[:, m, m - 1]
        factors = a[:, m + 1:, m - 1] * _inverses(np.where(head == 0, 1, head), primes)[:, None] % p
        a[:, m + 1:] = (a[:, m + 1:] - factors[:, :, None] * a[:, m, None, :] % p[:, :, None]) \
            % p[:, :, None]
        for j in range(factors.shape[1]):
            a[:, :, m] = (a[:, :, m] + a[:, :, m + 1 + j] * factors[:, j, None]) % p
    return a


def _polynomial_modulo(h: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomials, constant term first."""
    n, p = h.shape[1], primes[:, None]
    done = [np.ones((len(primes), 1), dtype=np.int64)]
    for k in range(n):
        new = np.zeros((len(primes), k + 2), dtype=np.int64)
        new[:, 1:] = done[k]
        new[:, :-1] = (new[:, :-1] - h[:, k, k, None] * done[k]) % p
        below = np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            factor = below * h[:, i, k] % primes
            new[:, :i + 1] = (new[:, :i + 1] - factor[:, None] * done[i]) % p
        done.append(new)
    return done[n]


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """The whole-number coefficients of ``det(x - matrix)``, constant term first, for a symmetric
    matrix without negative eigenvalues."""
    n = len(matrix)
    mean = sum(matrix[i][i] for i in range(n)) // n + 1
    # Coefficients are sums of products of eigenvalues, largest when all are equal.
    primes = primes_below(1 << 31, n * ((mean + 1).bit_length() + 1) + 2)
    flat = np.array(matrix, dtype=object)
    modulo = np.array(primes, dtype=np.int64)
    residues = np.stack([(flat % p).astype(np.int64) for p in primes])
    columns = _polynomial_modulo(hessenberg(residues, modulo), modulo).T.tolist()
    found, product = [0] * (n + 1), 1
    for i, p in enumerate(primes):
        inverse = pow(product % p, -1, p)
        found = [c + product * ((column[i] - c) * inverse % p)
                 for c, column in zip(found, columns)]
        product *= p
    return [c - product if c > product // 2 else c for c in found]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots lie above ``at``, for a polynomial whose roots are all real."""
    shifted = polynomial[:]
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The ``most`` largest roots above 0, falling, repeated ones each time; in units of
    ``2 ** -EXTRA_BITS``, rounded down."""
    degree = len(polynomial) - 1
    fine = [c << EXTRA_BITS * (degree - i) for i, c in enumerate(polynomial)]
    top = 1 << (-polynomial[-2]).bit_length() + EXTRA_BITS if degree else 1
    roots: list[int] = []
    # Intervals (low, high] with the number of roots above both ends; the highest come first.
    waiting = [(0, top, _roots_above(fine, 0), 0)]
    while waiting and len(roots) < most:
        low, high, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if high - low == 1:
            roots += [low] * inside
        elif inside == 1:
            # Above the root the sign is that of the number of roots further up.
            positive = above_high % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(fine, middle)
                if value == 0 or (value > 0) == positive:
                    high = middle
                else:
                    low = middle
            roots.append(low)
        else:
            middle = (low + high) // 2
            above = _roots_above(fine, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots[:most]


def _solver(matrix: np.ndarray):
    """Solves ``matrix @ x = b`` in fixed-point numbers by elimination with row exchanges."""
    a, n = matrix.copy(), len(matrix)
    order, factors = [], []
    for k in range(n):
        best = k + max(range(n - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]] = a[[best, k]]
        if a[k, k] == 0:
            a[k, k] = 1
        f = (a[k + 1:, k] << PLACES) // a[k, k]
        a[k + 1:, k:] -= f[:, None] * a[k, k:] >> PLACES
        order.append(best)
        factors.append(f)

    def solve(b: np.ndarray) -> np.ndarray:
        b = b.copy()
        for k in range(n):
            b[[k, order[k]]] = b[[order[k], k]]
            b[k + 1:] -= factors[k] * b[k] >> PLACES
        for k in range(n - 1, -1, -1):
            b[k] = (b[k] << PLACES) // a[k, k]
            b[:k] -= a[:k, k] * b[k] >> PLACES
        return b

    return solve


def _unit(x: np.ndarray) -> np.ndarray:
    length = isqrt(sum(int(v) ** 2 for v in x))
    return np.array([(int(v) << PLACES) // length for v in x], dtype=object)


def null_vectors(matrix: list[list[int]], root: int, copies: int) -> list[list[float]]:
    """``copies`` orthogonal unit eigenvectors of one root, which is in units of
    ``2 ** -EXTRA_BITS``."""
    n = len(matrix)
    shifted = np.array([[v << PLACES for v in row] for row in matrix], dtype=object)
    shifted[np.arange(n), np.arange(n)] -= root << PLACES - EXTRA_BITS
    solve = _solver(shifted)
    starts = np.random.default_rng(1).integers(1, 1 << 30, (copies, n))
    found: list[np.ndarray] = []
    for start in starts.tolist():
        x = _unit(np.array(start, dtype=object))
        for _ in range(3):
            x = _unit(solve(x))
            for other in found:
                x = x - (other * (int((x * other).sum()) >> PLACES) >> PLACES)
            x = _unit(x)
        found.append(x)
    return [[float(Fraction(int(v), 1 << PLACES)) for v in x] for x in found]


def leading_eigenpairs(matrix: list[list[int]], most: int) -> list[tuple[Fraction, list[float]]]:
    """The largest eigenvalues above 0 of a symmetric integer matrix that has no negative ones,
    falling, each with a unit eigenvector."""
    if not matrix or not any(matrix[i][i] for i in range(len(matrix))):
        return []
    roots = largest_roots(characteristic_polynomial(matrix), most)
    pairs = []
    for root in dict.fromkeys(roots):
        vectors = null_vectors(matrix, root, roots.count(root))
        pairs += [(Fraction(root, 1 << EXTRA_BITS), vector) for vector in vectors]
    return pairs
