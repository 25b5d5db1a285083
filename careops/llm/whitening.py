"""Whitening of embeddings by exact principal components.

Vectors become whole numbers first, so that their scatter matrix is an exact
integer matrix, summed by many tasks. Only this matrix, of a size set by the number of
dimensions, is solved for its components:

1. Its characteristic polynomial is found modulo many primes, each prime in a task of
   its own, by reduction to Hessenberg form, and joined by Chinese remaindering.
2. All roots of it are real, so by Descartes' rule the sign changes of the polynomial moved by t
   count the roots above t exactly. Halving an interval by that count isolates a root to any precision.
3. Inverse iteration near a root, in decimals long enough for close roots, gives its component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Context, Decimal, localcontext
from fractions import Fraction
from itertools import combinations_with_replacement
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.sources.durable import durable

SCALE = 256  # steps of a whole number between 0 and 1
_BITS = 80  # precision of a root, relative to its size
_DIGITS = 120  # of the decimals used to solve for components
_BLOCK = 4096  # vectors multiplied at once


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 3.4e14."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7, 11, 13, 17):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes just under 2^31 whose product is greater than `bound`."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """Coefficients, constant first, of det(xI - matrix) modulo a prime under 2^31."""
    h = np.array([[v % prime for v in row] for row in matrix], np.int64)
    size = len(h)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        p = k + pivots[0]
        h[[k, p]] = h[[p, k]]
        h[:, [k, p]] = h[:, [p, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    # Each leading block's polynomial follows from those of the smaller ones.
    blocks = [np.array([1] + [0] * size, np.int64)]
    for k in range(size):
        new = (np.roll(blocks[k], 1) - h[k, k] * blocks[k]) % prime
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % prime
            if not below:
                break
            new = (new - int(h[i, k]) * below % prime * blocks[i]) % prime
        blocks.append(new)
    return blocks[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, constant first, for an integer matrix without negative roots."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # A coefficient is a sum of products of roots, greatest if all roots are equal.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_beyond(2 * bound)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, prime) for prime in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(found, pa.list_(pa.int64()))], ["prime", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(
        run, "prime long, rest array<long>").collect()
    product, total = 1, [0] * (size + 1)
    for prime, rest in rows:
        step = pow(product, -1, prime)
        total = [t + product * ((r - t) * step % prime) for t, r in zip(total, rest)]
        product *= prime
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], at: Fraction) -> int:
    """How many roots of a polynomial with real roots only lie above a point, repeated ones counted."""
    moved, power = [], 1
    for c in reversed(polynomial):  # the root's denominator is cleared, so all stays whole
        moved.append(c * power)
        power *= at.denominator
    for end in range(len(moved) - 1, 0, -1):
        for i in range(1, end + 1):
            moved[i] += at.numerator * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots, falling, repeated ones repeated, to 80 binary digits each."""
    positive, found = roots_above(polynomial, Fraction(0)), []
    top = Fraction(1 << max(-polynomial[-2], 1).bit_length())  # the sum of all roots is below it
    for number in range(1, min(count, positive) + 1):
        high, low = found[-1][0] if found else top, Fraction(0)
        if found and roots_above(polynomial, high) >= number:
            found.append(found[-1])
            continue
        while high - low > high / (1 << _BITS):
            # Far from the root, halve its size; near it, the interval.
            middle = high / 2 if low == 0 else (low + high) / 2
            if roots_above(polynomial, middle) >= number:
                low = middle
            else:
                high = middle
        found.append((low, high))
    return [(low + high) / 2 for low, high in found]


def components(matrix: list[list[int]], roots: list[Fraction]) -> np.ndarray:
    """A unit vector for each root, one in each row; equal roots get vectors at right angles."""
    size, found = len(matrix), []
    with localcontext(Context(prec=_DIGITS)):
        exact = np.array([[Decimal(v) for v in row] for row in matrix], object)
        for root in roots:
            # A step beside the root keeps the system solvable.
            near = Decimal(root.numerator) / root.denominator * (1 + Decimal(2) ** -(_BITS - 4))
            lower, order = exact.copy(), np.arange(size)
            lower[order, order] -= near
            for k in range(size - 1):
                p = k + int(np.argmax(np.abs(lower[k:, k])))
                lower[[k, p]], order[[k, p]] = lower[[p, k]], order[[p, k]]
                lower[k + 1:, k] /= lower[k, k]
                lower[k + 1:, k + 1:] -= np.outer(lower[k + 1:, k], lower[k, k + 1:])
            vector = np.array([Decimal(1) / (i + 2 + len(found)) for i in range(size)], object)
            for _ in range(4):
                vector = vector[order]
                for k in range(1, size):
                    vector[k] -= lower[k, :k] @ vector[:k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - lower[k, k + 1:] @ vector[k + 1:]) / lower[k, k]
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(found), size)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: for each pair (i, j) the sum of products; for (i, -1) the sum; for (-1, -1) the number."""
    number, sums, products = 0, 0, 0
    for batch in batches:
        for at in range(0, len(batch), _BLOCK):
            x = _matrix(batch["x"].slice(at, _BLOCK))
            if -(1 << 20) < x.min() and x.max() < 1 << 20:  # doubles hold every sum of a block exactly
                block, square = x.sum(axis=0), (x.T.astype(float) @ x.astype(float)).astype(np.int64)
            else:
                x = x.astype(object)
                block, square = x.sum(axis=0), x.T @ x
            number, sums, products = number + len(x), sums + block.astype(object), products + square.astype(object)
    if number:
        values = {(-1, -1): number} | {(i, -1): v for i, v in enumerate(sums)}
        values |= {(i, j): products[i, j] for i, j in combinations_with_replacement(range(len(sums)), 2)}
        halves = [[Decimal(int(v) >> 64) for v in values.values()], [Decimal(int(v) % (1 << 64)) for v in values.values()]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(k, pa.int32()) for k in zip(*values)] + [pa.array(h, pa.decimal128(38, 0)) for h in halves],
            ["i", "j", "high", "low"])


def scatter_matrix(fit: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number n of vectors x, their sums S, and n * sum(x x') - S S', which is n^2 times their covariance."""
    rows = fit.select("x").mapInArrow(_sums, "i int, j int, high decimal(38,0), low decimal(38,0)").groupBy(
        "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    found = {(r.i, r.j): (int(r.high) << 64) + int(r.low) for r in rows}
    number, size = found.get((-1, -1), 0), max((i for i, _ in found), default=-1) + 1
    sums = [found[i, -1] for i in range(size)]
    return number, sums, [[number * found[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(size)]
                          for i in range(size)]


def _whiten(number: int, sums: Iterable[int], axes: np.ndarray):
    """Adds to each vector its exact deviation from the mean and its whitened form."""
    total = np.array(list(sums), object)
    mean = np.array([s / number for s in total], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = _matrix(batch["x"])
            reach = number * int(np.abs(x).max(initial=0)) + int(np.abs(total).max())
            if reach * reach * len(total) < 1 << 63:
                apart = pa.array(((number * x - total.astype(np.int64)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                apart = pa.array([Decimal(int(v)) if v < 10 ** 38 else None for v in (
                    (number * x.astype(object) - total) ** 2).sum(axis=1)], pa.decimal128(38, 0))
            white = (x - mean) @ axes.T
            offsets = np.arange(0, white.size + 1, len(axes), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["key"], apart, pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
                ["key", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, top: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector in the `top` strongest components, whitened -> key, n, deviation, whitened, explained, identity_error.

    An entry c counts as the whole number floor(256 c). The components are fitted to the distinct
    vectors, n in number: a vector stored many times weighs no more than others. `whitened` has
    variance 1 in each component and no correlation between them; `explained` holds each component's
    share of the variance, and `identity_error` is the greatest deviation of the whitened covariance from
    that ideal. `deviation` is the squared distance from the mean, times n^2, and null beyond 38 digits.

    Left out are null vectors, those with a null, infinite or undefined entry or one beyond 64 bits,
    and those whose length isn't the most common one (the greatest, if tied). Components
    without variance are left out too; without any, no row is returned. Repeated keys and null keys keep
    their rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    entries = F.col(vector).cast("array<double>")
    sound = F.forall(entries, lambda c: F.coalesce(F.abs(c) < (1 << 62) // SCALE, F.lit(False)))
    rows = vectors.where(F.col(vector).isNotNull() & sound & (F.size(vector) > 0)).select(
        F.col(key).alias("key"), F.transform(entries, lambda c: F.floor(c * SCALE).cast("long")).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (usual.size if usual else 0))
    fit = durable(rows.select("x").distinct())
    number, sums, scatter = scatter_matrix(fit)
    roots = largest_roots(characteristic_polynomial(spark, scatter), top) if number else []
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, deviation decimal(38,0), whitened array<double>"
    if not roots:
        return spark.createDataFrame([], schema.replace("key", f"`{key}`", 1) + (
            ", n long, explained array<double>, identity_error double"))
    # Roots belong to the scatter, n^2 times the covariance.
    axes = components(scatter, roots) * np.array([[number / _root(r)] for r in roots])
    run = _whiten(number, sums, axes)
    white = fit.select(F.lit(None).cast(kind).alias("key"), "x").mapInArrow(run, schema)
    pairs = list(combinations_with_replacement(range(len(roots)), 2))
    error = white.agg(F.greatest(*(F.abs(
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs), F.lit(0.0))).first()[0]
    trace = sum(scatter[i][i] for i in range(len(scatter)))
    return rows.mapInArrow(run, schema).select(
        F.col("key").alias(key), "deviation", "whitened", F.lit(number).cast("long").alias("n"),
        F.array(*(F.lit(float(r / trace)) for r in roots)).alias("explained"), F.lit(error).alias("identity_error"))


def _root(value: Fraction) -> float:
    """Square root of a fraction that may be too great for a double."""
    return float(Fraction(isqrt((value.numerator << 200) // value.denominator), 1 << 100))
