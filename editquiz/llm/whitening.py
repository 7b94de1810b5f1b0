"""Whitening of embeddings by their exactly computed principal components.

Entries are rounded down to multiples of 1 / SCALE, so that the scatter matrix
is one of integers.  Its characteristic polynomial is then exact: Hessenberg
reduction modulo many primes, dealt over tasks, and Chinese remaindering.  All
roots of this polynomial are real, so Descartes' rule counts those above any
number exactly; halving intervals isolates the largest ones to many digits.
Each root's component comes from inverse iteration on the matrix less the root.

Only matrices of dimensions x dimensions leave the tasks.  The work on the
polynomial grows with the fourth power of the dimensions: seconds for 64,
hours of a large cluster for a thousand.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 64
#: Entries from here on make a vector unusable: their squares would not fit into 64 bits.
LIMIT = 1 << 24
#: Bits of a root after the binary point, and decimal digits for the components.
ROOT_BITS = 96
DIGITS = 80
#: Rows whose products are summed at once; sums of so many products of two 20-bit numbers are exact in doubles.
ROWS = 4096
LIMB = 20

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double"


@dataclass
class Whitening:
    """What whitens vectors of one length: count and sums of the distinct ones, components and their eigenvalues.

    ``values`` belong to ``n`` squared times the covariance, as does ``trace``.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: int


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): usable vectors as integers."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT)) & (F.size("embedding") > 0)
    return vectors.filter(usable).select("vec_id", F.transform(entries, lambda c: F.floor(c * SCALE)).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[np.ndarray]:
    """The column x of all batches as matrices of at most ROWS rows."""
    for batch in batches:
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        for at in range(0, len(x), ROWS):
            yield x[at : at + ROWS]


def _products(x: np.ndarray) -> np.ndarray:
    """x'x as Python integers."""
    limbs = []
    while x.any() or not limbs:
        low = ((x + (1 << LIMB - 1)) & ((1 << LIMB) - 1)) - (1 << LIMB - 1)
        limbs.append(low.astype(float))
        x = (x - low) >> LIMB
    return sum((a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j) for i, a in enumerate(limbs) for j, b in enumerate(limbs))


def _scatter(fit: DataFrame, dim: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, sums of products) of the rows of ``fit``, exactly.  A column of ones gives the first two."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for x in _matrices(batches, dim):
            total = total + _products(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(dim + 1)
            values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "v"])

    cells = fit.select("x").mapInArrow(partial, "i long, j long, v decimal(38, 0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    total = np.zeros((dim + 1, dim + 1), object)
    for cell in cells:
        total[cell.i, cell.j] = total[cell.j, cell.i] = int(cell.v)
    return total[dim, dim], total[dim, :dim], total[:dim, :dim]


def _is_prime(p: int) -> bool:
    """The Miller-Rabin test, which is exact below 2^31 for these bases."""
    odd, twos = p - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, p) == 1 or any(pow(a, odd << s, p) == p - 1 for s in range(twos)) for a in (2, 3, 5, 7))


def _primes(bits: float) -> list[int]:
    """Primes below 2^31 whose product has more than ``bits`` bits."""
    found, p = [], (1 << 31) - 1
    while bits >= 0:
        if _is_prime(p):
            found.append(p)
            bits -= math.log2(p)
        p -= 2
    return found


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial of an integer matrix modulo each prime, lowest coefficient first."""
    count, dim = len(primes), len(matrix)
    h = np.stack([(matrix % p).astype(np.int64) for p in primes])
    p1 = np.array(primes)
    p2, p3, each = p1[:, None], p1[:, None, None], np.arange(count)
    for c in range(dim - 2):
        # Bring a non-zero entry below the diagonal, then clear what is under it by a similarity transform.
        pivot = c + 1 + (h[:, c + 1 :, c] != 0).argmax(axis=1)
        h[each, pivot], h[each, c + 1] = h[each, c + 1], h[each, pivot]
        h[each, :, pivot], h[each, :, c + 1] = h[each, :, c + 1], h[each, :, pivot]
        inverse = np.array([pow(int(v), -1, p) if v else 0 for v, p in zip(h[:, c + 1, c], primes, strict=True)])
        factor = h[:, c + 2 :, c] * inverse[:, None] % p2
        h[:, c + 2 :] = (h[:, c + 2 :] - factor[:, :, None] * h[:, c + 1, None] % p3) % p3
        h[:, :, c + 1] = (h[:, :, c + 1] + (h[:, :, c + 2 :] * factor[:, None] % p3).sum(axis=2)) % p2
    # Polynomials of the leading blocks, each from all smaller ones.
    poly = np.zeros((count, dim + 1, dim + 1), np.int64)
    poly[:, 0, 0] = 1
    for k in range(dim):
        new = -(h[:, k, k, None] * poly[:, k] % p2)
        new[:, 1:] += poly[:, k, :-1]
        path = np.ones(count, np.int64)
        for i in range(k - 1, -1, -1):
            path = path * h[:, i + 1, i] % p1
            new -= (path * h[:, i, k] % p1)[:, None] * poly[:, i] % p2
        poly[:, k + 1] = new % p2
    return poly[:, dim]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """det(t - matrix) of a symmetric integer matrix without negative eigenvalues, lowest coefficient first."""
    dim = len(matrix)
    # The coefficients add up to det(1 + matrix), at most the power of the mean of 1 + eigenvalue.
    primes = _primes(dim * (math.log2(dim + int(np.trace(matrix))) - math.log2(dim)) + 8)
    at_once = max(1, (1 << 21) // dim**2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("p").to_pylist()
            for at in range(0, len(own), at_once):
                part = own[at : at + at_once]
                found = pa.array(polynomials_modulo(matrix, part).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(part), found], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    rows = dealt.mapInArrow(reduce, "p long, c array<long>").collect()
    product = math.prod(primes)
    parts = [(product // r.p, pow(product // r.p, -1, r.p), r) for r in rows]
    found = [sum(rest * (inverse * r.c[i] % r.p) for rest, inverse, r in parts) % product for i in range(dim + 1)]
    return [c - product if 2 * c > product else c for c in found]


def _roots_above(poly: list[int], t: int) -> int:
    """How many roots exceed ``t``: the sign changes of the polynomial moved by it, as all roots are real."""
    moved = list(poly)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += t * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(poly: list[int], count: int) -> list[int]:
    """The largest positive roots times 2^ROOT_BITS, falling; repeated ones come repeatedly."""
    dim = len(poly) - 1
    scaled = [c << ROOT_BITS * (dim - k) for k, c in enumerate(poly)]

    def value(t: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * t + c
        return total

    top = 1 << (-poly[-2] << ROOT_BITS).bit_length()  # the roots' sum is above each of them
    found: list[int] = []
    spans = [(0, top, _roots_above(scaled, 0), 0)]
    while spans and len(found) < count:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1 or high - low == 1:
            # A single root changes the sign; only its own interval is halved from here on.
            positive = above_high % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                if (value(middle) > 0) == positive:
                    high = middle
                else:
                    low = middle
            found += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def null_vector(matrix: np.ndarray, root: int, number: int) -> np.ndarray:
    """A unit vector that ``matrix`` less the root almost maps to zero, as decimals; ``number`` varies the start."""
    dim = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        smallest = (abs(a).max() + 1).scaleb(-DIGITS)
        a[np.diag_indices(dim)] -= Decimal(root) / Decimal(1 << ROOT_BITS)
        order = np.arange(dim)
        for c in range(dim):
            pivot = c + int(np.argmax(abs(a[c:, c])))
            a[[c, pivot]], order[[c, pivot]] = a[[pivot, c]], order[[pivot, c]]
            if abs(a[c, c]) < smallest:
                a[c, c] = smallest
            a[c + 1 :, c] = a[c + 1 :, c] / a[c, c]
            a[c + 1 :, c + 1 :] -= np.outer(a[c + 1 :, c], a[c, c + 1 :])
        start = np.random.default_rng(number).integers(1, 1000, dim)
        x = np.array([Decimal(int(v)) for v in start], object)
        for _ in range(3):
            x = x[order]
            for c in range(dim):
                x[c + 1 :] -= a[c + 1 :, c] * x[c]
            for c in range(dim - 1, -1, -1):
                x[c] = x[c] / a[c, c]
                x[:c] -= a[:c, c] * x[c]
            x = x / (x @ x).sqrt()
        return x


def _components(spark: SparkSession, matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """One row per root; the rows of repeated roots are made orthogonal."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("number").to_pylist():
                vector = [[str(v) for v in null_vector(matrix, roots[number], number)]]
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array(vector, pa.list_(pa.string()))], ["number", "v"])

    tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    rows = spark.range(len(roots), numPartitions=tasks).withColumnRenamed("id", "number").mapInArrow(solve, "number long, v array<string>").collect()
    with localcontext() as context:
        context.prec = DIGITS
        done: list[np.ndarray] = []
        for row in sorted(rows, key=lambda r: r.number):
            v = np.array([Decimal(c) for c in row.v], object)
            for _ in range(2):
                for earlier in done:
                    v = v - earlier * (earlier @ v)
            done.append(v / (v @ v).sqrt())
    return np.array(done, dtype=float)


def fit_whitening(fit: DataFrame, dim: int, k: int = 16) -> Whitening:
    """Up to ``k`` components of the distinct integer vectors ``fit`` (x); those without variance are left out."""
    spark = fit.sparkSession
    n, sums, products = _scatter(fit, dim)
    matrix = n * products - np.outer(sums, sums)
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(spark, matrix), k) if trace else []
    components = _components(spark, matrix, roots) if roots else np.zeros((0, dim))
    return Whitening(n, sums, components, np.array([r / (1 << ROOT_BITS) for r in roots]), trace)


def _deviations(w: Whitening, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n * x less the sums, and the whitened vectors."""
    deviations = w.n * x - w.sums.astype(np.int64)
    return deviations, deviations @ w.components.T / np.sqrt(w.values)


def identity_error(fit: DataFrame, w: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity, at its worst entry."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((white.T @ white for _, white in (_deviations(w, x) for x in _matrices(batches, len(w.sums)))), np.zeros((len(w.values),) * 2))
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    cells = fit.select("x").mapInArrow(partial, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    return cells.agg(F.max(F.abs(F.col("v") / w.n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)))).first()[0]


def apply_whitening(vectors: DataFrame, w: Whitening) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained) for integer vectors (vec_id, x)."""
    k, explained = len(w.values), w.values / float(w.trace or 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(w.sums))
                deviations, white = _deviations(w, x)
                fits = (deviations.astype(float) ** 2).sum(axis=1) < 2.0**63
                squares = pa.array((deviations**2).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), w.n)),
                     squares.take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(explained, len(x)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(rows, RESULT)


def whiten_vectors(vectors: DataFrame, k: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): every usable vector on up to ``k`` components.

    Components and averages come from the distinct vectors, so copies don't
    weigh more; all rows, repeated ones too, are returned.  Vectors that are
    null or empty, or hold null, non-finite or huge entries (2^24 or more) have no
    rows.  Vectors of different lengths are whitened apart.  ``deviation``, the
    squared length of n times the vector less the sum of all, is null where it
    exceeds 64 bits.  An empty table, and one without any variance, gives none.
    """
    usable = integer_vectors(vectors.select("vec_id", "embedding"))
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    lengths = [r.d for r in distinct.select(F.size("x").alias("d")).distinct().orderBy("d").collect()]
    result = vectors.sparkSession.createDataFrame([], RESULT + ", identity_error double")
    for dim in lengths:
        fit = distinct.filter(F.size("x") == dim)
        w = fit_whitening(fit, dim, k)
        if len(w.values):
            white = apply_whitening(usable.filter(F.size("x") == dim), w).withColumn("identity_error", F.lit(identity_error(fit, w)))
            result = white if len(lengths) == 1 else result.union(white)
    return result
