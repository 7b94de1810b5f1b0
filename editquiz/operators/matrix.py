"""Sparse and dense matrix operators on tables.

Sparse matrices are cell tables (row, col, value); dense factor tables are
(id, vec array<double>).  Reductions that leave a width-by-width result (Gram
and scatter matrices, column norms and means) aggregate on the executors and
bring only that small matrix to the driver, where NumPy finishes the job.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editquiz.functions import vectors as V

# Ship the per-partition kernels with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- sparse cells


def binarize(cells: DataFrame, value: str = "n") -> DataFrame:
    """Every stored value becomes 1."""
    return cells.withColumn(value, F.lit(1).cast(cells.schema[value].dataType))


def transpose(cells: DataFrame, row: str = "user_id", col: str = "doc_id") -> DataFrame:
    """Swap the row and column keys."""
    rest = [c for c in cells.columns if c not in (row, col)]
    return cells.select(F.col(col).alias(row), F.col(row).alias(col), *rest)


def irf_weight(cells: DataFrame, binary: bool = False, row: str = "user_id", col: str = "doc_id",
               value: str = "n", n_rows: int | None = None) -> DataFrame:
    """(row, col, value): n * ln(n_rows / (1 + column sum)); may be zero or negative.

    ``n_rows`` defaults to the rows with a cell; give it where empty rows count, too.
    """
    base = cells.select(row, col, (F.lit(1) if binary else F.col(value)).cast("double").alias("_v"))
    if n_rows is None:
        n_rows = base.select(row).distinct().count()
    sums = base.groupBy(col).agg(F.sum("_v").alias("_s"))
    weights = sums.select(col, F.log(F.lit(float(n_rows)) / (1.0 + F.col("_s"))).alias("weight"))
    return matrix_scale(base, weights, col, "_v").select(row, col, F.col("_v").alias("value"))


def matrix_add(a: DataFrame, b: DataFrame, keys=("doc_id", "term_id"), value: str = "n") -> DataFrame:
    """Cell-wise sum of two cell tables; cells summing to exactly 0 are omitted."""
    both = a.select(*keys, value).unionByName(b.select(*keys, value))
    out = both.groupBy(*keys).agg(F.sum(value).alias(value))
    return out.filter(F.col(value) != 0)


def matrix_scale(cells: DataFrame, by, col: str = "doc_id", value: str = "n") -> DataFrame:
    """Multiply by a scalar, or by per-column weights given as (col, weight)."""
    if isinstance(by, (int, float)):
        return cells.withColumn(value, F.col(value) * F.lit(by))
    return cells.join(by, col).withColumn(value, F.col(value) * F.col("weight")).drop("weight")


def matrix_multiply(a: DataFrame, b: DataFrame, a_keys=("row_id", "col_id"), b_keys=("row_id", "col_id"),
                    value: str = "value") -> DataFrame:
    """Sparse product A * B as (row_id, col_id, value): join on A's column = B's row, sum the products.

    Each inner index contributes (cells of A in that column) x (cells of B in
    that row) products before the partial aggregate; for a self product with
    heavy inner keys use ``co_occurrence``, which salts them.
    """
    ar, ac = a_keys
    br, bc = b_keys
    left = a.select(F.col(ar).alias("_r"), F.col(ac).alias("_k"), F.col(value).alias("_va"))
    right = b.select(F.col(br).alias("_k"), F.col(bc).alias("_c"), F.col(value).alias("_vb"))
    prod = left.join(right, "_k").groupBy("_r", "_c").agg(F.sum(F.col("_va") * F.col("_vb")).alias(value))
    return prod.select(F.col("_r").alias("row_id"), F.col("_c").alias("col_id"), value)


def co_occurrence(cells: DataFrame, row: str = "user_id", col: str = "doc_id", value: str = "n",
                  pairs_per_task: int = 50_000_000) -> DataFrame:
    """The transpose product: for columns a < b, sum over rows of value(a) * value(b).

    Every pair of columns sharing a row is generated, which is what the product
    means.  A row with d cells yields d*(d-1)/2 pairs, so rows are split by
    degree: the left side of a hot row is spread over ``ceil(d^2 / 2 / pairs_per_task)``
    salt buckets, and the right side is copied to each of them, so no task
    generates more than about ``pairs_per_task`` pairs.  Pair weights are then
    summed with a partial aggregate.  Output: (a, b, value, rows).
    """
    base = cells.select(row, col, value)
    degree = base.groupBy(row).agg(F.count(F.lit(1)).alias("_d"))
    salted = base.join(degree, row)
    salts = F.greatest(F.lit(1), F.ceil(F.col("_d") * F.col("_d") / F.lit(2.0 * pairs_per_task))).cast("int")
    left = salted.withColumn("_salt", F.pmod(F.xxhash64(col), salts)).select(
        row, "_salt", F.col(col).alias("_a"), F.col(value).alias("_va"))
    right = salted.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).select(
        row, "_salt", F.col(col).alias("_b"), F.col(value).alias("_vb"))
    pairs = left.join(right, [row, "_salt"]).filter(F.col("_a") < F.col("_b"))
    return pairs.groupBy("_a", "_b").agg(
        F.sum(F.col("_va") * F.col("_vb")).alias("value"), F.count(F.lit(1)).alias("rows"))


def to_vectors(cells: DataFrame, row: str = "user_id", col: str = "doc_id", value: str = "n") -> DataFrame:
    """One sparse row vector per row key: sorted column ids and matching values (zeros omitted).

    A row's vector is one record, so its size is bounded by the row's degree
    (for editors, by the bot ceiling).
    """
    summed = cells.groupBy(row, col).agg(F.sum(value).alias("_v")).filter(F.col("_v") != 0)
    grouped = summed.groupBy(row).agg(F.sort_array(F.collect_list(F.struct(col, F.col("_v").cast("double").alias("v")))).alias("_e"))
    return grouped.select(
        row, F.size("_e").alias("nnz"),
        F.transform("_e", lambda e: e[col]).alias(f"{col}s"),
        F.transform("_e", lambda e: e["v"]).alias("values"),
    )


def to_cells(vectors: DataFrame, row: str = "user_id", col: str = "doc_id") -> DataFrame:
    """Inverse of ``to_vectors``."""
    z = vectors.select(row, F.explode(F.arrays_zip(F.col(f"{col}s").alias("c"), F.col("values").alias("v"))).alias("_z"))
    return z.select(row, F.col("_z.c").alias(col), F.col("_z.v").alias("value"))


# ---------------------------------------------------------------- dense factors


def _partial_moments(k: int):
    """Row count, column sums and X'X of a k-wide vector column, one (place, value) row per number and partition."""
    def run(batches):
        n = 0
        total = np.zeros(k)
        g = np.zeros((k, k))
        for b in batches:
            col = b.column(0)
            if len(col) == 0:
                continue
            x = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, k)
            n += x.shape[0]
            total += x.sum(axis=0)
            g += x.T @ x
        values = np.concatenate([[n], total, g.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "v"])
    return run


def moments(factors: DataFrame, dim: int, vec: str = "vec") -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, column sums, X'X) in one pass: each partition reduces its rows with NumPy, Spark adds the
    partitions up, and only the sums reach the driver."""
    if dim == 0:
        return factors.count(), np.zeros(0), np.zeros((0, 0))
    parts = factors.select(F.col(vec).cast("array<double>")).mapInArrow(_partial_moments(dim), "at long, v double")
    found = np.zeros(1 + dim + dim * dim)
    for r in parts.groupBy("at").agg(F.sum("v").alias("v")).collect():
        found[r["at"]] = r["v"]
    return int(found[0]), found[1:dim + 1], found[dim + 1:].reshape(dim, dim)


def column_stats(factors: DataFrame, dim: int, vec: str = "vec") -> dict:
    """Per-dimension mean and L2 norm, and the row count (one pass)."""
    n, total, g = moments(factors, dim, vec)
    mean = (total / n).tolist() if n else [0.0] * dim
    return {"n": n, "mean": mean, "norm": np.sqrt(np.maximum(np.diag(g), 0.0)).tolist()}


def normalize_columns(factors: DataFrame, dim: int, vec: str = "vec") -> DataFrame:
    """Divide each dimension by its L2 norm over all rows; a zero dimension stays zero."""
    norms = column_stats(factors, dim, vec)["norm"]
    inv = F.array(*[F.lit(1.0 / q if q > 0 else 0.0) for q in norms])
    return factors.withColumn(vec, F.zip_with(F.col(vec), inv, lambda x, s: x * s))


def prepare_prior(factors: DataFrame, dim: int, k: int | None = None, vec: str = "vec") -> DataFrame:
    """Centre each dimension, keep the first k (all if k is out of range), then unit rows (+1e-60)."""
    means = column_stats(factors, dim, vec)["mean"]
    keep = dim if (k is None or k < 1 or k > dim) else k
    centred = F.slice(V.minus_const(F.col(vec), means), 1, keep)
    out = factors.withColumn(vec, centred)
    n = V.norm(F.col(vec)) + F.lit(1e-60)
    return out.withColumn(vec, F.transform(F.col(vec), lambda x: x / n))


def gram(factors: DataFrame, dim: int, center: bool = False, vec: str = "vec") -> np.ndarray:
    """X'X, or the centred scatter matrix (no division by n), as a dim x dim array.

    Centring subtracts the means first and takes a second pass, which keeps
    the scatter accurate when means are large relative to the spread.
    """
    if not center:
        return moments(factors, dim, vec)[2]
    n, total, _ = moments(factors, dim, vec)
    means = (total / n).tolist() if n else [0.0] * dim
    centred = factors.select(V.minus_const(F.col(vec), means).alias(vec))
    return moments(centred, dim, vec)[2]


def matrix_table(spark: SparkSession, m: np.ndarray, names=("i", "j", "value")) -> DataFrame:
    """A small dense matrix as (i, j, value) rows."""
    rows = [(int(i), int(j), float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])]
    schema = T.StructType([T.StructField(names[0], T.IntegerType()), T.StructField(names[1], T.IntegerType()),
                           T.StructField(names[2], T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def fix_sign(v: np.ndarray) -> np.ndarray:
    """Flip so the entry of largest magnitude is positive (ties: first entry)."""
    j = int(np.argmax(np.abs(v)))
    return -v if v[j] < 0 else v


def pca(factors: DataFrame, dim: int, k: int = 5, vec: str = "vec"):
    """Top-k eigenpairs of the centred scatter matrix: (loadings dim x k, eigenvalues k)."""
    s = gram(factors, dim, center=True, vec=vec)
    vals, vecs = np.linalg.eigh(s)
    order = np.argsort(-vals, kind="stable")[:k]
    loads = np.column_stack([fix_sign(vecs[:, c]) for c in order]) if len(order) else np.zeros((dim, 0))
    return loads, vals[order]


def project_rows(cells: DataFrame, basis: DataFrame, dim: int, row: str = "doc_id", col: str = "term_id",
                 value: str = "weight") -> DataFrame:
    """Row vectors X * B: join cells to the basis rows on the column key and sum per row."""
    j = cells.join(basis, col)
    if dim == 0:
        return j.select(row).distinct().select(row, F.array().cast("array<double>").alias("vec"))
    sums = j.groupBy(row).agg(*V.component_sums("vec", dim, F.col(value)))
    return sums.select(row, V.assemble(dim).alias("vec"))


#: Bytes of a projection basis up to which every executor gets a copy.
MAX_BROADCAST_BYTES = 256 << 20
