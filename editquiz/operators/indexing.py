"""Dense zero-based numbering of keys in a global order, without one-task sorts.

A window ordered over a whole table runs in a single task.  Instead, keys are
cut into range buckets from a bounded sample (as a range partitioner does),
numbered with ``row_number`` inside each bucket, and shifted by the running
count of the buckets before them.  Only the bucket split points and the
per-bucket counts (both bounded by the bucket count) pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
SAMPLE_PER_BUCKET = 40


def _key_ge(cols: Sequence[str], split: Sequence) -> Column:
    """(cols) >= split in lexicographic order."""
    first, rest = cols[0], cols[1:]
    if not rest:
        return F.col(first) >= F.lit(split[0])
    return (F.col(first) > F.lit(split[0])) | (
        (F.col(first) == F.lit(split[0])) & _key_ge(rest, split[1:])
    )


def _bucket_of(cols: Sequence[str], splits: list, lo: int, hi: int) -> Column:
    """Number of split points <= key, by binary search over ``splits[lo:hi]``."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(_key_ge(cols, splits[mid]), _bucket_of(cols, splits, mid + 1, hi)).otherwise(
        _bucket_of(cols, splits, lo, mid)
    )


def range_bucket(df: DataFrame, order_cols: Sequence[str], n_rows: int,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, seed: int = 42) -> Column:
    """A column mapping each row to a range bucket, monotone in ``order_cols``."""
    buckets = max(1, math.ceil(n_rows / max(1, rows_per_bucket)))
    if buckets == 1:
        return F.lit(0)
    want = buckets * SAMPLE_PER_BUCKET
    frac = min(1.0, want / n_rows)
    sample = df.select(*order_cols).sample(fraction=frac, seed=seed).collect()
    keys = sorted(tuple(r) for r in sample)
    if not keys:
        return F.lit(0)
    splits = []
    for b in range(1, buckets):
        s = keys[min(len(keys) - 1, (b * len(keys)) // buckets)]
        if not splits or s > splits[-1]:
            splits.append(s)
    return _bucket_of(list(order_cols), splits, 0, len(splits))


def dense_index(df: DataFrame, order_cols: Sequence[str], name: str = "idx",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, n_rows: int | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order_cols`` order.

    Rows must be unique on ``order_cols``; ties would be numbered arbitrarily.
    Up to ``rows_per_bucket`` rows form a single bucket and are numbered by one
    window; more rows are cut into range buckets numbered in parallel.
    """
    n = df.count() if n_rows is None else n_rows
    if n <= rows_per_bucket:
        # One bounded bucket: a single ordered window, no offsets needed.
        return df.withColumn(name, (F.row_number().over(Window.orderBy(*order_cols)) - 1).cast("bigint"))
    bucket = range_bucket(df, order_cols, n, rows_per_bucket)
    b = df.withColumn("__bkt", bucket)
    counts = b.groupBy("__bkt").agg(F.count(F.lit(1)).alias("__cnt"))
    # Bounded by the bucket count, so a one-partition running sum is cheap.
    offsets = counts.select(
        "__bkt",
        (F.sum("__cnt").over(Window.orderBy("__bkt").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    w = Window.partitionBy("__bkt").orderBy(*order_cols)
    local = b.withColumn("__rn", F.row_number().over(w) - 1)
    out = local.join(F.broadcast(offsets), "__bkt")
    return out.withColumn(name, (F.col("__off") + F.col("__rn")).cast("bigint")).drop("__bkt", "__rn", "__off")


def build_index(df: DataFrame, on: str, order_by: Sequence[str] | None = None, name: str = "idx",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct keys of ``on`` with dense zero-based indices in ``order_by`` (default key) order."""
    keys = df.select(on).distinct()
    return dense_index(keys, list(order_by or [on]), name=name, rows_per_bucket=rows_per_bucket)


def align_rows(cells: DataFrame, index: DataFrame, on: str, name: str = "idx") -> DataFrame:
    """Keep the cells whose ``on`` key is in another matrix's index and number them by that index."""
    return cells.join(index.select(on, F.col(name)), on)
