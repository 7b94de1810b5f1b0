"""Exact, seeded splits and holdouts.

Every choice is made by ordering on a seeded md5 key, so results do not
depend on partitioning or on the engine, and sizes are exact (unlike
``randomSplit``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editquiz.functions.hashing import order_key
from editquiz.operators.indexing import DEFAULT_ROWS_PER_BUCKET, dense_index


def split_users(cells: DataFrame, frac: float = 0.1, seed: int = 42,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """(user_id, split): the first floor(frac * n) users by md5('seed:user') are 'test'."""
    users = cells.select("user_id").distinct().withColumn("_h", order_key(seed, F.col("user_id")))
    n = users.count()
    n_test = int(math.floor(frac * n))
    ranked = dense_index(users, ["_h", "user_id"], name="_r", rows_per_bucket=rows_per_bucket, n_rows=n)
    return ranked.select("user_id", F.when(F.col("_r") < n_test, "test").otherwise("train").alias("split"))


def holdout_positives(cells: DataFrame, n: int = 20, max_frac: float = 0.5, seed: int = 42) -> DataFrame:
    """(user_id, doc_id, label=1): n docs per user with floor(max_frac * docs) >= n.

    The docs are those with the smallest md5('seed:user:doc').  One window per
    user ranks and counts; a user's cells are bounded by the bot ceiling.
    """
    w = Window.partitionBy("user_id")
    ranked = cells.select("user_id", "doc_id").withColumn("_h", order_key(seed, F.col("user_id"), F.col("doc_id")))
    ranked = ranked.withColumn("_d", F.count(F.lit(1)).over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy("_h", "doc_id")))
    keep = (F.floor(F.col("_d") * F.lit(max_frac)) >= n) & (F.col("_r") <= n)
    return ranked.filter(keep).select("user_id", "doc_id", F.lit(1).alias("label"))


def mask_holdout(cells: DataFrame, holdout: DataFrame) -> DataFrame:
    """Cells without the held-out (user, doc) pairs: the visible history."""
    return cells.join(holdout.select("user_id", "doc_id"), ["user_id", "doc_id"], "left_anti")


def validation_split(train: DataFrame, frac: float = 0.05, one_in: int = 5,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """(user_id, doc_id, n, role): mask every ``one_in``-th cell of the last ``frac`` of users.

    Users are numbered by id; validation users have number >= floor(n * (1 - frac)).
    Their cells are numbered in (user_id, doc_id) order across users: per-user
    offsets come from a dense running count over validation users, and the
    position inside a user from a per-user window.
    """
    users = train.select("user_id").distinct()
    m = users.count()
    first_val = int(math.floor(m * (1 - frac)))
    numbered = dense_index(users, ["user_id"], name="_u", rows_per_bucket=rows_per_bucket, n_rows=m)
    val_users = numbered.filter(F.col("_u") >= first_val).select("user_id")
    val_cells = train.join(val_users, "user_id", "left_semi")
    per_user = val_cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("_c"))
    # Running cell offsets over validation users, in id order.
    offsets_src = dense_index(per_user, ["user_id"], name="_k", rows_per_bucket=rows_per_bucket)
    offsets = _running_sum(offsets_src, "_k", "_c", "_off", rows_per_bucket)
    w = Window.partitionBy("user_id").orderBy("doc_id")
    local = val_cells.withColumn("_p", F.row_number().over(w) - 1)
    masked = local.join(offsets.select("user_id", "_off"), "user_id").filter(
        F.pmod(F.col("_off") + F.col("_p"), F.lit(one_in)) == 0).select("user_id", "doc_id", F.lit(True).alias("_m"))
    out = train.join(masked, ["user_id", "doc_id"], "left")
    return out.select("user_id", "doc_id", "n",
                      F.when(F.col("_m"), "masked").otherwise("fit").alias("role"))


def _running_sum(df: DataFrame, order: str, value: str, name: str, rows_per_bucket: int) -> DataFrame:
    """Exclusive running sum of ``value`` in ``order`` (dense 0..n-1), computed by blocks."""
    block = F.floor(F.col(order) / F.lit(rows_per_bucket)).cast("bigint")
    b = df.withColumn("_blk", block)
    totals = b.groupBy("_blk").agg(F.sum(value).alias("_bt"))
    # Bounded by the number of blocks.
    prior = totals.select("_blk", F.sum("_bt").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_bo")).fillna(0, ["_bo"])
    w = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_in", F.coalesce(F.sum(value).over(w), F.lit(0)))
    return inner.join(F.broadcast(prior), "_blk").withColumn(name, F.col("_bo") + F.col("_in")).drop("_blk", "_bo", "_in")
