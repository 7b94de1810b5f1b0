"""Top-k of a per-pair score over all (user, doc) pairs, without emitting the pairs.

Rankings here score every candidate doc for every user, which is what the
ranking means.  The work is done as a blocked product: users are cut into
blocks of at most ``user_block`` rows and docs into blocks of at most
``doc_block`` rows; ``cogroup`` brings each user block together with each doc
block, a NumPy kernel scores the block (128 users at a time), and only each
user's best ``take`` docs leave it.  A final per-user window keeps the
overall best.  Memory per task is bounded by the block sizes, and rows
leaving the kernel are bounded by (doc blocks x take) per user.  The
shuffle copies each user once per doc block and each doc once per user
block, users x docs x (1/doc_block + 1/user_block) rows in all, so blocks
are made as large as task memory allows.
"""

from __future__ import annotations

import hashlib
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship the kernels with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

HASH_OUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("key", T.StringType()),
])

CHUNK_USERS = 128
#: Docs at most in a set of which only the best score counts for the bound.
SET_DOCS = 64
#: Numbers in the target vectors and seen docs of a user block (64 MB).
BLOCK_NUMBERS = 8_000_000


def _pick(order_keys: list[np.ndarray], take: int) -> np.ndarray:
    """Indices of the first ``take`` items in lexicographic order of the keys (last key primary)."""
    idx = np.lexsort(order_keys)
    return idx[:take]


def _best(scores: np.ndarray, ids: np.ndarray, take: int) -> np.ndarray:
    """Indices of the ``take`` highest scores, smaller ids first among equals; only scores at the cut or above are sorted."""
    if 0 < take < len(scores):
        cut = np.partition(-scores, take - 1)[take - 1]
        if not np.isnan(cut):
            above = np.flatnonzero(-scores <= cut)
            return above[_pick([ids[above], -scores[above]], take)]
    return _pick([ids, -scores], take)


def _dot_kernel(users: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    if users.empty or docs.empty:
        return pd.DataFrame({"user_id": pd.Series([], dtype="int64"), "doc_id": pd.Series([], dtype="int64"),
                             "score": pd.Series([], dtype="float64")})
    dids = docs["doc_id"].to_numpy(dtype=np.int64)
    q = np.stack(docs["vec"].to_numpy()).astype(np.float64)
    out_u, out_d, out_s = [], [], []
    uids_all = users["user_id"].to_numpy(dtype=np.int64)
    takes_all = users["_take"].to_numpy(dtype=np.int64)
    a_all = np.stack(users["vec"].to_numpy()).astype(np.float64)
    dim = min(a_all.shape[1], q.shape[1])
    a_all, q = a_all[:, :dim], np.ascontiguousarray(q[:, :dim].T)
    # Scores from the fast product may miss the exact ones by rounding; order is by 9 decimals.
    slack = 2e-9 + 1e-14 * dim * np.abs(a_all).sum(axis=1) * np.abs(q).max(initial=0)
    finite = np.isfinite(slack).all() and np.isfinite(q).all()
    # Docs are cut into at least twice as many sets as any user takes docs. The best of every set give a bound that
    # enough docs reach, so only docs near it or above are ranked.
    sets = len(dids) // int(np.clip(len(dids) // (2 * max(1, takes_all.max())), 1, SET_DOCS))
    for lo in range(0, len(uids_all), CHUNK_USERS):
        rough = a_all[lo:lo + CHUNK_USERS] @ q
        for row in range(len(rough)):
            take = int(min(takes_all[lo + row], len(dids)))
            near = np.arange(len(dids))
            if finite and 0 < take <= sets:
                peaks = rough[row, :len(dids) // sets * sets].reshape(-1, sets).max(axis=0)
                near = np.flatnonzero(rough[row] >= np.partition(peaks, -take)[-take] - slack[lo + row])
            # Left-to-right sum over dimensions, as the SQL dot product adds.
            s = np.zeros(len(near))
            for j in range(dim):
                s += a_all[lo + row, j] * q[j, near]
            sel = _best(np.round(s, 9), dids[near], take)
            out_u.append(np.full(len(sel), uids_all[lo + row], dtype=np.int64))
            out_d.append(dids[near[sel]])
            out_s.append(s[sel])
    return pd.DataFrame({"user_id": np.concatenate(out_u), "doc_id": np.concatenate(out_d),
                         "score": np.concatenate(out_s)})


def _hash_kernel_factory(seed: str):
    def kernel(users: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        if users.empty or docs.empty:
            return pd.DataFrame({"user_id": pd.Series([], dtype="int64"), "doc_id": pd.Series([], dtype="int64"),
                                 "key": pd.Series([], dtype="object")})
        dids = docs["doc_id"].to_numpy(dtype=np.int64)
        dstr = [str(d) for d in dids]
        out_u, out_d, out_k = [], [], []
        for uid, take in zip(users["user_id"].to_numpy(dtype=np.int64), users["_take"].to_numpy(dtype=np.int64)):
            prefix = f"{seed}:{uid}:"
            keys = np.array([hashlib.md5((prefix + d).encode()).hexdigest() for d in dstr])
            sel = _pick([dids, keys], int(min(take, len(dids))))
            out_u.append(np.full(len(sel), uid, dtype=np.int64))
            out_d.append(dids[sel])
            out_k.append(keys[sel])
        return pd.DataFrame({"user_id": np.concatenate(out_u), "doc_id": np.concatenate(out_d),
                             "key": np.concatenate(out_k)})
    return kernel


def _blocks(n: int, per_block: int) -> int:
    return max(1, int(math.ceil(n / max(1, per_block))))


def _cogrouped(users: DataFrame, docs: DataFrame, n_users: int, n_docs: int, user_block: int, doc_block: int, keys=("user_id",)):
    db = _blocks(n_docs, doc_block)
    # A small job still gets a block for every core.
    cores = users.sparkSession.sparkContext.defaultParallelism
    ub = max(_blocks(n_users, user_block), min(_blocks(n_users, CHUNK_USERS // 8), _blocks(cores, db)))
    # Both sides' keys need one type, as int and bigint are hashed to different partitions.
    u = users.withColumn("_ub", F.pmod(F.xxhash64(*keys), F.lit(ub)).cast("int")).withColumn(
        "_db", F.explode(F.sequence(F.lit(0), F.lit(db - 1))))
    # Both sides may come from one table; columns of their own keep them apart.
    d = docs.select(*[F.col(c).alias(c) for c in docs.columns]).withColumn("_db", F.pmod(F.xxhash64("doc_id"), F.lit(db)).cast("int")).withColumn(
        "_ub", F.explode(F.sequence(F.lit(0), F.lit(ub - 1))))
    # Blocks are small in bytes but long in work, so they are dealt by number and not merged by size.
    return u.repartition(ub * db, "_ub", "_db").groupBy("_ub", "_db").cogroup(d.repartition(ub * db, "_ub", "_db").groupBy("_ub", "_db"))


def top_k_dot(users: DataFrame, docs: DataFrame, take, user_block: int = 16384, doc_block: int = 65536,
              n_users: int | None = None, n_docs: int | None = None) -> DataFrame:
    """(user_id, doc_id, score, rank): each user's best ``take`` docs by dot product.

    ``users`` is (user_id, vec), ``docs`` is (doc_id, vec).  ``take`` is an int
    or a column of ``users`` giving a per-user count.  Order: score rounded to 9
    decimals, descending, then smaller doc_id; ``score`` is that rounded value.
    """
    take_col = F.lit(int(take)) if isinstance(take, int) else F.col(take)
    u = users.select("user_id", "vec", take_col.cast("bigint").alias("_take"))
    d = docs.select("doc_id", "vec")
    nu = n_users if n_users is not None else u.count()
    nd = n_docs if n_docs is not None else d.count()
    best = _cogrouped(u, d, nu, nd, user_block, doc_block).applyInPandas(
        lambda a, b: _dot_kernel(a.drop(columns=["_ub", "_db"]), b.drop(columns=["_ub", "_db"])), OUT_SCHEMA)
    best = best.withColumn("score", F.round("score", 9))
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(w))
    if isinstance(take, int):
        return ranked.filter(F.col("rank") <= take)
    return ranked.join(u.select("user_id", "_take"), "user_id").filter(F.col("rank") <= F.col("_take")).drop("_take")


def bottom_k_hash(users: DataFrame, docs: DataFrame, take, seed: str, user_block: int = 1024,
                  doc_block: int = 8192, n_users: int | None = None, n_docs: int | None = None) -> DataFrame:
    """(user_id, doc_id, key, rank): each user's ``take`` docs with the smallest md5('seed:user:doc')."""
    take_col = F.lit(int(take)) if isinstance(take, int) else F.col(take)
    u = users.select("user_id", take_col.cast("bigint").alias("_take"))
    d = docs.select("doc_id")
    nu = n_users if n_users is not None else u.count()
    nd = n_docs if n_docs is not None else d.count()
    kernel = _hash_kernel_factory(seed)
    best = _cogrouped(u, d, nu, nd, user_block, doc_block).applyInPandas(
        lambda a, b: kernel(a.drop(columns=["_ub", "_db"]), b.drop(columns=["_ub", "_db"])), HASH_OUT_SCHEMA)
    w = Window.partitionBy("user_id").orderBy(F.asc("key"), F.asc("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(w))
    if isinstance(take, int):
        return ranked.filter(F.col("rank") <= take)
    return ranked.join(u, "user_id").filter(F.col("rank") <= F.col("_take")).drop("_take")


def _ahead_kernel(keys: list[str]):
    """Per user of a block: how many unseen docs of the other block rank before each of the user's targets."""
    def kernel(users: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("doc_id")
        ids = docs["doc_id"].to_numpy(dtype=np.int64)
        q = np.stack(docs["vec"].to_numpy()).astype(np.float64) if len(docs) else np.zeros((0, 1))
        rows, found, ahead = [], [], []
        for row, (vec, targets, flat, seen) in enumerate(zip(users["vec"], users["_ids"], users["_vecs"], users["_seen"], strict=True)):
            scores, own = np.zeros(len(ids)), np.zeros(len(targets))
            wanted = np.asarray(flat, dtype=np.float64).reshape(len(targets), -1)
            # Left-to-right sums over dimensions for both, so that equal vectors score alike.
            for j, a in enumerate(vec[: q.shape[1]]):
                scores += a * q[:, j]
                own += a * wanted[:, j]
            unseen = ~np.isin(ids, np.asarray(seen, dtype=np.int64))
            # Complex numbers sort by score first, then by the place of the id; a target stands just before its own doc.
            places = -np.round(scores, 9) + 1j * np.arange(len(ids))
            sought = -np.round(own, 9) + 1j * (np.searchsorted(ids, np.asarray(targets, dtype=np.int64)) - 0.5)
            order = np.argsort(sought)
            passed = np.searchsorted(sought[order], places[unseen])
            before = np.empty(len(order), dtype=np.int64)
            before[order] = np.cumsum(np.bincount(passed, minlength=len(order) + 1))[: len(order)]
            rows.append(np.full(len(order), row))
            found.append(targets)
            ahead.append(before)
        out = users[keys].iloc[np.concatenate(rows) if rows else []].reset_index(drop=True)
        return out.assign(doc_id=np.concatenate(found) if found else np.zeros(0, np.int64),
                          ahead=np.concatenate(ahead) if ahead else np.zeros(0, np.int64))
    return kernel


def target_positions(users: DataFrame, docs: DataFrame, targets: DataFrame, keys: tuple[str, ...] = ("user_id",),
                     user_block: int = 16384, doc_block: int = 65536, seen: DataFrame | None = None) -> DataFrame:
    """(keys..., doc_id, position): where each user's target docs rank among all ``docs`` by dot product.

    ``users`` is (keys..., vec) with ``user_id`` among the keys, ``targets`` is
    (user_id, doc_id).  The order is that of ``top_k_dot``; docs that a user has
    ``seen`` (user_id, doc_id) are left out of it.  No ranking is built: each
    pair of blocks counts the docs ahead of the targets.  Users with many
    targets or seen docs come in smaller blocks.
    """
    keys = list(keys)
    own = targets.select("user_id", "doc_id").join(docs.select("doc_id", "vec"), "doc_id")
    own = own.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("doc_id", "vec"))).alias("_t")).select(
        "user_id", F.col("_t.doc_id").alias("_ids"), F.flatten("_t.vec").alias("_vecs"))
    u = users.select(*keys, "vec").join(own, "user_id")
    none = F.array().cast("array<bigint>")
    if seen is None:
        u = u.withColumn("_seen", none)
    else:
        u = u.join(seen.groupBy("user_id").agg(F.collect_set("doc_id").alias("_seen")), "user_id", "left").withColumn(
            "_seen", F.coalesce("_seen", none))
    u = u.select(*keys, "vec", "_ids", "_vecs", "_seen").persist()
    d = docs.select("doc_id", "vec")
    schema = T.StructType([u.schema[k] for k in keys] + [T.StructField("doc_id", T.LongType()), T.StructField("ahead", T.LongType())])
    kernel = _ahead_kernel(keys)
    n_users, numbers = u.agg(F.count("*"), F.sum(F.size("_ids") + F.size("_vecs") + F.size("_seen"))).first()
    user_block = min(user_block, max(1, n_users * BLOCK_NUMBERS // max(1, numbers or 0)))
    counted = _cogrouped(u, d, n_users, d.count(), user_block, doc_block, keys).applyInPandas(lambda a, b: kernel(a, b), schema)
    return counted.groupBy(*keys, "doc_id").agg((F.sum("ahead") + 1).cast("int").alias("position"))
