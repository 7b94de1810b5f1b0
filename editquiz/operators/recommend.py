"""Recommenders: questionnaire scores, latent profiles, popularity and ALS.

All of them end in the same ranking step: number each user's candidates,
drop the docs the user has already seen, and flag held-out hits.  With raw
positions the numbering happens before seen docs are removed (positions keep
their gaps); with dense positions after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editquiz.operators.indexing import build_index, dense_index
from editquiz.operators.topk import top_k_dot


#: Cells of one block of the matrix factorisation.
CELLS_PER_BLOCK = 2_000_000


def flag_hits(recs: DataFrame, holdout: DataFrame) -> DataFrame:
    truth = holdout.filter(F.col("label") == 1).select("user_id", "doc_id", F.lit(1).alias("_hit"))
    return recs.join(truth, ["user_id", "doc_id"], "left").withColumn(
        "hit", F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_hit")


def rank_by_scores(user_vectors: DataFrame, candidates: DataFrame, seen: DataFrame, holdout: DataFrame,
                   k: int = 300, avoid: DataFrame | None = None, n_users: int | None = None,
                   n_docs: int | None = None) -> DataFrame:
    """(user_id, doc_id, position, score, hit) with raw positions 1..k, seen docs removed after numbering."""
    cands = candidates.select("doc_id", "vec")
    if avoid is not None:
        cands = cands.join(avoid.select("doc_id"), "doc_id", "left_anti")
    best = top_k_dot(user_vectors.select("user_id", "vec"), cands, k, n_users=n_users, n_docs=n_docs)
    unseen = best.join(seen.select("user_id", "doc_id"), ["user_id", "doc_id"], "left_anti")
    out = unseen.select("user_id", "doc_id", F.col("rank").cast("int").alias("position"), "score")
    return flag_hits(out, holdout).select("user_id", "doc_id", "position", "score", "hit")


def rank_unseen(user_vectors: DataFrame, candidates: DataFrame, seen: DataFrame, k: int = 300) -> DataFrame:
    """(user_id, doc_id, position, score): seen docs are skipped before numbering, so each user gets min(k, unseen) rows.

    Each user block keeps k + (the user's seen count) docs, enough to fill k
    after removing seen ones; a user's seen count is bounded by the bot ceiling.
    """
    seen_pairs = seen.select("user_id", "doc_id").distinct()
    n_seen = seen_pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_s"))
    users = user_vectors.select("user_id", "vec").join(n_seen, "user_id", "left").withColumn(
        "_take", F.lit(k) + F.coalesce(F.col("_s"), F.lit(0)))
    best = top_k_dot(users, candidates.select("doc_id", "vec"), "_take")
    unseen = best.join(seen_pairs, ["user_id", "doc_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.asc("rank"))
    out = unseen.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return out.select("user_id", "doc_id", "position", "score")


def rank_by_scores_dense(user_vectors: DataFrame, candidates: DataFrame, seen: DataFrame, holdout: DataFrame,
                         k: int = 300) -> DataFrame:
    """The ranking of ``rank_unseen`` with held-out hits flagged."""
    return flag_hits(rank_unseen(user_vectors, candidates, seen, k), holdout).select(
        "user_id", "doc_id", "position", "score", "hit")


def global_order_recs(order: DataFrame, users: DataFrame, seen: DataFrame, holdout: DataFrame, k: int = 300,
                      with_score: bool = True) -> DataFrame:
    """Give every user the first k entries of one global ranking, minus their seen docs.

    ``order`` is (doc_id, position[, score]) with positions 1, 2, ....  The
    first k entries (bounded by k) become a literal array that each user row
    explodes, so no join between users and the ranking is needed.
    """
    head = order.filter(F.col("position") <= k).orderBy("position").collect()
    fields = [T.StructField("doc_id", T.LongType()), T.StructField("position", T.IntegerType())]
    if with_score:
        fields.append(T.StructField("score", T.DoubleType()))
    items = []
    for r in head:
        vals = [F.lit(int(r["doc_id"])).cast("bigint").alias("doc_id"), F.lit(int(r["position"])).cast("int").alias("position")]
        if with_score:
            vals.append(F.lit(float(r["score"])).cast("double").alias("score"))
        items.append(F.struct(*vals))
    arr = F.array(*items) if items else F.array().cast(T.ArrayType(T.StructType(fields)))
    per_user = users.select("user_id").distinct().select("user_id", F.explode(arr).alias("_r"))
    cols = ["user_id", F.col("_r.doc_id").alias("doc_id"), F.col("_r.position").alias("position")]
    if with_score:
        cols.append(F.col("_r.score").alias("score"))
    recs = per_user.select(*cols).join(seen.select("user_id", "doc_id"), ["user_id", "doc_id"], "left_anti")
    out = flag_hits(recs, holdout)
    names = ["user_id", "doc_id", "position"] + (["score"] if with_score else []) + ["hit"]
    return out.select(*names)


def hits_in_order(order: DataFrame, holdout: DataFrame, k: int = 300) -> DataFrame:
    """(user_id, position, hit): where held-out docs stand among the first k of one global ranking.

    Held-out docs are never seen ones, so metrics need no list per user.
    """
    head = order.filter(F.col("position") <= k).select("doc_id", "position")
    truth = holdout.filter(F.col("label") == 1).select("user_id", "doc_id")
    return truth.join(F.broadcast(head), "doc_id").select("user_id", "position", F.lit(1).alias("hit"))


def edit_popularity_order(train: DataFrame, matrix_docs: DataFrame, k: int | None = None) -> DataFrame:
    """(doc_id, position, score): docs by total training edits (docs without any score 0), top k or all."""
    totals = train.groupBy("doc_id").agg(F.sum("n").cast("double").alias("score"))
    docs = matrix_docs.select("doc_id").distinct().join(totals, "doc_id", "left").fillna(0.0, ["score"])
    if k is None:
        numbered = dense_index(docs.withColumn("_fewest", -F.col("score")), ["_fewest", "doc_id"])
        return numbered.select("doc_id", (F.col("idx") + 1).cast("int").alias("position"), "score")
    head = docs.orderBy(F.desc("score"), F.asc("doc_id")).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("doc_id"))).cast("int"))


def unseen_positions(order: DataFrame, targets: DataFrame, seen: DataFrame) -> DataFrame:
    """(user_id, doc_id, position): where each user's targets stand in one global ranking without the docs they have seen.

    ``order`` is (doc_id, position); targets and seen docs (user_id, doc_id) must not overlap.
    """
    cells = targets.select("user_id", "doc_id", F.lit(0).alias("_seen")).union(
        seen.select("user_id", "doc_id", F.lit(1)).distinct())
    skipped = F.sum("_seen").over(Window.partitionBy("user_id").orderBy("position"))
    placed = cells.join(order.select("doc_id", "position"), "doc_id").withColumn("position", (F.col("position") - skipped).cast("int"))
    return placed.filter("_seen = 0").select("user_id", "doc_id", "position")


def view_popularity_order(resolved: DataFrame, matrix_docs: DataFrame) -> DataFrame:
    """(doc_id, position): resolved page-view list restricted to matrix docs, renumbered."""
    kept = resolved.join(matrix_docs.select("doc_id").distinct(), "doc_id", "left_semi")
    # One day's list is a short ranked list, so one window over it is cheap.
    return kept.select("doc_id", F.row_number().over(Window.orderBy("position")).cast("int").alias("position"))


def als_factors(fit_cells: DataFrame, rank: int = 50, max_iter: int = 10, reg: float = 0.1, alpha: float = 1.0,
                seed: int = 42, rows_per_bucket: int | None = None):
    """Implicit-feedback ALS on (user_id, doc_id, n); returns (user factors, doc factors) keyed by real ids.

    ALS needs 32-bit ids, so users and docs get dense indices first.
    """
    from pyspark.ml.recommendation import ALS

    from editquiz.session import checkpoint_dir

    checkpoint_dir(fit_cells.sparkSession)
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    cells = fit_cells.groupBy("user_id", "doc_id").agg(F.sum("n").alias("n"))
    uidx = build_index(cells, "user_id", name="_u", **kw)
    didx = build_index(cells, "doc_id", name="_d", **kw)
    data = cells.join(uidx, "user_id").join(didx, "doc_id").select(
        F.col("_u").cast("int").alias("u"), F.col("_d").cast("int").alias("d"), F.col("n").cast("float").alias("r"))
    data = data.persist()
    # Ten blocks are the solver's default; larger inputs get more, so that a block stays small.
    blocks = max(10, data.count() // CELLS_PER_BLOCK)
    als = ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
              userCol="u", itemCol="d", ratingCol="r", nonnegative=False)
    model = als.fit(data)
    data.unpersist()
    users = model.userFactors.join(uidx, F.col("id") == F.col("_u")).select(
        "user_id", F.col("features").cast("array<double>").alias("vec"))
    docs = model.itemFactors.join(didx, F.col("id") == F.col("_d")).select(
        "doc_id", F.col("features").cast("array<double>").alias("vec"))
    return users, docs
