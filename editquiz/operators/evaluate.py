"""Ranking metrics, chance levels and set-cohesion measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editquiz.functions import vectors as V
from editquiz.functions.hashing import hash32

DEFAULT_KS = (20, 50, 100, 200, 300)


def precision_recall_at_k(recs: DataFrame, holdout: DataFrame, ks: Sequence[int] = DEFAULT_KS,
                          drop_empty: bool = False) -> DataFrame:
    """(user_id, k, hits, precision, recall) for every holdout user and k.

    Recall divides by the user's number of positive holdout rows; users
    without any hit within k count as 0 unless ``drop_empty``.
    """
    truth = holdout.filter(F.col("label") == 1).groupBy("user_id").agg(F.count(F.lit(1)).alias("_h"))
    hits = recs.filter(F.col("hit") == 1).groupBy("user_id").agg(
        *[F.sum(F.when(F.col("position") <= k, 1).otherwise(0)).alias(f"_k{k}") for k in ks])
    if drop_empty:
        listed = recs.groupBy("user_id").agg(*[F.sum(F.when(F.col("position") <= k, 1).otherwise(0)).alias(f"_n{k}") for k in ks])
        truth = truth.join(listed, "user_id")
    j = truth.join(hits, "user_id", "left")
    stacked = j.select("user_id", "_h", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.coalesce(F.col(f"_k{k}"), F.lit(0)).cast("bigint").alias("hits"),
                 (F.col(f"_n{k}") if drop_empty else F.lit(1)).alias("_listed"))
        for k in ks])).alias("_m"))
    out = stacked.filter(F.col("_m._listed") > 0).select(
        "user_id", F.col("_m.k").cast("int").alias("k"), F.col("_m.hits").alias("hits"),
        (F.col("_m.hits") / F.col("_m.k")).alias("precision"), (F.col("_m.hits") / F.col("_h")).alias("recall"))
    return out


def metric_summary(metrics: DataFrame, by: Sequence[str] = ("k",)) -> DataFrame:
    """Mean and sample standard deviation of precision and recall per k."""
    return metrics.groupBy(*by).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("precision").alias("precision_mean"), F.stddev_samp("precision").alias("precision_sd"),
        F.avg("recall").alias("recall_mean"), F.stddev_samp("recall").alias("recall_sd"),
    )


def random_baseline(holdout: DataFrame, n_docs: int, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """(user_id, k, truncated_mean, truncated_sd, closed_mean, closed_sd) of a random ranking.

    Hits within k follow Binomial(k, p), p = h / N.  The truncated sums stop at
    i = h (a truncated form); the closed forms are k p and sqrt(k p (1 - p)).
    ``n_docs`` is the number of candidate docs N.
    """
    h = holdout.filter(F.col("label") == 1).groupBy("user_id").agg(F.count(F.lit(1)).alias("h"))
    g = h.withColumn("N", F.lit(int(n_docs))).withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    g = g.withColumn("p", F.col("h") / F.col("N"))
    # w(i) = C(k, i) p^i (1 - p)^(k - i), built up as w(i) = w(i - 1) * (k - i + 1) / i * p / (1 - p).
    init = F.struct(F.pow(1 - F.col("p"), F.col("k")).alias("w"), F.lit(0.0).alias("m1"), F.lit(0.0).alias("m2"))
    ratio = F.try_divide(F.col("p"), 1 - F.col("p"))

    def step(acc, i):
        w = acc["w"] * F.greatest(F.col("k") - i + 1, F.lit(0)) / i * ratio
        return F.struct(w.alias("w"), (acc["m1"] + i * w).alias("m1"), (acc["m2"] + i * i * w).alias("m2"))

    sums = F.aggregate(F.sequence(F.lit(1), F.greatest(F.col("h"), F.lit(1)).cast("int")), init, step)
    g = g.withColumn("_s", sums)
    mean = F.col("_s.m1")
    return g.select(
        "user_id", F.col("k").cast("int").alias("k"),
        mean.alias("truncated_mean"),
        F.sqrt(F.greatest(F.col("_s.m2") - mean * mean, F.lit(0.0))).alias("truncated_sd"),
        (F.col("k") * F.col("p")).alias("closed_mean"),
        F.sqrt(F.col("k") * F.col("p") * (1 - F.col("p"))).alias("closed_sd"),
    )


def set_cohesion(members: DataFrame, vectors: DataFrame, dim: int, set_cols: Sequence[str]) -> DataFrame:
    """Mean pairwise cosine per set: (|sum u|^2 - sum |u|^2) / (n (n - 1)); null when n < 2.

    Uses sums of unit vectors per set, so no pairs are formed.
    """
    j = members.join(vectors.select("doc_id", "vec"), "doc_id").withColumn("_u", V.unit(F.col("vec")))
    sums = j.groupBy(*set_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum(V.sq_norm(F.col("_u"))).alias("_sq"),
        *V.component_sums("_u", dim))
    total = V.sq_norm(V.assemble(dim)) if dim > 0 else F.lit(0.0)
    coh = F.when(F.col("n") >= 2, (total - F.col("_sq")) / (F.col("n") * (F.col("n") - 1)))
    return sums.select(*set_cols, "n", coh.alias("cohesion"))


def set_mean_unit(members: DataFrame, vectors: DataFrame, dim: int, set_cols: Sequence[str]) -> DataFrame:
    """Mean unit vector per set: (set..., n, vec)."""
    j = members.join(vectors.select("doc_id", "vec"), "doc_id").withColumn("_u", V.unit(F.col("vec")))
    sums = j.groupBy(*set_cols).agg(F.count(F.lit(1)).alias("n"),
                                    *[F.avg(F.col("_u")[i]).alias(f"_s{i}") for i in range(dim)])
    return sums.select(*set_cols, "n", V.assemble(dim).alias("vec"))


def inter_set_cosine(a: DataFrame, b: DataFrame, vectors: DataFrame, dim: int, set_cols: Sequence[str]) -> DataFrame:
    """Mean cosine over all pairs across two sets per key: the dot product of their mean unit vectors."""
    ma = set_mean_unit(a, vectors, dim, set_cols).select(*set_cols, F.col("vec").alias("_a"))
    mb = set_mean_unit(b, vectors, dim, set_cols).select(*set_cols, F.col("vec").alias("_b"))
    return ma.join(mb, list(set_cols)).select(*set_cols, V.dot(F.col("_a"), F.col("_b")).alias("cosine"))


def bootstrap_mean(values: DataFrame, value: str, times: int = 1000, seed: int = 42) -> DataFrame:
    """Bootstrap the mean of ``value``: (resamples, mean, sd, p025, p975).

    Values are numbered; each resample draws n indices with seeded hashes; the
    draws are joined to the values, averaged per resample and summarised.
    """
    from editquiz.operators.indexing import dense_index

    n = values.count()
    spark = values.sparkSession
    # Equal values are interchangeable, so numbering by value is deterministic in effect.
    numbered = dense_index(values.select(value), [value], name="_i", n_rows=n).select("_i", value)
    draws = spark.range(times * max(n, 1)).select(
        (F.col("id") / F.lit(max(n, 1))).cast("bigint").alias("_rs"),
        F.pmod(hash32(seed, "boot", F.col("id")), F.lit(max(n, 1))).alias("_i"))
    means = draws.join(numbered, "_i").groupBy("_rs").agg(F.avg(value).alias("_m"))
    return means.agg(
        F.lit(times).cast("int").alias("resamples"), F.avg("_m").alias("mean"), F.stddev_pop("_m").alias("sd"),
        F.percentile("_m", 0.025).alias("p025"), F.percentile("_m", 0.975).alias("p975"))
