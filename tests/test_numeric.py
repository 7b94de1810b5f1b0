"""Jobs without result SQL, checked against NumPy brute force, exact round trips or stated bounds."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from editquiz.operators import matrix, questions, text, topk
from editquiz.plans import evaluation as ev
from editquiz.plans import factors as fa
from editquiz.plans import logs as lg
from editquiz.plans import matrices as mx
from editquiz.plans.context import EditData
from tests.compare import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def vectors_np(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "doc_vectors.parquet")).orderBy("doc_id").collect()
    return np.array([r.doc_id for r in rows]), np.array([r.vec for r in rows], dtype=float)


def test_normalize_prepare_gram_pca(spark, sf):
    ids, x = vectors_np(spark, sf)
    norm = {r.doc_id: r.vec for r in fa.normalize_columns(spark, sf).collect()}
    want = x / np.linalg.norm(x, axis=0)
    assert np.allclose(np.array([norm[i] for i in ids]), want)
    prior = {r.doc_id: r.vec for r in fa.prepare_prior(spark, sf, k=5).collect()}
    c = (x - x.mean(axis=0))[:, :5]
    want = c / (np.linalg.norm(c, axis=1, keepdims=True) + 1e-60)
    assert np.allclose(np.array([prior[i] for i in ids]), want)
    s = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    vals, vecs = np.linalg.eigh(s)
    order = np.argsort(-vals)[:5]
    got = fa.pca(spark, sf).toPandas()
    for c_i, col in enumerate(order):
        v = vecs[:, col]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        comp = got[got.component == c_i].sort_values("dim")
        assert np.allclose(comp.loading.to_numpy(), v, atol=1e-8)
        assert np.allclose(comp.eigenvalue.to_numpy(), vals[col])


def test_top_k_is_whole_when_blocks_lie_in_many_partitions(spark):
    """Users and docs come from one table; equal scores go to the smaller doc."""
    vectors = np.random.default_rng(4).normal(size=(90, 3))
    vectors[60:] = vectors[:30]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "doc_id long, vec array<double>").persist()
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        best = topk.top_k_dot(table.withColumnRenamed("doc_id", "user_id"), table, 5, user_block=20, doc_block=30)
        found = {(r["user_id"], r["rank"]): r["doc_id"] for r in best.collect()}
    finally:
        spark.conf.unset(merging)
    scores = np.round(vectors @ vectors.T, 9)
    assert found == {(u, i + 1): d for u in range(90) for i, d in enumerate(np.lexsort((np.arange(90), -scores[u]))[:5])}


def test_truncated_svd_rejects_bad_rank(spark, sf):
    with pytest.raises(ValueError):
        mx.content_prior(spark, sf, k=0)
    with pytest.raises(ValueError):
        mx.content_prior(spark, sf, k=1001)


def test_init_user_factors_are_centred_unit_rows(spark, sf):
    f = fa.init_user_factors(spark, sf).toPandas()
    m = np.stack(f.vec.to_numpy())
    assert m.shape[1] == 16
    assert np.allclose(np.linalg.norm(m, axis=1), 1.0)
    u = int(f.user_id.iloc[0])
    raw = np.array([int(hashlib.md5(f"42:init:{v}:{j}".encode()).hexdigest()[:8], 16) / 2**32
                    for v in f.user_id for j in range(16)]).reshape(-1, 16)
    c = raw - raw.mean(axis=0)
    want = c / (np.linalg.norm(c, axis=1, keepdims=True) + 1e-60)
    assert np.allclose(m, want) and u in set(f.user_id)


def test_sample_batch_composition(spark, sf):
    d = EditData(spark, sf)
    b1 = fa.sample_batch(spark, sf, size=2000, step=3).toPandas()
    b2 = fa.sample_batch(spark, sf, size=2000, step=3).toPandas()
    t = d.train.toPandas()
    b = min(2000, len(t))
    assert len(b1) == b and (b1.observed.sum() == int(0.9 * b))
    obs = b1[b1.observed]
    assert not obs.duplicated(["user_id", "doc_id"]).any()
    truth = {(r.user_id, r.doc_id): r.n for r in t.itertuples()}
    assert all(truth[(r.user_id, r.doc_id)] == r.n for r in obs.itertuples())
    uni = b1[~b1.observed]
    assert all(truth.get((r.user_id, r.doc_id), 0) == r.n for r in uni.itertuples())
    share = (uni.n > 0).mean()
    users, docs = t.user_id.nunique(), d.matrix_docs.count()
    p = len(t) / (users * docs)
    assert abs(share - p) <= 4 * np.sqrt(p * (1 - p) / len(uni))
    assert b1.sort_values(["user_id", "doc_id", "n"]).reset_index(drop=True).equals(
        b2.sort_values(["user_id", "doc_id", "n"]).reset_index(drop=True))


def test_approx_answer_cuts_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {(r.user_id, r.topic): r.level for r in ev.stratify_answers(spark, folder).collect()}
    approx = {(r.user_id, r.topic): r.level for r in ev.approx_answer_cuts(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(exact[k] - approx[k]) <= 1 / 3 + 1e-12 for k in exact)


def test_approx_doc_editors_error(spark, sf):
    exact = {r.doc_id: r.editors for r in lg.doc_activity(spark, sf).collect()}
    est = {r.doc_id: r.editors_est for r in lg.approx_doc_editors(spark, sf).collect()}
    assert exact.keys() == est.keys()
    errs = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errs) <= 0.15 and np.mean([e <= 0.05 for e in errs]) >= 0.99


def test_bootstrap_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    vals = np.array([r.cohesion for r in ev.topic_cohesion(spark, folder).collect() if r.cohesion is not None])
    b = ev.bootstrap_mean(spark, folder).first()
    b2 = ev.bootstrap_mean(spark, folder).first()
    n, s = len(vals), vals.std()
    # Float sums may be added in another order on a rerun, so equal means equal to rounding noise.
    assert b.resamples == 1000 and np.allclose(list(b), list(b2), rtol=1e-9, atol=1e-12)
    assert abs(b.mean - vals.mean()) <= 4 * s / np.sqrt(1000 * n)
    assert abs(b.sd - s / np.sqrt(n)) <= 0.15 * s / np.sqrt(n)
    assert b.p025 <= b.mean <= b.p975


def test_topic_cohesion_bounded(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = ev.topic_cohesion(spark, folder).collect()
    assert len(rows) == 16
    assert all(r.cohesion is None or -1 - 1e-9 <= r.cohesion <= 1 + 1e-9 for r in rows)


def test_latent_profiles_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {r.user_id: np.array(r.vec) for r in ev.latent_profiles(spark, folder).collect()}
    levels = ev.stratify_answers(spark, folder).toPandas()
    ids, x = vectors_np(spark, folder)
    top = {}
    for t in range(16):
        order = sorted(range(len(ids)), key=lambda i: (-x[i, t], ids[i]))[:20]
        low = sorted(range(len(ids)), key=lambda i: (x[i, t], ids[i]))[:20]
        top[t] = (x[order].mean(axis=0), x[low].mean(axis=0))
    for u, grp in levels.groupby("user_id"):
        want = sum(max(a, 0) * top[t][0] + max(-a, 0) * top[t][1] for t, a in zip(grp.topic, grp.level))
        assert np.allclose(got[u], want)


def test_recommend_als_checks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    d = EditData(spark, folder)
    recs = ev.recommend_als(spark, folder).toPandas()
    seen = {(r.user_id, r.doc_id) for r in d.visible.collect()}
    hold = {(r.user_id, r.doc_id) for r in d.holdout.collect()}
    n_docs = d.matrix_docs.count()
    users = {r.user_id for r in d.holdout_users.collect()}
    assert set(recs.user_id) == users
    for u, g in recs.groupby("user_id"):
        cands = n_docs - sum(1 for s in seen if s[0] == u)
        assert len(g) == min(300, cands)
        assert sorted(g.position) == list(range(1, len(g) + 1))
    assert not any((r.user_id, r.doc_id) in seen for r in recs.itertuples())
    assert all(r.hit == int((r.user_id, r.doc_id) in hold) for r in recs.itertuples())


def test_als_beats_chance(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    out = {r.k: r for r in ev.als_baseline_eval(spark, folder).collect()}
    n_docs = EditData(spark, folder).matrix_docs.count()
    rec = [out[k].recall_mean for k in sorted(out)]
    assert rec == sorted(rec)
    assert out[300].recall_mean >= 2 * 300 / n_docs


def test_recall_never_falls(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    m = ev.precision_recall_at_k(spark, folder).toPandas()
    for _, g in m.groupby("user_id"):
        r = g.sort_values("k").recall.to_numpy()
        assert (np.diff(r) >= -1e-12).all()


def test_holdout_with_negatives_invariants(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    out = mx.holdout_with_negatives(spark, folder).toPandas()
    assert not out.duplicated(["user_id", "doc_id"]).any()
    d = EditData(spark, folder)
    edited = {(r.user_id, r.doc_id) for r in d.test.collect()}
    neg = out[out.label == 0]
    assert not any((r.user_id, r.doc_id) in edited for r in neg.itertuples())
    assert (neg.groupby("user_id").size() <= 20).all()


def test_profile_and_answer_rankings_hide_seen_docs(spark, sf):
    d = EditData(spark, sf)
    seen = {(r.user_id, r.doc_id) for r in d.visible.collect()}
    for recs in (ev.recommend_from_profiles(spark, sf), ev.recommend_from_answers(spark, sf)):
        rows = recs.collect()
        assert rows and not any((r.user_id, r.doc_id) in seen for r in rows)
        assert all(1 <= r.position <= 300 for r in rows)


def test_row_vectors_round_trip(spark, sf):
    vecs = mx.row_vectors(spark, sf)
    back = matrix.to_cells(vecs.withColumnRenamed("counts", "values"), "user_id", "doc_id")
    cells = EditData(spark, sf).matrix.select("user_id", "doc_id", F.col("n").cast("double").alias("value"))
    assert back.exceptAll(cells).count() == 0 and cells.exceptAll(back).count() == 0


def test_truncated_svd_query_schema(spark, sf):
    out = mx.truncated_svd(spark, sf)
    assert out.columns == ["component", "term_id", "value", "sigma"]


def test_title_vocabulary_is_dense(spark, sf):
    v = mx.title_vocabulary(spark, sf).toPandas().sort_values("token")
    assert list(v.idx) == list(range(len(v)))
    con = duck(sf)
    want = con.execute(mx.TITLE_WORD_COUNTS_SQL).fetchdf()
    assert set(v.token) == set(want.token)


def test_best_scores_equal_a_full_sort():
    from editquiz.operators.topk import _best

    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 200):
        ids = rng.permutation(n)
        for scores in (rng.integers(0, 5, n).astype(float), np.where(rng.random(n) < 0.6, np.nan, 1.0)):
            order = np.lexsort([ids, -scores])
            for take in (0, 1, 5, n, n + 3):
                assert _best(scores, ids, take).tolist() == order[:take].tolist()
