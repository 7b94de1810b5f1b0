"""The batched fit against single gradient steps, and exact quantiles and positions against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from editquiz.operators import quantiles, topk
from editquiz.operators.topk import target_positions, top_k_dot
from editquiz.plans import jobs
from editquiz.plans.evaluation import question_count_curve, questionnaire_offline_eval
from editquiz.sources import readers

K = 3


@pytest.fixture(scope="module")
def model(spark):
    """Made-up counts of 30 users and 40 docs, of which the last ten have no vector."""
    rng = np.random.default_rng(8)
    cells = [(u, 100 + d, int(rng.integers(1, 9))) for u in range(30) for d in range(40) if (u + d) % 2 == 0 and rng.random() < 0.8]
    vectors = [(100 + d, rng.normal(size=K).tolist()) for d in range(30)]
    cells = spark.createDataFrame(cells, "user_id long, doc_id long, n long")
    return cells, cells.select("doc_id").distinct(), spark.createDataFrame(vectors, "doc_id long, vec array<double>")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


@pytest.mark.parametrize("size", [1, 2, 9, 999, 1001, 30_000])
def test_quantiles(spark, size):
    rng = np.random.default_rng(size)
    values = np.where(rng.random(size) < 0.3, 1.0, rng.normal(size=size))
    rows = spark.createDataFrame([(float(v), i % 2) for i, v in enumerate(values)] + [(None, 0)], "v double, g int").repartition(4)
    at = [0, 1 / 7, 0.5, 6 / 7, 1]
    assert np.allclose(quantiles.exact_quantiles(rows, "v", at).first().cuts, np.quantile(values, at), atol=1e-12)
    for r in quantiles.exact_quantiles(rows, "v", at, ["g"]).collect():
        assert np.allclose(r.cuts, np.quantile(values[r.g :: 2], at), atol=1e-12)


def test_target_positions(spark):
    rng = np.random.default_rng(2)
    users = spark.createDataFrame([(u, rng.integers(-2, 3, K).astype(float).tolist()) for u in range(40)], "user_id long, vec array<double>")
    docs = spark.createDataFrame([(d, rng.integers(-2, 3, K).astype(float).tolist()) for d in range(200)], "doc_id long, vec array<double>")
    targets = spark.createDataFrame([(u, int(d)) for u in range(40) for d in rng.choice(210, 5, replace=False)], "user_id long, doc_id long")
    found = {(r.user_id, r.doc_id): r.position for r in target_positions(users, docs, targets, user_block=16, doc_block=64).collect()}
    ranks = {(r.user_id, r.doc_id): r["rank"] for r in top_k_dot(users, docs, 200).collect()}
    assert found == {t: ranks[t] for t in map(tuple, targets.collect()) if t in ranks}


def test_users_with_many_targets_come_in_small_blocks(spark, monkeypatch):
    """No task gets more than a bounded number of target vectors, and positions stay the same."""
    rng = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(150, 3)))], "doc_id long, vec array<double>")
    users = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(320, 3)))], "user_id long, vec array<double>")
    targets = spark.range(320).select(F.col("id").alias("user_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(99).cast("long"))).alias("doc_id"))
    want = {tuple(r) for r in target_positions(users, docs, targets).collect()}
    plain = topk._ahead_kernel

    def watched(keys):
        kernel = plain(keys)

        def run(block, others):
            assert block["_ids"].map(len).sum() <= 1500
            return kernel(block, others)
        return run

    monkeypatch.setattr(topk, "_ahead_kernel", watched)
    monkeypatch.setattr(topk, "BLOCK_NUMBERS", 1600, raising=False)
    assert {tuple(r) for r in target_positions(users, docs, targets).collect()} == want



def test_curve_ends_at_the_full_questionnaire(spark, data_root):
    folder = f"{data_root}/sf0.01"
    curve = question_count_curve(spark, folder).collect()
    full = sorted(questionnaire_offline_eval(spark, folder).collect())
    assert len(curve) == 2 * 16 * 5
    assert np.allclose(sorted(r[2:] for r in curve if r.questions == 16 and not r.normalized), full)
    assert len({r.recall_mean for r in curve if r.k == 50}) > 1


def test_stored_model_is_evaluated(spark, data_root, tmp_path):
    model, out = str(tmp_path / "model"), str(tmp_path / "eval")
    report = jobs.run_joint_topic_model(spark, f"{data_root}/sf0.01", model, steps=20)
    assert report["masked_cells"] > 0 and report["cohesion"]["mean"] > 0
    assert spark.read.parquet(f"{model}/trace").count() == 2
    assert readers.read_model(spark, model).parameters["steps"] == 20
    found = jobs.run_joint_model_eval(spark, f"{data_root}/sf0.01", out, model)
    assert len(found) == 10 and found["joint 300"] > 0
