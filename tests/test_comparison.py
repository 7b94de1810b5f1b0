"""Recommenders compared on the same editors, and newcomers replayed, against SQL and full rankings."""

import os

import numpy as np
import pytest
from editquiz.operators.topk import target_positions
from editquiz.plans.factors import content_start


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_positions_skip_seen_docs_and_break_ties_by_id(spark):
    """Many equal scores, ids beyond 2^53, several blocks; compared with a sorted list."""
    rng = np.random.default_rng(5)
    ids = [(1 << 60) + i for i in range(40)]
    vec = {i: rng.integers(-1, 2, 2).astype(float) for i in ids}
    users = {u: rng.integers(-1, 2, 2).astype(float) for u in range(6)}
    seen = {u: set(rng.choice(ids, u * 3, replace=False).tolist()) for u in users}
    targets = {u: [i for i in ids if i not in seen[u]][::2] for u in users}

    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    found = target_positions(
        frame([(u, v.tolist()) for u, v in users.items()], "user_id long, vec array<double>"),
        frame([(i, v.tolist()) for i, v in vec.items()], "doc_id long, vec array<double>"),
        frame([(u, i) for u, t in targets.items() for i in t], "user_id long, doc_id long"), user_block=2, doc_block=7,
        seen=frame([(u, i) for u, s in seen.items() for i in s], "user_id long, doc_id long"))
    want = set()
    for u, v in users.items():
        order = sorted((i for i in ids if i not in seen[u]), key=lambda i: (-float(v @ vec[i]), i))
        want |= {(u, i, order.index(i) + 1) for i in targets[u]}
    assert {tuple(r) for r in found.collect()} == want
