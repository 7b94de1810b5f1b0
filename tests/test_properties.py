"""Randomised checks against brute-force versions built in plain Python."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from editquiz.operators import filters, matrix
from editquiz.operators.indexing import dense_index

EDGES = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(1, 3)), max_size=40)


def brute_core(cells, min_doc, min_user):
    cur = dict(cells)
    while True:
        docs, users = defaultdict(int), defaultdict(int)
        for (u, d), n in cur.items():
            docs[d] += n
        nxt = {k: n for k, n in cur.items() if docs[k[1]] >= min_doc}
        for (u, d), n in nxt.items():
            users[u] += n
        nxt = {k: n for k, n in nxt.items() if users[k[0]] >= min_user}
        if nxt == cur:
            return cur
        cur = nxt


@settings(max_examples=12, deadline=None)
@given(EDGES, st.integers(1, 4), st.integers(1, 4))
def test_core_filter_is_the_brute_force_fixed_point(spark, edges, min_doc, min_user):
    cells = defaultdict(int)
    for u, d, n in edges:
        cells[(u, d)] += n
    rows = [(u, d, n) for (u, d), n in cells.items()]
    df = spark.createDataFrame(rows, "user_id bigint, doc_id bigint, n bigint")
    got = filters.core_filter(df, min_doc, min_user)
    assert {(r.user_id, r.doc_id): r.n for r in got.cells.collect()} == brute_core(cells, min_doc, min_user)
    again = filters.core_filter(got.cells, min_doc, min_user)
    assert again.cells.count() == got.cells.count()


@settings(max_examples=10, deadline=None)
@given(st.sets(st.integers(-(2**62), 2**62), max_size=60), st.integers(1, 7))
def test_dense_index_is_sorted_position(spark, keys, per_bucket):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.i for r in dense_index(df, ["k"], name="i", rows_per_bucket=per_bucket).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_salted_transpose_product_matches_numpy(spark):
    rng = np.random.default_rng(7)
    dense = (rng.random((6, 9)) < 0.5) * rng.integers(1, 4, (6, 9))
    # One heavy user touching every doc.
    dense[0, :] = 2
    rows = [(u, d, int(dense[u, d])) for u in range(6) for d in range(9) if dense[u, d] > 0]
    df = spark.createDataFrame(rows, "user_id bigint, doc_id bigint, n bigint")
    out = matrix.co_occurrence(df, pairs_per_task=3).collect()
    got = {(r._a, r._b): (r.value, r.rows) for r in out}
    g = dense.T @ dense
    both = (dense > 0).T.astype(int) @ (dense > 0).astype(int)
    want = {(a, b): (int(g[a, b]), int(both[a, b])) for a in range(9) for b in range(a + 1, 9) if g[a, b] > 0}
    assert got == want
