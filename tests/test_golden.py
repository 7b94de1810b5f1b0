"""Small hand-worked cases for thresholds, formulas and decisions."""

import math

import pytest
from pyspark.sql import functions as F

from editquiz.operators import evaluate, filters, matrix, questions, recommend, sampling, text
from editquiz.operators.indexing import build_index, dense_index


def titles(spark, names):
    return spark.createDataFrame([(i, 0, t) for i, t in enumerate(names)], "doc_id bigint, namespace int, title string")


KEPT = ["Alan Turing", "Timeline of chess", "Apollo 11", "Switzerland in the Eurovision Song Contest 2014"]
LISTY = ["List of rivers", "Journalist of the Year", "Queen discography", "Glossary of golf", "Band line-ups"]
DATED = ["1953 Detroit Lions season", "3M", "Who?2", "Deaths in March 2010", "China at the 2014 Olympics", "Paris, 1919"]


def test_title_patterns(spark):
    cat = titles(spark, KEPT + LISTY + DATED)
    rows = {r["title"]: (r["l"], r["d"]) for r in cat.select(
        "title", filters.is_list_title(F.col("title")).alias("l"), filters.is_dated_title(F.col("title")).alias("d")).collect()}
    for t in KEPT:
        assert rows[t] == (False, False), t
    for t in LISTY:
        assert rows[t][0], t
    for t in DATED:
        assert rows[t][1], t


def test_null_titles_are_kept(spark):
    cat = spark.createDataFrame([(1, 0, None)], "doc_id bigint, namespace int, title string")
    edits = spark.createDataFrame([(10, 1, 5, "x")], "rev_id bigint, doc_id bigint, user_id bigint, user_name string")
    assert filters.drop_list_titles(edits, cat).count() == 1
    assert filters.drop_dated_titles(edits, cat).count() == 1


def test_core_filter_reaches_true_fixed_point(spark):
    cells = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (2, 10, 1), (2, 11, 1), (3, 10, 1)],
                                  "user_id bigint, doc_id bigint, n bigint")
    res = filters.core_filter(cells, min_doc=2, min_user=2)
    assert sorted((r.user_id, r.doc_id) for r in res.cells.collect()) == [(1, 10), (1, 11), (2, 10), (2, 11)]
    again = filters.core_filter(res.cells, min_doc=2, min_user=2)
    assert again.cells.count() == 4 and again.rounds == 1


def test_core_filter_round_cap(spark):
    cells = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (2, 10, 1), (2, 11, 1), (3, 10, 1)],
                                  "user_id bigint, doc_id bigint, n bigint")
    with pytest.raises(RuntimeError):
        filters.core_filter(cells, min_doc=2, min_user=2, max_rounds=1)


def test_tf_idf_bounds_and_weights(spark):
    # Five docs; term 1 in one doc, term 2 in two, term 4 in four.
    rows = [(0, 1, 1), (0, 2, 3), (1, 2, 1)] + [(d, 4, 1) for d in range(4)] + [(4, 9, 0), (4, 8, 2), (4, 8, -1)]
    tc = spark.createDataFrame(rows, "doc_id bigint, term_id bigint, n bigint")
    w = {(r.doc_id, r.term_id): r.weight for r in text.tf_idf(tc, min_df=1, max_df=0.8).collect()}
    assert set(w) == {(0, 2), (1, 2)}
    assert w[(0, 2)] == pytest.approx(1.270249, abs=1e-6)
    assert w[(1, 2)] == pytest.approx(0.635124, abs=1e-6)


def test_holdout_needs_forty_docs(spark):
    rows = [(1, d, 1) for d in range(39)] + [(2, d, 1) for d in range(40)]
    cells = spark.createDataFrame(rows, "user_id bigint, doc_id bigint, n bigint")
    h = sampling.holdout_positives(cells)
    counts = {r.user_id: r.c for r in h.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    assert counts == {2: 20}


def test_validation_split_masks_across_users(spark):
    rows = [(u, d, 1) for u in range(20) for d in range(6)]
    cells = spark.createDataFrame(rows, "user_id bigint, doc_id bigint, n bigint")
    out = sampling.validation_split(cells, rows_per_bucket=3)
    masked = sorted((r.user_id, r.doc_id) for r in out.filter("role = 'masked'").collect())
    assert masked == [(19, 0), (19, 5)]


def test_split_is_exact_and_disjoint(spark):
    cells = spark.createDataFrame([(u, 1, 1) for u in range(1, 101)], "user_id bigint, doc_id bigint, n bigint")
    s = sampling.split_users(cells, 0.1, rows_per_bucket=7)
    counts = {r.split: r.c for r in s.groupBy("split").agg(F.count("*").alias("c")).collect()}
    assert counts == {"test": 10, "train": 90}
    assert s.select("user_id").distinct().count() == 100


@pytest.mark.parametrize("per_bucket", [1, 3, 1000])
def test_dense_index_matches_row_number(spark, per_bucket):
    ids = [7, 3, 10**12, 5, 2**40, 11, 0, 99]
    df = spark.createDataFrame([(i,) for i in ids], "doc_id bigint")
    got = {r.doc_id: r.idx for r in build_index(df, "doc_id", rows_per_bucket=per_bucket).collect()}
    assert got == {v: i for i, v in enumerate(sorted(ids))}


def test_dense_index_on_composite_keys(spark):
    rows = [(e, d) for d in range(30) for e in (d % 4,)]
    df = spark.createDataFrame(rows, "edits bigint, doc_id bigint")
    got = {(r.edits, r.doc_id): r.i for r in dense_index(df, ["edits", "doc_id"], name="i", rows_per_bucket=4).collect()}
    assert got == {k: i for i, k in enumerate(sorted(rows))}


Q = [(0, [0.9, 0.1]), (1, [0.7, -0.4]), (2, [0.1, 0.8]), (3, [-0.2, 0.6]), (4, [-0.6, -0.3]), (5, [-0.8, -0.7])]
SEEN = [(0, 0, 2), (0, 2, 1), (1, 4, 1), (1, 5, 1), (2, 1, 1), (2, 3, 2)]


@pytest.fixture()
def small(spark):
    q = spark.createDataFrame(Q, "doc_id bigint, vec array<double>")
    seen = spark.createDataFrame(SEEN, "user_id bigint, doc_id bigint, n bigint")
    return q, seen


def test_topic_extremes(small):
    q, _ = small
    ext = questions.topic_extremes(q, 2, width=2)
    got = {(r.topic, r.side): [] for r in ext.collect()}
    for r in ext.orderBy("rank").collect():
        got[(r.topic, r.side)].append(r.doc_id)
    assert got == {(0, "top"): [0, 1], (0, "bottom"): [5, 4], (1, "top"): [2, 3], (1, "bottom"): [5, 1]}


def test_projection_stratify_and_majority(spark, small):
    q, seen = small
    users = seen.select("user_id").distinct()
    ans = questions.projection_answers(seen, q, users, 2)
    got = {(r.user_id, r.topic): r.answer for r in ans.collect()}
    assert got == pytest.approx({(0, 0): 1.9, (0, 1): 1.0, (1, 0): -1.4, (1, 1): -1.0, (2, 0): 0.3, (2, 1): 0.8})
    st = questions.stratify_answers(ans, levels=3)
    assert st.cuts == pytest.approx([-0.133333, 0.866667], abs=1e-6)
    lv = {(r.user_id, r.topic): r.level for r in st.levels.collect()}
    assert lv == {(0, 0): 1, (0, 1): 1, (1, 0): -1, (1, 1): -1, (2, 0): 0, (2, 1): 0}
    ext = questions.topic_extremes(q, 2, width=2)
    maj = {(r.user_id, r.topic): r.answer for r in questions.majority_answers(seen, ext, users, 2).collect()}
    assert maj == {(0, 0): 1, (0, 1): 1, (1, 0): -1, (1, 1): -1, (2, 0): 1, (2, 1): 0}


def test_scores_and_positions(spark, small):
    q, seen = small
    ans = spark.createDataFrame([(0, [1.0, 1.0])], "user_id bigint, vec array<double>")
    hold = spark.createDataFrame([(0, 3, 1)], "user_id bigint, doc_id bigint, label int")
    raw = recommend.rank_by_scores(ans, q, seen, hold, k=6)
    got = {r.doc_id: (r.position, r.score) for r in raw.collect()}
    assert {d: p for d, (p, _) in got.items()} == {3: 3, 1: 4, 4: 5, 5: 6}
    assert got[3][1] == pytest.approx(0.4) and got[5][1] == pytest.approx(-1.5)
    dense = recommend.rank_by_scores_dense(ans, q, seen, hold, k=6)
    assert {r.doc_id: r.position for r in dense.collect()} == {3: 1, 1: 2, 4: 3, 5: 4}
    m_raw = {r.k: (r.precision, r.recall) for r in evaluate.precision_recall_at_k(raw, hold, [2]).collect()}
    m_dense = {r.k: (r.precision, r.recall) for r in evaluate.precision_recall_at_k(dense, hold, [2]).collect()}
    assert m_raw == {2: (0.0, 0.0)} and m_dense == {2: (0.5, 1.0)}


def test_inter_set_cosine_and_topic_cohesion(spark, small):
    q, _ = small
    members = spark.createDataFrame([("a", 0), ("a", 1), ("b", 4), ("b", 5)], "s string, doc_id bigint")
    means = {r.s: r.vec for r in evaluate.set_mean_unit(members, q, 2, ["s"]).collect()}
    assert sum(x * y for x, y in zip(means["a"], means["b"])) == pytest.approx(-0.660112, abs=1e-6)
    ext = questions.topic_extremes(q, 2, width=2).select("topic", "side", "doc_id")
    coh = evaluate.set_cohesion(ext, q, 2, ["topic", "side"])
    per = {}
    for r in coh.collect():
        per.setdefault(r.topic, []).append(r.cohesion)
    topic = {t: sum(v) / 2 for t, v in per.items()}
    assert topic[0] == pytest.approx(0.887880, abs=1e-6) and topic[1] == pytest.approx(0.287712, abs=1e-6)


def test_irf_weights(spark):
    cells = spark.createDataFrame([(0, 0, 1), (1, 0, 1), (2, 0, 1), (0, 1, 1), (1, 2, 1), (0, 3, 1), (1, 3, 1),
                                   (2, 3, 1), (2, 4, 1), (1, 5, 1)], "user_id bigint, doc_id bigint, n bigint")
    w = {r.doc_id: r.value for r in matrix.irf_weight(cells).filter("user_id = 1 or doc_id in (1, 4)").collect()}
    assert w[0] == pytest.approx(math.log(3 / 4)) and w[1] == pytest.approx(0.405465, abs=1e-6)
    assert w[4] == pytest.approx(0.405465, abs=1e-6) and w[5] == pytest.approx(0.405465, abs=1e-6)


def test_random_baseline(spark):
    hold = spark.createDataFrame([(1, d, 1) for d in range(20)], "user_id bigint, doc_id bigint, label int")
    r = evaluate.random_baseline(hold, 1000, [20]).first()
    assert r.closed_mean == pytest.approx(0.4) and r.closed_sd == pytest.approx(0.626099, abs=1e-6)
    r2 = evaluate.random_baseline(hold, 100, [300]).first()
    assert r2.closed_mean == pytest.approx(60.0) and r2.truncated_mean == pytest.approx(1.6e-9, rel=0.2)


def test_matrix_multiply_matches_numpy(spark):
    import numpy as np

    a = [(0, 0, 1.0), (0, 2, 2.0), (1, 1, 3.0), (2, 0, -1.0)]
    b = [(0, 1, 4.0), (1, 0, 5.0), (2, 1, 1.0), (2, 2, 2.0)]
    A = spark.createDataFrame(a, "row_id bigint, col_id bigint, value double")
    B = spark.createDataFrame(b, "row_id bigint, col_id bigint, value double")
    got = {(r.row_id, r.col_id): r.value for r in matrix.matrix_multiply(A, B).collect()}
    da, db = np.zeros((3, 3)), np.zeros((3, 3))
    for i, j, v in a:
        da[i, j] = v
    for i, j, v in b:
        db[i, j] = v
    want = da @ db
    assert all(abs(got.get((i, j), 0.0) - want[i, j]) < 1e-12 for i in range(3) for j in range(3))


def test_job_outputs_round_trip(spark, data_root, tmp_path):
    import os

    from editquiz.plans import jobs
    from editquiz.sources.readers import read_matrix

    folder = os.path.join(data_root, "sf0.01")
    report = jobs.run_user_doc_matrix(spark, folder, str(tmp_path))
    stored = read_matrix(spark, str(tmp_path))
    assert stored.train.count() + stored.test.count() == report["nonzeros"]
    assert stored.doc_index.count() == report["columns"] and stored.user_index.count() == report["rows"]
    assert report["core_rounds"] >= 1


def test_integer_division_collapses_levels(spark):
    rows = [(u, 0, float(u)) for u in range(70)]
    ans = spark.createDataFrame(rows, "user_id bigint, topic int, answer double")
    st = questions.stratify_answers(ans, 7, int_division=True)
    assert st.cuts == pytest.approx([69 * f / 100 for f in (14, 28, 42, 57, 71, 85)])
    levels = sorted({r.level for r in st.levels.collect()})
    assert levels == [-1.0, 0.0, 1.0]
    by_b = {}
    for r in st.levels.collect():
        b = sum(1 for c in st.cuts if r.user_id > c)
        by_b[b] = r.level
    assert [by_b[b] for b in range(7)] == [-1, -1, -1, 0, 0, 0, 1]


def test_small_matrix_and_list_operators(spark, tmp_path):
    from editquiz.operators.indexing import align_rows
    from editquiz.sources.readers import read_id_list

    cells = spark.createDataFrame([(1, 10, 3), (1, 11, 1), (2, 10, 2), (3, 12, 5)], "user_id bigint, doc_id bigint, n bigint")
    assert {r.n for r in matrix.binarize(cells).collect()} == {1}
    scaled = {(r.user_id, r.doc_id): r.n for r in matrix.matrix_scale(cells, 2).collect()}
    assert scaled[(1, 10)] == 6
    weights = spark.createDataFrame([(10, 0.5), (11, 2.0)], "doc_id bigint, weight double")
    by_col = {(r.user_id, r.doc_id): r.n for r in matrix.matrix_scale(cells, weights).collect()}
    assert by_col == {(1, 10): 1.5, (1, 11): 2.0, (2, 10): 1.0}
    t = {(r.user_id, r.doc_id) for r in matrix.transpose(cells).collect()}
    assert t == {(10, 1), (11, 1), (10, 2), (12, 3)}
    vecs = matrix.to_vectors(cells)
    assert {r.user_id: list(r.doc_ids) for r in vecs.collect()} == {1: [10, 11], 2: [10], 3: [12]}
    back = {(r.user_id, r.doc_id, r.value) for r in matrix.to_cells(vecs).collect()}
    assert back == {(1, 10, 3.0), (1, 11, 1.0), (2, 10, 2.0), (3, 12, 5.0)}
    ids = spark.createDataFrame([(1,), (3,)], "user_id bigint")
    assert {r.user_id for r in filters.keep_ids(cells, ids, "user_id").collect()} == {1, 3}
    assert {r.user_id for r in filters.discard_ids(cells, ids, "user_id").collect()} == {2}
    edits = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 10)], "user_id bigint, doc_id bigint")
    assert {r.user_id for r in filters.filter_by_count(edits, "user_id", 3).collect()} == {1}
    assert {r.user_id for r in filters.filter_by_count(edits, "user_id", 1, distinct_of="doc_id", bound="upper").collect()} == {2}
    top = filters.filter_by_percentile(edits, "doc_id", 0.5)
    assert {r.doc_id for r in top.collect()} == {10}
    index = spark.createDataFrame([(10, 0), (12, 1)], "doc_id bigint, idx bigint")
    assert {(r.doc_id, r.idx) for r in align_rows(cells, index, "doc_id").collect()} == {(10, 0), (12, 1)}
    # A made-up list file: padding, an empty line and a repeat.
    f = tmp_path / "ids.txt"
    f.write_text("  alpha \nbeta\n\nalpha\nBeta\n")
    assert sorted(r.value for r in read_id_list(spark, str(f)).collect()) == ["Beta", "alpha", "beta"]
