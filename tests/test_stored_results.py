"""Jobs that start from stored results, and the reports that jobs return."""

import shutil

import numpy as np
import pytest

from editquiz.plans import evaluation, exports, factors, jobs, matrices
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def stored(spark, folder, tmp_path_factory):
    """A stored count matrix with its texts, and the doc vectors alone: no revision log."""
    out, tables = str(tmp_path_factory.mktemp("stored")), tmp_path_factory.mktemp("tables")
    jobs.run_user_doc_matrix(spark, folder, out)
    jobs.run_tfidf_matrix(spark, folder, out, min_df=5)
    shutil.copy(f"{folder}/doc_vectors.parquet", tables)
    return out, str(tables)


def test_export_matches_sql(spark, folder):
    sql = exports.INDEXED_MATRIX_EXPORT_SQL.replace("df > 50", "df > 5")
    assert assert_same(exports.indexed_matrix_export(spark, folder, min_df=5), sql, folder) > 0
    assert duck(folder).execute(f"SELECT count(DISTINCT matrix) FROM ({sql})").fetchone() == (3,)


def test_export_from_stored_results(spark, stored, tmp_path):
    shapes = jobs.run_indexed_matrix_export(spark, stored[0], str(tmp_path))
    cells = spark.read.parquet(f"{tmp_path}/cells").toPandas()
    for name, own in cells.groupby("matrix"):
        assert own.row_idx.max() < shapes[name]["rows"] and own.col_idx.max() < shapes[name]["columns"]
    docs = {r.id for r in spark.read.parquet(f"{tmp_path}/docs_index").collect()}
    assert len(docs) == shapes["train"]["columns"] == shapes["text"]["rows"]


def test_evaluation_without_the_revision_log(spark, folder, stored, tmp_path):
    matrix, tables = stored
    found = jobs.run_questionnaire_offline_eval(spark, tables, str(tmp_path), matrix=matrix)
    want = {str(r.k): r.recall_mean for r in evaluation.questionnaire_offline_eval(spark, folder).collect()}
    assert want and {k: r["recall_mean"] for k, r in found.items()} == pytest.approx(want)


def test_reports(spark, folder, stored, tmp_path):
    core = jobs.run_core_filter(spark, folder, str(tmp_path))
    assert core["rounds"] >= 1 and core["edits"] > 0
    cuts = jobs.run_stratify_answers(spark, stored[1], str(tmp_path), matrix=stored[0])["cuts"]
    answers = evaluation.projection_answers(spark, folder).join(matrices.holdout_set(spark, folder).select("user_id").distinct(), "user_id")
    assert np.allclose(cuts, np.quantile(answers.toPandas().answer, np.arange(1, 7) / 7))
    assert jobs.run_title_words(spark, folder, str(tmp_path))["words"] == matrices.title_vocabulary(spark, folder).count() > 0


def test_online_bundle(spark, folder, tmp_path):
    """What a questionnaire service loads: vectors by dense index, titles, and the articles shown in questions."""
    report = jobs.run_online_bundle_export(spark, folder, str(tmp_path))
    vectors = duck(folder).execute("SELECT doc_id, vec FROM doc_vectors ORDER BY doc_id").fetchall()
    found = sorted(spark.read.parquet(f"{tmp_path}/factors").collect())
    assert [(r.idx, r.doc_id, r.vec) for r in found] == [(i, d, v) for i, (d, v) in enumerate(vectors)]
    shown = {r.doc_id for r in factors.questionnaire(spark, folder).collect()}
    assert {r.doc_id for r in spark.read.parquet(f"{tmp_path}/avoid_list").collect()} == shown
    assert (report["docs"], report["avoid"]) == (len(vectors), len(shown)) and shown
