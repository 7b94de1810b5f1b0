"""Runnable jobs: read the input folder, write results under an output folder, return a report.

Run from the command line as::

    python -m editquiz.plans.jobs <job> --data <input folder> --out <output folder> [--param name=value ...]

Every job writes Parquet (and JSON where a serving system wants it) and
prints a one-line JSON report.  Outputs are written with ``overwrite`` into
paths the job owns, so re-running a job replaces its previous results.  Jobs
with a ``matrix`` parameter can start from the folder of a stored count matrix
instead of the revision log.
"""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.operators import evaluate, filters, questions, sampling, stats, topic_fit, topics
from editquiz.operators.indexing import dense_index
from editquiz.operators.svd import svd_row_vectors
from editquiz.plans import comparison, discovery, evaluation, exports, factors, matrices
from editquiz.plans.context import EditData, MatrixParams
from editquiz.sources import readers, text_files
from editquiz.sources.writers import write_matrix, write_model


def _write(df: DataFrame, out: str, name: str, fmt: str = "parquet") -> str:
    path = os.path.join(out, name)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def run_clean_edits(spark: SparkSession, data: str, out: str) -> dict:
    d = EditData(spark, data)
    _write(d.clean_edits, out, "clean_edits")
    _write(d.revision_log.quarantine, out, "quarantine")
    report = d.revision_log.report()
    report.update(filters.clean_edits_report(d.revision_log.clean_rows(["rev_id", "doc_id", "user_id", "user_name"]), d.catalog, d.bots).first().asDict())
    return report


def run_edit_statistics(spark: SparkSession, data: str, out: str) -> dict:
    d = EditData(spark, data)
    e = d.kept_pairs
    docs, users = stats.doc_activity(e), stats.user_activity(e)
    lengths = stats.doc_lengths(d.doc_terms, e)
    _write(docs, out, "doc_activity")
    _write(users, out, "user_activity")
    _write(lengths, out, "doc_lengths")
    _write(stats.edit_statistics(e, d.doc_terms), out, "edit_statistics")
    return stats.activity_summary(docs, users, lengths).first().asDict()


def run_keep_lists(spark: SparkSession, data: str, out: str, min_words: int = 100) -> dict:
    d = EditData(spark, data, MatrixParams(min_words=min_words))
    keep = d.keep_lists.persist()
    _write(keep.filter(F.col("kind") == "doc").select(F.col("id").alias("doc_id")), out, "keep_docs")
    _write(keep.filter(F.col("kind") == "user").select(F.col("id").alias("user_id")), out, "keep_users")
    return stats.keep_list_report(d.kept_pairs, keep)


def run_user_doc_matrix(spark: SparkSession, data: str, out: str, min_doc: int = 20, min_user: int = 20,
                        max_user_docs: int = 200_000, test_frac: float = 0.1, max_rounds: int = 100) -> dict:
    p = MatrixParams(min_doc=min_doc, min_user=min_user, max_user_docs=max_user_docs, test_frac=test_frac,
                     max_rounds=max_rounds)
    d = EditData(spark, data, p)
    m = d.matrix
    info = {r["split"]: r.asDict() for r in stats.matrix_info(m).collect()}
    manifest = {"rows": info["all"]["users"], "columns": info["all"]["docs"], "nonzeros": info["all"]["cells"],
                "core_rounds": d.core_rounds, "min_doc": min_doc, "min_user": min_user,
                "max_user_docs": max_user_docs, "test_frac": test_frac, "splits": info}
    write_matrix(m, out, manifest)
    return manifest


def run_tfidf_matrix(spark: SparkSession, data: str, out: str, min_df: int = 50, max_df: float = 0.1) -> dict:
    x = matrices.tfidf_matrix(spark, data, min_df, max_df).persist()
    _write(x, out, "tfidf")
    shape = x.agg(F.countDistinct("doc_id").alias("docs"), F.countDistinct("term_id").alias("terms"),
                  F.count(F.lit(1)).alias("nonzeros")).first().asDict()
    return shape


def run_content_prior(spark: SparkSession, data: str, out: str, k: int = 20, min_df: int = 50) -> dict:
    prior = matrices.content_prior(spark, data, k, min_df)
    path = _write(prior, out, "content_prior")
    return {"k": k, "rows": spark.read.parquet(path).count()}


def run_holdout_set(spark: SparkSession, data: str, out: str, matrix: str = "") -> dict:
    d = EditData(spark, data, matrix_dir=matrix)
    _write(d.holdout, out, "holdout")
    return {"users": d.holdout_users.count(), "rows": d.holdout.count()}


def run_questionnaire(spark: SparkSession, data: str, out: str, n_questions: int | None = None, width: int = 20) -> dict:
    q = factors.questionnaire(spark, data, n_questions, width).persist()
    _write(q, out, "questions")
    _write(questions.questions_map(q), out, "questions_map", "json")
    _write(questions.avoid_list(q), out, "avoid_list")
    questions.questions_text(q).select("text").coalesce(1).write.mode("overwrite").text(os.path.join(out, "questions_text"))
    return {"questions": q.select("topic").distinct().count(), "shown_docs": questions.avoid_list(q).count()}


def _eval_outputs(spark, out, d: EditData, recs: DataFrame, prefix: str) -> dict:
    recs = recs.persist()
    per_user = evaluate.precision_recall_at_k(recs, d.holdout).persist()
    _write(recs, out, f"{prefix}_recommendations")
    _write(per_user, out, f"{prefix}_metrics")
    summary = evaluate.metric_summary(per_user)
    _write(summary, out, f"{prefix}_summary")
    return {str(r["k"]): r.asDict() for r in summary.collect()}


def run_questionnaire_offline_eval(spark: SparkSession, data: str, out: str, stratified: bool = True, matrix: str = "") -> dict:
    d = EditData(spark, data, matrix_dir=matrix)
    recs = evaluation._answer_ranking(d, stratified)
    return _eval_outputs(spark, out, d, recs, "questionnaire")


def run_popularity_baseline_eval(spark: SparkSession, data: str, out: str, matrix: str = "") -> dict:
    d = EditData(spark, data, matrix_dir=matrix)
    return {"edits": _eval_outputs(spark, out, d, evaluation._edit_popularity(d), "edits"),
            "views": _eval_outputs(spark, out, d, evaluation._view_popularity(d), "views")}


def run_als_baseline_eval(spark: SparkSession, data: str, out: str, rank: int = 50, matrix: str = "") -> dict:
    d = EditData(spark, data, matrix_dir=matrix)
    return _eval_outputs(spark, out, d, evaluation._als(d, rank=rank), "als")


def run_recommender_comparison(spark: SparkSession, data: str, out: str, matrix: str = "", holdout: str = "") -> dict:
    """All recommenders on the same editors; ``matrix`` and ``holdout`` are the folders of stored ones."""
    recalls = _write(comparison.editor_recalls(EditData(spark, data, matrix_dir=matrix, holdout_dir=holdout)), out, "editor_recalls")
    summary = _write(comparison.compare_methods(spark.read.parquet(recalls)), out, "comparison")
    return {f"{r.method} {r.k}": r.recall_mean for r in spark.read.parquet(summary).collect()}


def run_import_text(spark: SparkSession, data: str, out: str) -> dict:
    """Typed tables from tab-separated and JSON files, for all other jobs to read."""
    return text_files.import_tables(spark, data, out)


def run_one_pass_matrix(spark: SparkSession, data: str, out: str, discard_docs: str = "", discard_users: str = "") -> dict:
    """The count matrix in one pass; the lists are files with one id per line."""
    def ids(path: str, column: str) -> DataFrame | None:
        return readers.read_id_list(spark, path, column).select(F.col(column).cast("bigint")) if path else None

    m = matrices.one_pass_matrix(spark, data, ids(discard_docs, "doc_id"), ids(discard_users, "user_id"))
    _write(m, out, "one_pass_matrix")
    return stats.matrix_info(m, split_col=None).drop("split").first().asDict()


def run_edit_svd_vectors(spark: SparkSession, data: str, out: str, k: int = 20, matrix: str = "") -> dict:
    """Doc vectors from the edits, and the editor basis V that they are projected on."""
    d = EditData(spark, data, matrix_dir=matrix)
    found = svd_row_vectors(d.train, k, rows=d.matrix_docs)
    _write(found.vectors, out, "edit_vectors")
    _write(found.basis, out, "edit_basis")
    return {"singular_values": found.sigma.tolist()}


def run_indexed_matrix_export(spark: SparkSession, data: str, out: str) -> dict:
    """Number a stored count matrix and its TF-IDF matrix; ``data`` is the folder that both jobs wrote to."""
    found = exports.index_matrices(readers.read_matrix(spark, data), spark.read.parquet(os.path.join(data, "tfidf")))
    _write(found.cells, out, "cells")
    for name, index in found.indexes.items():
        _write(index, out, f"{name}_index")
    return found.shapes()


def run_core_filter(spark: SparkSession, data: str, out: str, min_doc: int = 20, min_user: int = 20,
                    max_user_docs: int = 200_000, max_rounds: int = 100) -> dict:
    """The activity core of the cleaned edits, and how many rounds it took to reach it."""
    edits = EditData(spark, data).kept_pairs
    cells = edits.groupBy("user_id", "doc_id").agg(F.count("*").alias("n"))
    core = filters.core_filter(cells, min_doc, min_user, max_user_docs, max_rounds)
    path = _write(edits.join(core.cells.select("user_id", "doc_id"), ["user_id", "doc_id"], "left_semi"), out, "core_edits")
    return {"rounds": core.rounds, "edits": spark.read.parquet(path).count()}


def run_stratify_answers(spark: SparkSession, data: str, out: str, levels: int = 7, approximate: bool = False, matrix: str = "") -> dict:
    """The test editors' answers in levels, and the values at which they were cut."""
    d = EditData(spark, data, matrix_dir=matrix)
    answers = questions.projection_answers(d.visible, d.doc_vectors, d.holdout_users, d.width)
    found = questions.stratify_answers(answers, levels, approximate)
    _write(found.levels, out, "answer_levels")
    return {"cuts": found.cuts}


def run_title_words(spark: SparkSession, data: str, out: str) -> dict:
    """Word counts of all article titles, and the vocabulary with its dense indices."""
    counts, vocabulary = matrices.title_words(spark, data)
    _write(counts, out, "title_words")
    return {"words": spark.read.parquet(_write(vocabulary, out, "title_vocabulary")).count()}


def run_title_map_export(spark: SparkSession, data: str, out: str) -> dict:
    """The id-to-title map as JSON lines, one {"doc_id", "title"} entry per line, written by many tasks."""
    m = readers.read_catalog(spark, data).select(F.col("doc_id").cast("string").alias("doc_id"), "title")
    path = os.path.join(out, "title_map")
    m.write.mode("overwrite").json(path, ignoreNullFields=False)
    return {"entries": spark.read.json(path).count()}


def run_online_bundle_export(spark: SparkSession, data: str, out: str) -> dict:
    b = factors.online_bundle(spark, data).persist()
    _write(b.select("idx", "doc_id", "vec").orderBy("idx"), out, "factors")
    _write(b.select("doc_id", "title"), out, "id_title", "json")
    _write(b.select("doc_id", "idx"), out, "id_index")
    q = factors.questionnaire(spark, data)
    _write(questions.questions_map(q), out, "questions", "json")
    _write(b.filter("avoid").select("doc_id", "title"), out, "avoid_list")
    return {"docs": b.count(), "avoid": b.filter("avoid").count()}


def run_joint_topic_model(spark: SparkSession, data: str, out: str, steps: int = 500, batch_size: int = 20_000,
                          validate: bool = True, matrix: str = "") -> dict:
    """Fit the topic model and store it, with its training trace; report how coherent its topics are in content.

    With ``validate``, some cells are kept out of the fit to judge it by.
    """
    d = EditData(spark, data, matrix_dir=matrix)
    fit, masked = factors.fit_model(d, validate, params=topics.ModelParams(batch_size=batch_size), steps=steps)
    prior = topic_fit.every_doc(factors.content_start(d), d.matrix_docs, fit.k).persist()
    parameters = asdict(fit.params) | {"k": fit.k, "steps": steps, "seed": fit.seed, "validate": validate}
    write_model(out, fit.user_factors, fit.doc_factors, prior, parameters)
    report = {"parameters": parameters}
    if masked is not None:
        _write(topic_fit.training_trace(fit, sampling.mask_holdout(d.train, masked), masked), out, "trace")
        report |= masked.agg(F.countDistinct("user_id").alias("validation_editors"), F.count("*").alias("masked_cells")).first().asDict()
    sides = questions.topic_extremes(readers.read_model(spark, out).doc_factors, fit.k)
    cohesion = evaluate.set_cohesion(sides.select("topic", "side", "doc_id"), prior, fit.k, ["topic", "side"])
    return report | {"cohesion": evaluation.summarize_cohesion(cohesion.groupBy("topic").agg(F.avg("cohesion").alias("cohesion"))).first().asDict()}


def run_joint_model_eval(spark: SparkSession, data: str, out: str, model: str = "", matrix: str = "") -> dict:
    """Evaluate a stored topic model, given by its folder, next to its prior; without one, fit it first."""
    if not model:
        model = os.path.join(out, "model")
        run_joint_topic_model(spark, data, model, validate=False, matrix=matrix)
    stored = readers.read_model(spark, model)
    metrics = evaluation.evaluate_factors(EditData(spark, data, matrix_dir=matrix), {"joint": stored.doc_factors, "prior": stored.prior})
    _write(metrics, out, "metrics")
    summary = evaluation.summarize_methods(spark.read.parquet(os.path.join(out, "metrics")))
    _write(summary, out, "summary")
    return {f"{r.method} {r.k}": r.recall_mean for r in summary.collect()}


def run_editor_fold_in(spark: SparkSession, data: str, out: str, model: str = "", matrix: str = "") -> dict:
    """Topic factors of the test editors; ``model`` is the folder of a fitted model, else the content prior serves."""
    doc_factors = readers.read_model(spark, model).doc_factors if model else None
    _write(discovery.editor_fold_in(spark, data, doc_factors, EditData(spark, data, matrix_dir=matrix)), out, "editor_factors")
    return {"editors": spark.read.parquet(os.path.join(out, "editor_factors")).count()}


def run_doc_index(spark: SparkSession, data: str, out: str) -> dict:
    idx = dense_index(EditData(spark, data).edit_pairs.select("doc_id").distinct(), ["doc_id"])
    _write(idx, out, "doc_index")
    return {"docs": spark.read.parquet(os.path.join(out, "doc_index")).count()}


def run_stream_ingest(spark: SparkSession, data: str, out: str, max_files: int = 0) -> dict:
    """Stream the revision files under ``data`` into ``out``; rerun with the same ``out`` to resume."""
    from editquiz.streaming import jobs as streams

    t = streams.ingest_revisions(spark, streams.stream_source(spark, data), out, max_files or None)
    return {"revisions": streams.read_appended(spark, t.path("revisions")).count(),
            "quarantined": streams.read_appended(spark, t.path("quarantine")).count()}


def run_stream_daily_activity(spark: SparkSession, data: str, out: str, max_files: int = 0) -> dict:
    from editquiz.streaming import jobs as streams

    t = streams.daily_activity_stream(spark, streams.stream_source(spark, data), out, max_files or None)
    return {"days": streams.read_latest(spark, t.path("daily"), streams.DAILY_SCHEMA).count(),
            "closed_days": streams.read_latest(spark, t.path("closed"), streams.DAILY_SCHEMA).count()}


def run_stream_user_activity(spark: SparkSession, data: str, out: str, max_files: int = 0) -> dict:
    from editquiz.streaming import jobs as streams

    t = streams.user_activity_stream(spark, streams.stream_source(spark, data), out, max_files or None)
    return {"users": streams.read_latest(spark, t.path("users"), streams.USERS_SCHEMA).count()}


def run_stream_matrix(spark: SparkSession, data: str, out: str, max_files: int = 0) -> dict:
    from editquiz.streaming import jobs as streams

    t = streams.matrix_stream(spark, streams.stream_source(spark, data), readers.read_catalog(spark, data),
                              readers.read_bot_list(spark, data), out, max_files or None)
    return {"cells": streams.read_latest(spark, t.path("counts"), streams.PAIRS_SCHEMA).count()}


JOBS: dict[str, Callable[..., dict]] = {
    "clean-edits": run_clean_edits,
    "edit-statistics": run_edit_statistics,
    "keep-lists": run_keep_lists,
    "user-doc-matrix": run_user_doc_matrix,
    "tfidf-matrix": run_tfidf_matrix,
    "content-prior": run_content_prior,
    "holdout-set": run_holdout_set,
    "questionnaire": run_questionnaire,
    "questionnaire-offline-eval": run_questionnaire_offline_eval,
    "popularity-baseline-eval": run_popularity_baseline_eval,
    "als-baseline-eval": run_als_baseline_eval,
    "recommender-comparison": run_recommender_comparison,
    "import-text": run_import_text,
    "one-pass-matrix": run_one_pass_matrix,
    "edit-svd-vectors": run_edit_svd_vectors,
    "indexed-matrix-export": run_indexed_matrix_export,
    "core-filter": run_core_filter,
    "stratify-answers": run_stratify_answers,
    "title-words": run_title_words,
    "title-map-export": run_title_map_export,
    "online-bundle-export": run_online_bundle_export,
    "joint-topic-model": run_joint_topic_model,
    "joint-model-eval": run_joint_model_eval,
    "editor-fold-in": run_editor_fold_in,
    "doc-index": run_doc_index,
    "stream-ingest": run_stream_ingest,
    "stream-daily-activity": run_stream_daily_activity,
    "stream-user-activity": run_stream_user_activity,
    "stream-matrix": run_stream_matrix,
}


def _parse_value(v: str):
    for cast in (int, float):
        try:
            return cast(v)
        except ValueError:
            pass
    if v.lower() in ("true", "false"):
        return v.lower() == "true"
    return v


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description="Run one editquiz job.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--data", required=True, help="folder with the input tables")
    ap.add_argument("--out", required=True, help="folder for the outputs")
    ap.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = ap.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"editquiz-{args.job}").getOrCreate()
    report = JOBS[args.job](spark, args.data, args.out, **{k: _parse_value(v) for k, v in params.items()})
    print(json.dumps(report, default=str))


if __name__ == "__main__":
    main()
