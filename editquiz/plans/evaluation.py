"""Offline evaluation: answers, recommenders, metrics, baselines and cohesion measures.

Test editors answer every question from their visible history; their
held-out docs are the truth.  The questionnaire ranking is compared with
popularity and collaborative-filtering baselines on the same holdout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editquiz.operators import evaluate, filters, matrix, questions, recommend, sampling, topic_fit
from editquiz.operators.topk import target_positions
from editquiz.plans.context import EditData
from editquiz.plans.factors import VECTORS_CTE, content_start, fit_model
from editquiz.plans.logs import REVISIONS_CTE
from editquiz.plans.matrices import MATRIX_CTE, content_prior
from editquiz.sources import readers
from editquiz.sources.tables import read_table

KS = evaluate.DEFAULT_KS
DEPTH = 300


# ------------------------------------------------------------------ answers


def _projection(d: EditData, sign: bool = False, n_q: int | None = None) -> DataFrame:
    nq = d.n_q(n_q)
    return questions.projection_answers(d.visible, d.doc_vectors, d.test_users, nq, sign)


def _holdout_answers(d: EditData, sign: bool = False) -> DataFrame:
    return _projection(d, sign).join(d.holdout_users, "user_id", "left_semi")


def projection_answers(spark: SparkSession, data_dir: str, sign: bool = False) -> DataFrame:
    return _projection(EditData(spark, data_dir), sign)


def stratify_answers(spark: SparkSession, data_dir: str, levels: int = 7) -> DataFrame:
    d = EditData(spark, data_dir)
    return questions.stratify_answers(_holdout_answers(d), levels).levels


def approx_answer_cuts(spark: SparkSession, data_dir: str, levels: int = 7, accuracy: int = 10000) -> DataFrame:
    d = EditData(spark, data_dir)
    return questions.stratify_answers(_holdout_answers(d), levels, approximate=True, accuracy=accuracy).levels


def majority_answers(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    d = EditData(spark, data_dir)
    nq = d.width
    ext = questions.topic_extremes(d.doc_vectors, nq, width)
    return questions.majority_answers(d.visible, ext, d.test_users, nq)


def editor_answer_agreement(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """(user_id, agreeing, share): on how many topics an editor's projection and majority answers have the same sign."""
    d = EditData(spark, data_dir)
    nq = d.width
    ext = questions.topic_extremes(d.doc_vectors, nq, width)
    votes = questions.majority_answers(d.visible, ext, d.test_users, nq).withColumnRenamed("answer", "vote")
    same = F.signum("answer") == F.signum(F.col("vote").cast("double"))
    both = _projection(d).join(votes, ["user_id", "topic"]).groupBy("user_id")
    return both.agg(F.count_if(same).cast("int").alias("agreeing")).withColumn("share", F.col("agreeing") / F.lit(nq))


def _profiles(d: EditData, answers: DataFrame, value: str, width: int = 20) -> DataFrame:
    dim = d.width
    ext = questions.topic_extremes(d.doc_vectors, dim, width)
    cents = questions.side_centroids(ext, d.doc_vectors, dim)
    return questions.latent_profiles(answers, cents, dim, value)


def latent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = EditData(spark, data_dir)
    levels = questions.stratify_answers(_holdout_answers(d)).levels
    return _profiles(d, levels, "level")


# ------------------------------------------------------------------ recommenders


@dataclass
class QuestionnaireEvaluation:
    answers: DataFrame
    cuts: list | None
    recommendations: DataFrame
    per_user: DataFrame
    summary: DataFrame


def evaluate_questionnaire(test: DataFrame, holdout: DataFrame, factors: DataFrame, n_q: int,
                           stratify: bool = True, levels: int = 7, ks: Sequence[int] = KS,
                           k: int | None = None) -> QuestionnaireEvaluation:
    """Offline evaluation of a questionnaire for held-out editors, from plain tables.

    ``test`` holds the test editors' cells (user_id, doc_id, n), ``holdout`` their
    held-out positives, ``factors`` the candidate docs' vectors (doc_id, vec).
    The visible history (test minus holdout) answers every question by
    projection; answers are optionally stratified into ``levels`` pooled
    levels; every candidate is scored by the answers, ranked with raw
    positions up to ``k`` (default: the largest cut-off), seen docs removed;
    then precision and recall at each cut-off, per editor and summarised.
    """
    depth = k or max(ks)
    visible = sampling.mask_holdout(test, holdout)
    holders = holdout.select("user_id").distinct()
    ans = questions.projection_answers(visible, factors, test.select("user_id").distinct(), n_q).join(
        holders, "user_id", "left_semi")
    cuts = None
    if stratify:
        st = questions.stratify_answers(ans, levels)
        vecs, cuts = questions.answers_to_vectors(st.levels, n_q, "level"), st.cuts
    else:
        vecs = questions.answers_to_vectors(ans, n_q, "answer")
    recs = recommend.rank_by_scores(vecs, factors, visible, holdout, depth)
    per_user = evaluate.precision_recall_at_k(recs, holdout, ks)
    return QuestionnaireEvaluation(ans, cuts, recs, per_user, evaluate.metric_summary(per_user))


def _answer_ranking(d: EditData, stratified: bool = True, k: int = DEPTH) -> DataFrame:
    return evaluate_questionnaire(d.test, d.holdout, d.candidates, d.width, stratified, k=k).recommendations


def recommend_from_answers(spark: SparkSession, data_dir: str, k: int = DEPTH) -> DataFrame:
    return _answer_ranking(EditData(spark, data_dir), True, k)


def _profile_ranking(d: EditData, sign_answers: bool, k: int = DEPTH) -> DataFrame:
    if sign_answers:
        prof = _profiles(d, _holdout_answers(d, sign=True), "answer")
    else:
        prof = _profiles(d, questions.stratify_answers(_holdout_answers(d)).levels, "level")
    return recommend.rank_by_scores(prof, d.candidates, d.visible, d.holdout, k)


def recommend_from_profiles(spark: SparkSession, data_dir: str, k: int = DEPTH) -> DataFrame:
    return _profile_ranking(EditData(spark, data_dir), False, k)


def newcomer_recommendations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(user_id, position, doc_id, score): docs for editors who have too few edits for the count matrix.

    Their few edits answer the questionnaire; editors none of whose docs has a vector get no list.
    """
    d = EditData(spark, data_dir)
    cells = filters.drop_anonymous(d.kept_pairs, d.params.anonymous_id).groupBy("user_id", "doc_id").agg(
        F.count(F.lit(1)).alias("n"))
    few = cells.groupBy("user_id").agg(F.sum("n").alias("_t")).filter(F.col("_t") < d.params.min_user)
    seen = cells.join(few, "user_id", "left_semi").persist()
    known = seen.join(d.doc_vectors.select("doc_id"), "doc_id", "left_semi").select("user_id").distinct()
    answers = questions.projection_answers(seen, d.doc_vectors, known, d.width).persist()
    levels = questions.answers_to_vectors(questions.stratify_answers(answers).levels, d.width, "level")
    return recommend.rank_unseen(levels, d.candidates, seen, k).select("user_id", "position", "doc_id", "score")


def _edit_popularity(d: EditData, k: int = DEPTH) -> DataFrame:
    order = recommend.edit_popularity_order(d.train, d.matrix_docs, k)
    return recommend.global_order_recs(order, d.holdout_users, d.visible, d.holdout, k)


def recommend_edit_popularity(spark: SparkSession, data_dir: str, k: int = DEPTH) -> DataFrame:
    return _edit_popularity(EditData(spark, data_dir), k)


def resolve_views(views: DataFrame, catalog: DataFrame, day=None, days: DataFrame | None = None) -> DataFrame:
    """(position, doc_id, rank): one day's list resolved to content docs, gaps closed.

    ``day`` defaults to the latest day of ``days`` (the daily-list table), or of
    ``views`` when that is not given.  A title resolves to the largest
    namespace-0 doc_id with exactly that title; a doc reached twice keeps its
    smallest rank.  The list is one day's short ranked list, so a single window
    over it is cheap.
    """
    if day is None:
        day = (days if days is not None else views).agg(F.max("day").alias("day")).first()["day"]
    chosen = views.filter(F.col("day") == F.lit(day))
    titles = chosen.select("title", "rank")
    docs = catalog.filter(F.col("namespace") == 0).select("doc_id", "title").join(
        titles.select("title").distinct(), "title", "left_semi")
    best = docs.groupBy("title").agg(F.max("doc_id").alias("doc_id"))
    hits = titles.join(best, "title").groupBy("doc_id").agg(F.min("rank").alias("rank"))
    return hits.select(F.row_number().over(Window.orderBy("rank")).cast("int").alias("position"),
                       "doc_id", F.col("rank").cast("int").alias("rank"))


def resolve_pageviews(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    top = read_table(spark, data_dir, "top_views")
    return resolve_views(readers.flatten_pageviews(top), readers.read_catalog(spark, data_dir), day, days=top)


def view_order(d: EditData) -> DataFrame:
    top = read_table(d.spark, d.data_dir, "top_views")
    resolved = resolve_views(readers.flatten_pageviews(top), d.catalog, days=top)
    return recommend.view_popularity_order(resolved, d.matrix_docs)


def _view_popularity(d: EditData, k: int = DEPTH) -> DataFrame:
    return recommend.global_order_recs(view_order(d), d.holdout_users, d.visible, d.holdout, k, with_score=False)


def recommend_view_popularity(spark: SparkSession, data_dir: str, k: int = DEPTH) -> DataFrame:
    return _view_popularity(EditData(spark, data_dir), k)


def als_vectors(d: EditData, rank: int = 50) -> tuple[DataFrame, DataFrame]:
    """Vectors of the holdout users and of all matrix docs from a factorisation of training and visible edits."""
    users, docs = recommend.als_factors(d.train.unionByName(d.visible), rank=rank)
    # Matrix docs seen only in held-out cells have no factor; they stay candidates with score 0.
    cands = d.matrix_docs.join(docs, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("vec"), F.array_repeat(F.lit(0.0), rank)).alias("vec"))
    return users.join(d.holdout_users, "user_id", "left_semi"), cands


def _als(d: EditData, k: int = DEPTH, rank: int = 50) -> DataFrame:
    return recommend.rank_by_scores_dense(*als_vectors(d, rank), d.visible, d.holdout, k)


def recommend_als(spark: SparkSession, data_dir: str, k: int = DEPTH, rank: int = 50) -> DataFrame:
    return _als(EditData(spark, data_dir), k, rank)


# ------------------------------------------------------------------ metrics


def precision_recall_at_k(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS) -> DataFrame:
    d = EditData(spark, data_dir)
    return evaluate.precision_recall_at_k(_answer_ranking(d, True, max(ks)), d.holdout, ks)


def metric_summary(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS) -> DataFrame:
    return evaluate.metric_summary(precision_recall_at_k(spark, data_dir, ks))


def random_baseline(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS) -> DataFrame:
    d = EditData(spark, data_dir)
    return evaluate.random_baseline(d.holdout, d.matrix_docs.count(), ks)


def _summary(d: EditData, recs: DataFrame, ks: Sequence[int]) -> DataFrame:
    return evaluate.metric_summary(evaluate.precision_recall_at_k(recs, d.holdout, ks))


def questionnaire_offline_eval(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS) -> DataFrame:
    d = EditData(spark, data_dir)
    return _summary(d, _answer_ranking(d, True, max(ks)), ks)


def questionnaire_eval_unstratified(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS) -> DataFrame:
    d = EditData(spark, data_dir)
    return _summary(d, _answer_ranking(d, False, max(ks)), ks)


def profile_questionnaire_eval(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS) -> DataFrame:
    d = EditData(spark, data_dir)
    return _summary(d, _profile_ranking(d, True, max(ks)), ks)


def question_count_curve(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS, data: EditData | None = None) -> DataFrame:
    """Recommendation quality by number of questions asked, for raw and for column-normalised factors.

    (normalized, questions, k, users, precision and recall as in the other
    evaluations.)  Normalised factors serve for both answers and scores.
    """
    d = data or EditData(spark, data_dir)
    keys = ("user_id", "normalized", "questions")
    found = []
    for normalized in (False, True):
        q = matrix.normalize_columns(d.candidates, d.width).persist() if normalized else d.candidates
        answers = questions.projection_answers(d.visible, q, d.holdout_users, d.width)
        levels = questions.levels_by_length(questions.answers_to_vectors(answers, d.width), d.width)
        found.append(target_positions(levels.withColumn("normalized", F.lit(normalized)), q, d.holdout, keys))
    # A user with a setting counts as a user of its own.
    setting = F.struct(*keys).alias("user_id")
    hits = found[0].unionByName(found[1]).select(setting, "position", F.lit(1).alias("hit"))
    truth = d.holdout.withColumn("normalized", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "questions", F.explode(F.sequence(F.lit(1), F.lit(d.width)))).select(setting, "label")
    metrics = evaluate.precision_recall_at_k(hits, truth, ks).select("user_id.normalized", "user_id.questions", "k", "precision", "recall")
    return evaluate.metric_summary(metrics, ("normalized", "questions", "k"))


def evaluate_factors(d: EditData, methods: dict[str, DataFrame], ks: Sequence[int] = KS) -> DataFrame:
    """(method, user_id, k, hits, precision, recall): the questionnaire's metrics per editor for several doc factor tables."""
    metrics = []
    for method, factors in methods.items():
        width = readers.vector_width(factors)
        answers = questions.projection_answers(d.visible, factors, d.holdout_users, width)
        levels = questions.answers_to_vectors(questions.stratify_answers(answers).levels, width, "level")
        hits = target_positions(levels, factors, d.holdout).withColumn("hit", F.lit(1))
        metrics.append(evaluate.precision_recall_at_k(hits, d.holdout, ks).select(F.lit(method).alias("method"), "*"))
    return reduce(DataFrame.unionByName, metrics)


def summarize_methods(metrics: DataFrame) -> DataFrame:
    return evaluate.metric_summary(metrics, ("method", "k"))


def joint_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation quality of a fitted topic model's questionnaire, next to the content prior that it starts from."""
    d = EditData(spark, data_dir)
    fit, _ = fit_model(d)
    prior = topic_fit.every_doc(content_start(d), d.matrix_docs, fit.k)
    return summarize_methods(evaluate_factors(d, {"joint": fit.doc_factors.persist(), "prior": prior.persist()}))


def popularity_baseline_eval(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS) -> DataFrame:
    d = EditData(spark, data_dir)
    orders = {"edits": recommend.edit_popularity_order(d.train, d.matrix_docs, max(ks)), "views": view_order(d)}
    edits, views = (
        evaluate.precision_recall_at_k(recommend.hits_in_order(order, d.holdout, max(ks)), d.holdout, ks).withColumn("method", F.lit(name))
        for name, order in orders.items())
    out = evaluate.metric_summary(edits.unionByName(views), by=("method", "k"))
    return out.select("method", "k", "users", "precision_mean", "precision_sd", "recall_mean", "recall_sd")


def als_baseline_eval(spark: SparkSession, data_dir: str, ks: Sequence[int] = KS, rank: int = 50) -> DataFrame:
    d = EditData(spark, data_dir)
    return _summary(d, _als(d, max(ks), rank), ks)


# ------------------------------------------------------------------ cohesion


def editor_profile_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, docs, cohesion): mean pairwise cosine of each editor's doc vectors."""
    d = EditData(spark, data_dir)
    members = d.matrix.select("user_id", "doc_id").distinct()
    coh = evaluate.set_cohesion(members, d.doc_vectors, d.width, ["user_id"])
    users = d.matrix.select("user_id").distinct()
    return users.join(coh, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("docs"), "cohesion")


def question_contrast(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """(topic, contrast): mean cosine between a question's top and bottom docs."""
    v = readers.read_doc_vectors(spark, data_dir)
    dim = readers.vector_width(v)
    ext = questions.topic_extremes(v, dim, width).select("topic", "side", "doc_id")
    top = ext.filter(F.col("side") == "top").select("topic", "doc_id")
    bottom = ext.filter(F.col("side") == "bottom").select("topic", "doc_id")
    return evaluate.inter_set_cosine(top, bottom, v, dim, ["topic"]).select(
        "topic", F.col("cosine").alias("contrast"))


def topic_cohesion(spark: SparkSession, data_dir: str, width: int = 20, k: int = 20) -> DataFrame:
    """(topic, top_cohesion, bottom_cohesion, cohesion) measured in the text-derived content space."""
    d = EditData(spark, data_dir)
    qbar = content_prior(spark, data_dir, k, data=d).persist()
    dim_bar = readers.vector_width(qbar)
    q = d.doc_vectors.join(qbar.select("doc_id"), "doc_id", "left_semi")
    ext = questions.topic_extremes(q, d.width, width).select("topic", "side", "doc_id")
    coh = evaluate.set_cohesion(ext, qbar, dim_bar, ["topic", "side"])
    top = coh.filter(F.col("side") == "top").select("topic", F.col("cohesion").alias("top_cohesion"))
    bot = coh.filter(F.col("side") == "bottom").select("topic", F.col("cohesion").alias("bottom_cohesion"))
    # Every topic gets a row, with null cohesion when the content space has no docs.
    topics = spark.range(d.width).select(F.col("id").cast("int").alias("topic"))
    return topics.join(top, "topic", "left").join(bot, "topic", "left").select(
        "topic", "top_cohesion", "bottom_cohesion",
        ((F.col("top_cohesion") + F.col("bottom_cohesion")) / 2).alias("cohesion"))


def summarize_cohesion(cohesion: DataFrame) -> DataFrame:
    """Total, mean and sample standard deviation of cohesion over topics."""
    return cohesion.agg(F.sum("cohesion").alias("total"), F.avg("cohesion").alias("mean"),
                        F.stddev_samp("cohesion").alias("sd"))


def topic_cohesion_summary(spark: SparkSession, data_dir: str, width: int = 20, k: int = 20) -> DataFrame:
    """(total, mean, sd): how coherent the questionnaire's topics are overall."""
    return summarize_cohesion(topic_cohesion(spark, data_dir, width, k))


def bootstrap_mean(spark: SparkSession, data_dir: str, times: int = 1000, seed: int = 42) -> DataFrame:
    coh = topic_cohesion(spark, data_dir).filter(F.col("cohesion").isNotNull())
    return evaluate.bootstrap_mean(coh, "cohesion", times, seed)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL stating what the jobs above return; tests compare the two.

EVAL_CTE = MATRIX_CTE + "," + VECTORS_CTE.replace("cat AS (", "cat2 AS (") + """,
tusers AS (SELECT DISTINCT user_id FROM test),
topics AS (SELECT DISTINCT topic FROM qlong),
proj AS (SELECT v.user_id, q.topic, sum(v.n * q.value) AS s FROM visible v JOIN qlong q USING (doc_id)
         GROUP BY v.user_id, q.topic),
answers AS (SELECT u.user_id, t.topic, round(coalesce(p.s, 0), 9) AS answer
            FROM tusers u CROSS JOIN topics t LEFT JOIN proj p ON p.user_id = u.user_id AND p.topic = t.topic),
hu AS (SELECT DISTINCT user_id FROM holdout),
hans AS (SELECT * FROM answers WHERE user_id IN (SELECT user_id FROM hu)),
cuts AS (SELECT quantile_cont(answer, [1/7, 2/7, 3/7, 4/7, 5/7, 6/7]) AS q FROM hans),
levels AS (SELECT user_id, topic, (len(list_filter(q, lambda x: x < answer)) - 3) / 3.0 AS level FROM hans, cuts),
cand AS (SELECT * FROM qlong WHERE doc_id IN (SELECT doc_id FROM mdocs))
"""


def _ranked_sql(answer_table: str, value: str) -> str:
    return f"""
scores AS (SELECT a.user_id, c.doc_id, round(sum(c.value * a.{value}), 9) AS score
           FROM {answer_table} a JOIN cand c USING (topic) GROUP BY a.user_id, c.doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, doc_id) AS position FROM scores),
recs AS (
  SELECT r.user_id, r.doc_id, CAST(r.position AS INTEGER) AS position, r.score,
         CASE WHEN h.doc_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM ranked r LEFT JOIN holdout h USING (user_id, doc_id)
  WHERE r.position <= 300 AND NOT EXISTS (SELECT 1 FROM visible v WHERE v.user_id = r.user_id AND v.doc_id = r.doc_id))
"""


METRICS_SQL_TAIL = """,
ks AS (SELECT unnest([20, 50, 100, 200, 300]) AS k),
hsize AS (SELECT user_id, count(*) AS h FROM holdout GROUP BY user_id),
per_user AS (
  SELECT u.user_id, CAST(ks.k AS INTEGER) AS k,
         (SELECT count(*) FROM recs r WHERE r.user_id = u.user_id AND r.position <= ks.k AND r.hit = 1) AS hits, u.h
  FROM hsize u CROSS JOIN ks),
metrics AS (SELECT user_id, k, hits, hits / k AS precision, hits / h AS recall FROM per_user)
"""

SUMMARY_SELECT = """
SELECT k, count(*) AS users, avg(precision) AS precision_mean, stddev_samp(precision) AS precision_sd,
       avg(recall) AS recall_mean, stddev_samp(recall) AS recall_sd FROM metrics GROUP BY k"""

PROJECTION_ANSWERS_SQL = "WITH " + EVAL_CTE + "SELECT user_id, topic, answer FROM answers"

STRATIFY_ANSWERS_SQL = "WITH " + EVAL_CTE + "SELECT * FROM levels"

MAJORITY_ANSWERS_SQL = "WITH " + EVAL_CTE + """,
sides AS (SELECT topic, doc_id, CASE WHEN side = 'top' THEN 1 ELSE -1 END AS s FROM extremes),
votes AS (SELECT v.user_id, s.topic, sum(s.s) AS vote FROM (SELECT DISTINCT user_id, doc_id FROM visible) v
          JOIN sides s USING (doc_id) GROUP BY v.user_id, s.topic)
SELECT u.user_id, t.topic, CAST(sign(coalesce(v.vote, 0)) AS INTEGER) AS answer
FROM tusers u CROSS JOIN topics t LEFT JOIN votes v ON v.user_id = u.user_id AND v.topic = t.topic"""

RECOMMEND_FROM_ANSWERS_SQL = "WITH " + EVAL_CTE + "," + _ranked_sql("levels", "level") + "SELECT * FROM recs"

PRECISION_RECALL_AT_K_SQL = ("WITH " + EVAL_CTE + "," + _ranked_sql("levels", "level") + METRICS_SQL_TAIL
                             + "SELECT * FROM metrics")

METRIC_SUMMARY_SQL = "WITH " + EVAL_CTE + "," + _ranked_sql("levels", "level") + METRICS_SQL_TAIL + SUMMARY_SELECT

QUESTIONNAIRE_OFFLINE_EVAL_SQL = METRIC_SUMMARY_SQL

QUESTIONNAIRE_EVAL_UNSTRATIFIED_SQL = ("WITH " + EVAL_CTE + ", hraw AS (SELECT * FROM hans)," + _ranked_sql("hraw", "answer")
                                       + METRICS_SQL_TAIL + SUMMARY_SELECT)

PAGEVIEWS_CTE = r"""
pv AS (SELECT day, CAST(i AS INTEGER) AS rank, replace(items[1].articles[i].article, '_', ' ') AS title
       FROM top_views, range(1, len(items[1].articles) + 1) t(i)),
day_rows AS (SELECT title, rank FROM pv WHERE day = (SELECT max(day) FROM pv)),
res AS (SELECT d.title, max(c.doc_id) AS doc_id FROM (SELECT DISTINCT title FROM day_rows) d
        JOIN cat c ON c.title = d.title AND c.namespace = 0 GROUP BY d.title),
vhits AS (SELECT r.doc_id, min(d.rank) AS rank FROM day_rows d JOIN res r USING (title) GROUP BY r.doc_id),
resolved AS (SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS position, doc_id, rank FROM vhits)
"""

RESOLVE_PAGEVIEWS_SQL = "WITH " + REVISIONS_CTE + "," + PAGEVIEWS_CTE + "SELECT * FROM resolved"

POPULARITY_CTE = EVAL_CTE + "," + PAGEVIEWS_CTE + """,
pop AS (SELECT d.doc_id, coalesce(s.score, 0) AS score FROM mdocs d
        LEFT JOIN (SELECT doc_id, CAST(sum(n) AS DOUBLE) AS score FROM train GROUP BY doc_id) s USING (doc_id)),
pop_order AS (SELECT doc_id, score, row_number() OVER (ORDER BY score DESC, doc_id) AS position FROM pop),
edit_recs AS (
  SELECT u.user_id, o.doc_id, CAST(o.position AS INTEGER) AS position, o.score,
         CASE WHEN h.doc_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM hu u CROSS JOIN pop_order o LEFT JOIN holdout h ON h.user_id = u.user_id AND h.doc_id = o.doc_id
  WHERE o.position <= 300 AND NOT EXISTS (SELECT 1 FROM visible v WHERE v.user_id = u.user_id AND v.doc_id = o.doc_id)),
view_order AS (SELECT doc_id, row_number() OVER (ORDER BY position) AS position FROM resolved
               WHERE doc_id IN (SELECT doc_id FROM mdocs)),
view_recs AS (
  SELECT u.user_id, o.doc_id, CAST(o.position AS INTEGER) AS position,
         CASE WHEN h.doc_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM hu u CROSS JOIN view_order o LEFT JOIN holdout h ON h.user_id = u.user_id AND h.doc_id = o.doc_id
  WHERE o.position <= 300 AND NOT EXISTS (SELECT 1 FROM visible v WHERE v.user_id = u.user_id AND v.doc_id = o.doc_id))
"""

RECOMMEND_EDIT_POPULARITY_SQL = "WITH " + POPULARITY_CTE + "SELECT * FROM edit_recs"

RECOMMEND_VIEW_POPULARITY_SQL = "WITH " + POPULARITY_CTE + "SELECT * FROM view_recs"

POPULARITY_BASELINE_EVAL_SQL = "WITH " + POPULARITY_CTE + """,
ks AS (SELECT unnest([20, 50, 100, 200, 300]) AS k),
hsize AS (SELECT user_id, count(*) AS h FROM holdout GROUP BY user_id),
both_recs AS (SELECT 'edits' AS method, user_id, position, hit FROM edit_recs
              UNION ALL SELECT 'views', user_id, position, hit FROM view_recs),
per_user AS (
  SELECT m.method, u.user_id, CAST(ks.k AS INTEGER) AS k, u.h,
         (SELECT count(*) FROM both_recs r WHERE r.method = m.method AND r.user_id = u.user_id
            AND r.position <= ks.k AND r.hit = 1) AS hits
  FROM hsize u CROSS JOIN ks CROSS JOIN (SELECT unnest(['edits', 'views']) AS method) m),
metrics AS (SELECT method, user_id, k, hits / k AS precision, hits / h AS recall FROM per_user)
SELECT method, k, count(*) AS users, avg(precision) AS precision_mean, stddev_samp(precision) AS precision_sd,
       avg(recall) AS recall_mean, stddev_samp(recall) AS recall_sd FROM metrics GROUP BY method, k"""

UNIT_CTE = """,
nrm AS (SELECT doc_id, sqrt(sum(value * value)) AS nrm FROM qlong GROUP BY doc_id),
ulong AS (SELECT q.doc_id, q.topic, CASE WHEN n.nrm > 0 THEN q.value / n.nrm ELSE 0 END AS u
          FROM qlong q JOIN nrm n USING (doc_id))
"""

EDITOR_PROFILE_COHESION_SQL = "WITH " + EVAL_CTE + UNIT_CTE + """,
mem AS (SELECT DISTINCT m.user_id, m.doc_id FROM matrix m WHERE m.doc_id IN (SELECT doc_id FROM nrm)),
sizes AS (SELECT user_id, count(*) AS n FROM mem GROUP BY user_id),
sq AS (SELECT m.user_id, sum(u.u * u.u) AS sq FROM mem m JOIN ulong u USING (doc_id) GROUP BY m.user_id),
tot AS (SELECT user_id, sum(s * s) AS tot FROM (
          SELECT m.user_id, u.topic, sum(u.u) AS s FROM mem m JOIN ulong u USING (doc_id) GROUP BY m.user_id, u.topic)
        GROUP BY user_id)
SELECT a.user_id, coalesce(s.n, 0) AS docs,
       CASE WHEN s.n >= 2 THEN (t.tot - q.sq) / (s.n * (s.n - 1)) END AS cohesion
FROM (SELECT DISTINCT user_id FROM matrix) a LEFT JOIN sizes s USING (user_id) LEFT JOIN sq q USING (user_id)
LEFT JOIN tot t USING (user_id)"""

QUESTION_CONTRAST_SQL = "WITH " + VECTORS_CTE + UNIT_CTE + """,
means AS (SELECT e.topic, e.side, u.topic AS dim, avg(u.u) AS m FROM extremes e JOIN ulong u USING (doc_id)
          GROUP BY e.topic, e.side, u.topic)
SELECT a.topic, sum(a.m * b.m) AS contrast FROM means a JOIN means b
  ON a.topic = b.topic AND a.dim = b.dim AND a.side = 'top' AND b.side = 'bottom' GROUP BY a.topic"""

EDITOR_ANSWER_AGREEMENT_SQL = (MAJORITY_ANSWERS_SQL.replace("SELECT u.user_id, t.topic, CAST(", ", majority AS (SELECT u.user_id, t.topic, CAST(") + """)
SELECT user_id, CAST(count(*) FILTER (sign(a.answer) = m.answer) AS INTEGER) AS agreeing,
       count(*) FILTER (sign(a.answer) = m.answer) / 16 AS share
FROM answers a JOIN majority m USING (user_id, topic) GROUP BY user_id""")

NEWCOMER_RECOMMENDATIONS_SQL = "WITH " + EVAL_CTE + """,
few_cells AS (SELECT user_id, doc_id, count(*) AS n FROM clean WHERE user_id <> 0 GROUP BY user_id, doc_id
              QUALIFY sum(count(*)) OVER (PARTITION BY user_id) < 20),
few_answers AS (SELECT c.user_id, q.topic, round(sum(c.n * q.value), 9) AS answer FROM few_cells c JOIN qlong q USING (doc_id)
                GROUP BY c.user_id, q.topic),
few_cuts AS (SELECT quantile_cont(answer, [1/7, 2/7, 3/7, 4/7, 5/7, 6/7]) AS q FROM few_answers),
few_levels AS (SELECT user_id, topic, (len(list_filter(q, lambda x: x < answer)) - 3) / 3.0 AS level FROM few_answers, few_cuts),
few_scores AS (SELECT l.user_id, c.doc_id, round(sum(c.value * l.level), 9) AS score FROM few_levels l JOIN cand c USING (topic)
               GROUP BY l.user_id, c.doc_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, doc_id) AS INTEGER) AS position, doc_id, score
FROM few_scores s WHERE NOT EXISTS (SELECT 1 FROM few_cells c WHERE c.user_id = s.user_id AND c.doc_id = s.doc_id)
QUALIFY position <= 20"""
