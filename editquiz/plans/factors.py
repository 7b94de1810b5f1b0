"""Jobs over dense factor tables: normalising, priors, Gram and PCA, questions, the topic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.operators import matrix, questions, sampling, topic_fit, topics
from editquiz.operators.indexing import dense_index
from editquiz.plans.context import EditData
from editquiz.plans.matrices import MATRIX_CTE
from editquiz.sources import readers


def _vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    v = readers.read_doc_vectors(spark, data_dir)
    return v, readers.vector_width(v)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    v, w = _vectors(spark, data_dir)
    return matrix.normalize_columns(v, w)


def prepare_prior(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    v, w = _vectors(spark, data_dir)
    return matrix.prepare_prior(v, w, k)


def gram(spark: SparkSession, data_dir: str, center: bool = False) -> DataFrame:
    """(i, j, value): the Gram matrix of the doc vectors, or their centred scatter matrix."""
    v, w = _vectors(spark, data_dir)
    return matrix.matrix_table(spark, matrix.gram(v, w, center))


def pca(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """(component, dim, loading, eigenvalue): top principal axes of the doc vectors."""
    v, w = _vectors(spark, data_dir)
    loads, vals = matrix.pca(v, w, k)
    rows = [(int(c), int(d), float(loads[d, c]), float(vals[c])) for c in range(loads.shape[1]) for d in range(w)]
    return spark.createDataFrame(rows, "component int, dim int, loading double, eigenvalue double")


def topic_extremes(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    v, w = _vectors(spark, data_dir)
    return questions.topic_extremes(v, w, width)


def questionnaire(spark: SparkSession, data_dir: str, n_questions: int | None = None, width: int = 20) -> DataFrame:
    """(topic, side, rank, doc_id, weight, title): each normalised dimension as a question."""
    v, w = _vectors(spark, data_dir)
    n_q = w if n_questions is None else max(0, min(n_questions, w))
    normed = matrix.normalize_columns(v, w)
    return questions.build_questions(normed, readers.read_catalog(spark, data_dir), n_q, width)


def avoid_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.avoid_list(questionnaire(spark, data_dir))


def online_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, idx, title, vec, avoid): everything a questionnaire service loads."""
    v, w = _vectors(spark, data_dir)
    cat = readers.read_catalog(spark, data_dir)
    shown = questions.avoid_list(questionnaire(spark, data_dir)).select("doc_id", F.lit(True).alias("_shown"))
    # Only ids are numbered, so that vectors needn't be sorted.
    indexed = v.join(dense_index(v.select("doc_id"), ["doc_id"], name="idx"), "doc_id")
    titled = questions.attach_titles(indexed, cat)
    return titled.join(F.broadcast(shown), "doc_id", "left").select(
        "doc_id", "idx", "title", "vec", F.coalesce(F.col("_shown"), F.lit(False)).alias("avoid"))


# ------------------------------------------------------------------ topic model


def _model_inputs(spark: SparkSession, data_dir: str, k: int | None = None):
    d = EditData(spark, data_dir)
    qbar = content_start(d, k)
    dim = readers.vector_width(qbar)
    P = topics.init_user_factors(d.train.select("user_id"), dim, d.params.seed)
    return d, qbar, P, dim


def confidence(spark: SparkSession, data_dir: str, kappa: float = 10.0, epsilon: float = 20.0) -> DataFrame:
    return topics.confidence(EditData(spark, data_dir).train, kappa, epsilon)


def init_user_factors(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    d = EditData(spark, data_dir)
    return topics.init_user_factors(d.train.select("user_id"), k, d.params.seed)


def sample_batch(spark: SparkSession, data_dir: str, size: int = 20_000, step: int = 0) -> DataFrame:
    d = EditData(spark, data_dir)
    return topics.sample_batch(d.train, d.matrix_docs, size, d.params.seed, step)


def gradient_step(spark: SparkSession, data_dir: str, batch_size: int = 20_000) -> DataFrame:
    """(kind, id, vec): users and docs after one step on a sampled batch, from P = init, Q = Qbar."""
    d, qbar, P, dim = _model_inputs(spark, data_dir)
    params = topics.ModelParams(batch_size=batch_size)
    batch = topics.sample_batch(d.train, d.matrix_docs, batch_size, d.params.seed, 0)
    P2, Q2 = topics.gradient_step(P, qbar, qbar, batch, dim, params, params.gamma)
    return P2.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "vec").unionByName(
        Q2.select(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), "vec"))


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    d, qbar, P, dim = _model_inputs(spark, data_dir)
    return topics.training_loss(d.train, d.matrix_docs, P, qbar, qbar, dim, topics.ModelParams(), d.params.seed)


def validation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    d, qbar, P, dim = _model_inputs(spark, data_dir)
    pairs = sampling.validation_split(d.train).filter(F.col("role") == "masked")
    return topics.validation_error(pairs, P, qbar, dim)


def fit_model(d: EditData, validate: bool = False, k: int | None = None, params: topics.ModelParams | None = None,
              steps: int = 500) -> tuple[topic_fit.TopicFit, DataFrame | None]:
    """Fit the joint topic model to the training cells, and return it with its validation cells (user_id, doc_id, n).

    With ``validate``, every fifth cell of the last twentieth of editors counts
    as unobserved while fitting, so that the model can be judged by it.
    """
    prior = content_start(d, k)
    cells, masked = d.train, None
    if validate:
        split = sampling.validation_split(d.train).persist()
        cells, masked = (split.filter(F.col("role") == role).select("user_id", "doc_id", "n") for role in ("fit", "masked"))
    width = readers.vector_width(prior)
    return topic_fit.fit_joint_topics(cells, d.train, d.matrix_docs, prior, width, params, steps, d.params.seed), masked


def content_start(d: EditData, k: int | None = None) -> DataFrame:
    """(doc_id, vec): the content prior, from which doc factors start, of every matrix doc with a vector."""
    vectors = d.doc_vectors.join(d.matrix_docs, "doc_id", "left_semi")
    return matrix.prepare_prior(vectors, d.width, d.width if k is None else k).persist()


def joint_topic_model(spark: SparkSession, data_dir: str, steps: int = 500, batch_size: int = 20_000, k: int | None = None) -> DataFrame:
    """(kind, id, vec): user and doc topic factors after seeded minibatch descent."""
    fit, _ = fit_model(EditData(spark, data_dir), k=k, params=topics.ModelParams(batch_size=batch_size), steps=steps)
    return fit.user_factors.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "vec").unionByName(
        fit.doc_factors.select(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), "vec"))


def joint_model_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """(step, user_penalty, prior_penalty, error, total, validation_error): how the fit gets on, every 20th step."""
    d = EditData(spark, data_dir)
    fit, masked = fit_model(d, validate=True)
    return topic_fit.training_trace(fit, sampling.mask_holdout(d.train, masked), masked)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL stating what the jobs above return; tests compare the two.

VECTORS_CTE = r"""
qlong AS (SELECT doc_id, CAST(i - 1 AS INTEGER) AS topic, vec[i] AS value FROM doc_vectors, range(1, len(vec) + 1) t(i)),
cat AS (
  SELECT doc_id, namespace,
         regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g') AS title
  FROM article_titles),
extremes AS (
  SELECT topic, 'top' AS side, CAST(rank AS INTEGER) AS rank, doc_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY value DESC, doc_id) AS rank FROM qlong) WHERE rank <= 20
  UNION ALL
  SELECT topic, 'bottom', CAST(rank AS INTEGER), doc_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY value ASC, doc_id) AS rank FROM qlong) WHERE rank <= 20),
normed AS (
  SELECT q.doc_id, q.topic, CASE WHEN s.nrm > 0 THEN q.value / s.nrm ELSE 0 END AS value
  FROM qlong q JOIN (SELECT topic, sqrt(sum(value * value)) AS nrm FROM qlong GROUP BY topic) s USING (topic)),
questions AS (
  SELECT e.topic, e.side, e.rank, e.doc_id, e.value AS weight, c.title FROM (
    SELECT topic, 'top' AS side, CAST(rank AS INTEGER) AS rank, doc_id, value FROM (
      SELECT *, row_number() OVER (PARTITION BY topic ORDER BY value DESC, doc_id) AS rank FROM normed) WHERE rank <= 20
    UNION ALL
    SELECT topic, 'bottom', CAST(rank AS INTEGER), doc_id, value FROM (
      SELECT *, row_number() OVER (PARTITION BY topic ORDER BY value ASC, doc_id) AS rank FROM normed) WHERE rank <= 20) e
  LEFT JOIN cat c USING (doc_id))
"""

GRAM_SQL = "WITH " + VECTORS_CTE + """
SELECT a.topic AS i, b.topic AS j, sum(a.value * b.value) AS value FROM qlong a JOIN qlong b USING (doc_id)
GROUP BY a.topic, b.topic"""

TOPIC_EXTREMES_SQL = "WITH " + VECTORS_CTE + "SELECT * FROM extremes"

QUESTIONNAIRE_SQL = "WITH " + VECTORS_CTE + "SELECT * FROM questions"

AVOID_LIST_SQL = "WITH " + VECTORS_CTE + "SELECT doc_id, any_value(title) AS title FROM questions GROUP BY doc_id"

CONFIDENCE_SQL = "WITH " + MATRIX_CTE + """
SELECT user_id, doc_id, CASE WHEN n > 0 THEN 1 ELSE 0 END AS r, 1 + 10 * ln(1 + n / 20.0) AS c FROM train"""
