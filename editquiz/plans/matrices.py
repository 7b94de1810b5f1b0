"""Jobs that build and transform the count and term matrices, and the evaluation splits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.operators import filters, matrix, sampling, stats, svd, text
from editquiz.operators.topk import bottom_k_hash
from editquiz.plans.context import EditData
from editquiz.plans.logs import KEEP_LISTS_CTE, REVISIONS_CTE, core_rounds_sql
from editquiz.sources import readers
from editquiz.sources.tables import read_table


def user_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, doc_id, n): cleaned edits per user and doc, without the anonymous user."""
    e = filters.drop_anonymous(EditData(spark, data_dir).edit_pairs)
    return e.groupBy("user_id", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def active_matrix_rows(spark: SparkSession, data_dir: str, thresh: int = 20, distinct: bool = True) -> DataFrame:
    return filters.filter_active_rows(user_doc_counts(spark, data_dir), thresh, distinct)


def user_doc_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, doc_id, n, split): the activity core of kept edits with an exact user split."""
    return EditData(spark, data_dir).matrix


def _cells(d: EditData) -> DataFrame:
    return d.kept_pairs.groupBy("user_id", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def one_pass_matrix(spark: SparkSession, data_dir: str, discard_docs: DataFrame | None = None,
                    discard_users: DataFrame | None = None) -> DataFrame:
    """(user_id, doc_id, n) after discard lists and one threshold per side: a quick, wider count matrix.

    By default short docs (under 100 words) and users with very many docs are discarded.
    """
    d = EditData(spark, data_dir)
    p = d.params
    cells = _cells(d)
    if discard_docs is None:
        words = d.doc_terms.groupBy("doc_id").agg(F.sum("n").alias("words"))
        long_docs = words.filter(F.col("words") >= p.min_words).select("doc_id")
        discard_docs = d.kept_pairs.select("doc_id").distinct().join(long_docs, "doc_id", "left_anti")
    kept = filters.filter_once(cells, discard_docs, discard_users, p.min_doc, p.min_user, p.max_user_docs)
    return filters.drop_anonymous(kept, p.anonymous_id).select("user_id", "doc_id", "n")


def threshold_sweep(spark: SparkSession, data_dir: str, min_users: Sequence[int] = (20, 40),
                    min_docs: Sequence[int] = (20, 75), min_words: Sequence[int] = (100, 500)) -> DataFrame:
    """Size of the count matrix for every combination of thresholds, to choose them before building it.

    A stricter core lies within each looser one, so it starts from the last
    looser result instead of from all cells.
    """
    d = EditData(spark, data_dir)
    p = d.params
    cells = _cells(d).persist()
    reports = []
    for words in sorted(min_words):
        docs = stats.build_keep_lists(d.kept_pairs, d.doc_terms, words).filter(F.col("kind") == "doc")
        base = filters.keep_ids(cells, docs.select(F.col("id").alias("doc_id")), "doc_id")
        ceiling: int | None = p.max_user_docs
        for least_user in sorted(min_users):
            core = base
            for step, least_doc in enumerate(sorted(min_docs)):
                core = filters.core_filter(core, least_doc, least_user, ceiling, p.max_rounds).cells
                ceiling = None  # users above it are gone from all that follows
                if step == 0:
                    base = core
                info = stats.matrix_info(filters.drop_anonymous(core, p.anonymous_id), split_col=None)
                reports.append(info.select(F.lit(least_user).alias("min_user"), F.lit(least_doc).alias("min_doc"),
                                           F.lit(words).alias("min_words"), "users", "docs", "cells", "total"))
    return reduce(DataFrame.unionByName, reports)


def edit_svd_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(doc_id, vec): doc vectors from who edits what, an alternative to those from texts."""
    d = EditData(spark, data_dir)
    return svd.svd_row_vectors(d.train, k, rows=d.matrix_docs).vectors


def matrix_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.matrix_info(EditData(spark, data_dir).matrix)


def row_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, split, nnz, doc_ids, counts): one sparse row vector per user."""
    m = EditData(spark, data_dir).matrix
    vecs = matrix.to_vectors(m, "user_id", "doc_id", "n")
    splits = m.select("user_id", "split").distinct()
    return vecs.join(splits, "user_id").select(
        "user_id", "split", F.col("nnz").cast("int").alias("nnz"), F.col("doc_ids").alias("doc_ids"),
        F.col("values").alias("counts"))


def irf_weight(spark: SparkSession, data_dir: str, binary: bool = False) -> DataFrame:
    return matrix.irf_weight(user_doc_counts(spark, data_dir), binary=binary)


def co_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_a, doc_b, value, users): the transpose product of the count matrix, a < b."""
    m = EditData(spark, data_dir).matrix
    out = matrix.co_occurrence(m, "user_id", "doc_id", "n")
    return out.select(F.col("_a").alias("doc_a"), F.col("_b").alias("doc_b"),
                      F.col("value").cast("bigint").alias("value"), F.col("rows").cast("bigint").alias("users"))


def map_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.map_concepts(readers.read_term_counts(spark, data_dir, "concept_terms"), read_table(spark, data_dir, "concept_docs"))


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doc bags of words plus concept bags mapped to docs, cell by cell."""
    a = text.sum_pairs(readers.read_term_counts(spark, data_dir))
    b = map_concepts(spark, data_dir)
    return matrix.matrix_add(a, b, ("doc_id", "term_id"), "n").select("doc_id", "term_id", F.col("n").cast("bigint").alias("n"))


def prune_terms(spark: SparkSession, data_dir: str, min_df: int = 50, max_df: float = 0.1) -> DataFrame:
    return text.prune_terms(readers.read_term_counts(spark, data_dir), None, min_df, max_df)


def tf_idf(spark: SparkSession, data_dir: str, min_df: int = 50, max_df: float = 0.1) -> DataFrame:
    return text.tf_idf(readers.read_term_counts(spark, data_dir), None, min_df, max_df)


def tfidf_matrix(spark: SparkSession, data_dir: str, min_df: int = 50, max_df: float = 0.1,
                 data: EditData | None = None) -> DataFrame:
    """TF-IDF of the matrix docs' term counts; N counts every matrix doc."""
    d = data or EditData(spark, data_dir)
    return text.tf_idf(d.doc_terms, d.matrix_docs, min_df, max_df)


def title_words(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(doc_id, token, n) for the letter-run tokens of lowercased content-page titles, and their vocabulary (token, idx)."""
    cat = readers.read_catalog(spark, data_dir).filter(F.col("namespace") == 0)
    return text.count_vectorize(cat.select("doc_id", text.tokenize_letters("title").alias("tokens")), "doc_id", "tokens")


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_words(spark, data_dir)[0]


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_words(spark, data_dir)[1]


def truncated_svd(spark: SparkSession, data_dir: str, k: int = 20, min_df: int = 50, max_df: float = 0.1) -> DataFrame:
    """(component, term_id, value, sigma): leading right singular vectors of the TF-IDF matrix."""
    x = tf_idf(spark, data_dir, min_df, max_df)
    found = svd.singular_vectors(x, k)
    sigma = F.array(*[F.lit(float(s)) for s in found.sigma]).cast("array<double>")
    entries = found.vectors.select("term_id", F.posexplode("vec").alias("component", "value"))
    return entries.select("component", "term_id", "value", F.get(sigma, F.col("component")).alias("sigma"))


def content_prior(spark: SparkSession, data_dir: str, k: int = 20, min_df: int = 50, max_df: float = 0.1,
                  data: EditData | None = None) -> DataFrame:
    """(doc_id, vec): TF-IDF rows projected on singular vectors 2..k (the first is dropped)."""
    svd.check_rank(k)
    x = tfidf_matrix(spark, data_dir, min_df, max_df, data=data).persist()
    return svd.projected(x, svd.singular_vectors(x, k))


def holdout_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return EditData(spark, data_dir).holdout


def visible_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return EditData(spark, data_dir).visible


def holdout_with_negatives(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """Positives of the holdout plus n never-edited matrix docs per user (smallest md5('seed:neg:user:doc'))."""
    d = EditData(spark, data_dir)
    pos = d.holdout
    users = d.holdout_users
    edited = d.test.join(users, "user_id", "left_semi").select("user_id", "doc_id")
    n_edited = edited.groupBy("user_id").agg(F.count(F.lit(1)).alias("_e"))
    want = users.join(n_edited, "user_id", "left").select(
        "user_id", (F.lit(n) + F.coalesce(F.col("_e"), F.lit(0))).alias("_want"))
    best = bottom_k_hash(want, d.matrix_docs, "_want", f"{seed}:neg")
    fresh = best.join(edited, ["user_id", "doc_id"], "left_anti")
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("key", "doc_id")
    neg = fresh.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select(
        "user_id", "doc_id", F.lit(0).alias("label"))
    return pos.unionByName(neg)


def validation_split(spark: SparkSession, data_dir: str, frac: float = 0.05, one_in: int = 5) -> DataFrame:
    return sampling.validation_split(EditData(spark, data_dir).train, frac, one_in)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL stating what the jobs above return; tests compare the two.



MATRIX_CTE = REVISIONS_CTE + "," + KEEP_LISTS_CTE + """,
kept AS (SELECT * FROM clean WHERE doc_id IN (SELECT id FROM keep WHERE kind = 'doc')
         AND user_id IN (SELECT id FROM keep WHERE kind = 'user')),
cells AS (SELECT user_id, doc_id, count(*) AS n FROM kept GROUP BY user_id, doc_id),
""" + core_rounds_sql("cells") + """,
core AS (SELECT * FROM c12 WHERE user_id <> 0),
splitu AS (SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id), user_id) - 1 AS r,
                  count(*) OVER () AS nu FROM (SELECT DISTINCT user_id FROM core)),
matrix AS (SELECT c.user_id, c.doc_id, c.n, CASE WHEN s.r < floor(0.1 * s.nu) THEN 'test' ELSE 'train' END AS split
           FROM core c JOIN splitu s USING (user_id)),
test AS (SELECT user_id, doc_id, n FROM matrix WHERE split = 'test'),
train AS (SELECT user_id, doc_id, n FROM matrix WHERE split = 'train'),
holdout AS (
  SELECT user_id, doc_id, 1 AS label FROM (
    SELECT user_id, doc_id,
           row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || doc_id), doc_id) AS r,
           count(*) OVER (PARTITION BY user_id) AS d
    FROM test) WHERE floor(0.5 * d) >= 20 AND r <= 20),
visible AS (SELECT * FROM test t WHERE NOT EXISTS (
  SELECT 1 FROM holdout h WHERE h.user_id = t.user_id AND h.doc_id = t.doc_id)),
mdocs AS (SELECT DISTINCT doc_id FROM matrix)
"""

USER_DOC_COUNTS_CTE = REVISIONS_CTE + """,
udc AS (SELECT user_id, doc_id, count(*) AS n FROM clean WHERE user_id <> 0 GROUP BY user_id, doc_id)
"""

USER_DOC_COUNTS_SQL = "WITH " + USER_DOC_COUNTS_CTE + "SELECT * FROM udc"

ACTIVE_MATRIX_ROWS_SQL = "WITH " + USER_DOC_COUNTS_CTE + """
SELECT * FROM udc WHERE user_id IN (SELECT user_id FROM udc GROUP BY user_id HAVING count(*) >= 20)"""

USER_DOC_MATRIX_SQL = "WITH " + MATRIX_CTE + "SELECT * FROM matrix"

MATRIX_INFO_SQL = "WITH " + MATRIX_CTE + """
SELECT 'all' AS split, count(DISTINCT user_id) AS users, count(DISTINCT doc_id) AS docs, count(*) AS cells,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total FROM matrix
UNION ALL
SELECT split, count(DISTINCT user_id), count(DISTINCT doc_id), count(*), CAST(sum(n) AS BIGINT) FROM matrix GROUP BY split"""

IRF_WEIGHT_SQL = "WITH " + USER_DOC_COUNTS_CTE + """,
colsum AS (SELECT doc_id, sum(n) AS s FROM udc GROUP BY doc_id)
SELECT u.user_id, u.doc_id, u.n * ln((SELECT count(DISTINCT user_id) FROM udc) / (1.0 + c.s)) AS value
FROM udc u JOIN colsum c USING (doc_id)"""

CO_EDIT_COUNTS_SQL = "WITH " + MATRIX_CTE + """
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, CAST(sum(a.n * b.n) AS BIGINT) AS value, count(*) AS users
FROM matrix a JOIN matrix b ON a.user_id = b.user_id AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id"""

MAP_CONCEPTS_CTE = """
cmap AS (SELECT concept_id, max(doc_id) AS doc_id FROM concept_docs GROUP BY concept_id),
mapped AS (SELECT m.doc_id, t.term_id, CAST(sum(t.n) AS BIGINT) AS n FROM concept_terms t JOIN cmap m USING (concept_id)
           GROUP BY m.doc_id, t.term_id)
"""

MAP_CONCEPTS_SQL = "WITH " + MAP_CONCEPTS_CTE + "SELECT * FROM mapped"

MATRIX_ADD_SQL = "WITH " + MAP_CONCEPTS_CTE + """,
a AS (SELECT doc_id, term_id, sum(n) AS n FROM doc_terms GROUP BY doc_id, term_id)
SELECT doc_id, term_id, CAST(sum(n) AS BIGINT) AS n FROM (SELECT * FROM a UNION ALL SELECT * FROM mapped)
GROUP BY doc_id, term_id HAVING sum(n) <> 0"""

TERMS_CTE = """
pairs AS (SELECT doc_id, term_id, sum(n) AS n FROM doc_terms GROUP BY doc_id, term_id HAVING sum(n) > 0),
dfs AS (SELECT term_id, count(*) AS df FROM pairs GROUP BY term_id),
ndocs AS (SELECT count(DISTINCT doc_id) AS N FROM doc_terms),
kept_terms AS (SELECT term_id, df FROM dfs, ndocs WHERE df > 50 AND df < 0.1 * N)
"""

PRUNE_TERMS_SQL = "WITH " + TERMS_CTE + "SELECT * FROM kept_terms"

TF_IDF_SQL = "WITH " + TERMS_CTE + """
SELECT p.doc_id, p.term_id, ln(1 + p.n) * ln((SELECT N FROM ndocs) / k.df) AS weight
FROM pairs p JOIN kept_terms k USING (term_id)"""

TFIDF_MATRIX_SQL = "WITH " + MATRIX_CTE + """,
mpairs AS (SELECT doc_id, term_id, sum(n) AS n FROM doc_terms WHERE doc_id IN (SELECT doc_id FROM mdocs)
           GROUP BY doc_id, term_id HAVING sum(n) > 0),
mdf AS (SELECT term_id, count(*) AS df FROM mpairs GROUP BY term_id),
mn AS (SELECT count(*) AS N FROM mdocs),
mkept AS (SELECT term_id, df FROM mdf, mn WHERE df > 50 AND df < 0.1 * N)
SELECT p.doc_id, p.term_id, ln(1 + p.n) * ln((SELECT N FROM mn) / k.df) AS weight
FROM mpairs p JOIN mkept k USING (term_id)"""

TITLE_WORD_COUNTS_SQL = r"""
WITH cat AS (
  SELECT doc_id, namespace,
         regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g') AS title
  FROM article_titles),
toks AS (SELECT doc_id, unnest(regexp_extract_all(lower(title), '\p{L}+')) AS token FROM cat WHERE namespace = 0)
SELECT doc_id, token, count(*) AS n FROM toks GROUP BY doc_id, token"""

HOLDOUT_SET_SQL = "WITH " + MATRIX_CTE + "SELECT * FROM holdout"

VISIBLE_HISTORY_SQL = "WITH " + MATRIX_CTE + "SELECT * FROM visible"

HOLDOUT_WITH_NEGATIVES_SQL = "WITH " + MATRIX_CTE + """,
hu AS (SELECT DISTINCT user_id FROM holdout),
neg AS (
  SELECT user_id, doc_id, 0 AS label FROM (
    SELECT u.user_id, d.doc_id,
           row_number() OVER (PARTITION BY u.user_id ORDER BY md5('42:neg:' || u.user_id || ':' || d.doc_id), d.doc_id) AS r
    FROM hu u CROSS JOIN mdocs d
    WHERE NOT EXISTS (SELECT 1 FROM test t WHERE t.user_id = u.user_id AND t.doc_id = d.doc_id)) WHERE r <= 20)
SELECT * FROM holdout UNION ALL SELECT * FROM neg"""

VALIDATION_SPLIT_SQL = "WITH " + MATRIX_CTE + """,
tu AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS r, count(*) OVER () AS m
       FROM (SELECT DISTINCT user_id FROM train)),
vc AS (SELECT t.user_id, t.doc_id, row_number() OVER (ORDER BY t.user_id, t.doc_id) - 1 AS p
       FROM train t JOIN tu USING (user_id) WHERE tu.r >= floor(0.95 * tu.m))
SELECT t.user_id, t.doc_id, t.n, CASE WHEN vc.p % 5 = 0 THEN 'masked' ELSE 'fit' END AS role
FROM train t LEFT JOIN vc USING (user_id, doc_id)"""

ONE_PASS_MATRIX_SQL = "WITH " + REVISIONS_CTE + """,
long_docs AS (SELECT doc_id FROM doc_terms GROUP BY doc_id HAVING sum(n) >= 100),
s1 AS (SELECT user_id, doc_id, count(*) AS n FROM clean WHERE doc_id IN (SELECT doc_id FROM long_docs) GROUP BY user_id, doc_id),
s2 AS (SELECT * FROM s1 WHERE user_id IN (SELECT user_id FROM s1 GROUP BY user_id HAVING count(*) <= 200000)),
s3 AS (SELECT * FROM s2 WHERE doc_id IN (SELECT doc_id FROM s2 GROUP BY doc_id HAVING sum(n) >= 20)),
s4 AS (SELECT * FROM s3 WHERE user_id IN (SELECT user_id FROM s3 GROUP BY user_id HAVING sum(n) >= 20))
SELECT * FROM s4 WHERE user_id <> 0"""


def _sweep_row_sql(min_user: int, min_doc: int, min_words: int) -> str:
    return f"""
SELECT {min_user} AS min_user, {min_doc} AS min_doc, {min_words} AS min_words, count(DISTINCT user_id) AS users,
       count(DISTINCT doc_id) AS docs, count(*) AS cells, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM (WITH w AS (SELECT * FROM all_cells WHERE doc_id IN (SELECT doc_id FROM words WHERE words >= {min_words})),
      {core_rounds_sql("w", min_doc=min_doc, min_user=min_user)} SELECT * FROM c12 WHERE user_id <> 0)"""


THRESHOLD_SWEEP_SQL = "WITH " + REVISIONS_CTE + """,
words AS (SELECT doc_id, sum(n) AS words FROM doc_terms GROUP BY doc_id),
all_cells AS MATERIALIZED (SELECT user_id, doc_id, count(*) AS n FROM clean GROUP BY user_id, doc_id)
""" + " UNION ALL ".join(_sweep_row_sql(u, d, w) for u in (20, 40) for d in (20, 75) for w in (100, 500))
