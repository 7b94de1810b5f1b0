"""Jobs over the raw log and catalog: reading, cleaning, filtering and activity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.operators import filters, indexing, stats
from editquiz.plans.context import EditData, MatrixParams
from editquiz.sources import readers

EDIT_COLUMNS = filters.EDIT_COLUMNS


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated revisions: one row per rev_id with an editor, columns as delivered."""
    return readers.read_revisions(spark, data_dir).clean


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page catalog with titles trimmed and stripped of outer quotes."""
    return readers.read_catalog(spark, data_dir)


def read_bot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed, non-empty bot names."""
    return readers.read_bot_list(spark, data_dir)


def read_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily most-viewed lists flattened to (day, rank, title, views)."""
    return readers.read_pageviews(spark, data_dir)


def title_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, title) for every catalog row, any namespace, titles cleaned."""
    return readers.read_catalog(spark, data_dir).select("doc_id", "title")


def remove_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    d = EditData(spark, data_dir)
    return filters.remove_bots(d.revision_log.clean_rows(EDIT_COLUMNS), d.bots).select(*EDIT_COLUMNS)


def keep_content_pages(spark: SparkSession, data_dir: str, namespaces=(0,)) -> DataFrame:
    d = EditData(spark, data_dir)
    return filters.keep_content_pages(d.revision_log.clean_rows(EDIT_COLUMNS), d.catalog, namespaces).select(*EDIT_COLUMNS)


def drop_list_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = EditData(spark, data_dir)
    return filters.drop_list_titles(d.revision_log.clean_rows(EDIT_COLUMNS), d.catalog).select(*EDIT_COLUMNS)


def drop_dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = EditData(spark, data_dir)
    return filters.drop_dated_titles(d.revision_log.clean_rows(EDIT_COLUMNS), d.catalog).select(*EDIT_COLUMNS)


def drop_anonymous(spark: SparkSession, data_dir: str, anonymous_id: int = 0) -> DataFrame:
    d = EditData(spark, data_dir)
    return filters.drop_anonymous(d.revision_log.clean_rows(EDIT_COLUMNS), anonymous_id)


def clean_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated revisions without listed bots, only catalogued content pages, no list-like or dated titles."""
    return EditData(spark, data_dir).clean_edits


def clean_edits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning filter, judged alone, plus quarantined and repeated rows."""
    d = EditData(spark, data_dir)
    return filters.clean_edits_report(d.revision_log.clean_rows(["rev_id", "doc_id", "user_id", "user_name"]), d.catalog, d.bots)


def core_filter(spark: SparkSession, data_dir: str, min_doc: int = 20, min_user: int = 20,
                max_user_docs: int = 200_000, max_rounds: int = 100) -> DataFrame:
    """(rev_id, doc_id, user_id) of cleaned edits inside the activity core."""
    d = EditData(spark, data_dir)
    edits = d.kept_pairs
    cells = edits.groupBy("user_id", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    core = filters.core_filter(cells, min_doc, min_user, max_user_docs, max_rounds)
    return edits.join(core.cells.select("user_id", "doc_id"), ["user_id", "doc_id"], "left_semi").select(
        "rev_id", "doc_id", "user_id")


def top_decile_docs(spark: SparkSession, data_dir: str, p: float = 0.9) -> DataFrame:
    """(doc_id, edits): docs ranked at or above the p-th percentile of edit counts."""
    edits = EditData(spark, data_dir).edit_pairs
    counts = edits.groupBy("doc_id").agg(F.count(F.lit(1)).alias("edits"))
    return filters.top_percentile(counts, "doc_id", "edits", p)


def doc_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.doc_activity(EditData(spark, data_dir).edit_pairs)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_activity(EditData(spark, data_dir).edit_pairs)


def approx_doc_editors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return stats.approx_doc_activity(EditData(spark, data_dir).edit_pairs, rsd)


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    d = EditData(spark, data_dir)
    return stats.doc_lengths(d.doc_terms, d.edit_pairs)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = EditData(spark, data_dir)
    e = d.kept_pairs
    return stats.activity_summary(stats.doc_activity(e), stats.user_activity(e), stats.doc_lengths(d.doc_terms, e))


def edit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    d = EditData(spark, data_dir)
    return stats.edit_statistics(d.kept_pairs, d.doc_terms)


def keep_lists(spark: SparkSession, data_dir: str, min_words: int = 100) -> DataFrame:
    d = EditData(spark, data_dir, MatrixParams(min_words=min_words))
    return d.keep_lists


def doc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, idx): edited docs numbered 0..n-1 in id order."""
    edits = EditData(spark, data_dir).edit_pairs
    return indexing.build_index(edits, "doc_id")


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the jobs above return.  Tests compare each job with its SQL.

REVISIONS_CTE = r"""
rev AS (
  SELECT rev_id, doc_id, rev_ts, user_id, user_name, comment FROM (
    SELECT *, row_number() OVER (PARTITION BY rev_id) AS _k FROM revisions) WHERE _k = 1 AND user_id IS NOT NULL),
cat AS (
  SELECT doc_id, namespace,
         regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g') AS title
  FROM article_titles),
bots AS (
  SELECT DISTINCT regexp_replace(user_name, '^\s+|\s+$', '', 'g') AS user_name FROM bot_names
  WHERE length(regexp_replace(user_name, '^\s+|\s+$', '', 'g')) > 0),
listy AS (
  SELECT doc_id FROM cat
  WHERE coalesce(regexp_matches(lower(title), 'lists? of |index of |rosters? of |glossary of |discography|line-up'), false)),
dated AS (
  SELECT doc_id FROM cat WHERE coalesce(
    regexp_matches(title, '(^|\?)[0-9]')
    OR regexp_matches(title, '(Jan(uary)?|Feb(ruary)?|Mar(ch)?|Apr(il)?|May|June?|July?|Aug(ust)?|Sep(tember)?|Oct(ober)?|Nov(ember)?|Dec(ember)?)\s+[0-9]')
    OR regexp_matches(title, '\s(in|before|at the)\s+[0-9]{4}')
    OR regexp_matches(title, ',\s+[0-9]'), false)),
clean AS (
  SELECT rev_id, doc_id, rev_ts, user_id, user_name FROM rev r
  WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.user_name = r.user_name)
    AND doc_id IN (SELECT doc_id FROM cat WHERE namespace = 0)
    AND doc_id NOT IN (SELECT doc_id FROM listy)
    AND doc_id NOT IN (SELECT doc_id FROM dated))
"""

READ_REVISIONS_SQL = "WITH " + REVISIONS_CTE + "SELECT * FROM rev"
READ_CATALOG_SQL = "WITH " + REVISIONS_CTE + "SELECT * FROM cat"
READ_BOT_LIST_SQL = "WITH " + REVISIONS_CTE + "SELECT * FROM bots"
TITLE_MAP_SQL = "WITH " + REVISIONS_CTE + "SELECT doc_id, title FROM cat"

READ_PAGEVIEWS_SQL = r"""
SELECT day, CAST(i AS INTEGER) AS rank, replace(items[1].articles[i].article, '_', ' ') AS title,
       items[1].articles[i].views AS views
FROM top_views, range(1, len(items[1].articles) + 1) t(i)
"""

REMOVE_BOTS_SQL = "WITH " + REVISIONS_CTE + """
SELECT rev_id, doc_id, rev_ts, user_id, user_name FROM rev r
WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.user_name = r.user_name)"""

KEEP_CONTENT_PAGES_SQL = "WITH " + REVISIONS_CTE + """
SELECT rev_id, doc_id, rev_ts, user_id, user_name FROM rev WHERE doc_id IN (SELECT doc_id FROM cat WHERE namespace = 0)"""

DROP_LIST_TITLES_SQL = "WITH " + REVISIONS_CTE + """
SELECT rev_id, doc_id, rev_ts, user_id, user_name FROM rev WHERE doc_id NOT IN (SELECT doc_id FROM listy)"""

DROP_DATED_TITLES_SQL = "WITH " + REVISIONS_CTE + """
SELECT rev_id, doc_id, rev_ts, user_id, user_name FROM rev WHERE doc_id NOT IN (SELECT doc_id FROM dated)"""

DROP_ANONYMOUS_SQL = "WITH " + REVISIONS_CTE + """
SELECT rev_id, doc_id, rev_ts, user_id, user_name FROM rev WHERE user_id <> 0"""

CLEAN_EDITS_SQL = "WITH " + REVISIONS_CTE + "SELECT * FROM clean"


def core_rounds_sql(source: str, rounds: int = 12, min_doc: int = 20, min_user: int = 20,
                    max_user_docs: int = 200_000) -> str:
    """CTEs c0..cN unrolling the core filter's alternating passes over weighted cells ``source``."""
    parts = [f"""c0 AS (SELECT * FROM {source} WHERE user_id NOT IN (
        SELECT user_id FROM {source} GROUP BY user_id HAVING count(*) > {max_user_docs}))"""]
    for r in range(1, rounds + 1):
        parts.append(f"""d{r} AS (SELECT * FROM c{r - 1} WHERE doc_id IN (
            SELECT doc_id FROM c{r - 1} GROUP BY doc_id HAVING sum(n) >= {min_doc}))""")
        parts.append(f"""c{r} AS (SELECT * FROM d{r} WHERE user_id IN (
            SELECT user_id FROM d{r} GROUP BY user_id HAVING sum(n) >= {min_user}))""")
    return ",\n".join(parts)


CORE_FILTER_SQL = "WITH " + REVISIONS_CTE + """,
cells AS (SELECT user_id, doc_id, count(*) AS n FROM clean GROUP BY user_id, doc_id),
""" + core_rounds_sql("cells") + """
SELECT rev_id, doc_id, user_id FROM clean e
WHERE EXISTS (SELECT 1 FROM c12 c WHERE c.user_id = e.user_id AND c.doc_id = e.doc_id)"""

TOP_DECILE_DOCS_SQL = "WITH " + REVISIONS_CTE + """,
counts AS (SELECT doc_id, count(*) AS edits FROM clean GROUP BY doc_id),
ranked AS (SELECT doc_id, edits, row_number() OVER (ORDER BY edits, doc_id) - 1 AS r, count(*) OVER () AS n FROM counts)
SELECT doc_id, edits FROM ranked WHERE r >= 0.9 * n"""

DOC_ACTIVITY_SQL = "WITH " + REVISIONS_CTE + """
SELECT doc_id, count(*) AS edits, count(DISTINCT user_id) AS editors FROM clean GROUP BY doc_id"""

USER_ACTIVITY_SQL = "WITH " + REVISIONS_CTE + """
SELECT user_id, count(*) AS edits, count(DISTINCT doc_id) AS docs FROM clean GROUP BY user_id"""

DOC_LENGTHS_SQL = "WITH " + REVISIONS_CTE + """
SELECT doc_id, CAST(sum(n) AS BIGINT) AS words FROM doc_terms
WHERE doc_id IN (SELECT doc_id FROM clean) GROUP BY doc_id"""

ACTIVITY_SUMMARY_SQL = "WITH " + REVISIONS_CTE + """,
da AS (SELECT doc_id, count(*) AS edits, count(DISTINCT user_id) AS editors FROM clean GROUP BY doc_id),
ua AS (SELECT user_id, count(*) AS edits, count(DISTINCT doc_id) AS docs FROM clean GROUP BY user_id),
dl AS (SELECT doc_id, sum(n) AS words FROM doc_terms WHERE doc_id IN (SELECT doc_id FROM clean) GROUP BY doc_id)
SELECT (SELECT avg(edits) FROM da) AS doc_edits, (SELECT avg(editors) FROM da) AS doc_editors,
       (SELECT avg(words) FROM dl) AS doc_words, (SELECT avg(edits) FROM ua) AS user_edits,
       (SELECT avg(docs) FROM ua) AS user_docs"""

EDIT_STATISTICS_SQL = "WITH " + REVISIONS_CTE + """,
words AS (SELECT doc_id, CAST(sum(n) AS BIGINT) AS words FROM doc_terms GROUP BY doc_id)
SELECT 'doc' AS kind, c.doc_id AS id, count(*) AS edits, count(DISTINCT user_id) AS distinct_count, any_value(w.words) AS words
FROM clean c LEFT JOIN words w ON c.doc_id = w.doc_id GROUP BY c.doc_id
UNION ALL
SELECT 'user', user_id, count(*), count(DISTINCT doc_id), CAST(NULL AS BIGINT) FROM clean GROUP BY user_id"""

KEEP_LISTS_CTE = """
words AS (SELECT doc_id, sum(n) AS words FROM doc_terms GROUP BY doc_id),
keep AS (
  SELECT 'doc' AS kind, doc_id AS id FROM words WHERE words >= 100 AND doc_id IN (SELECT doc_id FROM clean)
  UNION ALL
  SELECT DISTINCT 'user', user_id FROM clean)
"""

KEEP_LISTS_SQL = "WITH " + REVISIONS_CTE + "," + KEEP_LISTS_CTE + "SELECT * FROM keep"

DOC_INDEX_SQL = "WITH " + REVISIONS_CTE + """
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS idx FROM (SELECT DISTINCT doc_id FROM clean)"""
