"""Exports of stored results for tools that address rows and columns by number."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.operators.indexing import align_rows, build_index
from editquiz.plans.context import EditData
from editquiz.plans.matrices import TFIDF_MATRIX_SQL, USER_DOC_MATRIX_SQL, tfidf_matrix
from editquiz.session import scratch_path
from editquiz.sources import readers, writers


@dataclass
class IndexedMatrices:
    """Cells of several matrices by number, and the ids that the numbers stand for.

    ``cells`` is (matrix, row_idx, col_idx, value).  ``indexes`` maps a name to
    (id, idx); docs have one numbering for all matrices.
    """

    cells: DataFrame
    indexes: dict[str, DataFrame]

    def shapes(self) -> dict[str, dict[str, int]]:
        """Rows and columns of every matrix, those without cells included."""
        sizes = {name: index.count() for name, index in self.indexes.items()}
        sides = {"train": ("train_users", "docs"), "test": ("test_users", "docs"), "text": ("docs", "terms")}
        return {name: {"rows": sizes[row], "columns": sizes[col]} for name, (row, col) in sides.items()}


def index_matrices(counts: readers.StoredMatrix, text: DataFrame) -> IndexedMatrices:
    """Number the rows and columns of a stored count matrix and of the TF-IDF cells (doc_id, term_id, weight) of its docs."""
    indexes = {
        "docs": counts.doc_index,
        "train_users": build_index(counts.train, "user_id").persist(),
        "test_users": build_index(counts.test, "user_id").persist(),
        "terms": build_index(text, "term_id").persist(),
    }

    def numbered(name: str, cells: DataFrame, row: tuple[str, str], col: tuple[str, str], value: str) -> DataFrame:
        for (key, index), idx in ((row, "row_idx"), (col, "col_idx")):
            cells = align_rows(cells, indexes[index].withColumnRenamed("idx", idx), key, idx)
        return cells.select(F.lit(name).alias("matrix"), "row_idx", "col_idx", F.col(value).cast("double").alias("value"))

    docs = ("doc_id", "docs")
    cells = [
        numbered("train", counts.train, ("user_id", "train_users"), docs, "n"),
        numbered("test", counts.test, ("user_id", "test_users"), docs, "n"),
        numbered("text", text, docs, ("term_id", "terms"), "weight"),
    ]
    return IndexedMatrices(reduce(DataFrame.unionByName, cells), {name: index.withColumnRenamed(index.columns[0], "id") for name, index in indexes.items()})


def indexed_matrix_export(spark: SparkSession, data_dir: str, min_df: int = 50) -> DataFrame:
    """(matrix, row_idx, col_idx, value): the count and text matrices by number.

    Both are stored first; the export itself starts from what is stored.
    """
    d = EditData(spark, data_dir)
    folder, text = scratch_path(spark, "count-matrix"), scratch_path(spark, "text-matrix")
    writers.write_matrix(d.matrix, folder, {})
    tfidf_matrix(spark, data_dir, min_df, data=d).write.parquet(text)
    return index_matrices(readers.read_matrix(spark, folder), spark.read.parquet(text)).cells


# ---------------------------------------------------------------- result SQL
# DuckDB SQL stating what the export returns; tests compare the two.

INDEXED_MATRIX_EXPORT_SQL = f"""
WITH matrix AS ({USER_DOC_MATRIX_SQL}),
weights AS ({TFIDF_MATRIX_SQL}),
docs AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS i FROM (SELECT DISTINCT doc_id FROM matrix)),
users AS (SELECT split, user_id, row_number() OVER (PARTITION BY split ORDER BY user_id) - 1 AS i
          FROM (SELECT DISTINCT split, user_id FROM matrix)),
terms AS (SELECT term_id, row_number() OVER (ORDER BY term_id) - 1 AS i FROM (SELECT DISTINCT term_id FROM weights))
SELECT m.split AS matrix, u.i AS row_idx, d.i AS col_idx, CAST(m.n AS DOUBLE) AS value
FROM matrix m JOIN users u USING (split, user_id) JOIN docs d USING (doc_id)
UNION ALL
SELECT 'text', d.i, t.i, w.weight FROM weights w JOIN docs d USING (doc_id) JOIN terms t USING (term_id)"""
