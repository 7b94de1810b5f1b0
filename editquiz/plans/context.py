"""Shared intermediate tables of one data folder, built lazily and once.

Most jobs start from the same chain: validated revisions, cleaned edits,
keep lists, the user x doc count matrix with its split, the holdout and the
visible history.  ``EditData`` builds each link on first use; the count
matrix is checkpointed (it ends an iterative computation and feeds many
consumers), the smaller links are persisted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.operators import filters, sampling, stats
from editquiz.sources import readers
from editquiz.sources.tables import read_table


@dataclass
class MatrixParams:
    min_doc: int = 20
    min_user: int = 20
    max_user_docs: int = 200_000
    min_words: int = 100
    test_frac: float = 0.1
    holdout_size: int = 20
    holdout_max_frac: float = 0.5
    anonymous_id: int | None = 0
    seed: int = 42
    max_rounds: int = 100


class EditData:
    """Lazily built tables for one data folder.

    With ``matrix_dir``, the folder of a stored count matrix, that matrix is
    read instead of being built, and the revision log isn't needed for it.
    ``holdout_dir`` is likewise the folder of a stored holdout.
    """

    def __init__(self, spark: SparkSession, data_dir: str, params: MatrixParams | None = None, matrix_dir: str | None = None,
                 holdout_dir: str | None = None):
        self.spark = spark
        self.matrix_dir = matrix_dir or None
        self.holdout_dir = holdout_dir or None
        self.data_dir = data_dir
        self.params = params or MatrixParams()
        self.core_rounds: int | None = None

    # ------------------------------------------------------------ inputs
    @cached_property
    def revision_log(self) -> readers.RevisionLog:
        return readers.read_revisions(self.spark, self.data_dir)

    @cached_property
    def revisions(self) -> DataFrame:
        return self.revision_log.clean

    @cached_property
    def catalog(self) -> DataFrame:
        return readers.read_catalog(self.spark, self.data_dir)

    @cached_property
    def bots(self) -> DataFrame:
        return readers.read_bot_list(self.spark, self.data_dir)

    @cached_property
    def doc_terms(self) -> DataFrame:
        return readers.read_term_counts(self.spark, self.data_dir)

    @cached_property
    def doc_vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "doc_vectors")

    @cached_property
    def width(self) -> int:
        return readers.vector_width(self.doc_vectors)

    # ------------------------------------------------------------ cleaning
    @cached_property
    def clean_edits(self) -> DataFrame:
        edits = self.revision_log.clean_rows(filters.EDIT_COLUMNS)
        return filters.clean_edits(edits, self.catalog, self.bots)

    @cached_property
    def edit_pairs(self) -> DataFrame:
        """(rev_id, doc_id, user_id) of the cleaned edits, for jobs that read them once."""
        edits = self.revision_log.clean_rows(["rev_id", "doc_id", "user_id", "user_name"])
        return filters.clean_edits(edits, self.catalog, self.bots).select("rev_id", "doc_id", "user_id")

    @cached_property
    def kept_pairs(self) -> DataFrame:
        """The same, kept for jobs that read them several times."""
        return self.edit_pairs.persist()

    @cached_property
    def keep_lists(self) -> DataFrame:
        return stats.build_keep_lists(self.kept_pairs, self.doc_terms, self.params.min_words)

    # ------------------------------------------------------------ matrix
    @cached_property
    def matrix(self) -> DataFrame:
        """(user_id, doc_id, n, split): the core of the kept edits, without the anonymous user."""
        if self.matrix_dir:
            stored = readers.read_matrix(self.spark, self.matrix_dir)
            return stored.train.withColumn("split", F.lit("train")).unionByName(stored.test.withColumn("split", F.lit("test")))
        p = self.params
        # Edits become (user, doc, n) cells first: a partial aggregate, so repeats of a pair never shuffle.
        cells = self.kept_pairs.groupBy("user_id", "doc_id").agg(F.count(F.lit(1)).alias("n"))
        # The user keep list is every cleaned editor, so only the doc keep list restricts the cells.
        docs = self.keep_lists.filter(F.col("kind") == "doc").select(F.col("id").alias("doc_id")).persist()
        n_docs = docs.count()
        docs_side = F.broadcast(docs) if n_docs <= filters.MAX_BROADCAST_KEYS else docs
        cells = cells.join(docs_side, "doc_id", "left_semi")
        core = filters.core_filter(cells, p.min_doc, p.min_user, p.max_user_docs, p.max_rounds)
        docs.unpersist()
        self.core_rounds = core.rounds
        kept = filters.drop_anonymous(core.cells, p.anonymous_id)
        split = sampling.split_users(kept, p.test_frac, p.seed)
        out = kept.join(split, "user_id").select("user_id", "doc_id", "n", "split")
        return out.checkpoint(eager=True)

    @cached_property
    def train(self) -> DataFrame:
        return self.matrix.filter(F.col("split") == "train").select("user_id", "doc_id", "n")

    @cached_property
    def test(self) -> DataFrame:
        return self.matrix.filter(F.col("split") == "test").select("user_id", "doc_id", "n")

    @cached_property
    def matrix_docs(self) -> DataFrame:
        return self.matrix.select("doc_id").distinct().persist()

    @cached_property
    def test_users(self) -> DataFrame:
        return self.test.select("user_id").distinct()

    @cached_property
    def holdout(self) -> DataFrame:
        if self.holdout_dir:
            return readers.read_holdout(self.spark, self.holdout_dir)
        p = self.params
        return sampling.holdout_positives(self.test, p.holdout_size, p.holdout_max_frac, p.seed).persist()

    @cached_property
    def holdout_users(self) -> DataFrame:
        return self.holdout.select("user_id").distinct().persist()

    @cached_property
    def visible(self) -> DataFrame:
        return sampling.mask_holdout(self.test, self.holdout)

    @cached_property
    def candidates(self) -> DataFrame:
        """Doc vectors of matrix docs."""
        return self.doc_vectors.join(self.matrix_docs, "doc_id", "left_semi").persist()

    def n_q(self, requested: int | None = None) -> int:
        w = self.width
        return w if requested is None else max(0, min(requested, w))
