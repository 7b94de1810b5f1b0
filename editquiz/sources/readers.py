"""Cleaning readers: the revision log, catalog, bot list, page views and vectors.

Each reader returns DataFrames; nothing is collected.  Validation results
that a job reports (quarantined rows, repeated deliveries) are exposed as
lazily computed counts.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.sources.tables import read_table

REVISION_COLUMNS = ["rev_id", "doc_id", "rev_ts", "user_id", "user_name", "comment"]


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_title(c: Column) -> Column:
    """Trim white space, then strip every outer double quote; inner text untouched."""
    return F.regexp_replace(strip_blanks(c), r'^"+|"+$', "")


@dataclass
class RevisionLog:
    """The validated revision log and its quarantine.

    ``clean`` holds one row per distinct ``rev_id`` with an editor;
    ``quarantine`` one row per distinct ``rev_id`` without one.
    """

    raw: DataFrame
    clean: DataFrame
    quarantine: DataFrame

    def clean_rows(self, columns: list[str]) -> DataFrame:
        """Kept rows projected to ``columns`` (which must include rev_id), each rev_id once.

        Projecting before de-duplicating lets the scan skip unread columns
        such as long edit summaries.
        """
        if "rev_id" not in columns:
            raise ValueError("rev_id is needed to tell repeated deliveries apart")
        return self.raw.select(*columns).filter(F.col("user_id").isNotNull()).distinct()

    def report(self) -> dict:
        """Row counts: delivered, kept, quarantined and repeated deliveries removed."""
        delivered = self.raw.count()
        distinct = self.raw.select("rev_id").distinct().count()
        quarantined = self.quarantine.count()
        return {
            "delivered": delivered,
            "kept": distinct - quarantined,
            "quarantined": quarantined,
            "repeats_removed": delivered - distinct,
        }


def validate_revisions(raw: DataFrame) -> RevisionLog:
    """Split a typed revision frame into kept rows and quarantine, one row per rev_id.

    Rows that share a ``rev_id`` are exact copies, so removing repeats is a
    ``distinct``: a hash aggregate with map-side combining, keyed on the
    columns a consumer actually reads (Catalyst prunes the rest), on a
    near-unique key that cannot be skewed.  The editor check runs first and
    is pushed into the Parquet scan.
    """
    cols = raw.select(*REVISION_COLUMNS)
    clean = cols.filter(F.col("user_id").isNotNull()).distinct()
    quarantine = cols.filter(F.col("user_id").isNull()).distinct()
    return RevisionLog(raw=raw, clean=clean, quarantine=quarantine)


def read_revisions(spark: SparkSession, data_dir: str) -> RevisionLog:
    """Read ``revisions`` with its declared schema and validate it."""
    return validate_revisions(read_table(spark, data_dir, "revisions"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page catalog with cleaned titles: (doc_id, namespace, title)."""
    cat = read_table(spark, data_dir, "article_titles")
    return cat.select("doc_id", "namespace", clean_title(F.col("title")).alias("title"))


def id_list(df: DataFrame, column: str) -> DataFrame:
    """One column of trimmed, non-empty values, each once: a keep or discard list."""
    value = strip_blanks(F.col(column).cast("string"))
    return df.select(value.alias(column)).filter(F.length(column) > 0).distinct()


def read_id_list(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """A list stored as text (one entry per line) or as a one-column Parquet table."""
    if path.endswith(".parquet"):
        return id_list(spark.read.parquet(path), column)
    return id_list(spark.read.text(path).withColumnRenamed("value", column), column)


def read_bot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed, non-empty bot names; case and inner spaces kept."""
    return id_list(read_table(spark, data_dir, "bot_names"), "user_name")


def flatten_pageviews(top_views: DataFrame) -> DataFrame:
    """Daily lists to (day, rank, title, views): first item's articles, in stored order."""
    first = top_views.select("day", F.col("items")[0]["articles"].alias("articles"))
    exploded = first.select("day", F.posexplode("articles").alias("pos", "a"))
    return exploded.select(
        "day",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.translate(F.col("a.article"), "_", " ").alias("title"),
        F.col("a.views").alias("views"),
    )


def read_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_pageviews(read_table(spark, data_dir, "top_views"))


def read_term_counts(spark: SparkSession, data_dir: str, name: str = "doc_terms") -> DataFrame:
    """Bag-of-words triples as stored (split rows and zero counts included)."""
    return read_table(spark, data_dir, name)


def read_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_vectors")


def vector_width(vectors: DataFrame, col: str = "vec") -> int:
    """Width of a vector column (one small aggregate)."""
    row = vectors.select(F.max(F.size(col)).alias("w")).first()
    return int(row["w"] or 0)


@dataclass
class StoredMatrix:
    """A count matrix written by the matrix job: splits, dense indexes and test users."""

    train: DataFrame
    test: DataFrame
    user_index: DataFrame
    doc_index: DataFrame
    test_users: DataFrame


def read_matrix(spark: SparkSession, folder: str) -> StoredMatrix:
    """Read back the outputs of ``plans.jobs.run_user_doc_matrix``."""
    import os

    def part(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(folder, name))

    return StoredMatrix(part("train"), part("test"), part("user_index"), part("doc_index"), part("test_users"))


def read_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, doc_id, label) as written by ``plans.jobs.run_holdout_set``."""
    return spark.read.parquet(f"{folder}/holdout")


@dataclass
class StoredModel:
    """A topic model written by the fitting job."""

    user_factors: DataFrame
    doc_factors: DataFrame
    prior: DataFrame
    parameters: dict


def read_model(spark: SparkSession, folder: str) -> StoredModel:
    """Read back what ``writers.write_model`` wrote."""
    parameters = json.loads(spark.read.text(f"{folder}/parameters").first()["value"])
    return StoredModel(*(spark.read.parquet(f"{folder}/{name}") for name in ("user_factors", "doc_factors", "prior")), parameters)
