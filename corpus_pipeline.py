"""Prepare a corpus for training: clean, remove near and exact repeats, mask secrets, pack.

Each stage takes (spark, docs, data_dir) and returns the documents that the
next one works on; the last returns the packed sequences.  Null and empty texts
go in the first stage, repeated rows in the second; an empty table stays empty.
Columns of any other name stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.llm import quality, secret_scan, set_join, suffix_dedup
from editquiz.llm.queries import pack_documents
from editquiz.llm.tables import read, stored


def _with_text(docs: DataFrame) -> DataFrame:
    """Bring the character counts, if there are any, in line with changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are short, repetitive or made of bad lines."""
    return _with_text(quality.clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of a document that comes repeatedly."""
    groups = stored(set_join.similar_texts(docs), "groups")
    dropped = groups.filter("doc_id <> component_id").select("doc_id")
    if dropped.count() <= set_join.MAX_BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    n_repeated = repeated.count()
    if not n_repeated:
        return kept
    if n_repeated <= set_join.MAX_BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").union(once.select(docs.columns))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first copy of long strings that occur more than once; documents of which nothing is left go."""
    return _with_text(suffix_dedup.without_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mask."""
    return _with_text(secret_scan.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", clean_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_strings),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
