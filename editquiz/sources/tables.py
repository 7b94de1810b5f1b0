"""Declared schemas of the input tables and a typed Parquet reader.

Inputs are read with an explicit schema, so a changed file fails loudly
instead of silently retyping a column, and Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVISIONS = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("rev_ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("comment", T.StringType()),
])

ARTICLE_TITLES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("namespace", T.IntegerType()),
    T.StructField("title", T.StringType()),
])

TERM_COUNTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("term_id", T.LongType()),
    T.StructField("n", T.LongType()),
])

CONCEPT_TERMS = T.StructType([
    T.StructField("concept_id", T.LongType()),
    T.StructField("term_id", T.LongType()),
    T.StructField("n", T.LongType()),
])

CONCEPT_DOCS = T.StructType([
    T.StructField("concept_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
])

VOCAB = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("zero", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

BOT_NAMES = T.StructType([T.StructField("user_name", T.StringType())])

ARTICLE_VIEW = T.StructType([
    T.StructField("article", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])

TOP_VIEWS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("project", T.StringType()),
        T.StructField("access", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("articles", T.ArrayType(ARTICLE_VIEW)),
    ]))),
])

DOC_VECTORS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "revisions": REVISIONS,
    "article_titles": ARTICLE_TITLES,
    "doc_terms": TERM_COUNTS,
    "vocab": VOCAB,
    "bot_names": BOT_NAMES,
    "concept_docs": CONCEPT_DOCS,
    "concept_terms": CONCEPT_TERMS,
    "top_views": TOP_VIEWS,
    "doc_vectors": DOC_VECTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
