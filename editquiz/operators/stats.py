"""Activity statistics that guide the choice of filtering thresholds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def doc_activity(edits: DataFrame) -> DataFrame:
    """(doc_id, edits, editors): edit rows and distinct editors per doc."""
    return edits.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("edits"), F.countDistinct("user_id").alias("editors")
    )


def user_activity(edits: DataFrame) -> DataFrame:
    """(user_id, edits, docs): edit rows and distinct docs per user."""
    return edits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("edits"), F.countDistinct("doc_id").alias("docs")
    )


def approx_doc_activity(edits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(doc_id, edits, editors_est): exact edits, HyperLogLog estimate of editors.

    The sketch grows with a doc's editors up to a few kilobytes and merges
    map-side, so neither the many docs with few editors nor the set of editors
    of a hot page take much memory.
    """
    # The relative error of 2^k registers is 1.04 / sqrt(2^k); sketches have 2^4 to 2^21.
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return edits.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)), F.lit(1)).cast("bigint").alias("editors_est"),
    )


def doc_lengths(term_counts: DataFrame, edits: DataFrame) -> DataFrame:
    """(doc_id, words): sum of term counts, for docs that still have edits."""
    edited = edits.select("doc_id").distinct()
    words = term_counts.groupBy("doc_id").agg(F.sum("n").cast("bigint").alias("words"))
    return words.join(edited, "doc_id", "left_semi")


def activity_summary(docs: DataFrame, users: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row with the means of the five per-key measures (three small aggregates)."""
    d = docs.agg(F.avg("edits").alias("doc_edits"), F.avg("editors").alias("doc_editors")).first()
    w = lengths.agg(F.avg("words").alias("doc_words")).first()
    u = users.agg(F.avg("edits").alias("user_edits"), F.avg("docs").alias("user_docs")).first()
    row = (d["doc_edits"], d["doc_editors"], w["doc_words"], u["user_edits"], u["user_docs"])
    return docs.sparkSession.createDataFrame(
        [tuple(None if v is None else float(v) for v in row)],
        "doc_edits double, doc_editors double, doc_words double, user_edits double, user_docs double")


def edit_statistics(edits: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Per-doc and per-user activity in one table: (kind, id, edits, distinct_count, words)."""
    words = term_counts.groupBy("doc_id").agg(F.sum("n").cast("bigint").alias("words"))
    docs = doc_activity(edits).join(words, "doc_id", "left").select(
        F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), "edits",
        F.col("editors").alias("distinct_count"), "words")
    users = user_activity(edits).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "edits",
        F.col("docs").alias("distinct_count"), F.lit(None).cast("bigint").alias("words"))
    return docs.unionByName(users)


def build_keep_lists(edits: DataFrame, term_counts: DataFrame, min_words: int = 100) -> DataFrame:
    """(kind, id): docs with edits and at least ``min_words`` words, and every editing user."""
    lengths = doc_lengths(term_counts, edits)
    docs = lengths.filter(F.col("words") >= min_words).select(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"))
    users = edits.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    return docs.unionByName(users)


def keep_list_report(edits: DataFrame, keep: DataFrame) -> dict:
    """List sizes and mean edits per user and per doc after stub removal."""
    docs = keep.filter(F.col("kind") == "doc").select(F.col("id").alias("doc_id"))
    users = keep.filter(F.col("kind") == "user")
    kept = edits.join(docs, "doc_id", "left_semi")
    row = kept.agg(F.count(F.lit(1)).alias("e"), F.countDistinct("doc_id").alias("d"),
                   F.countDistinct("user_id").alias("u")).first()
    return {
        "docs": docs.count(),
        "users": users.count(),
        "mean_edits_per_doc": (row["e"] / row["d"]) if row["d"] else None,
        "mean_edits_per_user": (row["e"] / row["u"]) if row["u"] else None,
    }


def matrix_info(cells: DataFrame, split_col: str | None = "split") -> DataFrame:
    """(split, users, docs, cells, total) per split value and overall ('all')."""
    def describe(df: DataFrame, label) -> DataFrame:
        return df.agg(
            F.countDistinct("user_id").alias("users"), F.countDistinct("doc_id").alias("docs"),
            F.count(F.lit(1)).alias("cells"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        ).select(F.lit(label).alias("split"), "users", "docs", "cells", "total")

    out = describe(cells, "all")
    if split_col is not None:
        per = cells.groupBy(F.col(split_col).alias("split")).agg(
            F.countDistinct("user_id").alias("users"), F.countDistinct("doc_id").alias("docs"),
            F.count(F.lit(1)).alias("cells"), F.sum("n").cast("bigint").alias("total"),
        )
        out = out.unionByName(per)
    return out
