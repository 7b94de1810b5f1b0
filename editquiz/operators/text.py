"""Bag-of-words operators: concept re-keying, count vectorising, pruning and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editquiz.operators.indexing import build_index


def sum_pairs(term_counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add up rows sharing (key, term_id); a partial aggregate, so split rows cost little."""
    return term_counts.groupBy(key, "term_id").agg(F.sum("n").cast("bigint").alias("n"))


def map_concepts(concept_terms: DataFrame, concept_docs: DataFrame) -> DataFrame:
    """Concept-level counts re-keyed to docs: each concept maps to its largest doc_id.

    Concepts without a doc are dropped; counts landing on one (doc, term) add up.
    """
    mapping = concept_docs.groupBy("concept_id").agg(F.max("doc_id").alias("doc_id"))
    per_concept = sum_pairs(concept_terms, "concept_id")
    return per_concept.join(mapping, "concept_id").groupBy("doc_id", "term_id").agg(
        F.sum("n").cast("bigint").alias("n"))


def document_frequency(term_counts: DataFrame, docs: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
    """(positive pair totals, df per term, N) restricted to ``docs`` when given.

    N is the number of docs in ``docs`` when given (docs without terms count),
    else the number of distinct docs in ``term_counts``.
    """
    tc = term_counts
    if docs is not None:
        tc = tc.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    pairs = sum_pairs(tc).filter(F.col("n") > 0)
    df = pairs.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
    universe = docs.select("doc_id").distinct() if docs is not None else term_counts.select("doc_id").distinct()
    return pairs, df, universe.count()


def prune_terms(term_counts: DataFrame, docs: DataFrame | None = None, min_df: int = 50,
                max_df: float = 0.1) -> DataFrame:
    """(term_id, df) for terms with min_df < df < max_df * N, both strict."""
    _, df, n_docs = document_frequency(term_counts, docs)
    return df.filter((F.col("df") > min_df) & (F.col("df") < F.lit(max_df * n_docs))).select("term_id", "df")


def tf_idf(term_counts: DataFrame, docs: DataFrame | None = None, min_df: int = 50, max_df: float = 0.1,
           int_division: bool = False) -> DataFrame:
    """(doc_id, term_id, weight) with weight = ln(1 + n) * ln(N / df) over pruned terms.

    ``int_division=True`` floors N / df (integer division).
    """
    pairs, df, n_docs = document_frequency(term_counts, docs)
    kept = df.filter((F.col("df") > min_df) & (F.col("df") < F.lit(max_df * n_docs)))
    total = F.lit(float(n_docs))
    ratio = F.floor(total / F.col("df")) if int_division else total / F.col("df")
    idf = kept.select("term_id", F.log(ratio).alias("idf"))
    return pairs.join(idf, "term_id").select(
        "doc_id", "term_id", (F.log1p(F.col("n").cast("double")) * F.col("idf")).alias("weight")
    ).filter(F.col("weight") > 0)


def tokenize_letters(text_col: str = "text"):
    """Maximal runs of Unicode letters in the lowercased text."""
    return F.expr(f"regexp_extract_all(lower({text_col}), '\\\\p{{L}}+', 0)")


def count_vectorize(df: DataFrame, key: str, tokens_col: str, rows_per_bucket: int | None = None):
    """(key, token, n) counts plus a vocabulary (token, idx) with dense indices in token order."""
    exploded = df.select(key, F.explode(tokens_col).alias("token"))
    counts = exploded.groupBy(key, "token").agg(F.count(F.lit(1)).alias("n"))
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    vocab = build_index(counts, "token", name="idx", **kwargs)
    return counts, vocab
