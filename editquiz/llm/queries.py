"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editquiz.llm import language_id, licenses, mixing, multi_index, packing, pieces, pii, quality, secret_scan, set_join, suffix_dedup, whitening
from editquiz.llm.tables import read

PIECE_MODEL = "piece_bpe_32k.model"


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether its lines leave enough good text."""
    return quality.judge_lines(read(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors: links of each, its group, and whether it is the one to keep."""
    groups = multi_index.similar_vectors(read(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    cut = suffix_dedup.remove_repeats(read(spark, data_dir, "documents"))
    return cut.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, their digest and all spans."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    counts = [F.size(_of_kind("spans", k)).cast("long").alias(f"n_{k}") for k in secret_scan.STRONG]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kind("spans", *secret_scan.STRONG)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, with the wording in which they differ from the usual one."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences; exact copies are kept apart."""
    return pack_documents(read(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by length in tokens, estimated at four characters each."""
    sized = docs.select("doc_id", "source", F.ceil(F.length("text") / 4).alias("tokens"), F.xxhash64("text").alias("cluster"))
    return packing.pack_sequences(sized, "tokens")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return set_join.similar_texts(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out third."""
    return language_id.identify_languages(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the common kinds, their digest, all spans, and how sure each is."""
    found = pii.scan_personal_data(read(spark, data_dir, "documents"))
    counts = [F.size(_of_kind("spans", k)).cast("long").alias(f"n_{k}") for k in pii.COMMON]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kind("spans", *pii.COMMON)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The token ids of every document and the digest of the text that they decode to.

    ``model_file`` defaults to a model in the folder that TOKENIZER_DIR names.
    """
    vocabulary = pieces.PieceVocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = pieces.encode_texts(read(spark, data_dir, "documents"), vocabulary)
    decoded = pieces.decode_ids(encoded, vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("text_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, next to its source's size and target."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the sixteen leading principal components, each scaled to unit variance."""
    return whitening.whiten_vectors(read(spark, data_dir, "embeddings"))
