"""Writers for the count matrix and its companions."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editquiz.operators.indexing import build_index


def write_matrix(matrix: DataFrame, folder: str, manifest: dict) -> None:
    """Write a split count matrix: train and test cells, dense user and doc indexes, test users, manifest.

    ``matrix`` is (user_id, doc_id, n, split).  Indexes number ids 0..n-1 in id
    order, for formats that address rows and columns by position.
    """
    def put(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(folder, name))

    put(matrix.filter(F.col("split") == "train").select("user_id", "doc_id", "n"), "train")
    put(matrix.filter(F.col("split") == "test").select("user_id", "doc_id", "n"), "test")
    put(build_index(matrix, "user_id"), "user_index")
    put(build_index(matrix, "doc_id"), "doc_index")
    put(matrix.filter(F.col("split") == "test").select("user_id").distinct(), "test_users")
    spark = matrix.sparkSession
    spark.createDataFrame([(json.dumps(manifest, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite").text(os.path.join(folder, "manifest"))


def write_model(folder: str, user_factors: DataFrame, doc_factors: DataFrame, prior: DataFrame, parameters: dict) -> None:
    """Write a fitted topic model: both factor tables, the prior that it started from, and its parameters."""
    for name, table in (("user_factors", user_factors), ("doc_factors", doc_factors), ("prior", prior)):
        table.write.mode("overwrite").parquet(os.path.join(folder, name))
    line = user_factors.sparkSession.createDataFrame([(json.dumps(parameters),)], "value string")
    line.coalesce(1).write.mode("overwrite").text(os.path.join(folder, "parameters"))
