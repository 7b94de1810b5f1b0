"""Physical plans: filters reach the scan, no per-row Python, results independent of partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from editquiz.operators import stats
from editquiz.plans import evaluation, factors, logs, matrices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_cleaning_scan_prunes_and_pushes(spark, sf):
    text = formatted(logs.clean_edits(spark, sf))
    scan = text[text.index("revisions.parquet"):][:600]
    assert "IsNotNull(user_id)" in scan
    assert "comment" not in scan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [logs.clean_edits, logs.edit_statistics, matrices.user_doc_matrix,
                                 factors.questionnaire, evaluation.projection_answers])
def test_no_row_at_a_time_python(spark, sf, job):
    text = formatted(job(spark, sf))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_windows_limit_before_shuffle(spark, sf):
    text = formatted(factors.topic_extremes(spark, sf))
    first_exchange = text.index("Exchange")
    assert "WindowGroupLimit" in text[first_exchange:]
    assert text.count("WindowGroupLimit") >= 4


def test_result_independent_of_partition_count(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = matrices.user_doc_matrix(spark, sf).collect()
        r_a = evaluation.recommend_from_answers(spark, sf).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = matrices.user_doc_matrix(spark, sf).collect()
        r_b = evaluation.recommend_from_answers(spark, sf).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)
    assert sorted((r.user_id, r.doc_id, r.position, r.hit) for r in r_a) == sorted(
        (r.user_id, r.doc_id, r.position, r.hit) for r in r_b)


@pytest.mark.parametrize("job", [logs.doc_index, logs.top_decile_docs, matrices.validation_split,
                                 factors.sample_batch, factors.online_bundle, evaluation.random_baseline])
def test_no_nested_loop_or_cartesian_joins(spark, sf, job):
    text = formatted(job(spark, sf))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_single_reader_neither_caches_nor_reads_unused_columns(spark, sf):
    spark.catalog.clearCache()  # other tests' jobs keep equal plans
    text = formatted(logs.doc_activity(spark, sf))
    assert "InMemoryTableScan" not in text
    scan = text[text.index("revisions.parquet"):]
    assert "rev_ts" not in scan.split("ReadSchema:")[1].split("\n")[0]


def test_sketches_of_docs_with_few_editors_are_small(spark):
    """A task holds a sketch for every doc it meets, so their size must follow the editors."""
    edits = spark.range(40_000).select((F.col("id") % 20_000).alias("doc_id"), F.col("id").alias("user_id"))
    found = stats.approx_doc_activity(edits)
    assert found.filter("edits <> 2 or editors_est <> 2").count() == 0
    # Other aggregates hold buffers of one size for all docs.
    assert "ObjectHashAggregate" in plan_text(found)
