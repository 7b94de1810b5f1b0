"""The whole preparation of a corpus, from documents to packed sequences."""

import random

import corpus_pipeline


def test_repeated_rows_are_kept_once(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=80)) + "." for _ in range(6)]
    # Documents 1 and 2 come repeatedly, 6 is a copy of 2.
    rows = [(i, texts[i % 6 if i < 6 else 2], "en", f"s{i}", 0) for i in [*range(7), 1, 2, 2]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((p.doc_id, p.length) for p in packed) == [(i, -(-len(texts[i]) // 4)) for i in range(6)]


def test_odd_texts_and_tables(spark):
    """A passage that two documents share survives once; null, blank and very long texts and empty tables pass."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    shared = prose(60)
    texts = [f"{prose(50)}\n{shared}", f"{prose(70)}\n{shared}", None, "", " \n", prose(200_000)]
    schema = "doc_id long, text string, source string, ranges int, spans string"
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(texts)], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "source", "ranges", "spans"], name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == {0, 1, 5} and left[5] == texts[5]
    assert [shared in left[i] for i in (0, 1)] == [True, False]
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
