"""Import of text files; all lines are made up for the tests."""

from editquiz.plans import jobs
from editquiz.sources import readers, text_files


def test_import_sets_unreadable_lines_aside(spark, tmp_path):
    files = {
        "revisions.tsv": [
            '1\t10\t2017-01-02 03:04:05\t7\t"Ann\\',
            '1\t10\t2017-01-02 03:04:05\t7\t"Ann\\',
            "2\t10\tyesterday\t8\t",
            "3\t10\t\t\thidden",
            "4\t10\t\t1.5\tx",
            "5\t99999999999999999999\t\t1\tx",
            "6\t10\t\t1",
            "7\t10\t\t1\tx\t",
            "",
            "8\t10\t\t9\t  b ",
        ],
        "article_titles.tsv": ["10\t0\tOne", "x\t0\tTwo"],
        "doc_terms.tsv": ["10\t1\t3"],
        "vocab.tsv": ["1\t0\tword", "2\t0\t"],
        "top_views.json": ['{"items":[{"year":"2017","month":"01","day":"31","articles":[{"article":"A_b","views":5,"rank":1}]}]}', "{"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    out = str(tmp_path / "tables")
    report = jobs.run_import_text(spark, str(tmp_path), out)
    assert {k: (v["rows"], v["rejected"]) for k, v in report.items()} == {
        "revisions": (4, 6), "article_titles": (1, 1), "doc_terms": (1, 0), "vocab": (1, 1), "top_views": (1, 1)}
    rows = spark.read.parquet(f"{out}/revisions.parquet").orderBy("rev_id").collect()
    assert [(r["rev_id"], r["user_name"]) for r in rows] == [(1, '"Ann\\'), (1, '"Ann\\'), (2, None), (8, "  b ")]
    assert rows[0]["rev_ts"] is not None and rows[2]["rev_ts"] is None
    assert readers.read_revisions(spark, out).clean.count() == 3
    view = readers.read_pageviews(spark, out).first()
    assert (str(view["day"]), view["rank"], view["title"], view["views"]) == ("2017-01-31", 1, "A b", 5)


def test_catalog_titles_may_hold_tabs(spark):
    lines = ["10\t0\tOne\ttwo", ' 11\t0\t "Three ""four""" \t', "12\t0", "13\t0\t\tFive", "14\tx\tSix", "", '15\t4\t\\"a b"']
    found = text_files.parse_catalog(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert {tuple(r) for r in found.rows.collect()} == {
        (10, 0, "One,two"), (11, 0, 'Three ""four'), (12, 0, ""), (13, 0, ",Five"), (15, 4, '\\"a b')}
    assert {r["value"] for r in found.rejected.collect()} == {"14\tx\tSix", ""}
