"""Import of tables delivered as text: tab-separated files, and page views as JSON.

Lines end at line feeds only, and quotes or backslashes have no meaning.  A
line that lacks a field or a needed number is set aside, never guessed at.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editquiz.sources.tables import ARTICLE_TITLES, REVISIONS, TERM_COUNTS, TOP_VIEWS, VOCAB, table_path

#: Per table: its fields in file order, and those that a line needs.
LAYOUTS = {
    "revisions": (REVISIONS, ["rev_id", "doc_id", "rev_ts", "user_id", "user_name"], ["rev_id", "doc_id", "user_id"]),
    "article_titles": (ARTICLE_TITLES, ["doc_id", "namespace", "title"], ["doc_id", "namespace"]),
    "doc_terms": (TERM_COUNTS, ["doc_id", "term_id", "n"], ["doc_id", "term_id", "n"]),
    "vocab": (VOCAB, ["term_id", "zero", "term"], ["term_id", "term"]),
}


@dataclass
class Imported:
    """Typed rows, one per readable line, and the other lines as they stand."""

    rows: DataFrame
    rejected: DataFrame


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.when(text != "", text)
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(kind))


def parse_lines(lines: DataFrame, schema: T.StructType, fields: list[str], needed: list[str]) -> Imported:
    """Split the lines of column ``value`` at tabs; empty fields are null."""
    parts = F.split("value", "\t", -1)
    typed = lines.select("value", F.size(parts).alias("_size"), *[
        _typed(F.get(parts, F.lit(i)), schema[name].dataType).alias(name) for i, name in enumerate(fields)])
    good = F.col("_size") == len(fields)
    for name in needed:
        good = good & F.col(name).isNotNull()
    return Imported(typed.filter(good).select(*fields), typed.filter(~good).select("value"))


def parse_catalog(lines: DataFrame) -> Imported:
    """(doc_id, namespace, title) from lines whose titles may hold tabs.

    All fields from the third on make up the title, joined with commas; blanks
    around it and then double quotes around it go.  Without a third field it is ''.
    """
    parts = F.split(F.regexp_replace("value", r"\A[ \t]+|[ \t]+\z", ""), "\t", -1)
    title = F.regexp_replace(F.array_join(F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(0))), ","), r"\A[ \t]+|[ \t]+\z", "")
    typed = lines.select("value", *[_typed(F.get(parts, F.lit(i)), ARTICLE_TITLES[name].dataType).alias(name)
                                    for i, name in enumerate(["doc_id", "namespace"])],
                         F.regexp_replace(title, r'\A"+|"+\z', "").alias("title"))
    good = F.col("doc_id").isNotNull() & F.col("namespace").isNotNull()
    return Imported(typed.filter(good).drop("value"), typed.filter(~good).select("value"))


def parse_pageviews(lines: DataFrame) -> Imported:
    """One JSON object per line, each with a day's most viewed articles."""
    items = F.from_json("value", T.StructType([TOP_VIEWS["items"]]))["items"]
    read = lines.select("value", items.alias("items"))
    first = F.get("items", F.lit(0))
    day = F.concat_ws("-", first["year"], first["month"], first["day"]).try_cast("date")
    dated = read.select("value", day.alias("day"), "items")
    return Imported(dated.filter("day IS NOT NULL").select("day", "items"), dated.filter("day IS NULL").select("value"))


def import_tables(spark: SparkSession, folder: str, out: str, names: list[str] | None = None) -> dict[str, dict[str, int]]:
    """Turn ``<name>.tsv`` and ``top_views.json`` of ``folder`` into typed tables that all jobs read.

    Rejected lines go to ``<out>/rejected/<name>``.  Returns the rows and
    rejected lines of each table.  Existing tables are not overwritten.
    """
    report = {}
    for name in names or [*LAYOUTS, "top_views"]:
        path = os.path.join(folder, name + (".json" if name == "top_views" else ".tsv"))
        lines = spark.read.text(path, lineSep="\n")
        parse = {"top_views": parse_pageviews, "article_titles": parse_catalog}.get(name)
        found = parse(lines) if parse else parse_lines(lines, *LAYOUTS[name])
        rejected = os.path.join(out, "rejected", name)
        found.rows.write.parquet(table_path(out, name))
        found.rejected.write.text(rejected)
        report[name] = {"rows": spark.read.parquet(table_path(out, name)).count(),
                        "rejected": spark.read.text(rejected, lineSep="\n").count()}
    return report
