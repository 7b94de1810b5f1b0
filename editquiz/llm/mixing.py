"""Mixing the sources of a corpus to target weights.

The words of each source are added up, and all words are shared out among the
sources by weight.  A source's repetition rate is its share over its size:
each of its documents is taken as often as the rate's whole part says, and once
more with a probability equal to the fraction.  That last copy is decided by a
seeded hash of the document's id, so reruns give the same mix.

With few documents, chance can lead a source far from its target.  Therefore
several seeds are tried in one pass, and each source keeps the one whose words
come nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editquiz.llm.tables import stored
from editquiz.operators.indexing import dense_index

SEPARATORS = " \t\n\x0b\f\r"
#: Seeds among which each source chooses.
SEEDS = 16
#: Sources (about 60 bytes each) up to which every executor gets all rates.
MAX_BROADCAST_ROWS = 1_000_000


def count_words(text: Column) -> Column:
    """The number of runs of characters other than white space; 0 for null."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), SEPARATORS, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _draw(seed: int, index: int | Column, doc_id: Column) -> Column:
    """A number in [0, 1) that depends on the arguments alone."""
    index = F.lit(index) if isinstance(index, int) else index
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), index, doc_id), 11) / F.lit(2.0**53)


def source_rates(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 42) -> DataFrame:
    """(key, source_size, target, rate, chosen) of every source of ``sizes`` (key, doc_id, size).

    Sources in code-point order, the missing one last, have the ``weights``,
    which repeat.  No target exceeds ``max_repeats`` times its source; what is
    over goes to the other sources by weight.
    """
    totals = stored(sizes.groupBy("key").agg(F.sum("size").alias("source_size")).withColumn("missing", F.length("key") == 0), "sources")
    place = F.col("place") % len(weights) + 1
    weighed = dense_index(totals, ["missing", "key"], "place").withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
    weighed = stored(weighed, "weights")
    most = F.col("source_size") * F.lit(float(max_repeats))
    level, at_most = 0.0, -1
    while True:
        # The level is what a weight of 1 gets; it only rises, and so do the sources at their most.
        full = F.col("weight") * F.lit(level) > most
        row = weighed.agg(F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if row[3] == at_most:
            break
        at_most = row[3]
        level = ((row[0] or 0) - (row[1] or 0.0)) / row[2] if row[2] else float("inf")
    rated = weighed.withColumn("target", F.least(F.col("weight") * F.lit(level), most))
    rated = rated.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    fraction = F.col("rate") - F.floor("rate")
    taken = [F.sum(F.when(_draw(seed, i, F.col("doc_id")) < fraction, F.col("size")).otherwise(0)).alias(f"taken{i}") for i in range(SEEDS)]
    tried = _with_rates(sizes, rated.select("key", "rate")).groupBy("key").agg(*taken)
    missed = F.array(*[F.abs(F.col(f"taken{i}") - fraction * F.col("source_size")) for i in range(SEEDS)])
    chosen = (F.array_position(missed, F.array_min(missed)) - 1).cast("int")
    return stored(rated.join(tried, "key").select("key", "source_size", "target", "rate", chosen.alias("chosen")), "rates")


def _with_rates(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    return sizes.join(F.broadcast(rates) if rates.count() <= MAX_BROADCAST_ROWS else rates, "key")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 42) -> DataFrame:
    """(doc_id, size, source_size, target, copies): how often the mix takes each document.

    ``size`` is in words; null and empty texts have none.  Rows that share a
    ``doc_id`` are taken equally often.  Other columns are ignored, and an
    empty table gives an empty plan.  Texts are read once, each by itself.
    """
    sizes = stored(docs.select(_key(F.col("source")).alias("key"), "doc_id", count_words(F.col("text")).alias("size")), "sizes")
    rates = source_rates(sizes, weights, max_repeats, seed)
    return _with_rates(sizes, rates).select("doc_id", "size", "source_size", "target", _copies(seed, F.col("doc_id")).alias("copies"))


def _copies(seed: int, doc_id: Column) -> Column:
    extra = _draw(seed, F.col("chosen"), doc_id) < F.col("rate") - F.floor("rate")
    return F.floor("rate") + extra.cast("long")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 42) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``plan_mix`` says."""
    rows = docs.select(F.struct("*").alias("row"), _key(F.col("source")).alias("key"), F.col("doc_id").alias("doc_id"))
    sizes = stored(docs.select(_key(F.col("source")).alias("key"), "doc_id", count_words(F.col("text")).alias("size")), "sizes")
    mixed = _with_rates(rows, source_rates(sizes, weights, max_repeats, seed))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), _copies(seed, F.col("doc_id")).cast("int")))).select("row.*")
