"""Grouping of spelling variants: words that differ by one inserted, deleted or replaced character.

Words meet in tiles.  Of a pair one edit apart, everything before and after the
edit is equal.  So each word is cut into a few regions, and words that agree
outside one region form a group.  Within a group, padded matrices of code
points are compared pair by pair: the words are one edit apart when common
prefix and common suffix together reach the longer length minus one.  Groups of
more than one block are compared in pairs of blocks, dealt over the tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editquiz.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Regions of a word; words of a group agree in all but one of them.
REGIONS = 4
#: Words of a block.
BLOCK = 1024
#: Code points of the pairs that are compared at once.
TILE = 1 << 22

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """(doc_id, word): the runs of Latin letters of every text, with A-Z in lower case, from ``min_length`` on."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _bounds(m: np.ndarray, region: np.ndarray) -> np.ndarray:
    """Where a region of a word of ``m`` characters starts."""
    return m * region // REGIONS


def _members(words: DataFrame) -> DataFrame:
    """Every word in each group that it belongs to: (tile, m, region, word, n, side).

    ``m`` is the shorter length of the group's pairs: a word meets words as
    long as itself in one group, and those that are one shorter in another.
    """
    spots = F.explode(F.expr(f"flatten(transform(array(length(word), length(word) - 1), m -> transform(sequence(0, {REGIONS - 1}), r -> struct(m, r as region))))"))
    spread = words.select("word", "n", spots.alias("s")).select("word", "n", "s.m", "s.region").filter("m > 0")
    before = F.expr(f"left(word, cast(floor(m * region / {REGIONS}) as int))")
    after = F.expr(f"right(word, cast(m - floor(m * (region + 1) / {REGIONS}) as int))")
    keyed = spread.withColumn("key", F.xxhash64("m", "region", before, after))
    large = stored(keyed.groupBy("key").count().filter(F.col("count") > BLOCK), "large-groups")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    dealt = keyed.join(large, "key", "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(F.lit(7), "word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    side = F.signum(F.col("block") - F.col("other")).cast("int")
    return dealt.select(tile.alias("tile"), "m", "region", "word", "n", side.alias("side"))


def _padded(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, left-aligned, right-aligned code points)."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    width = lengths.max(initial=0)
    column = np.arange(width)
    left, right = np.zeros((2, len(texts), width), np.uint32)
    left[column < lengths[:, None]] = points
    right[column >= width - lengths[:, None]] = points
    return lengths, left, right


def _equal_run(same: np.ndarray) -> np.ndarray:
    """How many columns are true from the first one on."""
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _near_pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of one tile that are one edit apart, each in one of its groups only."""
    tile, m, region, side = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "m", "region", "side"))
    lengths, left, right = _padded(rows.column("word"))
    ends = np.searchsorted(tile, tile, "right")
    partners = ends - np.arange(len(tile)) - 1
    reach = np.cumsum(partners)
    step = max(1, TILE // max(1, left.shape[1]))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    start = 0
    while start < len(tile):
        done = reach[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(reach, done + step, "right")))
        count = partners[start:stop]
        a = np.repeat(np.arange(start, stop), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        start = stop
        # Two longer words meet in the group of their own length; a block meets itself or another one.
        fits = (m[a] == m[b]) & (region[a] == region[b]) & (np.minimum(lengths[a], lengths[b]) == m[a]) & (side[a] == -side[b])
        a, b = a[fits], b[fits]
        short, long = m[a], np.maximum(lengths[a], lengths[b])
        prefix = np.minimum(_equal_run(left[a] == left[b]), short)
        suffix = np.minimum(_equal_run((right[a] == right[b])[:, ::-1]), short)
        first = np.full(len(a), REGIONS)
        for r in range(REGIONS - 1, -1, -1):
            first[(_bounds(short, r) <= prefix) & (short - _bounds(short, r + 1) <= suffix)] = r
        near = (prefix + suffix >= long - 1) & (first == region[a])
        found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, other, other_n) in both directions for all near words of the tiles, which come one after the other."""
    held: pa.RecordBatch | None = None

    def linked(rows: pa.RecordBatch) -> pa.RecordBatch:
        a, b = _near_pairs(rows)
        one, two = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
        word, n = rows.column("word"), rows.column("n")
        return pa.RecordBatch.from_arrays([word.take(one), word.take(two), n.take(two)], ["word", "other", "other_n"])

    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        tile = batch.column("tile").to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        held = batch.slice(last)
        if last:
            yield linked(batch.slice(0, last))
    if held is not None and held.num_rows:
        yield linked(held)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words of (word, n) that are one edit apart, in both directions; words must be distinct."""
    members = _members(words).repartition("tile").sortWithinPartitions("tile")
    return members.mapInArrow(_compare, "word string, other string, other_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow (word, form) to the last form; each round doubles the steps taken."""
    current = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        new = current.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        new = stored(new, "roots")
        if not new.filter("moved").limit(1).count():
            return new.drop("moved")
        current = new.drop("moved")


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every frequent enough word with the common form that it is a variant of.

    ``occurrences`` has one row per occurrence in its column ``word``; nulls
    and other columns are ignored, and words must have ``min_length`` characters
    and ``min_count`` occurrences.  A word's form is the most frequent word one
    edit away (ties: the first by code point), if that occurs at least ``ratio``
    (over 1) times as often; ``root`` follows forms to the last one.  An empty
    table gives an empty result.  Comparing takes memory in proportion to the
    longest word.
    """
    counted = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.rank")).alias("other_n"))
    common = F.col("other_n") >= F.col("n") * F.lit(ratio)
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("other")).alias("form"), F.when(common, F.col("other_n")).alias("form_n")), "forms")
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
