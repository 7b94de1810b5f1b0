"""Exact Jaccard joins of texts by their five-word shingles.

Texts with equal sets are taken as one.  Min-hash bands gather sets that could
be similar into families; within a family an inverted index finds all links.
Its lists are ordered by set size, so positions outside the sizes that can
match are skipped in one jump.  The overlaps of one set with all others then
give bounds, or by the few differing shingles the exact overlaps, for every set
that is very similar to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editquiz.llm.components import smallest_reachable
from editquiz.llm.tables import stored
from editquiz.llm.text import chunks, column_bytes, mix, shingle_sets

#: Sets link from a similarity of 3/4 on: 100 i >= 75 u is 7 i >= 3 (a + b) for an overlap i of sizes a and b.
#: Two such sets share no band with a probability below (1 - 0.75^4)^60, one in eight billion.
BANDS, BAND_ROWS = 60, 4
#: Shingles of the sets that one task joins with each other; a larger family is joined block by block.
BLOCK_SHINGLES = 2_000_000
#: Rows up to which a table of ids is sent to every executor instead of shuffling the texts to it.
MAX_BROADCAST_ROWS = 1_000_000
#: List length from which sizes that cannot match are skipped.
LONG_LIST = 256

_seeds = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64))
_MASKS = (_seeds[: BANDS * BAND_ROWS] >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_seeds[BANDS * BAND_ROWS :] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: sets with equal keys agree in all min-hashes of the band."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(smallest, ((low[at : at + 512] ^ _MASKS[:, None]) * _FACTORS[:, None]).min(axis=1), out=smallest)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in smallest.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys


def describe_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n, set_a, set_b, keys): size, 128-bit digest and band keys of each text's shingle set."""
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = shingle_sets(*column_bytes(batch.column("text")))
            sizes = np.array([len(s) for s in sets], np.int64)
            digests = [np.array([s.sum(dtype=np.uint64) for s in map(f, sets)], np.uint64).view(np.int64) for f in (mix, lambda s: mix(~s))]
            keys = np.concatenate([band_keys(s) for s in sets]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(keys))
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), *(pa.array(d, mask=empty) for d in digests), lists], ["id", "n", "set_a", "set_b", "keys"]
            )

    return source.mapInArrow(describe, f"id {kind}, n long, set_a long, set_b long, keys array<long>")


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest index of a set that it reaches over links, all within ``sets``."""
    n = len(sets)
    groups = np.arange(n)
    sizes = np.array([len(s) for s in sets])

    def link(x: int, others: np.ndarray) -> None:
        for group in np.unique(groups[others]):
            if group != groups[x]:
                low, high = sorted((group, groups[x]))
                groups[groups == high] = low

    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[i] for i in order], sizes[order]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, terms, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists = np.repeat(np.arange(n, dtype=np.int32), sizes)[np.argsort(terms, kind="stable")]
    ends = np.cumsum(counts)
    starts = ends - counts

    def overlaps(wanted: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the wanted terms each set of the index range holds."""
        parts = []
        for a, b in zip(starts[wanted], ends[wanted], strict=True):
            part = lists[a:b]
            if b - a > LONG_LIST:
                part = part[np.searchsorted(part, low) : np.searchsorted(part, high)]
            parts.append(part)
        return np.bincount(np.concatenate(parts), minlength=n) if parts else np.zeros(n, np.int64)

    own = [terms[bounds[x] : bounds[x + 1]] for x in range(n)]
    answered = np.zeros(n, bool)
    for y in range(n):
        if answered[y]:
            continue
        # Wide enough for the sets that are answered through this one, too.
        low, high = np.searchsorted(sizes, sizes[y] * 0.5), np.searchsorted(sizes, sizes[y] * 2, "right")
        shared = overlaps(own[y], low, high)
        link(y, np.flatnonzero(7 * shared >= 3 * (sizes + sizes[y])))
        answered[y] = True
        alike = ~answered & (sizes + sizes[y] - 2 * shared <= sizes // 2) & (sizes * 0.75 >= sizes[y] * 0.5) & (sizes <= sizes[y] * 1.5)
        for x in np.flatnonzero(alike):
            need = 3 * (sizes + sizes[x])
            # At best x shares with a set all that y does and every term that y lacks.
            if ((groups != groups[x]) & (7 * (shared + sizes[x] - shared[x]) >= need)).any():
                gained, lost = np.setdiff1d(own[x], own[y], True), np.setdiff1d(own[y], own[x], True)
                link(x, np.flatnonzero(7 * (shared + overlaps(gained, low, high) - overlaps(lost, low, high)) >= need))
            answered[x] = True
    smallest = np.full(n, n)
    np.minimum.at(smallest, groups, order)
    out = np.empty(n, np.int64)
    out[order] = smallest[groups]
    return out


def _family_blocks(families: DataFrame) -> DataFrame:
    """(id, family, task): the joins that each set takes part in; large families are cut by set size.

    Blocks are laid out from the number of sets of each size, and a size with
    more sets than a block holds is dealt out by hash, so no task needs all
    sets of a family.
    """
    sizes = families.groupBy("family", "n").agg((F.count("*") * F.col("n")).alias("held"))
    earlier = Window.partitionBy("family").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    first = F.floor(F.coalesce(F.sum("held").over(earlier), F.lit(0)) / BLOCK_SHINGLES)
    sizes = sizes.select("family", "n", first.alias("first"), F.ceil(F.col("held") / BLOCK_SHINGLES).alias("parts"))
    placed = families.join(sizes, ["family", "n"]).withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), "parts")).drop("first", "parts")
    blocks = placed.groupBy("family", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    a, b = blocks.alias("a"), blocks.alias("b")
    meet = a.join(b, (F.col("a.family") == F.col("b.family")) & (F.col("a.block") <= F.col("b.block")) & (4 * F.col("a.most") >= 3 * F.col("b.least")))
    task = F.concat_ws("-", "a.family", "a.block", "b.block").alias("task")
    sides = meet.select(F.col("a.family").alias("family"), task, F.explode(F.array_distinct(F.array("a.block", "b.block"))).alias("block"))
    return placed.join(sides, ["family", "block"]).select("id", "task")


def _link_families(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """(a, b) edges that connect the linked sets of every family; docs has id and text."""
    if blocks.count() <= MAX_BROADCAST_ROWS:
        blocks = F.broadcast(blocks)
    kind = docs.schema["id"].dataType.simpleString()
    # Texts travel instead of their shingles, which take more room.
    members = docs.join(blocks, "id").repartition("task").sortWithinPartitions("task", "id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in chunks(batches, "text"):
            yield from zip(batch.column("task").to_pylist(), batch.column("id").to_pylist(), shingle_sets(*column_bytes(batch.column("text"))), strict=True)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list = []
        b: list = []
        for _, group in groupby(rows(batches), key=itemgetter(0)):
            _, ids, sets = zip(*group, strict=True)
            roots = link_sets(list(sets))
            linked = [(ids[i], ids[r]) for i, r in enumerate(roots) if i != r]
            a += [x for x, _ in linked]
            b += [x for _, x in linked]
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return members.mapInArrow(link, f"a {kind}, b {kind}")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts linked by a shingle similarity of at least 3/4: (id, n_shingles, component_id).

    ``component_id`` is the smallest id reachable by links, so a group keeps one
    row where it equals the row's own id.  Null, empty and blank texts have no
    shingles and link with nothing.  One row per input row; ids should be
    unique, and rows repeated with their id stay together.  Other columns are
    ignored.
    """
    sets = stored(describe_sets(docs, id_col, text_col), "sets")
    copies = stored(sets.filter("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first")), "copies")
    firsts = sets.select("id", "n", "keys").join(copies.select(F.col("first").alias("id")), "id", "left_semi")
    keys = firsts.select("id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("held")).filter("held > 1").drop("held")
    families = smallest_reachable(keys.join(hubs, "key").filter("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    members = families.join(sets.select("id", "n").distinct(), "id").select("id", "n", F.col("component_id").alias("family"))
    blocks = stored(_family_blocks(members), "families")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    groups = smallest_reachable(_link_families(texts, blocks))
    grouped = sets.select("id", "n", "set_a", "set_b").join(copies, ["set_a", "set_b"], "left").withColumn("first", F.coalesce("first", "id"))
    found = grouped.join(groups.withColumnRenamed("id", "first"), "first", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "first").alias("component_id"))
