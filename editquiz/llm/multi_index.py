"""Near-duplicate vectors found through an inverted multi-index.

The two halves of every unit vector have codebooks of their own, and a pair of
codewords is a cell of their product grid.  A vector visits the grid's cells
from the nearest on, as many as reach the target recall, and its cosine with
the vectors there is checked in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editquiz.llm.components import local_labels, smallest_reachable
from editquiz.llm.tables import stored

THRESHOLD = 0.93
#: Share of pairs at exactly the threshold whose cells must be visited by one of the two, by simulation.
TARGET_RECALL = 0.995
#: Vectors that the codebooks are fitted on, and vectors wanted in a cell, which sets the codebooks' size.
SAMPLE = 20_000
PER_CELL = 16
MAX_CODEWORDS = 256
#: Vectors of a cell that one task compares with its visitors.
BLOCK = 4096


@dataclass
class MultiIndex:
    """Codebooks for the halves of unit vectors and the number of cells that each vector visits."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int

    def nearest_cells(self, vectors: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The cells nearest to each vector, in order: the multi-sequence traversal of both sorted codeword lists.

        A pair of the i-th and j-th nearest codewords has (i + 1) (j + 1) - 1
        nearer ones, so only pairs with a product up to the number of visits count.
        """
        wanted = min(visits or self.visits, len(self.halves[0]) * len(self.halves[1]))
        middle = vectors.shape[1] // 2
        orders, sums = [], []
        for part, words in zip((vectors[:, :middle], vectors[:, middle:]), self.halves, strict=True):
            distance = (words**2).sum(axis=1) - 2 * part @ words.T
            orders.append(np.argsort(distance, axis=1, kind="stable"))
            sums.append(np.take_along_axis(distance, orders[-1], axis=1))
        i, j = np.nonzero(np.outer(np.arange(1, len(self.halves[0]) + 1), np.arange(1, len(self.halves[1]) + 1)) <= wanted)
        nearest = np.argsort(sums[0][:, i] + sums[1][:, j], axis=1, kind="stable")[:, :wanted]
        rows = np.arange(len(vectors))[:, None]
        return orders[0][rows, i[nearest]] * len(self.halves[1]) + orders[1][rows, j[nearest]]


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """K-means centres."""
    centres = points[rng.choice(len(points), size, replace=False)].copy()
    for _ in range(10):
        own = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        counts = np.bincount(own, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def codewords(rows: int) -> int:
    """Codewords of each half for a table of ``rows`` rows."""
    return min(MAX_CODEWORDS, max(1, round((rows / PER_CELL) ** 0.5)))


def fit_index(sample: np.ndarray, rows: int, seed: int = 7) -> MultiIndex:
    """Fit the codebooks on sampled unit vectors of a table of ``rows`` rows and choose the number of visits.

    For the visits, every sampled vector gets a made-up partner at exactly the
    threshold in a random direction; closer pairs are easier to find.
    """
    rng = np.random.default_rng(seed)
    size = min(len(sample), codewords(rows))
    middle = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :middle], size, rng), _codebook(sample[:, middle:], size, rng)), size * size)
    probes = sample[rng.choice(len(sample), min(len(sample), 2000), replace=False)]
    away = rng.normal(size=probes.shape)
    away -= (away * probes).sum(axis=1, keepdims=True) * probes
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    partners = THRESHOLD * probes + (1 - THRESHOLD**2) ** 0.5 * away
    ranks = []
    for at in range(0, len(probes), 200):
        a, b = index.nearest_cells(probes[at : at + 200]), index.nearest_cells(partners[at : at + 200])
        there, back = (a == b[:, :1]).argmax(axis=1), (b == a[:, :1]).argmax(axis=1)
        ranks.append(np.minimum(there, back))
    index.visits = int(np.quantile(np.concatenate(ranks), TARGET_RECALL, method="higher")) + 1
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows, in their own precision."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1, in doubles; scaled first so that no square overflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Cell:
    """The vectors that live in one cell, or in a block of it, while visitors pass by."""

    def __init__(self, key: str):
        self.key = key
        self.residents: list[pa.RecordBatch] = []
        self.visitors: list[pa.RecordBatch] = []

    def _read(self, batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        table = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        visits = table.column("visits").flatten().to_numpy().reshape(table.num_rows, -1)
        return table.column("id").to_numpy(), table.column("copies").to_numpy(), visits, _unit(_matrix(table.column("vector")))

    def compare(self, last: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, links, roots) of the vectors with links: residents among each other at the end, else with visitors."""
        if not self.residents:
            return
        own = self._read(self.residents)
        visitors = self._read(self.visitors) if self.visitors else None
        self.visitors = []
        for theirs, same in [(visitors, False)] * (visitors is not None) + [(own, True)] * last:
            for at in range(0, len(theirs[0]), 512):
                ids, copies, visits, vectors = (x[at : at + 512] for x in theirs)
                a, b = np.nonzero(vectors @ own[3].T >= THRESHOLD)
                first = ids[a] < own[0][b]
                # Two vectors that visit each other's cells meet twice; the smaller id's visit counts.
                once = first if same else first | ~(own[2][b] == visits[a, :1]).any(axis=1)
                a, b = a[once], b[once]
                if len(a):
                    every = np.concatenate([ids, own[0]])
                    nodes, place = np.unique(every, return_inverse=True)
                    a_at, b_at = place[a], place[len(ids) + b]
                    links = np.bincount(a_at, own[1][b], len(nodes)) + np.bincount(b_at, copies[a], len(nodes))
                    hit = links > 0
                    yield nodes[hit], links[hit].astype(np.int64), nodes[local_labels(len(nodes), a_at, b_at)][hit]


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links of each vector: (id, n_links, component_id), one row per input row.

    Vectors link when their labels and numbers of components are equal and
    their cosine reaches ``THRESHOLD``.  Null, empty or zero vectors, vectors
    with null or non-finite components and rows without a label link with
    nothing.  Exact copies are compared once and counted as often as they
    occur.  Ids must be unique integers; other columns are ignored.
    """
    rows = table.select(table[id_col].cast("long").alias("id"), table[vector_col].alias("vector"), table[label_col].cast("string").alias("label"))
    widths = dict(rows.groupBy(F.size("vector")).count().filter(F.col("size(vector)") > 0).collect())
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("label").isNotNull() & finite
    keyed = rows.select("*", F.when(usable, F.xxhash64("label", "vector")).alias("copy_a"), F.when(usable, F.hash("vector", "label")).alias("copy_b"))
    copies = stored(keyed.filter("copy_a is not null").groupBy("copy_a", "copy_b").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-copies")
    firsts = keyed.join(copies, (F.col("id") == F.col("first")) & (keyed["copy_a"] == copies["copy_a"]), "inner").select("id", "label", "copies", "vector")
    firsts = stored(firsts, "vectors")
    indexes = {}
    for width, n in widths.items():
        if codewords(n) > 1:
            sampled = firsts.filter(F.size("vector") == width).orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE).toArrow().column("vector").combine_chunks()
            if len(sampled):
                indexes[width] = fit_index(_unit(_matrix(sampled)), n)
    found = stored(_visit(firsts, indexes), "vector-links")
    groups = smallest_reachable(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    out = keyed.select("id", "copy_a", "copy_b").join(copies, ["copy_a", "copy_b"], "left").withColumn("first", F.coalesce("first", "id"))
    out = out.join(links.withColumnRenamed("id", "first"), "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return out.select(F.col("id").alias(id_col), n_links.cast("long").alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))


def _visit(vectors: DataFrame, indexes: dict[int, MultiIndex]) -> DataFrame:
    """(id, links, root) per vector and cell; vectors has id, label, copies and vector.

    ``indexes`` go by the number of components; vectors of a number without one share a single cell.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(indexes)
    # Only vectors of one length can be compared, so the length is a part of the label from here on.
    vectors = vectors.withColumn("label", F.concat_ws("-", F.size("vector"), "label"))
    inner = vectors.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                mixed = batch.slice(at, 1000)
                widths = pc.list_value_length(mixed.column("vector"))
                for width in widths.unique().to_pylist():
                    part = mixed.filter(pc.equal(widths, width))
                    index = shared.value.get(width)
                    cells = index.nearest_cells(_unit(_matrix(part.column("vector")))).astype(np.int32) if index else np.zeros((part.num_rows, 1), np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]), pa.array(cells.ravel()))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "visits"])

    placed = stored(vectors.mapInArrow(place, f"id long, label string, copies long, vector {inner}, visits array<int>"), "visits")
    # Crowded cells are cut into blocks, which all of their visitors pass.
    crowded = placed.groupBy("label", F.col("visits")[0].alias("cell")).count().filter(F.col("count") > BLOCK)
    crowded = crowded.select("label", "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    visits = placed.select("*", F.posexplode("visits").alias("turn", "cell")).join(crowded, ["label", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    stops = visits.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    visitor = (F.col("turn") > 0) | (F.col("block") != F.pmod(F.xxhash64("id"), F.col("blocks")))
    stops = stops.select(F.concat_ws("-", "cell", "block", "label").alias("stop"), visitor.alias("visitor"), "id", "copies", "vector", "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = _Cell("")

        def told(last: bool) -> Iterator[pa.RecordBatch]:
            for columns in cell.compare(last):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "root"])

        for batch in batches:
            stop = np.array(batch.column("stop").to_pylist())
            visitors = batch.column("visitor").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((stop[1:] != stop[:-1]) | (visitors[1:] != visitors[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(stop)], strict=True):
                if b > a:
                    if stop[a] != cell.key:
                        yield from told(last=True)
                        cell = _Cell(stop[a])
                    (cell.visitors if visitors[a] else cell.residents).append(batch.slice(a, b - a))
                    if sum(v.num_rows for v in cell.visitors) > 2 * BLOCK:
                        yield from told(last=False)
        yield from told(last=True)

    return stops.repartition("stop").sortWithinPartitions("stop", "visitor").mapInArrow(compare, "id long, links long, root long")
