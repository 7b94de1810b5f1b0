"""Best-fit packing of documents into training sequences, with conflicts.

Open sequences are kept by their free room and carry bitmaps of the sources
and duplicate clusters inside.  A piece goes to the fullest open sequence that
has room for it and no conflict with it; a new one is opened when none fits.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
#: Pieces of one source that a sequence may hold.
PER_SOURCE = 2
#: Rows that one task packs; each task fills its own sequences.
ROWS_PER_TASK = 50_000


class _Bins:
    """Open sequences of one task, by free room and then by what they conflict with."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.rooms: list[dict[tuple[int, int], list]] = [defaultdict(list) for _ in range(capacity + 1)]
        self.in_use = 0  # bit r: some open sequence has r free places
        self.opened = 0

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Sequence number and offset for a piece; source and cluster are single bits, 0 for none."""
        left = self.in_use >> length
        while left:
            low = (left & -left).bit_length() - 1
            room = length + low
            for key, bins in self.rooms[room].items():
                if not (key[0] & source or key[1] & cluster):
                    number, planes = bins.pop()
                    if not bins:
                        del self.rooms[room][key]
                        if not self.rooms[room]:
                            self.in_use &= ~(1 << room)
                    return self._put(number, planes, key[1], room, length, source, cluster)
            left &= left - 1
        self.opened += 1
        return self._put(self.opened - 1, (0,) * self.per_source, 0, self.capacity, length, source, cluster)

    def _put(self, number: int, planes: tuple[int, ...], clusters: int, room: int, length: int, source: int, cluster: int) -> tuple[int, int]:
        # planes[k] has the sources that occur more than k times; the last one has those that are full.
        held = list(planes)
        for k, plane in enumerate(held):
            if not plane & source:
                held[k] |= source
                break
        rest = room - length
        if rest:
            self.rooms[rest][held[-1], clusters | cluster].append((number, tuple(held)))
            self.in_use |= 1 << rest
        return number, self.capacity - room


def pack_pieces(lengths: np.ndarray, sources: list, clusters: list, capacity: int, per_source: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, start in the document, length, sequence, offset) of every piece, longest pieces first.

    Rows longer than a sequence fill whole ones with all but their last piece.
    """
    bins = _Bins(capacity, per_source)
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    repeated = [c for c, n in Counter(c for c in clusters if c is not None).items() if n > 1]
    cluster_bits = {c: 1 << i for i, c in enumerate(repeated)}
    for row in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[row]) - capacity + 1, capacity):
            bins.opened += 1
            yield int(row), start, capacity, bins.opened - 1, 0
    rest = lengths % capacity
    for row in np.argsort(-rest, kind="stable"):
        if length := int(rest[row]):
            number, offset = bins.place(length, source_bits.get(sources[row], 0), cluster_bits.get(clusters[row], 0))
            yield int(row), int(lengths[row]) - length, length, number, offset


def pack_sequences(
    docs: DataFrame, length_col: str, id_col: str = "doc_id", source_col: str = "source", cluster_col: str = "cluster", capacity: int = CAPACITY, per_source: int = PER_SOURCE
) -> DataFrame:
    """Pack rows into sequences: (id, sequence, offset, start, length), one row per piece.

    Longer rows than ``capacity`` are cut.  A sequence holds at most
    ``per_source`` last pieces of a source and one of a duplicate cluster; null
    sources and clusters conflict with nothing.  Rows of null, zero or negative
    length take no room and give no piece.  Repeated rows are packed each.
    Rows are dealt evenly over tasks whatever their source or cluster.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[length_col].cast("long").alias("length"), docs[source_col].cast("string").alias("source"), docs[cluster_col].cast("string").alias("cluster"))
    rows = rows.filter(F.col("length") > 0)
    tasks = max(1, -(-docs.count() // ROWS_PER_TASK))
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        pieces = pack_pieces(table["length"].to_numpy(), table["source"].to_pylist(), table["cluster"].to_pylist(), capacity, per_source)
        row, start, length, number, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
        number += TaskContext.get().partitionId() << 40
        ids = table["id"].combine_chunks().take(pa.array(row))
        yield from pa.table([ids, number, offset, start, length], names=[id_col, "sequence", "offset", "start", "length"]).to_batches(max_chunksize=20_000)

    # A row's own values decide its task, so a retried task gets the same rows.
    dealt = rows.repartition(tasks, F.xxhash64("id")).sortWithinPartitions("id", "length", "source", "cluster")
    return dealt.mapInArrow(pack, f"`{id_col}` {kind}, sequence long, offset long, start long, length long")
