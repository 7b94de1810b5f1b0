"""Removal of every long byte string that occurs more than once in a corpus.

Each ``LENGTH``-byte window has an anchor: the k-gram in it with the smallest
hash.  Equal windows have equal anchors, so only stretches around anchors that
occur repeatedly need a closer look.  These are gathered by anchor into shards;
each shard gets a suffix array (Larsson-Sadakane refinement) and its common
prefixes (Kasai).  The windows of an anchor with more text than a shard holds
are dealt over all tasks by their hashes; each task sorts them into shards and
merges these by binary search.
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

from editquiz.llm.tables import free_name, stored
from editquiz.llm.text import chunks, column_bytes, mix, prefix_hashes, span_hashes

#: Bytes of a string that may occur only once.
LENGTH = 200
#: Bytes of an anchor.
GRAM = 24
#: Text bytes of one suffix array: positions and ranks of 21 bits fit one sortable integer.
SHARD_BYTES = (1 << 21) - 1
#: Neighbouring windows of a large anchor that are first compared by the bytes that all of them cover.
STEP = 12
#: Keys that one task merges, at some 50 bytes each.
KEYS_PER_TASK = 2_000_000
#: Ids up to which a table of them is sent to every executor instead of shuffling the texts to it.
MAX_BROADCAST_ROWS = 1_000_000

_POSITION_BITS = np.uint64(28)


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, count, anchor, stretch): runs of window starts that share an anchor.

    ``first`` counts from the text's start; ``anchor`` is the k-gram's hash and
    ``stretch`` that of all bytes that the run's windows cover.
    """
    n = len(data)
    empty = np.zeros(0, np.int64)
    if n < LENGTH:
        return empty, empty, empty, empty, empty
    prefixes = prefix_hashes(data)
    at = np.arange(n - GRAM + 1)
    grams = span_hashes(prefixes, at, at + GRAM)
    # The smallest hash wins, then the leftmost position.
    low = ((grams >> _POSITION_BITS) << _POSITION_BITS) | at.astype(np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: n - LENGTH + 1], low[width - span :][: n - LENGTH + 1])
    place = (low & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + LENGTH <= offsets[text + 1])
    if not len(inside):
        return empty, empty, empty, empty, empty
    place, text = place[inside], text[inside]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    first, count = inside[new], np.diff(np.append(new, len(inside)))
    stretch = span_hashes(prefixes, first, first + count - 1 + LENGTH)
    return text[new], first - offsets[text[new]], count, grams[place[new]].view(np.int64), stretch.view(np.int64)


def _settle(text: np.ndarray, first: np.ndarray, count: np.ndarray, anchor: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the runs whose stretch has occurred before, and mark all that occur repeatedly.

    One run of each stretch keeps its anchor, to be compared with others.  The
    rest get an anchor that no k-gram has but by chance, so a text that repeats
    one phrase for long doesn't gather its many runs under the phrase's anchor.
    """
    _, heads, which, times = np.unique(stretch, return_index=True, return_inverse=True, return_counts=True)
    settled = times[which] > 1
    later = settled.copy()
    later[heads] = False
    joined = np.zeros(len(text), bool)
    joined[1:] = later[1:] & later[:-1] & (text[1:] == text[:-1]) & (first[1:] == first[:-1] + count[:-1])
    starts = np.flatnonzero(~joined)
    total = np.add.reduceat(count, starts) if len(starts) else count
    own = np.where(later, mix(first.astype(np.uint64) + stretch.view(np.uint64)).view(np.int64), anchor)
    return text[starts], first[starts], total, own[starts], np.where(later, own, stretch)[starts], settled[starts]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes there, compared over ``depth`` bytes at least."""
    n = len(data)
    mask, shift = np.uint64((1 << 21) - 1), np.uint64(21)
    padded = np.concatenate([data, np.zeros(5, np.uint8)]).astype(np.uint64)
    keys = np.arange(n, dtype=np.uint64)
    for k in range(5):
        keys |= padded[k : n + k] << np.uint64(21 + 8 * (4 - k))
    # Past the end every suffix is the smallest.
    ranks = np.zeros(n + 4 * depth, np.int64)
    order = np.zeros(n, np.int64)
    slots = np.arange(n)
    known = 5
    while True:
        keys.sort()
        at = (keys & mask).view(np.int64)
        keys >>= shift
        # A group of equal suffixes is known by its first slot.
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(at)))
        groups = np.repeat(slots[starts], sizes)
        ranks[at] = groups
        unsorted = np.repeat(sizes > 1, sizes)
        if known >= depth or not unsorted.any():
            order[slots] = at
            return order
        order[slots[~unsorted]] = at[~unsorted]
        at, slots, groups = at[unsorted], slots[unsorted], groups[unsorted]
        after = ranks.take(at + known, mode="clip")
        keys = ((groups << 42) | (after << 21) | at).view(np.uint64)
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, firsts: np.ndarray, counts: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix of ``order``, how many bytes it shares with the one before it, up to ``limit``; by position.

    ``order`` has the positions of the runs.  Runs are followed side by side:
    the next position shares at most one byte less, if the suffix that was
    compared moves on to one that still comes earlier.
    """
    slots = np.full(len(data) + 1, len(data))
    slots[order] = np.arange(len(order))
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(limit + 16, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8").ravel()
    shared = np.zeros(len(data), np.int64)
    lanes = np.argsort(-counts, kind="stable")
    firsts, counts = firsts[lanes], counts[lanes]
    length = np.zeros(len(firsts), np.int64)
    for step in range(int(counts[0]) if len(counts) else 0):
        live = int(np.searchsorted(-counts, -step, "left"))
        here = firsts[:live] + step
        there = before[here]
        length = np.maximum(length[:live] - 1, 0)
        if step:
            length[slots[before[here - 1] + 1] >= slots[here]] = 0
        length[there < 0] = 0
        todo = np.flatnonzero((there >= 0) & (length < limit))
        while len(todo):
            differ = words[here[todo] + length[todo]] ^ words[there[todo] + length[todo]]
            lowest = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, (np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)) // 8).astype(np.int64))
            length[todo] += same
            todo = todo[(same == 8) & (length[todo] < limit)]
        shared[here] = length
    return shared


def repeated_starts(data: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every byte of a shard, whether a window of the runs starts there that starts elsewhere in them too."""
    wanted = np.zeros(len(data), bool)
    for first, count in zip(firsts, counts, strict=True):
        wanted[first : first + count] = True
    order = suffix_array(data, LENGTH)
    order = order[wanted[order]]
    equal = np.flatnonzero(common_prefixes(data, order, firsts, counts, LENGTH)[order] >= LENGTH)
    repeated = np.zeros(len(data), bool)
    repeated[order[equal]] = True
    repeated[order[equal - 1]] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


class _Shards:
    """Keys met so far by one hash range, as sorted shards, with one row for each and whether it was matched."""

    def __init__(self) -> None:
        self.shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, rows: np.ndarray, matched: np.ndarray) -> np.ndarray:
        """Sort new rows and look them up in every shard; return all rows that are first known to be repeated now."""
        order = np.argsort(keys, kind="stable")
        keys, rows, matched = keys[order], rows[order], matched[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        matched |= ~new | ~np.append(new[1:], True)
        repeated = []
        for old, old_rows, old_matched in self.shards:
            at = np.minimum(np.searchsorted(old, keys), len(old) - 1)
            found = old[at] == keys
            matched |= found
            new &= ~found
            fresh = np.unique(at[found])
            fresh = fresh[~old_matched[fresh]]
            old_matched[fresh] = True
            repeated.append(old_rows[fresh])
        repeated.append(rows[matched])
        if new.any():
            self.shards.append((keys[new], rows[new], matched[new]))
        # Shards of like size become one, so that there are few to search.
        while len(self.shards) > 1 and len(self.shards[-2][0]) < 2 * len(self.shards[-1][0]):
            keys, rows, matched = map(np.concatenate, zip(self.shards.pop(), self.shards.pop(), strict=True))
            order = np.argsort(keys, kind="stable")
            self.shards.append((keys[order], rows[order], matched[order]))
        return np.concatenate(repeated)


def _match_anchor_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(id, first, last) start ranges of repeated windows, from (anchor, id, first, count, bytes) rows sorted by anchor.

    Whole anchors fill a shard; none has more text than a shard holds.
    """

    def search(shard: list[tuple]) -> Iterator[tuple]:
        _, ids, origins, counts, texts = zip(*shard, strict=True)
        data = np.frombuffer(b"".join(texts), np.uint8)
        firsts = np.concatenate([[0], np.cumsum([len(t) for t in texts])[:-1]]).astype(np.int64)
        repeated = repeated_starts(data, firsts, np.array(counts, np.int64))
        for i, origin, first, count in zip(ids, origins, firsts, counts, strict=True):
            for a, b in zip(*_runs(repeated[first : first + count]), strict=True):
                yield i, int(origin + a), int(origin + b)

    shard: list[tuple] = []
    held = 0
    for _, group in groupby(rows, key=itemgetter(0)):
        own = list(group)
        size = sum(len(row[4]) for row in own)
        if shard and held + size > SHARD_BYTES:
            yield from search(shard)
            shard, held = [], 0
        shard += own
        held += size
    if shard:
        yield from search(shard)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def _cut_run(prefixes: np.ndarray, anchor: int, first: int, count: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first, count) of a run's pieces: up to ``step`` windows each, cut at fixed distances from the anchor.

    Equal windows are in pieces with equal keys, as a key is the hash of the
    bytes that any windows at these distances have in common.
    """
    at = np.arange(first + count - 1, first + LENGTH - GRAM + 1)
    place = at[(span_hashes(prefixes, at, at + GRAM).view(np.int64) == anchor).argmax()]
    piece = np.arange((place - first - count + 1) // step, (place - first) // step + 1)
    # Windows of a piece start between these two, if the run has them.
    low, high = place - piece * step - step + 1, place - piece * step
    keys = mix(span_hashes(prefixes, high, low + LENGTH) + piece.astype(np.uint64))
    starts = np.maximum(low, first)
    return keys.view(np.int64), starts, np.minimum(high + 1, first + count) - starts


_PIECE = ["id", "anchor", "first", "count"]


def _repeated_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces (id, anchor, first, count) whose key occurs more than once.

    Every task has a range of the keys' hashes.  It sorts what arrives into
    shards and merges them by binary search.  Pieces with an equal one in their
    own part of the input are ``settled`` before; one of those travels, so that
    a frequent key has few rows in its task.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _Shards()
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([batch.column(c).to_numpy() for c in _PIECE], axis=1)
                found = shards.add(batch.column("key").to_numpy(), rows, batch.column("settled").to_numpy(zero_copy_only=False).copy())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], _PIECE)

    travelling = pieces.filter("not later").select("key", *_PIECE, "settled")
    ranges = travelling.count() // KEYS_PER_TASK + 1
    merged = travelling.repartition(max(ranges, pieces.sparkSession.sparkContext.defaultParallelism), "key").mapInArrow(
        merge, "id long, anchor long, first long, count long")
    return merged.union(pieces.filter("later").select(_PIECE))


def _match_large_anchors(source: DataFrame, runs: DataFrame) -> DataFrame:
    """(id, first, last) start ranges of repeated windows, from (id, anchor, first, count) runs.

    Only pieces whose common bytes occur repeatedly are cut into single windows,
    and no task needs all runs of an anchor.
    """
    for step in (STEP, 1):

        def cut(batches: Iterator[pa.RecordBatch], step: int = step) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                found = []
                for i, text, own in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                    prefixes = prefix_hashes(np.frombuffer(text, np.uint8))
                    for r in own:
                        keys, firsts, counts = _cut_run(prefixes, r["anchor"], r["first"], r["count"], step)
                        found.append((keys, np.full(len(keys), i, np.int64), np.full(len(keys), r["anchor"], np.int64), firsts, counts))
                if not found:
                    continue
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                _, heads, which, times = np.unique(columns[0], return_index=True, return_inverse=True, return_counts=True)
                later = np.ones(len(which), bool)
                later[heads] = False
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, times[which] > 1, later)], ["key", *_PIECE, "settled", "later"])

        own = stored(runs.groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "count")).alias("runs")), "large-runs")
        schema = "key long, id long, anchor long, first long, count long, settled boolean, later boolean"
        runs = _repeated_pieces(stored(_with_runs(source, own).mapInArrow(cut, schema), "pieces"))
    return runs.select("id", "first", (F.col("first") + F.col("count")).alias("last"))


def _with_runs(source: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that have runs, with them."""
    if runs.count() <= MAX_BROADCAST_ROWS:
        source = source.join(F.broadcast(runs.select("id")), "id", "left_semi")
    return source.join(runs, "id")


def find_repeats(source: DataFrame) -> DataFrame:
    """(id, ranges) of the texts with repeated windows: ranges of their first bytes, sorted.

    ``source`` has ``id`` as a long and ``text`` as binary.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            text, *columns = _settle(*find_anchors(*column_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text)), *map(pa.array, columns)], ["id", "first", "count", "anchor", "stretch", "settled"])

    found = source.mapInArrow(anchors, "id long, first long, count long, anchor long, stretch long, settled boolean")
    # Equal stretches settle each other; one of them stays to be compared with the anchor's other stretches.
    own = Window.partitionBy("anchor")
    sorted_own = own.orderBy("stretch")
    previous, following = F.lag("stretch").over(sorted_own), F.lead("stretch").over(sorted_own)
    marked = found.select(
        "*",
        previous.eqNullSafe(F.col("stretch")).alias("again"),
        following.eqNullSafe(F.col("stretch")).alias("more"),
        (F.min("stretch").over(own) != F.max("stretch").over(own)).alias("differ"),
    )
    marked = stored(marked.filter("settled or again or more or differ"), "anchors")
    settled = marked.filter("settled or again or more").select("id", "first", (F.col("first") + F.col("count")).alias("last"))
    differing = marked.filter("differ and not again").select("id", "anchor", "first", "count")
    large = stored(differing.groupBy("anchor").agg(F.sum(F.col("count") - 1 + LENGTH).alias("bytes")).filter(F.col("bytes") > SHARD_BYTES).select("anchor"), "large-anchors")
    n_large = large.count()
    if n_large:
        large = F.broadcast(large) if n_large <= MAX_BROADCAST_ROWS else large
        settled = settled.union(_match_large_anchors(source, differing.join(large, "anchor", "left_semi")))
        differing = differing.join(large, "anchor", "left_anti")
    wanted = stored(differing.groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "count")).alias("runs")), "stretches")
    texts = _with_runs(source, wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretches() -> Iterator[tuple]:
            for batch in chunks(batches, "text"):
                for i, text, runs in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                    for run in runs:
                        yield run["anchor"], i, run["first"], run["count"], text[run["first"] : run["first"] + run["count"] - 1 + LENGTH]

        yield from _batches(stretches(), ["anchor", "id", "first", "count", "bytes"], [pa.int64()] * 4 + [pa.binary()])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        yield from _batches(_match_anchor_rows(rows), ["id", "first", "last"], [pa.int64()] * 3)

    by_anchor = texts.mapInArrow(cut, "anchor long, id long, first long, count long, bytes binary").repartition("anchor").sortWithinPartitions("anchor", "id", "first")
    ranges = settled.union(by_anchor.mapInArrow(match, "id long, first long, last long"))
    return stored(ranges.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges")), "repeats")


def _window_hashes(text: bytes, ranges: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of the ranges start, in order, and their hashes."""
    starts = np.unique(np.concatenate([np.arange(r["first"], r["last"]) for r in ranges]))
    return starts, span_hashes(prefix_hashes(np.frombuffer(text, np.uint8)), starts, starts + LENGTH).view(np.int64)


def first_copies(source: DataFrame, repeats: DataFrame) -> DataFrame:
    """(id, firsts): the hashes of the repeated windows of which a text has the first copy, by id."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            for i, text, ranges in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                own = np.unique(_window_hashes(text, ranges)[1])
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), i, np.int64))], ["window", "id"])

    found = _with_runs(source, repeats).select("id", "text", "ranges").mapInArrow(windows, "window long, id long")
    return found.groupBy("window").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("window").alias("firsts"))


def _without_later(text: bytes, ranges: list[dict], firsts: list[int]) -> bytes:
    """The text without the bytes of windows that have an earlier copy.

    If that copy is in the same text and overlaps the window, only what lies
    beyond the copy goes, so that one whole window of a repeating pattern stays.
    """
    size = len(text) + 1
    starts, hashes = _window_hashes(text, ranges)
    own, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    here = np.isin(own, np.asarray(firsts, np.int64))[which]
    begins = np.where(here, np.maximum(starts, starts[at][which] + LENGTH), starts)
    later = np.cumsum(np.bincount(begins, minlength=size) - np.bincount(starts + LENGTH, minlength=size))
    return np.frombuffer(text, np.uint8)[later[:-1] == 0].tobytes()


def _without(text: bytes, ranges: list[dict] | None) -> tuple[int, bytes]:
    """The number of maximal removed spans and the remaining bytes."""
    kept, at, spans = [], 0, 0
    for r in ranges or []:
        if r["first"] > at or not spans:
            kept.append(text[at : r["first"]])
            spans += 1
        at = max(at, r["last"] - 1 + LENGTH)
    return spans, b"".join([*kept, text[at:]])


def _split(source: DataFrame, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``source`` with ranges, and those without.  Only texts that lose something travel."""
    ids = removed.select("id")
    if removed.count() <= MAX_BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return source.join(ids, "id", "left_semi").join(removed, "id"), source.join(ids, "id", "left_anti")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated strings: (id, n_bytes, n_removed, n_spans, kept), one row per input row.

    Texts are UTF-8 bytes, and matches never cross texts.  Every byte of a
    ``LENGTH``-byte string that also starts elsewhere is removed, all copies
    alike; ``kept`` has the remaining bytes.  Null texts count as empty.  Ids
    must be unique integers; other columns are ignored.
    """
    source = _source(docs, id_col, text_col)
    hit, whole = _split(source, find_repeats(source))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = batch.column("text").to_pylist()
            spans, kept = zip(*map(_without, texts, batch.column("ranges").to_pylist()), strict=True)
            sizes = [len(t) for t in texts]
            removed = [n - len(k) for n, k in zip(sizes, kept, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (sizes, removed, spans, kept))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    stripped = hit.select("id", "text", "ranges").mapInArrow(strip, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    zero = F.lit(0).cast("long")
    return stripped.union(whole.select("id", F.octet_length("text").cast("long"), zero, zero, "text")).withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with only the first copy of every repeated string.

    The first copy is the one with the smallest id, then position.  A byte goes
    if any string that covers it has an earlier copy, even if another one that
    covers it is a first copy.  Rows of which nothing is left are dropped, as are null and
    blank texts among those that lose something; others stay as they are.
    Characters that a cut splits are dropped, too.  Rows that share an id must
    have the same text.  An empty table stays empty.
    """
    source = _source(docs, id_col, text_col)
    repeats = find_repeats(source)
    key, cuts = free_name(docs, "repeats_id"), free_name(docs, "cuts")
    firsts = first_copies(source, repeats)
    cut = F.struct("ranges", F.coalesce("firsts", F.array().cast("array<long>")).alias("firsts")).alias(cuts)
    removed = stored(repeats.join(firsts, "id", "left").select(F.col("id").alias(key), cut), "cuts")
    ids = removed.select(key)
    if removed.count() <= MAX_BROADCAST_ROWS:
        ids = F.broadcast(ids)
    match = F.col(id_col).cast("long") == F.col(key)
    place = docs.columns.index(text_col)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            pairs = zip(batch.column(text_col).to_pylist(), batch.column(cuts).to_pylist(), strict=True)
            texts = [_without_later((t or "").encode(), c["ranges"], c["firsts"]).decode("utf-8", "ignore") for t, c in pairs]
            columns = [pa.array(texts, pa.string()).cast(c.type) if i == place else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array([bool(t.strip()) for t in texts], pa.bool_()))

    hit = docs.join(ids, match, "left_semi").join(removed, match).select(*docs.columns, cuts)
    return docs.join(ids, match, "left_anti").union(hit.mapInArrow(strip, docs.schema))


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary").alias("text"))
