"""SentencePiece encoding and decoding by a streaming Viterbi search.

The best segmentation is searched from left to right.  Only positions within
the longest piece's reach can still be continued, so as soon as the best paths
to all of these pass through one boundary, the ids before it are final and are
given out; the search never holds a whole long text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from editquiz.llm.text import chunks

SPACE = "▁"
#: Segments that a worker remembers with their ids, and the longest such.  Frequent ones come early.
CACHED = 600_000
CACHED_LENGTH = 24
_UNSEEN, _UNKNOWN = -math.inf, object()
#: Spaces with the letters and digits, or with the marks, that follow; raised digits stand with marks in pieces.
_SEGMENT = re.compile(r" *(?:[^\W_¹²³]+|(?:[^\w ]|[_¹²³])+)| +")


class PieceVocabulary:
    """The pieces of a SentencePiece model file that has byte pieces, with their log-probabilities.

    Unigram models store these.  Byte-pair models store merge ranks instead,
    from which they are estimated by Zipf's law.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.digest = hashlib.sha256(model.serialized_model_proto()).hexdigest()
        self.surface = [b""] * size
        self.bytes = [-1] * 256
        self.scores: dict[str, tuple[float, int]] = {}
        ranked = all(model.get_score(i) == int(model.get_score(i)) for i in range(size))
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(SPACE, " ")
                score = -math.log(2 - model.get_score(i)) - math.log(math.log(size)) if ranked else model.get_score(i)
                self.scores[text] = (score, i)
                self.surface[i] = text.encode()
        if min(self.bytes) < 0:
            raise ValueError("the model needs a piece for every byte")
        self.longest = max(map(len, self.scores))
        self.single = {p for p in self.scores if len(p) == 1}
        #: Pieces, and None for what only starts a longer piece.
        self.known: dict[str, tuple[float, int] | None] = {p[:k]: None for p in self.scores for k in range(1, len(p))} | self.scores
        self.byte_score = min(s for s, _ in self.scores.values()) - 10
        #: Where no piece spans two segments, every best path passes the boundary between them.
        self.by_words = all(_SEGMENT.fullmatch(p) for p in self.scores)


def best_pieces(text: str, vocabulary: PieceVocabulary) -> Iterator[int]:
    """The ids of the likeliest segmentation of ``text``, each given as soon as it is certain."""
    known, single, reach, n = vocabulary.known.get, vocabulary.single, vocabulary.longest, len(text)
    # From the last certain boundary on: each boundary's best score, the boundary before it and the id between (-1: bytes).
    done, window = 0, min(n, 4 * reach) + reach + 1
    scores, before, ids = [0.0] + [_UNSEEN] * window, [0] * (window + 1), [-1] * (window + 1)
    for start in range(n):
        score = scores[start - done]
        for end in range(start + 1, min(start + reach, n) + 1):
            found = known(text[start:end], _UNKNOWN)
            if found is _UNKNOWN:  # no piece starts like this
                break
            if found is not None and score + found[0] > scores[end - done]:
                scores[end - done], before[end - done], ids[end - done] = score + found[0], start, found[1]
        if text[start] not in single:
            total = score + vocabulary.byte_score * len(text[start].encode())
            if total > scores[start + 1 - done]:
                scores[start + 1 - done], before[start + 1 - done], ids[start + 1 - done] = total, start, -1
        if start + 1 == n or start + reach + 1 - done >= window:
            # Go back from the boundaries that later pieces can start at until one is left.
            open_ends = {n} if start + 1 == n else {b for b in range(start + 1, min(start + reach, n) + 1) if scores[b - done] != _UNSEEN}
            while len(open_ends) > 1:
                last = max(open_ends)
                open_ends.remove(last)
                open_ends.add(before[last - done])
            (boundary,) = open_ends
            path, at = [], boundary
            while at > done:
                piece, at_before = ids[at - done], before[at - done]
                path.append([piece] if piece >= 0 else [vocabulary.bytes[b] for b in text[at_before:at].encode()])
                at = at_before
            for part in reversed(path):
                yield from part
            gone = boundary - done
            for column, empty in ((scores, _UNSEEN), (before, 0), (ids, -1)):
                del column[:gone]
                column.extend([empty] * (gone or window))
            window, done = max(window, len(scores) - 1), boundary


class _Segments(dict):
    """Ids of the segments seen so far, as bytes; missing ones are searched."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, segment: str) -> bytes:
        ids = np.fromiter(best_pieces(segment, self.vocabulary), np.int32).tobytes()
        if len(segment) <= CACHED_LENGTH and len(self) < CACHED:
            self[segment] = ids
        return ids


#: The segments of the model that this worker used last; they serve all of its tasks.
_remembered: dict[str, _Segments] = {}


def _segments(vocabulary: PieceVocabulary) -> _Segments:
    if vocabulary.digest not in _remembered:
        _remembered.clear()
        _remembered[vocabulary.digest] = _Segments(vocabulary)
    return _remembered[vocabulary.digest]


def encode(text: str, segments: _Segments) -> bytes:
    """The ids of a text as 32-bit integers.  A space is set before the text, as the model expects."""
    vocabulary = segments.vocabulary
    parts = _SEGMENT.findall(" " + text) if vocabulary.by_words else [" " + text]
    return b"".join(map(segments.__getitem__, parts))


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each row's text: (id, ids).

    A null text gives null ids, an empty one the ids of the leading space
    alone.  One row per input row, repeated rows included; other columns are
    ignored.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _segments(shared.value)
        for batch in chunks(batches, "text"):
            coded = [None if t is None else encode(t, segments) for t in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(c or b"") // 4 for c in coded])]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(c for c in coded if c), np.int32))
            mask = pa.array([c is None for c in coded])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), ids, mask=mask)], [id_col, "ids"])

    return source.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode each row's ids: (id, ids, text), the inverse of ``encode_texts``.

    Null ids give a null text; control pieces and nulls among the ids give no
    characters, and bytes that are not valid UTF-8 give replacement characters.
    """
    source = encoded.select(encoded[id_col].alias("id"), encoded[ids_col].cast("array<int>").alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.surface)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array(spell(part.column("ids"), surface), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("ids"), texts], [id_col, "ids", "text"])

    return source.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, text string")


def spell(ids: pa.ListArray, surface: pa.LargeBinaryArray) -> list[str | None]:
    """The text of each list of ids.  All pieces are looked up at once and lie in one buffer, of which each text is a part."""
    spelled = surface.take(ids.flatten())
    _, offsets, data = spelled.buffers()
    places = np.frombuffer(offsets, np.int64)[spelled.offset : spelled.offset + len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    bounds = places[np.concatenate([[0], ends]).astype(np.int64)].tolist()
    whole = memoryview(data or b"")
    texts = (str(whole[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip(bounds, bounds[1:]))
    return [text if valid else None for text, valid in zip(texts, ids.is_valid().to_pylist())]
