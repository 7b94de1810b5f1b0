"""Line-first quality rules.

Every line is judged on its own by punctuation, navigation and boilerplate
rules.  Failing lines are removed, and a text that loses too many of its words
with them is rejected, as is one that is very short or repeats itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from editquiz.llm.text import SHINGLE, chunks, column_bytes, window_hashes, word_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A text is rejected when removed lines held more than this share of its words.
MAX_LOST_PERCENT = 50
#: Share of a line's visible characters that may be punctuation or symbols.
MAX_PUNCTUATION = 0.15
#: Lines shorter than this many words are judged by their ending instead.
SHORT_LINE = 4
#: A boilerplate phrase spoils a line of up to this many words, and in a longer one as many words of its sentence at most.
BOILERPLATE_WORDS = 20

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
NAVIGATION_MARKS = frozenset(m.encode() for m in ("|", ">", ">>", "»", "›", "·", "•", "/", "::", "→", "←"))
NAVIGATION_WORDS = re.compile(r"(?i)^\W*(home|menu|search|log ?in|log ?out|sign (in|up)|next|previous|back to top|skip to (main )?content|read more|share|contact( us)?|about( us)?|sitemap|subscribe)\W*$")
BOILERPLATE = re.compile(r"(?i)all rights reserved|\bcookies?\b.{0,80}\b(accept|consent|policy|settings|experience)|\b(accept|use)\b.{0,20}\bcookies\b|terms of (use|service)|privacy policy|javascript (is|must be|needs to be) |lorem ipsum")
#: One of these is in every boilerplate line.
BOILERPLATE_CUES = (b"rights reserved", b"cookie", b"terms of ", b"privacy policy", b"javascript", b"lorem ipsum")
SENTENCE_END = re.compile(r"[.!?…]+[\"'”’»)]*\s+|[。！？۔।]\s*")
ENDINGS = (".", "!", "?", "…", ":", ";", '"', "'", "”", "’", "»", ")", "。", "！", "？", "۔", "।")

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines_removed long, n_words_removed long"
)
#: Where the verdict stands in a row of these columns.
KEPT = 6


def _is_boilerplate(line: str) -> bool:
    """Whether a line is short and has a boilerplate phrase, or such phrases' sentences make up half of it."""
    found = list(BOILERPLATE.finditer(line))
    n = len(line.split())
    if not found or n <= BOILERPLATE_WORDS:
        return bool(found)
    edges = [0, *(m.end() for m in SENTENCE_END.finditer(line)), len(line)]
    hit = {i for m in found for i in range(bisect_right(edges, m.start()) - 1, bisect_left(edges, m.end()))}
    return 2 * sum(min(BOILERPLATE_WORDS, len(line[edges[i] : edges[i + 1]].split())) for i in hit) >= n


def failing_rule(line: bytes) -> str | None:
    """The first rule that a line with at least one word fails: navigation, boilerplate, punctuation or none."""
    words = line.split()
    if 3 * sum(map(NAVIGATION_MARKS.__contains__, words)) >= len(words):
        return "navigation"
    lower = line.lower()
    if any(cue in lower for cue in BOILERPLATE_CUES) and _is_boilerplate(line.decode()):
        return "boilerplate"
    if len(words) < SHORT_LINE:
        text = line.decode()
        if NAVIGATION_WORDS.match(text):
            return "navigation"
        return None if text.rstrip().endswith(ENDINGS) or any(c.isdigit() for c in text) else "punctuation"
    if len(line) - len(line.translate(None, PUNCTUATION)) > MAX_PUNCTUATION * sum(map(len, words)):
        return "punctuation"
    return None


def _repeated_words(words: np.ndarray) -> int:
    """Words covered by five-word windows that occur at least twice."""
    if len(words) <= SHINGLE:
        return 0
    windows = window_hashes(words)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    hits = np.flatnonzero(counts[inverse] > 1)
    np.add.at(edges, hits, 1)
    np.add.at(edges, hits + SHINGLE, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _judge(text: str, raw: bytes, words: np.ndarray) -> tuple[tuple, str]:
    n = len(words)
    seen: set[bytes] = set()
    dup_lines = removed = lost = 0
    kept_lines = []
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            dup_lines += line in seen
            seen.add(line)
            if failing_rule(line):
                removed += 1
                lost += len(line.split())
                continue
        kept_lines.append(line)
    repeated = _repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n
    kept = not base_failed and 100 * lost <= MAX_LOST_PERCENT * n
    white = len(raw) - len(raw.translate(None, WHITE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return (n, len(text) - white, symbols, dup_lines, repeated, base_failed, kept, removed, lost), b"\n".join(kept_lines).decode() if removed else text


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Judge each text by its lines: (id, word and repeat counts, lines and words removed, kept).

    ``with_text`` adds ``clean_text``, the text without its failing lines.  A
    null text counts as empty and is rejected.  One row per input row, repeated
    rows included; an empty table gives an empty result, and other columns are
    ignored whatever their names.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {SCHEMA}" + ", clean_text string" * with_text

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = column_bytes(batch.column("text"))
            hashes, at = word_hashes(data, offsets, lower=False)
            rows, texts = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                row, clean = _judge(text or "", data[offsets[i] : offsets[i + 1]].tobytes(), hashes[at[i] : at[i + 1]])
                rows.append(row)
                texts.append(clean)
            columns = [batch.column("id"), *(pa.array(c) for c in zip(*rows, strict=True))]
            names = [id_col, *(part.split()[0] for part in SCHEMA.split(", "))]
            if with_text:
                columns.append(pa.array(texts, pa.string()))
                names.append("clean_text")
            yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(judge, schema)


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns and without their failing lines."""
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            data, offsets = column_bytes(batch.column(text_col))
            hashes, at = word_hashes(data, offsets, lower=False)
            judged = [
                _judge(text or "", data[offsets[i] : offsets[i + 1]].tobytes(), hashes[at[i] : at[i + 1]])
                for i, text in enumerate(batch.column(text_col).to_pylist())
            ]
            cleaned = pa.array([text for _, text in judged], pa.string()).cast(batch.schema.field(text_col).type)
            kept = pa.array([row[KEPT] for row, _ in judged], pa.bool_())
            columns = [cleaned if i == place else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(kept)

    return docs.mapInArrow(clean, docs.schema)
