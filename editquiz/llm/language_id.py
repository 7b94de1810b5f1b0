"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editquiz.llm.text import chunks

#: Hash buckets for n-grams; the model holds this many log-probabilities per language.
BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
UNKNOWN = "und"
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)
_BLOCK = 1 << 13
_SPACE = 32
#: Which of the first code points are letters; later ones are looked up one by one.
_LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])


@dataclass
class LanguageModel:
    """Languages, their log-probabilities, and log-priors.

    Each language has a row of ``BUCKETS`` values and a 0 for n-grams that don't count.
    """

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code points, offsets, letters per text); all but letters become spaces, and each text has one at either end."""
    lowered = [f" {(t or '').lower()} " for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTERS[np.minimum(codes, 0xFFFF)]
    for i in np.flatnonzero(codes > 0xFFFF):
        letters[i] = chr(codes[i]).isalpha()
    return np.where(letters, codes, np.uint32(_SPACE)), offsets, np.add.reduceat(letters, offsets[:-1], dtype=np.int64)


def _ngrams(codes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Hash buckets of the n-grams that start at each character, for each order.

    Where an n-gram would run on into the next text, the bucket is ``BUCKETS``.
    """
    total = codes * _FACTORS[0]
    for k in range(1, max(ORDERS)):
        total = total.copy()
        total[:-k] += codes[k:] * _FACTORS[k]
        if k + 1 in ORDERS:
            spread = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * k)
            buckets = (spread >> np.uint32(16)).astype(np.int32)
            for back in range(1, k + 1):
                buckets[offsets[1:] - back] = BUCKETS
            yield buckets


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every labelled text by language and turn them into log-probabilities.

    Rows with a null text or language are left out.  Without any labelled row
    the model knows no language and predicts ``und``.
    """
    labelled = docs.select(docs[text_col].cast("string").alias("text"), docs[lang_col].cast("string").alias("lang")).dropna()
    tasks = docs.sparkSession.sparkContext.defaultParallelism * 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in chunks(batches, "text"):
            langs = batch.column("lang").to_pylist()
            texts = batch.column("text").to_pylist()
            for lang in set(langs):
                own = [t for t, x in zip(texts, langs, strict=True) if x == lang]
                codes, offsets, _ = _characters(own)
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                rows[lang] = rows.get(lang, 0) + len(own)
                for grams in _ngrams(codes, offsets):
                    total += np.bincount(grams, minlength=BUCKETS + 1)[:BUCKETS]
        for lang, total in sums.items():
            parts = [total[i : i + _BLOCK].tobytes() for i in range(0, BUCKETS, _BLOCK)]
            n = len(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array(range(n), pa.int32()), pa.array([rows[lang]] * n), pa.array(parts)], ["lang", "block", "rows", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list] = {}
        for batch in batches:
            for lang, block, rows, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = sums.setdefault((lang, block), [0, np.zeros(_BLOCK, np.int64)])
                held[0] += rows
                held[1] += np.frombuffer(counts, np.int64)
        for (lang, block), (rows, counts) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([block], pa.int32()), pa.array([rows]), pa.array([counts.tobytes()])], ["lang", "block", "rows", "counts"])

    schema = "lang string, block int, rows long, counts binary"
    # The vectors of a task have a fixed size, so their number follows the cores, not the data.
    partial = labelled.coalesce(tasks).mapInArrow(count, schema)
    summed = partial.repartition("lang", "block").mapInArrow(add, schema).collect()
    languages = sorted({r.lang for r in summed})
    counts = np.zeros((len(languages), BUCKETS))
    rows = np.zeros(len(languages))
    for r in summed:
        i = languages.index(r.lang)
        counts[i, r.block * _BLOCK : (r.block + 1) * _BLOCK] = np.frombuffer(r.counts, np.int64)
        rows[i] = r.rows
    smoothed = counts + 0.5
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, np.pad(log_probs, ((0, 0), (0, 1))), np.log(rows / max(1, rows.sum())))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each row's text: (id, lang_pred, score).

    The score is the language's posterior probability.  ``und`` with score 0 is
    given for null texts and texts without a letter.  One row per input row,
    repeated rows included; other columns are ignored, and an empty table gives
    an empty result.  A text's result doesn't depend on other rows.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in chunks(batches, "text"):
            codes, offsets, letters = _characters(batch.column("text").to_pylist())
            scores = np.repeat(known.log_priors[:, None], batch.num_rows, axis=1) if known.languages else np.zeros((1, batch.num_rows))
            for grams in _ngrams(codes, offsets):
                for i in range(len(known.languages)):
                    scores[i] += np.add.reduceat(known.log_probs[i][grams], offsets[:-1], dtype=np.float64)
            best = scores.argmax(axis=0)
            certainty = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            told = (letters > 0) & bool(known.languages)
            names = [known.languages[b] if t else UNKNOWN for b, t in zip(best, told, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(np.where(told, certainty, 0.0))], [id_col, "lang_pred", "score"])

    return source.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def identify_languages(docs: DataFrame, holdout: int = 1, folds: int = 3) -> DataFrame:
    """Fit on all folds but one and predict every row: (doc_id, held_out, lang_pred, score).

    A row's fold is the CRC-32 of its id as text, modulo ``folds``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == holdout
    model = fit_languages(docs.filter(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
