"""Tokenisation against a plain dynamic program and exact round trips."""

import os

import pyarrow as pa
import pytest

from editquiz.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece model")

TEXTS = ["", " ", "plain words, and more.", "  two  spaces\n\nlines\t", "naïve café 漢字 \U0001f600▁x", "a_b-c" * 300, "x" * 3000, "\x00\x7f odd"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary(MODEL)


def best_score(text, vocabulary):
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[s] + vocabulary.scores[text[s:end]][0] for s in range(max(0, end - vocabulary.longest), end) if text[s:end] in vocabulary.scores]
        if text[end - 1] not in vocabulary.scores:
            options.append(best[end - 1] + vocabulary.byte_score * len(text[end - 1].encode()))
        best.append(max(options))
    return best[-1]


@pytest.mark.parametrize("text", TEXTS)
def test_segmentation_is_the_likeliest(text, vocabulary):
    score = {i: s for s, i in vocabulary.scores.values()} | dict.fromkeys(vocabulary.bytes, vocabulary.byte_score)
    assert sum(score[i] for i in pieces.best_pieces(text, vocabulary)) == pytest.approx(best_score(text, vocabulary))


def test_round_trip(spark, vocabulary):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, TEXTS[2]])]
    decoded = pieces.decode_ids(pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary), vocabulary)
    assert sorted((r.doc_id, r.text) for r in decoded.collect()) == rows


def test_spelling_of_missing_empty_and_sliced_lists():
    surface = pa.array([b"", b" a", b"b", b"\xff"], pa.large_binary())
    ids = pa.array([[1, 2], None, [], [None, 2], [1, 3], [0]], pa.list_(pa.int32()))
    texts = ["ab", None, "", "b", "a\ufffd", ""]
    assert pieces.spell(ids, surface) == texts
    assert pieces.spell(ids.slice(1, 4), surface) == texts[1:5]
    assert pieces.spell(ids.slice(0, 0), surface) == []
