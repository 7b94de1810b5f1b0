"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

import pytest

from editquiz.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(words, ratio=10):
    forms = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        forms[w] = (best if near and words[best] >= ratio * n else None, n, len(near))

    def root(w):
        return root(forms[w][0]) if forms[w][0] else w

    return {w: (f, root(w), n, k, words.get(f)) for w, (f, n, k) in forms.items()}


@pytest.fixture(scope="module")
def words():
    rng = random.Random(11)
    found = Counter({"aaaaaaa": 400, "aaaaaaaa": 30, "aaaaaaaaa": 3, "aaabaaa": 2, "𝒳bcdefgh": 20, "bcdefgh": 2, "x" * 300: 2, "x" * 299: 20})
    for _ in range(60):
        base = "".join(rng.choices("abcé", k=rng.randint(7, 12)))
        found[base] += rng.choice([2, 20, 300])
        for _ in range(8):
            at = rng.randrange(len(base))
            edited = base[:at] + rng.choice(["", "a", "zz"]) + base[at + rng.randint(0, 1) :]
            found[edited] += rng.choice([1, 2, 3])
    return found


@pytest.mark.parametrize("block", [1024, 3])
def test_variants(spark, words, block, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1), ("", 1)] * 2
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(3)).collect()
    want = expected({w: n for w, n in words.items() if len(w) >= 7 and n >= 2})
    assert len(found) == len(want)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀBCDEFGhi, short ABCDEFG1abcdefg_÷÷÷÷÷÷÷", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert sorted(map(tuple, spelling.letter_runs(docs).collect())) == [(1, "abcdefg"), (1, "abcdefg"), (1, "Àbcdefghi"), (1, "÷÷÷÷÷÷÷")]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
