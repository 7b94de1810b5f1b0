"""The mix of sources against its definition, on rows made up for the test."""

import random
from collections import Counter, defaultdict

import pytest

from editquiz.llm import mixing

SCHEMA = "doc_id long, text string, source string, key string, size string, copies int"


def documents(spark, rows):
    """Extra columns have the names that the operator uses itself."""
    return spark.createDataFrame([(i, t, s, "k", None, 5) for i, t, s in rows], SCHEMA).repartition(3)


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, fix the sources above their limit, and share again until none is."""
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(1, None, "b"), (2, "", None), (3, " \n\t\x0b", "a"), (4, "one", None)]
    for i in range(5, 3000):
        source = rng.choices(["a", "b", "B", "é", "", None, "tiny"], [30, 10, 5, 5, 3, 10, 0.5])[0]
        out.append((i, " w " * rng.choice([1, 5, 40, 300]) + "end", source))
    return [*out, out[-1], out[-1]]


def test_plan(spark, rows):
    plan = mixing.plan_mix(documents(spark, rows)).collect()
    size = {i: len((t or "").replace("\x0b", " ").encode().split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    totals, taken = Counter(), Counter()
    for i, _, s in rows:
        totals[s] += size[i]
    targets = expected_targets(totals)
    assert len(plan) == len(rows)
    for r in plan:
        s = source[r.doc_id]
        rate = targets[s] / totals[s]
        assert (r["size"], r.source_size) == (size[r.doc_id], totals[s])
        assert r.target == pytest.approx(targets[s])
        assert r.copies in (int(rate + 1e-9), int(rate - 1e-9) + 1) and r.copies <= 3
        taken[s] += r.copies * r["size"]
    assert any(targets[s] == 3 * totals[s] for s in totals)
    for s in totals:
        assert taken[s] == pytest.approx(targets[s], rel=0.05), s


def test_mixed_rows_follow_the_plan(spark, rows):
    docs = documents(spark, rows)
    copies = defaultdict(int)
    for r in mixing.plan_mix(docs).collect():
        copies[r.doc_id] += r.copies
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {i: n for i, n in copies.items() if n}


def test_empty_tables(spark):
    assert mixing.plan_mix(documents(spark, [])).collect() == []
    only = mixing.plan_mix(documents(spark, [(1, None, None)])).collect()
    assert [(r["size"], r.target, r.copies) for r in only] == [(0, 0.0, 0)]
