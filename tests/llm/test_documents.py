"""Operators on documents against brute-force versions, on small rows with odd ones among them."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from editquiz.llm import language_id, licenses, multi_index, packing, pii, quality, secret_scan, set_join, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, source string, id long, n long"


def documents(spark, texts, langs=None):
    """Rows with clashing extra columns (id, n) that the operators must ignore."""
    rows = [(i, t, (langs or {}).get(i, "en"), f"s{i % 3}", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies with edits, shared passages, periodic and empty ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(60)
    out = [None, "", " \n\t", "one", "one two three", "ab " * 400, "ab " * 400 + "end"]
    for _ in range(12):
        base = prose(120).split()
        out.append(" ".join(base))
        for edits in (0, 2, 5, 9):
            copy = list(base)
            for at in rng.sample(range(120), edits):
                copy[at] = rng.choice(words)
            out.append(" ".join(copy))
        out.append(prose(20) + " " + passage + " " + prose(20))
    return [*out, prose(3000).upper()]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts(spark, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(group)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_texts(documents(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 12


def test_links_within_a_large_family():
    rng = np.random.default_rng(3)
    base = np.arange(300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(200, 300), False), rng.integers(1000, 9000, rng.integers(0, 60)).astype(np.uint64)])) for _ in range(80)]
    a, b = np.nonzero([[4 * len(np.intersect1d(x, y)) >= 3 * len(np.union1d(x, y)) for x in sets] for y in sets])
    from editquiz.llm.components import local_labels

    assert (set_join.link_sets(sets) == local_labels(len(sets), a, b)).all()


def without_repeats(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = {}
    for d, t in enumerate(texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1).sum())
        out[d] = (len(t), int(gone.sum()), spans, bytes(c for c, g in zip(t, gone, strict=False) if not g))
    return out


def test_remove_repeats(spark, texts):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents(spark, texts)).collect()}
    assert found == without_repeats(texts, suffix_dedup.LENGTH)


def test_shards_find_every_repeated_key():
    """Rows arrive in batches, some settled before; each repeated one comes out exactly once."""
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 4000, 3000), np.full(300, 7), [1 << 62]])
    rng.shuffle(keys)
    settled = rng.random(len(keys)) < 0.02
    shards, found = suffix_dedup._Shards(), []
    for at in np.array_split(np.arange(len(keys)), 40):
        found += shards.add(keys[at], at[:, None], settled[at])[:, 0].tolist()
    times = {k: n for k, n in zip(*np.unique(keys, return_counts=True), strict=True)}
    assert sorted(found) == [i for i, k in enumerate(keys) if times[k] > 1 or settled[i]]
    assert len(shards.shards) < 10 and sum(len(s[0]) for s in shards.shards) == len(times)


def test_small_shards_find_the_same(texts, monkeypatch):
    rows = []
    for i, text in enumerate(t.encode() for t in texts if t):
        found = suffix_dedup.find_anchors(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        rows += [(int(anchor), i, int(first), int(count), text[first : first + count - 1 + suffix_dedup.LENGTH]) for _, first, count, anchor, _ in zip(*found, strict=True)]
    starts = lambda: {(i, at) for i, first, last in suffix_dedup._match_anchor_rows(iter(sorted(rows))) for at in range(first, last)}
    whole = starts()
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1500)
    assert starts() == whole and whole


def test_anchors_with_more_text_than_a_shard(spark, texts, monkeypatch):
    line = "This line of some length stands in many documents that have nothing else in common. "
    rng = random.Random(9)
    shared = [" ".join(rng.choices(texts[8].split(), k=30)) + line * rng.choice((1, 1, 1, 3)) + " ".join(rng.choices(texts[8].split(), k=30)) for _ in range(40)]
    every = [*texts, *shared, *(t[50:-40] for t in shared[:5])]
    tasks = []
    match = suffix_dedup._match_large_anchors
    monkeypatch.setattr(suffix_dedup, "_match_large_anchors", lambda source, runs: tasks.append(runs.count()) or match(source, runs))
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1500)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents(spark, every)).collect()}
    assert found == without_repeats(every, suffix_dedup.LENGTH) and tasks[0] > 40


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(b"banana bandana " * 20 + b"cabana", np.uint8)
    order = suffix_dedup.suffix_array(data, len(data))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())


def test_quality_counts(spark):
    text = "One two three four five.\nOne two three four five.\nHome\nA line & more <b> words here.\n" + "six seven eight nine ten eleven twelve thirteen fourteen fifteen. " * 1
    menu = "\n".join(["Home | News | Sport | Weather | Travel | Money"] * 1 + ["Shop | Login | Help | Jobs | Press | Terms"] * 1)
    rows = {r.doc_id: r for r in quality.judge_lines(documents(spark, [text, None, "", menu, text])).collect()}
    assert (rows[0].n_words, rows[0].n_symbols, rows[0].n_dup_lines, rows[0].n_repeat_words) == (28, 3, 1, 10)
    assert rows[0][1:] == rows[4][1:]
    assert rows[0].base_failed and not rows[3].base_failed and not rows[3].kept
    assert [rows[i].n_words for i in (1, 2)] == [0, 0] and not rows[1].kept


def test_boilerplate_in_long_lines(spark):
    prose = "The council met on Tuesday to discuss the new bridge, and several residents spoke about the noise it may bring. "
    story = prose + "One of them asked why the privacy policy of the toll system was never published. " + "Nobody on the panel could say, but an answer was promised before the end of the month."
    unbroken = " ".join(f"word{i}" for i in range(100)) + " privacy policy"
    footer = "Copyright Example Press and its partners. All rights reserved."
    banner = "We use cookies to give you the best experience on all of our pages. " + "By staying here you accept our terms of service and the privacy policy of each of our partners."
    assert [quality.failing_rule(line.encode()) for line in (story, unbroken, footer, banner)] == [None, None, "boilerplate", "boilerplate"]
    assert [r.text for r in quality.clean_documents(documents(spark, [story])).collect()] == [story]


def test_clean_documents_keeps_columns(spark):
    good = "A clean line of several plain words, as people write them.\nAnother line follows it here."
    docs = documents(spark, [good, good + "\nAll rights reserved.", None])
    out = {r.doc_id: r for r in quality.clean_documents(docs).collect()}
    assert out[0].text == out[1].text == good and set(out) == {0, 1} and out[0].id == 7


def test_secrets_and_linked_parts(spark):
    # Made-up credentials.
    key = "Ab1" * 13 + "x"
    texts = [None, "", "é token = 'abc123xyz' and secret: ab", f"AKIA{'A1' * 8} goes with {key}", f"alone {key}", "secret=token = abcdefgh", "deadbeef" * 3]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert found == {
        0: [], 1: [], 2: [("assign", 2, 20)], 3: [("access", 0, 20), ("key", 31, 71)], 4: [], 5: [], 6: [("hex", 0, 24)],
    }
    hidden = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents(spark, texts)).collect()}
    assert hidden[2] == "é [SECRET]' and secret: ab" and hidden[3] == "[SECRET] goes with [SECRET]" and hidden[4] == texts[4] and hidden[0] is None


def test_credential_parts_at_the_edge_of_their_scope(spark):
    # Made-up credentials.
    key, access = "Ab1" * 13 + "x", "login=someone"
    near = "." * 298 + " " + key + " " * 271 + access
    far = "." * 298 + " " + key + " " * 301 + access
    after_long_link = "https://example.org/" + "a/" * 400 + " " + key
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in secret_scan.scan_secrets(documents(spark, [near, far, after_long_link])).collect()}
    assert found == {0: [("key", 299), ("account", 610)], 1: [], 2: [("key", 821)]}


def test_web_addresses_confirm_secrets(spark):
    # Made-up credentials and links; only those with a login are secrets themselves.
    key = "Ab1" * 13 + "x"
    texts = ["Download https://example.org/tool-1.2.tar.gz (md5 " + "d41d8c" * 5 + ")", f"https://me:pw@example.org/ {key}", f"postgres://db.example.org/x {key}"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert found == {0: ["hex"], 1: ["endpoint", "key"], 2: ["endpoint", "key"]}


def test_columns_named_like_internal_ones(spark, texts):
    """Made-up columns with the names that these operators use themselves."""
    names = ["row_key", "spans", "ranges", "repeats_id", "cuts", "firsts"]
    docs = documents(spark, [*texts[:20], "secret=abcdefgh"])
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names])
    for out in (secret_scan.mask_secrets(docs), suffix_dedup.without_repeats(docs)):
        assert out.columns == docs.columns
        rows = out.collect()
        assert rows and all([r[n] for n in names] == names for r in rows)


def test_first_copies_of_repeated_strings_stay(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    one, two = prose(60), prose(60)
    own = [prose(40) for _ in range(5)]
    texts = [own[0], f"{own[1]} {one} {own[2]}", f"{own[3]} {one}", two + own[4] + two, f"{one} {two}", one, None, ""]
    left = {r.doc_id: r.text for r in suffix_dedup.without_repeats(documents(spark, texts)).collect()}
    assert left[0] == texts[0] and left[1] == texts[1] and left[3] == two + own[4]
    assert left[2].strip() == own[3] and 5 not in left
    assert left[6] is None and left[7] == ""
    assert sum(t.count(one) for t in left.values() if t) == sum(t.count(two) for t in left.values() if t) == 1


def test_later_copies_go_whatever_stands_beside_them(spark):
    """The passage with its neighbouring letters has its first copy in document 1, the passage alone in document 0."""
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choices("abcdefghij ", k=n)).strip()
    shared, own = prose(320), [prose(300) for _ in range(6)]
    texts = [f"{own[0]}x{shared}x{own[1]}", f"{own[2]}y{shared}y{own[3]}", f"{own[4]}y{shared}y{own[5]}", "pattern " * 100]
    left = {r.doc_id: r.text for r in suffix_dedup.without_repeats(documents(spark, texts)).collect()}
    assert left == {0: texts[0], 1: f"{own[2]}y" + f"y{own[3]}", 2: own[4] + own[5], 3: "pattern " * 25}


def test_personal_data(spark):
    # Made-up personal data with valid checksums.
    texts = [None, "mail a.b@x.example.org or 10.0.0.1, not 10.0.0.256", "card 4111 1111 1111 1111, call +1 (555) 555-0100", "4111 1111 1111 1112", "account GB82 WEST 1234 5698 7654 32 NOW", "@@ a@b"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.scan_personal_data(documents(spark, texts)).collect()}
    assert found == {0: [], 1: [("email", 5, 22), ("ip", 26, 34)], 2: [("card", 5, 24), ("phone", 31, 48)], 3: [], 4: [("iban", 8, 35)], 5: []}


def test_valid_accounts_are_reported_in_any_context():
    # A made-up invoice with a bank's example account.
    text = "Invoice 4711: please pay to DE89 3704 0044 0532 0130 00"
    assert pii.find_personal_data(text) == [("iban", 28, 55, 0.4)]


def test_licenses(spark):
    texts = [None, "Some text.\nReleased under the MIT License.\nMore text. All rights reserved.", "licensed under cc by-nc 4.0", "A driver's licence is needed.", "Licensed under the Apache License, Version 2.0."]
    found = {r.doc_id: [n.license for n in r.notices] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found == {0: [], 1: ["MIT", "all-rights-reserved"], 2: ["CC-BY-NC-4.0"], 3: [], 4: ["Apache-2.0"]}


GNU_HEADER = """# This {} is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {} as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# It is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {} for more details."""


@pytest.mark.parametrize(
    ("license_id", "subject", "name", "version"),
    [
        ("GPL-2.0", "program", "General Public License", "2"),
        ("GPL-3.0", "file", "General Public License", "3"),
        ("LGPL-2.0", "library", "Library General Public License", "2"),
        ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "program", "Lesser General Public License", "3"),
        ("AGPL-3.0", "program", "Affero General Public License", "3"),
    ],
)
def test_license_headers(license_id, subject, name, version):
    header = GNU_HEADER.format(subject, ";", name, ";", version, name)
    assert [n[0] for n in licenses.find_licenses("import os\n" + header + "\nprint(os.name)")] == [license_id]


def test_other_license_headers():
    kernel = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    names = lambda text: [n[0] for n in licenses.find_licenses(text)]
    assert names(kernel) == ["GPL-2.0"] and names(apache) == ["Apache-2.0"]
    assert names("// SPDX-License-Identifier: MIT\nint x;") == ["MIT"]
    assert names("/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) OR BSD-3-Clause */") == ["GPL-2.0", "BSD-3-Clause"]
    assert names("SPDX-License-Identifier: NONE") == []
    assert [n[3] for n in licenses.find_licenses("SPDX-License-Identifier: MIT")] == [None]


@pytest.mark.parametrize(
    ("notice", "license_id"),
    [
        ("It was published under the MIT licence.", "MIT"),
        ("Text licensed under CC BY-SA 3.0, photos by the author.", "CC-BY-SA-3.0"),
        ("This work is licenced under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Licence.", "CC-BY-NC-ND-4.0"),
        ("This work is licensed under a Creative Commons Attribution 2.5 License.", "CC-BY-2.5"),
        ("A fishing licence costs 4.0 pounds under the new terms of the MIT fund.", None),
    ],
)
def test_license_wordings(notice, license_id):
    found = licenses.find_licenses("Some words before. " + notice + " And some words after.")
    assert [n[0] for n in found] == [license_id] * (license_id is not None)
    assert all(n[3] > 0 for n in found)


def test_packing(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 0, 5, 40, 90, 130, 250]), rng.choice(["a", "a", "b", None]), rng.choice(["x", "x", f"c{i}"])) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, source string, cluster string")
    pieces = packing.pack_sequences(docs, "tokens", capacity=100, per_source=2).collect()
    total = collections.Counter()
    sequences = collections.defaultdict(list)
    for p in pieces:
        total[p.doc_id] += p.length
        sequences[p.sequence].append(p)
    assert total == {i: n for i, n, _, _ in rows if n}
    kind = {i: (s, c) for i, _, s, c in rows}
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert held[0].offset == 0 and all(a.offset + a.length == b.offset for a, b in zip(held, held[1:], strict=False)) and held[-1].offset + held[-1].length <= 100
        sources = collections.Counter(kind[p.doc_id][0] for p in held if kind[p.doc_id][0])
        clusters = collections.Counter(kind[p.doc_id][1] for p in held)
        assert max(sources.values(), default=0) <= 2 and max(clusters.values()) == 1


def test_languages(spark):
    rng = random.Random(1)
    words = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["schnee", "wald", "über"]}
    langs = {i: ("aa", "bb")[i % 2] for i in range(200)}
    texts = [" ".join(rng.choices(words[langs[i]], k=8)) for i in range(200)] + [None, "123 !?"]
    found = {r.doc_id: r for r in language_id.identify_languages(documents(spark, texts, langs | {200: None, 201: None})).collect()}
    assert all(found[i].lang_pred == langs[i] and found[i].score > 0.9 for i in range(200))
    assert found[200].lang_pred == found[201].lang_pred == "und"


def test_languages_do_not_depend_on_other_rows(spark):
    rng = random.Random(1)
    words = {"aa": ["lorem", "ipsum", "an"], "bb": ["schnee", "wald", "an"]}
    langs = {i: ("aa", "bb")[i % 2] for i in range(60)}
    texts = [" ".join(rng.choices(words[langs[i]], k=3)) for i in range(60)] + ["an"] * 20
    docs = documents(spark, texts, langs)
    model = language_id.fit_languages(docs.filter("doc_id < 60"))
    found = [sorted(language_id.predict_languages(d, model).collect()) for d in (docs.coalesce(1), docs.repartition(7), docs.orderBy(F.desc("text")))]
    assert found[0] == found[1] == found[2]
    assert len({r.score for r in found[0] if r.doc_id >= 60}) == 1


def test_similar_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base + rng.normal(scale=0.2, size=base.shape), base[:5]]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 3, [None] * 16]
    rows = [(i, v, i % 40 % 4) for i, v in enumerate([v.tolist() for v in vectors])] + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = np.arange(85) % 40 % 4
    close = (unit @ unit.T >= multi_index.THRESHOLD) & (labels[:, None] == labels) & ~np.eye(85, dtype=bool)
    found = {r.vec_id: (r.n_links, r.component_id) for r in multi_index.similar_vectors(table).collect()}
    links = np.array([found[i][0] for i in range(85)])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.9 * close.sum() > 0
    assert all(found[i] == (0, i) for i in [*range(100, 105), 200])


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(6)
    long, short = rng.normal(size=(60, 16)), rng.normal(size=(50, 12))
    vectors = [*long.tolist(), *long[:5].tolist(), *(long[5:10] * 3).tolist(), *short.tolist(), *(short[:5] * 2).tolist(), [1.0] * 17, [2.0, 1.0], [4.0, 2.0], []]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    group = {60 + i: i for i in range(10)} | {120 + i: 70 + i for i in range(5)} | {127: 126}
    linked = {*group, *group.values()}
    found = {r.vec_id: (r.n_links, r.component_id) for r in multi_index.similar_vectors(table).collect()}
    assert found == {i: (int(i in linked), group.get(i, i)) for i in range(len(vectors))}


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).filter("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    sized = docs.withColumn("tokens", F.length("text")).withColumn("cluster", F.lit("c"))
    for out in (
        quality.judge_lines(docs), quality.clean_documents(docs), set_join.similar_texts(docs), suffix_dedup.remove_repeats(docs), suffix_dedup.without_repeats(docs),
        secret_scan.scan_secrets(docs), secret_scan.mask_secrets(docs), pii.scan_personal_data(docs), licenses.scan_licenses(docs),
        language_id.identify_languages(docs), packing.pack_sequences(sized, "tokens"), multi_index.similar_vectors(vectors),
    ):
        assert out.collect() == []
