"""Licence notices found by conditional compression.

A block of text near licence wording is compressed alone and with each notice
template as a raw zstandard dictionary.  The template that saves most bytes is
the candidate; it is confirmed by comparing the wording word by word.  Lines
that name licences by SPDX identifiers have a fixed form and are read as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from editquiz.llm.text import chunks

_GNU = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation"


def _gnu_headers(version: str, license_name: str, *subjects: str) -> tuple[str, ...]:
    """The headers that the GNU licences tell authors to put into their files, with the version after or before the publisher."""
    return tuple(
        header
        for subject in subjects
        for header in (
            f"{_GNU.format(subject, license_name)}; either version {version} of the License, or (at your option) any later version.",
            f"{_GNU.format(subject, f'{license_name} version {version}')}.",
            f"{_GNU.format(subject, license_name)}; version {version} of the License.",
        )
    )


#: Creative Commons licences by the short form of their names, and the versions in use.
CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
#: Notices as they are commonly written, by licence identifier.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. The ASF licenses this file to you under the Apache License, Version 2.0",
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", *_gnu_headers("2", "General Public License", "program")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", *_gnu_headers("3", "General Public License", "program")),
    "LGPL-2.0": _gnu_headers("2", "Library General Public License", "library") + _gnu_headers("2", "Lesser General Public License", "library"),
    "LGPL-2.1": ("This library is licensed under the GNU Lesser General Public License, version 2.1.", *_gnu_headers("2.1", "Lesser General Public License", "library")),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3.", *_gnu_headers("3", "Lesser General Public License", "library")),
    "AGPL-3.0": ("This program is licensed under the GNU Affero General Public License, version 3.", *_gnu_headers("3", "Affero General Public License", "program")),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    **{
        f"CC-{short}-{version}": (
            f"Licensed under CC {short} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} International License.",
        )
        for version in CC_VERSIONS
        for short, name in CC_KINDS.items()
    },
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
    "all-rights-reserved": ("All rights reserved.",),
}
_NAME = r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?"
#: A line that names licences by their identifiers alone.
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*(?P<names>\(*{_NAME}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_NAME})*)")
#: One identifier in such a line, after its operator; WITH adds an exception to a licence and names none.
SPDX_NAME = re.compile(rf"(?:(AND|OR|WITH)[ \t(]+)?(?P<name>{_NAME})")
#: A block is text within this many characters of one of these words.
CUES = re.compile(r"(?i)licen[sc]e|creative commons|permission is hereby|redistribution|public domain|rights reserved")
REACH = 200
#: Fewest bytes that a template must save for it to be compared word by word.
MIN_SAVED = 4
#: Share of a template's words that a notice must hold, in order.
MIN_SAME = 0.75
#: Words of the form of a licence that carry no meaning: a notice may differ in these.
FORM = frozenset("this that the a an is are was to of in on by under with and or work works library program software file code source form released licensed license public terms subject into international v version".split())
#: Words that turn a licence's name into that of another one.
RENAMING = frozenset(("lesser", "affero"))
#: British spellings, read as the templates have them.
SPELLING = {"licence": "license", "licenced": "licensed", "licences": "licenses"}
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """A compressor that knows a notice's words."""
    content = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if words else None
    return zstandard.ZstdCompressor(dict_data=content, level=3, write_content_size=False, write_checksum=False, write_dict_id=False)


@cache
def _compressors() -> list[tuple[str, list[str], frozenset[str], zstandard.ZstdCompressor]]:
    """(licence, words, telling words, compressor) of every template, after one that knows no words."""
    notices = [("", [])] + [(name, WORD.findall(notice.lower())) for name, notices in TEMPLATES.items() for notice in notices]
    return [(name, words, frozenset(words) - FORM, _compressor(words)) for name, words in notices]


def _identified(text: str) -> Iterator[tuple[str, int, int, int | None, list[str]]]:
    """The licences that SPDX lines name, as ``find_licenses`` gives them."""
    known = {name.lower(): name for name in TEMPLATES}
    for line in SPDX.finditer(text):
        start = line.start()
        for found in SPDX_NAME.finditer(text, line.start("names"), line.end()):
            name = re.sub(r"(?i)(-only|-or-later|\+)$", "", found["name"])
            if found[1] != "WITH" and name not in ("NONE", "NOASSERTION"):
                yield known.get(name.lower(), name), start, found.end(), None, []
            start = found.end()


def _same_wording(template: list[str], block: list[str]) -> tuple[int, int, list[str]] | None:
    """(first, last, differing words) of the template in the block, or None where a telling word differs."""
    same = [m for m in SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks() if m.size]
    if sum(m.size for m in same) < MIN_SAME * len(template):
        return None
    first, last = same[0].b, same[-1].b + same[-1].size
    held = {i for m in same for i in range(m.a, m.a + m.size)}
    missing = [w for i, w in enumerate(template) if i not in held]
    if set(missing) - FORM or last - first > 2 * len(template):
        return None
    inside = {i for m in same for i in range(m.b, m.b + m.size)}
    added = [w for i, w in enumerate(block[first:last], first) if i not in inside]
    return None if RENAMING.intersection(added) else (first, last, missing + added)


def find_licenses(text: str) -> list[tuple[str, int, int, int | None, list[str]]]:
    """(licence, start, end, bytes saved, differing words) of every notice, by start; positions count characters.

    Licences named by SPDX identifiers are read, not compressed, so they save nothing: None.
    """
    blocks: list[list[int]] = []
    for cue in CUES.finditer(text):
        start, end = max(0, cue.start() - REACH), cue.end() + REACH
        if blocks and start <= blocks[-1][1]:
            blocks[-1][1] = end
        else:
            blocks.append([start, end])
    out = list(_identified(text)) if blocks else []
    for start, end in blocks:
        # Lower-casing a few letters changes a text's length, so words are found first and lowered after.
        found = [(SPELLING.get(w := m.group().lower(), w), start + m.start(), start + m.end()) for m in re.finditer(WORD.pattern, text[start:end], re.IGNORECASE | re.ASCII)]
        # Cut into pieces around single cues, each as long as the longest template on either side.
        while found:
            words = [w for w, _, _ in found]
            raw = " ".join(words).encode()
            (*_, alone), *others = _compressors()
            size, present = len(alone.compress(raw)), set(words)
            # A template without one of its telling words in the block can't be confirmed.
            ranked = sorted(((size - len(c.compress(raw)), i) for i, (_, _, telling, c) in enumerate(others) if telling <= present), key=lambda x: (-x[0], x[1]))
            for saved, i in ranked:
                if saved >= MIN_SAVED and (same := _same_wording(others[i][1], words)):
                    first, last, differing = same
                    out.append((others[i][0], found[first][1], found[last - 1][2], saved, differing))
                    found = found[:first] + found[last:]  # a block can hold several notices
                    break
            else:
                break
    return sorted(out, key=lambda x: x[1:3])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's licence notices: (id, notices), an array of (license, start, end, saved, differing).

    A null or empty text has none; of templates that save equally, the first
    listed wins; ``saved`` is null for SPDX identifiers.  One row per input row, repeated rows
    included; an empty table gives an empty result; other columns are ignored.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    names = ("license", "start", "end", "saved", "differing")
    notice = pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string())), strict=True)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [[dict(zip(names, n, strict=True)) for n in find_licenses(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(notice))], [id_col, "notices"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"`{id_col}` {kind}, notices array<struct<license:string,start:bigint,end:bigint,saved:bigint,differing:array<string>>>")
