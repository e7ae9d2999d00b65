"""Finding licence texts in documents by patience alignment with templates.

Words that occur once in the template and once in the passage are anchors.  The
longest increasing run of anchors is kept, and the gaps between them are aligned in
the same way.  A licence is reported if the aligned words cover enough of its template.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandkit.llm.tables import map_texts, read
from demandkit.llm.words import IS_PUNCTUATION, split_words, word_hashes

# Names and wording of common licence notices.
TEMPLATES = {
    "mit_notice": "Released under the MIT License.",
    "apache_2_notice": "Licensed under the Apache License, Version 2.0.",
    "gpl_3_notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc_by_nc_4_notice": "Licensed under CC BY-NC 4.0.",
    "cc_by_4_notice": "Licensed under CC BY 4.0.",
    "cc_by_sa_4_notice": "Licensed under CC BY-SA 4.0.",
    "all_rights_reserved": "All rights reserved.",
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."),
    "apache_2": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "gpl_3": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution."),
    "mpl_2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "lgpl_2_1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version."),
}
COVERAGE = 0.9


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places in ``a`` and ``b`` that patience alignment matches, in order."""
    out: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {b[k]: k for k in range(b0, b1) if in_b[b[k]] == 1}
        anchors = [(k, where[a[k]]) for k in range(a0, a1) if in_a[a[k]] == 1 and a[k] in where]
        # Longest increasing subsequence of the places in b, by piles.
        tops: list[int] = []
        piles: list[int] = []
        back = [-1] * len(anchors)
        for n, (_, place) in enumerate(anchors):
            pile = bisect_left(tops, place)
            back[n] = piles[pile - 1] if pile else -1
            tops[pile:pile + 1], piles[pile:pile + 1] = [place], [n]
        n = piles[-1] if piles else -1
        end = (a1, b1)
        while n >= 0:
            out.append(anchors[n])
            todo.append((anchors[n][0] + 1, end[0], anchors[n][1] + 1, end[1]))
            end, n = anchors[n], back[n]
        if anchors:
            todo.append((a0, end[0], b0, end[1]))
        elif a0 < a1 and b0 < b1:
            # No word is unique to both: the longest run that both have takes the anchors' place.
            run = SequenceMatcher(None, a[a0:a1], b[b0:b1], autojunk=False).find_longest_match()
            if run.size:
                x, y = a0 + run.a, b0 + run.b
                out += [(x + k, y + k) for k in range(run.size)]
                todo += [(a0, x, b0, y), (x + run.size, a1, y + run.size, b1)]
    return sorted(out)


def _hashes(text: str) -> np.ndarray:
    return word_hashes(split_words(pa.array([text]), lower=True, separators=IS_PUNCTUATION))


@lru_cache(maxsize=4)
def _prepared(templates: tuple[tuple[str, str], ...]) -> tuple[list[tuple[str, np.ndarray]], np.ndarray, np.ndarray]:
    """Word hashes of each template; all their distinct words; and which of these each template has."""
    own = [(name, _hashes(text)) for name, text in templates]
    known = np.unique(np.concatenate([h for _, h in own]))
    return own, known, np.stack([np.isin(known, h) for _, h in own])


def least_pairs(n_words: int, coverage: float) -> int:
    """How many words of a template a copy has at least."""
    return ceil(coverage * n_words - 1e-9)


def reaches(template: list[int], text: list[int]) -> list[int]:
    """Entry k: how many words from the start of ``text`` hold k words of ``template`` in order.

    One bit per template word tells where the common subsequence can't grow.
    """
    where: dict[int, int] = {}
    for k, word in enumerate(template):
        where[word] = where.get(word, 0) | 1 << k
    every = (1 << len(template)) - 1
    free, out = every, [0]
    for n, word in enumerate(text, 1):
        hit = free & where.get(word, 0)
        free = (free + hit | free - hit) & every
        if len(template) - free.bit_count() == len(out):
            out.append(n)
    return out


def passages(text: np.ndarray, template: np.ndarray, coverage: float) -> list[tuple[float, int, int]]:
    """Coverage, first word and last word of each copy of ``template`` in ``text`` (both as word hashes).

    A copy lacks a few template words at most, so of one word more than that it has one.
    Every occurrence of these words, the rarest in the text, proposes a copy.  It reaches
    to both sides as far as template words follow, and no further: what lies beyond can't
    be aligned.  The alignment then decides.  Of copies that overlap, the one with most words stays.
    """
    size, own = len(template), template.tolist()
    least = least_pairs(size, coverage)
    longest = int(size / coverage + 1e-9)
    places = {w: np.flatnonzero(text == w).tolist() for w in set(own)}
    rare = sorted(range(size), key=lambda k: len(places[own[k]]))[:size - least + 1]
    found = set()
    for k, at in {(k, at) for k in rare for at in places[own[k]]}:
        before = reaches(own[:k][::-1], text[max(0, at - longest + 1):at][::-1].tolist())
        after = reaches(own[k + 1:], text[at + 1:at + longest].tolist())
        if len(before) + len(after) - 1 < least:
            continue
        # The passage must not hold many other words either.
        ends = [(-(a + b + 1), x + y + 1, at - x) for a, x in enumerate(before) for b, y in enumerate(after)
                if a + b + 1 >= max(least, least_pairs(x + y + 1, coverage))]
        found.update(sorted(ends)[:1])
    out: list[tuple[float, int, int]] = []
    for _, length, low in sorted(found):
        high = low + length - 1
        if all(high < a or low > b for _, a, b in out):
            pairs = align(own, text[low:high + 1].tolist())
            if len(pairs) >= max(least, least_pairs(length, coverage)):
                out.append((len(pairs) / size, low, high))
    return sorted(out, key=lambda x: x[1])


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, coverage: float = COVERAGE,
                  further: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``first_word`` and ``last_word`` of every copy of a template.

    A text can hold a copy only if it has the share ``coverage`` of the template's distinct
    words (less the words that the template repeats); the others are not aligned.  Words
    are counted from 0 without punctuation.  Null texts have no licence.  ``further`` is a
    table of more templates (``license``, ``text``).
    """
    more = [] if further is None else [tuple(r) for r in further.select("license", "text").dropna().collect()]
    rows = tuple((name, text) for name, text in [*templates.items(), *more] if len(_hashes(text)))
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, known, has = _prepared(rows)
        words = split_words(batch.column("text"), lower=True, separators=IS_PUNCTUATION)
        hashes, owner = word_hashes(words), words.owner()
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[place] == hashes
        seen = np.zeros((batch.num_rows, len(known)), np.float32)
        seen[owner[hit], place[hit]] = 1
        missing = has.sum(1) - seen @ has.T.astype(np.float32)
        allowed = np.array([len(h) - least_pairs(len(h), coverage) for _, h in own])
        ids, found = batch.column("doc_id").to_pylist(), []
        for doc, k in np.argwhere(missing <= allowed):
            text = hashes[words.first[doc]:words.first[doc + 1]]
            found += [(ids[doc], own[k][0], *x) for x in passages(text, own[k][1], coverage)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, schema.types)],
                                          schema=schema)

    return map_texts(docs.select("doc_id", "text"), work,
                     "doc_id long, license string, coverage double, first_word long, last_word long")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice or text found in a document."""
    return find_licenses(read(spark, tables_dir, "documents"))
