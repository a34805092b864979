"""Find license statements in documents: winnowed fingerprints pick candidates, alignment confirms them.

Templates are cut into three-word fingerprints, of which winnowing keeps one in every few; an inverted index leads from a
fingerprint to its templates and places. Documents are fingerprinted alike. Where a document shares a
fingerprint, template and text are aligned word by word within a narrow band. Whole license texts are found by the longest
chain of three-word sequences that stand in the same order in both, which passes over longer insertions and omissions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.text import find_words, mixed, slices

GRAM = 3
WINNOW = 2
BAND = 4
LEAST_COVERAGE = 0.7
WHOLE = 80  # words from which a template counts as a whole text

# Public license statements, as they stand in file headers and footers.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "MIT-notice": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "CC-BY-NC-4.0-notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Phrases that must stand in a match word for word, since they tell a license from its relatives.
REQUIRED: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache License", "Version 2.0"), "Apache-2.0-notice": ("Apache License", "Version 2.0"),
    "MIT-notice": ("MIT",), "MPL-2.0": ("Mozilla Public License", "2.0"), "CC-BY-4.0": ("Attribution 4.0",),
}
for _id, _name, _version in (
        ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    TEMPLATES[_id] = TEMPLATES["GPL-3.0"].replace("General", _name).replace("version 3", f"version {_version}")
    TEMPLATES[f"{_id}-notice"] = f"This work is licensed under the GNU {_name} Public License, version {_version}."
    REQUIRED[_id] = REQUIRED[f"{_id}-notice"] = (f"GNU {_name} Public License", f"version {_version}")
for _terms, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _id = f"CC-{_terms}-{_version}"
        TEMPLATES[f"{_id}-notice"] = f"Licensed under CC {_terms} {_version}."
        TEMPLATES[_id] = f"This work is licensed under a Creative Commons {_name} {_version} International License."
        REQUIRED[f"{_id}-notice"], REQUIRED[_id] = (f"CC {_terms} {_version}",), (f"{_name} {_version}",)

for _id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0",
            "CC-BY-SA-4.0"):
    TEMPLATES[f"{_id}-identifier"], REQUIRED[f"{_id}-identifier"] = f"SPDX-License-Identifier: {_id}", (f"Identifier: {_id}",)
for _id, _names in {"Apache-2.0": ("the Apache 2.0 license", "the Apache License 2.0"), "GPL-2.0": ("GPLv2", "the GPL v2"), "GPL-3.0": ("GPLv3", "the GPL v3"),
                    "LGPL-2.1": ("LGPLv2.1",), "LGPL-3.0": ("LGPLv3",), "AGPL-3.0": ("AGPLv3",)}.items():
    for _number, (_verb, _name) in enumerate(product(("Released", "Licensed"), _names), 2):
        TEMPLATES[f"{_id}-notice-{_number}"], REQUIRED[f"{_id}-notice-{_number}"] = f"{_verb} under {_name}", (_name,)

# Whole texts, with the phrases that tell each from its relatives.
for _id, _phrases in {
        "MIT": (), "ISC": ("and/or distribute this software",), "BSD-2-Clause": (), "BSD-3-Clause": ("endorse or promote products derived from",), "Apache-2.0": ("Version 2.0",),
        "GPL-1.0": ("Version 1",), "GPL-2.0": ("Version 2",), "GPL-3.0": ("The GNU General Public License is a free, copyleft license",),
        "LGPL-2.0": ("GNU Library General Public License",), "LGPL-2.1": ("GNU Lesser General Public License", "Version 2.1"),
        "LGPL-3.0": ("GNU Lesser General Public License", "Version 3"), "MPL-1.1": ("Version 1.1",), "MPL-2.0": ("Version 2.0",), "CC0-1.0": ("CC0 1.0",)}.items():
    TEMPLATES[f"{_id}-text"] = (Path(__file__).parent / "licenses" / f"{_id}.txt").read_text(encoding="utf-8")
    REQUIRED[f"{_id}-text"] = _phrases


# Lower-cased letters, digits and bytes of other scripts; anything else parts words.
FOLD = np.array([c | 0x20 if chr(c).isalpha() and c < 128 else c if chr(c).isdigit() and c < 128 or c > 127 else 0x20
                 for c in range(256)], np.uint8)


def word_grams(hashes: np.ndarray) -> np.ndarray:
    """A hash of every three words in a row."""
    gram = np.zeros(max(0, len(hashes) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        gram = gram * np.uint64(0x9FB21C651E98DF25) + hashes[i: i + len(gram)]
    return mixed(gram)


def winnow(gram: np.ndarray) -> np.ndarray:
    """Places of the least hash of every ``WINNOW`` in a row."""
    width = min(WINNOW, len(gram))
    if not width:
        return np.zeros(0, np.int64)
    return np.unique(np.lib.stride_tricks.sliding_window_view(gram, width).argmin(1) + np.arange(len(gram) - width + 1))


def align(template: list[int], text: list[int], shift: int) -> tuple[int, int, int]:
    """Match most words of ``template`` in order, each at most ``BAND`` places off its own place plus ``shift``.

    Returns the number of matched words and the first and last matched place in ``text``; of equal matches the
    shortest stretch counts.
    """
    above, best = [(0, 0)] * (2 * BAND + 2), (0, 0, 0, 0)
    for i, word in enumerate(template):
        row: list[tuple[int, int]] = []  # most matched words and the latest first place, by place in the band
        for k in range(2 * BAND + 1):
            at = i + shift + k - BAND
            here = max(above[k + 1], row[-1]) if row else above[k + 1]
            if 0 <= at < len(text) and text[at] == word:
                matched, first = above[k]
                found = (matched + 1, first if matched else at)
                here = max(here, found)
                best = max(best, (found[0], found[1] - at, found[1], at))
            row.append(here)
        above = [*row, (0, 0)]
    return best[0], best[2], best[3]


def chains(places: list[tuple[int, int]], size: int) -> Iterator[tuple[int, int, int]]:
    """Copies of a whole text of ``size`` words, from the (text, template) places of equal three-word sequences.

    Each copy lies about one shift between text and template. Yields the words that its longest chain of places in
    rising order covers, and the first and last of them in the text.
    """
    while len(places) >= LEAST_COVERAGE * size / GRAM:
        near = defaultdict(int)
        for at, place in places:
            near[(at - place) // BAND] += 1
        centre = max(near, key=lambda k: (near[k], -k)) * BAND
        copy = sorted((at, -place) for at, place in places if abs(at - place - centre) <= size // 3)
        places = [p for p in places if abs(p[0] - p[1] - centre) > size // 3]
        tops, ends, before = [], [], []  # for each length of chain its least last place, and that place's number
        for k, (_, place) in enumerate(copy):
            length = bisect_left(tops, -place)
            before.append(ends[length - 1] if length else -1)
            if length in (0, len(tops)) or tops[length] > -place:  # of equal places, the latest begins and the earliest ends a chain
                tops[length: length + 1], ends[length: length + 1] = [-place], [k]
        k, covered, last = ends[-1], set(), copy[ends[-1]][0] + GRAM - 1
        while k >= 0:
            first, place = copy[k]
            covered.update(range(-place, GRAM - place))
            k = before[k]
        yield len(covered), first, last


def holds(text: list[int], phrase: list[int]) -> bool:
    return any(text[i: i + len(phrase)] == phrase for i, word in enumerate(text) if word == phrase[0])


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text",
                  required: dict[str, tuple[str, ...]] = REQUIRED) -> DataFrame:
    """Every license statement found: (id, license, coverage, start, end, statement), a row per match.

    ``coverage`` is the share of the template's words matched in order, at least 0.7. ``start`` and ``end`` are
    character places in the text and ``statement`` the text between them. Letter case and punctuation don't matter. Overlapping
    matches give way to the one with most matched words. The phrases that ``required`` names for a template must stand in the match. Null and empty texts have no match.
    """
    names = list(templates)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = find_words(pa.array(templates.values()), FOLD)
        hashes = known.hashes()
        wanted = [hashes[a:b] for a, b in zip(known.bounds, known.bounds[1:])]
        phrases = [[find_words(pa.array([p]), FOLD).hashes().tolist() for p in required.get(name, ())] for name in names]
        index: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(wanted):
            gram = word_grams(words)
            for at in winnow(gram).tolist() if len(words) < WHOLE else range(len(gram)):
                index[int(gram[at])].append((t, at))
        keys, lists = np.array(sorted(index), np.uint64), [w.tolist() for w in wanted]
        for batch in slices(batches):
            words = find_words(batch.column("text"), FOLD)
            hashes = words.hashes()
            gram = word_grams(hashes)
            hits = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, gram), len(keys) - 1)] == gram)
            tried, whole = {}, defaultdict(list)
            for at, doc in zip(hits.tolist(), (np.searchsorted(words.bounds, hits, "right") - 1).tolist()):
                for t, place in index[int(gram[at])]:
                    if len(lists[t]) < WHOLE:
                        tried[doc, t, (at - place) // BAND] = at - place
                    else:
                        whole[doc, t].append((at, place))
            matches = []
            for (doc, t, _), shift in tried.items():
                low, high = max(int(words.bounds[doc]), shift - BAND), min(int(words.bounds[doc + 1]), shift + len(lists[t]) + BAND)
                matched, first, last = align(lists[t], hashes[low:high].tolist(), shift - low)
                matches.append((doc, t, matched, low + first, low + last))
            for (doc, t), places in whole.items():
                matches += [(doc, t, matched, first, min(last, int(words.bounds[doc + 1]) - 1)) for matched, first, last in chains(places, len(lists[t]))]
            found = []
            for doc, t, matched, first, last in matches:
                if matched >= LEAST_COVERAGE * len(lists[t]):
                    stretch = hashes[first: last + 1].tolist()
                    if all(holds(stretch, phrase) for phrase in phrases[t]):
                        found.append((doc, -matched, len(lists[t]), first, last, t))
            rows, taken = [], defaultdict(list)
            for doc, matched, size, first, last, t in sorted(found):
                if any(first <= b and last >= a for a, b in taken[doc]):
                    continue
                taken[doc].append((first, last))
                text = batch.column("text")[doc].as_py()
                raw, base = text.encode(), int(words.doc_bounds[doc])
                start, end = (len(raw[: int(x) - base].decode()) for x in (words.start[first], words.end[last]))
                rows.append((batch.column("id")[doc].as_py(), names[t], -matched / size, start, end, text[start:end]))
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = [batch.schema.field("id").type, pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "license", "coverage", "start", "end", "statement"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, license string, coverage double, start long, end long, statement string").withColumnRenamed("id", id_col)
