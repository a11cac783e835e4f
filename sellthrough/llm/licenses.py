"""Find licence notices in documents by comparing their paragraphs with templates.

Texts are reduced to lower-case words.  A paragraph (a line, or the lines between two empty
lines) is compared with the templates of similar length by the Dice coefficient of their word
pairs: twice the shared pairs over the pairs of both.  A template can only reach the threshold
if the number of pairs differs by a bounded factor, so most comparisons are never made.  Notices
that share their line with other text are found by windows of a template's length around word
pairs of which every similar window has at least one.  Licences of one family are only named if
the words that tell them apart, such as the version, are there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

SIMILARITY = 0.8
GNU = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public " \
      "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
GNU_LICENSES = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
CC_LICENSES = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
               ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
               ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
CC_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
# Licence notices as they stand in files, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                "your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
                  "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    *((name, GNU.format(work, ":", kind, version)) for name, kind, version in GNU_LICENSES for work in ("program", "library")),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
      for name, kind, version in GNU_LICENSES),
    *((f"CC-{short}-{version}", text.format(short=short, long=long, url=short.lower(), version=version, area=area))
      for short, long in CC_LICENSES for version, area in CC_VERSIONS for text in (
          "Licensed under CC {short} {version}.",
          "This work is licensed under a Creative Commons {long} {version} {area} License.",
          "This work is licensed under the Creative Commons {long} {version} {area} License. To view a copy of this license, "
          "visit http://creativecommons.org/licenses/{url}/{version}/ or send a letter to Creative Commons, PO Box 1866, "
          "Mountain View, CA 94042, USA.")),
)
# Words that tell licences of one family apart, with their short forms.
KINDS = {"affero": "affero", "lesser": "lesser", "sharealike": "sa", "alike": "sa", "sa": "sa", "noncommercial": "nc",
         "commercial": "nc", "nc": "nc", "noderivatives": "nd", "noderivs": "nd", "derivative": "nd", "nd": "nd"}
RIVALS = 0.6           # templates of different licences at least this similar must be told apart by such words
# The BSD licences open alike; the clauses after that tell them apart.
BSD = "BSD-3-Clause"
BSD_END = regex.compile(r"this\s+software\s+is\s+provided", regex.I)
BSD_CLAUSES = (("BSD-4-Clause", regex.compile(r"all\s+advertising\s+materials", regex.I)),
               ("BSD-3-Clause", regex.compile(r"neither\s+the\s+names?\s|\snames?\s[^.]{0,200}\sendorse\s", regex.I)),
               ("BSD-2-Clause", regex.compile(r"in\s+binary\s+form\s+must\s+reproduce", regex.I)))
WORD = regex.compile(r"[\p{L}\p{N}]+")
WORDS = WORD.findall
FOUND = "array<struct<license: string, similarity: double, paragraph: string>>"


def word_pairs(text: str) -> Counter:
    """Pairs of neighbouring words of a text, repeats counted; a single word pairs with nothing."""
    words = WORDS(text.lower())
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter((w, "") for w in words)


def dice(left: Counter, right: Counter) -> float:
    """Dice coefficient of two bags of word pairs: 0 (nothing shared) to 1 (equal)."""
    sizes = left.total() + right.total()
    return 2 * (left & right).total() / sizes if sizes else 0.0


def _kinds(words: set[str]) -> set[str]:
    return {KINDS[w] for w in KINDS.keys() & words}


def _versions(words: set[str]) -> set[str]:
    return {w for w in words if any(c.isdigit() for c in w)}


def _bsd(after: str) -> str:
    """Which BSD licence it is, by the clauses between its opening and its disclaimer."""
    end = BSD_END.search(after)
    clauses = after[:end.start()] if end else after[:2000]
    return next((name for name, clause in BSD_CLAUSES if clause.search(clauses)), BSD)


class LicenseScanner:
    """Templates by number of word pairs."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY):
        self.similarity = similarity
        self.templates = [(name, pairs, pairs.total()) for name, text in templates if (pairs := word_pairs(text))]
        self.known = {pair for _, pairs, _ in self.templates for pair in pairs}
        # Dice >= s needs min / max >= s / (2 - s), for the numbers of pairs.
        self.factor = (2 - similarity) / similarity + 1e-9
        self.most = max((size for *_, size in self.templates), default=0) * self.factor
        words = [{w for pair in pairs for w in pair} for _, pairs, _ in self.templates]
        # Per template: the kinds that its rivals differ in, those it has, and versions of which one must be there.
        self.telling = []
        # A window with so many pairs as a template reaches the threshold only if it has one of these.
        self.anchors: dict[tuple[str, str], list[int]] = {}
        for k, (name, pairs, size) in enumerate(self.templates):
            rivals = [words[j] for j, (other, theirs, _) in enumerate(self.templates)
                      if other != name and dice(pairs, theirs) >= RIVALS]
            kinds = _kinds(words[k])
            differing = set().union(*(kinds ^ _kinds(r) for r in rivals))
            versions = [v for r in rivals if (v := _versions(words[k]) - _versions(r))]
            self.telling.append((differing, kinds & differing, versions))
            left = (1 - similarity) * size + 1e-9
            for pair, count in sorted(pairs.items(), key=lambda p: (-len(p[0][0]) - len(p[0][1]), p[0])):
                self.anchors.setdefault(pair, []).append(k)
                left -= count
                if left < 0:
                    break

    def _told(self, k: int, words: set[str]) -> bool:
        """Whether the words that tell a template from its rivals are there."""
        differing, kinds, versions = self.telling[k]
        return _kinds(words) & differing == kinds and not any(words.isdisjoint(v) for v in versions)

    def best(self, paragraph: str) -> tuple[str, float] | None:
        """The most similar licence at or above the threshold; ties go to the first template."""
        if paragraph.count(" ") > 4 * self.most + 100 and len(WORDS(paragraph)) - 1 > self.most:
            return None
        pairs = word_pairs(paragraph)
        size = pairs.total()
        # The shared pairs are bounded by the same factor.
        if size > self.most or sum(n for pair, n in pairs.items() if pair in self.known) < max(1, size / self.factor):
            return None
        scores = [(score, k) for k, (_, other, n) in enumerate(self.templates)
                  if size <= n * self.factor and n <= size * self.factor and (score := dice(pairs, other)) >= self.similarity]
        words = {w for pair in pairs for w in pair} if scores else set()
        told = [(score, k) for score, k in scores if self._told(k, words)]
        score, k = max(told, key=lambda s: s[0], default=(0.0, None))
        return None if k is None else (self.templates[k][0], score)

    def within(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start, end, licence and similarity of the notices that share their line with other text."""
        words = WORDS(text.lower())
        if self.anchors.keys().isdisjoint(zip(words, words[1:])):
            return []
        spans = [(m.group().lower(), m.start(), m.end()) for m in WORD.finditer(text)]
        pairs = [(a[0], b[0]) for a, b in zip(spans, spans[1:])]
        near: dict[int, set[int]] = {}                                    # first pairs of windows, by template
        for at, pair in enumerate(pairs):
            for k in self.anchors.get(pair, ()):
                _, known, size = self.templates[k]
                starts = range(max(0, at - size + 1), min(at, len(pairs) - size) + 1)
                near.setdefault(k, set()).update(s for s in starts if pairs[s] in known)
        found = []
        for k, starts in near.items():
            name, known, size = self.templates[k]
            for start in starts:
                window = pairs[start:start + size]
                if sum(map(known.__contains__, window)) >= self.similarity * size - 1e-9:
                    score = dice(Counter(window), known)
                    if score >= self.similarity and self._told(k, {w for pair in window for w in pair}):
                        found.append((score * size, score, start, start + size, name))
        taken: list[tuple[int, int, str, float]] = []                     # the longest and most similar first
        for _, score, start, end, name in sorted(found, key=lambda f: (-f[0], f[2])):
            if all(end < a or start > b for a, b, *_ in taken):
                taken.append((start, end, name, score))
        return [(spans[a][1], spans[b][2], name, score) for a, b, name, score in sorted(taken)]

    def scan(self, text: str) -> Iterator[tuple[str, float, str]]:
        """Licence, similarity and paragraph of every notice in a text, in order."""
        position = 0
        for section in regex.splititer(r"\n\s*\n", text):
            position = text.index(section, position)
            for start, end, name, score in self._notices(section):
                name = _bsd(text[position + end:position + end + 5000]) if name == BSD else name
                yield name, score, section[start:end]
            position += len(section)

    def _notices(self, section: str) -> list[tuple[int, int, str, float]]:
        """Start, end, licence and similarity of a section's notices: whole lines, all of it, or parts."""
        lines, found, start = section.split("\n"), [], 0
        for line in lines:
            if line and (best := self.best(line)):
                found.append((start, start + len(line), *best))
            start += len(line) + 1
        if not found and len(lines) > 1 and (best := self.best(section)):
            return [(0, len(section), *best)]
        rest, start = [], 0
        for a, b, *_ in [*found, (len(section), len(section))]:
            rest += [(start + c, start + d, *notice) for c, d, *notice in self.within(section[start:a])]
            start = b
        return sorted(found + rest)


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """Licence notices of every document.

    Returns the id, licenses (their different names in alphabetical order) and notices (license,
    similarity and paragraph of each, in order), one row per input row.  Both are empty for null
    and empty texts and for texts without a notice.
    """
    @F.pandas_udf(FOUND)
    def notices(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenseScanner(templates, similarity)
        for texts in series:
            yield pd.Series([[{"license": name, "similarity": score, "paragraph": paragraph}
                              for name, score, paragraph in scanner.scan(text or "")] for text in texts])

    found = docs.select(F.col(id).alias("id"), notices(text).alias("notices"))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["license"])))
    return found.select(F.col("id").alias(id), names.alias("licenses"), "notices")
