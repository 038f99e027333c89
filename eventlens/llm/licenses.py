"""Find licence notices in texts by their resemblance to known templates.

Passages are compared as sets of word bigrams by the Dice coefficient, so small
changes of wording, case, punctuation or line breaks do not hide a notice. A
passage may start and end at any word. It can only resemble a template of about
its own size, and only where enough of the template's bigrams are close together;
everything else is skipped without a comparison.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import map_text

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")
# Kinds of Creative Commons licences: how the short and the long name go on after "BY" and "Attribution".
_CREATIVE_COMMONS = (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
                     ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))
# Short notices as authors put them into files, by SPDX identifier.
TEMPLATES = (
    *((f"CC-BY{short}-4.0", f"Licensed under CC BY{short} 4.0.") for short, _ in _CREATIVE_COMMONS),
    *((f"CC-BY{short}-4.0", f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License.")
      for short, long in _CREATIVE_COMMONS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)
THRESHOLD = 0.8
# Words that make another licence of a notice that is otherwise the same.
TELLING = frozenset(["sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "noderivs", "lesser", "affero"])
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Template:
    """A notice as the set of its word bigrams, with its edges as words."""

    license: str
    words: tuple[str, ...]
    pairs: frozenset[tuple[str, str]]

    @classmethod
    def of(cls, name: str, text: str) -> Template:
        words = tuple(_WORD.findall(text.lower()))
        return cls(name, words, frozenset(zip(("", *words), (*words, ""), strict=True)))

    def same_license(self, words: list[str], after: list[str]) -> bool:
        """Whether a passage, or the word after it, names this notice's version, and the passage has its telling words and no others."""
        if TELLING.intersection(words) != TELLING.intersection(self.words):
            return False
        named = {word for before, word in self.pairs if word.isdigit() and not before.isdigit()}
        return named <= {word.removeprefix("v") for word in [*words, *after]}


@dataclass(frozen=True)
class Match:
    license: str
    dice: float
    line: int
    lines: int


@dataclass(frozen=True)
class Passage:
    """The words ``start`` to ``stop - 1`` of a text, which resemble a template."""

    license: str
    dice: float
    excess: float  # how much of the resemblance is above the threshold; grows with length
    start: int
    stop: int


class Scanner:
    """Compares passages of any words with templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...], threshold: float) -> None:
        self.templates = [t for t in (Template.of(*found) for found in templates) if t.words]
        self.threshold = threshold
        # A Dice coefficient of t needs sizes within a factor of (2 - t) / t.
        self.factor = (2 - threshold) / threshold
        self.having: dict[tuple[str, str], list[int]] = defaultdict(list)
        for k, template in enumerate(self.templates):
            for pair in template.pairs:
                self.having[pair].append(k)
        self.having = dict(self.having)

    def scan(self, text: str) -> Iterator[Match]:
        """The notices of a text from top to bottom, none overlapping another."""
        text = text.lower()
        words = _WORD.findall(text)
        having = self.having
        places: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            if pair in having:
                for k in having[pair]:
                    places[k].append(at)
        found = [passage for k, at in places.items() for passage in self._passages(self.templates[k], words, at)]
        if not found:
            return
        taken, chosen = bytearray(len(words)), []
        for passage in sorted(found, key=lambda p: (-p.excess, p.start, p.license)):
            if not any(taken[passage.start:passage.stop]):
                taken[passage.start:passage.stop] = b"\1" * (passage.stop - passage.start)
                chosen.append(passage)
        spans = [word.span() for word in _WORD.finditer(text)]
        line, seen = 0, 0
        for passage in sorted(chosen, key=lambda p: p.start):
            begin, end = spans[passage.start][0], spans[passage.stop - 1][1]
            line, seen = line + text.count("\n", seen, begin), begin
            yield Match(passage.license, passage.dice, line, text.count("\n", begin, end) + 1)

    def _passages(self, template: Template, words: list[str], places: list[int]) -> Iterator[Passage]:
        """The best passage from each start, given where the template's bigrams are."""
        size = len(template.pairs)
        longest = int(size * self.factor + 1e-9)
        # Both edges of a passage can match besides the bigrams within.
        needed = max(1, math.ceil(size / self.factor - 1e-9) - 2)
        done = -1
        for first, last in zip(places, places[needed - 1:], strict=False):
            if last - first >= longest:
                continue
            # A passage may also start with the template's first word, if the next ones differ.
            low = max(done + 1, first - longest + needed)
            for start in range(low, first + 1):
                if start == first or words[start] == template.words[0]:
                    best = self._from(template, words, start, longest)
                    # The number may stand just behind a passage that fits better without it.
                    if best and template.same_license(words[start:best.stop], words[best.stop:best.stop + 1]):
                        yield best
            done = first

    def _from(self, template: Template, words: list[str], start: int, longest: int) -> Passage | None:
        own, size = template.pairs, len(template.pairs)
        best, seen = None, set()
        opened = ("", words[start]) in own
        shared = 0
        for stop in range(start + 1, len(words) + 1):
            if stop > start + 1:
                pair = (words[stop - 2], words[stop - 1])
                if pair not in seen:
                    seen.add(pair)
                    shared += pair in own
            if len(seen) + 2 > longest or stop - start > 2 * longest:
                break
            both = 2 * (shared + opened + ((words[stop - 1], "") in own))
            total = len(seen) + 2 + size
            excess = both - self.threshold * total
            if excess >= -1e-9 and (best is None or excess > best.excess):
                best = Passage(template.license, both / total, excess, start, stop)
        return best


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """List the licence notices in every whole text.

    Returns ``doc_id``, ``license`` (an SPDX identifier), ``dice`` (the resemblance,
    at least ``threshold``), ``line`` (where the notice starts, from 0) and
    ``lines`` (how many it spans), one row for each notice. Texts without a
    notice, null and empty ones give no row; repeated rows repeat their notices.
    """
    made: list[Scanner] = []

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not made:
            made.append(Scanner(templates, threshold))
        row, found = [], []
        for i, value in enumerate(batch.column(1).to_pylist()):
            for match in made[0].scan(value or ""):
                row.append(i)
                found.append(match)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array([m.license for m in found], pa.string()),
             pa.array([m.dice for m in found], pa.float64()), pa.array([m.line for m in found], pa.int32()),
             pa.array([m.lines for m in found], pa.int32())], names=["doc_id", "license", "dice", "line", "lines"])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_text(rows, "text", scan, "doc_id long, license string, dice double, line int, lines int")
