"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

A sparse logistic regression over word n-grams (one to three words) tells the licence
families apart and all of them from ordinary text. It is trained on the families' usual
notices, shortened and altered at random, and on ordinary paragraphs. Its probabilities
are calibrated on altered notices that it was not trained on; a paragraph that reads like
a licence but reaches no family's limit, or like other licences, is of an unknown one. A predicted family
counts only if enough of the paragraph's n-grams stand in one of the family's templates.

Notices are often wrapped. Neighbouring lines are read as one where a known wording runs on
from one to the next, or where a sentence does and the whole is confirmed; comment marks at
their ends do not count. Each notice is reported once, with all its lines.

N-grams of everyday words alone are no features, so a paragraph with none of the licences'
own words is ordinary text without further work.

Defined results: null and empty texts have no notices; every notice of a text is found,
also if repeated; repeated rows give repeated results.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.llm.common import add_from_text

#: Usual notices of each licence family.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the terms of the Apache License 2.0.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Distributed under the BSD 3-Clause License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL version 2 or later.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License.",
        "Licensed under the GNU LGPL version 2.1 or later.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under CC BY-SA 3.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0 Universal.",
        "This work is dedicated to the public domain under CC0.",
    ],
}
#: Notices of licences outside these families.
OTHER_LICENCES = [
    "All rights reserved. Licensed under the Example Public License, version 9.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License.",
    "Licensed under the European Union Public Licence.",
    "This file is subject to the terms of the vendor's software license agreement.",
    "Use, reproduction and distribution are governed by the Sample Community License.",
    "Proprietary and confidential. Unauthorized copying of this file is prohibited without a license.",
]
#: Usual notices at full length. Their wording tells which lines belong together, not which family they are of.
WHOLE_NOTICES = [
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
    You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
    (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions:""",
    *[
        f"""This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as
        published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.
        This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details. You should have received
        a copy of the GNU {kind} Public License along with this {what}."""
        for what, kind, version in [("program", "General", "2"), ("program", "General", "3"), ("library", "Lesser General", "2.1"), ("library", "Lesser General", "3")]
    ],
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
    this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
]
#: Ordinary sentences that use words of licence notices.
ORDINARY = """The driver lost his license after the accident last year.
The public library is free and open to any person on Sundays.
She asked for permission to use the file in her work.
The general said that the version of the story was modified.
This version of the program was released in the spring.
The university released its source of funding under pressure.
You may not use the elevator in case of fire.
He works at MIT on source code for commons and public spaces.
The conditions of the contract were met by both sides.
A copy of the software costs ten dollars.
The foundation published a free map of the creative quarter.
The terms of the agreement are subject to change.
Apache helicopters were seen over the city.
International flights are free of charge for children.""".split("\n")

CLASSES = ["none", *TEMPLATES, "unknown"]
VARIANTS = 30
#: Least share of a paragraph's n-grams that one of its family's templates must have.
CONFIRMED = 0.4
#: Share of held-out notices that may fall below their family's limit.
MISSED = 0.02

_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
#: Marks of comments and quotes before and after the text of a line.
_MARKS = re.compile(r"^\s*(?:<!--|/\*+|\*+/|\*+|//+!?|#+|--+|;+|%+|>+|(?:rem|dnl)\b)?\s*|\s*(?:\*+/|-->|\*+|#+)?\s*$", re.I)
_SENTENCE_END = re.compile(r"[.!?:]\W*$")


def words_of(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


def grams(words: list[str]) -> set[str]:
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def variant(text: str, rng: random.Random) -> str:
    """A notice as others would write it: other version, words dropped, a name before it."""
    words = [w for w in text.split() if rng.random() > 0.06]
    if rng.random() < 0.3:
        words = ["Copyright", str(rng.randint(1995, 2024)), "Example", "Authors.", *words]
    if rng.random() < 0.2:
        words += ["See", "the", "file", "for", "details."]
    return " ".join(words)


def joined(lines: list[str]) -> str:
    """Lines as one, without comment marks."""
    return " ".join(bare for line in lines if (bare := _MARKS.sub("", line)))


#: First line, line after the last, and (family, probability, likeness).
Found = tuple[int, int, tuple[str, float, float]]


@dataclass
class Model:
    """Weights of the n-grams for each class, the classes' limits, the templates' n-grams, and what known notices are worded like."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    own_words: frozenset[str]
    limits: np.ndarray
    templates: dict[str, list[set[str]]]
    wordings: frozenset[str]

    def probabilities(self, found: set[str]) -> np.ndarray:
        score = self.bias + sum((self.weights[g] for g in found if g in self.weights), np.zeros(len(CLASSES)))
        score = np.exp(score - score.max())
        return score / score.sum()

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """(family, probability, likeness to its closest template), or None for ordinary text."""
        words = words_of(paragraph)
        if self.own_words.isdisjoint(words):
            return None
        found = grams(words)
        chance = self.probabilities(found)
        if chance[0] >= 0.5:
            return None
        best = int(chance[1:].argmax()) + 1
        likeness = max(len(found & t) / min(len(found), len(t)) for t in self.templates[CLASSES[best]])
        sure = chance[best] >= self.limits[best] and likeness >= CONFIRMED
        return (CLASSES[best] if sure else "unknown", float(chance[best]), likeness)

    def runs_on(self, before: list[str], after: list[str]) -> bool:
        """Whether three words across the border of two lines stand so in a known notice, and three words of each line too."""
        known = lambda words: any(" ".join(words[i : i + 3]) in self.wordings for i in range(len(words) - 2))
        return known(before[-2:] + after[:2]) and all(len(words) < 3 or known(words) for words in (before, after))

    def one_sentence(self, lines: list[str], a: Found, b: Found) -> Found | None:
        """Both notices as one, if a sentence runs on from the first to the second and they are not of two families."""
        named = {f[2][0] for f in (a, b)} - {"unknown"}
        goes_on = a[1] == b[0] and not _SENTENCE_END.search(joined(lines[a[0] : a[1]])) and not joined(lines[b[0] : b[1]])[:1].isupper()
        if not goes_on or a[2][0] != "unknown" != b[2][0]:
            return None
        found = self.classify(joined(lines[a[0] : b[1]]))
        return (a[0], b[1], found) if found and (not named or found[0] in named) else None

    def notices(self, text: str | None) -> list[Found]:
        """Every notice of a text: its first line, the line after its last, and what ``classify`` says of it."""
        lines = (text or "").split("\n")
        words = {i: w for i, line in enumerate(lines) if (w := words_of(line))}
        pieces: list[list[int]] = []
        for i in words:  # known wording may run on over blank lines
            if pieces and self.runs_on(words[pieces[-1][-1]], words[i]):
                pieces[-1].append(i)
            else:
                pieces.append([i])
        out: list[Found] = []
        for piece in pieces:
            single = [(i, i + 1, found) for i in piece if (found := self.classify(lines[i]))]
            if len(piece) > 1:
                whole = self.classify(joined(lines[piece[0] : piece[-1] + 1]))
                if whole and (whole[0] != "unknown" or all(f[2][0] == "unknown" for f in single)):
                    single = [(piece[0], piece[-1] + 1, whole)]
            for found in single:
                while out and (both := self.one_sentence(lines, out[-1], found)):
                    out.pop()
                    found = both
                out.append(found)
        return out


def train(ordinary: list[str], seed: int = 0) -> Model:
    """Fits the classifier to variants of the templates and to ordinary paragraphs."""
    rng = random.Random(seed)
    ordinary = [*ORDINARY * 5, *ordinary]
    rows = [(0, grams(words_of(p))) for p in ordinary]
    known = TEMPLATES | {"unknown": OTHER_LICENCES}
    make = lambda: [(CLASSES.index(f), grams(words_of(variant(t, rng)))) for f, ts in known.items() for t in ts for _ in range(VARIANTS)]
    notices, held_out = make(), make()
    everyday = {w for w in "a an the of to in is it its and or by with for at on be as this that may not you can are from any under".split()}
    own = {w for _, g in notices for w in g if " " not in w and w not in everyday}
    features = sorted({g for _, gs in notices for g in gs if own & set(g.split())})
    number = {g: i for i, g in enumerate(features)}
    data = rows + notices
    at_row, at_column = zip(*[(r, number[g]) for r, (_, gs) in enumerate(data) for g in gs if g in number])
    at_row, at_column = np.array(at_row), np.array(at_column)
    labels = np.array([c for c, _ in data])
    balance = 1 / np.bincount(labels, minlength=len(CLASSES))[labels]
    target = np.eye(len(CLASSES))[labels]
    weights, bias = np.zeros((len(features), len(CLASSES))), np.zeros(len(CLASSES))
    for _ in range(300):
        score = np.zeros((len(data), len(CLASSES)))
        np.add.at(score, at_row, weights[at_column])
        score = np.exp(score + bias - (score + bias).max(axis=1, keepdims=True))
        error = (score / score.sum(axis=1, keepdims=True) - target) * balance[:, None]
        step = np.zeros_like(weights)
        np.add.at(step, at_column, error[at_row])
        weights -= 0.5 * (step + 1e-4 * weights)
        bias -= 0.5 * error.sum(axis=0)
    templates = {f: [grams(words_of(t)) for t in ts] for f, ts in known.items()}
    wordings = set().union(*(g for gs in templates.values() for g in gs), *(grams(words_of(t)) for t in WHOLE_NOTICES))
    wordings = frozenset(g for g in wordings if g.count(" ") == 2 and set(g.split()) - everyday)
    model = Model(dict(zip(features, weights)), bias, frozenset(own), np.zeros(len(CLASSES)), templates, wordings)
    reached = [[] for _ in CLASSES]
    for label, found in held_out:
        reached[label].append(model.probabilities(found)[label])
    model.limits = np.array([0.5, *[min(0.9, float(np.quantile(r, MISSED))) for r in reached[1:]]])
    return model


FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("line", T.IntegerType()),
            T.StructField("family", T.StringType()),
            T.StructField("probability", T.DoubleType()),
            T.StructField("likeness", T.DoubleType()),
            T.StructField("notice", T.StringType()),
        ]
    )
)


def scan(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """One row for each licence notice: the other columns, line number, family, probability, likeness, notice."""

    def prepare():
        def notices(whole: str | None) -> list[dict]:
            out, lines = [], (whole or "").split("\n")
            for first, end, found in model.notices(whole):
                notice = lines[first] if end == first + 1 else joined(lines[first:end])
                out.append(dict(zip(("line", "family", "probability", "likeness", "notice"), (first, *found, notice))))
            return out

        def compute(texts: pa.Array) -> list[pa.Array]:
            fields = [("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64()), ("notice", pa.string())]
            return [pa.array([notices(t.as_py()) for t in texts], pa.list_(pa.struct(fields)))]

        return compute

    found = add_from_text(docs, text, prepare, [T.StructField("_found", FOUND)])
    others = [c for c in found.columns if c not in ("_found", *FOUND.elementType.names)]
    return found.select(*others, F.inline("_found"))
