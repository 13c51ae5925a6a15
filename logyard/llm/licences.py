"""Find licence notices inside documents by likeness to known wordings.

Texts and templates are reduced to lower-case letters and digits and compared by the Dice
coefficient of their word pairs, so line breaks, comment signs and small changes don't matter.
A stretch of text whose size differs too much from a template's can't be alike enough, and a text
with too few of a template's word pairs can't hold it: both are passed over without comparing.

Licences of one family differ in a word or a number only ("Lesser", "version 2"), which likeness
hardly notices. A stretch therefore also has to agree with its template in all such marks.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from logyard.llm.tables import add_from_text, free_name, read_table
from logyard.llm.words import FOLDED_VALUES, combine, split_words

LEAST_LIKENESS = 0.8

#: Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
        " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
        ' an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for'
        " the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
        " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
        " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
        " materials provided with the distribution.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("CC0-1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use'
        " this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.mozilla.org/MPL/",
    ),
    (
        "CDDL-1.0",
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the"
        ' "License"). You may not use this file except in compliance with the License.',
    ),
    ("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " v1.0 which accompanies this distribution, and is available at",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
        " liable for any damages arising from the use of this software. Permission is granted to anyone to use this"
        " software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
]


def gnu_wordings() -> list[tuple[str, str]]:
    """Notices of the GNU licences, with and without later versions; a notice without a version allows all."""
    kinds = [
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "Library General Public License", ("2.0",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "Affero General Public License", ("3.0",)),
    ]
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    by = "as published by the Free Software Foundation"
    out = []
    for short, name, versions in kinds:
        out.append((f"{short}-{versions[0]}-or-later", f"This work is licensed under the GNU {name}."))
        for full in versions:
            v, only = full.removesuffix(".0"), f"{short}-{full}-only"
            later = f"either version {v} of the License, or (at your option) any later version."
            out += [
                (f"{short}-{full}-or-later", f"{free} {name} {by}, {later}"),
                (only, f"{free} {name} {by}, version {v} of the License."),
                (only, f"{free} {name} version {v} {by}."),
                *((only, f"This work is {how} under the GNU {name}, version {v}.") for how in ("licensed", "distributed", "released")),
                (only, f"This work is licensed under the GNU {name} v{full}."),
                (only, f"This work is licensed under the GNU {name} v{v}."),
                (only, f"Licensed under the {short}v{v}."),
                (only, f"Licensed under the GNU {short}v{v}."),
            ]
    document = "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation"
    for v in ("1.1", "1.2", "1.3"):
        out.append((f"GFDL-{v}-only", f"{document} License, Version {v}"))
        out.append((f"GFDL-{v}-or-later", f"{document} License, Version {v} or any later version {by.removeprefix('as ')}"))
    return out


def creative_commons_wordings() -> list[tuple[str, str]]:
    """Notices of all Creative Commons licences that ask for attribution, under their names of the time."""
    ports = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
    names = [{"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}]
    older = [{"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivs"}, {"NC": "Noncommercial", "SA": "Share Alike", "ND": "No Derivative Works"}]
    out = []
    for terms in ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")):
        code = "-".join(("BY", *terms))
        for version, port in ports.items():
            out.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}."))
            for full in dict.fromkeys("-".join(("Attribution", *(n[t] for t in terms))) for n in (names if version == "4.0" else older)):
                out.append((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {full} {version} {port} License."))
    return out


TEMPLATES += gnu_wordings() + creative_commons_wordings()

#: What tells licences of one family apart, in lower-case words parted by single spaces.
MARKS = {
    "affero": r"\baffero\b",
    "lesser": r"\blesser\b",
    "library": r"\blibrary general\b",
    "later": r"\b(?:or|any) (?:later|newer)\b",
    "non-commercial": r"\b(?:nc|non ?commercial)\b",
    "share alike": r"\b(?:sa|share ?alike)\b",
    "no derivatives": r"\b(?:nd|no ?deriv[a-z]*)\b",
}
_VERSION = re.compile(r"v(?:ersion)? ?(\d+(?: \d)?)\b|\b(\d+ \d)\b|\b(\d) clause\b")
#: How a notice goes on after its name, or after its version.
_VERSION_NEXT = re.compile(r" v(?:ersion)? ?\d+(?: \d)?\b| \d+ \d\b")
_LATER_NEXT = re.compile(r"(?: of the licen[sc]e)?(?: or| and)(?: at your option)?(?: any)? (?:later|newer)\b")

NOTICE = StructType(
    [
        StructField("licence", StringType()),
        StructField("likeness", DoubleType()),
        StructField("start", LongType()),
        StructField("notice", StringType()),
    ]
)

_GAP = np.ones(256, bool)
for _a, _b in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _GAP[_a:_b] = False


def dice(a: Counter, b: Counter) -> float:
    """Twice the common word pairs over all of both, repeats counted."""
    return 2 * sum((a & b).values()) / max(1, a.total() + b.total())


def plain(text: str) -> str:
    """Lower-case words, with a single space for all that parts them."""
    return re.sub(r"[\x00-\x2f:-@\[-`{-\x7f]+", " ", text.lower())


def marks(words: str) -> set[str]:
    """The marks and version numbers in a plain text; 2.0 is 2."""
    versions = {"".join(found).removesuffix(" 0") for found in _VERSION.findall(words)}
    return versions | {name for name, pattern in MARKS.items() if re.search(pattern, words)}


@dataclass
class Template:
    licence: str
    pairs: Counter
    marks: set[str]

    def licence_of(self, notice: str, after: str) -> str | None:
        """The licence that a notice like the template names, given the text after it; None if it is a relative's."""
        words, following = plain(notice), plain(after)
        version = _VERSION_NEXT.match(following)
        if marks(words + (version[0] if version else "")) != self.marks:
            return None
        if self.licence.endswith("-only") and (after.startswith("+") or _LATER_NEXT.match(following)):
            return self.licence.removesuffix("only") + "or-later"
        return self.licence

    def stretches(self, at: np.ndarray, least: float) -> list[tuple[int, int]]:
        """Ranges (of word pairs) that begin and end with one of the template's pairs, lie at ``at``,
        and could reach ``least``: for each beginning the best end."""
        n = self.pairs.total()
        longest = int(n * (2 - least) / least)
        out = []
        for i, begin in enumerate(at):
            ends = at[i : np.searchsorted(at, begin + longest)]
            score = 2 * np.arange(1, len(ends) + 1) / (ends - begin + 1 + n)
            if score.max() >= least:
                out.append((int(begin), int(ends[score.argmax()]) + 1))
        return out


class Scanner:
    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_LIKENESS):
        t = split_words(pa.array([text for _, text in templates]), _GAP)
        hashes = t.hashes(FOLDED_VALUES)
        self.least = least
        self.templates = [
            Template(name, Counter(combine(hashes[a:b], 2).tolist()), marks(plain(text)))
            for (name, text), a, b in zip(templates, t.first, t.first[1:])
        ]
        self.pairs = np.unique(np.array([p for x in self.templates for p in x.pairs], np.uint64))
        self.member = np.array([np.isin(self.pairs, np.array(list(x.pairs), np.uint64)) for x in self.templates])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.pairs >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, texts: pa.Array) -> list[list[dict]]:
        """The notices in each text, in order and without overlap, the likest first to be chosen."""
        t = split_words(texts, _GAP)
        pairs = combine(t.hashes(FOLDED_VALUES), 2)
        at = np.flatnonzero(self.maybe[(pairs >> np.uint64(44)).astype(np.int64)])
        which = np.minimum(np.searchsorted(self.pairs, pairs[at]), len(self.pairs) - 1)
        text = np.searchsorted(t.first, at, "right") - 1
        real = (self.pairs[which] == pairs[at]) & (at + 1 < t.first[1:][text])
        at, which, text = at[real], which[real], text[real]
        found: dict[int, list] = {}
        for template, member in zip(self.templates, self.member):
            mine = member[which]
            needed = template.pairs.total() * self.least / (2 - self.least)
            for i in np.flatnonzero(np.bincount(text[mine], minlength=len(t)) >= needed):
                for a, b in template.stretches(at[mine & (text == i)], self.least):
                    likeness = dice(Counter(pairs[a:b].tolist()), template.pairs)
                    if likeness < self.least:
                        continue
                    end = t.ends[b]
                    notice, after = (t.data[x:y].tobytes().decode("utf-8", "ignore") for x, y in ((t.starts[a], end), (end, min(end + 80, t.offsets[i + 1]))))
                    licence = template.licence_of(notice, after)
                    if licence:
                        found.setdefault(int(i), []).append((-likeness, a - b, a, b, licence))
        out: list[list[dict]] = [[] for _ in range(len(t))]
        for i, notices in found.items():
            taken: list[tuple] = []
            for notice in sorted(notices):
                if all(notice[3] < a or b < notice[2] for _, _, a, b, _ in taken):
                    taken.append(notice)
            for likeness, _, a, b, licence in sorted(taken, key=lambda x: x[2]):
                before, notice = (t.data[x:y].tobytes().decode() for x, y in ((t.offsets[i], t.starts[a]), (t.starts[a], t.ends[b])))
                out[i].append({"licence": licence, "likeness": -likeness, "start": len(before), "notice": notice})
        return out


def add_notices(docs: DataFrame, name: str, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_LIKENESS) -> DataFrame:
    """Append the licence notices of each text as an array of structs; null and empty texts have none."""
    scan = Scanner(templates, least)
    kind = pa.list_(pa.struct([("licence", pa.string()), ("likeness", pa.float64()), ("start", pa.int64()), ("notice", pa.string())]))
    return add_from_text(docs, name, ArrayType(NOTICE), lambda batch: pa.array(scan(batch.column("text")), kind))


def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in every document: the licence, its likeness to the template, and where
    in the text (counted in characters) it stands."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    name = free_name(docs, "notices")
    return add_notices(docs, name).select("doc_id", F.explode(name).alias("found")).select("doc_id", "found.*")
