"""Finds license notices in documents, with their coverage and position.

The notices are short, so an index of their fingerprints goes to every task.
A fingerprint is the least hash among neighbouring runs of words. Where a
document has one too, the document's words around it are aligned with the
notice's within a band, which allows for words left out, added or changed.
Only the words that tell a license from others, such as its name and version,
must all be there, with none between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
RUN = 3  # words of a fingerprint
WINDOW = 2  # neighbouring runs of which one becomes a fingerprint
BAND = 4  # words that the alignment may drift to either side
MIN_COVERAGE = 0.75

# The variants of a license share most of their words. Those in braces tell it apart and must stand in a text as they are.
BSD_HEAD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CLAUSES = (
    f"{BSD_HEAD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "{Redistributions in binary form must reproduce} the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
MIT_HEAD = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
ISC_HEAD = "Permission to use, copy, modify, and/or {distribute this software for any purpose with or without fee} is hereby granted"


def versioned(name: str, version: str) -> list[str]:
    """Usual ways to write a license's name with its version."""
    return [f"{name}, version {version}", f"{name}, v. {version}", f"{name} v{version}", f"{name} {version}"] if version else [name]


def gnu_notices(title: str, short: str, version: str) -> list[str]:
    names = [*versioned(f"GNU {title}", version), *versioned(f"GNU {short}", version)]
    notices = [f"{start} the {{{name}}}." for name in names for start in ("Licensed under", "This work is licensed under")]
    published = f"it under the terms of the {{GNU {title}}} as published by the Free Software Foundation"
    return [*notices, f"{published}, either {{version {version}}} of the License" if version else published]


def creative_commons_notices(terms: str, version: str) -> list[str]:
    titles = {"BY": ["Attribution"], "NC": ["NonCommercial"], "SA": ["ShareAlike", "Share Alike"], "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"]}
    names = [""]
    for term in terms.split("-"):
        names = [f"{name}-{title}".strip("-") for name in names for title in titles[term]]
    if not version:
        return [f"Licensed under {{CC {terms}}}.", *(f"This work is licensed under a {{Creative Commons {name} License}}." for name in names)]
    kind = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    notices = [f"This work is licensed under a Creative Commons {{{name} {version}}} {kind} License." for name in names]
    return [f"Licensed under {{CC {terms} {version}}}.", *notices, *(f"This work is licensed under a Creative Commons {{{name} License {version}}}." for name in names)]


# Usual notices by SPDX identifier; by its beginning where a notice leaves the variant or version open.
NOTICES = {
    "Apache-2.0": [
        *(f"Licensed under the {{{name}}}." for name in versioned("Apache License", "2.0")),
        "Released under the {Apache 2.0 License}.",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with the License.',
    ],
    "Apache-1.1": [BSD_CLAUSES + " {The end-user documentation included with the redistribution}"],
    "MIT": ["Released under the {MIT License}.", MIT_HEAD + "{to deal in the Software without restriction}"],
    "MIT-0": [
        "Released under the {MIT No Attribution License}.",
        "Released under the {MIT-0 License}.",
        MIT_HEAD + "{to deal in the Software without restriction}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished {to do so. THE SOFTWARE IS PROVIDED}",
    ],
    "NCSA": [MIT_HEAD + "{to deal with the Software without restriction}"],
    "BSD": ["Released under the {BSD License}.", f"{{{BSD_HEAD[:44]}}}{BSD_HEAD[44:]}"],
    "BSD-2-Clause": [*(f"Released under the {{{name} License}}." for name in ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")), BSD_CLAUSES],
    "BSD-3-Clause": [
        *(f"Released under the {{{name} License}}." for name in ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD")),
        BSD_CLAUSES + " {Neither the name of} the copyright holder nor the names of its contributors",
        BSD_CLAUSES + " {The name of the author may not be used} to endorse or promote products",
        BSD_CLAUSES + " {The names of its contributors may not be used} to endorse or promote products",
    ],
    "BSD-4-Clause": [BSD_CLAUSES + " {All advertising materials mentioning features or use} of this software must display the following acknowledgement"],
    "MPL-2.0": [f"This Source Code Form is subject to the terms of the {{{name}}}." for name in versioned("Mozilla Public License", "2.0")],
    "MPL-1.1": [f"The contents of this file are subject to the {{{name}}}" for name in versioned("Mozilla Public License", "1.1")],
    **{
        f"EPL-{version}": [f"made available under the terms of the {{{name}}}" for name in versioned("Eclipse Public License", version)]
        for version in ("1.0", "2.0")
    },
    "BSL-1.0": [
        *(f"Distributed under the {{{name}}}." for name in versioned("Boost Software License", "1.0")),
        "Permission is hereby granted, free of charge, to any person {or organization obtaining a copy of the software and accompanying documentation} covered by this license",
    ],
    "Unlicense": ["This is {free and unencumbered software} released into the public domain."],
    "ISC": [ISC_HEAD],
    "0BSD": [ISC_HEAD + '. {THE SOFTWARE IS PROVIDED} "AS IS"'],
    "CC0-1.0": ["Licensed under {CC0 1.0}.", "This work is licensed under a Creative Commons {CC0 1.0} Universal License."],
}
GNU_LICENSES = [
    ("GPL", "General Public License", ["", "1", "2", "3"]),
    ("LGPL", "Lesser General Public License", ["", "2.1", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("AGPL", "Affero General Public License", ["", "3"]),
]
NOTICES |= {f"{short}-{float(version)}" if version else short: gnu_notices(title, short, version) for short, title, versions in GNU_LICENSES for version in versions}
NOTICES |= {
    f"CC-{terms}-{version}".strip("-"): creative_commons_notices(terms, version)
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0")
}

# Titles of whole license texts. Their dates, or the line below, tell them from a mention in prose.
TITLES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions"],
    "EPL-1.0": ["Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM"],
    "EPL-2.0": ["Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "MIT": ["MIT License Copyright", "MIT License (MIT) Copyright"],
    "ISC": ["ISC License Copyright"],
    "BSD-2-Clause": ["BSD 2-Clause License Copyright"],
    "BSD-3-Clause": ["BSD 3-Clause License Copyright"],
}
# A title or a tag with the identifier must stand in a text as it is.
NOTICES = {name: [*texts, *(f"{{{whole}}}" for whole in (f"SPDX-License-Identifier: {name}", *TITLES.get(name, ())))] for name, texts in NOTICES.items()}


def fingerprints(words: list[int]) -> dict[int, tuple[int, ...]]:
    """Positions and runs of the winnowed fingerprints of a row of word numbers."""
    runs = [tuple(words[i : i + RUN]) for i in range(len(words) - RUN + 1)]
    kept = (min(range(i, min(i + WINDOW, len(runs))), key=lambda j: (hash(runs[j]), j)) for i in range(max(1, len(runs) - WINDOW + 1)) if runs)
    return {i: runs[i] for i in kept}


def aligned(notice: list[int], words: list[int], shift: int) -> tuple[int, int, int]:
    """Matched words, first and last word of the best banded alignment.

    Word i of the notice may match words i + shift - BAND to i + shift + BAND.
    """
    # best[j]: most matches so far with the last one at or before word j, with its span
    best: dict[int, tuple[int, int, int]] = {}
    top = (0, 0, 0)
    for i, word in enumerate(notice):
        row: dict[int, tuple[int, int, int]] = {}
        left = (0, 0, 0)
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            here = max(left, best.get(j, (0, 0, 0)), key=lambda x: (x[0], x[1]))
            if words[j] == word:
                n, first, _ = best.get(j - 1, (0, 0, 0))
                if n + 1 > here[0]:
                    here = (n + 1, first if n else j, j)
            row[j] = left = here
            if here[0] > top[0]:
                top = here
        best = row
    return top


def stands_near(part: list[int], words: list[int], place: int) -> bool:
    """Whether ``part`` is in ``words`` without a gap, as far from ``place`` as an alignment may drift."""
    return any(words[j : j + len(part)] == part for j in range(max(0, place - BAND), place + BAND + 1))


class NoticeIndex:
    """Notices as word numbers, and an index from each run of their words to its places."""

    def __init__(self, notices: dict[str, list[str]]):
        self._numbers: dict[str, int] = {}
        self._notices: list[tuple[str, list[int], list[tuple[int, list[int]]]]] = []
        self._places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for name, texts in notices.items():
            for text in texts:
                words: list[int] = []
                telling = []  # places and words of the parts in braces
                for i, part in enumerate(re.split("[{}]", text.lower())):
                    own = [self._numbers.setdefault(w, len(self._numbers) + 1) for w in WORDS.findall(part)]
                    if i % 2:
                        telling.append((len(words), own))
                    words += own
                for i in fingerprints(words):
                    self._places[tuple(words[i : i + RUN])].append((len(self._notices), i))
                self._notices.append((name, words, telling))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, coverage, start and end (in characters) of each notice in a text, best first where they overlap."""
        # Words of no notice are 0: most texts have no run without them.
        words = [self._numbers.get(w.lower(), 0) for w in WORDS.findall(text)]
        places = {(n, j - i) for j in self._runs(words) for n, i in self._places.get(tuple(words[j : j + RUN]), ())}
        found = []
        for n, shift in places:
            name, notice, telling = self._notices[n]
            if not all(stands_near(own, words, i + shift) for i, own in telling):
                continue
            matched, first, last = aligned(notice, words, shift)
            if matched >= MIN_COVERAGE * len(notice):
                found.append((-matched, -matched / len(notice), first, last, name))
        taken: list[tuple[str, float, int, int]] = []
        for _, coverage, first, last, name in sorted(found):
            if all(last < a or first > b for _, _, a, b in taken):
                taken.append((name, -coverage, first, last))
        spans = [m.span() for m in WORDS.finditer(text)] if taken else []
        return [(name, coverage, spans[first][0], spans[last][1]) for name, coverage, first, last in sorted(taken, key=lambda x: x[2])]

    @staticmethod
    def _runs(words: list[int]) -> Iterator[int]:
        """Starts of runs that consist of notices' words alone."""
        length = 0
        for i, word in enumerate(words):
            length = length + 1 if word else 0
            if length >= RUN:
                yield i - RUN + 1


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row for each notice in a document: doc_id, license, coverage, start and end in characters.

    Documents without text or notice have no row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text for hit in index.find(text)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, "doc_id long, license string, coverage double, start long, end long")
