"""Licence scan: passages of a text that match a licence template.

Text and templates are compared as sequences of word pairs by the Dice coefficient:
twice the pairs in common over the pairs of both. A passage can only reach the
threshold if its size lies within fixed bounds of the template's and enough of its pairs
occur in the template, which rules out nearly all passages before any is compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .batches import add_columns
from .words import words_of

MIN_DICE = 0.8

#: Licence identifiers with the notices and texts that state them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Licensed under the MIT License."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
]

_BSD = next(text for name, text in TEMPLATES if name == "BSD-2-Clause")
_NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
TEMPLATES += [("BSD-3-Clause", _BSD + _NO_ENDORSEMENT), ("BSD-4-Clause", _BSD + _ADVERTISING + _NO_ENDORSEMENT)]

#: Notices that differ only in the licence's name and version.
for _name, _title, _versions in [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
]:
    for _version in _versions:
        _id = f"{_name}-{_version}" if "." in _version else f"{_name}-{_version}.0"
        TEMPLATES += [
            (_id, f"This work is licensed under the {_title}, version {_version}."),
            (
                _id,
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} as published by "
                f"the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
            ),
            (
                _id,
                f"This program is free software; you can redistribute it and/or modify it under the terms of the {_title} as published by "
                f"the Free Software Foundation; version {_version} of the License.",
            ),
        ]
for _name, _title, _versions in [("EPL", "Eclipse Public License", ["1.0", "2.0"]), ("MPL", "Mozilla Public License", ["1.1", "2.0"])]:
    TEMPLATES += [(f"{_name}-{v}", f"This work is licensed under the {_title}, version {v}.") for v in _versions]
for _terms, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _scope in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        TEMPLATES += [
            (f"CC-{_terms}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License."),
            (f"CC-{_terms}-{_version}", f"Licensed under CC {_terms} {_version}."),
        ]

#: Full texts, one file per licence.
TEMPLATES += [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


class Scanner:
    """Templates as counted word pairs, with an index from each pair to the templates that hold it."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float) -> None:
        self.min_dice = min_dice
        self.names = [name for name, _ in templates]
        self.pairs = []
        self.index: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        for k, (_, text) in enumerate(templates):
            words = words_of(text.encode())
            self.pairs.append(Counter(zip(words, words[1:])))
            for pair in self.pairs[k]:
                self.index[pair].append(k)

    def passages(self, text: bytes | None) -> list[tuple[int, int, str, float]]:
        """``(start, end, licence, dice)`` in words: the best matches that don't overlap, in text order."""
        words = words_of(text)
        known = self.index
        hits = [(i, pair) for i, pair in enumerate(zip(words, words[1:])) if pair in known]
        by_template: dict[int, list[tuple[int, tuple[bytes, bytes]]]] = defaultdict(list)
        for hit in hits:
            for k in known[hit[1]]:
                by_template[k].append(hit)
        found = [match for k, own in by_template.items() for match in self._matches(k, own)]
        chosen: list[tuple[int, int, str, float]] = []
        for dice, start, end, k in sorted(found, key=lambda m: (-m[0], m[1] - m[2], m[1], m[3])):
            if all(end <= a or start >= b for a, b, *_ in chosen):
                chosen.append((start, end, self.names[k], dice))
        return sorted(chosen)

    def _matches(self, k: int, hits: list[tuple[int, tuple[bytes, bytes]]]):
        """For each hit the best passage that starts there and reaches the threshold."""
        template = self.pairs[k]
        size = template.total()
        # dice = 2c / (size + m) with c common pairs in a passage of m >= c pairs.
        need = max(1, ceil(self.min_dice * size / (2 - self.min_dice) - 1e-9))
        if len(hits) < need or (Counter(pair for _, pair in hits) & template).total() < need:
            return
        most_pairs = size * (2 - self.min_dice) / self.min_dice + 1e-9
        at = np.array([i for i, _ in hits])
        places: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        # A hit is in common with the template unless the passage already holds the pair as often as the template does.
        full = np.full(len(hits), -1)
        for j, (_, pair) in enumerate(hits):
            own, most = places[pair], template[pair]
            if len(own) >= most:
                full[j] = own[-most]
            own.append(j)
        ends = np.searchsorted(at, at + most_pairs - 1, "right")
        for a in np.flatnonzero(ends - np.arange(len(hits)) >= need).tolist():
            first, end = int(at[a]), int(ends[a])
            dice = 2 * np.cumsum(full[a:end] < a) / (size + at[a:end] - first + 1)
            best = len(dice) - 1 - int(np.argmax(dice[::-1]))
            if dice[best] >= self.min_dice:
                yield float(dice[best]), first, int(at[a + best]) + 2, k


PASSAGE = T.StructType().add("start", "integer").add("end", "integer").add("license", "string").add("dice", "double")


def find_licenses(
    docs: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """``docs`` with ``licenses`` in place of ``text_col``: matching passages as word ranges, ends exclusive.

    Case, punctuation and line breaks don't matter. Null and empty texts match nothing.
    """
    scanners: list[Scanner] = []

    def scan(texts):
        if not scanners:
            scanners.append(Scanner(templates, min_dice))
        return [[[dict(zip(PASSAGE.names, p)) for p in scanners[0].passages(t)] for t in texts]]

    return add_columns(docs, [F.col(text_col).cast("binary")], [T.StructField("licenses", T.ArrayType(PASSAGE))], scan, drop=(text_col,))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it states and the best match's coefficient."""
    found = find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda p: p["license"])))
    return found.select(
        "doc_id",
        F.array_join(names, ",").alias("license_ids"),
        F.size("licenses").cast("long").alias("n_passages"),
        F.array_max(F.transform("licenses", lambda p: p["dice"])).alias("dice"),
    )
