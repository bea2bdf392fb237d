"""Licences of files: from notices in their text, else from their folders.

Lines that speak of a licence, and runs of words as long as each known notice
wherever the lines break, are compared with the notices by the cosine of sparse
TF-IDF vectors. SPDX lines name their licence themselves. A file without a
notice takes the licence of the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening sentences and short notices of common licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License",
                     "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                     "the following disclaimer in the documentation and/or other materials provided with the distribution. "
                     "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1",
                "Mozilla Public License Version 1.1"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Eclipse Public License - v 2.0"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
                "Eclipse Public License - v 1.0"],
    "Artistic-2.0": ["Licensed under the Artistic License 2.0", "The Artistic License 2.0"],
    "ISC": ["ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Zlib": ["zlib License", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["CC0 1.0 Universal", "To the extent possible under law, the author has dedicated all copyright and related "
                "and neighboring rights to this work to the public domain worldwide"],
}
# Licences of the GNU family differ in a name, a version and a date.
for _spdx, _name, _version, _date in [
        ("GPL-1.0", "General", "1", "February 1989"), ("GPL-2.0", "General", "2", "June 1991"),
        ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.0", "Library General", "2", "June 1991"),
        ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General", "3", "19 November 2007")]:
    _name = f"GNU {_name} Public License"
    _grant = f"you can redistribute it and/or modify it under the terms of the {_name}"
    NOTICES[_spdx] = [
        f"This work is licensed under the {_name}, version {_version}", f"Licensed under the {_name}, version {_version}",
        f"{_name} Version {_version}, {_date}",
        f"{_grant} as published by the Free Software Foundation, either version {_version} of the License, "
        "or (at your option) any later version",
        f"{_grant} version {_version} as published by the Free Software Foundation"]
for _terms, _name in {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial",
                      "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in [("4.0", "International"), ("3.0", "Unported")]:
        NOTICES[f"CC-{_terms}-{_version}"] = [
            f"Licensed under CC {_terms} {_version}",
            f"This work is licensed under a Creative Commons Attribution{_name} {_version} {_scope} License",
            f"Creative Commons Attribution{_name} {_version} {_scope} Public License"]
# Every notice has one of these, so other lines need no comparison.
MARKS = ("licen", "permission", "redistribution", "unencumbered", "cc0", "dedicated")
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
MIN_COSINE = 0.7

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?([0-9](?:\.[1-9][0-9]*)?)(?:\.0)?")
_ID = r"\(*[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?\)*"
_SPDX = re.compile(rf"(?i)SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:and|or|with)[ \t]+{_ID})*)")


def versions(words: list[str]) -> set[str]:
    """Version numbers among ``words``, 2.0 as 2."""
    return {found[1] for found in map(_VERSION.fullmatch, words) if found}


class Notices:
    """TF-IDF vectors of the known notices."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        texts = [(name, _WORD.findall(text.lower())) for name, group in notices.items() for text in group]
        spread = Counter(word for _, words in texts for word in set(words))
        self.unknown = 1 + math.log(1 + len(texts))
        self.weight = {w: 1 + math.log((1 + len(texts)) / (1 + n)) for w, n in spread.items()}
        self.vectors = [(name, len(words), self.vector(words)) for name, words in texts]
        self.versions = [versions(words) for _, words in texts]
        self.names = {name.lower(): name for name in notices}
        # The same by word number; the last number stands for all unknown words.
        self.number = {w: k for k, w in enumerate(self.weight)}
        self.weights = np.array([*self.weight.values(), self.unknown])
        self.products = [np.array([*(known.get(w, 0.0) for w in self.weight), 0.0]) * self.weights
                         for _, _, known in self.vectors]

    def vector(self, words: list[str]) -> dict[str, float]:
        raw = {w: n * self.weight.get(w, self.unknown) for w, n in Counter(words).items()}
        length = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        return {w: v / length for w, v in raw.items()}

    def declared(self, text: str) -> str | None:
        """The licence that the SPDX lines of ``text`` name; several all apply."""
        found = []
        for expression in _SPDX.findall(text):
            plain = re.sub(r"(?i)(-only|-or-later|\+)$", "", expression).lower()
            found.append(self.names.get(plain, expression))
        found = list(dict.fromkeys(found))
        return " AND ".join(f"({e})" if " " in e and len(found) > 1 else e for e in found) or None

    def _match(self, words: list[str], notice: int) -> tuple[float, int, str]:
        """The cosine, 0 where other versions are named; of equal ones the longer notice says more."""
        own, (name, size, known) = self.vector(words), self.vectors[notice]
        if self.versions[notice] and self.versions[notice].isdisjoint(versions(words) or self.versions[notice]):
            return 0.0, size, name
        return round(sum(v * own.get(w, 0.0) for w, v in known.items()), 9), size, name

    def _closest_run(self, words: list[str], best: tuple[float, int, str]) -> tuple[float, int, str]:
        """``best``, or a closer match of a run of words that speaks of a licence."""
        numbers = np.array([self.number.get(w, len(self.number)) for w in words])
        marks = np.array([any(mark in w for mark in MARKS) for w in words])
        squares, marked = (np.concatenate([[0], np.cumsum(x)]) for x in (self.weights[numbers] ** 2, marks))
        for notice, products in enumerate(self.products):
            size = min(self.vectors[notice][1], len(words))
            dots = np.concatenate([[0], np.cumsum(products[numbers])])
            # Repeated words only make a vector longer, so no cosine is above this.
            most = (dots[size:] - dots[:-size]) / np.sqrt(squares[size:] - squares[:-size]) + 1e-6
            places = np.flatnonzero((most >= max(best[0], MIN_COSINE)) & (marked[size:] > marked[:-size]))
            for at in places[np.argsort(-most[places], kind="stable")]:
                if most[at] < best[0]:
                    break
                match = self._match(words[at:at + size], notice)
                best = max(best, match)
                if match[0] >= 1:
                    break
        return best

    def closest(self, text: str | None) -> tuple[str | None, float]:
        """The licence whose notice is most like a part of ``text``, and the
        cosine; without a licence, the cosine of the closest line."""
        lowered = (text or "").lower()
        if not any(mark in lowered for mark in MARKS):
            return None, 0.0
        if named := self.declared(text):
            return named, 1.0
        best = (0.0, 0, "")
        for line in lowered.split("\n"):
            if any(mark in line for mark in MARKS):
                words = _WORD.findall(line)
                best = max(best, *(self._match(words, k) for k in range(len(self.vectors))))
        best = self._closest_run(_WORD.findall(lowered), best)
        return (best[2], best[0]) if best[0] >= MIN_COSINE else (None, best[0])


def own_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per file: doc_id, path, and the licence its own text names."""
    def scan(texts: pd.Series) -> pd.DataFrame:
        known = Notices(notices)
        return pd.DataFrame([known.closest(t) for t in texts], columns=["licence", "cosine"])

    return (files.select("doc_id", "path", F.pandas_udf(scan, "licence string, cosine double")("text").alias("n"))
            .select("doc_id", "path", "n.*"))


def find_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per file: doc_id, path, licence, ``found_in`` and cosine.

    ``found_in`` is the file's own path, or the folder whose licence it takes;
    both it and the licence are null when there is none. Of several licence
    files in a folder the closest match counts, ties by name. Null texts name
    no licence; a null path lies in no folder. Repeated rows stay repeated.
    """
    scanned = own_licences(files, notices).checkpoint()
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    granted = (scanned.where(F.col("licence").isNotNull() & F.element_at(parts, -1).rlike(LICENCE_FILE))
               .groupBy(folder.alias("folder")).agg(F.max(F.struct("cosine", "licence"))["licence"].alias("given")))
    # Few folders are above many files: each is looked up once, not per file.
    bare = scanned.where("licence is null and path is not null").select(folder.alias("home")).distinct()
    above = F.transform(F.sequence(F.lit(0), F.size(F.split("home", "/"))),
                        lambda n: F.array_join(F.slice(F.split("home", "/"), F.lit(1), n), "/"))
    inherited = (bare.select("home", F.explode(F.array_distinct(above)).alias("folder")).join(granted, "folder")
                 .groupBy("home").agg(F.max_by(F.struct("folder", "given"), F.length("folder")).alias("from")))
    return (scanned.withColumn("home", F.when(F.col("licence").isNull(), folder)).join(inherited, "home", "left")
            .select("doc_id", "path", F.coalesce("licence", "from.given").alias("licence"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.folder")).alias("found_in"),
                    "cosine"))
