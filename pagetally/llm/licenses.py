"""The licence of every file of a tree: its own notice, or the nearest folder's licence file.

A notice is looked for in every line and paragraph of a text.  Passages and templates are
TF-IDF vectors of their words, and a passage has the licence of the template with the highest
cosine, if that is high enough.  Words are weighed by how few templates hold them, so the
result for a file never depends on which other files are scanned with it.

A file without a notice inherits the licence found in the licence file of its own folder, or
else of the nearest folder above that has one.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.storage import stored
from pagetally.llm.words import portions, text_bytes, word_edges, word_hashes

# Usual notices and opening paragraphs of public licences, by SPDX name.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:"
)
_BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission."
)
_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "General Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("AGPL-3.0", _GNU.format("program", "Affero", "3")),
    ("LGPL-3.0", _GNU.format("program", "Lesser", "3")),
    ("LGPL-3.0", _GNU.format("library", "Lesser", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser", "2.1")),
    ("LGPL-2.1", _GNU.format("program", "Lesser", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CLAUSES),
    ("BSD-3-Clause", _BSD_NAMES),
    ("BSD-3-Clause", _BSD + _BSD_CLAUSES + _BSD_NAMES),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and "
        "neighboring rights to this software to the public domain worldwide. This software is "
        "distributed without any warranty.",
    ),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
)
# A text that holds a passage of the first licence and one of the second has the first.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}
SPDX = (
    r"SPDX-License-Identifier:[ \t]*(?P<name>\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
    r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)"
)
LICENSE_FILE = r"(?i)^(un)?licen[sc]e|^copying"
# Names that only licence texts have, no source files such as license.py.
LICENSE_TEXT = r"(?i)^((un)?licen[sc]e|copying)([-_](\w|[-+]|\.\d)*)?(\.(txt|md|rst|html?|lesser|lib|mit|bsd|apache))?$"
SHARES = 32

_NEWLINE = 10
_PLAIN = np.array(
    [x if x >= 128 or x == _NEWLINE or chr(x).isalnum() else 32 for x in range(256)], np.uint8
)


class Passages(NamedTuple):
    """All words of some texts, and the lines and paragraphs that they form."""

    words: np.ndarray
    first: np.ndarray
    end: np.ndarray
    text: np.ndarray


def passages(texts: pa.Array) -> Passages:
    """Every line with words, and every run of several such lines without an empty one between.

    Words are letters and digits only, so comment marks and punctuation play no part.
    """
    data, bounds = text_bytes(texts)
    data = _PLAIN[data]
    starts, ends, _ = word_edges(data, bounds)
    text = np.searchsorted(bounds, starts, "right") - 1
    line = np.searchsorted(np.flatnonzero(data == _NEWLINE), starts)
    steps, turns = np.diff(line, prepend=-9), np.diff(text, prepend=-9) != 0
    lines = np.flatnonzero((steps > 0) | turns)
    blocks = np.flatnonzero((steps > 1) | turns)
    line_ends = np.append(lines, len(starts))[1:]
    block_ends = np.append(blocks, len(starts))[1:]
    several = ~np.isin(block_ends, line_ends[np.isin(lines, blocks)])
    first = np.concatenate([lines, blocks[several]])
    end = np.concatenate([line_ends, block_ends[several]])
    return Passages(word_hashes(data, starts, ends), first, end, text[first])


class Matcher:
    """TF-IDF vectors of templates, to be compared with passages."""

    def __init__(self, templates: Iterable[tuple[str, str]], least: float):
        self.names, texts = zip(*templates, strict=True)
        self.least = least
        data, bounds = text_bytes(pa.array(texts))
        starts, ends, ranges = word_edges(_PLAIN[data], bounds)
        self.known, codes = np.unique(word_hashes(_PLAIN[data], starts, ends), return_inverse=True)
        counts = np.zeros((len(texts), len(self.known)))
        np.add.at(counts, (np.repeat(np.arange(len(texts)), np.diff(ranges)), codes), 1)
        self.weights = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
        self.other = 1 + np.log(1 + len(texts))
        self.vectors = counts * self.weights
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True)

    def cosines(self, words: np.ndarray) -> np.ndarray:
        """The cosine of one passage with every template."""
        own, counts = np.unique(words, return_counts=True)
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        shared = self.known[at] == own
        values = counts * np.where(shared, self.weights[at], self.other)
        return self.vectors[:, at[shared]] @ values[shared] / np.linalg.norm(values)

    def possible(self, found: Passages) -> np.ndarray:
        """Passages that can reach the least cosine, going by their share of unknown words alone."""
        at = np.minimum(np.searchsorted(self.known, found.words), len(self.known) - 1)
        shared = self.known[at] == found.words
        known = np.concatenate([[0], np.cumsum(np.where(shared, self.weights[at], 0))])
        unknown = np.concatenate([[0], np.cumsum(~shared)])
        inside = known[found.end] - known[found.first]
        outside = (unknown[found.end] - unknown[found.first]) * self.other**2
        return np.flatnonzero(
            (inside > 1e-6) & (inside**2 * (1 - self.least**2) + 1e-6 >= self.least**2 * outside)
        )

    def best(self, texts: pa.Array) -> tuple[list[str | None], list[float | None]]:
        """Each text's licence and cosine, ties to the earlier template; None without a notice."""
        names, scores = [None] * len(texts), [None] * len(texts)
        found = passages(texts)
        for i in self.possible(found):
            cosines = self.cosines(found.words[found.first[i] : found.end[i]])
            top, text = int(np.argmax(cosines)), found.text[i]
            score = min(1.0, round(float(cosines[top]), 9))
            name, old = self.names[top], names[text]
            if score < self.least or (old and EXTENDS.get(old) == name):
                continue
            if score > (scores[text] or 0) or (old and EXTENDS.get(name) == old):
                names[text], scores[text] = name, score
        return names, scores


def notice(text: str | Column, templates: Iterable[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> Column:
    """The licence that a text's own notice names, and its cosine; both null without a notice.

    An SPDX-License-Identifier line counts before all else, as it is written, with a cosine of 1.
    """
    matcher = Matcher(templates, least)

    def notices(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in portions(texts):
            own_names, own_scores = matcher.best(part)
            for i, stated in enumerate(pc.extract_regex(part, SPDX).to_pylist()):
                if stated and stated["name"]:
                    own_names[i], own_scores[i] = stated["name"], 1.0
            names += own_names
            scores += own_scores
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["license", "score"]
        )

    return F.arrow_udf(notices, "license string, score double")(text)


def _with_folder_license(rows: DataFrame, licensed: DataFrame, folder: str, how: str) -> DataFrame:
    """rows joined with licensed on a folder; rows of one folder are spread over many tasks."""
    spread = licensed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    own = F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)).cast("int")
    return (
        rows.withColumn("share", own)
        .join(spread.withColumnRenamed("folder", folder), [folder, "share"], how)
        .drop("share")
    )


def file_licenses(
    files: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, least: float = 0.8
) -> DataFrame:
    """(doc_id, path, license, score, license_path) for every row of files (doc_id, path, text).

    license_path is the file whose notice counts: the file itself, or the licence file that it
    inherits from.  Of several licence files in a folder, the one with the highest cosine counts,
    ties to the smaller licence name, then path.  A licence file that matches no template ends
    the inheritance: files below it have its path, and a null licence and score.  Files without a notice or a licensed folder
    above them have nulls, and so do null or empty texts there.  A file without a path can only
    have its own notice.  Repeated rows stay; other columns of files are not read.
    """
    scanned = files.select("doc_id", "path", notice("text", templates, least).alias("found"))
    name = F.substring_index("path", "/", -1)
    own = stored(
        scanned.select(
            "doc_id",
            "path",
            "found.*",
            F.left("path", F.greatest(F.length("path") - F.length(name) - 1, F.lit(0))).alias("folder"),
        ),
        "own-licenses",
    )
    first = F.min(F.struct(F.coalesce(-F.col("score"), F.lit(1.0)).alias("order"), "license", "path"))
    licensed = (
        own.where(name.rlike(LICENSE_TEXT) | (name.rlike(LICENSE_FILE) & F.col("license").isNotNull()))
        .groupBy("folder")
        .agg(first.alias("given"))
    )
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = own.where("license is null and folder is not null").select("folder").distinct()
    inherited = (
        _with_folder_license(folders.select("folder", F.explode(F.array_distinct(above)).alias("above")), licensed, "above", "inner")
        .groupBy("folder")
        .agg(F.max_by("given", F.length("above")).alias("given"))
    )
    has_own = F.col("license").isNotNull()
    return _with_folder_license(own, inherited, "folder", "left").select(
        "doc_id",
        "path",
        F.when(has_own, F.col("license")).otherwise(F.col("given.license")).alias("license"),
        F.when(has_own, F.col("score")).when(F.col("given.license").isNotNull(), -F.col("given.order")).alias("score"),
        F.when(has_own, F.col("path")).otherwise(F.col("given.path")).alias("license_path"),
    )
