"""Licence notices and their inheritance, against a plain search of made-up file trees."""

import math
import re
from collections import Counter

import pytest

from pagetally.llm.licenses import TEMPLATES, file_licenses

# All texts and paths here are made up for the tests.
FILES = [
    ("LICENSE", "Released under the MIT License."),
    ("main.c", "int main() { return 0; }"),
    ("lib/a.c", None),
    ("lib/gpl/COPYING", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nand more text"),
    ("lib/gpl/deep/down/b.c", ""),
    ("lib/gplus/c.c", "a folder whose name only starts like a licensed one"),
    ("lib/gpl/d.c", "/*\n * Licensed under the Apache License, Version 2.0\n */\ncode"),
    ("docs/LICENSE.txt", "no licence is named here"),
    ("docs/e.md", "word " * 30000 + "\nLicensed under CC BY-NC 4.0."),
    ("docs/e.md", "word " * 30000 + "\nLicensed under CC BY-NC 4.0."),
    ("docs/f.md", "the license of this bicycle is under the seat"),
    (None, "This work is licensed under the GNU General Public License, version 2"),
    (None, "nothing"),
    ("two/LICENSE-MIT", "Released under the MIT License"),
    ("two/LICENSE-APACHE", "Licensed under the Apache License, Version 2.0"),
    ("two/g.c", "x"),
    (
        "wrapped.py",
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n"
        "# (at your option) any later version.\n#\n# More follows.",
    ),
]


def words(text):
    return re.findall(r"[0-9a-z]+", text.lower())


def brute_notice(text, least=0.8):
    templates = [(name, Counter(words(x))) for name, x in TEMPLATES]
    held = Counter(w for _, x in templates for w in x)
    weight = lambda w: 1 + math.log((1 + len(templates)) / (1 + held[w]))
    norm = lambda x: math.sqrt(sum((n * weight(w)) ** 2 for w, n in x.items()))
    best = (0.0, None)
    blocks, lines = [[]], (text or "").split("\n")
    for line in lines:
        blocks[-1].append(line) if words(line) else blocks.append([])
    for passage in lines + ["\n".join(x) for x in blocks]:
        own = Counter(words(passage))
        for name, x in templates if own else []:
            cosine = sum(own[w] * x[w] * weight(w) ** 2 for w in x) / norm(x) / norm(own)
            if cosine >= least and cosine > best[0] + 1e-9:
                best = (cosine, name)
    return best[1], best[0]


def brute_licenses(files):
    own = [(path, *brute_notice(text)) for path, text in files]
    given = {}
    for path, name, score in own:
        if path and re.match(r"(?i)(un)?licen[sc]e|copying", path.split("/")[-1]):
            folder = tuple(path.split("/")[:-1])
            given[folder] = min(given.get(folder, (9,)), (-round(score, 9) if name else 1, name, path))
    for path, name, _ in own:
        if name or not path:
            yield path, name, path if name else None
            continue
        folder = tuple(path.split("/")[:-1])
        while folder and folder not in given:
            folder = folder[:-1]
        found = given.get(folder, (None, None, None))
        yield path, found[1], found[2]


def tree(spark, files):
    rows = [(i, path, text, "x", 1.0, "y") for i, (path, text) in enumerate(files)]
    return spark.createDataFrame(
        rows, "doc_id long, path string, text string, license string, score double, folder string"
    )


def test_licenses_match_a_plain_search(spark):
    found = {x.doc_id: x for x in file_licenses(tree(spark, FILES)).collect()}
    assert len(found) == len(FILES)
    for i, wanted in enumerate(brute_licenses(FILES)):
        assert (found[i].path, found[i].license, found[i].license_path) == wanted
    assert found[2].license == found[5].license == "MIT"
    assert found[4].license == "GPL-3.0" and found[6].license == "Apache-2.0"
    assert found[8].license == "CC-BY-NC-4.0" and found[16].license == "GPL-3.0"


@pytest.mark.parametrize("files", [[], [("a/b", None)], [("/LICENSE", TEMPLATES[3][1]), ("/a/b", "x")]])
def test_small_trees(spark, files):
    found = file_licenses(tree(spark, files)).orderBy("doc_id").collect()
    assert [(x.path, x.license) for x in found] == [(p, "MIT" if len(files) == 2 else None) for p, _ in files]


GNU = (
    "# This program is free software: you can redistribute it and/or modify\n"
    "# it under the terms of the GNU {} General Public License as published by\n"
    "# the Free Software Foundation, either version 3 of the License, or\n"
    "# (at your option) any later version.\n"
)
BSD = (
    "Redistribution and use in source and binary forms, with or without\n"
    "modification, are permitted provided that the following conditions are met:\n\n"
    "1. Redistributions of source code must retain the above copyright notice, this\n"
    "   list of conditions and the following disclaimer.\n\n"
)
NAMES = (
    "3. Neither the name of the copyright holder nor the names of its\n"
    "   contributors may be used to endorse or promote products derived from\n"
    "   this software without specific prior written permission.\n"
)


def test_common_notices_and_unknown_license_files(spark):
    """Each file lies below an MIT licence file, which must not hide its own notice."""
    wanted = [
        ("LICENSE", "Released under the MIT License", "MIT"),
        ("a.py", GNU.format("Affero"), "AGPL-3.0"),
        ("b.py", GNU.format("Lesser"), "LGPL-3.0"),
        ("c.c", BSD, "BSD-2-Clause"),
        ("d.c", BSD + NAMES, "BSD-3-Clause"),
        ("e.c", (BSD + NAMES).replace("\n\n", "\n"), "BSD-3-Clause"),
        ("f.c", "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "GPL-2.0-only WITH Linux-syscall-note"),
        ("g.c", "This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("own/LICENSE.txt", "Ask the owner before any use.", None),
        ("own/deep/h.c", "code", None),
        ("tool/license.py", "code", "MIT"),
        ("tool/i.py", "code", "MIT"),
    ]
    found = file_licenses(tree(spark, [x[:2] for x in wanted])).orderBy("doc_id").collect()
    assert [(x.path, x.license) for x in found] == [(path, name) for path, _, name in wanted]
    assert found[9].license_path == "own/LICENSE.txt"
