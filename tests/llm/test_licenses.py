"""Tests for license detection. All repositories, files and copyright holders are fictional."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from liftwatch.llm.license_templates import NOTICES, load_full_texts
from liftwatch.llm.licenses import PROPRIETARY, UNRECOGNISED, scan_licenses
from liftwatch.llm.queries import repository_licenses
from liftwatch.settings import BROADCAST_BYTES, SEGMENT_ROWS
from tests.building import collect_rows
from tests.llm.corpus import create_df

pytestmark = pytest.mark.usefixtures("no_python_on_executors")

SCHEMA = "repository string, path string, text string"
COPYRIGHT_LINE = "Copyright (c) 2021 Nobody In Particular. All rights reserved.\n"
LGPL_NOTICE = """This file is part of Widget, a library for widgets.
Widget is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""


def make_license_comment(license_id: str, prefix: str) -> str:
    return textwrap.indent(COPYRIGHT_LINE + textwrap.fill(NOTICES[license_id]), prefix)


@pytest.mark.parametrize("way", ["broadcast", "salted"])
def test_files_use_declared_license_or_inherit_nearest(spark, configure, way):
    if way == "salted":
        configure(BROADCAST_BYTES, -1)
        configure(SEGMENT_ROWS, 2)
    files = {
        "LICENSE": (COPYRIGHT_LINE + NOTICES["MIT"], "MIT", "LICENSE"),
        "src/deep/er/main.c": ("int main() {}", "MIT", "LICENSE"),
        "src/bsd.py": (
            make_license_comment("BSD-3-Clause", "# ") + "\nimport os",
            "BSD-3-Clause",
            "src/bsd.py",
        ),
        "src/two.c": (
            f"/*\n{make_license_comment('BSD-2-Clause', ' * ')}\n */\nint x;",
            "BSD-2-Clause",
            "src/two.c",
        ),
        "src/gnu.go": (
            textwrap.indent(LGPL_NOTICE, "// "),
            "LGPL-2.1-or-later",
            "src/gnu.go",
        ),
        "src/license.py": ("def renew_license(): ...", "MIT", "LICENSE"),
        "lib/COPYING.txt": (load_full_texts()["GPL-2.0"], "GPL-2.0", "lib/COPYING.txt"),
        "./lib//inner/a.c": (None, "GPL-2.0", "lib/COPYING.txt"),
        "library/b.c": ("", "MIT", "LICENSE"),
        "vendor/LICENCE": ("Ask us first.", UNRECOGNISED, "vendor/LICENCE"),
        "vendor/c.c": (
            "A fishing licence is needed here.",
            UNRECOGNISED,
            "vendor/LICENCE",
        ),
        "book.txt": (
            "Once more. " * 100_000 + "Licensed under CC BY-NC 4.0. The end.",
            "CC-BY-NC-4.0",
            "book.txt",
        ),
    }
    rows = [
        *(("one", path, text) for path, (text, *_) in files.items()),
        ("two", "src/main.c", "int main() {}"),
    ]
    scanned = scan_licenses(create_df(spark, SCHEMA, rows))
    actual = collect_rows(
        scanned, "repository", "path", "license", "license_path", "inherited"
    )
    expected = [
        ("one", path, license_id, source, path != source)
        for path, (_, license_id, source) in files.items()
    ]
    assert actual == [*sorted(expected), ("two", "src/main.c", None, None, None)]


def test_file_declaration_takes_precedence_over_repository_license(spark, tmp_path):
    headers = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "/* SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note */": "GPL-2.0-or-later",
        "# SPDX-License-Identifier: SSPL-1.0\n# Parts were once released under the MIT License.": "SSPL-1.0",
        "# SPDX-License-Identifier: MIT AND Elastic-2.0": UNRECOGNISED,
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC 2.5.": UNRECOGNISED,
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.": "CC-BY-NC-ND-4.0",
        "# Released under the GNU GPL v3 or later\nimport os": "GPL-3.0-or-later",
        "# Licensed under the GNU Lesser General Public License, version 2.": UNRECOGNISED,
        "# Licensed under the Apache License, Version 1.1.": UNRECOGNISED,
        "# Licensed under the Widget Public License, Version 2.0.": UNRECOGNISED,
        "# Licensed under the Apache\n# License, Version 2.0 (see NOTICE).": "Apache-2.0",
        '""":license: MIT, see LICENSE for more details."""': "MIT",
        f"// {COPYRIGHT_LINE}// Use of this source code is governed by a BSD-style\n// license that can be found in the "
        "LICENSE file.": "BSD-3-Clause",
        f"# {COPYRIGHT_LINE}# The lock is released under load.": "BSD-3-Clause",
    }
    rows = [("bsd", f"{index:02}.c", text) for index, text in enumerate(headers)]
    rows += [
        ("bsd", "LICENSE", NOTICES["BSD-3-Clause"]),
        ("closed", "a.c", f"// {COPYRIGHT_LINE}"),
    ]
    create_df(spark, SCHEMA, rows).write.parquet(f"{tmp_path}/files.parquet")
    actual = collect_rows(
        repository_licenses(spark, str(tmp_path)), "repository", "path", "license"
    )
    assert [license_id for *_, license_id in actual] == [
        *headers.values(),
        "BSD-3-Clause",
        PROPRIETARY,
    ]


def test_distinguishes_long_licenses_by_full_text(spark):
    """Perturb each license by adding a preface, dropping its appendix and about 2% of its words, and rewrapping it."""
    rng, texts = random.Random(1), load_full_texts()

    def perturb(text: str) -> str:
        words = [
            word
            for word in text.partition("END OF TERMS")[0].split()
            if rng.random() > 0.02
        ]
        return f"Widget comes to you on these terms.\n\n{textwrap.fill(' '.join(words), 60)}"

    rows = [
        (license_id, "COPYING", perturb(text)) for license_id, text in texts.items()
    ]
    # AGPL and SSPL represent licenses whose terms are near-duplicates of another license.
    gpl_terms = texts["GPL-3.0"].partition("Preamble")[2]
    rows += [
        (
            "AGPL-3.0",
            "LICENSE.md",
            f"# GNU Affero General Public License\nVersion 3, 19 November 2007{gpl_terms}",
        )
    ]
    rows += [
        (
            "SSPL-1.0",
            "LICENSE-1.0.txt",
            f"Server Side Public License\n VERSION 1, OCTOBER 16, 2018{gpl_terms}",
        )
    ]
    actual = collect_rows(
        scan_licenses(create_df(spark, SCHEMA, rows)), "repository", "license"
    )
    assert actual == sorted((license_id, license_id) for license_id, *_ in rows)


def test_random_trees_match_reference_cosine_similarity_and_parent_lookup(spark):
    rng = random.Random(2)
    vocabulary = "use copy sell freely never and".split()

    def random_license_text() -> str:
        return " ".join(["license", *rng.choices(vocabulary, k=rng.randint(2, 9))])

    def count_terms(passage: str) -> Counter:
        return Counter([*passage.split(), *pairwise(passage.split())])

    templates = {name: random_license_text() for name in "ABCDE"}
    doc_freq = Counter(
        term for template in templates.values() for term in count_terms(template)
    )

    def tfidf(passage: str) -> dict:
        weights = {
            term: (1 + math.log(n)) * math.log(1 + 6 / (doc_freq[term] + 1))
            for term, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def detect_license(repository: str, path: str) -> tuple | None:
        vector = tfidf(files.get((repository, path), ""))
        cosines = {
            name: sum(w * vector.get(t, 0) for t, w in tfidf(text).items())
            for name, text in templates.items()
        }
        if cosines[best := max(cosines, key=cosines.get)] >= 0.5:
            return best, pytest.approx(cosines[best]), path
        return (
            (UNRECOGNISED, None, path) if vector and path.endswith("LICENSE") else None
        )

    def resolve_license(repository: str, path: str) -> tuple:
        license_paths = (
            "/".join([*path.split("/")[:depth], "LICENSE"])
            for depth in range(path.count("/"), -1, -1)
        )
        return next(
            filter(
                None, (detect_license(repository, p) for p in (path, *license_paths))
            ),
            (None,) * 3,
        )

    paths = (
        "/".join(
            [*rng.choices("ab", k=rng.randrange(4)), rng.choice(["LICENSE", "x", "y"])]
        )
        for _ in range(300)
    )
    files = {(str(rng.randrange(20)), path): random_license_text() for path in paths}
    templates_df = create_df(spark, "license string, text string", templates.items())
    files_df = create_df(
        spark, SCHEMA, [(*file_key, text) for file_key, text in files.items()]
    )
    scanned = scan_licenses(files_df, templates_df, min_similarity=0.5).drop(
        "inherited"
    )
    assert collect_rows(scanned) == [
        (*file_key, *resolve_license(*file_key)) for file_key in sorted(files)
    ]


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    mit, isc = NOTICES["MIT"], NOTICES["ISC"]
    rows = [
        ("r", "LICENSE-MIT", mit),
        ("r", "LICENSE-ISC", isc),
        *[("r", "a", None)] * 2,
        ("r", None, "x"),
    ]
    rows += [(None, "LICENSE", mit), (None, "b", "x"), ("s", "LICENSE", None)]
    files = create_df(spark, SCHEMA, rows).withColumns(
        {name: lit(7) for name in ("License", "notice", "row", "a.b")}
    )
    scanned = scan_licenses(files)
    added_cols = ["license", "similarity", "license_path", "inherited"]
    assert scanned.columns == [
        "repository",
        "path",
        "notice",
        "row",
        "a.b",
        *added_cols,
    ]
    assert collect_rows(scanned, "repository", "path", "license") == [
        ("r", "LICENSE-ISC", "ISC"),
        ("r", "LICENSE-MIT", "MIT"),
        *[("r", "a", "ISC")] * 2,
        ("r", None, None),
        ("s", "LICENSE", UNRECOGNISED),
        (None, "LICENSE", "MIT"),
        (None, "b", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, SCHEMA, [])).count() == 0
