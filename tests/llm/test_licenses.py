"""Tests for license scanning. All files, paths and copyright holders are fictional."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import to_multiset, frame, physical_plan
from twinsite.llm.license_templates import STANDARD_TEXTS
from twinsite.llm.licenses import scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string"


def run_license_scan(spark, files: dict[str, str | None], **options) -> dict:
    files_df = frame(
        spark, FILES_SCHEMA, [(n, *file) for n, file in enumerate(files.items())]
    )
    return {row.path: row for row in scan_licenses(files_df, **options).collect()}


def test_detects_licenses_in_files_headers_and_one_line_notices(spark):
    files, expected = {}, {}
    for name, text in STANDARD_TEXTS.items():
        notice = f"Copyright (c) 2019 Quux Zorbling and others. All rights reserved.\n\n{textwrap.fill(text, 60)}"
        files[f"{name}/COPYING"] = notice
        files[f"src/{name}.py"] = (
            f"{textwrap.indent(notice, '# ')}\n\nimport os\n{generate_text(300, 1)}"
        )
        expected |= {f"{name}/COPYING": name, f"src/{name}.py": name}
    license_by_line = {
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "Copyright 2020 Quux Zorbling, licensed under the MIT licence.": "MIT",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under GPLv2.": "GPL-2.0",
        "Copyright 2020 Quux Zorbling. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "You need a fishing license and the permission of the owner of the lake.": None,
    }
    for i, (line, name) in enumerate(license_by_line.items()):
        files[f"lines/{i}"], expected[f"lines/{i}"] = (
            f"{generate_text(200, 2)}\n{line}\n{generate_text(200, 3)}",
            name,
        )
    files["long/LICENSE.txt"] = (
        f"   Apache License\n   Version 2.0, January 2004\n\n{generate_text(1500, 4)}"
    )
    expected["long/LICENSE.txt"] = "Apache-2.0"
    assert {
        path: row.license for path, row in run_license_scan(spark, files).items()
    } == expected


def test_inherits_from_nearest_license_file(spark, everything_is_large):
    files = {
        "LICENSE": STANDARD_TEXTS["ISC"],
        "a/LICENSE.md": STANDARD_TEXTS["MIT"],
        "a/b/c/COPYING": STANDARD_TEXTS["GPL-3.0"],
        "a/b/c/LICENSE": STANDARD_TEXTS["Apache-2.0"],
        "a/odd/LICENSE": generate_text(40, 1),
        "a/empty/LICENSE": None,
        "a/b/c/own.py": "Released under the MIT License.",
    }
    expected = {
        "top.py": ("ISC", "inherited", "LICENSE"),
        "ab/x.py": ("ISC", "inherited", "LICENSE"),
        "a/b/x.py": ("MIT", "inherited", "a/LICENSE.md"),
        "a/license.py": ("MIT", "inherited", "a/LICENSE.md"),
        "/a//b/c/d/e/x.py": ("GPL-3.0", "inherited", "a/b/c/COPYING"),
        "a/odd/x.py": ("NOASSERTION", "inherited", "a/odd/LICENSE"),
        "a/empty/x.py": ("NOASSERTION", "inherited", "a/empty/LICENSE"),
        "a/b/c/own.py": ("MIT", "header", "a/b/c/own.py"),
        "a/b/c/LICENSE": ("Apache-2.0", "license_file", "a/b/c/LICENSE"),
    }
    results = run_license_scan(spark, dict.fromkeys(expected, "pass") | files)
    assert {
        path: (results[path].license, results[path].origin, results[path].license_path)
        for path in expected
    } == expected


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("B", "license red green green"),
        ("A", "license red blue"),
        ("C", "license red blue"),
    ]
    texts = {"1": "license red green mauve", "2": "blue blue red license"}

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text: str) -> dict:
        doc_freqs = {
            term: sum(
                term in count_terms(template_text) for _, template_text in templates
            )
            for term in count_terms(text)
        }
        idf = {term: 1 + math.log(4 / (1 + count)) for term, count in doc_freqs.items()}
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    results = run_license_scan(spark, texts, templates=templates, min_similarity=0)
    for path, (name, template) in zip(texts, templates):
        cosine = sum(
            weight * vectorize(template).get(term, 0)
            for term, weight in vectorize(texts[path]).items()
        )
        assert (results[path].license, results[path].similarity) == (
            name,
            pytest.approx(cosine, abs=1e-6),
        )


def test_matching_ignores_copyright_holder(spark):
    holders = [
        "Quux Zorbling",
        "The Frobnicating Widget Company of Lower Zorbling and its many friends",
    ]
    files = {
        f"{holder}/LICENSE": f"Copyright (c) 2019 {holder}\n\n{STANDARD_TEXTS['ISC']}"
        for holder in holders
    }
    assert [
        (row.license, row.similarity) for row in run_license_scan(spark, files).values()
    ] == [("ISC", 1.0)] * 2


def test_handles_edge_case_rows(spark):
    line = "Released under the MIT License."
    rows = [
        (1, None, line),
        (2, None, None),
        (None, "", ""),
        (3, "x", f"{generate_text(100_000, 1)}. {line}"),
        (4, "/", None),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(frame(spark, FILES_SCHEMA, rows * 2))
    )
    expected = [
        (1, "MIT", "header"),
        (2, None, "none"),
        (None, None, "none"),
        (3, "MIT", "header"),
        (4, None, "none"),
    ]
    assert to_multiset(result_df.select("doc_id", "license", "origin")) == to_multiset(
        expected * 2
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))


def test_empty_input(spark):
    assert not run_license_scan(spark, {})
