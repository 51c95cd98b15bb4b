"""Tests for license detection on synthetic files, with a pure-Python cosine similarity reference."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, random_text
from welltally.llm.license_templates import LICENSE_HEADERS, default_templates
from welltally.llm.licenses import scan_licenses


def make_files_df(spark, files: list[tuple[str | None, str | None]]):
    conflicting_exprs = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(files, "path string, text string").selectExpr(
        "*", *conflicting_exprs
    )


def make_commented_source(header: str) -> str:
    notice_lines = [
        "Copyright (c) 2020 Jo Example.",
        "All rights reserved.",
        "",
        *textwrap.wrap(header),
    ]
    return "".join(f"# {line}\n" for line in notice_lines) + "\nimport sys\n"


def test_prefers_inline_notice_and_falls_back_to_nearest_license_file(spark):
    files = [
        (
            "LICENSE",
            f"MIT License\n\nCopyright (c) 2020 Jo Example\n\n{LICENSE_HEADERS['MIT']}",
        ),
        ("top.txt", None),
        ("a/COPYING", LICENSE_HEADERS["GPL-2.0"]),
        ("a/b/c/deep.txt", ""),
        ("a/b/c/deep.txt", "a second row for the path"),
        ("a/b/LICENSE.md", "Nothing that a template knows."),
        ("a/b/license.py", "# SPDX-License-Identifier: MPL-2.0"),
        ("a/b/long.txt", f"{random_text(1, 50_000)}\nLicensed under CC BY-NC 4.0."),
        (
            "a/b/talk.txt",
            "She lost her driving licence, and the software permits no appeal.",
        ),
        ("ab/sibling.txt", "plain"),
        ("tie/LICENSE-2", LICENSE_HEADERS["Unlicense"]),
        ("tie/LICENSE-1", LICENSE_HEADERS["Unlicense"]),
        ("tie/file", "plain"),
        (None, LICENSE_HEADERS["MIT"]),
    ]
    rows = scan_licenses(make_files_df(spark, files + files)).collect()
    assert sorted((row.path, row.license, row.license_path) for row in rows) == [
        ("LICENSE", "MIT", "LICENSE"),
        ("a/COPYING", "GPL-2.0", "a/COPYING"),
        ("a/b/LICENSE.md", "GPL-2.0", "a/COPYING"),
        ("a/b/c/deep.txt", "GPL-2.0", "a/COPYING"),
        ("a/b/license.py", "MPL-2.0", "a/b/license.py"),
        ("a/b/long.txt", "CC-BY-NC-4.0", "a/b/long.txt"),
        ("a/b/talk.txt", "GPL-2.0", "a/COPYING"),
        ("ab/sibling.txt", "MIT", "LICENSE"),
        ("tie/LICENSE-1", "Unlicense", "tie/LICENSE-1"),
        ("tie/LICENSE-2", "Unlicense", "tie/LICENSE-2"),
        ("tie/file", "Unlicense", "tie/LICENSE-1"),
        ("top.txt", "MIT", "LICENSE"),
    ]


def test_identifies_rewrapped_headers_and_returns_null_for_unlicensed_files(spark):
    files = [
        *(
            (f"{name}.py", make_commented_source(LICENSE_HEADERS[name]))
            for name in LICENSE_HEADERS
        ),
        ("none", "text"),
    ]
    license_by_path = {
        row.path: row.license
        for row in scan_licenses(make_files_df(spark, files)).collect()
    }
    assert license_by_path == {f"{name}.py": name for name in LICENSE_HEADERS} | {
        "none": None
    }


def test_detects_every_default_template_as_inline_notice(spark):
    templates = default_templates(spark).collect()
    files = [
        (f"{n}.txt", f"{random_text(n, 40)}\n{row.text}\nend")
        for n, row in enumerate(templates)
    ]
    rows = scan_licenses(
        make_files_df(spark, [*files, ("LICENSE", LICENSE_HEADERS["MIT"])])
    ).collect()
    matches = {
        row.path: (row.license, row.cosine)
        for row in rows
        if row.license_path == row.path
    }
    assert [matches.get(path) for path, _ in files] == [
        (row.license, 1) for row in templates
    ]


def test_detects_notices_using_custom_templates(spark):
    templates = [
        ("closed", "Alle Rechte vorbehalten"),
        ("open", "Frei für jeden Zweck nutzbar"),
    ]
    files = [
        (
            "line",
            f"{random_text(1, 30)}\n© ALLE Rechte vorbehalten!\r\n{random_text(2, 30)}",
        ),
        ("wrapped", "# Frei\n# FÜR\n#\n# jeden\n# Zweck\n# nutzbar"),
        ("talk", f"Alle {random_text(3, 30)} Rechte"),
    ]
    templates_df = spark.createDataFrame(templates, "license string, text string")
    rows = scan_licenses(make_files_df(spark, files), templates_df).collect()
    assert sorted(row[:3] for row in rows) == [
        ("line", "closed", 1),
        ("talk", None, None),
        ("wrapped", "open", 1),
    ]


def test_cosine_similarity_matches_tf_idf_reference(spark):
    templates = {
        "open": "anyone may license and license again",
        "shut": "nobody may license this",
    }
    text = "Anyone may license, license and share this"

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *pairwise(words)])

    def compute_unit_vector(text: str) -> dict:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        vector = {
            term: (1 + math.log(count)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    template_vector = compute_unit_vector(templates["open"])
    expected_cosine = sum(
        weight * template_vector.get(term, 0)
        for term, weight in compute_unit_vector(text).items()
    )
    rows = [*templates.items(), (None, "unnamed"), ("blank", None)]
    templates_df = spark.createDataFrame(rows, "license string, text string")
    row = scan_licenses(
        make_files_df(spark, [("file", text)]), templates_df, min_cosine=0.1
    ).first()
    assert (row.license, row.cosine) == ("open", pytest.approx(expected_cosine))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
