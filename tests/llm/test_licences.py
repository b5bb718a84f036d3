"""Tests for licence detection. All files and copyright holders are synthetic."""

import math
import re
from collections import Counter

import pytest

from plantdesk.llm.licence_templates import (
    PROPRIETARY,
    STANDARD_TEXTS,
    build_standard_templates,
)
from plantdesk.llm.licences import UNKNOWN, find_headers, scan_licences
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

SOURCE_FILE_SCHEMA = "doc_id long, repository string, path string, text string"
TEMPLATE_SCHEMA = "licence string, text string"


def make_source_with_header(text: str) -> str:
    lines = ["Copyright 2020 Ann Example", "", *text.splitlines()]
    return "".join(f" * {line}\n" for line in lines) + "\n\n\nint main() {}"


def test_header_spans_short_lines_but_not_prose():
    text = f"Copyright A\n\nshort\nNo warranty\n{generate_text(1, 50)}\nAll rights reserved\n\n\n\nsoftware"
    assert find_headers(text) == [
        "all rights reserved",
        "copyright a\n\nshort\nno warranty",
    ]


def test_similarity_matches_tfidf_cosine_and_ties_are_broken_by_name(spark):
    templates = [
        ("B", "free to use use"),
        ("A", "free to use use"),
        ("C", "free to look at"),
    ]
    text = "Free to use, use; use it"

    def count_terms(text: str) -> Counter:
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text: str) -> dict:
        doc_freqs = {
            term: sum(term in count_terms(template) for _, template in templates)
            for term in count_terms(text)
        }
        idf = {
            term: 1 + math.log(3 / (count or 3)) for term, count in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * compute_tfidf(templates[0][1]).get(term, 0)
        for term, w in compute_tfidf(text).items()
    )
    files = table(spark, [(1, "r", "LICENSE", text)], SOURCE_FILE_SCHEMA)
    template_rows = [*templates, templates[0], (None, "free"), ("D", None)]
    (row,) = scan_licences(
        files, with_clashing_columns(table(spark, template_rows, TEMPLATE_SCHEMA))
    ).collect()
    assert (row.licence, row.similarity) == ("A", pytest.approx(cosine))


def test_resolves_licence_from_header_or_nearest_licence_file(spark, as_if_large):
    mit, apache, isc = (STANDARD_TEXTS[name] for name in ("MIT", "Apache-2.0", "ISC"))
    trailing_notice_text = f"{generate_text(1, 400_000)}\nLicensed under CC BY-NC 4.0."
    cases = [
        (
            "r",
            "LICENSE",
            f"Copyright (c) Ann Example\n{mit}",
            "MIT",
            "licence_file",
            "LICENSE",
        ),
        ("r", "a/COPYING.txt", apache, "Apache-2.0", "licence_file", "a/COPYING.txt"),
        ("r", "a/LICENSE-ISC", isc, "ISC", "licence_file", "a/LICENSE-ISC"),
        ("r", "a/b/c/licence", None, UNKNOWN, "licence_file", "a/b/c/licence"),
        ("r", "top.txt", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "ab/license.py",
            "my driving licence expired",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("r", "./a//b/x", None, "Apache-2.0 AND ISC", "inherited", "a/COPYING.txt"),
        ("r", "a/b/c/d/x", "text", UNKNOWN, "inherited", "a/b/c/licence"),
        (
            "r",
            "a/own",
            "# SPDX-License-Identifier: GPL-2.0",
            "GPL-2.0",
            "header",
            "a/own",
        ),
        ("r", "long", trailing_notice_text, "CC-BY-NC-4.0", "header", "long"),
        ("r", None, "text", None, "none", None),
        ("s", "a/x", "text", None, "none", None),
        (
            None,
            "x",
            "Copyright 2020 Ann. All rights reserved.",
            PROPRIETARY,
            "header",
            "x",
        ),
    ]
    for name, text in STANDARD_TEXTS.items():
        cases.append(("t", name, make_source_with_header(text), name, "header", name))
    rows = [(None, *cases[4]), *((doc_id, *case) for doc_id, case in enumerate(cases))]
    rows.append(rows[-1])
    files = with_clashing_columns(
        table(spark, [row[:4] for row in rows], SOURCE_FILE_SCHEMA)
    )
    actual = scan_licences(files, build_standard_templates(spark)).drop("similarity")
    assert collect_sorted_rows(actual) == [(*row[:3], *row[4:]) for row in rows]


def test_handles_empty_files_or_templates_table(spark):
    files = table(
        spark,
        [(1, "r", "LICENSE", "words"), (2, "r", "x", "MIT License")],
        SOURCE_FILE_SCHEMA,
    )
    assert (
        collect_sorted_rows(
            scan_licences(files, table(spark, [], TEMPLATE_SCHEMA)), "licence"
        )
        == [(UNKNOWN,)] * 2
    )
    assert scan_licences(
        table(spark, [], SOURCE_FILE_SCHEMA), build_standard_templates(spark)
    ).isEmpty()
