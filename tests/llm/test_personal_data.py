"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantdesk.llm import queries
from plantdesk.llm.disguises import PII_CANDIDATE_PATTERN
from plantdesk.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from plantdesk.llm.tables import read_corpus_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

CARD_NUMBER = "4111111111111111"
OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann.lee(at)mail.example.org"),
    ("email", "ann dot lee AT example DOT org"),
    ("email", "ann @ example.org"),
    ("email", "\u0430nn＠ex\u200bample[.]\u03bfrg"),
    ("email", "o\ufb03ce@example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "１９２．０．２．１７"),
    ("card", "four one one one 1111 1111 111\U0001d7cf"),
    ("phone", "plus one five five five zero one zero nine nine"),
    ("phone", "+49 drei null 555 0100"),
    ("phone", "＋٤٤ 20\u20137946\u20130000"),
]
FRAGMENTS = [
    *"a@._-+ (é1",
    "25",
    "256",
    "0001",
    CARD_NUMBER,
    "b.c",
    "1.2",
    "555 0100",
    " dot ",
    "two",
]


def reference_spans(text: str) -> list[tuple]:
    def get_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(match):
        doubled = (
            digit * (1 + i % 2) for i, digit in enumerate(get_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 15 < len(get_digits(match)) < 20 and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert not spans or re.search(PII_CANDIDATE_PATTERN, text)


def test_adjacent_emails_are_detected_separately():
    text = "a@b.c_d@e.f @g.h@i.j k@l@m.n"
    assert [span[:3] for span in find_spans(text)] == reference_spans(text)


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    text = f"\U0001f600 \ufb01rst\u200b two three words, then {disguise}, and more"
    (span,) = (span for span in find_spans(text) if span.disguised)
    assert (span.kind, text[span.start : span.end]) == (kind, disguise)


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com for one or two ideas",
        "we meet at 192.0.2.17 or at ann@example.org",
        "appelez +33 1 99 00 12 34 un jour",
        "the dot com years cost three plus 4 million",
    ],
)
def test_prose_is_not_flagged_as_obfuscated_pii(text):
    assert [span[:3] for span in find_spans(text)] == reference_spans(text)


def test_redaction_replaces_only_pii(spark):
    filler = generate_text(1, 400_000) + " " + "9" * 100_000 + " " + "x" * 100_000
    cases = [
        (None, None),
        ("", ""),
        ("nothing here", "nothing here"),
        (f"{filler} ann@example.org", f"{filler} [EMAIL]"),
        (f"é {CARD_NUMBER}, +1 555 010 0199.", "é [CARD], [PHONE]."),
        ("ann@192.0.2.17!", "[EMAIL]!"),
        (f"+1 (555) 010-0199 {CARD_NUMBER} 192.0.2.17", "[PHONE] [CARD] [IP]"),
        *(
            (f"< {obfuscated} >", f"< [{kind.upper()}] >")
            for kind, obfuscated in OBFUSCATED_PII
        ),
    ]
    doc_ids = [None, *range(len(cases) - 2), 3]
    rows, expected = (list(zip(doc_ids, texts)) for texts in zip(*cases))
    redacted = redact_personal_data(
        with_clashing_columns(table(spark, rows + rows[4:5]))
    )
    assert collect_sorted_rows(redacted) == collect_sorted_rows(
        with_clashing_columns(table(spark, expected + expected[4:5]))
    )


def test_returns_spans_for_every_input_row(spark):
    docs = with_clashing_columns(
        table(spark, [(1, None), (2, "a@b.c"), (2, "a@b.c"), (None, "")])
    )
    span_counts = find_personal_data(docs).selectExpr("doc_id", "size(spans)")
    assert collect_sorted_rows(span_counts) == [(None, 0), (1, 0), (2, 1), (2, 1)]
    assert find_personal_data(table(spark, [])).isEmpty()


def test_report_matches_reference_patterns(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents")
    expected = []
    for doc_id, text in collect_sorted_rows(documents, "doc_id", "text"):
        spans = reference_spans(text or "")
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            formatted_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
                0,
            )
        )
    assert (
        collect_sorted_rows(queries.personal_data_report(spark, sample_dir)) == expected
    )
