"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after normalisation removes obfuscation. Matches found
only in the second pass are mapped back to their original offsets, so redaction removes exactly the
obfuscated identifier. No shuffle is required.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from plantdesk.llm.blocks import per_text
from plantdesk.llm.disguises import PII_CANDIDATE_PATTERN, normalise

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII match at ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def detect_pii_spans(text: Column | str, *, crowded: bool = False) -> Column:
    """Return an array of ``(kind, start, end, disguised)``, sorted by ``PII_KINDS`` then position.

    Spans of different kinds may overlap. Null and empty texts yield no spans. Texts are scanned in
    full, in time linear in their length.

    Adjacent numbers merge into a single match that fails validation. With ``crowded``, they are
    retried individually and reported as ``disguised``.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row in _find_candidate_rows(texts):
            spans_by_row[row] = find_spans(texts[row].as_py(), crowded)
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

    span_type = "struct<kind: string, start: long, end: long, disguised: boolean>"
    return per_text(text, detect_batch, f"array<{span_type}>")


def find_personal_data(
    docs: DataFrame, *, crowded: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``(key, spans)`` per row, keeping duplicate and null keys; see ``detect_pii_spans``."""
    return docs.select(key, detect_pii_spans(text, crowded=crowded).alias("spans"))


def redact_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder such as ``[EMAIL]``.

    Adjacent numbers are also redacted. Overlapping spans collapse into the first span's
    placeholder. All rows and columns are preserved, and nulls and texts without PII are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row in _find_candidate_rows(texts):
            original = texts[row].as_py()
            if spans := find_spans(original, crowded=True):
                redacted[row] = _redact(original, spans)
        return pa.array(redacted, pa.string())

    return docs.withColumn(text, coalesce(per_text(text, redact_batch, "string"), text))


def find_spans(text: str, crowded: bool = False) -> list[Span]:
    """Return all plain spans, plus obfuscated spans not covered by another of the same kind."""
    normalised = normalise(text)
    detectors = (
        [_detect_identifiers, _detect_adjacent_identifiers]
        if crowded
        else [_detect_identifiers]
    )
    obfuscated_spans = (
        Span(span.kind, *normalised.source_span(span.start, span.end), disguised=True)
        for detector in detectors
        for span in detector(normalised.text)
    )
    spans = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(
        [*_detect_identifiers(text), *obfuscated_spans], key=_span_sort_key
    ):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return spans


def _span_sort_key(span: Span) -> tuple:
    return PII_KINDS.index(span.kind), span.start, -span.end, span.disguised


def _find_candidate_rows(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_CANDIDATE_PATTERN)
    ).to_pylist()


def _detect_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _detect_adjacent_identifiers(text: str) -> Iterator[Span]:
    """Detect card numbers and IP addresses without spaces, then mask them and rescan the text."""
    contiguous_spans = [
        span
        for span in _detect_identifiers(text.replace(" ", "\n"))
        if span.kind in ("ip", "card")
    ]
    if contiguous_spans:
        masked_chars = list(text)
        for span in contiguous_spans:
            masked_chars[span.start : span.end] = "\n" * (span.end - span.start)
        yield from (*contiguous_spans, *_detect_identifiers("".join(masked_chars)))


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward scan is quadratic on long words."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
