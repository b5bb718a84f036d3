"""Transducers that normalise obfuscated identifiers and track offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters, and some punctuation, to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw")),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("αικνορτυχ", "aikvoptux")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("·。−", "..-")),
}
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT = f"(?:{'|'.join(_DIGITS_BY_NAME)})"
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|point|punto)"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_OBFUSCATED_DOT = rf"(?: {{0,3}}{_OPEN}(?:{_DOT}|\.){_CLOSE} {{0,3}}| {_DOT} )"
# A bare "at" is common in prose, so treat it as @ only before a domain with an obfuscated dot.
_OBFUSCATED_AT = (
    rf" {{0,3}}{_OPEN}(?:{_AT}|@){_CLOSE} {{0,3}}| @ (?=[a-z])"
    rf"| {_AT} (?!{_DIGIT}\b)(?=[a-z][a-z0-9.-]{{0,252}}{_OBFUSCATED_DOT})"
)
# Treat a single spelled-out digit as prose if it follows a space and no other digit follows it.
_SPELLED_DIGITS = (
    rf"\b(?:{_DIGIT}(?:(?:[ -]{_DIGIT})+\b|(?=[ ().-]{{1,3}}(?:[0-9]|{_DIGIT}\b)))"
    rf"|(?<=[(.-]){_DIGIT}\b)"
)

# Prefilter that matches every text containing an identifier, plain or obfuscated. The only
# non-ASCII characters it skips are accented Latin letters, which no transducer folds.
PII_CANDIDATE_PATTERN = (
    r"[0-9@]|[^\x00-\x7FÀ-ÿ]"
    rf"|(?i:{_OPEN}(?:{_AT}|{_DOT}|\.){_CLOSE}| {_DOT} |\b{_DIGIT}[ ().-]+{_DIGIT}\b)"
)


class Edit(NamedTuple):
    """The output span and source span of one replacement."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites matches of ``pattern`` from left to right and records the edits."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(text):
            replacement = self.rewrite(match[0])
            if replacement != match[0]:
                start, end = match.span()
                parts += text[cursor:start], replacement
                edits.append(
                    Edit(start + shift, start + shift + len(replacement), start, end)
                )
                cursor, shift = end, edits[-1].end - end
        return "".join([*parts, text[cursor:]]), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits made by each transducer, in order."""

    text: str
    passes: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the original text."""
        for edits in reversed(self.passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def normalise(text: str) -> NormalisedText:
    """Fold homoglyphs, drop invisible characters, and decode spelled-out digits, +, @ and dots."""
    passes = []
    for transducer in _TRANSDUCERS:
        text, edits = transducer.run(text)
        passes.append(edits)
    return NormalisedText(text, passes)


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    preceding_count = bisect_right(edits, position, key=lambda edit: edit.start)
    if preceding_count:
        edit = edits[preceding_count - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _fold_character(char: str) -> str:
    category = unicodedata.category(char)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(char))
    if category == "Pd":
        return "-"
    normalised = unicodedata.normalize("NFKC", char)
    return normalised if normalised.isascii() else _HOMOGLYPHS.get(normalised, char)


def _parse_spelled_digits(names: str) -> str:
    return "".join(
        _DIGITS_BY_NAME.get(name, name) for name in re.split("[ -]", names.lower())
    )


_TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7FÀ-ÿ]"), _fold_character),
    Transducer(re.compile(rf"(?i)(?=[ \[({{<])(?:{_OBFUSCATED_AT})"), lambda _: "@"),
    Transducer(re.compile(rf"(?i)(?=[ \[({{<]){_OBFUSCATED_DOT}"), lambda _: "."),
    Transducer(re.compile(rf"(?i){_SPELLED_DIGITS}"), _parse_spelled_digits),
    Transducer(re.compile(r"(?i)\bplus ?(?=[0-9])"), lambda _: "+"),
)
