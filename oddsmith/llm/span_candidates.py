"""Regex detection of candidate personal data (PII) spans. Offsets are in code points."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# The email pattern also consumes runs with no domain, and the IP pattern never starts inside a
# number. Neither changes the results, but a long run is scanned once instead of once per start
# position.
STRICT_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_CAPITALISED_WORD = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
# High-recall patterns that capture the candidate in group 1. The labelers filter false positives.
LOOSE_PATTERNS = {
    "number": re.compile(
        r"(?<![\w.+-])([+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+)(?!\w|\.[0-9])"
    ),
    "account": re.compile(
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
    ),
    "secret": re.compile(
        r"(?<![\w-])((?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+)(?![\w-])"
    ),
    "address": re.compile(
        rf"(?<![\w.-])([0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}})\b"
    ),
    "contact": re.compile(
        rf"(?<![\w.])([\w.]++ ?[\[(]at[\])] ?[\w-]++(?:{_DOT}[\w-]++)++)"
    ),
    "name": re.compile(rf"(?=(({_CAPITALISED_WORD}) (?!\2\b){_CAPITALISED_WORD})\b)\b"),
}
KINDS = (*STRICT_PATTERNS, *LOOSE_PATTERNS)

_DIGITS = "0123456789"
# Prefilter: run a kind's pattern only on texts that contain one of its markers.
_MARKERS_BY_KIND = {
    "email": ["@"],
    "phone": ["+"],
    "contact": ["[at", "(at"],
    "name": [" "],
}


class Span(NamedTuple):
    """A character range from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield valid strict matches, then loose matches not overlapping them, by kind and start."""
    has_digit = any(digit in text for digit in _DIGITS)
    strict_mask = bytearray(len(text))
    for kind, pattern in (STRICT_PATTERNS | LOOSE_PATTERNS).items():
        if not (
            any(marker in text for marker in _MARKERS_BY_KIND[kind])
            if kind in _MARKERS_BY_KIND
            else has_digit
        ):
            continue
        for match in pattern.finditer(text):
            if kind in LOOSE_PATTERNS:
                if strict_mask.find(1, *match.span(1)) < 0:
                    yield Span(kind, *match.span(1))
            elif _is_valid(kind, match[0]):
                strict_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield Span(kind, *match.span())


def extract_digits(value: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = extract_digits(value)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15
