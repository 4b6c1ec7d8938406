"""Weak supervision labelers. Each votes on a span: 1 for PII, -1 for not PII, 0 to abstain."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from oddsmith.llm.span_candidates import (
    STRICT_PATTERNS,
    Span,
    extract_digits,
    passes_luhn,
)

CONTEXT_CHARS, CONTEXT_WORDS = 60, 4
# Gazetteers are shipped to every task, so their size is capped.
MAX_GAZETTEER_WORDS = 2_000_000

# Social security and national phone numbers; hexadecimal and prefixed keys; obfuscated emails.
PERSONAL_FORMATS = re.compile(
    r"\d{3}-\d\d-\d{4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}"
    r"|[0-9a-fA-F]{32,}|[a-z]{2,6}[_-][\w-]{20,}|.*[\[(]at[\])].*"
)
# Dates, year sequences, decimals, numbers with thousands separators, ISBNs and version numbers.
PUBLIC_FORMATS = re.compile(
    r"\d{4}-\d\d-\d\d(?: \d\d)?|\d\d?[.-]\d\d?[.-]\d{4}|(?:\(?[12]\d{3}[ )-]*)+|\d+\.\d+"
    r"|\d{1,3}(?:[ .]\d{3})+|97[89](?:-?\d){10}|\d+(?:\.\d+){3}"
)

# Gazetteers: common given names and surnames, street words, email domains, and words that begin
# sentences or name places and organisations, in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    "alice ana anna antonio carlos carmen claire daniel david elizabeth emma hans james jane jean "
    "jennifer john josé juan julia klaus laura linda lucas maria marie maría mary michael paul "
    "peter pierre robert sarah sophie stefan susan thomas ursula william".split()
)
SURNAMES = frozenset(
    "becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález johnson "
    "jones lópez martin martínez meyer miller moreau müller petit pérez rodríguez schmidt "
    "schneider smith sánchez taylor wagner weber williams wilson".split()
)
STREET_WORDS = frozenset(
    "allee ave avenida avenue boulevard calle drive lane platz plaza rd road rue straße street "
    "way weg".split()
)
MAIL_WORDS = frozenset("com edu gmail hotmail mail net org outlook yahoo".split())
COMMON_WORDS = frozenset(
    "and bank city company das de dear der die dr el for in inc la las le les los ltd mr mrs ms "
    "national new north of on saint san south the this und united university with".split()
)

# Context cues: positive cues (by kind) precede a span; negative cues precede or follow it.
CUES = {
    "number": "account call card carte fax karte mobile passport phone ssn tarjeta tel telefon",
    "account": "account bank compte cuenta iban konto transfer",
    "secret": "auth bearer key passwd password passwort secret token",
    "address": "address adresse dirección lives living resides ship",
    "contact": "contact email kontakt mail reach write",
    "name": "ask attn author dear dr frau herr madame monsieur mr mrs ms name patient prof regards "
    "señor señora signed sincerely",
}
CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
# Bigrams that introduce a name.
INTRODUCTION_PHRASES = (
    "i am",
    "ich heiße",
    "m appelle",
    "me llamo",
    "name is",
    "name ist",
    "written by",
)
NEGATIVE_CUES = frozenset(
    "build checksum commit doi hash invoice isbn order sha version".split()
)
UNIT_WORDS = frozenset(
    "bytes dollars euros inhabitants kg km people times tons views years".split()
)


class Mention(NamedTuple):
    """A span's kind and text, with its lowercase words and surrounding context words."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


Labeler = Callable[[Mention], int]


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase word lists used by the labelers. The defaults are only a starting point."""

    given_names: frozenset[str] = GIVEN_NAMES
    surnames: frozenset[str] = SURNAMES
    street_words: frozenset[str] = STREET_WORDS
    mail_words: frozenset[str] = MAIL_WORDS
    common_words: frozenset[str] = COMMON_WORDS

    def __post_init__(self) -> None:
        if sum(map(len, vars(self).values())) > MAX_GAZETTEER_WORDS:
            raise ValueError(f"Gazetteers may hold up to {MAX_GAZETTEER_WORDS} words")


def build_mention(text: str, span: Span) -> Mention:
    """Build the labeler input from a span and its surrounding context."""
    before = _extract_words(text[max(span.start - CONTEXT_CHARS, 0) : span.start])[
        -CONTEXT_WORDS:
    ]
    after = _extract_words(text[span.end : span.end + CONTEXT_CHARS])[:CONTEXT_WORDS]
    value = text[span.start : span.end]
    return Mention(span.kind, value, _extract_words(value), before, after)


def known_format(mention: Mention) -> int:
    """Regex: vote on whether the span matches a known PII or non-PII format."""
    if mention.kind in STRICT_PATTERNS or PERSONAL_FORMATS.fullmatch(mention.value):
        return 1
    return -1 if PUBLIC_FORMATS.fullmatch(mention.value) else 0


def check_digits(mention: Mention) -> int:
    """Regex: vote on whether a candidate card number (Luhn) or IBAN (mod 97) passes its checksum."""
    normalized = re.sub("[ -]", "", mention.value)
    if mention.kind == "account":
        number = int(
            "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
        )
        return 1 if number % 97 == 1 else -1
    if re.fullmatch("[0-9]{14,19}", normalized):
        return 1 if passes_luhn(extract_digits(normalized)) else -1
    return 0


def leading_word(lists: Gazetteers, mention: Mention) -> int:
    """Gazetteer: vote on whether a name starts with a given name, not a common word or cue."""
    if mention.kind != "name":
        return 0
    first = mention.words[0]
    return (first in lists.given_names) - (
        first in lists.common_words or first in CUES["name"]
    )


def later_words(lists: Gazetteers, mention: Mention) -> int:
    """Gazetteer: vote on a name's surname, an address's street word or a contact's email domain."""
    kind, words = mention.kind, mention.words
    if kind == "name":
        last = words[-1]
        return (last in lists.surnames) - (
            last in lists.common_words or last in lists.street_words
        )
    if kind == "address":
        return -1 if lists.street_words.isdisjoint(words) else 1
    return int(kind in ("email", "contact") and not lists.mail_words.isdisjoint(words))


def cue_before(mention: Mention) -> int:
    """Context: vote for a span preceded by a cue for its kind. Name cues must be adjacent."""
    if mention.kind == "name":
        is_introduced = " ".join(mention.before[-2:]) in INTRODUCTION_PHRASES
        return int(is_introduced or not CUES["name"].isdisjoint(mention.before[-1:]))
    kind_aliases = {
        "card": "number",
        "phone": "number",
        "email": "contact",
        "ip": "address",
    }
    return int(
        not CUES[kind_aliases.get(mention.kind, mention.kind)].isdisjoint(
            mention.before
        )
    )


def counter_cue(mention: Mention) -> int:
    """Context: vote against a span if a nearby word marks it as a serial number or quantity."""
    return (
        -1
        if NEGATIVE_CUES & set(mention.before[-2:])
        or UNIT_WORDS & set(mention.after[:1])
        else 0
    )


def build_standard_labelers(lists: Gazetteers = Gazetteers()) -> tuple[Labeler, ...]:
    """Return the standard labelers: two regex, two gazetteer and two context labelers."""
    gazetteer_labelers = (
        partial(labeler, lists) for labeler in (leading_word, later_words)
    )
    return known_format, check_digits, *gazetteer_labelers, cue_before, counter_cue


LABELERS = build_standard_labelers()


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[a-z×ß-ÿ]+", text.lower())
