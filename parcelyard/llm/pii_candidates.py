"""PII candidate span detection, and feature extraction for classifying ambiguous candidates."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from parcelyard.llm.boosting import FEATURE_VALUES

KINDS = ("email", "ip", "card", "phone")

# Context keywords for each PII kind. Those under "other" indicate a likely false positive.
CUES = {
    "email": "email mail contact write courriel correo kontakt",
    "ip": "ip host server client address login adresse servidor",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone call tel mobile cell fax dial telefon téléphone teléfono",
    "other": "order invoice tracking serial isbn sku version build release timestamp total price ticket patent id ref",
}
COMMON_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "co",
    "uk",
    "de",
    "fr",
    "es",
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 5
_CUE_TO_KIND = {word: kind for kind, words in CUES.items() for word in words.split()}
_DIGITS = re.compile("[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d\b|\b[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d\b"
)

# The email pattern also consumes a local part with no domain, to avoid rescanning a long one from every character.
_STRICT_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) )"
_DOMAIN = re.compile(
    rf"{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,5}}{_DOT}[^\W\d_]{{2,24}}\b"
)
_EMAIL_LOCAL_PART = re.compile(rf"[\w%+-]+(?:{_DOT}[\w%+-]+)*\Z")
_NUMERIC = re.compile(r"[0-9+(:][0-9A-Fa-f+(:). /\[\]-]{5,}")
_LOOSE_PATTERNS = [
    (kind, re.compile(rf"(?<![0-9])(?=({pattern})(?![0-9]))"))
    for kind, pattern in [
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}"),
        ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", r"[0-9]{13,19}"),
        (
            "card",
            r"[0-9]{4}([ ./-])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{4,5})",
        ),
        (
            "phone",
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)?[0-9]{3}[ .-]?[0-9]{4}",
        ),
        (
            "phone",
            r"(?:\+|\(?0)[0-9]{1,4}\)?(?:[ ./-]\(?[0-9]{1,4}\)?)?(?:[ ./-][0-9]{2,8}){1,4}",
        ),
        ("phone", r"[+0][0-9]{8,14}"),
    ]
]


class Span(NamedTuple):
    """A text span with end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's standard format, dropping any that fail validation."""
    kinds = KINDS if "@" in text else KINDS[1:]
    matches = (
        (kind, match)
        for kind in kinds
        for match in _STRICT_PATTERNS[kind].finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_valid_match(kind, match.group())
    ]


def find_loose_spans(text: str) -> list[Span]:
    """Return PII candidates, even if spelt out, defanged, in national format, mistyped or concatenated. May overlap."""
    return sorted({*_find_loose_emails(text), *_find_loose_numbers(text)})


def features(text: str, span: Span) -> list[int]:
    """Extract features for a span: its format, surrounding characters and distance to preceding cue words."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    digit_groups = _DIGITS.findall(value) or [""]
    words = _LETTERS.findall(value.lower()) or [""]
    cues = [
        _CUE_TO_KIND.get(word)
        for word in _LETTERS.findall(left_context.lower())[: -_CONTEXT_WORDS - 1 : -1]
    ]
    raw_features = [
        KINDS.index(span.kind),
        len(value),
        len(digit_groups),
        sum(map(len, digit_groups)),
        max(map(len, digit_groups)),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digit_groups[0][:1] or 0),
        sum(map(len, words)),
        *map(value.count, " -./:+@([)"),
        _is_valid_match(span.kind, value) or _is_ip_address(value),
        _DATE.search(value) is not None,
        words[-1] in COMMON_DOMAINS,
        "dot" in words,
        *map(
            _character_class,
            left_context[-2:].rjust(2) + text[span.end : span.end + 2].ljust(2),
        ),
        *(
            cues.index(kind) if kind in cues else _CONTEXT_WORDS
            for kind in (span.kind, "other")
        ),
    ]
    return [min(int(feature), FEATURE_VALUES - 1) for feature in raw_features]


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    digit_groups = _DIGITS.findall(value)
    if kind == "ip":
        octets = [group.lstrip("0") for group in digit_groups]
        return ":" not in value and all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        )
    digits = "".join(digit_groups)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 13 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0
    )


def _is_ip_address(value: str) -> bool:
    try:
        return ":" in value and bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _find_loose_emails(text: str) -> Iterator[Span]:
    for domain in _DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART.search(
            text, max(domain.start() - 64, 0), domain.start()
        ):
            yield Span("email", local_part.start(), domain.end())


def _find_loose_numbers(text: str) -> Iterator[Span]:
    """Yield numeric candidates. Only mostly numeric regions are searched, as the patterns are tried at every offset."""
    for region in _NUMERIC.finditer(text):
        for kind, pattern in _LOOSE_PATTERNS:
            for match in pattern.finditer(
                text, max(region.start() - 4, 0), region.end()
            ):
                yield Span(kind, *match.span(1))


def _character_class(character: str) -> int:
    """Rank an adjacent character by how strongly it suggests a partial match, from whitespace (lowest) to digits."""
    checks = (
        character.isspace(),
        character in "$€£",
        character in ".,:/-+()",
        character.isalpha(),
        character.isdigit(),
    )
    return next((2 * index for index, matched in enumerate(checks) if matched), 1)
